"""Small tables of invented rows for the corpus operators."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table from texts or (doc_id, text) pairs, with two columns of clashing names."""
    def make(rows):
        rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
        schema = "doc_id long, text string, text_hash string, size string"
        return spark.createDataFrame([(i, text, "kept", "as is") for i, text in rows], schema)
    return make
