"""Exact-row deduplication.

``distinct()`` plans as a hash aggregate on all columns with a partial
aggregate before the shuffle, so a group of identical copies collapses
on each executor before any row moves, however large the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_versions(df: DataFrame, count_name: str = "copies") -> DataFrame:
    """Distinct whole rows with how often each occurs (copies collapse before the shuffle)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_name))
