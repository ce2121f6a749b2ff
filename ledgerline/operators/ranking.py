"""Ordering and top-k.

``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: every
partition keeps only its best k rows and a single merge picks the final
k, so a top-k never sorts or shuffles the whole input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def top_k(df: DataFrame, order: Sequence[Column], k: int | None) -> DataFrame:
    """The first ``k`` rows by ``order``; all rows, ordered, when ``k`` is None."""
    ordered = df.orderBy(*order)
    return ordered if k is None else ordered.limit(k)
