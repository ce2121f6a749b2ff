"""File sinks and hand-off files: Parquet marts, header CSV exports and sorted fact tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T


def write_parquet(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Replace the contents of ``path`` with ``df`` as Parquet.

    ``single_file`` writes one file; use it only for small results such as
    reports, since it funnels the write through one task.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").parquet(path)


def write_csv(df: DataFrame, path: str, order: Sequence[Column] | None = None) -> None:
    """Replace ``path`` with one comma-separated file with a header line.

    Rows are sorted inside the single output partition, so the file is in
    ``order``. Meant for small hand-off results.
    """
    out = df.repartition(1)
    if order:
        out = out.sortWithinPartitions(*order)
    out.write.mode("overwrite").option("header", True).csv(path)


def read_export(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a header CSV export back, with a declared schema or inferred types."""
    reader = spark.read.option("header", True)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(f"{path.rstrip('/')}/part-*.csv")


def write_sorted(df: DataFrame, path: str, sort_key: Sequence[str], mode: str = "overwrite",
                 partitions: int | None = None) -> None:
    """Store a fact table range-partitioned and sorted by ``sort_key``, duplicates kept.

    Range partitioning gives each file a disjoint key range, and sorting
    within files makes Parquet's per-row-group min/max statistics tight,
    so a reader filtering on the leading key skips files and row groups.
    """
    ranged = df.repartitionByRange(partitions, *sort_key) if partitions else \
        df.repartitionByRange(*sort_key)
    ranged.sortWithinPartitions(*sort_key).write.mode(mode).parquet(path)


def write_bucketed(df: DataFrame, table: str, path: str, key: str) -> DataFrame:
    """Store ``df`` under ``path`` as catalog table ``table``, dealt into buckets by ``key`` and sorted by it.

    There are as many buckets as shuffle partitions, so a join or an aggregate
    on the key reads the table as it lies.
    """
    buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).mode("overwrite")
     .option("path", path).saveAsTable(table))
    return df.sparkSession.table(table)
