"""Reading the library's tables from a data folder and exposing them to SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in the data folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a Parquet table and conform it to its declared schema.

    Only the declared columns are selected, in declared order and type, so
    column pruning and filter pushdown reach the Parquet scan.
    """
    df = spark.read.parquet(table_path(root, name))
    schema = TABLES.get(name)
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def register_views(**frames: DataFrame) -> None:
    """Expose DataFrames to SQL under the given names (temporary views)."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)


def declare_table(spark: SparkSession, name: str, schema: StructType, path: str) -> str:
    """Make the Parquet files at ``path`` the contents of catalog table ``name``.

    An existing table is pointed at the new files; its earlier ones are left
    alone. Returns the full name, which a temporary view cannot hide.
    """
    full_name = f"spark_catalog.{spark.catalog.currentDatabase()}.{name}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {full_name} ({columns}) USING parquet LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {full_name} SET LOCATION '{path}'")
    spark.catalog.refreshTable(full_name)
    return full_name
