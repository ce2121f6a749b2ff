"""Tables read as streams, in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.schemas import TABLES
from ledgerline.sources.storage import is_folder, total_bytes
from ledgerline.sources.tables import table_path

# Columns giving each streamed row's arrival position: files in order of
# their modification time and name, rows in file order.
ARRIVAL = ["__file_time", "__file", "__pos"]
PATH = "__path"


def table_stream(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None, batches: int | None = None) -> DataFrame:
    """Stream table ``name`` of the data folder ``folder`` with arrival-position columns and the file's path.

    The table is the folder ``<name>.parquet``, or else all files in
    ``folder`` that are called ``<name>*.parquet``. With ``batches``, what is
    there now comes in about so many micro-batches of whole files.
    """
    path = table_path(folder, name)
    schema = TABLES.get(name) or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if batches:
        reader = reader.option("maxBytesPerTrigger", total_bytes(spark, path) // batches + 1)
    if not is_folder(spark, path):
        reader, path = reader.option("pathGlobFilter", f"{name}*.parquet"), folder
    return reader.parquet(path).select(
        *[F.col(f"`{c}`") for c in schema.fieldNames()],
        F.col("_metadata.file_modification_time").alias("__file_time"),
        F.col("_metadata.file_name").alias("__file"),
        F.col("_metadata.row_index").alias("__pos"), F.col("_metadata.file_path").alias(PATH))
