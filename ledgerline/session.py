"""Session helpers: a sensible local or cluster session and shared work folders."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job benefits from: adaptive execution re-plans joins and
# coalesces small shuffle partitions at runtime, and the UTC session zone
# makes date and hour arithmetic independent of the machine.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


# Settings for a large cluster (thousands of cores, tens of terabytes per
# job). The shuffle partition count is an upper bound that adaptive
# execution coalesces down to the advisory size; 256 MB input splits and
# shuffle partitions keep task counts manageable without spilling; the
# RocksDB state store keeps streaming state (per-transaction counts grow
# with the data) off the JVM heap.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "ledgerline",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster-shared folder for intermediate tables and checkpoints.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder). When neither is set, the SQL warehouse folder serves a local
    session, and a cluster whose warehouse is on shared storage; a warehouse
    on the machine's own disk, which executors cannot see, is refused there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    root = spark.conf.get("spark.sql.warehouse.dir")
    local = re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master)
    if not local and re.match(r"(file:|/)", root):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return root.rstrip("/") + "/_ledgerline"


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/work/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder in the shared work area and read it back.

    Later jobs then start from files that every executor can read, so lost
    executors cost a re-read instead of the whole lineage.
    """
    path = new_work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
