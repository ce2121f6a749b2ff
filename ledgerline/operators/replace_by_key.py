"""A replace-by-key table stored as Parquet.

The daily rollup target keeps, for each date, the row of the latest load
that contained it; running totals of streams keep the latest row of each
key in the same way. Stored files have no insertion order, so every load
carries an increasing ``load_seq`` and the visible table resolves on
read: per key, the row with the largest ``load_seq``.

Layout under the table's folder:

``loads/load_seq=<n>/``   the rows of load ``n``, written with dynamic
                          partition overwrite, so re-writing a load (a
                          retry, or a load cut short by a failure)
                          replaces exactly that load, whole.
``base/<id>/``            a compacted copy: one row per key.
``_log/``                 an append-only record of applied and rejected
                          loads and of compactions. Readers use the
                          newest compaction and the loads after it, so a
                          compaction becomes visible only once it is
                          complete. If a load it covers was applied or
                          rejected again since, readers go back to the
                          stored loads, which are kept.

A load is rejected whole when it has a NULL in a stored column or two
different rows for one date; identical repeated rows count once.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sources.storage import exists

LOG_SCHEMA = T.StructType([
    T.StructField("event", T.StringType()),
    T.StructField("load_seq", T.LongType()),
    T.StructField("detail", T.StringType()),
    T.StructField("recorded_at", T.TimestampType()),
])


#: A streamed table is compacted after so many micro-batches.
COMPACT_EVERY = 16

NULL_VALUE = "null value"
CONFLICT = "conflicting rows for one key"


def load_outcomes(batches: DataFrame, key: str, values: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Distinct rows of every load and one outcome row per load.

    Returns ``(rows, outcome)``: ``rows`` holds the distinct
    ``(load_seq, key, *values)``; ``outcome`` has ``load_seq`` and
    ``reason`` (NULL for a load that passes). Each load is checked with
    one aggregate, so no load's rows are collected.
    """
    cols = [key, *values]
    rows = batches.select("load_seq", *cols).distinct()
    any_null = F.greatest(*[F.col(c).isNull().cast("int") for c in cols]) == 1
    per_load = rows.groupBy("load_seq").agg(
        F.count_if(any_null).alias("null_rows"),
        F.count(key).alias("keyed_rows"),
        F.count_distinct(key).alias("keys"))
    reasons = F.concat_ws("; ", F.when(F.col("null_rows") > 0, F.lit(NULL_VALUE)),
                          F.when(F.col("keyed_rows") != F.col("keys"), F.lit(CONFLICT)))
    return rows, per_load.select("load_seq", F.nullif(reasons, F.lit("")).alias("reason"))


def validate_loads(batches: DataFrame, key: str, values: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split loads into accepted rows and rejected loads.

    Returns ``(accepted, rejected)``: ``accepted`` holds the distinct rows
    ``(load_seq, key, *values)`` of loads that pass, ``rejected`` one row
    per failing load with ``load_seq`` and ``reason``.
    """
    rows, outcome = load_outcomes(batches, key, values)
    accepted = rows.join(outcome.where(F.col("reason").isNull()).select("load_seq"), "load_seq")
    return accepted, outcome.where(F.col("reason").isNotNull())


def latest_per_key(rows: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """Per key (NULL is a key like any other), the values of the row with the largest ``load_seq``.

    ``max_by`` is an ordinary aggregate with a partial step, so a key
    loaded many times costs one buffer per task, not a sort of its rows.
    """
    picked = rows.groupBy(key).agg(
        F.max_by(F.struct(*values, "load_seq"), "load_seq").alias("__row"))
    return picked.select(key, *[F.col(f"__row.{c}").alias(c) for c in [*values, "load_seq"]])


class ReplaceByKeyTable:
    """A Parquet table where the latest load of a key replaces its earlier rows."""

    def __init__(self, spark: SparkSession, path: str, key: str, schema: T.StructType | str):
        """``schema`` lists the key and value columns; ``load_seq`` is added."""
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.values = [f.name for f in schema.fields if f.name != key]
        self.schema = T.StructType([*schema.fields, T.StructField("load_seq", T.LongType())])

    # Storage locations.
    @property
    def loads_path(self) -> str:
        return f"{self.path}/loads"

    @property
    def log_path(self) -> str:
        return f"{self.path}/_log"

    def log(self) -> DataFrame:
        """The table's record of applied and rejected loads and compactions."""
        if not exists(self.spark, self.log_path):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)

    def _record(self, entries: DataFrame) -> None:
        (entries.select([F.col(f.name).cast(f.dataType) for f in LOG_SCHEMA.fields])
         .coalesce(1).write.mode("append").parquet(self.log_path))

    def last_applied(self) -> int | None:
        """The largest load_seq recorded as applied or rejected, if any."""
        row = (self.log().where(F.col("event").isin("applied", "rejected"))
               .agg(F.max("load_seq")).first())
        return None if row is None else row[0]

    def applied_loads(self) -> DataFrame:
        """Loads whose latest recorded outcome is 'applied'.

        A load written but never recorded (a run stopped mid-write) stays
        invisible until it is applied again, and a load re-checked and
        rejected later stops being visible.
        """
        outcomes = (self.log().where(F.col("event").isin("applied", "rejected"))
                    .groupBy("load_seq").agg(F.max_by("event", "recorded_at").alias("event")))
        return outcomes.where(F.col("event") == "applied").select("load_seq")

    def rejected_loads(self) -> DataFrame:
        """Loads whose latest recorded outcome is 'rejected', with the reason."""
        outcomes = (self.log().where(F.col("event").isin("applied", "rejected")).groupBy("load_seq")
                    .agg(F.max_by(F.struct("event", "detail"), "recorded_at").alias("last")))
        return outcomes.where(F.col("last.event") == "rejected").select(
            "load_seq", F.col("last.detail").alias("reason"))

    def _current_base(self) -> tuple[str | None, int | None]:
        """The newest compacted copy and its last load, unless a load it covers has changed since."""
        log = self.log()
        row = (log.where(F.col("event") == "compacted")
               .orderBy(F.col("recorded_at").desc(), F.col("load_seq").desc()).first())
        if row is None:
            return None, None
        changed = log.where(F.col("event").isin("applied", "rejected") & (F.col("load_seq") <= row["load_seq"])
                            & (F.col("recorded_at") > F.lit(row["recorded_at"])))
        return (None, None) if changed.take(1) else (row["detail"], row["load_seq"])

    # Writing.
    def apply(self, batches: DataFrame) -> DataFrame:
        """Store every accepted load of ``batches`` and record the outcome.

        Loads are written together, each into its own partition, which
        gives the same visible table as applying them one at a time in
        ``load_seq`` order. The per-load outcome (one row per load) is
        computed once and cached for both the write and the record.
        Returns the rejected loads, read from the table's log.
        """
        now = dt.datetime.now(dt.timezone.utc)
        rows, outcome = load_outcomes(batches, self.key, self.values)
        outcome = outcome.persist()
        try:
            accepted = (rows.join(outcome.where(F.col("reason").isNull()).select("load_seq"),
                                  "load_seq")
                        .select(*[self.key, *self.values], "load_seq"))
            (accepted.repartition("load_seq").write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic")
             .partitionBy("load_seq").parquet(self.loads_path))
            self._record(outcome.select(
                F.when(F.col("reason").isNull(), F.lit("applied")).otherwise(F.lit("rejected"))
                .alias("event"),
                "load_seq", F.col("reason").alias("detail"),
                F.lit(now).alias("recorded_at")))
        finally:
            outcome.unpersist()
        return (self.log().where((F.col("event") == "rejected") & (F.col("recorded_at") == F.lit(now)))
                .select("load_seq", F.col("detail").alias("reason")))

    def upsert(self, rows: DataFrame, load_seq: int) -> None:
        """Store rows that are known to be good, one per key, as load ``load_seq``.

        Made for micro-batches, whose numbers rise: writing one again replaces
        it. The table is compacted every ``COMPACT_EVERY`` loads, before the
        new one is written, so readers see a bounded number of rows per key.
        """
        if load_seq and load_seq % COMPACT_EVERY == 0:
            self.compact()
        (rows.select(self.key, *self.values, F.lit(load_seq).cast("long").alias("load_seq"))
         .hint("rebalance").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("load_seq").parquet(self.loads_path))
        now = dt.datetime.now(dt.timezone.utc)
        self._record(self.spark.createDataFrame([("applied", load_seq, None, now)], LOG_SCHEMA))

    def resume(self, batches: DataFrame) -> DataFrame:
        """Apply only loads after the last one recorded; returns rejected loads.

        A load that was being written when a previous run stopped was never
        recorded, so it is applied again, whole.
        """
        last = self.last_applied()
        pending = batches if last is None else batches.where(F.col("load_seq") > F.lit(last))
        return self.apply(pending)

    # Reading.
    def stored_rows(self) -> DataFrame:
        """Rows readers consider: the current compacted copy and the loads after it."""
        base, through = self._current_base()
        schema = self.schema
        parts = []
        if base is not None:
            parts.append(self.spark.read.schema(schema).parquet(base))
        if exists(self.spark, self.loads_path):
            loads = self.spark.read.schema(schema).parquet(self.loads_path)
            loads = loads.join(self.applied_loads(), "load_seq", "left_semi")
            if through is not None:
                loads = loads.where(F.col("load_seq") > F.lit(through))
            parts.append(loads)
        if not parts:
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def visible(self) -> DataFrame:
        """What readers see: one row per key, from its latest load."""
        return latest_per_key(self.stored_rows(), self.key, self.values)

    def compact(self) -> DataFrame:
        """Write a new copy with one row per key, then switch readers to it.

        The copy goes to a new folder; the log entry that makes readers use
        it is appended only after the copy is complete, so readers of the
        old copy are never disturbed. Returns the compacted copy's rows.
        """
        target = f"{self.path}/base/{uuid.uuid4().hex}"
        now = dt.datetime.now(dt.timezone.utc)
        current = self.visible()
        current.sortWithinPartitions(self.key).write.parquet(target)
        compacted = self.spark.read.schema(self.schema).parquet(target)
        through = compacted.agg(F.max("load_seq")).first()[0]
        if through is not None:
            self._record(self.spark.createDataFrame([("compacted", through, target, now)], LOG_SCHEMA))
        return compacted
