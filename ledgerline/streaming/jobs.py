"""Streaming jobs.

Every job checkpoints its progress (and any aggregation state) under a
checkpoint folder, so a restart resumes after the last completed
micro-batch, and writes through ``foreachBatch`` into outputs keyed by
the batch id, so a micro-batch replayed after a failure overwrites its
own earlier output instead of adding to it. ``run_to_end`` drives a
query over everything available and stops, which is how these jobs run
as scheduled increments; the same queries can run continuously.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions import HALF_EVEN, exact_mean, exact_sum, money_double, normalized_category
from ledgerline.functions.calendar import hour_start
from ledgerline.operators.replace_by_key import CONFLICT, NULL_VALUE, ReplaceByKeyTable
from ledgerline.schemas import DAILY_ROLLUP, ROLLUP_BATCHES, TABLES
from ledgerline.sources.files import write_bucketed
from ledgerline.sources.storage import exists
from ledgerline.streaming.sources import ARRIVAL, PATH


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# Default trigger: process everything available, then stop. Pass, for
# example, ``{"processingTime": "1 minute"}`` to keep a query running.
AVAILABLE_NOW = {"availableNow": True}


def _start(stream: DataFrame, checkpoint: str, handler, name: str, mode: str = "update",
           trigger: dict | None = None) -> StreamingQuery:
    return (stream.writeStream.outputMode(mode).foreachBatch(handler)
            .option("checkpointLocation", checkpoint).queryName(name)
            .trigger(**(trigger or AVAILABLE_NOW)).start())


# Running aggregates kept in Spark's state store and upserted per batch, and the columns of their tables.

CATEGORY_COUNTS = "category string, event_count long"
LOG_COUNTS = "transaction_id string, log_count long"
STATUS_TOTALS = "payment_status string, order_count long, value_sum decimal(38,2)"

def category_counts_stream(logs: DataFrame, store: ReplaceByKeyTable, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Keep the row count per raw log category current."""
    counts = logs.groupBy("category").agg(F.count(F.lit(1)).alias("event_count"))
    return _start(counts, checkpoint, lambda df, bid: store.upsert(df, bid), "category_counts",
                  trigger=trigger)


def logs_per_transaction_stream(logs: DataFrame, store: ReplaceByKeyTable, checkpoint: str,
                                trigger: dict | None = None) -> StreamingQuery:
    """Keep the count of rows with a log id per non-NULL transaction id."""
    counts = (logs.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id")
              .agg(F.count("log_id").alias("log_count")))
    return _start(counts, checkpoint, lambda df, bid: store.upsert(df, bid), "logs_per_transaction",
                  trigger=trigger)


def order_status_totals_stream(orders: DataFrame, store: ReplaceByKeyTable, checkpoint: str,
                               trigger: dict | None = None) -> StreamingQuery:
    """Keep order count and exact order value per raw status."""
    totals = orders.groupBy("payment_status").agg(
        F.count(F.lit(1)).alias("order_count"), exact_sum("total_amount").alias("value_sum"))
    return _start(totals, checkpoint, lambda df, bid: store.upsert(df, bid), "order_status_totals",
                  trigger=trigger)


def order_status_totals(store: ReplaceByKeyTable) -> DataFrame:
    """The status report from the stream's current totals."""
    cur = store.visible()
    return cur.select("payment_status", "order_count",
                      money_double(F.col("value_sum"), HALF_EVEN).alias("total_sum"),
                      exact_mean(F.col("value_sum"), F.col("order_count"), HALF_EVEN)
                      .alias("avg_order_amount"))


def daily_rollup_stream(tx: DataFrame, store: ReplaceByKeyTable, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Upsert the rollup of every date a micro-batch touches, over all rows seen.

    The aggregation state holds exact partial sums per date; in update mode
    each micro-batch emits exactly the dates it touched, with their totals
    over everything seen so far. No watermark, so late rows for old dates
    always count.
    """
    partials = tx.groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("tx_count"), exact_sum("amount").alias("amount_sum"),
        F.count("amount").alias("amount_n"),
        F.count_if(F.col("is_fraud") == 1).alias("fraud_count"))

    def upsert(df: DataFrame, batch_id: int) -> None:
        store.upsert(df.select("transaction_date", "tx_count",
                              money_double(F.col("amount_sum")).alias("daily_total"),
                              exact_mean(F.col("amount_sum"), F.col("amount_n")).alias("daily_avg"),
                              "fraud_count"), batch_id)

    return _start(partials, checkpoint, upsert, "daily_rollup", trigger=trigger)


# Alerts: a stream-static anti join.

def orphan_log_alerts_stream(logs: DataFrame, tx: DataFrame, sink: str, checkpoint: str, ids_path: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Append an alert for every streamed log row whose transaction is unknown.

    The distinct transaction ids are written to ``ids_path`` once per start,
    bucketed by id, so a micro-batch reads them instead of the whole
    transaction table and shuffles only its own rows.
    """
    ids = tx.where(F.col("transaction_id").isNotNull()).select("transaction_id").distinct()
    known = write_bucketed(ids, f"transaction_ids_{uuid.uuid4().hex}", ids_path, "transaction_id")
    alerts = (logs.join(known, "transaction_id", "left_anti")
              .select("log_id", "transaction_id", "event_time", "category",
                      F.when(F.col("transaction_id").isNull(), F.lit("null_key"))
                      .otherwise(F.lit("unknown_transaction")).alias("reason")))
    return (alerts.writeStream.outputMode("append").format("parquet").option("path", sink)
            .option("checkpointLocation", checkpoint).queryName("orphan_log_alerts")
            .trigger(**(trigger or AVAILABLE_NOW)).start())


# Deduplication by id with the first arrival winning.

def log_dedup_stream(logs: DataFrame, out_path: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Pass each log row whose id is NULL or not seen before; drop re-deliveries.

    The state store keeps, for every id, where its first row lies: the
    micro-batch's time, then the arrival position. An id is new if all its
    rows so far came in the current micro-batch; only its first row's position
    leaves the state, and the rows themselves are read from the batch's files.
    So a micro-batch costs what its own rows cost, however many came before.
    Outputs are written per batch id.
    """
    columns = TABLES["tx_logs"].fieldNames()
    place = F.struct(F.current_timestamp().alias("batch_time"), *ARRIVAL, PATH)
    # Rows without an id have one entry a file, which tells that the file has some.
    nameless = F.when(F.col("log_id").isNull(), F.col(PATH)).alias("nameless")
    first = logs.select("log_id", nameless, place.alias("place")).groupBy("log_id", "nameless").agg(
        F.min("place").alias("first"), F.max("place.batch_time").alias("last_time"))

    def handle(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        fresh = df.where("first.batch_time = last_time").select(f"first.{PATH}", "first.__pos").persist()
        paths = [row[0] for row in fresh.select(PATH).distinct().collect()]
        passed = spark.createDataFrame([], TABLES["tx_logs"])
        if paths:
            rows = spark.read.schema(TABLES["tx_logs"]).parquet(*paths).select(
                *columns, F.col("_metadata.file_path").alias(PATH), F.col("_metadata.row_index").alias("__pos"))
            passed = rows.where("log_id IS NULL").unionByName(
                rows.where("log_id IS NOT NULL").join(fresh, [PATH, "__pos"], "left_semi")).select(*columns)
        _write_batch(passed, batch_id, out_path)
        fresh.unpersist()

    return _start(first, checkpoint, handle, "log_dedup", trigger=trigger)


def _write_batch(rows: DataFrame, batch_id: int, path: str) -> None:
    """Store a micro-batch's rows under its number; a repeated one replaces them."""
    (rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


# Payments for which no log arrives: a stream-stream outer join.

#: Days are counted from so long before 1970 that no date lies before the first watermark.
CLOCK_DAYS = 1_000_000
CLOSING_DAY = 5_000_000
#: A closing row is a payment without a date and a log without an id, both after all others. Its columns are
#: read and not written as constants, which Spark would leave out of the waiting rows it keeps.
CLOSING_ROWS = T.StructType([*TABLES["payment_tx"].fields, T.StructField("clock", T.TimestampType()),
                             T.StructField("logged_id", T.StringType())])
#: Lateness within which every date is in time, for streams that are closed at their end.
NEVER_LATE = f"{CLOCK_DAYS - 100_000} days"


def _clock(day: Column) -> Column:
    """An event time for the day with this number since 1970."""
    return F.timestamp_seconds((day.cast("long") + CLOCK_DAYS) * 86_400)


def unlogged_payments_stream(payments: DataFrame, logs: DataFrame, closing: str, out_path: str, checkpoint: str,
                             days: int = 7, lateness: str = NEVER_LATE, trigger: dict | None = None) -> StreamingQuery:
    """Append every payment without a log event within ``days`` days from its date on.

    The logs of an id count once a day, and payments join on id and on blocks
    of ten times ``days``, so a log stands in one block or two and a payment
    meets only near days, however many logs its id has. A payment waits in
    the state store until the watermark, ``lateness`` behind the newest rows of
    both streams, has passed its ``days``; if no log has come by then, it is
    written. Rows later than that count no more. ``close_streams`` ends the wait
    for all payments, so with the default lateness no row is ever late.
    Payments without a date are left out; those without an id are never logged.
    """
    spark, columns = payments.sparkSession, TABLES["payment_tx"].fieldNames()
    spark.createDataFrame([], CLOSING_ROWS).write.mode("append").parquet(closing)
    ends = spark.readStream.schema(CLOSING_ROWS).parquet(closing)

    def block(clock: str, earlier: int = 0) -> Column:
        return F.floor((F.unix_seconds(clock) / 86_400 - earlier) / (10 * days))

    waiting = payments.where("transaction_date IS NOT NULL").select(
        *columns, _clock(F.unix_date("transaction_date")).alias("clock")).union(ends.select(*columns, "clock"))
    waiting = waiting.withWatermark("clock", lateness).withColumn("block", block("clock"))
    logged = logs.where("transaction_id IS NOT NULL AND event_time IS NOT NULL").select(
        F.col("transaction_id").alias("logged_id"),
        _clock(F.floor(F.unix_seconds("event_time") / 86_400)).alias("logged_clock"))
    logged = logged.unionByName(ends.select("logged_id", F.col("clock").alias("logged_clock")))
    logged = logged.withWatermark("logged_clock", lateness).dropDuplicates(["logged_id", "logged_clock"])
    logged = logged.withColumn("logged_block", F.explode(F.array_distinct(F.array(
        block("logged_clock", days - 1), block("logged_clock")))))
    joined = waiting.join(logged, F.expr(
        "transaction_id = logged_id AND block = logged_block AND logged_clock >= clock "
        f"AND logged_clock < clock + INTERVAL {days} DAYS"), "left_outer")

    def write(df: DataFrame, batch_id: int) -> None:
        # Closing rows must reach the watermark, so they are left out here and not in the stream.
        _write_batch(df.where("transaction_date IS NOT NULL").select(*columns), batch_id, out_path)

    return _start(joined.where("logged_id IS NULL"), checkpoint, write, "unlogged_payments", mode="append", trigger=trigger)


def close_streams(spark: SparkSession, closing: str) -> None:
    """Tell the streams that watch ``closing`` that nothing more will come; they write out what waits when they run next."""
    row = spark.range(1).select(_clock(F.lit(CLOSING_DAY)).alias("clock"), F.lit("").alias("logged_id"))
    empty = spark.createDataFrame([], CLOSING_ROWS)
    empty.unionByName(row, allowMissingColumns=True).coalesce(1).write.mode("append").parquet(closing)


# Hourly windows with a per-row lateness rule.

HOUR_US = 3_600_000_000
WINDOW_PROGRESS = "batch_id long, max_us long, null_rows long, late_rows long, counted_rows long"
WINDOW_COUNTS = "hour_start timestamp, category string, event_count long"


def hourly_windows_stream(logs: DataFrame, root: str, checkpoint: str,
                          allowed_lateness_us: int = 2 * 24 * HOUR_US,
                          trigger: dict | None = None) -> StreamingQuery:
    """Count logs per UTC hour and normalised category, finalising windows after a lateness allowance.

    A row counts unless its event time is NULL or its hour window ends at
    or before ``M - allowed_lateness``, where ``M`` is the largest event
    time of all rows that arrived before it. ``M`` is a running maximum in
    arrival order: per micro-batch, rows are range-partitioned by arrival
    position, each partition's maximum is
    combined into a prefix over partitions (one value per partition), a
    running maximum inside each partition covers the rest, and the maximum
    of earlier batches is carried in the job's state folder. Windows whose
    end falls at or before ``M - allowed_lateness`` can no longer change;
    they are emitted to ``root/final`` and leave the open-window state.
    """
    final_path, state_path, meta_path = f"{root}/final", f"{root}/state", f"{root}/meta"

    def handle(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        prev = _previous_meta(spark, meta_path, batch_id)
        carried = prev["max_us"] if prev else None
        # Range partitioning on the arrival key makes every partition a
        # contiguous slice of arrival order, numbered in that order.
        rows = (df.select(F.unix_micros("event_time").alias("t"), "category", *ARRIVAL)
                .repartitionByRange(*ARRIVAL)
                .withColumn("__part", F.spark_partition_id()).persist())
        part_max = {r["__part"]: r["m"] for r in
                    rows.groupBy("__part").agg(F.max("t").alias("m")).collect()}
        prefix, running = [], carried
        for part in sorted(part_max):
            prefix.append((part, running))
            if part_max[part] is not None:
                running = part_max[part] if running is None else max(running, part_max[part])
        prefix_df = spark.createDataFrame(prefix, "__part int, before long")
        within = Window.partitionBy("__part").orderBy(*ARRIVAL).rowsBetween(
            Window.unboundedPreceding, -1)
        seen_before = F.greatest(F.col("before"), F.max("t").over(within))
        window_end = F.col("t") - F.pmod(F.col("t"), F.lit(HOUR_US)) + F.lit(HOUR_US)
        classified = (rows.join(F.broadcast(prefix_df), "__part", "left")
                  .withColumn("late", F.coalesce(
                      window_end <= seen_before - F.lit(allowed_lateness_us), F.lit(False))))
        counted = (classified.where(F.col("t").isNotNull() & ~F.col("late"))
                   .groupBy(hour_start(F.timestamp_micros("t")).alias("hour_start"),
                            normalized_category("category").alias("category"))
                   .agg(F.count(F.lit(1)).alias("event_count")))
        seen = classified.agg(F.count_if(F.col("t").isNull()), F.count_if("late"), F.count(F.lit(1))).first()
        null_rows, late_rows = (n + (prev[k] if prev else 0) for n, k in zip(seen, ("null_rows", "late_rows")))
        counted_rows = seen[2] - seen[0] - seen[1] + (prev["counted_rows"] if prev else 0)
        open_windows = counted
        if prev:
            earlier = spark.read.parquet(f"{state_path}/batch_id={prev['batch_id']}")
            open_windows = (earlier.unionByName(counted).groupBy("hour_start", "category")
                            .agg(F.sum("event_count").alias("event_count")))
        new_max = running
        if new_max is not None:
            horizon = F.timestamp_micros(F.lit(new_max - allowed_lateness_us - HOUR_US))
            done = F.col("hour_start") <= horizon
        else:
            done = F.lit(False)
        open_windows = open_windows.persist()
        open_windows.where(done).write.mode("overwrite").parquet(f"{final_path}/batch_id={batch_id}")
        open_windows.where(~done).write.mode("overwrite").parquet(f"{state_path}/batch_id={batch_id}")
        spark.createDataFrame([(batch_id, new_max, null_rows, late_rows, counted_rows)], WINDOW_PROGRESS) \
            .write.mode("overwrite").parquet(f"{meta_path}/batch_id={batch_id}")
        open_windows.unpersist()
        rows.unpersist()

    return _start(logs, checkpoint, handle, "hourly_windows", mode="append", trigger=trigger)


def _previous_meta(spark: SparkSession, meta_path: str, batch_id: int):
    """Progress after the micro-batch before this one; their numbers have no gaps."""
    path = f"{meta_path}/batch_id={batch_id - 1}"
    return spark.read.schema(WINDOW_PROGRESS).parquet(path).first().asDict() if exists(spark, path) else None


def _last_progress(spark: SparkSession, root: str):
    """Progress after the newest micro-batch, or None before the first."""
    if not exists(spark, f"{root}/meta"):
        return None
    return spark.read.schema(WINDOW_PROGRESS).parquet(f"{root}/meta").orderBy(F.col("batch_id").desc()).first()


def hourly_windows_result(spark: SparkSession, root: str) -> DataFrame:
    """Every window with a count: those finalised so far and those still open."""
    last = _last_progress(spark, root)
    if last is None:
        return spark.createDataFrame([], WINDOW_COUNTS)
    read = spark.read.schema(WINDOW_COUNTS)
    return read.parquet(f"{root}/final").select("hour_start", "category", "event_count").unionByName(
        read.parquet(f"{root}/state/batch_id={last['batch_id']}"))


def hourly_windows_dropped_count(spark: SparkSession, root: str) -> DataFrame:
    """One row: log rows without a time, rows too late for their window, and rows counted."""
    last = _last_progress(spark, root)
    counts = (last["null_rows"], last["late_rows"], last["counted_rows"]) if last else (0, 0, 0)
    return spark.createDataFrame([counts], "null_time_rows long, late_rows long, counted_rows long")


# Rollup loads applied as they arrive.

def rollup_batches_stream(batches: DataFrame, table: ReplaceByKeyTable, staging: str,
                          checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Apply delivered rollup loads to the replace-by-date table as their rows arrive.

    Rows are staged per load and micro-batch; every load the batch touched
    is then re-checked and re-applied whole from all its staged rows, so a load
    whose rows arrive over several batches ends up applied (or rejected)
    exactly as if it had arrived at once, and replaying a batch changes
    nothing.
    """
    columns = ROLLUP_BATCHES.fieldNames()

    def handle(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        rows = df.select(*columns)
        (rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("load_seq", "batch_id")
         .parquet(staging))
        # Staging is partitioned by load, so the join prunes the folders of loads that were not touched.
        staged = spark.read.schema(f"{ROLLUP_BATCHES.toDDL()}, batch_id long").parquet(staging)
        staged = (staged.where(F.col("batch_id") <= batch_id)
                  .join(rows.select("load_seq").distinct(), "load_seq", "left_semi").select(*columns))
        table.apply(staged)

    return _start(batches, checkpoint, handle, "rollup_batches", mode="append", trigger=trigger)


def rejections(table: ReplaceByKeyTable) -> DataFrame:
    """Rejected loads and why: a NULL value, conflicting rows for one date, or both."""
    return table.rejected_loads().select(
        "load_seq", F.contains("reason", F.lit(NULL_VALUE)).alias("has_null"),
        F.contains("reason", F.lit(CONFLICT)).alias("has_conflicting_date"))


ROLLUP_COLUMNS = DAILY_ROLLUP.fieldNames()


# DuckDB SQL giving the same final results, over tables named tx_logs and payment_tx.

LOGS_PER_TRANSACTION_STREAM_SQL = """
SELECT transaction_id, count(log_id) AS log_count FROM tx_logs
WHERE transaction_id IS NOT NULL GROUP BY transaction_id"""

ORPHAN_LOG_ALERTS_SQL = """
SELECT log_id, transaction_id, timezone('UTC', event_time) AS event_time, category,
       CASE WHEN transaction_id IS NULL THEN 'null_key' ELSE 'unknown_transaction' END AS reason
FROM tx_logs l
WHERE transaction_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM payment_tx t WHERE t.transaction_id = l.transaction_id)"""


UNLOGGED_PAYMENTS_SQL = """
SELECT * FROM payment_tx p
WHERE transaction_date IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM tx_logs l WHERE l.transaction_id = p.transaction_id
      AND timezone('UTC', l.event_time) >= p.transaction_date
      AND timezone('UTC', l.event_time) < p.transaction_date + INTERVAL 7 DAY)"""
