"""Log activity and log integrity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import hour_start, normalized_category
from ledgerline.session import stored


def deduplicated_logs(logs: DataFrame) -> DataFrame:
    """Distinct log rows over all five columns, NULLs equal."""
    return logs.distinct()


def transaction_log_timeline(logs: DataFrame) -> DataFrame:
    """Per transaction id in the logs: first and last event, span, count and categories."""
    grouped = (logs.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("log_count"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        F.count_distinct("category").alias("distinct_categories"),
        F.count_if(normalized_category("category") == "error").alias("error_count")))
    span = F.floor((F.unix_micros("last_event") - F.unix_micros("first_event")) / F.lit(1_000_000))
    return grouped.select("transaction_id", "log_count", "first_event", "last_event",
                          span.cast("long").alias("span_seconds"), "distinct_categories",
                          "error_count")


def hourly_log_activity(logs: DataFrame) -> DataFrame:
    """Log rows and distinct transactions per UTC hour and normalised category."""
    return (logs.where(F.col("event_time").isNotNull())
            .groupBy(hour_start("event_time").alias("hour_start"),
                     normalized_category("category").alias("category"))
            .agg(F.count(F.lit(1)).alias("event_count"),
                 F.count_distinct("transaction_id").alias("distinct_transactions")))


def chargeback_lag(logs: DataFrame) -> DataFrame:
    """Per transaction with a chargeback log: its first event, first chargeback and the hours between.

    Chargebacks close the fraud loop; the lag from a transaction's first
    logged event to its first chargeback shows how long fraud stays
    undetected.
    """
    is_chargeback = normalized_category("category") == "chargeback"
    per_tx = (logs.where(F.col("transaction_id").isNotNull() & F.col("event_time").isNotNull())
              .groupBy("transaction_id").agg(
                  F.count(F.lit(1)).alias("log_count"),
                  F.min("event_time").alias("first_event"),
                  F.min(F.when(is_chargeback, F.col("event_time"))).alias("first_chargeback")))
    lag = (F.unix_micros("first_chargeback") - F.unix_micros("first_event")) / F.lit(3.6e9)
    return (per_tx.where(F.col("first_chargeback").isNotNull())
            .select("transaction_id", "log_count", "first_event", "first_chargeback",
                    lag.alias("hours_to_chargeback")))


def orphan_logs(tx: DataFrame, logs: DataFrame) -> DataFrame:
    """Per category: logs with a NULL transaction id or one no transaction has.

    Logs are first reduced to (id, category) counts, so the anti join
    against the transaction ids moves one row per id and category.
    """
    per_id = logs.groupBy("transaction_id", "category").agg(F.count(F.lit(1)).alias("__rows"))
    known = tx.where(F.col("transaction_id").isNotNull()).select("transaction_id").distinct()
    orphans = per_id.join(known, "transaction_id", "left_anti")
    null_key = F.col("transaction_id").isNull()
    return (orphans.groupBy("category").agg(
        F.sum(F.when(null_key, F.col("__rows")).otherwise(0)).alias("null_key_count"),
        F.sum(F.when(~null_key, F.col("__rows")).otherwise(0)).alias("unmatched_count"),
        F.count("transaction_id").alias("distinct_unmatched_ids")))


def log_event_transitions(logs: DataFrame) -> DataFrame:
    """Per pair of categories that follow each other within a transaction: how often and how soon.

    Repeated rows count once. Events are put in order within each day of a
    transaction, and then the days' last and first events are linked, so a
    transaction with a large share of all logs is spread over many tasks.
    """
    order = ["event_time", "log_id", "category"]
    # Messages only tell repeated rows apart, so their digests travel instead.
    events = (logs.where(F.col("transaction_id").isNotNull() & F.col("event_time").isNotNull())
              .select("transaction_id", *order, F.sha2("message", 256).alias("digest"),
                      F.floor(F.unix_seconds("event_time") / 86400).alias("day"))
              .repartition("transaction_id", "day").distinct())
    in_day = Window.partitionBy("transaction_id", "day").orderBy(*order)
    following = F.struct("event_time", "category")
    events = stored(events.select("transaction_id", *order, F.lead(following).over(in_day).alias("next"),
                                  F.lag(F.lit(True)).over(in_day).isNull().alias("is_first")), "log_transitions")
    within = events.where(F.col("next").isNotNull())
    is_last = F.col("next").isNull()
    edges = events.where(F.col("is_first") | is_last).withColumn("is_last", is_last)
    over_days = Window.partitionBy("transaction_id").orderBy(*order, "is_last")
    between = (edges.withColumn("next", F.lead(following).over(over_days))
               .where(F.col("is_last") & F.col("next").isNotNull()).drop("is_last"))
    gap = F.unix_micros("next.event_time") - F.unix_micros("event_time")
    per_tx = within.unionByName(between).groupBy(
        F.col("category").alias("from_category"), F.col("next.category").alias("to_category"),
        "transaction_id").agg(F.count(F.lit(1)).alias("steps"), F.sum(gap).alias("micros"))
    return per_tx.groupBy("from_category", "to_category").agg(
        F.sum("steps").alias("transition_count"), F.count(F.lit(1)).alias("transaction_count"),
        (F.sum(F.col("micros").cast("decimal(20,0)")).cast("double") / F.sum("steps") / 1e6).alias("avg_seconds"))


def log_sessions(logs: DataFrame, idle_minutes: int = 30) -> DataFrame:
    """Bursts of a transaction's events, split where it is silent for more than ``idle_minutes``.

    Events are first joined to runs within each day, so the days of one busy
    transaction are spread over tasks; what is left, a few dozen runs a day at
    most, is then joined across midnight. Rows without a transaction id or a
    time are left out.
    """
    idle = F.lit(idle_minutes * 60_000_000)

    def starts(time: Column, before: Column) -> Column:
        return F.coalesce(F.unix_micros(time) - F.unix_micros(before) > idle, F.lit(True)).cast("long")

    error = F.coalesce(normalized_category("category") == "error", F.lit(False))
    events = (logs.where("transaction_id IS NOT NULL AND event_time IS NOT NULL").groupBy("transaction_id", "event_time")
              .agg(F.count(F.lit(1)).alias("events"), F.count_if(error).alias("errors"))
              .withColumn("day", F.to_date("event_time")))
    within_day = Window.partitionBy("transaction_id", "day").orderBy("event_time")
    runs = events.withColumn("starts", starts(F.col("event_time"), F.lag("event_time").over(within_day)))
    runs = (runs.withColumn("run", F.sum("starts").over(within_day)).groupBy("transaction_id", "day", "run")
            .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"),
                 F.sum("events").alias("events"), F.sum("errors").alias("errors")))
    over_days = Window.partitionBy("transaction_id").orderBy("first")
    sessions = runs.withColumn("starts", starts(F.col("first"), F.lag("last").over(over_days)))
    return (sessions.withColumn("session_no", F.sum("starts").over(over_days)).groupBy("transaction_id", "session_no")
            .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"),
                 F.sum("events").alias("event_count"), F.sum("errors").alias("error_count")))


# DuckDB SQL giving the same results, over tables named payment_tx and tx_logs.

LOG_SESSIONS_SQL = """
WITH e AS (SELECT *, lag(event_time) OVER w AS before FROM tx_logs
           WHERE transaction_id IS NOT NULL AND event_time IS NOT NULL
           WINDOW w AS (PARTITION BY transaction_id ORDER BY event_time)),
     s AS (SELECT *, sum(CASE WHEN before IS NULL OR event_time - before > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY transaction_id ORDER BY event_time) AS session_no FROM e)
SELECT transaction_id, session_no, timezone('UTC', min(event_time)) AS session_start,
       timezone('UTC', max(event_time)) AS session_end, count(*) AS event_count,
       count(*) FILTER (WHERE lower(trim(category)) = 'error') AS error_count
FROM s GROUP BY 1, 2"""

DEDUPLICATED_LOGS_SQL = """
SELECT DISTINCT log_id, transaction_id, timezone('UTC', event_time) AS event_time, category, message
FROM tx_logs"""

TRANSACTION_LOG_TIMELINE_SQL = """
SELECT transaction_id, count(*) AS log_count,
       timezone('UTC', min(event_time)) AS first_event, timezone('UTC', max(event_time)) AS last_event,
       (epoch_us(max(event_time)) - epoch_us(min(event_time))) // 1000000 AS span_seconds,
       count(DISTINCT category) AS distinct_categories,
       count(*) FILTER (WHERE lower(trim(category)) = 'error') AS error_count
FROM tx_logs WHERE transaction_id IS NOT NULL GROUP BY transaction_id"""

HOURLY_LOG_ACTIVITY_SQL = """
SELECT date_trunc('hour', timezone('UTC', event_time)) AS hour_start,
       lower(trim(category)) AS category, count(*) AS event_count,
       count(DISTINCT transaction_id) AS distinct_transactions
FROM tx_logs WHERE event_time IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2 NULLS FIRST"""

ORPHAN_LOGS_SQL = """
SELECT category,
       count(*) FILTER (WHERE transaction_id IS NULL) AS null_key_count,
       count(*) FILTER (WHERE transaction_id IS NOT NULL) AS unmatched_count,
       count(DISTINCT transaction_id) AS distinct_unmatched_ids
FROM tx_logs l
WHERE transaction_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM payment_tx t WHERE t.transaction_id = l.transaction_id)
GROUP BY category ORDER BY category NULLS FIRST"""

CHARGEBACK_LAG_SQL = """
SELECT transaction_id, count(*) AS log_count, timezone('UTC', min(event_time)) AS first_event,
       timezone('UTC', min(event_time) FILTER (WHERE lower(trim(category)) = 'chargeback'))
         AS first_chargeback,
       (epoch_us(min(event_time) FILTER (WHERE lower(trim(category)) = 'chargeback'))
        - epoch_us(min(event_time))) / 3.6e9 AS hours_to_chargeback
FROM tx_logs WHERE transaction_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY transaction_id
HAVING count(*) FILTER (WHERE lower(trim(category)) = 'chargeback') > 0"""

LOG_EVENT_TRANSITIONS_SQL = """
WITH e AS (SELECT DISTINCT * FROM tx_logs WHERE transaction_id IS NOT NULL AND event_time IS NOT NULL),
     s AS (SELECT transaction_id, category AS from_category, event_time,
                  lead(category) OVER w AS to_category, lead(event_time) OVER w AS next_time
           FROM e WINDOW w AS (PARTITION BY transaction_id
                               ORDER BY event_time, log_id NULLS FIRST, category NULLS FIRST))
SELECT from_category, to_category, count(*) AS transition_count,
       count(DISTINCT transaction_id) AS transaction_count,
       avg(epoch_us(next_time) - epoch_us(event_time)) / 1e6 AS avg_seconds
FROM s WHERE next_time IS NOT NULL GROUP BY 1, 2"""
