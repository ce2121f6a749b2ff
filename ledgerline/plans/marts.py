"""Publishing the transaction marts.

Four reports are written as single-file Parquet marts, each replacing
its earlier content: the currency totals, the fraud summary, the daily
series and the full category counts (every category, no limit).

The three transaction marts come from one pass over the transactions:
rows are first reduced to one row per (currency, fraud flag, date) with
a row count, an exact decimal sum and a count of amounts. Exact sums are
mergeable, so each report re-aggregates that small table and gets the
same values as from the raw rows; the big table is scanned once and
nothing large is cached.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import exact_mean, exact_sum, money_double
from ledgerline.plans.transactions import ACCEPTED_CURRENCIES, category_counts_all
from ledgerline.sources.files import write_parquet

MARTS = ("agg_currency", "agg_fraud", "agg_daily", "agg_top_categories")


def _rollup(parts: DataFrame, key: str, total: str, mean: str) -> DataFrame:
    merged = parts.groupBy(key).agg(F.sum("n").alias("tx_count"), F.sum("s").alias("__s"),
                                    F.sum("k").alias("__k"))
    return merged.select(key, "tx_count", money_double(F.col("__s")).alias(total),
                         exact_mean(F.col("__s"), F.col("__k")).alias(mean))


def transaction_parts(tx: DataFrame) -> DataFrame:
    """Row count, exact amount sum and amount count per (currency, fraud flag, date).

    Its size is bounded by currencies x flag values x dates, not by the
    number of transactions.
    """
    return tx.groupBy("currency", "is_fraud", "transaction_date").agg(
        F.count(F.lit(1)).alias("n"), exact_sum("amount").alias("s"), F.count("amount").alias("k"))


def transaction_marts(parts: DataFrame) -> dict[str, DataFrame]:
    """The currency, fraud and daily reports re-aggregated from ``transaction_parts``."""
    return {
        "agg_currency": _rollup(parts.where(F.col("currency").isin(list(ACCEPTED_CURRENCIES))),
                                "currency", "total_amount", "avg_amount")
        .orderBy(F.col("total_amount").desc_nulls_last(), F.col("currency")),
        "agg_fraud": _rollup(parts, "is_fraud", "total_amount", "avg_check")
        .orderBy(F.col("is_fraud").asc_nulls_first()),
        "agg_daily": _rollup(parts, "transaction_date", "daily_total", "daily_avg")
        .orderBy(F.col("transaction_date").asc_nulls_first()),
    }


def publish_transaction_marts(spark: SparkSession, tx: DataFrame, logs: DataFrame,
                              root: str) -> DataFrame:
    """Write the four marts under ``root``; return each mart's name and stored row count."""
    parts = transaction_parts(tx).persist()
    try:
        reports = transaction_marts(parts)
        reports["agg_top_categories"] = category_counts_all(logs)
        # The four writes are independent Spark jobs; submitting them together
        # lets the scan of the logs overlap the small transaction marts.
        with ThreadPoolExecutor(max_workers=len(MARTS)) as pool:
            pending = [pool.submit(write_parquet, reports[name], f"{root.rstrip('/')}/{name}", True)
                       for name in MARTS]
            for job in pending:
                job.result()
    finally:
        parts.unpersist()
    counts = None
    for name in MARTS:
        one = (spark.read.parquet(f"{root.rstrip('/')}/{name}")
               .agg(F.count(F.lit(1)).alias("row_count"))
               .select(F.lit(name).alias("mart"), "row_count"))
        counts = one if counts is None else counts.unionByName(one)
    return counts
