"""The transaction reports as SQL text over the ``transactions_v2`` and ``logs_v2`` views.

Analysts can run these statements directly with ``spark.sql``. They use
the same exact arithmetic as the DataFrame forms: money is summed as
``DECIMAL``, and a mean is taken in whole cents with integer division
(``div``), rounding halves away from zero once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import transactions as tx_reports
from ledgerline.sources.tables import register_views

# Exact money in Spark SQL: total and half-up mean of ``amount``.
_SUM = "sum(CAST(amount AS DECIMAL(28,2)))"
TOTAL = f"CAST(round({_SUM}, 2) AS DOUBLE)"
MEAN = (f"CASE WHEN count(amount) = 0 THEN NULL ELSE "
        f"sign({_SUM}) * ((abs({_SUM}) * 200 + count(amount)) div (2 * count(amount))) / 100 END")

REPORT_SQL = {
    "currency_totals": f"""
        SELECT currency, count(*) AS tx_count, {TOTAL} AS total_amount, {MEAN} AS avg_amount
        FROM transactions_v2 WHERE currency IN ('USD', 'EUR', 'RUB')
        GROUP BY currency ORDER BY total_amount DESC NULLS LAST, currency""",
    "fraud_summary": f"""
        SELECT is_fraud, count(*) AS tx_count, {TOTAL} AS total_amount, {MEAN} AS avg_check
        FROM transactions_v2 GROUP BY is_fraud ORDER BY is_fraud NULLS FIRST""",
    "daily_transactions": f"""
        SELECT transaction_date, count(*) AS tx_count, {TOTAL} AS daily_total, {MEAN} AS daily_avg
        FROM transactions_v2 GROUP BY transaction_date ORDER BY transaction_date NULLS FIRST""",
    "month_weekday_totals": f"""
        SELECT month(transaction_date) AS tx_month, dayofweek(transaction_date) AS day_of_week,
               count(*) AS tx_count, {TOTAL} AS total_amount
        FROM transactions_v2 GROUP BY month(transaction_date), dayofweek(transaction_date)
        ORDER BY tx_month NULLS FIRST, day_of_week NULLS FIRST""",
    "logs_per_transaction": """
        WITH logged AS (
            SELECT transaction_id, count(log_id) AS logs FROM logs_v2 GROUP BY transaction_id),
        booked AS (
            SELECT transaction_id, amount, currency, count(*) AS bookings FROM transactions_v2
            GROUP BY transaction_id, amount, currency)
        SELECT transaction_id, amount, currency, bookings * coalesce(logs, 0) AS log_count
        FROM booked LEFT JOIN logged USING (transaction_id)
        ORDER BY log_count DESC, transaction_id NULLS LAST, amount NULLS LAST, currency NULLS LAST
        LIMIT 20""",
    "top_log_categories": """
        SELECT category, count(*) AS event_count FROM logs_v2 GROUP BY category
        ORDER BY event_count DESC, category NULLS LAST LIMIT 10""",
    "log_categories_by_fraud": """
        WITH logged AS (
            SELECT transaction_id, category, count(*) AS logs FROM logs_v2
            GROUP BY transaction_id, category),
        flagged AS (
            SELECT transaction_id, is_fraud, count(*) AS bookings FROM transactions_v2
            GROUP BY transaction_id, is_fraud)
        SELECT category, is_fraud, sum(logs * bookings) AS event_count
        FROM logged JOIN flagged USING (transaction_id) GROUP BY category, is_fraud
        ORDER BY is_fraud DESC NULLS LAST, event_count DESC, category NULLS LAST""",
}


def _direct_forms(tx: DataFrame, logs: DataFrame) -> dict[str, DataFrame]:
    return {
        "currency_totals": tx_reports.currency_totals(tx),
        "fraud_summary": tx_reports.fraud_summary(tx),
        "daily_transactions": tx_reports.daily_transactions(tx),
        "month_weekday_totals": tx_reports.month_weekday_totals(tx),
        "logs_per_transaction": tx_reports.logs_per_transaction(tx, logs),
        "top_log_categories": tx_reports.top_log_categories(logs),
        "log_categories_by_fraud": tx_reports.log_categories_by_fraud(tx, logs),
    }


def compare_rows(name: str, candidate: DataFrame, expected: DataFrame) -> DataFrame:
    """One row: the candidate's row count and whether both hold the same multiset of rows.

    Rows of both sides are tagged +1 and -1 and summed per distinct row
    (NULLs equal), so each side's plan runs once and the comparison is a
    single aggregate.
    """
    cols = expected.columns
    tagged = (candidate.toDF(*cols).withColumn("__side", F.lit(1))
              .unionByName(expected.withColumn("__side", F.lit(-1))))
    per_row = tagged.groupBy(*cols).agg(F.sum("__side").alias("__d"),
                                       F.count_if(F.col("__side") == 1).alias("__c"))
    return per_row.agg(F.lit(name).alias("report"),
                       F.coalesce(F.sum("__c"), F.lit(0)).cast("long").alias("row_count"),
                       (F.count_if(F.col("__d") != 0) == 0).alias("same_rows"))


def sql_report_views(spark: SparkSession, tx: DataFrame, logs: DataFrame) -> DataFrame:
    """Register the views, run each report's SQL text and compare it with its direct form."""
    register_views(transactions_v2=tx, logs_v2=logs)
    out = None
    for name, direct in _direct_forms(tx, logs).items():
        one = compare_rows(name, spark.sql(REPORT_SQL[name]), direct)
        out = one if out is None else out.unionByName(one)
    return out
