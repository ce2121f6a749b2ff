"""Transaction and log reports.

Every report keeps raw values: currencies are never converted or
normalised, repeated rows count each time, and NULL forms its own group.
Totals and means are exact decimal arithmetic rounded once, with halves
away from zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import exact_mean, exact_sum, money_double, month_of, month_start, weekday_of
from ledgerline.functions.duckdb_money import cents, half_up_mean, total
from ledgerline.operators.ranking import top_k

# Currencies the currency reports accept, matched exactly.
ACCEPTED_CURRENCIES = ("USD", "EUR", "RUB")


def _count_rows():
    return F.count(F.lit(1))


def _volume(total_name: str, avg_name: str | None = None):
    """Aggregates for a rounded total and, optionally, a rounded mean."""
    aggs = [exact_sum("amount").alias("__sum"), F.count("amount").alias("__n")]
    outs = [money_double(F.col("__sum")).alias(total_name)]
    if avg_name:
        outs.append(exact_mean(F.col("__sum"), F.col("__n")).alias(avg_name))
    return aggs, outs


def accepted_currency_transactions(tx: DataFrame,
                                   currencies: Sequence[str] = ACCEPTED_CURRENCIES) -> DataFrame:
    """Transaction rows whose currency is exactly one of ``currencies``."""
    return tx.where(F.col("currency").isin(list(currencies)))


def currency_totals(tx: DataFrame, currencies: Sequence[str] = ACCEPTED_CURRENCIES) -> DataFrame:
    """Count, total and mean amount per accepted currency, largest total first."""
    aggs, outs = _volume("total_amount", "avg_amount")
    return (accepted_currency_transactions(tx, currencies)
            .groupBy("currency").agg(_count_rows().alias("tx_count"), *aggs)
            .select("currency", "tx_count", *outs)
            .orderBy(F.col("total_amount").desc_nulls_last(), F.col("currency")))


def fraud_summary(tx: DataFrame) -> DataFrame:
    """Volume per raw fraud flag value, NULL and unexpected flags included."""
    aggs, outs = _volume("total_amount", "avg_check")
    return (tx.groupBy("is_fraud").agg(_count_rows().alias("tx_count"), *aggs)
            .select("is_fraud", "tx_count", *outs)
            .orderBy(F.col("is_fraud").asc_nulls_first()))


def daily_fraud_rollup(tx: DataFrame) -> DataFrame:
    """Per date: count, total, mean and rows flagged exactly 1 as fraud."""
    aggs, outs = _volume("daily_total", "daily_avg")
    return (tx.groupBy("transaction_date")
            .agg(_count_rows().alias("tx_count"), *aggs,
                 F.count_if(F.col("is_fraud") == 1).alias("fraud_count"))
            .select("transaction_date", "tx_count", *outs, "fraud_count")
            .orderBy(F.col("transaction_date").asc_nulls_first()))


def daily_transactions(tx: DataFrame) -> DataFrame:
    """Daily count, total and mean amount; days without rows are not filled."""
    return daily_fraud_rollup(tx).drop("fraud_count")


def month_weekday_totals(tx: DataFrame) -> DataFrame:
    """Count and total by month of year and weekday (Sunday = 1), years merged."""
    aggs, outs = _volume("total_amount")
    return (tx.groupBy(month_of("transaction_date").alias("tx_month"),
                       weekday_of("transaction_date").alias("day_of_week"))
            .agg(_count_rows().alias("tx_count"), *aggs)
            .select("tx_month", "day_of_week", "tx_count", *outs)
            .orderBy(F.col("tx_month").asc_nulls_first(), F.col("day_of_week").asc_nulls_first()))


def transaction_calendar_fields(tx: DataFrame) -> DataFrame:
    """Each transaction with the month and weekday its calendar report uses."""
    return tx.select(*tx.columns, month_of("transaction_date").alias("tx_month"),
                     weekday_of("transaction_date").alias("day_of_week"))


def monthly_currency_totals(tx: DataFrame,
                            currencies: Sequence[str] = ACCEPTED_CURRENCIES) -> DataFrame:
    """Monthly count, total and mean per accepted currency, years kept apart."""
    aggs, outs = _volume("total_amount", "avg_amount")
    return (accepted_currency_transactions(tx, currencies)
            .where(F.col("transaction_date").isNotNull())
            .groupBy(month_start("transaction_date").alias("month_start"), "currency")
            .agg(_count_rows().alias("tx_count"), *aggs)
            .select("month_start", "currency", "tx_count", *outs))


def currency_daily_totals(tx: DataFrame) -> DataFrame:
    """Daily count, total and fraud count per exact currency."""
    aggs, outs = _volume("total_amount")
    return (tx.groupBy("transaction_date", "currency")
            .agg(_count_rows().alias("tx_count"), *aggs,
                 F.count_if(F.col("is_fraud") == 1).alias("fraud_count"))
            .select("transaction_date", "currency", "tx_count", *outs, "fraud_count"))


def fraud_rate_by_currency(tx: DataFrame) -> DataFrame:
    """Share of fraudulent rows and of fraudulent amount per raw currency."""
    is_fraud = F.col("is_fraud") == 1
    grouped = tx.groupBy("currency").agg(
        _count_rows().alias("tx_count"),
        F.count_if(is_fraud).alias("fraud_count"),
        exact_sum(F.when(is_fraud, F.col("amount"))).alias("__fraud"),
        exact_sum("amount").alias("__total"))
    share = F.when(F.col("__total").isNull() | (F.col("__total") == 0), F.lit(None)).otherwise(
        F.col("__fraud").cast("double") / F.col("__total").cast("double"))
    return (grouped.select(
        "currency", "tx_count", "fraud_count",
        (F.col("fraud_count") / F.col("tx_count")).alias("fraud_rate"),
        money_double(F.col("__fraud")).alias("fraud_amount"),
        money_double(F.col("__total")).alias("total_amount"),
        share.alias("amount_share")))


def top_fraud_users(tx: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` users with the most fraudulent rows, with their fraud volume."""
    is_fraud = F.col("is_fraud") == 1
    users = (tx.where(F.col("user_id").isNotNull()).groupBy("user_id")
             .agg(_count_rows().alias("tx_count"), F.count_if(is_fraud).alias("fraud_count"),
                  exact_sum(F.when(is_fraud, F.col("amount"))).alias("__fraud"))
             .where(F.col("fraud_count") > 0)
             .select("user_id", "tx_count", "fraud_count",
                     money_double(F.col("__fraud")).alias("fraud_amount")))
    return top_k(users, [F.col("fraud_count").desc(), F.col("fraud_amount").desc_nulls_last(),
                         F.col("user_id").asc()], k)


def top_log_categories(logs: DataFrame, k: int | None = 10) -> DataFrame:
    """Most frequent raw log categories; every category when ``k`` is None."""
    counts = logs.groupBy("category").agg(_count_rows().alias("event_count"))
    return top_k(counts, [F.col("event_count").desc(), F.col("category").asc_nulls_last()], k)


def category_counts_all(logs: DataFrame) -> DataFrame:
    """Row count of every raw log category, with no limit."""
    return top_log_categories(logs, None)


def logs_per_transaction(tx: DataFrame, logs: DataFrame, k: int | None = 20) -> DataFrame:
    """Transactions with the most logs; ones without logs count 0 and can qualify.

    The left join of transactions to logs is computed without shipping
    log rows: logs are first counted per transaction id (a partial
    aggregate, so a transaction with millions of logs costs one row), and
    each (id, amount, currency) group's pair count is its number of
    transaction rows times its id's log count.
    """
    per_id = (logs.where(F.col("transaction_id").isNotNull())
              .groupBy("transaction_id").agg(F.count("log_id").alias("__logs")))
    groups = tx.groupBy("transaction_id", "amount", "currency").agg(_count_rows().alias("__rows"))
    counted = (groups.join(per_id, "transaction_id", "left")
               .select("transaction_id", "amount", "currency",
                       (F.col("__rows") * F.coalesce(F.col("__logs"), F.lit(0))).alias("log_count")))
    order = [F.col("log_count").desc(), F.col("transaction_id").asc_nulls_last(),
             F.col("amount").asc_nulls_last(), F.col("currency").asc_nulls_last()]
    return top_k(counted, order, k)


def logs_per_transaction_all(tx: DataFrame, logs: DataFrame) -> DataFrame:
    """Log count for every transaction group, no limit."""
    return logs_per_transaction(tx, logs, None)


def log_categories_by_fraud(tx: DataFrame, logs: DataFrame) -> DataFrame:
    """Matched (log, transaction) pairs per log category and fraud flag.

    Both sides are reduced to one row per (id, value) with a row count
    before the join, and pair counts are products of those counts, so the
    join moves a bounded number of rows per id however skewed the ids.
    """
    log_side = (logs.where(F.col("transaction_id").isNotNull())
                .groupBy("transaction_id", "category").agg(_count_rows().alias("__logs")))
    tx_side = (tx.where(F.col("transaction_id").isNotNull())
               .groupBy("transaction_id", "is_fraud").agg(_count_rows().alias("__txs")))
    return (log_side.join(tx_side, "transaction_id")
            .groupBy("category", "is_fraud")
            .agg(F.sum(F.col("__logs") * F.col("__txs")).alias("event_count"))
            .orderBy(F.col("is_fraud").desc_nulls_last(), F.col("event_count").desc(),
                     F.col("category").asc_nulls_last()))


def transactions_with_logs(tx: DataFrame, logs: DataFrame) -> DataFrame:
    """Every transaction row with each of its logs; transactions without logs kept once.

    The matching pairs come from an inner join, whose large partitions
    adaptive execution can split on either side, so a transaction with
    millions of logs is spread over many tasks; an outer join would gather
    them in one. Transactions without logs are found against distinct ids.
    """
    right = logs.where(F.col("transaction_id").isNotNull()).select(
        "transaction_id", "log_id", "event_time", "category", "message")
    without = tx.join(right.select("transaction_id").distinct(), "transaction_id", "left_anti")
    joined = tx.join(right, "transaction_id").unionByName(without, allowMissingColumns=True)
    return joined.select("transaction_id", "user_id", "amount", "currency", "transaction_date",
                         "is_fraud", "log_id", "event_time", "category", "message")


def payment_user_velocity(tx: DataFrame) -> DataFrame:
    """Per user and active day: count and total of that day, of 7 and 30 days, and earlier fraud.

    Rows are first reduced to one per user and date, so the windows sort at
    most as many rows per user as there are dates, however busy the user.
    """
    daily = (tx.where(F.col("user_id").isNotNull() & F.col("transaction_date").isNotNull())
             .groupBy("user_id", "transaction_date")
             .agg(_count_rows().alias("tx_count"), exact_sum("amount").alias("__sum"),
                  F.count_if(F.col("is_fraud") == 1).alias("__fraud")))
    by_day = Window.partitionBy("user_id").orderBy(F.unix_date("transaction_date"))
    week, month = by_day.rangeBetween(-6, 0), by_day.rangeBetween(-29, 0)
    earlier = by_day.rangeBetween(Window.unboundedPreceding, -1)
    return daily.select(
        "user_id", "transaction_date", "tx_count", money_double(F.col("__sum")).alias("total_amount"),
        F.sum("tx_count").over(week).alias("tx_count_7d"),
        money_double(F.sum("__sum").over(week)).alias("total_7d"),
        F.sum("tx_count").over(month).alias("tx_count_30d"),
        money_double(F.sum("__sum").over(month)).alias("total_30d"),
        F.coalesce(F.sum("__fraud").over(earlier), F.lit(0)).alias("prior_fraud_count"))


# DuckDB SQL giving the same results as the reports above, over tables named
# payment_tx and tx_logs.

CURRENCY_TOTALS_SQL = f"""
SELECT currency, count(*) AS tx_count, {total('amount')} AS total_amount,
       {half_up_mean('amount')} AS avg_amount
FROM payment_tx WHERE currency IN ('USD', 'EUR', 'RUB') GROUP BY currency
ORDER BY total_amount DESC NULLS LAST, currency"""

FRAUD_SUMMARY_SQL = f"""
SELECT is_fraud, count(*) AS tx_count, {total('amount')} AS total_amount,
       {half_up_mean('amount')} AS avg_check
FROM payment_tx GROUP BY is_fraud ORDER BY is_fraud NULLS FIRST"""

DAILY_FRAUD_ROLLUP_SQL = f"""
SELECT transaction_date, count(*) AS tx_count, {total('amount')} AS daily_total,
       {half_up_mean('amount')} AS daily_avg,
       count(*) FILTER (WHERE is_fraud = 1) AS fraud_count
FROM payment_tx GROUP BY transaction_date ORDER BY transaction_date NULLS FIRST"""

DAILY_TRANSACTIONS_SQL = f"""
SELECT transaction_date, count(*) AS tx_count, {total('amount')} AS daily_total,
       {half_up_mean('amount')} AS daily_avg
FROM payment_tx GROUP BY transaction_date ORDER BY transaction_date NULLS FIRST"""

MONTH_WEEKDAY_TOTALS_SQL = f"""
SELECT CAST(month(transaction_date) AS INTEGER) AS tx_month,
       CAST(dayofweek(transaction_date) + 1 AS INTEGER) AS day_of_week,
       count(*) AS tx_count, {total('amount')} AS total_amount
FROM payment_tx GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST"""

TRANSACTION_CALENDAR_FIELDS_SQL = """
SELECT *, CAST(month(transaction_date) AS INTEGER) AS tx_month,
       CAST(dayofweek(transaction_date) + 1 AS INTEGER) AS day_of_week
FROM payment_tx"""

ACCEPTED_CURRENCY_TRANSACTIONS_SQL = """
SELECT * FROM payment_tx WHERE currency IN ('USD', 'EUR', 'RUB')"""

MONTHLY_CURRENCY_TOTALS_SQL = f"""
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month_start, currency,
       count(*) AS tx_count, {total('amount')} AS total_amount,
       {half_up_mean('amount')} AS avg_amount
FROM payment_tx
WHERE transaction_date IS NOT NULL AND currency IN ('USD', 'EUR', 'RUB')
GROUP BY 1, 2 ORDER BY 1, 2"""

CURRENCY_DAILY_TOTALS_SQL = f"""
SELECT transaction_date, currency, count(*) AS tx_count, {total('amount')} AS total_amount,
       count(*) FILTER (WHERE is_fraud = 1) AS fraud_count
FROM payment_tx GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST"""

FRAUD_RATE_BY_CURRENCY_SQL = f"""
WITH g AS (
  SELECT currency, count(*) AS tx_count, count(*) FILTER (WHERE is_fraud = 1) AS fraud_count,
         sum(CASE WHEN is_fraud = 1 THEN {cents('amount')} END) AS fraud_cents,
         sum({cents('amount')}) AS total_cents
  FROM payment_tx GROUP BY currency)
SELECT currency, tx_count, fraud_count, CAST(fraud_count AS DOUBLE) / tx_count AS fraud_rate,
       CAST(fraud_cents AS DOUBLE) / 100 AS fraud_amount,
       CAST(total_cents AS DOUBLE) / 100 AS total_amount,
       CASE WHEN total_cents IS NULL OR total_cents = 0 THEN NULL
            ELSE (CAST(fraud_cents AS DOUBLE) / 100) / (CAST(total_cents AS DOUBLE) / 100) END
         AS amount_share
FROM g ORDER BY currency NULLS FIRST"""

TOP_FRAUD_USERS_SQL = f"""
SELECT user_id, count(*) AS tx_count, count(*) FILTER (WHERE is_fraud = 1) AS fraud_count,
       {total('CASE WHEN is_fraud = 1 THEN amount END')} AS fraud_amount
FROM payment_tx WHERE user_id IS NOT NULL GROUP BY user_id
HAVING count(*) FILTER (WHERE is_fraud = 1) > 0
ORDER BY fraud_count DESC, fraud_amount DESC NULLS LAST, user_id LIMIT 20"""

TOP_LOG_CATEGORIES_SQL = """
SELECT category, count(*) AS event_count FROM tx_logs GROUP BY category
ORDER BY event_count DESC, category NULLS LAST LIMIT 10"""

CATEGORY_COUNTS_ALL_SQL = """
SELECT category, count(*) AS event_count FROM tx_logs GROUP BY category
ORDER BY event_count DESC, category NULLS LAST"""

LOGS_PER_TRANSACTION_ALL_SQL = """
SELECT t.transaction_id, t.amount, t.currency, count(l.log_id) AS log_count
FROM payment_tx t LEFT JOIN tx_logs l ON t.transaction_id = l.transaction_id
GROUP BY t.transaction_id, t.amount, t.currency
ORDER BY log_count DESC, t.transaction_id NULLS LAST, t.amount NULLS LAST, t.currency NULLS LAST"""

LOGS_PER_TRANSACTION_SQL = LOGS_PER_TRANSACTION_ALL_SQL + " LIMIT 20"

LOG_CATEGORIES_BY_FRAUD_SQL = """
SELECT l.category, t.is_fraud, count(*) AS event_count
FROM tx_logs l JOIN payment_tx t ON l.transaction_id = t.transaction_id
GROUP BY l.category, t.is_fraud
ORDER BY t.is_fraud DESC NULLS LAST, event_count DESC, l.category NULLS LAST"""

TRANSACTIONS_WITH_LOGS_SQL = """
SELECT t.transaction_id, t.user_id, t.amount, t.currency, t.transaction_date, t.is_fraud,
       l.log_id, timezone('UTC', l.event_time) AS event_time, l.category, l.message
FROM payment_tx t LEFT JOIN tx_logs l ON t.transaction_id = l.transaction_id"""

PAYMENT_USER_VELOCITY_SQL = f"""
WITH d AS (SELECT user_id, transaction_date, count(*) AS n, sum({cents('amount')}) AS c,
                  count(*) FILTER (WHERE is_fraud = 1) AS fraud
           FROM payment_tx WHERE user_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY 1, 2)
SELECT a.user_id, a.transaction_date, a.n AS tx_count, CAST(a.c AS DOUBLE) / 100 AS total_amount,
       sum(b.n) FILTER (WHERE b.transaction_date > a.transaction_date - 7)::BIGINT AS tx_count_7d,
       CAST(sum(b.c) FILTER (WHERE b.transaction_date > a.transaction_date - 7) AS DOUBLE) / 100 AS total_7d,
       sum(b.n) FILTER (WHERE b.transaction_date > a.transaction_date - 30)::BIGINT AS tx_count_30d,
       CAST(sum(b.c) FILTER (WHERE b.transaction_date > a.transaction_date - 30) AS DOUBLE) / 100 AS total_30d,
       coalesce(sum(b.fraud) FILTER (WHERE b.transaction_date < a.transaction_date), 0)::BIGINT
         AS prior_fraud_count
FROM d a JOIN d b ON a.user_id = b.user_id AND b.transaction_date <= a.transaction_date
GROUP BY a.user_id, a.transaction_date, a.n, a.c"""
