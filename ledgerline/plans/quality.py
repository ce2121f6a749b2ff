"""Data checks on loaded tables: duplicates, broken fields and table profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import exact_sum, money_double
from ledgerline.functions.duckdb_money import total
from ledgerline.operators.dedup import row_versions
from ledgerline.plans.transactions import ACCEPTED_CURRENCIES


def deduplicated_transactions(tx: DataFrame) -> DataFrame:
    """Distinct transaction rows over all six columns, NULLs equal."""
    return tx.distinct()


def duplicate_transactions(tx: DataFrame) -> DataFrame:
    """Transaction ids on two or more rows, telling exact repeats from re-sends.

    Whole rows are first collapsed to distinct versions with a copy count,
    so a burst of identical copies becomes one row before it is grouped by
    id.
    """
    versions = row_versions(tx.where(F.col("transaction_id").isNotNull()))
    return (versions.groupBy("transaction_id")
            .agg(F.sum("copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_versions"))
            .where(F.col("row_count") >= 2)
            .select("transaction_id", "row_count", "distinct_versions",
                    (F.col("distinct_versions") > 1).alias("conflicting")))


def transaction_quality_report(tx: DataFrame,
                               currencies: Sequence[str] = ACCEPTED_CURRENCIES) -> DataFrame:
    """Rows failing each basic check, with the table's row count, in one pass."""
    c = F.col
    checks = {
        "null_transaction_id": c("transaction_id").isNull(),
        "null_user_id": c("user_id").isNull(),
        "null_amount": c("amount").isNull(),
        "negative_amount": c("amount") < 0,
        "null_currency": c("currency").isNull(),
        "unlisted_currency": c("currency").isNotNull() & ~c("currency").isin(list(currencies)),
        "null_date": c("transaction_date").isNull(),
        "null_fraud_flag": c("is_fraud").isNull(),
        "unknown_fraud_flag": c("is_fraud").isNotNull() & ~c("is_fraud").isin(0, 1),
    }
    counts = tx.agg(F.count(F.lit(1)).alias("total"),
                    *[F.count_if(cond).alias(name) for name, cond in checks.items()])
    rows = F.explode(F.array(*[F.struct(F.lit(name).alias("check_name"), F.col(name).alias("failed"))
                               for name in checks]))
    return counts.select(rows.alias("r"), "total").select("r.check_name", "r.failed", "total")


def normalized_currency(c="currency"):
    """Currency code trimmed of white space (Unicode included) and upper-cased."""
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(F.regexp_replace(col, r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))


def currency_variants(tx: DataFrame, currencies: Sequence[str] = ACCEPTED_CURRENCIES) -> DataFrame:
    """Per raw currency value: its normalised code, rows, total, and whether reports accept it.

    The currency reports match codes exactly, so variants such as 'usd' or
    ' EUR' fall out of them; this shows how much volume that is.
    """
    return (tx.where(F.col("currency").isNotNull())
            .groupBy("currency").agg(F.count(F.lit(1)).alias("tx_count"),
                                     exact_sum("amount").alias("__sum"))
            .select(normalized_currency("currency").alias("normalized_currency"),
                    F.col("currency").alias("raw_currency"), "tx_count",
                    money_double(F.col("__sum")).alias("total_amount"),
                    F.col("currency").isin(list(currencies)).alias("accepted_as_is"))
            .orderBy("normalized_currency", "raw_currency"))


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: name, Spark type name, 1-based position and row count.

    The schema is metadata; the row count is one aggregate over the table,
    exploded into one row per column.
    """
    columns = [F.struct(F.lit(f.name).alias("column_name"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.lit(i).cast("int").alias("ordinal"))
               for i, f in enumerate(df.schema.fields, start=1)]
    return (df.agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.explode(F.array(*columns)).alias("c"), "row_count")
            .select("c.column_name", "c.data_type", "c.ordinal", "row_count"))


# DuckDB SQL giving the same results, over the table named payment_tx.

DEDUPLICATED_TRANSACTIONS_SQL = "SELECT DISTINCT * FROM payment_tx"

DUPLICATE_TRANSACTIONS_SQL = """
WITH v AS (
  SELECT transaction_id, count(*) AS copies FROM payment_tx
  WHERE transaction_id IS NOT NULL
  GROUP BY transaction_id, user_id, amount, currency, transaction_date, is_fraud)
SELECT transaction_id, sum(copies)::BIGINT AS row_count, count(*) AS distinct_versions,
       count(*) > 1 AS conflicting
FROM v GROUP BY transaction_id HAVING sum(copies) >= 2"""

TRANSACTION_QUALITY_REPORT_SQL = """
WITH c AS (
  SELECT count(*) AS total,
    count(*) FILTER (WHERE transaction_id IS NULL) AS null_transaction_id,
    count(*) FILTER (WHERE user_id IS NULL) AS null_user_id,
    count(*) FILTER (WHERE amount IS NULL) AS null_amount,
    count(*) FILTER (WHERE amount < 0) AS negative_amount,
    count(*) FILTER (WHERE currency IS NULL) AS null_currency,
    count(*) FILTER (WHERE currency IS NOT NULL AND currency NOT IN ('USD', 'EUR', 'RUB'))
      AS unlisted_currency,
    count(*) FILTER (WHERE transaction_date IS NULL) AS null_date,
    count(*) FILTER (WHERE is_fraud IS NULL) AS null_fraud_flag,
    count(*) FILTER (WHERE is_fraud IS NOT NULL AND is_fraud NOT IN (0, 1)) AS unknown_fraud_flag
  FROM payment_tx)
SELECT check_name, failed, total FROM c
UNPIVOT (failed FOR check_name IN (null_transaction_id, null_user_id, null_amount,
  negative_amount, null_currency, unlisted_currency, null_date, null_fraud_flag,
  unknown_fraud_flag))"""

CURRENCY_VARIANTS_SQL = f"""
SELECT upper(regexp_replace(currency, '^[\\s' || chr(160) || ']+|[\\s' || chr(160) || ']+$', '', 'g'))
         AS normalized_currency,
       currency AS raw_currency, count(*) AS tx_count, {total('amount')} AS total_amount,
       currency IN ('USD', 'EUR', 'RUB') AS accepted_as_is
FROM payment_tx WHERE currency IS NOT NULL GROUP BY currency ORDER BY 1, 2"""
