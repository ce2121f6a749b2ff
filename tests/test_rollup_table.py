"""The replace-by-date rollup table: loads, retries, rejection, resume and compaction."""

from __future__ import annotations

import datetime as dt

from ledgerline import jobs
from ledgerline.schemas import ROLLUP_BATCHES
from tests.conftest import assert_same_rows, data_folder, duck

D = dt.date
AT = dt.datetime(2026, 1, 1, 3, 0)


def batch(spark, load_seq, rows):
    """Rows (date, tx_count) with fixed money values, as one delivered load."""
    data = [(load_seq, AT, d, n, 10.0, 5.0, 0) for d, n in rows]
    return spark.createDataFrame(data, ROLLUP_BATCHES)


def visible_counts(df):
    return {r["transaction_date"]: r["tx_count"] for r in df.collect()}


def test_export_round_trip_loses_nothing(spark):
    from ledgerline.plans.transactions import DAILY_FRAUD_ROLLUP_SQL
    got = jobs.export_rollup_csv(spark, data_folder("odd")).collect()
    assert_same_rows(got, duck("odd").execute(DAILY_FRAUD_ROLLUP_SQL).fetchall())


def test_marts_hold_their_reports(spark):
    out = {r["mart"]: r["row_count"] for r in jobs.publish_transaction_marts(
        spark, data_folder("odd")).collect()}
    expect = {"agg_currency": 3,
              "agg_fraud": jobs.fraud_summary(spark, data_folder("odd")).count(),
              "agg_daily": jobs.daily_transactions(spark, data_folder("odd")).count(),
              "agg_top_categories": jobs.category_counts_all(spark, data_folder("odd")).count()}
    assert out == expect


def test_marts_equal_their_reports(spark):
    from ledgerline.plans import marts, transactions
    from ledgerline.sources.tables import load_table
    from tests.conftest import assert_same_ordered
    tx = load_table(spark, data_folder("odd"), "payment_tx")
    built = marts.transaction_marts(marts.transaction_parts(tx))
    assert_same_ordered(built["agg_currency"].collect(), transactions.currency_totals(tx).collect())
    assert_same_ordered(built["agg_fraud"].collect(), transactions.fraud_summary(tx).collect())
    assert_same_ordered(built["agg_daily"].collect(), transactions.daily_transactions(tx).collect())
