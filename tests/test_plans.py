"""Physical plans: filters and columns reach the scan, top-k avoids a full sort, no Python UDFs."""

from __future__ import annotations

import pytest

from ledgerline import jobs
from ledgerline.plans import quality
from ledgerline.sources.tables import load_table
from tests.conftest import data_folder


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = ["currency_totals", "fraud_summary", "daily_transactions", "month_weekday_totals",
           "logs_per_transaction", "top_log_categories", "log_categories_by_fraud",
           "daily_fraud_rollup", "payment_status_summary", "status_item_summary", "daily_orders",
           "top_users", "top_products", "dashboard_filtered", "transactions_with_logs",
           "orphan_logs", "hourly_log_activity", "feed_file_audit"]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_stay_in_the_jvm(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_folder("sf0.01")))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                        "MapInPandas", "PythonUDF"):
        assert python_node not in plan


def test_currency_filter_and_columns_reach_the_scan(spark):
    plan = plan_of(jobs.currency_totals(spark, data_folder("sf0.01")))
    assert "PushedFilters: [In(currency, [EUR,RUB,USD])]" in plan
    assert "ReadSchema: struct<amount:double,currency:string>" in plan


def test_category_count_reads_one_column(spark):
    plan = plan_of(jobs.category_counts_all(spark, data_folder("sf0.01")))
    assert "ReadSchema: struct<category:string>" in plan
    assert "partial_count" in plan


@pytest.mark.parametrize("name", ["top_log_categories", "top_users", "top_products",
                                  "logs_per_transaction", "top_fraud_users"])
def test_top_k_takes_ordered(spark, name):
    assert "TakeOrderedAndProject" in plan_of(getattr(jobs, name)(spark, data_folder("sf0.01")))


def test_paid_filter_pushed_into_order_scan(spark):
    plan = plan_of(jobs.top_products(spark, data_folder("sf0.01")))
    assert "EqualTo(payment_status,paid)" in plan


def test_joins_take_pre_aggregated_sides(spark):
    plan = plan_of(jobs.log_categories_by_fraud(spark, data_folder("sf0.01")))
    join_at = plan.find("Join")
    assert join_at >= 0 and "partial_count" in plan[join_at:]


@pytest.mark.parametrize("table, types", [
    ("payment_tx", ["string", "string", "double", "string", "date", "int"]),
    ("tx_logs", ["string", "string", "timestamp", "string", "string"]),
])
def test_table_profile(spark, table, types):
    df = load_table(spark, data_folder("odd"), table)
    rows = quality.table_profile(df).collect()
    assert [r["data_type"] for r in rows] == types
    assert [r["ordinal"] for r in rows] == list(range(1, len(types) + 1))
    assert {r["row_count"] for r in rows} == {df.count()}


def test_sql_reports_count_both_sides_before_joining(spark):
    from ledgerline.plans.sql_views import REPORT_SQL
    from ledgerline.sources.tables import load_table, register_views
    root = data_folder("sf0.01")
    register_views(transactions_v2=load_table(spark, root, "payment_tx"), logs_v2=load_table(spark, root, "tx_logs"))
    for name in ("logs_per_transaction", "log_categories_by_fraud"):
        plan = spark.sql(REPORT_SQL[name])._jdf.queryExecution().optimizedPlan().toString()
        below = plan[plan.index("Join "):]
        assert below.count("Aggregate ") == 2, plan


def test_sample_does_not_depend_on_file_splits(spark):
    from ledgerline import jobs
    before = jobs.sampled_daily_rollup(spark, data_folder("sf0.1")).collect()
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        assert sorted(jobs.sampled_daily_rollup(spark, data_folder("sf0.1")).collect()) == sorted(before)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
