"""Runnable jobs: one function per report or pipeline, taking a session and
the folder that holds the tables (``payment_tx``, ``tx_logs``,
``shop_orders``, ``order_items``, ``feed_lines``, ``rollup_batches`` as
Parquet). Each returns a DataFrame; jobs that write data put it under a
fresh folder in the session's shared work area.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import (
    approx,
    dashboard,
    ingest,
    logs,
    marts,
    modeling,
    orders,
    patterns,
    quality,
    recommendations,
    replication,
    sql_views,
    transactions,
)
from ledgerline.session import new_work_dir
from ledgerline.streaming import jobs as streams
from ledgerline.streaming.jobs import run_to_end
from ledgerline.streaming.sources import table_stream
from ledgerline.operators.replace_by_key import ReplaceByKeyTable
from ledgerline.schemas import DAILY_ROLLUP, TABLES
from ledgerline.sources.files import write_bucketed
from ledgerline.sources.tables import declare_table, load_table, table_path


def _tx(spark, root):
    return load_table(spark, root, "payment_tx")


def _logs(spark, root):
    return load_table(spark, root, "tx_logs")


def _orders(spark, root):
    return load_table(spark, root, "shop_orders")


def _items(spark, root):
    return load_table(spark, root, "order_items")


# Transaction reports.

def currency_totals(spark: SparkSession, root: str) -> DataFrame:
    """Count, total and mean amount per accepted currency, largest total first."""
    return transactions.currency_totals(_tx(spark, root))


def fraud_summary(spark: SparkSession, root: str) -> DataFrame:
    """Volume per raw fraud flag value, NULL and unexpected flags included."""
    return transactions.fraud_summary(_tx(spark, root))


def daily_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Daily count, total and mean amount; days without rows are not filled."""
    return transactions.daily_transactions(_tx(spark, root))


def month_weekday_totals(spark: SparkSession, root: str) -> DataFrame:
    """Count and total by month of year and weekday (Sunday = 1), years merged."""
    return transactions.month_weekday_totals(_tx(spark, root))


def logs_per_transaction(spark: SparkSession, root: str) -> DataFrame:
    """Transactions with the most logs; ones without logs count 0 and can qualify."""
    return transactions.logs_per_transaction(_tx(spark, root), _logs(spark, root))


def logs_per_transaction_all(spark: SparkSession, root: str) -> DataFrame:
    """Log count for every transaction group, no limit."""
    return transactions.logs_per_transaction_all(_tx(spark, root), _logs(spark, root))


def top_log_categories(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent raw log categories; every category when ``k`` is None."""
    return transactions.top_log_categories(_logs(spark, root))


def category_counts_all(spark: SparkSession, root: str) -> DataFrame:
    """Row count of every raw log category, with no limit."""
    return transactions.category_counts_all(_logs(spark, root))


def log_categories_by_fraud(spark: SparkSession, root: str) -> DataFrame:
    """Matched (log, transaction) pairs per log category and fraud flag."""
    return transactions.log_categories_by_fraud(_tx(spark, root), _logs(spark, root))


def daily_fraud_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per date: count, total, mean and rows flagged exactly 1 as fraud."""
    return transactions.daily_fraud_rollup(_tx(spark, root))


def monthly_currency_totals(spark: SparkSession, root: str) -> DataFrame:
    """Monthly count, total and mean per accepted currency, years kept apart."""
    return transactions.monthly_currency_totals(_tx(spark, root))


def currency_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Daily count, total and fraud count per exact currency."""
    return transactions.currency_daily_totals(_tx(spark, root))


def fraud_rate_by_currency(spark: SparkSession, root: str) -> DataFrame:
    """Share of fraudulent rows and of fraudulent amount per raw currency."""
    return transactions.fraud_rate_by_currency(_tx(spark, root))


def top_fraud_users(spark: SparkSession, root: str) -> DataFrame:
    """The ``k`` users with the most fraudulent rows, with their fraud volume."""
    return transactions.top_fraud_users(_tx(spark, root))


def volume_change_points(spark: SparkSession, root: str) -> DataFrame:
    """Weeks in which a currency's number of transactions shifted lastingly."""
    return patterns.volume_change_points(_tx(spark, root))


def linked_payment_users(spark: SparkSession, root: str) -> DataFrame:
    """Groups of paying users tied together by shared network addresses, with the known fraudsters in each."""
    return patterns.linked_payment_users(_tx(spark, root), _logs(spark, root))


def payment_user_velocity(spark: SparkSession, root: str) -> DataFrame:
    """Per paying user and day: recent transaction count and amount, and earlier fraud."""
    return transactions.payment_user_velocity(_tx(spark, root))


def transaction_calendar_fields(spark: SparkSession, root: str) -> DataFrame:
    """Each transaction with the month and weekday its calendar report uses."""
    return transactions.transaction_calendar_fields(_tx(spark, root))


def accepted_currency_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transaction rows whose currency is exactly one of ``currencies``."""
    return transactions.accepted_currency_transactions(_tx(spark, root))


def transactions_with_logs(spark: SparkSession, root: str) -> DataFrame:
    """Every transaction row with each of its logs; transactions without logs kept once."""
    return transactions.transactions_with_logs(_tx(spark, root), _logs(spark, root))


# Log activity and integrity.

def deduplicated_logs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct log rows over all five columns, NULLs equal."""
    return logs.deduplicated_logs(_logs(spark, root))


def transaction_log_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Per transaction id in the logs: first and last event, span, count and categories."""
    return logs.transaction_log_timeline(_logs(spark, root))


def hourly_log_activity(spark: SparkSession, root: str) -> DataFrame:
    """Log rows and distinct transactions per UTC hour and normalised category."""
    return logs.hourly_log_activity(_logs(spark, root))


def log_event_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Which log event follows which within a transaction, how often and how soon."""
    return logs.log_event_transitions(_logs(spark, root))


def log_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Bursts of a transaction's log events, split where it is silent for more than half an hour."""
    return logs.log_sessions(_logs(spark, root))


def chargeback_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per transaction with a chargeback log: its first event, first chargeback and the hours between."""
    return logs.chargeback_lag(_logs(spark, root))


def orphan_logs(spark: SparkSession, root: str) -> DataFrame:
    """Per category: logs with a NULL transaction id or one no transaction has."""
    return logs.orphan_logs(_tx(spark, root), _logs(spark, root))


# Transaction data checks.

def deduplicated_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Distinct transaction rows over all six columns, NULLs equal."""
    return quality.deduplicated_transactions(_tx(spark, root))


def duplicate_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transaction ids on two or more rows, telling exact repeats from re-sends."""
    return quality.duplicate_transactions(_tx(spark, root))


def transaction_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows failing each basic check, with the table's row count, in one pass."""
    return quality.transaction_quality_report(_tx(spark, root))


def currency_variants(spark: SparkSession, root: str) -> DataFrame:
    """Per raw currency value: its normalised code, rows, total, and whether reports accept it."""
    return quality.currency_variants(_tx(spark, root))


def table_profile(spark: SparkSession, root: str, table: str = "payment_tx") -> DataFrame:
    """Each column of a table with its type and the row count (payment_tx unless ``table`` is given)."""
    return quality.table_profile(load_table(spark, root, table))


# Order reports.

def payment_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Order count, total and mean order value per raw status, largest total first."""
    return orders.payment_status_summary(_orders(spark, root))


def status_item_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per status among matched (order, line) pairs: orders, units, value, mean line price."""
    return orders.status_item_summary(_orders(spark, root), _items(spark, root))


def daily_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order count and value per order date, all statuses."""
    return orders.daily_orders(_orders(spark, root))


def top_users(spark: SparkSession, root: str) -> DataFrame:
    """The ``k`` buyers with the largest order value, any status."""
    return orders.top_users(_orders(spark, root))


def top_products(spark: SparkSession, root: str) -> DataFrame:
    """The ``k`` products with the most revenue from lines of orders with ``status``."""
    return orders.top_products(_orders(spark, root), _items(spark, root))


def daily_status_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Order count and value per date and raw status."""
    return orders.daily_status_revenue(_orders(spark, root))


def product_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Units, revenue and order count per order date and product, from paid orders."""
    return orders.product_daily_sales(_orders(spark, root), _items(spark, root))


def buyer_order_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per buyer: rows, distinct orders, rows per status, lifetime value, first and last date."""
    return orders.buyer_order_summary(_orders(spark, root))


def buyer_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """How many buyers of each first-order month order again in later months, and what they spend."""
    return orders.buyer_retention_cohorts(_orders(spark, root))


def reorder_survival(spark: SparkSession, root: str) -> DataFrame:
    """Share of buyers who have not ordered again after so many days, with those yet to do so counted as censored."""
    return orders.reorder_survival(_orders(spark, root))


def revenue_cube(spark: SparkSession, root: str) -> DataFrame:
    """Line revenue by month, status and product with all subtotals."""
    return orders.revenue_cube(_orders(spark, root), _items(spark, root))


def bucketed_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order lines with their orders, from tables bucketed by order id, whose join moves no rows."""
    work, run = new_work_dir(spark, "bucketed_order_lines"), uuid.uuid4().hex
    return orders.order_lines_with_orders(*[
        write_bucketed(df, f"{name}_{run}", f"{work}/{name}", "order_id")
        for name, df in (("orders", _orders(spark, root)), ("lines", _items(spark, root)))])


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products that share paid orders, with their lift."""
    return orders.products_bought_together(_orders(spark, root), _items(spark, root))


def order_report_consistency(spark: SparkSession, root: str) -> DataFrame:
    """One row comparing the status report's and the daily report's totals."""
    return orders.order_report_consistency(_orders(spark, root))


def order_lines_with_orders(spark: SparkSession, root: str) -> DataFrame:
    """Every (line, order) pair on equal order id, with the line's revenue."""
    return orders.order_lines_with_orders(_orders(spark, root), _items(spark, root))


def orders_without_items(spark: SparkSession, root: str) -> DataFrame:
    """Orders no line names, with their row count, statuses and total."""
    return orders.orders_without_items(_orders(spark, root), _items(spark, root))


def orphan_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Order lines whose order id is not in the order table, repeats kept."""
    return orders.orphan_order_items(_orders(spark, root), _items(spark, root))


def order_item_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (order, total) pairs whose total differs from their lines by over a cent."""
    return orders.order_item_reconciliation(_orders(spark, root), _items(spark, root))


def conflicting_order_statuses(spark: SparkSession, root: str) -> DataFrame:
    """Order ids stored with two or more different raw statuses."""
    return orders.conflicting_order_statuses(_orders(spark, root))


# Dashboard datasets.

def chart_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Order value per order date."""
    return dashboard.chart_daily_revenue(_orders(spark, root))


def chart_status_share(spark: SparkSession, root: str) -> DataFrame:
    """Orders, value and share of order rows per raw status."""
    return dashboard.chart_status_share(_orders(spark, root))


def chart_top_users(spark: SparkSession, root: str) -> DataFrame:
    """The ``k`` buyers with the largest order value."""
    return dashboard.chart_top_users(_orders(spark, root))


def dashboard_filtered(spark: SparkSession, root: str,
                       statuses: tuple[str, ...] | None = ("paid", "pending")) -> DataFrame:
    """The three chart datasets after the status selector, as (chart, label, value)."""
    return dashboard.dashboard_filtered(_orders(spark, root), statuses)


# Pipelines that write: each run works in a fresh folder of the shared work area.

def publish_transaction_marts(spark: SparkSession, root: str) -> DataFrame:
    """Write the four marts under ``root``; return each mart's name and stored row count."""
    return marts.publish_transaction_marts(spark, _tx(spark, root), _logs(spark, root),
                                           new_work_dir(spark, "marts"))


def export_rollup_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the daily rollup as one ordered header CSV and read it back typed."""
    return replication.export_rollup_csv(spark, _tx(spark, root),
                                         new_work_dir(spark, "rollup_export"))


def replicate_daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The daily replication job on an empty target; returns the target's visible rows.

    Reads the transactions by name, from a catalog table over the data folder.
    """
    work = new_work_dir(spark, "replication")
    source = declare_table(spark, "payment_transactions", TABLES["payment_tx"], table_path(root, "payment_tx"))
    return replication.replicate_daily_rollup(
        spark, spark.table(source), f"{work}/tx_daily_agg", f"{work}/export", f"{work}/rejected")


def _batches(spark, root):
    return load_table(spark, root, "rollup_batches")


def apply_rollup_batches(spark: SparkSession, root: str) -> DataFrame:
    """Replay every delivered load into a fresh replace-by-date table; returns its visible rows."""
    return replication.apply_rollup_batches(spark, _batches(spark, root),
                                            new_work_dir(spark, "rollup_table"))


def audit_replicated_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Missing, surplus, equal and different dates of the replayed table against the transactions."""
    return replication.audit_rollup(_tx(spark, root), apply_rollup_batches(spark, root))


def resume_rollup_loads(spark: SparkSession, root: str, stop_after: int | None = None) -> DataFrame:
    """Replay loads up to ``stop_after`` (default: the median load), then resume and apply the rest."""
    batches = _batches(spark, root)
    if stop_after is None:
        stop_after = batches.agg(
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY load_seq)")).first()[0]
    target = new_work_dir(spark, "rollup_table")
    replication.apply_rollup_batches(spark, batches, target, up_to=stop_after)
    return replication.resume_rollup_loads(spark, batches, target)


def rollup_table_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Replay all loads, then compact the table to one stored row per date; returns the compacted copy."""
    target = new_work_dir(spark, "rollup_table")
    replication.apply_rollup_batches(spark, _batches(spark, root), target)
    return replication.compact_rollup_table(spark, target)


def write_rollup_to_database(spark: SparkSession, root: str, url: str | None = None) -> DataFrame:
    """Without ``url``, an in-memory Derby database inside this Spark process is used."""
    if url is None:
        url = f"jdbc:derby:memory:ledgerline_{uuid.uuid4().hex[:12]};create=true"
    replication.write_rollup_to_database(spark, _tx(spark, root), url)
    return replication.read_database_table(spark, url, "tx_daily_agg")


# Feed ingest and sorted fact tables.

def _feed(spark, root):
    return load_table(spark, root, "feed_lines")


def ingest_transactions_feed(spark: SparkSession, root: str) -> DataFrame:
    """Typed transaction rows from the delivered comma-separated files."""
    return ingest.ingest_transactions_feed(spark, _feed(spark, root),
                                           new_work_dir(spark, "transactions_v2"))


def ingest_logs_feed(spark: SparkSession, root: str) -> DataFrame:
    """Typed log rows from the delivered tab-separated files."""
    return ingest.ingest_logs_feed(spark, _feed(spark, root), new_work_dir(spark, "logs_v2"))


def load_orders_feed(spark: SparkSession, root: str) -> DataFrame:
    """Append delivered order files to the order table, sorted by (order_date, order_id)."""
    work = new_work_dir(spark, "orders_load")
    return ingest.load_orders_feed(spark, _feed(spark, root), f"{work}/orders", f"{work}/rejected")


def load_order_items_feed(spark: SparkSession, root: str) -> DataFrame:
    """Append delivered order-line files to the line table, sorted by (order_id, item_id)."""
    work = new_work_dir(spark, "order_items_load")
    return ingest.load_order_items_feed(spark, _feed(spark, root), f"{work}/order_items",
                                        f"{work}/rejected")


def feed_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered file: lines, header lines, empty lines, unparseable lines, good lines."""
    return ingest.feed_file_audit(_feed(spark, root))


def store_orders_sorted(spark: SparkSession, root: str) -> DataFrame:
    """Store a fact table sorted by ``sort_key`` and read it back in key order."""
    return ingest.store_sorted_table(spark, _orders(spark, root), ["order_date", "order_id"],
                                     new_work_dir(spark, "orders_sorted"))


def store_items_sorted(spark: SparkSession, root: str) -> DataFrame:
    """Store a fact table sorted by ``sort_key`` and read it back in key order."""
    return ingest.store_sorted_table(spark, _items(spark, root), ["order_id", "item_id"],
                                     new_work_dir(spark, "items_sorted"), check_quantity=True)


# SQL forms of the reports.

def sql_report_views(spark: SparkSession, root: str) -> DataFrame:
    """Register the views, run each report's SQL text and compare it with its direct form."""
    return sql_views.sql_report_views(spark, _tx(spark, root), _logs(spark, root))


# Approximate and sampled reports.

def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct paying users and exact row count per date."""
    return approx.approx_daily_active_users(_tx(spark, root))


def stored_user_sketches(spark: SparkSession, root: str) -> DataFrame:
    """Estimated users of the last 7 and 30 days for every date, from one stored sketch a date."""
    sketches = ReplaceByKeyTable(spark, new_work_dir(spark, "user_sketches"), "transaction_date", approx.USER_SKETCHES)
    approx.update_user_sketches(sketches, _tx(spark, root), 0)
    return approx.rolling_active_users(sketches)


def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile amount per accepted currency."""
    return approx.approx_amount_quantiles(_tx(spark, root))


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    """Products with the most units sold, any order, in one pass over the lines."""
    return approx.approx_top_products(_items(spark, root))


def approx_distinct_orders_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Exact rows and estimated distinct orders and buyers per raw status."""
    return approx.approx_distinct_orders_by_status(_orders(spark, root))


def sampled_daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Monthly count and total estimated from a Bernoulli sample of rows."""
    return approx.sampled_monthly_rollup(_tx(spark, root))


# Streaming jobs, each run over everything available and then stopped.

def _stream_setup(spark, job):
    work = new_work_dir(spark, job)
    return work, f"{work}/checkpoint"


def stream_category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stream the logs and keep the row count per raw category; returns the final counts."""
    work, checkpoint = _stream_setup(spark, "stream_category_counts")
    store = ReplaceByKeyTable(spark, f"{work}/counts", "category", streams.CATEGORY_COUNTS)
    run_to_end(streams.category_counts_stream(table_stream(spark, root, "tx_logs"), store, checkpoint))
    return store.visible().drop("load_seq")


def stream_daily_fraud_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Stream the transactions and upsert the rollup of every touched date; returns the final table."""
    work, checkpoint = _stream_setup(spark, "stream_daily_rollup")
    store = ReplaceByKeyTable(spark, f"{work}/rollup", "transaction_date", DAILY_ROLLUP)
    run_to_end(streams.daily_rollup_stream(table_stream(spark, root, "payment_tx"), store, checkpoint))
    return store.visible().select(*streams.ROLLUP_COLUMNS)


def stream_logs_per_transaction(spark: SparkSession, root: str) -> DataFrame:
    """Stream the logs and keep the log count per transaction id; returns the final counts."""
    work, checkpoint = _stream_setup(spark, "stream_logs_per_transaction")
    store = ReplaceByKeyTable(spark, f"{work}/counts", "transaction_id", streams.LOG_COUNTS)
    run_to_end(streams.logs_per_transaction_stream(table_stream(spark, root, "tx_logs"), store,
                                                   checkpoint))
    return store.visible().drop("load_seq")


def stream_order_status_totals(spark: SparkSession, root: str) -> DataFrame:
    """Stream the orders and keep count and value per status; returns the final status report."""
    work, checkpoint = _stream_setup(spark, "stream_order_status_totals")
    store = ReplaceByKeyTable(spark, f"{work}/totals", "payment_status", streams.STATUS_TOTALS)
    run_to_end(streams.order_status_totals_stream(table_stream(spark, root, "shop_orders"), store,
                                                  checkpoint))
    return streams.order_status_totals(store)


def stream_orphan_log_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Stream the logs and append an alert for each row whose transaction is unknown."""
    work, checkpoint = _stream_setup(spark, "stream_orphan_log_alerts")
    run_to_end(streams.orphan_log_alerts_stream(table_stream(spark, root, "tx_logs"), _tx(spark, root),
                                                f"{work}/alerts", checkpoint, f"{work}/ids"))
    return spark.read.schema("log_id string, transaction_id string, event_time timestamp, "
                             "category string, reason string").parquet(f"{work}/alerts")


def stream_log_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Stream the logs, passing each log id once (first arrival); returns the passed rows."""
    work, checkpoint = _stream_setup(spark, "stream_log_dedup")
    run_to_end(streams.log_dedup_stream(table_stream(spark, root, "tx_logs"), f"{work}/passed",
                                        checkpoint))
    return spark.read.schema(TABLES["tx_logs"]).parquet(f"{work}/passed").drop("batch_id")


def unlogged_payments_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream payments and logs; returns the payments without a log event within seven days."""
    work, checkpoint = _stream_setup(spark, "unlogged_payments")

    def run():
        run_to_end(streams.unlogged_payments_stream(
            table_stream(spark, root, "payment_tx"), table_stream(spark, root, "tx_logs"),
            f"{work}/closing", f"{work}/unlogged", checkpoint))

    run()
    streams.close_streams(spark, f"{work}/closing")
    run()
    return spark.read.schema(TABLES["payment_tx"]).parquet(f"{work}/unlogged").drop("batch_id")


def stream_hourly_category_windows(spark: SparkSession, root: str) -> DataFrame:
    """Stream the logs into hourly windows per category with a two-day lateness allowance."""
    work, checkpoint = _stream_setup(spark, "stream_hourly_windows")
    run_to_end(streams.hourly_windows_stream(table_stream(spark, root, "tx_logs"), work, checkpoint))
    return streams.hourly_windows_result(spark, work)


def hourly_windows_dropped_count(spark: SparkSession, root: str) -> DataFrame:
    """How many streamed log rows the hourly windows leave out as late or without a time, and how many they count."""
    work, checkpoint = _stream_setup(spark, "stream_hourly_windows")
    run_to_end(streams.hourly_windows_stream(table_stream(spark, root, "tx_logs"), work, checkpoint))
    return streams.hourly_windows_dropped_count(spark, work)


def _streamed_rollup(spark: SparkSession, root: str) -> ReplaceByKeyTable:
    work, checkpoint = _stream_setup(spark, "stream_rollup_batches")
    table = replication.rollup_table(spark, f"{work}/table")
    run_to_end(streams.rollup_batches_stream(table_stream(spark, root, "rollup_batches"), table,
                                             f"{work}/staging", checkpoint))
    return table


def stream_rollup_batches_rejections(spark: SparkSession, root: str) -> DataFrame:
    """Stream the rollup loads and return the rejected ones with the reason."""
    return streams.rejections(_streamed_rollup(spark, root))


def stream_rollup_batches(spark: SparkSession, root: str) -> DataFrame:
    """Stream the rollup loads into the replace-by-date table; returns its visible rows."""
    return _streamed_rollup(spark, root).visible()


# Models.

def fraud_classifier_scores(spark: SparkSession, root: str) -> DataFrame:
    """Train a gradient-boosted tree classifier of the fraud flag and score held-out transactions."""
    return modeling.fraud_classifier_scores(_tx(spark, root), _logs(spark, root))


def daily_volume_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast daily transaction count and total for the days after the last recorded date."""
    return modeling.daily_volume_forecast(_tx(spark, root))


def buyer_spend_segments(spark: SparkSession, root: str) -> DataFrame:
    """Cluster buyers by order count, value and payment behaviour into spend segments."""
    return modeling.buyer_spend_segments(_orders(spark, root))


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten products for each buyer to try next, learned from buyers with similar purchases."""
    return recommendations.product_recommendations(_orders(spark, root), _items(spark, root))


def log_message_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Log entries whose message is unusual: a rare template, or unusually long for its category."""
    return modeling.log_message_anomalies(_logs(spark, root))
