"""Whole warehouse runs: from delivered text files to stored tables and the reports on them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import ingest, marts, orders, replication
from ledgerline.sources.delimited import LOGS_FEED, ORDER_ITEMS_FEED, ORDERS_FEED, TRANSACTIONS_FEED, delivered_lines
from ledgerline.sources.tables import declare_table


def _listed(source: str, name: str, parts: dict[str, tuple[DataFrame, str, str, str | None]],
            count: str, total: str) -> DataFrame:
    """One list of all results: ``parts`` gives each one's rows and its group, count and total columns."""
    rows = [df.select(F.lit(part).alias(source), F.col(group).cast("string").alias(name),
                      F.col(n).cast("long").alias(count),
                      (F.col(value) if value else F.lit(None)).cast("double").alias(total))
            for part, (df, group, n, value) in parts.items()]
    return reduce(DataFrame.unionByName, rows)


def payments_run(spark: SparkSession, tx_files: str, log_files: str, work: str,
                 tx_table: str = "transactions_v2", logs_table: str = "logs_v2") -> DataFrame:
    """Ingest delivered transactions and logs, publish the marts and replicate the daily table.

    The typed rows become catalog tables, which everything after reads by
    name. Results lie under ``work``: ``marts/``, ``tx_daily_agg/`` and, for
    groups that the daily table cannot hold, ``rejected/``. Returns every
    group of the marts and the daily table with its count and total.
    """
    for files, feed, name in ((tx_files, TRANSACTIONS_FEED, tx_table), (log_files, LOGS_FEED, logs_table)):
        typed = ingest.typed_feed(delivered_lines(spark, files, feed.feed), feed)
        ingest.publish_typed_table(spark, typed, name, f"{work}/{name}")
    catalog = f"spark_catalog.{spark.catalog.currentDatabase()}"
    tx, logs = spark.table(f"{catalog}.{tx_table}"), spark.table(f"{catalog}.{logs_table}")
    marts.publish_transaction_marts(spark, tx, logs, f"{work}/marts")
    daily = replication.replicate_daily_rollup(
        spark, tx, f"{work}/tx_daily_agg", f"{work}/export", f"{work}/rejected")
    mart = {name: spark.read.parquet(f"{work}/marts/{name}") for name in marts.MARTS}
    return _listed("dataset", "group_key", {
        "agg_currency": (mart["agg_currency"], "currency", "tx_count", "total_amount"),
        "agg_fraud": (mart["agg_fraud"], "is_fraud", "tx_count", "total_amount"),
        "agg_daily": (mart["agg_daily"], "transaction_date", "tx_count", "daily_total"),
        "agg_top_categories": (mart["agg_top_categories"], "category", "event_count", None),
        "tx_daily_agg": (daily, "transaction_date", "tx_count", "daily_total"),
    }, "row_count", "total_amount")


def orders_run(spark: SparkSession, order_files: str, item_files: str, work: str,
               orders_table: str = "shop_orders", items_table: str = "order_items") -> DataFrame:
    """Load delivered orders and order lines into sorted tables and run the order reports on them.

    The tables are declared in the catalog and lie under ``work``, with the
    rejected lines, their file, number and reason beside them. Returns every
    row of the five reports with its quantity and value.
    """
    tables = []
    for files, feed, load, name in ((order_files, ORDERS_FEED, ingest.load_orders_feed, orders_table),
                                    (item_files, ORDER_ITEMS_FEED, ingest.load_order_items_feed, items_table)):
        load(spark, delivered_lines(spark, files, feed.feed), f"{work}/{name}", f"{work}/rejected_{name}")
        tables.append(spark.table(declare_table(spark, name, feed.schema, f"{work}/{name}")))
    sold, lines = tables
    return _listed("report", "label", {
        "payment_status_summary": (orders.payment_status_summary(sold), "payment_status", "order_count", "total_sum"),
        "status_item_summary": (orders.status_item_summary(sold, lines), "payment_status", "order_count", "items_total"),
        "daily_orders": (orders.daily_orders(sold), "order_date", "order_count", "daily_total"),
        "top_users": (orders.top_users(sold), "user_id", "order_count", "total_spent"),
        "top_products": (orders.top_products(sold, lines), "product_id", "total_qty", "product_revenue"),
    }, "quantity", "value")
