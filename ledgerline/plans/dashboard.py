"""Datasets behind the order dashboard: revenue by date, status share, top buyers.

The dashboard's status selector filters order rows before all three
charts; ``dashboard_filtered`` returns them as one long table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import HALF_EVEN, exact_sum, money_double
from ledgerline.functions.duckdb_money import total
from ledgerline.plans.orders import top_users


def _daily_revenue(orders: DataFrame) -> DataFrame:
    return (orders.groupBy("order_date").agg(exact_sum("total_amount").alias("__sum"))
            .select("order_date", money_double(F.col("__sum"), HALF_EVEN).alias("revenue")))


def chart_daily_revenue(orders: DataFrame) -> DataFrame:
    """Order value per order date."""
    return _daily_revenue(orders).orderBy("order_date")


def chart_status_share(orders: DataFrame) -> DataFrame:
    """Orders, value and share of order rows per raw status.

    The share divides by the sum of the per-status counts, a window over
    the already aggregated rows (one per status).
    """
    per_status = orders.groupBy("payment_status").agg(
        F.count(F.lit(1)).alias("order_count"), exact_sum("total_amount").alias("__sum"))
    everything = Window.partitionBy()
    return per_status.select(
        "payment_status", "order_count",
        money_double(F.col("__sum"), HALF_EVEN).alias("revenue"),
        (F.col("order_count") / F.sum("order_count").over(everything)).alias("order_share"))


def chart_top_users(orders: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` buyers with the largest order value."""
    return top_users(orders, k).select("user_id", "total_spent")


def dashboard_filtered(orders: DataFrame, statuses: Sequence[str] | None = None) -> DataFrame:
    """The three chart datasets after the status selector, as (chart, label, value)."""
    kept = orders if statuses is None else orders.where(F.col("payment_status").isin(list(statuses)))
    daily = _daily_revenue(kept).select(
        F.lit("daily_revenue").alias("chart"),
        F.date_format("order_date", "yyyy-MM-dd").alias("label"), F.col("revenue").alias("value"))
    share = (kept.groupBy("payment_status").agg(exact_sum("total_amount").alias("__sum"))
             .select(F.lit("status_share").alias("chart"), F.col("payment_status").alias("label"),
                     money_double(F.col("__sum"), HALF_EVEN).alias("value")))
    users = chart_top_users(kept).select(F.lit("top_users").alias("chart"),
                                         F.col("user_id").alias("label"),
                                         F.col("total_spent").alias("value"))
    return daily.unionByName(share).unionByName(users)


# DuckDB SQL giving the same results, over the table named shop_orders.

CHART_DAILY_REVENUE_SQL = f"""
SELECT order_date, {total('total_amount')} AS revenue
FROM shop_orders GROUP BY order_date ORDER BY order_date"""

CHART_STATUS_SHARE_SQL = f"""
SELECT payment_status, count(*) AS order_count, {total('total_amount')} AS revenue,
       count(*) / sum(count(*)) OVER () AS order_share
FROM shop_orders GROUP BY payment_status"""

CHART_TOP_USERS_SQL = f"""
SELECT user_id, {total('total_amount')} AS total_spent
FROM shop_orders GROUP BY user_id ORDER BY total_spent DESC, user_id LIMIT 10"""

DASHBOARD_FILTERED_SQL = f"""
WITH kept AS (SELECT * FROM shop_orders WHERE payment_status IN ('paid', 'pending'))
SELECT 'daily_revenue' AS chart, strftime(order_date, '%Y-%m-%d') AS label,
       {total('total_amount')} AS value
FROM kept GROUP BY order_date
UNION ALL
SELECT 'status_share', payment_status, {total('total_amount')} FROM kept GROUP BY payment_status
UNION ALL
SELECT * FROM (SELECT 'top_users', user_id, {total('total_amount')} AS v FROM kept
               GROUP BY user_id ORDER BY v DESC, user_id LIMIT 10)"""
