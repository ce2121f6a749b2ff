"""Shop order reports and order integrity checks.

Order money is rounded with halves to even. Statuses are raw text, so
'paid', 'PAID' and 'Pending ' are different groups. Joins between orders
and their lines first reduce each side to one row per order id (and
product or status) with counts and exact sums, and pair counts and pair
sums are products of those, so a hot order id never overloads a task.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import (
    HALF_EVEN,
    exact_line_sum,
    exact_mean,
    exact_sum,
    line_value,
    money_double,
    month_start,
)
from ledgerline.functions.duckdb_money import cents, half_even_mean, half_even_ratio, line_total, total
from ledgerline.operators.ranking import top_k
from ledgerline.session import stored

PAID = "paid"


def _rows():
    return F.count(F.lit(1))


def _money(c):
    return money_double(F.col(c) if isinstance(c, str) else c, HALF_EVEN)


def payment_status_summary(orders: DataFrame) -> DataFrame:
    """Order count, total and mean order value per raw status, largest total first."""
    return (orders.groupBy("payment_status")
            .agg(_rows().alias("order_count"), exact_sum("total_amount").alias("__sum"))
            .select("payment_status", "order_count", _money("__sum").alias("total_sum"),
                    exact_mean(F.col("__sum"), F.col("order_count"), HALF_EVEN).alias("avg_order_amount"))
            .orderBy(F.col("total_sum").desc(), F.col("payment_status")))


def _lines_per_order(items: DataFrame, *keys: str) -> DataFrame:
    return items.groupBy("order_id", *keys).agg(
        F.sum("quantity").alias("__qty"),
        exact_line_sum().alias("__value"),
        exact_sum("unit_price").alias("__price_sum"),
        _rows().alias("__lines"))


def status_item_summary(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per status among matched (order, line) pairs: orders, units, value, mean line price."""
    per_order = orders.groupBy("order_id", "payment_status").agg(_rows().alias("__orders"))
    pairs = per_order.join(_lines_per_order(items), "order_id")
    weight = F.col("__orders")
    return (pairs.groupBy("payment_status").agg(
        _rows().alias("order_count"),
        F.sum(weight * F.col("__qty")).alias("total_qty"),
        F.sum(weight * F.col("__value")).alias("__value"),
        F.sum(weight * F.col("__price_sum")).alias("__price_sum"),
        F.sum(weight * F.col("__lines")).alias("__lines"))
        .select("payment_status", "order_count", "total_qty", _money("__value").alias("items_total"),
                exact_mean(F.col("__price_sum"), F.col("__lines"), HALF_EVEN).alias("avg_unit_price"))
        .orderBy(F.col("items_total").desc(), F.col("payment_status")))


def daily_orders(orders: DataFrame) -> DataFrame:
    """Order count and value per order date, all statuses."""
    return (orders.groupBy("order_date")
            .agg(_rows().alias("order_count"), exact_sum("total_amount").alias("__sum"))
            .select("order_date", "order_count", _money("__sum").alias("daily_total"))
            .orderBy("order_date"))


def _user_totals(orders: DataFrame) -> DataFrame:
    return (orders.groupBy("user_id")
            .agg(_rows().alias("order_count"), exact_sum("total_amount").alias("__sum"))
            .select("user_id", "order_count", _money("__sum").alias("total_spent"),
                    exact_mean(F.col("__sum"), F.col("order_count"), HALF_EVEN).alias("avg_order")))


def top_users(orders: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` buyers with the largest order value, any status."""
    return top_k(_user_totals(orders), [F.col("total_spent").desc(), F.col("user_id")], k)


def top_products(orders: DataFrame, items: DataFrame, status: str = PAID, k: int = 10) -> DataFrame:
    """The ``k`` products with the most revenue from lines of orders with ``status``."""
    per_order = (orders.where(F.col("payment_status") == status)
                 .groupBy("order_id").agg(_rows().alias("__orders")))
    pairs = per_order.join(_lines_per_order(items, "product_id"), "order_id")
    products = (pairs.groupBy("product_id").agg(
        F.sum(F.col("__orders") * F.col("__qty")).alias("total_qty"),
        F.sum(F.col("__orders") * F.col("__value")).alias("__value"))
        .select("product_id", "total_qty", _money("__value").alias("product_revenue")))
    return top_k(products, [F.col("product_revenue").desc(), F.col("product_id")], k)


def daily_status_revenue(orders: DataFrame) -> DataFrame:
    """Order count and value per date and raw status."""
    return (orders.groupBy("order_date", "payment_status")
            .agg(_rows().alias("order_count"), exact_sum("total_amount").alias("__sum"))
            .select("order_date", "payment_status", "order_count", _money("__sum").alias("revenue")))


def product_daily_sales(orders: DataFrame, items: DataFrame, status: str = PAID) -> DataFrame:
    """Units, revenue and order count per order date and product, from paid orders."""
    per_order = (orders.where(F.col("payment_status") == status)
                 .groupBy("order_id", "order_date").agg(_rows().alias("__orders")))
    pairs = per_order.join(_lines_per_order(items, "product_id"), "order_id")
    return (pairs.groupBy("order_date", "product_id").agg(
        F.sum(F.col("__orders") * F.col("__qty")).alias("total_qty"),
        F.sum(F.col("__orders") * F.col("__value")).alias("__value"),
        _rows().alias("order_count"))
        .select("order_date", "product_id", "total_qty", _money("__value").alias("revenue"),
                "order_count"))


def buyer_order_summary(orders: DataFrame) -> DataFrame:
    """Per buyer: rows, distinct orders, rows per status, lifetime value, first and last date."""
    status = F.col("payment_status")
    return (orders.groupBy("user_id").agg(
        _rows().alias("order_rows"),
        F.count_distinct("order_id").alias("distinct_orders"),
        F.count_if(status == "paid").alias("paid_orders"),
        F.count_if(status == "pending").alias("pending_orders"),
        F.count_if(status == "cancelled").alias("cancelled_orders"),
        exact_sum("total_amount").alias("__sum"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"))
        .select("user_id", "order_rows", "distinct_orders", "paid_orders", "pending_orders",
                "cancelled_orders", _money("__sum").alias("total_spent"), "first_order", "last_order"))


def order_report_consistency(orders: DataFrame) -> DataFrame:
    """One row comparing the status report's and the daily report's totals.

    Both reports are aggregated from the same scan, their group totals are
    summed exactly, and the two one-row results are combined with a union
    and one more aggregate rather than a join.
    """
    by_status = (orders.groupBy("payment_status")
                 .agg(_rows().alias("n"), exact_sum("total_amount").alias("s"))
                 .agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
                 .withColumn("report", F.lit("status")))
    by_date = (orders.groupBy("order_date")
               .agg(_rows().alias("n"), exact_sum("total_amount").alias("s"))
               .agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
               .withColumn("report", F.lit("daily")))
    both = by_status.unionByName(by_date)

    def pick(report, c):
        return F.max(F.when(F.col("report") == report, F.col(c)))

    combined = both.agg(pick("status", "n").alias("status_orders"),
                        pick("daily", "n").alias("daily_orders_sum"),
                        pick("status", "s").alias("__st"), pick("daily", "s").alias("__dt"))
    zero_if_none = F.lit(0)
    return combined.select(
        F.coalesce("status_orders", zero_if_none).alias("status_orders"),
        F.coalesce("daily_orders_sum", zero_if_none).alias("daily_orders_sum"),
        _money("__st").alias("status_total"), _money("__dt").alias("daily_total"),
        ((F.coalesce("status_orders", zero_if_none) == F.coalesce("daily_orders_sum", zero_if_none))
         & F.coalesce(F.col("__st") == F.col("__dt"), F.col("__st").isNull() & F.col("__dt").isNull()))
        .alias("consistent"))


def order_lines_with_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Every (line, order) pair on equal order id, with the line's revenue."""
    order_side = orders.select("order_id", "user_id", "order_date", "payment_status")
    return (items.join(order_side, "order_id")
            .select("item_id", "order_id", "product_id", "quantity", "unit_price", "user_id",
                    "order_date", "payment_status",
                    money_double(line_value(), HALF_EVEN).alias("line_revenue")))


def orders_without_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders no line names, with their row count, statuses and total."""
    named = items.select("order_id").distinct()
    lonely = orders.join(named, "order_id", "left_anti")
    per_status = (lonely.groupBy("order_id", "payment_status")
                  .agg(_rows().alias("__rows"), exact_sum("total_amount").alias("__sum")))
    return (per_status.groupBy("order_id").agg(
        F.sum("__rows").alias("order_rows"),
        F.sort_array(F.collect_list("payment_status")).alias("statuses"),
        F.sum("__sum").alias("__sum"))
        .select("order_id", "order_rows", "statuses", _money("__sum").alias("total_amount_sum")))


def orphan_order_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Order lines whose order id is not in the order table, repeats kept."""
    known = orders.select("order_id").distinct()
    return items.join(known, "order_id", "left_anti").select(*items.columns)


def order_item_reconciliation(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct (order, total) pairs whose total differs from their lines by over a cent."""
    stated = orders.select("order_id", F.col("total_amount").cast("decimal(28,2)").alias("__total"),
                           "total_amount").distinct()
    lines = (items.distinct().groupBy("order_id")
             .agg(exact_line_sum().alias("__lines")))
    diff = F.col("__total") - F.col("__lines")
    return (stated.join(lines, "order_id")
            .where(F.abs(diff) > F.lit(0.01).cast("decimal(3,2)"))
            .select("order_id", "total_amount", _money("__lines").alias("lines_total"),
                    _money(diff).alias("difference")))


def conflicting_order_statuses(orders: DataFrame) -> DataFrame:
    """Order ids stored with two or more different raw statuses."""
    per_status = orders.groupBy("order_id", "payment_status").agg(_rows().alias("__rows"))
    return (per_status.groupBy("order_id").agg(
        F.sort_array(F.collect_list("payment_status")).alias("statuses"),
        F.sum("__rows").alias("row_count"))
        .where(F.size("statuses") >= 2))


def products_bought_together(orders: DataFrame, items: DataFrame, status: str = PAID) -> DataFrame:
    """Pairs of products that share orders with ``status``: how many, and their lift.

    Orders are reduced to their distinct products, which are stored once, as
    both sides of the pairing and both counts start from them.
    """
    paid = orders.where(F.col("payment_status") == status).select("order_id")
    baskets = stored(items.select("order_id", "product_id").distinct().join(paid, "order_id", "left_semi"), "baskets")
    other = baskets.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (baskets.withColumnRenamed("product_id", "product_a").join(other, "order_id")
             .where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(_rows().alias("order_count")))
    for side in ("a", "b"):
        holding = baskets.groupBy(F.col("product_id").alias(f"product_{side}")).agg(_rows().alias(f"orders_{side}"))
        pairs = pairs.join(holding, f"product_{side}")
    all_orders = baskets.agg(F.count_distinct("order_id")).scalar()
    return pairs.select(
        "product_a", "product_b", "order_count", "orders_a", "orders_b",
        (F.col("order_count") / F.col("orders_a") * (all_orders / F.col("orders_b"))).alias("lift"))


def buyer_retention_cohorts(orders: DataFrame) -> DataFrame:
    """Per first-order month and months since: buyers who order again, their share and spend."""
    monthly = (orders.groupBy("user_id", month_start("order_date").alias("month"))
               .agg(exact_sum("total_amount").alias("__sum")))
    first = F.min("month").over(Window.partitionBy("user_id"))
    monthly = monthly.withColumn("cohort_month", first)
    since = ((F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month"))
    cohorts = monthly.groupBy("cohort_month", since.cast("int").alias("months_since")).agg(
        _rows().alias("buyers"), F.sum("__sum").alias("__sum"))
    # Every buyer of a cohort orders in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("buyers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "buyers", "cohort_size",
        (F.col("buyers") / F.col("cohort_size")).alias("retention"), _money("__sum").alias("revenue"))


def reorder_survival(orders: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of the share of buyers who have not ordered again after so many days.

    Buyers with a single order date are censored at the table's last date: they
    count as at risk until then, but never as reorders.
    """
    dates = orders.select("user_id", "order_date").distinct()
    last = dates.agg(F.max("order_date")).first()[0]
    # A buyer has at most as many entries here as the table has days.
    buyers = dates.groupBy("user_id").agg(F.array_sort(F.collect_list("order_date")).alias("dates"))
    again = F.size("dates") > 1
    end = F.when(again, F.get("dates", F.lit(1))).otherwise(F.lit(last).cast("date"))
    per_day = buyers.select(F.datediff(end, F.get("dates", F.lit(0))).alias("days"), again.alias("again")).groupBy("days").agg(
        _rows().alias("leaving"), F.count_if("again").alias("reorders"))
    # One row a duration from here on.
    at_risk = F.sum("leaving").over(Window.orderBy(F.desc("days")))
    steps = per_day.withColumn("at_risk", at_risk).where("reorders > 0")
    kept = F.product(1 - F.col("reorders") / F.col("at_risk")).over(Window.orderBy("days"))
    return steps.select("days", "at_risk", "reorders", kept.alias("not_reordered"))


CUBE = {"month_start": "all_months", "payment_status": "all_statuses", "product_id": "all_products"}


def revenue_cube(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders, units and revenue by month, status and product, with all subtotals marked by flags.

    Each order's lines are summed per product and its rows counted per month
    and status, so repeats become factors. The subtotals are first taken
    within each order, which counts it once in each, and then over orders.
    """
    lines = items.groupBy("order_id", "product_id").agg(F.sum(F.col("quantity").cast("decimal(20,0)")).alias("units"),
                                                       exact_line_sum().alias("value"))
    sold = orders.groupBy("order_id", month_start("order_date").alias("month_start"), "payment_status").agg(_rows().alias("n"))
    times = F.col("n").cast("decimal(10,0)")
    pairs = sold.join(lines, "order_id").select("order_id", *CUBE, (F.col("units") * times).alias("units"),
                                                (F.col("value") * times).alias("value"))
    subsets = [[F.col("order_id"), *map(F.col, kept)] for n in range(len(CUBE) + 1) for kept in combinations(CUBE, n)]
    per_order = pairs.groupingSets(subsets, "order_id", *CUBE).agg(
        F.sum("units").alias("units"), F.sum("value").alias("value"),
        *[F.grouping(column).cast("boolean").alias(flag) for column, flag in CUBE.items()])
    return per_order.groupBy(*CUBE, *CUBE.values()).agg(
        _rows().alias("order_count"), F.sum("units").cast("long").alias("units"), _money(F.sum("value")).alias("revenue"))


# DuckDB SQL giving the same results, over tables named shop_orders and order_items.

PAYMENT_STATUS_SUMMARY_SQL = f"""
SELECT payment_status, count(*) AS order_count, {total('total_amount')} AS total_sum,
       {half_even_mean('total_amount')} AS avg_order_amount
FROM shop_orders GROUP BY payment_status ORDER BY total_sum DESC, payment_status"""

STATUS_ITEM_SUMMARY_SQL = f"""
SELECT o.payment_status, count(DISTINCT o.order_id) AS order_count,
       sum(i.quantity)::BIGINT AS total_qty,
       {line_total('i.quantity', 'i.unit_price')} AS items_total,
       {half_even_mean('i.unit_price')} AS avg_unit_price
FROM shop_orders o JOIN order_items i ON o.order_id = i.order_id
GROUP BY o.payment_status ORDER BY items_total DESC, o.payment_status"""

DAILY_ORDERS_SQL = f"""
SELECT order_date, count(*) AS order_count, {total('total_amount')} AS daily_total
FROM shop_orders GROUP BY order_date ORDER BY order_date"""

TOP_USERS_SQL = f"""
SELECT user_id, count(*) AS order_count, {total('total_amount')} AS total_spent,
       {half_even_mean('total_amount')} AS avg_order
FROM shop_orders GROUP BY user_id ORDER BY total_spent DESC, user_id LIMIT 10"""

TOP_PRODUCTS_SQL = f"""
SELECT i.product_id, sum(i.quantity)::BIGINT AS total_qty,
       {line_total('i.quantity', 'i.unit_price')} AS product_revenue
FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
WHERE o.payment_status = 'paid'
GROUP BY i.product_id ORDER BY product_revenue DESC, i.product_id LIMIT 10"""

DAILY_STATUS_REVENUE_SQL = f"""
SELECT order_date, payment_status, count(*) AS order_count, {total('total_amount')} AS revenue
FROM shop_orders GROUP BY 1, 2 ORDER BY 1, 2"""

PRODUCT_DAILY_SALES_SQL = f"""
SELECT o.order_date, i.product_id, sum(i.quantity)::BIGINT AS total_qty,
       {line_total('i.quantity', 'i.unit_price')} AS revenue,
       count(DISTINCT o.order_id) AS order_count
FROM shop_orders o JOIN order_items i ON o.order_id = i.order_id
WHERE o.payment_status = 'paid' GROUP BY 1, 2 ORDER BY 1, 2"""

BUYER_ORDER_SUMMARY_SQL = f"""
SELECT user_id, count(*) AS order_rows, count(DISTINCT order_id) AS distinct_orders,
       count(*) FILTER (WHERE payment_status = 'paid') AS paid_orders,
       count(*) FILTER (WHERE payment_status = 'pending') AS pending_orders,
       count(*) FILTER (WHERE payment_status = 'cancelled') AS cancelled_orders,
       {total('total_amount')} AS total_spent, min(order_date) AS first_order,
       max(order_date) AS last_order
FROM shop_orders GROUP BY user_id"""

ORDER_REPORT_CONSISTENCY_SQL = f"""
WITH st AS (SELECT sum(k)::BIGINT AS n, sum(c) AS c FROM
             (SELECT payment_status, count(*) AS k, sum({cents('total_amount')}) AS c
              FROM shop_orders GROUP BY 1)),
     dt AS (SELECT sum(k)::BIGINT AS n, sum(c) AS c FROM
             (SELECT order_date, count(*) AS k, sum({cents('total_amount')}) AS c
              FROM shop_orders GROUP BY 1))
SELECT coalesce(st.n, 0) AS status_orders, coalesce(dt.n, 0) AS daily_orders_sum,
       CAST(st.c AS DOUBLE) / 100 AS status_total, CAST(dt.c AS DOUBLE) / 100 AS daily_total,
       coalesce(st.n, 0) = coalesce(dt.n, 0) AND st.c IS NOT DISTINCT FROM dt.c AS consistent
FROM st, dt"""

ORDER_LINES_WITH_ORDERS_SQL = f"""
SELECT i.item_id, i.order_id, i.product_id, i.quantity, i.unit_price, o.user_id, o.order_date,
       o.payment_status,
       {half_even_ratio('CAST(i.quantity AS HUGEINT) * ' + cents('i.unit_price'), '1')} AS line_revenue
FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id"""

ORDERS_WITHOUT_ITEMS_SQL = f"""
SELECT order_id, count(*) AS order_rows, list_sort(list(DISTINCT payment_status)) AS statuses,
       {total('total_amount')} AS total_amount_sum
FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id)
GROUP BY order_id"""

ORPHAN_ORDER_ITEMS_SQL = """
SELECT * FROM order_items i
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)"""

ORDER_ITEM_RECONCILIATION_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, total_amount FROM shop_orders),
     l AS (SELECT order_id, sum(CAST(quantity AS HUGEINT) * {cents('unit_price')}) AS line_cents
           FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id)
SELECT o.order_id, o.total_amount, CAST(l.line_cents AS DOUBLE) / 100 AS lines_total,
       CAST({cents('o.total_amount')} - l.line_cents AS DOUBLE) / 100 AS difference
FROM o JOIN l ON o.order_id = l.order_id
WHERE abs({cents('o.total_amount')} - l.line_cents) > 1"""

CONFLICTING_ORDER_STATUSES_SQL = """
SELECT order_id, list_sort(list(DISTINCT payment_status)) AS statuses, count(*) AS row_count
FROM shop_orders GROUP BY order_id HAVING count(DISTINCT payment_status) >= 2"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT i.order_id, i.product_id FROM order_items i
           WHERE i.order_id IN (SELECT order_id FROM shop_orders WHERE payment_status = 'paid')),
     n AS (SELECT product_id, count(*) AS orders FROM b GROUP BY 1),
     p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS order_count
           FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT product_a, product_b, order_count, m.orders AS orders_a, n.orders AS orders_b,
       order_count * (SELECT count(DISTINCT order_id) FROM b) / (m.orders * n.orders) AS lift
FROM p JOIN n m ON m.product_id = product_a JOIN n ON n.product_id = product_b"""

BUYER_RETENTION_COHORTS_SQL = f"""
WITH f AS (SELECT user_id, date_trunc('month', min(order_date))::DATE AS cohort_month
           FROM shop_orders GROUP BY user_id),
     s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since,
       count(DISTINCT user_id) AS buyers, cohort_size, count(DISTINCT user_id) / cohort_size AS retention,
       {total('total_amount')} AS revenue
FROM shop_orders JOIN f USING (user_id) JOIN s USING (cohort_month) GROUP BY 1, 2, cohort_size"""

REORDER_SURVIVAL_SQL = """
WITH d AS (SELECT DISTINCT user_id, order_date FROM shop_orders),
     r AS (SELECT user_id, order_date, row_number() OVER w AS n,
                  lead(order_date, 1, (SELECT max(order_date) FROM d)) OVER w AS until,
                  lead(order_date) OVER w IS NOT NULL AS again
           FROM d WINDOW w AS (PARTITION BY user_id ORDER BY order_date)),
     b AS (SELECT until - order_date AS days, again FROM r WHERE n = 1),
     s AS (SELECT days, (SELECT count(*) FROM b x WHERE x.days >= y.days) AS at_risk, count(*) AS reorders
           FROM b y WHERE again GROUP BY days)
SELECT CAST(days AS INT) AS days, at_risk, reorders,
       product(1 - reorders / at_risk) OVER (ORDER BY days) AS not_reordered
FROM s"""

REVENUE_CUBE_SQL = f"""
WITH p AS (SELECT date_trunc('month', o.order_date)::DATE AS month_start, o.payment_status, i.* FROM order_items i
           JOIN shop_orders o USING (order_id))
SELECT month_start, payment_status, product_id, grouping(month_start) = 1 AS all_months,
       grouping(payment_status) = 1 AS all_statuses, grouping(product_id) = 1 AS all_products,
       count(DISTINCT order_id) AS order_count, CAST(sum(quantity) AS BIGINT) AS units,
       {line_total('quantity', 'unit_price')} AS revenue
FROM p GROUP BY CUBE (month_start, payment_status, product_id)"""
