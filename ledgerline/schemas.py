"""Declared schemas of the library's tables.

Payment transactions and their logs arrive as delimited text and allow
NULL anywhere; shop orders, order lines and the daily rollup table are
non-nullable fact tables.
"""

from pyspark.sql import types as T

TRANSACTIONS = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("transaction_date", T.DateType()),
    T.StructField("is_fraud", T.IntegerType()),
])

LOGS = T.StructType([
    T.StructField("log_id", T.StringType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("category", T.StringType()),
    T.StructField("message", T.StringType()),
])

ORDERS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("payment_status", T.StringType()),
    T.StructField("total_amount", T.DoubleType()),
])

ORDER_ITEMS = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("unit_price", T.DoubleType()),
])

FEED_LINES = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

DAILY_ROLLUP = T.StructType([
    T.StructField("transaction_date", T.DateType()),
    T.StructField("tx_count", T.LongType()),
    T.StructField("daily_total", T.DoubleType()),
    T.StructField("daily_avg", T.DoubleType()),
    T.StructField("fraud_count", T.LongType()),
])

ROLLUP_BATCHES = T.StructType([
    T.StructField("load_seq", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
    *DAILY_ROLLUP.fields,
])

# Table name -> schema, for tables read by name from a data folder.
TABLES = {
    "payment_tx": TRANSACTIONS,
    "tx_logs": LOGS,
    "shop_orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "feed_lines": FEED_LINES,
    "rollup_batches": ROLLUP_BATCHES,
}

# Largest value an unsigned 32-bit quantity column can hold.
UINT32_MAX = 4294967295
