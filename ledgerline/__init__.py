"""ledgerline: payment, log and shop-order analytics on Spark DataFrames.

The library turns delimited deliveries into typed tables, reports on
transaction volume, fraud, calendar trends, log activity and orders,
builds dashboard datasets, publishes marts, and keeps a replace-by-date
daily rollup table that is safe to reload. Every job is expressed with
the DataFrame and SQL APIs so Catalyst plans it and the work runs on the
executors; the driver only ever handles bounded metadata.
"""

__version__ = "0.1.0"
