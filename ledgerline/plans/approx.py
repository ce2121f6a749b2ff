"""Approximate and sampled reports: cheap answers over the full history.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``),
quantiles the Greenwald-Khanna summary behind ``percentile_approx``;
both aggregate partially on every executor and merge small fixed-size
buffers, so their cost does not depend on how skewed the groups are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import exact_sum, month_start
from ledgerline.operators.ranking import top_k
from ledgerline.operators.replace_by_key import ReplaceByKeyTable
from ledgerline.plans.transactions import ACCEPTED_CURRENCIES
from ledgerline.session import stored

# Relative standard deviation of the distinct-count sketches (16,384
# registers): estimates within 5% with overwhelming probability.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most 1/10,000 of the group.
QUANTILE_ACCURACY = 10_000


def approx_daily_active_users(tx: DataFrame) -> DataFrame:
    """Estimated distinct paying users and exact row count per date."""
    return (tx.where(F.col("transaction_date").isNotNull()).groupBy("transaction_date")
            .agg(F.approx_count_distinct("user_id", DISTINCT_RSD).alias("active_users"),
                 F.count(F.lit(1)).alias("tx_count")))


def approx_amount_quantiles(tx: DataFrame,
                            currencies: Sequence[str] = ACCEPTED_CURRENCIES) -> DataFrame:
    """Approximate median, 90th and 99th percentile amount per accepted currency."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (tx.where(F.col("currency").isin(list(currencies)) & F.col("amount").isNotNull())
            .groupBy("currency").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("currency", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_top_products(items: DataFrame, k: int = 20) -> DataFrame:
    """Products with the most units sold, any order, in one pass over the lines.

    Units are summed per product with a map-side partial aggregate, so the
    shuffle carries one row per product per task however popular a
    product is; the top ``k`` are then picked per task and merged. The
    estimates are exact sums, well inside the allowed error.
    """
    units = items.groupBy("product_id").agg(F.sum("quantity").alias("est_units"))
    return top_k(units, [F.col("est_units").desc(), F.col("product_id")], k)


def approx_distinct_orders_by_status(orders: DataFrame) -> DataFrame:
    """Exact rows and estimated distinct orders and buyers per raw status."""
    return orders.groupBy("payment_status").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.approx_count_distinct("order_id", DISTINCT_RSD).alias("distinct_orders"),
        F.approx_count_distinct("user_id", DISTINCT_RSD).alias("distinct_buyers"))


def sampled_monthly_rollup(tx: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Monthly count and total estimated from a Bernoulli sample of rows.

    A row is kept with probability ``fraction`` by a hash of the seed, its file
    and its place in the file, so the same seed keeps the same rows however
    the input is split into tasks; ``tx`` must be read from files. Estimates
    scale the sample's count and exact sum by ``1 / fraction``.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    sample = tx.where(F.pmod(place, F.lit(1_000_000)) < fraction * 1_000_000)
    return (sample.where(F.col("transaction_date").isNotNull())
            .groupBy(month_start("transaction_date").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("__n"), exact_sum("amount").alias("__sum"))
            .select("month_start", (F.col("__n") / F.lit(fraction)).alias("est_tx_count"),
                    (F.col("__sum").cast("double") / F.lit(fraction)).alias("est_total")))


# Distinct users over any range of dates, from one stored sketch a date.

#: Base-two logarithm of a sketch's registers: estimates stay within 5% (six standard deviations).
SKETCH_SIZE = 14
USER_SKETCHES = "transaction_date date, users binary"


def update_user_sketches(sketches: ReplaceByKeyTable, tx: DataFrame, load_seq: int) -> None:
    """Fold new transactions into the stored sketch of each of their dates; other dates stay as they are."""
    new = tx.where("transaction_date IS NOT NULL").groupBy("transaction_date").agg(
        F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("new"))
    known = sketches.visible().select("transaction_date", "users")
    merged = F.coalesce(F.hll_union("new", "users"), "new")
    sketches.upsert(stored(new.join(known, "transaction_date", "left").select("transaction_date", merged.alias("users")),
                           "user_sketches"), load_seq)


def users_between(sketches: ReplaceByKeyTable, first: dt.date, last: dt.date) -> int:
    """Estimated distinct users from ``first`` to ``last``, from the stored sketches alone."""
    chosen = sketches.visible().where(F.col("transaction_date").between(first, last))
    return chosen.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("users")), F.lit(0))).first()[0]


def rolling_active_users(sketches: ReplaceByKeyTable, spans: Sequence[int] = (7, 30)) -> DataFrame:
    """Estimated distinct users in the last so many days of every stored date, as ``users_<span>d``."""
    daily = sketches.visible().select("transaction_date", "users")
    reached = daily.select("users", F.col("transaction_date").alias("own_date"),
                           F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1))).alias("later"))
    reached = reached.withColumn("transaction_date", F.date_add("own_date", F.col("later")))
    rolled = reached.groupBy("transaction_date").agg(
        F.count_if(F.col("later") == 0).alias("own"),
        *[F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("later") < span, F.col("users")))).alias(f"users_{span}d")
          for span in spans])
    return rolled.where("own > 0").drop("own")
