"""Products for each buyer to try next, from what buyers with similar purchases bought."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import new_work_dir, stored

#: Ids are numbered within this many hash groups, side by side.
NUMBERING_GROUPS = 4096

#: This many times the wanted products are looked up by taste, then weighed by popularity.
WIDER = 20


def numbered(values: DataFrame, column: str, number: str) -> DataFrame:
    """Each distinct value of ``column`` with a whole number from 0, without gaps and alike in every run.

    Values are numbered inside hash groups, and each group starts where the
    one before it ends, so no task sorts them all.
    """
    group = F.pmod(F.xxhash64(column), F.lit(NUMBERING_GROUPS)).alias("part")
    distinct = values.select(column, group).distinct()
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = distinct.groupBy("part").count().select(
        "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(column)) - 1
    return distinct.withColumn("place", place).join(starts, "part").select(
        column, (F.col("start") + F.col("place")).cast("int").alias(number))


def earlier_purchases(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct (user_id, product_id) of paid orders dated before the month of the latest order."""
    cutoff = orders.agg(F.trunc(F.max("order_date"), "month")).first()[0]
    paid = orders.where((F.col("payment_status") == "paid") & (F.col("order_date") < F.lit(cutoff)))
    return items.select("order_id", "product_id").join(
        paid.select("order_id", "user_id").distinct(), "order_id").select("user_id", "product_id").distinct()


def product_recommendations(orders: DataFrame, items: DataFrame, count: int = 10, rank: int = 8,
                            regularisation: float = 1.0, confidence: float = 1.0, rounds: int = 10,
                            popularity: float = 2.0, seed: int = 42) -> DataFrame:
    """The ``count`` best products for each buyer that the buyer has not purchased yet, best first.

    Implicit-feedback matrix factorisation gives each buyer and product a
    few factors whose product is the buyer's interest. It learns from paid
    orders before the month of the latest order, so that month can test it.
    Factors weaker than ``regularisation / (1 + confidence)`` times a shared
    popularity count as noise: buyers without a taste of their own get what
    most others buy, groups with their own products get those.

    With few orders the factors are noisy, so the interest is multiplied by
    the product's number of buyers to the power of ``popularity``.

    A buyer's own products also rank high, so a buyer of n products needs
    a list longer by n. Buyers are taken in classes by n, each eight
    times the one before: most need short lists, and a buyer with thousands
    of products still gets all ``count``. Ties go by product id.

    The lists are long, so each buyer's is shuffled once: the factors are read
    back from files, where those of all products lie together and not in ten
    parts with a list each, and everything after that stays with the buyer.
    """
    bought = stored(earlier_purchases(orders, items), "recommendations")
    users = stored(numbered(bought, "user_id", "user"), "recommendations")
    products = stored(numbered(bought, "product_id", "product"), "recommendations")
    pairs = stored(bought.join(users, "user_id").join(products, "product_id")
                   .select("user", "product", F.lit(1.0).cast("float").alias("bought")), "recommendations")
    result = bought.select("user_id", F.lit(0).alias("rank"), "product_id").limit(0)
    if pairs.isEmpty():
        return result
    model = ALS(rank=rank, maxIter=rounds, regParam=regularisation, alpha=confidence, implicitPrefs=True, seed=seed,
                userCol="user", itemCol="product", ratingCol="bought").fit(pairs)
    path = new_work_dir(orders.sparkSession, "recommendations")
    model.save(path)
    model = ALSModel.load(path)
    sizes = stored(pairs.groupBy("user").agg(F.count("*").alias("n"), F.collect_list("product").alias("own")), "recommendations")
    most, low = sizes.agg(F.max("n")).first()[0], 0
    buyers = pairs.groupBy("product").agg(F.count("*").alias("buyers"))
    products = stored(products.join(buyers, "product"), "recommendations")
    liked = F.round(F.col("rating") * F.pow("buyers", F.lit(popularity)), 6)
    best = Window.partitionBy("user").orderBy(liked.desc(), "product_id")
    while low < most:
        high = 8 * max(low, 1)
        group = sizes.where((F.col("n") > low) & (F.col("n") <= high)).select("user", "own")
        listed = model.recommendForUserSubset(group, WIDER * count + min(high, most)).join(group, "user")
        new = F.filter("recommendations", lambda one: ~F.array_contains("own", one["product"]))
        fresh = listed.select("user", F.explode(new).alias("one")).select("user", "one.product", "one.rating").join(
            products, "product")
        ranked = fresh.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
        result = result.union(ranked.join(users, "user").select("user_id", "rank", "product_id"))
        low = high
    return result
