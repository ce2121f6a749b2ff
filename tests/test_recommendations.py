"""Product recommendations: completeness, own taste of separate groups, and held-out purchases."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from ledgerline import jobs
from ledgerline.plans.recommendations import numbered, product_recommendations
from ledgerline.schemas import TABLES
from tests.conftest import data_folder, duck


def shop(spark, purchases, later=()):
    """Order and line tables of made-up (user, product) purchases, ``later`` in the newest month."""
    orders, items = [], []
    for day, pairs in ((dt.date(2025, 3, 9), purchases), (dt.date(2025, 4, 2), [*later, ("new", "p0")])):
        for user, product in pairs:
            key = f"o{len(orders)}"
            orders.append((key, user, day, "paid", 1.0))
            items.append((f"i{key}", key, product, 1, 1.0))
    # Not paid, and a line without an order: neither counts as purchased.
    orders.append(("pending", "u0", dt.date(2025, 3, 9), "pending", 1.0))
    items += [("i-pending", "pending", "unpaid", 1, 1.0), ("i-lost", "nowhere", "lost", 1, 1.0)]
    return spark.createDataFrame(orders, TABLES["shop_orders"]), spark.createDataFrame(items, TABLES["order_items"])


def listed(result):
    lists = defaultdict(dict)
    for user, rank, product in result.collect():
        assert rank not in lists[user]
        lists[user][rank] = product
    return {user: [ranks[r] for r in range(1, len(ranks) + 1)] for user, ranks in lists.items()}


def test_separate_groups_keep_their_taste_and_nothing_is_left_out(spark):
    rng = random.Random(2)
    purchases = [(f"{g}-{u}", f"{g}:{rng.randrange(42)}")
                 for g in range(3) for u in range(105) for _ in range(rng.randrange(2, 9))]
    # One buyer has all products but four, so only these can be recommended.
    products = sorted({p for _, p in purchases})
    purchases += [("all", p) for p in products[4:]]
    got = listed(product_recommendations(*shop(spark, purchases, later=[("0-1", "newest")])))
    own = defaultdict(set)
    for user, product in purchases:
        own[user].add(product)
    assert set(got) == set(own)
    assert sorted(got.pop("all")) == products[:4]
    assert all(len(set(best)) == 10 and not own[user] & set(best) for user, best in got.items())
    inside = sum(p[0] == user[0] for user, best in got.items() for p in best)
    assert inside >= 0.9 * 10 * len(got)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_last_months_purchases_are_found_about_as_often_as_by_popularity(spark, folder):
    con = duck(folder)
    bought = ("SELECT DISTINCT user_id, product_id FROM order_items JOIN shop_orders USING (order_id) WHERE "
              "payment_status = 'paid' AND order_date {} (SELECT date_trunc('month', max(order_date)) FROM shop_orders)")
    own, users, later = defaultdict(set), defaultdict(int), con.execute(bought.format(">=")).fetchall()
    for user, product in con.execute(bought.format("<")).fetchall():
        own[user].add(product)
        users[product] += 1
    popular = sorted(users, key=lambda p: (-users[p], p))
    got = listed(jobs.product_recommendations(spark, data_folder(folder)))
    assert set(got) == set(own)
    fresh = [(user, product) for user, product in later if user in own and product not in own[user]]
    hits = sum(product in got[user] for user, product in fresh)
    plain = sum(product in [p for p in popular if p not in own[user]][:10] for user, product in fresh)
    assert len(fresh) >= 100 and hits >= 0.9 * plain


def test_each_buyers_list_is_gathered_once(spark, capsys):
    purchases = [(f"u{u}", f"p{(u * k) % 97}") for u in range(60) for k in range(1, 5)]
    product_recommendations(*shop(spark, purchases)).explain()
    assert "CartesianProduct" not in capsys.readouterr().out


def test_numbers_have_no_gaps(spark):
    values = spark.range(5000).selectExpr("cast(id % 1234 as string) as name")
    assert sorted(r.n for r in numbered(values, "name", "n").collect()) == list(range(1234))


def test_empty_tables_give_no_recommendations(spark):
    orders, items = (spark.createDataFrame([], TABLES[name]) for name in ("shop_orders", "order_items"))
    result = product_recommendations(orders, items)
    assert result.columns == ["user_id", "rank", "product_id"] and result.count() == 0
