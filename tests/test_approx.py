"""Approximate reports stay within their error bounds of the exact answers."""

from __future__ import annotations

import math

import pytest

from ledgerline import jobs
from tests.conftest import data_folder, duck


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_daily_active_users_within_bounds(spark, folder):
    exact = dict(((d, (u, n)) for d, u, n in duck(folder).execute(
        "SELECT transaction_date, count(DISTINCT user_id), count(*) FROM payment_tx "
        "WHERE transaction_date IS NOT NULL GROUP BY 1").fetchall()))
    got = jobs.approx_daily_active_users(spark, data_folder(folder)).collect()
    assert len(got) == len(exact)
    for r in got:
        users, rows = exact[r["transaction_date"]]
        assert r["tx_count"] == rows
        assert abs(r["active_users"] - users) <= (2 if users < 40 else 0.05 * users)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_distinct_orders_by_status_within_bounds(spark, folder):
    exact = {s: (n, o, b) for s, n, o, b in duck(folder).execute(
        "SELECT payment_status, count(*), count(DISTINCT order_id), count(DISTINCT user_id) "
        "FROM shop_orders GROUP BY 1").fetchall()}
    for r in jobs.approx_distinct_orders_by_status(spark, data_folder(folder)).collect():
        n, o, b = exact[r["payment_status"]]
        assert r["order_rows"] == n
        for est, true in ((r["distinct_orders"], o), (r["distinct_buyers"], b)):
            assert abs(est - true) <= (2 if true < 40 else 0.05 * true)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_amount_quantiles_are_group_values_near_the_exact_rank(spark, folder):
    got = {r["currency"]: r for r in jobs.approx_amount_quantiles(spark, data_folder(folder)).collect()}
    for cur in ("USD", "EUR", "RUB"):
        values = sorted(v for (v,) in duck(folder).execute(
            "SELECT amount FROM payment_tx WHERE currency = ? AND amount IS NOT NULL", [cur]
        ).fetchall())
        n = len(values)
        assert got[cur]["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            value = got[cur][name]
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, "quantile must be an amount of the group"
            assert min(abs(rk - target) for rk in ranks) <= 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_top_products_hold_the_heavy_hitters(spark, folder):
    weights = dict(duck(folder).execute(
        "SELECT product_id, sum(quantity) FROM order_items GROUP BY 1").fetchall())
    total = sum(weights.values())
    got = {r["product_id"]: r["est_units"] for r in jobs.approx_top_products(
        spark, data_folder(folder)).collect()}
    assert len(got) <= 20
    assert {p for p, w in weights.items() if w > 0.01 * total} <= set(got)
    heavy_enough = [p for p, w in weights.items() if w >= 0.005 * total]
    for p, est in got.items():
        assert abs(est - weights[p]) <= 0.005 * total
        if len(heavy_enough) >= 20:
            assert weights[p] >= 0.005 * total


def test_sampled_rollup_within_three_standard_errors(spark):
    folder = "sf0.1"
    exact = {m: (n, s) for m, n, s in duck(folder).execute(
        "SELECT CAST(date_trunc('month', transaction_date) AS DATE), count(*), sum(amount) "
        "FROM payment_tx WHERE transaction_date IS NOT NULL GROUP BY 1").fetchall()}
    got = jobs.sampled_daily_rollup(spark, data_folder(folder)).collect()
    assert {r["month_start"] for r in got} == set(exact)
    for r in got:
        n, _ = exact[r["month_start"]]
        assert abs(r["est_tx_count"] - n) <= 3 * math.sqrt(n * 0.9 / 0.1)
    again = jobs.sampled_daily_rollup(spark, data_folder(folder)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, got))


def test_sql_forms_equal_direct_forms(spark):
    rows = jobs.sql_report_views(spark, data_folder("odd")).collect()
    assert len(rows) == 7 and all(r["same_rows"] for r in rows)
    assert {r["report"]: r["row_count"] for r in rows}["top_log_categories"] == 10
