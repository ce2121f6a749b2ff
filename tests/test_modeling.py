"""Models: held-out fraud ranking quality, forecasts, buyer segments and message anomalies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerline import jobs
from tests.conftest import data_folder, duck


def _auc(pairs):
    """Area under the ROC curve of (label, score) pairs, ties counted as half."""
    pairs = sorted(pairs, key=lambda p: p[1])
    ranks, i = [0.0] * len(pairs), 0
    while i < len(pairs):
        j = i
        while j + 1 < len(pairs) and pairs[j + 1][1] == pairs[i][1]:
            j += 1
        for k in range(i, j + 1):
            ranks[k] = (i + j) / 2 + 1
        i = j + 1
    pos = sum(1 for y, _ in pairs if y == 1)
    neg = len(pairs) - pos
    rank_sum = sum(r for r, (y, _) in zip(ranks, pairs) if y == 1)
    return (rank_sum - pos * (pos + 1) / 2) / (pos * neg)


def test_fraud_scores_beat_the_currency_rate(spark):
    folder = "sf0.1"
    scores = {(r[0], r[1]): r[2] for r in jobs.fraud_classifier_scores(
        spark, data_folder(folder)).collect()}
    assert all(0.0 <= s <= 1.0 for s in scores.values())
    con = duck(folder)
    rates = dict(con.execute(
        "SELECT currency, avg(CASE WHEN is_fraud = 1 THEN 1.0 ELSE 0.0 END) FROM payment_tx "
        "WHERE is_fraud IN (0, 1) AND transaction_date < DATE '2025-10-01' GROUP BY 1").fetchall())
    held_out = con.execute(
        "SELECT transaction_id, transaction_date, is_fraud, currency FROM payment_tx "
        "WHERE is_fraud IN (0, 1) AND transaction_id IS NOT NULL "
        "AND transaction_date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'").fetchall()
    assert {(t, d) for t, d, _, _ in held_out} == set(scores)
    model = _auc([(y, scores[(t, d)]) for t, d, y, _ in held_out])
    baseline = _auc([(y, rates.get(c, 0.0)) for _, _, y, c in held_out])
    assert model >= baseline + 0.05


def test_forecast_covers_the_days_after_the_last_date(spark):
    rows = jobs.daily_volume_forecast(spark, data_folder("sf0.01")).collect()
    last = duck("sf0.01").execute("SELECT max(transaction_date) FROM payment_tx").fetchone()[0]
    assert [r["forecast_date"] for r in rows] == [last + dt.timedelta(days=i) for i in range(1, 29)]
    assert all(r["predicted_tx_count"] >= 0 and r["predicted_total"] >= 0 for r in rows)
    recent = duck("sf0.01").execute(
        "SELECT count(*) / 28.0 FROM payment_tx WHERE transaction_date > ? - INTERVAL 28 DAY",
        [last]).fetchone()[0]
    mean_forecast = sum(r["predicted_tx_count"] for r in rows) / len(rows)
    assert 0.5 * float(recent) <= mean_forecast <= 2.0 * float(recent)


def test_every_buyer_gets_one_segment(spark):
    seg = jobs.buyer_spend_segments(spark, data_folder("odd"))
    buyers = duck("odd").execute("SELECT count(DISTINCT user_id) FROM shop_orders").fetchone()[0]
    assert seg.count() == buyers == seg.select("user_id").distinct().count()
    means = {r["segment"]: r["m"] for r in
             seg.groupBy("segment").agg(F.avg("total_spent").alias("m")).collect()}
    assert set(means) == {"top", "high", "mid", "low"}
    assert means["top"] > means["high"] > means["mid"] > means["low"]


def test_anomalies_on_the_log_table_carry_reasons(spark):
    rows = jobs.log_message_anomalies(spark, data_folder("sf0.01")).collect()
    total = duck("sf0.01").execute("SELECT count(*) FROM tx_logs").fetchone()[0]
    assert 0 < len(rows) < 0.1 * total
    assert all(r["reasons"] for r in rows)
