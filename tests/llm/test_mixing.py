"""Mixed sources against their targets, and shares against repeated resharing."""

from __future__ import annotations

import random

import numpy as np

from ledgerline.llm import mixing


def test_sources_meet_their_targets(spark):
    rng = random.Random(2)
    rows = []
    for source, count in (("b", 300), ("a", 40), (None, 500), ("Z", 150), ("é", 200), ("empty", 3)):
        for _ in range(count):
            length = 0 if source == "empty" else int(rng.lognormvariate(3, 1.5))
            rows.append((len(rows), "w " * length, source, "as is"))
    rows += [(5000 + i, "same words in every copy", "b", "as is") for i in range(900)] + [(5000, None, "b", "x")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mix_size string")
    mixed = mixing.mix_sources(docs).collect()
    assert len(mixed) == len(rows)
    sizes = {s: sum(len((t or "").split()) for _, t, x, _ in rows if x == s) for s in {r[2] for r in rows}}
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None]
    weights = dict(zip(order, [5, 2, 1] * 2))
    targets, open_sources, rest = {}, set(order), 1.5 * sum(sizes.values())
    while True:
        level = rest / sum(weights[s] for s in open_sources)
        over = {s for s in open_sources if level * weights[s] > 2 * sizes[s]}
        if not over:
            break
        targets |= {s: 2 * sizes[s] for s in over}
        rest -= sum(2 * sizes[s] for s in over)
        open_sources -= over
    targets |= {s: level * weights[s] for s in open_sources}
    for source in order:
        own = [r for r in mixed if r.source == source]
        assert {r.mix.source_size for r in own} == {sizes[source]}
        assert abs(own[0].mix.target - targets[source]) < 1e-6 * max(1, targets[source])
        taken = sum(r.mix.size * r.mix.copies for r in own)
        assert abs(taken - targets[source]) <= max(5, 0.005 * targets[source])
    assert max(r.mix.copies for r in mixed) == 2
    again = mixing.mix_sources(docs.repartition(7)).collect()
    assert sorted((r.doc_id, r.mix.copies) for r in again) == sorted((r.doc_id, r.mix.copies) for r in mixed)

    taken = mixing.take_copies(docs)
    assert taken.columns == docs.columns
    assert taken.count() == sum(r.mix.copies for r in mixed)
    assert mixing.take_copies(docs.limit(0)).count() == 0


def test_rates_are_an_exponential_tilt(spark):
    rng = np.random.default_rng(1)
    rows = [(i, "w " * int(n), "s") for i, n in enumerate(rng.integers(1, 200, 6000))]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), share=0.4).collect()
    logs = [np.log(np.mean([r.mix.copies for r in mixed if low <= r.mix.size < low + 40])) for low in (30, 130)]
    assert logs[0] < 0 and 2 < logs[1] / logs[0] < 4.5


def test_shares_never_exceed_their_limits():
    shares = mixing.share_out(np.array([10.0, 100.0, 0.0, 50.0]), np.array([5.0, 2.0, 1.0, 5.0]), 240.0, 2)
    assert np.allclose(shares, [20, 120, 0, 100])
    assert np.allclose(mixing.share_out(np.array([1.0, 2.0]), np.array([1.0, 1.0]), 100.0, 2), [2, 4])
