"""Source distances against plain loops over all terms."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from ledgerline.llm import source_divergence
from ledgerline.llm.source_divergence import SCALE

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_divergence(rows, least_docs, top_terms):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = []
    for (lang, source), own in counts.items():
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        whole = sum((c for (other, _), c in counts.items() if other == lang), Counter())

        def rate(group):
            total = sum(group[t] for t in kept) + 2 * len(kept)
            return {t: 1 + SCALE * (group[t] + 2) // total for t in kept}

        def distance(p, q):
            return (p - q) ** 2 // (p + q)
        p, q = rate(own), rate(whole)
        pairs = [(s, sum(distance(p[t], r[t]) for t in kept)) for (other, s), c in counts.items()
                 if other == lang and s != source for r in [rate(c)]]
        overused = [(t, distance(p[t], q[t])) for t in kept if own[t] and p[t] > q[t]]
        for part, found, most in (("pair", pairs, None), ("term", overused, top_terms)):
            ranked = sorted(found, key=lambda item: (-item[1], item[0].encode()))[:most]
            out += [(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)]
    return out


def test_matches_plain_loops(spark, monkeypatch):
    rng = random.Random(4)
    words = [f"{a}{b}" for a in "abcdefgh" for b in ("x", "Y", "é", "É", "ñu")]
    rows = [("en", "empty", None), ("de", None, "ein Wort"), ("fr", "one", ""), (None, "x", "a-b c'd 1a2"), (None, None, "A")]
    for lang in ("en", "es", None):
        for source in ("web", "news", "", None, "books", "né"):
            favourites = rng.sample(words, 12)
            rows += [(lang, source, " ".join(rng.choices(favourites, k=rng.randrange(30))) + " !" + rng.choice(words))
                     for _ in range(12)]
    rows += [("en", "web", "again and again")] * 12
    docs = spark.createDataFrame(rows, "lang string, source string, text string").selectExpr("*", "1 AS term", "2 AS count")
    want = sorted(plain_divergence(rows, 10, 10))
    assert {part for _, _, part, *_ in want} == {"pair", "term"}
    for cells, held in ((1 << 18, 500_000), (40, 5)):  # one task a language, and many
        monkeypatch.setattr(source_divergence, "TASK_CELLS", cells)
        monkeypatch.setattr(source_divergence, "HELD_TERMS", held)
        assert sorted(map(tuple, source_divergence.source_divergence(docs).collect())) == want
    assert source_divergence.source_divergence(docs.limit(0)).count() == 0


def test_equal_subtrees_share_a_node():
    counts = np.array([[0, 0, 0, 0, 5, 1, 0, 0], [0, 0, 0, 0, 5, 1, 0, 0], [3, 0, 0, 0, 0, 0, 0, 0]])
    values, levels, roots = source_divergence.shared_trees(counts)
    assert values.tolist() == [0, 1, 3, 5] and [len(level) for level in levels] == [3, 3, 2]
    assert roots[0] == roots[1] != roots[2]


def test_large_counts_stay_exact():
    counts = np.array([[9_100_000_000_000, 7], [3, 9_000_000_000_001]])
    words = counts.sum(axis=1)
    _, _, found = source_divergence.tree_distances(counts, words, 2)
    p, q = ([1 + SCALE * (int(c) + 2) // (int(row.sum()) + 4) for c in row] for row in counts)
    assert found.tolist() == [sum((a - b) ** 2 // (a + b) for a, b in zip(p, q))]
