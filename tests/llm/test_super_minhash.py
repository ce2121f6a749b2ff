"""Overlap groups against all pairs of whole shingle sets."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from ledgerline.llm import super_minhash
from tests.llm.test_near_duplicates import lowest_reachable


def plain_shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def overlaps(x, y):
    return bool(x and y) and 100 * len(x & y) >= 85 * len(x | y)


@pytest.mark.parametrize("task_shingles", [1_000_000, 3_000])
def test_groups_match_all_pairs(documents, monkeypatch, task_shingles):
    monkeypatch.setattr(super_minhash, "TASK_SHINGLES", task_shingles)
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(400)] + ["Été", "ÉTÉ", "x" * 3000, " "]
    texts = [None, "", " \n\t", "one", "One", "ONE ", "two words", "a b c d", "A\x0bb c\td", "a b c d e", "é", "É"]
    for copies in (60, 4, 4, 4, 4, 4, 4):
        words = rng.choices(vocabulary, k=rng.randrange(30, 300))
        texts += [" ".join(words), "\n".join(words).upper() + " "]
        for _ in range(copies):  # a growing chain, whose ends share too little
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words))
    texts.append(" ".join(rng.choices(vocabulary, k=20_000)))
    docs = documents(texts)
    rows = super_minhash.overlap_groups(docs).collect()
    sets = [(i, plain_shingles(t)) for i, t in enumerate(texts)]
    assert {r.doc_id: r.n_shingles for r in rows} == {i: len(s) for i, s in sets}
    want = lowest_reachable(sets, overlaps)
    assert {r.doc_id: r.component_id for r in rows} == want
    assert len(rows) == len(texts) and len(set(want.values())) < len(texts) - 40


def test_repeated_and_missing_ids(documents):
    docs = documents([(7, "same text here"), (7, "same text here"), (None, "Same text  here"), (3, "another one"),
                      (3, "something else entirely"), (None, "alone"), (None, None), (9, "")])
    rows = super_minhash.overlap_groups(docs).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in rows) == [
        ("3", 1, "3"), ("3", 1, "3"), ("7", 1, "7"), ("7", 1, "7"), ("9", 0, "9"),
        ("None", 0, "None"), ("None", 1, "7"), ("None", 1, "None")]
    assert super_minhash.overlap_groups(docs.limit(0)).count() == 0


def test_signatures_estimate_overlap_better_than_independent_hashes():
    rng = np.random.default_rng(2)
    for size in (4, 30, 500):
        errors = []
        for _ in range(200):
            both = rng.integers(0, 2**63, size, np.uint64)
            first, second = both[:size * 3 // 4], both[size // 4:]
            owners = np.repeat([0, 1], [len(first), len(second)])
            found = super_minhash.signatures(np.r_[first, second], owners, 2, 128)
            share = len(np.intersect1d(first, second)) / size
            errors.append((found[0] == found[1]).mean() - share)
        independent = (share * (1 - share) / 128) ** 0.5
        assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.9 * independent
