"""Near-duplicate groups against all pairs of brute-force fingerprints."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from ledgerline.llm import near_duplicates
from ledgerline.operators.components import connected_components


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def lowest_reachable(items, linked):
    """Component of each (id, value) by trying all pairs."""
    root = {i: i for i, _ in items}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, x in items:
        for j, y in items:
            if i < j and linked(x, y):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i, _ in items}


def test_groups_match_all_pairs(documents):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(500)] + ["Été", "ÉTÉ", "x" * 3000]
    texts = [None, "", " \n\t", "one", "One", "two words", "a b c d", "  a"]
    for _ in range(25):
        words = rng.choices(vocabulary, k=rng.randrange(5, 400))
        texts += [" ".join(words), "\n".join(words).upper() + " "]
        for _ in range(3):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words))
    docs = documents(texts)
    rows = near_duplicates.near_duplicate_groups(docs).collect()
    prints = [(i, plain_fingerprint(t)) for i, t in enumerate(texts)]
    assert {r.doc_id: r.fingerprint % 2**64 for r in rows} == dict(prints)
    want = lowest_reachable(prints, lambda x, y: (x ^ y).bit_count() <= 4)
    assert {r.doc_id: r.component_id for r in rows} == want
    assert len(rows) == len(texts) and len(set(want.values())) < len(texts) - 30

    kept = near_duplicates.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


def test_links_join_what_all_close_pairs_join(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**64, 12, dtype=np.uint64)
    prints = {0}
    for centre in centres:
        for _ in range(60):
            flips = rng.choice(64, rng.integers(0, 9), replace=False)
            prints.add(int(centre) ^ sum(1 << int(b) for b in flips))
    prints = sorted(prints)
    for bits, segments in ((4, 3), (4, 2), (3, 4), (0, 3)):
        signed = [(int(np.uint64(p).view(np.int64)),) for p in prints]
        links = near_duplicates.fingerprint_links(spark.createDataFrame(signed, "fingerprint long"), bits, segments)
        pairs = [(a % 2**64, b % 2**64) for a, b in links.collect()]
        assert all(0 < (a ^ b).bit_count() <= bits for a, b in pairs)
        known = set(pairs) | {(b, a) for a, b in pairs}
        items = [(i, p) for i, p in enumerate(prints)]
        assert (lowest_reachable(items, lambda x, y: (x, y) in known)
                == lowest_reachable(items, lambda x, y: (x ^ y).bit_count() <= bits))


def test_many_distant_fingerprints_on_one_key(spark):
    # Made-up fingerprints that share their lowest 22 bits; a few lie close together.
    rng = np.random.default_rng(8)
    prints = {int(p) << 22 | 5 for p in rng.integers(0, 2**42, 3000)}
    prints |= {p ^ 1 << int(b) ^ 1 << int(c) for p in list(prints)[:200] for b, c in [rng.choice(64, 2, replace=False)]}
    signed = spark.createDataFrame([(int(np.uint64(p).view(np.int64)),) for p in prints], "fingerprint long")
    whole = connected_components(near_duplicates.fingerprint_links(signed)).collect()
    assert len(whole) >= 200
    for segments in (3, 4):
        # So few comparisons leave nearly all members of the shared key over.
        split = near_duplicates.fingerprint_links(signed, segments=segments, comparisons=10_000)
        assert sorted(connected_components(split).collect()) == sorted(whole)


def test_members_left_over_hold_every_missing_link():
    # Made-up group: loose members and a chain whose neighbours differ by one bit.
    rng = np.random.default_rng(4)
    group = np.unique(np.r_[rng.integers(0, 2**63, 150, dtype=np.uint64), np.uint64(2)**np.arange(40, dtype=np.uint64) - 1])
    own = rng.random(len(group)) < 0.5
    owned = set(group[own].tolist())
    close = lambda x, y: (x ^ y).bit_count() <= 4
    items = list(enumerate(group.tolist()))
    want = lowest_reachable(items, lambda x, y: close(x, y) and (x in owned or y in owned))
    for comparisons in (1, 1000, 5000, float("inf")):
        links, rest = near_duplicates._chain(group[own], group[~own], 4, comparisons)
        known = {(int(a), b) for a, near in links for b in near.tolist()}
        assert all(close(*pair) for pair in known)
        left = set(rest.tolist())
        assert lowest_reachable(items, lambda x, y: (x, y) in known or (y, x) in known or (
            {x, y} <= left and close(x, y) and (x in owned or y in owned))) == want
    assert not left


def test_repeated_and_missing_ids(documents, spark):
    docs = documents([(7, "same text here"), (7, "same text here"), (None, "same text here"), (3, "another one"),
                      (3, "something else entirely"), (None, "alone")])
    assert near_duplicates.near_duplicate_groups(docs).count() == 6
    kept = near_duplicates.keep_one_per_group(docs)
    assert sorted((str(r.doc_id), r.text) for r in kept.collect()) == [
        ("3", "another one"), ("3", "something else entirely"), ("7", "same text here"), ("None", "alone")]
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0
    assert near_duplicates.keep_one_per_group(docs.limit(0)).count() == 0


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 60)] + [(200, 201), (201, 202), (202, 200)]
    links += [(70, 70), (None, 3), (5, 6)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    want = {i: 100 for i in range(101, 161)} | {i: 5 for i in range(6, 60)} | {201: 200, 202: 200}
    assert dict(map(tuple, got)) == want and len(got) == len(want)
