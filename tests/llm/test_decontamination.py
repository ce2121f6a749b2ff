"""Benchmark passages against a search for every window in every document."""

from __future__ import annotations

import random
import re

from ledgerline.llm import decontamination


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_hits(text, items):
    words = words_of(text)
    hit, found = set(), set()
    for item, passage in items:
        theirs = words_of(passage)
        size = min(10, len(theirs))
        windows = {tuple(theirs[i:i + size]) for i in range(len(theirs) - size + 1)} if theirs else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item))
    return len(words), sorted(hit), sorted(found)


def test_every_shared_window_is_found(spark, documents):
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(40)] + ["é", "ñandú", "x9"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randrange(10, 45)))) for i in range(30)]
    items += [(30, "Solo-word"), (31, "only!"), (32, "w1 w2 w3 w4"), (33, None), (34, "... "), (35, "b " * 30),
              (36, items[0][1]), (36, items[1][1]), (37, "w5 w6 w7 w8 w9 w10 w11 w12 w13")]
    texts = [None, "", "?!", "solo word", "only", "w1, w2; w3. w4", "b " * 500, items[3][1], "w5 w6 w7 w8 w9 w10 w11 w12 w13"]
    for _ in range(60):
        text = rng.choices(vocabulary, k=rng.randrange(1, 200))
        source = rng.choice(items[:30])[1].split()
        start, size = rng.randrange(len(source)), rng.randrange(7, 30)
        at = rng.randrange(len(text) + 1)
        texts.append(rng.choice([" ", ", ", "\n"]).join(text[:at] + source[start:start + size] + text[at:]).title())
    docs = documents(texts)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = {r.doc_id: r for r in decontamination.benchmark_hits(docs, benchmark).collect()}
    assert len(rows) == len(texts)
    clean = set()
    for i, text in enumerate(texts):
        n_words, hit, found = plain_hits(text, items)
        row = rows[i]
        assert (row.n_words, list(row.items)) == (n_words, found), text
        assert [w for s in row.spans for w in range(s.start, s.end)] == hit
        clean |= {i} - {i for _ in hit[:1]}
    assert 10 < len(clean) < len(texts) - 10
    kept = decontamination.remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == clean


def test_items_without_an_id(spark, documents):
    passage = "one two three four five six seven eight nine ten eleven"
    docs = documents([(1, f"so {passage}"), (2, "clean"), (3, "solo")])
    benchmark = spark.createDataFrame([(None, passage), (None, "solo")], "item_id long, text string")
    rows = decontamination.benchmark_hits(docs, benchmark).collect()
    assert sorted((r.doc_id, [tuple(s) for s in r.spans], r["items"]) for r in rows) == [
        (1, [(1, 12)], []), (2, [], []), (3, [(0, 1)], [])]
    assert [r.doc_id for r in decontamination.remove_contaminated(docs, benchmark).collect()] == [2]


def test_empty_tables_and_repeated_rows(spark, documents):
    passage = "one two three four five six seven eight nine ten eleven"
    docs = documents([(1, passage), (1, passage), (1, "clean"), (None, passage), (None, None)])
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    rows = decontamination.benchmark_hits(docs, benchmark).collect()
    assert sorted((str(r.doc_id), r.n_words, len(r.spans)) for r in rows) == [
        ("1", 1, 0), ("1", 11, 1), ("1", 11, 1), ("None", 0, 0), ("None", 11, 1)]
    assert decontamination.remove_contaminated(docs, benchmark).count() == 2
    assert decontamination.benchmark_hits(docs.limit(0), benchmark).count() == 0
    assert decontamination.remove_contaminated(docs, benchmark.limit(0)).count() == 5
