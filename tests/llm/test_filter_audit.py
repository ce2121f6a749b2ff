"""Filter effects from a stream of documents against plain loops over all orders."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from ledgerline.llm import jobs
from ledgerline.llm.filter_audit import filter_changes, order_effects, own_failures, part_counts
from ledgerline.streaming.jobs import run_to_end

DOCUMENTS = "doc_id long, text string, lang string, part string, mask int"


def plain_failures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search("[#$%&*|]", text))}


def plain_effects(rows, good, toxic):
    lowest = {}
    for doc_id, text, _ in rows:
        if doc_id is not None:
            lowest[text or ""] = min(doc_id, lowest.get(text or "", doc_id))
    fails = [{f for f, bad in (plain_failures(text or "") | {
        "E": doc_id is not None and lowest[text or ""] < doc_id}).items() if bad} for doc_id, text, _ in rows]
    out, shapley = {}, Counter()
    for part in {lang or "" for *_, lang in rows}:
        own = [(doc_id, failed) for (doc_id, _, lang), failed in zip(rows, fails) if (lang or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                gone = [row for row in left if name in row[1]]
                failing = sum(name in failed for _, failed in own)
                left = [row for row in left if name not in row[1]]
                out[part, order, step] = [
                    len(left), len(gone), failing - len(gone), sum(failed == {name} for _, failed in own),
                    sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone)]
                shapley[part, name] += len(gone)
    return {(*key, *counts, shapley[key[0], key[1][key[2] - 1]]) for key, counts in out.items()}


def made_up_documents():
    rng = random.Random(8)
    words = [f"w{i}" for i in range(300)]
    texts = ["", None, "SHORT TEXT", " ".join(["again"] * 250), "É" * 40 + "A", "A" * 3 + "é" * 97, "A" * 4 + "é" * 96]
    for _ in range(25):
        text = " ".join(rng.choices(words, k=rng.choice((150, 199, 200, 260))))
        texts.append(text.upper() if rng.random() < 0.3 else text + rng.choice(("", " 5%", " |")))
    rows = [(i, rng.choice(texts), rng.choice(("en", "de", None))) for i in range(160)]
    rows += rows[:20] + [(None, rng.choice(texts), "en") for _ in range(9)] + [(500, texts[9], "de")] * 3
    rng.shuffle(rows)
    return rows


def test_smaller_ids_that_arrive_later_take_counts_back(spark, scratch_dir):
    rows = made_up_documents()
    for start in range(0, len(rows), 40):
        part = [(i, text, lang, "clash", 0) for i, text, lang in rows[start:start + 40]]
        spark.createDataFrame(part, DOCUMENTS).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/documents.parquet")
    labels = [(i, i % 3 % 2, i % 5 // 4) for i in range(0, 160, 2)] + [(None, 1, 1), (4, None, None), (6, 1, 1), (6, 0, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    good, toxic = ({i for i, *flags in labels if i is not None and flags[k] == 1} for k in range(2))
    want = plain_effects(rows, good, toxic)
    for batches in (1, 5):
        assert set(map(tuple, jobs.filter_order_audit(spark, scratch_dir, batches).collect())) == want


def test_new_files_are_added_after_a_restart(spark, scratch_dir):
    text = " ".join(f"w{i}" for i in range(200))
    labels = spark.createDataFrame([], "doc_id long, good boolean, toxic boolean")
    for ids in ([7, 5, 9], [], [3, 8], [4]):
        docs = spark.createDataFrame([(i, text, "en") for i in ids], "doc_id long, text string, part string")
        docs.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
        stream = spark.readStream.schema(docs.schema).parquet(f"{scratch_dir}/in")
        run_to_end(filter_changes(stream, labels, f"{scratch_dir}/counters", f"{scratch_dir}/checkpoint"))
    cells = part_counts(spark, f"{scratch_dir}/counters")
    assert sorted((r.mask, r.rows) for r in cells.collect()) == [(0, 1), (16, 5)]
    last = order_effects(cells).where((F.col("filter_order") == "ABCDE") & (F.col("step") == 5)).first()
    assert (last.kept, last.removed, last.shapley) == (1, 5, 600)


def test_labels_are_not_gathered_on_the_driver(spark, scratch_dir, capsys):
    docs = spark.createDataFrame([(1, "text", "en")], "doc_id long, text string, part string")
    docs.write.parquet(f"{scratch_dir}/in")
    labels = spark.range(2).selectExpr("id AS doc_id", "true AS good", "false AS toxic")
    stream = spark.readStream.schema(docs.schema).parquet(f"{scratch_dir}/in")
    query = filter_changes(stream, labels, f"{scratch_dir}/counters", f"{scratch_dir}/checkpoint", 2)
    run_to_end(query)
    query.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_empty_table(spark, scratch_dir):
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    assert jobs.filter_order_audit(spark, scratch_dir).count() == 0


def test_masks_match_plain_rules():
    for _, text, _ in made_up_documents():
        want = sum(bad << i for i, bad in enumerate(plain_failures(text or "").values()))
        assert own_failures((text or "").encode()) == want
