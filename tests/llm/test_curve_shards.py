"""Properties of the Hilbert curve and of shards cut along it."""

from __future__ import annotations

import itertools

import numpy as np

from ledgerline.llm import curve_shards


def test_curve_visits_every_cell_step_by_step():
    for dimensions, bits in ((2, 4), (3, 3), (4, 2), (1, 5)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions))).T
        index = curve_shards.hilbert_index(cells, bits)
        assert sorted(index) == list(range(cells.shape[1]))
        path = cells[:, np.argsort(index)]
        assert (np.abs(np.diff(path, axis=1)).sum(axis=0) == 1).all()


def test_shards_are_even_gapless_and_narrow(spark, scratch_dir):
    rows = [(i, ["en", "de", "fr", None][i % 4], f"https://host{i % 37:02d}.example", i * 7919 % 1000, "as is")
            for i in range(3000)]
    rows += [(i, "en", "https://host00.example", 5, "as is") for i in range(1500)] + [(None, None, None, None, None)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, lang string, source string, size long, place string")
    sharded = curve_shards.cut_shards(docs, ["lang", "source", "size"], 24)
    assert sharded.columns == docs.columns + ["shard", "slot"]
    found = sharded.toPandas()
    counts = found.groupby("shard")["slot"].agg(["count", "min", "max", "nunique"])
    assert len(counts) == 24 and counts["count"].sum() == len(rows)
    assert counts["count"].max() - counts["count"].min() <= 1
    assert (counts["min"] == 0).all() and (counts["max"] + 1 == counts["count"]).all() and (counts["nunique"] == counts["count"]).all()
    assert sorted(found["doc_id"].dropna()) == sorted(r[0] for r in rows if r[0] is not None)
    spans = found.groupby("shard")["size"].agg(lambda x: x.max() - x.min())
    assert spans.mean() < 600
    curve_shards.write_shards(sharded, f"{scratch_dir}/shards")
    assert spark.read.parquet(f"{scratch_dir}/shards").where("shard = 3").count() == counts["count"][3]


def test_text_that_differs_late(spark):
    """Invented sources whose names share a long start, but for one."""
    sources = [f"common-crawl-2023-{i:02d}" for i in range(1, 51)] + ["arxiv"]
    docs = spark.createDataFrame([(i, sources[i % 51], i * 7919 % 1000) for i in range(5100)], "doc_id long, source string, size long")
    found = curve_shards.cut_shards(docs, ["source", "size"], 32).toPandas()
    assert found.groupby("source")["shard"].nunique().mean() < 12
    assert found.groupby("shard")["source"].nunique().mean() < 16


def test_few_rows_and_none(spark):
    docs = spark.createDataFrame([(1, "a", 2), (1, "a", 2)], "doc_id long, lang string, size long")
    assert sorted(r.slot for r in curve_shards.cut_shards(docs, ["lang", "size"], 24).collect()) == [0, 0]
    assert curve_shards.cut_shards(docs.limit(0), ["lang", "size"], 24).count() == 0
