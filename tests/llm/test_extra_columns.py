"""Documents may have any further columns: operators keep them, whatever they are called."""

from __future__ import annotations

import corpus_pipeline
from ledgerline.llm.curve_shards import cut_shards
from ledgerline.llm.mixing import mix_sources
from ledgerline.llm.url_lists import listed_at_fetch

NAMES = ["shard", "slot", "mix", "kept_id", "kept_hash", "hit_id", "hit_hash", "text_hash", "meta.url", "a `b"]


def with_extras(df, names=NAMES):
    return df.select("*", *[df[df.columns[0]].cast("string").alias(name) for name in names])


def test_pipeline_keeps_further_columns(spark, tmp_path):
    rows = [(i, f"some words of text number {i} that nobody repeats {i * 7} times", "en", f"s{i % 2}", 50) for i in range(40)]
    with_extras(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")).write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(9)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("b", "words of another text")], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path))
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", *NAMES, "shard_", "slot_"]
    kept = got.collect()
    assert kept and all(value == str(row[0]) for row in kept for value in row[5:15])


def test_operators_keep_further_columns(spark):
    docs = with_extras(spark.createDataFrame([(1, "a b", "x"), (None, None, None)], "doc_id long, text string, source string"))
    assert mix_sources(docs).columns == [*docs.columns, "mix_"] and mix_sources(docs).count() == 2
    assert cut_shards(docs, ["source"], 3).columns == [*docs.columns, "shard_", "slot_"]
    captures = with_extras(spark.createDataFrame([("http://A.b/X/y", None)], "url string, fetched_at timestamp"), ["lists", "blocked", "meta.url"])
    events = "list_name string, effect string, pattern string, change string, changed_at timestamp"
    got = listed_at_fetch(captures, spark.createDataFrame([], events))
    assert got.columns == [*captures.columns, "lists_", "blocked_"] and got.first()["lists"] == "http://A.b/X/y"


def test_equal_rows_are_spread_over_tasks(spark):
    docs = spark.range(40_000).selectExpr("CAST(NULL AS LONG) AS doc_id", "'x' AS source")
    sizes = [row["count"] for row in cut_shards(docs, ["source"], 4).groupBy("shard").count().collect()]
    assert sizes == [10_000] * 4
