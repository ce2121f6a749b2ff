"""Runnable corpus jobs: each takes a session and the folder that holds the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    chat_windows,
    curve_shards,
    decontamination,
    filter_audit,
    language_id,
    mixing,
    near_duplicates,
    page_text,
    quality_votes,
    source_divergence,
    super_minhash,
    toxicity,
)
from ledgerline.llm.corpus import bucket
from ledgerline.session import new_work_dir
from ledgerline.sources.storage import total_bytes
from ledgerline.sources.tables import load_table, table_path
from ledgerline.streaming.jobs import run_to_end
from ledgerline.streaming.sources import table_stream

#: Stored documents behind each slice of the filter audit's state: some hundred texts.
SLICE_BYTES = 1 << 18


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates.near_duplicate_groups(load_table(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def overlap_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document by shared five-word shingles; the smallest id of each is kept."""
    groups = super_minhash.overlap_groups(load_table(spark, root, "documents"))
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def source_divergence_report(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the ten words each overuses most."""
    return source_divergence.source_divergence(load_table(spark, root, "documents"))


def filter_order_audit(spark: SparkSession, root: str, batches: int = 4) -> DataFrame:
    """What five quality filters remove from each language in every order, counted from a stream of documents."""
    work = new_work_dir(spark, "filter_audit")
    docs = table_stream(spark, root, "documents", batches=batches).select(
        "doc_id", "text", F.coalesce("lang", F.lit("")).alias("part"))
    labels = load_table(spark, root, "labels").where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    slices = total_bytes(spark, table_path(root, "documents")) // SLICE_BYTES + 1
    run_to_end(filter_audit.filter_changes(docs, labels, f"{work}/counters", f"{work}/checkpoint", slices))
    return filter_audit.order_effects(filter_audit.part_counts(spark, f"{work}/counters"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document lie in benchmark passages, and of which items."""
    hits = decontamination.benchmark_hits(load_table(spark, root, "documents"), load_table(spark, root, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return hits.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"), "spans")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts that speak about the quality of every document, and whether it is kept."""
    rows = quality_votes.quality_posterior(load_table(spark, root, "documents"))
    failed = quality_votes.base_failed()
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality", "votes")


def mixed_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Words taken from every document when the sources are mixed to their target shares."""
    mixed = mixing.mix_sources(load_table(spark, root, "documents"))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target",
                        (F.col("mix.size") * F.col("mix.copies")).alias("taken"), "mix.copies")


def corpus_shards(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """Shard and slot of every document, in equal counts along a curve through its metadata."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = load_table(spark, root, "documents").select(
        "doc_id", "lang", "source", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = curve_shards.cut_shards(docs, ["lang", "source", "size"], shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels, chosen by id, is held out from learning."""
    docs, labels = load_table(spark, root, "documents"), load_table(spark, root, "labels")
    model = toxicity.fit_toxicity(docs, labels.where(bucket("doc_id", 5) != 0))
    scored = docs.select("doc_id", "lang", toxicity.toxicity_score(model, F.col("text")).alias("score"))
    return scored.select(
        "doc_id", F.coalesce(bucket("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        toxicity.is_toxic(model, F.col("score"), F.col("lang")).alias("toxic"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a third of the documents, chosen by id, is held out from learning."""
    docs = load_table(spark, root, "documents")
    model = language_id.fit_language_model(docs.where(bucket("doc_id", 3) != 1))
    found = docs.select("doc_id", language_id.detected_language(model, F.col("text")).alias("found"))
    return found.select("doc_id", F.coalesce(bucket("doc_id", 3) == 1, F.lit(False)).alias("held_out"),
                        F.col("found.lang").alias("lang_pred"), "found.score")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    pages = load_table(spark, root, "pages").select("page_id", "url", page_text.page_text(F.col("html")).alias("text"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, what its training windows hold when read back: turns, trained text and size."""
    windows = chat_windows.chat_windows(turns)
    lines = F.transform(chat_windows.new_turns(), lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    part = F.struct("window", F.array_join(lines, "").alias("turns"), chat_windows.trained_text().alias("trained"))
    read = windows.select("conv_id", part.alias("part"), F.size(lines).alias("n_turns"), F.length("text").alias("chars"))
    read = read.groupBy("conv_id").agg(
        F.array_sort(F.collect_list("part")).alias("parts"), F.sum("n_turns").alias("n_turns"),
        F.sum("chars").alias("formatted_chars"), F.count("*").alias("n_windows"))
    trained = F.array_join("parts.trained", "")
    return read.select(
        "conv_id", "n_turns", F.sha2(F.array_join("parts.turns", ""), 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"),
        "formatted_chars", "n_windows")
