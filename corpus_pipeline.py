"""The training corpus pipeline: clean, deduplicate, decontaminate, mix and shard the documents.

``STAGES`` lists (name, function) in order. Each function takes the session,
the documents that the stage before it kept, and the folder with the tables.
All but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.curve_shards import cut_shards
from ledgerline.llm.decontamination import remove_contaminated
from ledgerline.llm.mixing import take_copies
from ledgerline.llm.near_duplicates import keep_one_per_group
from ledgerline.llm.toxicity import fit_toxicity, remove_toxic
from ledgerline.session import stored
from ledgerline.sources.tables import load_table

SHARDS = 24


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the network, trained on the labelled ones, does not reject."""
    return remove_toxic(docs, fit_toxicity(docs, load_table(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return keep_one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    return remove_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in as many copies as bring every source to its target share of words."""
    return take_copies(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their shard and slot."""
    return cut_shards(docs, ["lang", "source", "n_chars"], SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each to the stored result of the one before."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus_pipeline")
    return docs
