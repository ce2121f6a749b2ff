"""What each quality filter removes in every possible order, kept current as documents arrive."""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterator
from itertools import permutations

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.llm.corpus import utf8
from ledgerline.sources.storage import exists

#: Short, repetitive, capitals, symbols, copy. Filter number i has bit i in a document's mask.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
CAPITALS = bytes(range(65, 91))
SYMBOLS = b"#$%&*|"
#: Documents with one id, or none, are dealt over so many tasks when their labels are looked up.
SALTS = 8
CELL = "part string, mask int, good boolean, toxic boolean"
#: What is known of a row when it reaches the state of its text: it may have the smallest id, cannot, or has none.
OPEN, COPIED, NO_ID = range(3)
TEXTS = f"slice long, text_key binary, doc_id long, known int, {CELL}, rows long"
CHANGES = f"{CELL}, change long"


def own_failures(text: bytes) -> int:
    """Mask of the filters that a text fails by itself: all but the one for copies."""
    words = text.split()
    return (len(words) < 200) | (100 * len(set(words)) < 50 * len(words)) << 1 | (
        100 * (len(text) - len(text.translate(None, CAPITALS))) > 3 * len(text.decode())) << 2 | (
        len(text.translate(None, SYMBOLS)) < len(text)) << 3


def _mask(text: Column) -> Column:
    @F.arrow_udf("int")
    def mask_all(texts: pa.Array) -> pa.Array:
        return pa.array([int(own_failures(text)) for text in utf8(texts)], "int32")
    return mask_all(text)


def _lowest_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the rows of each text within a batch, so that a text with many copies sends few rows on."""
    names = [field.split()[0] for field in TEXTS.split(", ")]
    types = ["int64", "binary", "int64", "int32", "string", "int32", "bool", "bool", "int64"]
    for batch in batches:
        rows = list(zip(*(column.to_pylist() for column in batch.columns)))
        lowest: dict[bytes, int] = {}
        for _, key, doc_id, *_ in rows:
            if doc_id is not None:
                lowest[key] = min(doc_id, lowest.get(key, doc_id))
        merged = Counter()
        for part, key, doc_id, *cell in rows:
            low = lowest.get(key, 0)
            merged[part, key, low, NO_ID if doc_id is None else COPIED if doc_id > low else OPEN, *cell] += 1
        if merged:
            columns = zip(*((*row, count) for row, count in merged.items()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def _changes(_, frames, state) -> Iterator[pd.DataFrame]:
    """Count new rows, and take back those that a smaller id turns into copies.

    The state holds, for every text of a slice, the smallest id so far and how
    many rows of each kind have it; only these pass the filter for copies.
    """
    texts = pickle.loads(state.get[0]) if state.exists else {}
    changes = Counter()
    for frame in frames:
        for _, key, doc_id, known, *cell, rows in zip(*(frame[column].tolist() for column in frame)):
            part, mask, good, toxic = cell = tuple(cell)
            low, held = texts.get(key, (None, {}))
            if known == OPEN and (low is None or doc_id < low):
                for old, count in held.items():
                    changes[old] -= count
                    changes[old[0], old[1] | COPY, *old[2:]] += count
                low, held = texts[key] = doc_id, {}
            if known == COPIED or known == OPEN and doc_id > low:
                changes[part, mask | COPY, good, toxic] += rows
            else:
                changes[cell] += rows
                if known == OPEN:
                    held[cell] = held.get(cell, 0) + rows
    state.update((pickle.dumps(texts),))
    yield pd.DataFrame([(*cell, count) for cell, count in changes.items() if count],
                       columns=["part", "mask", "good", "toxic", "change"])


def filter_changes(docs: DataFrame, labels: DataFrame, counters: str, checkpoint: str,
                   slices: int = 1024) -> StreamingQuery:
    """Stream documents into part counters: rows by part, failed filters and labels.

    ``docs`` is a stream with ``doc_id``, ``text`` and ``part``; ``labels`` has
    ``doc_id``, ``good`` and ``toxic``. A text is a copy if a smaller id has
    the same one, whenever that arrives: Spark's state store keeps the smallest
    id of every text, and a smaller one takes the earlier count back. Each
    micro-batch writes its changes under its own number, so a repeated one
    replaces them. The query stops when all files are read; started again with
    the same folders, it goes on with new ones.

    The state is kept in ``slices``, each with the texts of one range of
    hashes; choose their number so that a slice gets some hundred texts.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", "part", _mask(text).alias("mask"), F.unhex(F.sha2(text, 256)).alias("text_key"))
    code = F.xxhash64("text_key")
    rows = rows.withColumns({"salt": F.pmod(code, F.lit(SALTS)), "slice": F.pmod(F.shiftright(code, 8), F.lit(slices))})
    labels = labels.withColumn("salt", F.explode(F.expr(f"sequence(0L, {SALTS - 1}L)")))
    # Labels grow with the documents, so they are shuffled and never gathered on the driver to be broadcast.
    known = rows.join(labels.hint("merge"), ["doc_id", "salt"], "left").select(
        "slice", "text_key", "doc_id", "part", "mask", F.coalesce("good", F.lit(False)).alias("good"),
        F.coalesce("toxic", F.lit(False)).alias("toxic"))
    merged = known.mapInArrow(_lowest_first, TEXTS)
    changes = merged.groupBy("slice").applyInPandasWithState(
        _changes, CHANGES, "texts binary", "update", "NoTimeout")

    def write(batch: DataFrame, number: int) -> None:
        summed = batch.groupBy("part", "mask", "good", "toxic").agg(F.sum("change").alias("change"))
        summed.write.mode("overwrite").parquet(f"{counters}/batch={number}")

    return changes.writeStream.outputMode("update").foreachBatch(write).option(
        "checkpointLocation", checkpoint).trigger(availableNow=True).start()


def part_counts(spark: SparkSession, counters: str) -> DataFrame:
    """Rows of each part, mask and pair of labels after all micro-batches so far."""
    if not exists(spark, counters):
        return spark.createDataFrame([], f"{CELL}, rows long")
    changes = spark.read.schema(CHANGES).parquet(counters)
    return changes.groupBy("part", "mask", "good", "toxic").agg(F.sum("change").alias("rows")).where("rows > 0")


def order_effects(cells: DataFrame) -> DataFrame:
    """Per part, order of the filters and step: what that filter keeps and removes.

    ``cells`` has one row for each part, mask and pair of labels, with ``rows``.
    What a filter removes depends only on which filters ran before it, not on
    their order, so 80 cases are counted and then looked up for all 600 steps.
    """
    steps = [("".join(FILTERS[i] for i in order), step, order[step - 1], sum(1 << i for i in order[:step - 1]))
             for order in permutations(range(len(FILTERS))) for step in range(1, len(FILTERS) + 1)]
    cases = sorted({(own, before) for _, _, own, before in steps})
    weight = {case: sum((own, before) == case for _, _, own, before in steps) for case in cases}
    case = F.explode(F.array(*[F.struct(*[F.lit(x).alias(name) for x, name in zip(
        (own, before, 1 << own, weight[own, before]), ("own", "before", "bit", "orders"))]) for own, before in cases]))
    reached = F.col("mask").bitwiseAND(F.col("case.before")) == 0
    fails = F.col("mask").bitwiseAND(F.col("case.bit")) != 0

    def rows(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    counted = cells.withColumn("case", case).groupBy("part", "case").agg(
        rows(reached & ~fails).alias("kept"), rows(reached & fails).alias("removed"),
        rows(~reached & fails).alias("redundant"), rows(F.col("mask") == F.col("case.bit")).alias("unique_fails"),
        rows(reached & fails & F.col("good")).alias("good_lost"), rows(reached & fails & F.col("toxic")).alias("toxic_lost"))
    counted = counted.withColumns({
        "own": F.col("case.own"), "before": F.col("case.before"),
        "shapley": F.expr("SUM(removed * case.orders) OVER (PARTITION BY part, case.own)")})
    orders = cells.sparkSession.createDataFrame(steps, "filter_order string, step int, own int, before int")
    return counted.join(F.broadcast(orders), ["own", "before"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
