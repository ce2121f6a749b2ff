"""Benchmark passages in training documents, found by winnowed fingerprints."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerline.llm.corpus import fresh_name, utf8
from ledgerline.session import stored

WINDOW_WORDS = 10
#: Lower-cases A to Z and turns every other ASCII character but letters and digits into a space.
WORD_BYTES = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in bytes(range(256)).lower())
#: Slots of the filter that test fingerprints pass on their way into the join; a fixed half megabyte.
FILTER_BITS = 1 << 22
MIXER = 0x9E3779B97F4A7C15

MARKS = ("array<struct<span:int, hash:long, at:int, gram:string, "
         "before:array<string>, after:array<string>>>")


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and all non-ASCII characters."""
    return text.translate(WORD_BYTES).split()


def gram_size(span: int) -> int:
    """Words a fingerprint covers so that every shared run of ``span`` words holds one."""
    return max(1, span // 2) if span >= WINDOW_WORDS else span


def winnow(words: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of the k-grams that winnowing keeps.

    Of every ``span - k + 1`` consecutive k-grams the one with the smallest
    hash stays, so two texts that share ``span`` words keep the same k-gram
    in them.
    """
    size = gram_size(span)
    count = len(words) - size + 1
    if count < 1 or len(words) < span:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    grams = np.zeros(count, np.uint64)
    for i in range(size):
        grams = (grams + words[i:i + count]) * np.uint64(MIXER)
        grams ^= grams >> np.uint64(29)
    width = span - size + 1
    starts = count - width + 1
    lowest = grams[:starts]
    for i in range(1, width):
        lowest = np.minimum(lowest, grams[i:i + starts])
    kept, unsettled = np.zeros(count, bool), np.ones(starts, bool)
    for i in reversed(range(width)):
        found = unsettled & (grams[i:i + starts] == lowest)
        kept[i:i + starts] |= found
        unsettled &= ~found
    at = np.flatnonzero(kept)
    return at, grams[at]


def _marks(text: Column, spans: list[int], known: np.ndarray | None, edge: str) -> Column:
    """Word count and fingerprints of a text, each with the words around it.

    With ``known``, only fingerprints that may occur in it are returned.
    Beyond the text's ends the neighbours read ``edge``, which is no word.
    """
    @F.arrow_udf(f"struct<n_words:long, marks:{MARKS}>")
    def mark_all(texts: pa.Array) -> pa.Array:
        counts, rows = [], []
        for raw in utf8(texts):
            words = words_of(raw)
            hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
            marks = []
            for span in spans or [min(len(words), WINDOW_WORDS)] * bool(words):
                at, grams = winnow(hashes, span)
                if known is not None:
                    slot = grams & np.uint64(FILTER_BITS - 1)
                    seen = (known[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
                    at, grams = at[seen], grams[seen]
                size = gram_size(span)
                reach = span - size
                for i, value in zip(at.tolist(), grams.view(np.int64).tolist()):
                    before = [w.decode("utf8", "replace") for w in words[max(0, i - reach):i][::-1]]
                    after = [w.decode("utf8", "replace") for w in words[i + size:i + size + reach]]
                    marks.append({"span": span, "hash": value, "at": i,
                                  "gram": b" ".join(words[i:i + size]).decode("utf8", "replace"),
                                  "before": before + [edge] * (reach - len(before)),
                                  "after": after + [edge] * (reach - len(after))})
            counts.append(len(words))
            rows.append(marks)
        kind = pa.list_(pa.struct([
            ("span", pa.int32()), ("hash", pa.int64()), ("at", pa.int32()), ("gram", pa.string()),
            ("before", pa.list_(pa.string())), ("after", pa.list_(pa.string()))]))
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(rows, kind)], ["n_words", "marks"])
    return mark_all(text)


def _matched_run(ours: str, theirs: str) -> Column:
    """How many leading elements two arrays of neighbours have in common."""
    first_off = F.array_position(F.zip_with(ours, theirs, lambda x, y: x == y), False)
    return F.when(first_off == 0, F.size(ours)).otherwise(first_off - 1).cast("int")


def _known_slots(marks: DataFrame) -> np.ndarray:
    """A bitmap of the benchmark's fingerprints; at most ``FILTER_BITS / 64`` rows reach the driver."""
    slot = F.col("hash").bitwiseAND(FILTER_BITS - 1).alias("slot")
    words = marks.select(slot).groupBy(F.shiftright("slot", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(slot & 63 AS INT))")).alias("bits")).collect()
    known = np.zeros(FILTER_BITS // 64, np.int64)
    for row in words:
        known[row["word"]] = row["bits"]
    return known.view(np.uint64)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Benchmark passages inside each document, one row per input row.

    A passage is a run of ``WINDOW_WORDS`` words that a benchmark item also
    has; an item with fewer words counts as a whole. Both sides are reduced
    to winnowed fingerprints, joined on them, and every match is extended
    word by word to both sides; runs that reach the full length are hits.
    No shared passage of that length can be missed.

    Returns the id, ``text_hash``, ``n_words``, ``spans`` (merged
    [start, end) word ranges, in order) and ``items`` (sorted ids of the items
    found, as strings). Null and empty texts have no words and no hits; a
    null or empty benchmark text matches nothing. Passages of items without an
    id are hits too, but add nothing to ``items``.
    """
    theirs = benchmark.select(F.col(item_col).cast("string").alias("item"),
                              F.explode(_marks(F.col(item_text_col), [], None, "+")["marks"]).alias("mark"))
    theirs = stored(theirs.select("item", "mark.*").distinct(), "decontamination")
    spans = sorted(row[0] for row in theirs.select("span").distinct().collect())
    found = _marks(F.col(text_col), spans or [WINDOW_WORDS], _known_slots(theirs), "-")

    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), found.alias("found"))
    # Every row leads with one entry of span zero, so that rows without a match stay and repeats are counted.
    lead = F.expr(f"transform(array(text_hash), h -> CAST((0, h, 0, '', array(), array()) AS {MARKS[6:-1]}))")
    rows = rows.select("id", "text_hash", "found.n_words", F.explode(F.concat(lead, "found.marks")).alias("mark"))
    ours = rows.select("id", "text_hash", "n_words", "mark.*")
    theirs = theirs.select("item", "span", "hash", "gram", F.col("before").alias("item_before"),
                           F.col("after").alias("item_after"))
    matched = ours.join(theirs, ["span", "hash", "gram"], "left")
    left, right = _matched_run("before", "item_before"), _matched_run("after", "item_after")
    gram = F.size(F.split("gram", " "))
    hit = F.col("item_before").isNotNull() & (left + gram + right >= F.col("span"))
    matched = matched.select(
        "id", "text_hash", "n_words", (F.col("span") == 0).alias("lead"),
        F.when(hit, F.struct((F.col("at") - left).alias("start"), (F.col("at") + gram + right).alias("end"))).alias("run"),
        F.when(hit, F.col("item")).alias("item"))
    # One row for each run first: a passage that many items share is not carried on once per item.
    per_doc = matched.groupBy("id", "text_hash", "n_words").agg(
        F.count_if("lead").alias("copies"), F.array_sort(F.collect_set("run")).alias("runs"),
        F.array_sort(F.collect_set("item")).alias("items"))
    merged = F.expr("""
        aggregate(runs, CAST(array() AS array<struct<start:int, end:int>>), (done, run) ->
            CASE WHEN size(done) > 0 AND run.start <= element_at(done, -1).end
                 THEN concat(slice(done, 1, size(done) - 1), array(named_struct(
                      'start', element_at(done, -1).start, 'end', greatest(element_at(done, -1).end, run.end))))
                 ELSE concat(done, array(run)) END)""")
    one_each = per_doc.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return one_each.select(F.col("id").alias(id_col), "text_hash", "n_words", merged.alias("spans"), "items")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """The documents without any benchmark passage, with all their columns."""
    hits = benchmark_hits(docs, benchmark, id_col, text_col).where(F.size("spans") > 0)
    hit_id, hit_hash = fresh_name(docs, "hit_id"), fresh_name(docs, "hit_hash")
    hits = stored(hits.select(F.col(id_col).alias(hit_id), F.col("text_hash").alias(hit_hash)).distinct(), "decontamination")
    text_hash = fresh_name(docs, "text_hash")
    same = F.col(id_col).eqNullSafe(F.col(hit_id)) & (F.col(text_hash) == F.col(hit_hash))
    return docs.withColumn(text_hash, F.xxhash64(text_col)).join(hits, same, "left_anti").drop(text_hash)
