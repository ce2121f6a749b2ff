"""Near-duplicate documents by the overlap of their word shingles, found with SuperMinHash signatures."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerline.llm.corpus import in_pieces, utf8
from ledgerline.operators.components import connected_components
from ledgerline.session import stored

SHINGLE_WORDS = 5
#: Least overlap of linked documents: shared shingles in a hundred shingles of either.
LEAST_PERCENT = 85
#: A pair that overlaps by 85 % shares no band with a probability of 2 in a billion.
BANDS, BAND_ROWS = 42, 6
#: Elements whose permutations are drawn at a time, which bounds the memory a long text needs.
BLOCK = 1 << 16
#: Shingles compared in one task; larger groups of candidates are cut into blocks that meet in pairs.
TASK_SHINGLES = 1_000_000
#: Odd factors that tell the places of a word in a shingle apart.
WORD_FACTORS = np.array([pow(0x9E3779B97F4A7C15, i, 2**64) for i in range(1, SHINGLE_WORDS + 1)], np.uint64)
PRINTS = "struct<n_shingles:long, shingles:binary, bands:array<long>>"


def mixed(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit numbers so that every bit depends on every other."""
    x = values + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: list[bytes], size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Distinct hashes of each text's shingles.

    A to Z are lower-cased and words split at ASCII white space. A text with
    fewer words than a shingle is one shingle as a whole; without words it has none.
    """
    codes: dict[bytes, int] = {}
    sets = []
    for text in texts:
        words = text.lower().split()
        codes.update((word, xxh64_intdigest(word)) for word in set(words).difference(codes))
        hashes = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
        span = min(size, len(words))
        joined = np.full(len(words) - span + 1 if words else 0, span, np.uint64)
        for i in range(span):
            joined += hashes[i:i + len(joined)] * WORD_FACTORS[i]
        joined.sort()
        sets.append(mixed(joined[np.r_[True, joined[1:] != joined[:-1]]] if len(joined) else joined))
    return sets


def signatures(elements: np.ndarray, owners: np.ndarray, sets: int, length: int) -> np.ndarray:
    """SuperMinHash signature of each set, as rows of ``length`` ranks with a random fraction.

    Every element permutes the slots at random and offers its j-th slot the
    value j plus a fraction; a slot keeps the least offer. Permutations make
    the slots of a set depend on each other, which lowers the variance
    against independent hashes. Elements are walked rank by rank and a set
    stops as soon as no later rank can beat its largest slot.
    """
    slots = np.full((sets, length), np.iinfo(np.uint64).max)
    flat = slots.reshape(-1)
    for start in range(0, len(elements), BLOCK):
        element, owner = elements[start:start + BLOCK], owners[start:start + BLOCK]
        order = np.tile(np.arange(length, dtype=np.uint16), (len(element), 1))
        present, going = np.unique(owner), np.zeros(sets, bool)
        for rank in range(length):
            draw = mixed(element, rank + 1)
            row = np.arange(len(element))
            pick = rank + ((draw & np.uint64(0xFFFFFFFF)) * np.uint64(length - rank) >> np.uint64(32)).astype(np.int64)
            slot = order[row, pick]
            order[row, pick] = order[:, rank]
            np.minimum.at(flat, owner * length + slot, np.uint64(rank << 32) | (draw >> np.uint64(32)))
            present = present[slots[present].max(axis=1) >= np.uint64((rank + 1) << 32)]
            if not len(present):
                break
            going[:] = False
            going[present] = True
            left = np.flatnonzero(going[owner])
            if len(left) < len(owner):
                element, owner, order = element[left], owner[left], order[left]
    return slots


def shingle_prints(text: Column, bands: int = BANDS, band_rows: int = BAND_ROWS) -> Column:
    """Per text: how many shingles it has, a 128-bit key of their set, and one hash for each band of its signature."""
    def prints(texts: list[bytes]) -> list[tuple]:
        sets = shingle_sets(texts)
        sizes = np.array([len(s) for s in sets])
        elements, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        slots = signatures(elements, owners, len(sets), bands * band_rows).reshape(len(sets), bands, band_rows)
        keys = np.tile(np.arange(bands, dtype=np.uint64), (len(sets), 1))
        for i in range(band_rows):
            keys = mixed(keys + slots[:, :, i])
        return [(len(s), set_key(s), key) if len(s) else (0, None, None) for s, key in zip(sets, keys.view(np.int64))]

    @F.arrow_udf(PRINTS)
    def all_prints(texts: pa.Array) -> pa.Array:
        rows = [row for piece in in_pieces(utf8(texts)) if piece for row in prints(piece)]
        sizes, sets, keys = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(sizes, "int64"), pa.array(sets, "binary"), pa.array(keys, pa.list_(pa.int64()))],
            ["n_shingles", "shingles", "bands"])
    return all_prints(text)


def set_key(shingles: np.ndarray) -> bytes:
    """128 bits that equal sets share."""
    return np.array([mixed(shingles, 901).sum(), mixed(shingles, 902).sum()], np.uint64).tobytes()


def overlap_links(sets: list[np.ndarray], least_percent: int = LEAST_PERCENT) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect sets exactly as all pairs with enough overlap would.

    Counts the shingles that a set shares with all others through an index
    of the shingles. Walks from set to set and takes each reached one out of
    the rest, so a dense group gives one link a member, not one a pair.
    """
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    holders = owners[np.argsort(shingle, kind="stable")]
    ends = np.cumsum(np.bincount(shingle))
    starts = np.r_[0, ends[:-1]]
    edges = np.r_[0, np.cumsum(sizes)]
    rest = np.ones(len(sets), bool)
    for first in range(len(sets)):
        reached = [first] if rest[first] else []
        rest[first] = False
        while reached:
            member = reached.pop()
            own = shingle[edges[member]:edges[member + 1]]
            shared = np.bincount(np.concatenate([holders[starts[s]:ends[s]] for s in own]), minlength=len(sets))
            near = np.flatnonzero(rest & (100 * shared >= least_percent * (sizes + sizes[member] - shared)))
            if len(near):
                yield member, near
                rest[near] = False
                reached.extend(near.tolist())


def _confirmed(candidates: DataFrame, least_percent: int) -> DataFrame:
    """Links (a, b) between the keys of sets that overlap enough, from texts with ``key``, ``root`` and ``n``.

    Texts with one root are compared in one task. If they have more than
    ``TASK_SHINGLES``, they are dealt into blocks and every two blocks meet.
    """
    totals = candidates.groupBy("root").agg(F.sum("n").alias("total"))
    blocks = F.ceil(F.col("total") * 2 / TASK_SHINGLES).cast("int")
    dealt = candidates.join(totals, "root").withColumn("blocks", F.when(F.col("total") > TASK_SHINGLES, blocks).otherwise(1))
    own = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))
    met = F.filter(pairs, lambda pair: (F.col("blocks") == 1) | (pair["low"] < pair["high"]))
    dealt = dealt.select("text", F.explode(met).alias("pair"), "root")
    dealt = dealt.select(F.xxhash64("root", "pair").alias("task"), "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sets in _whole_groups(batches):
            keys = [set_key(s) for s in sets]
            for member, near in overlap_links(sets, least_percent):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([keys[member]] * len(near)), pa.array([keys[i] for i in near])], ["a", "b"])

    return dealt.repartition("task").sortWithinPartitions("task").mapInArrow(compare, "a binary, b binary")


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The shingle sets of each run of equal tasks in sorted batches."""
    held, sets = None, []
    for batch in batches:
        for task, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
            if task != held and sets:
                yield sets
                sets = []
            held = task
            sets += shingle_sets([text])
    if sets:
        yield sets


def overlap_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Near-duplicate group of each document by shared shingles, one row per input row.

    Returns the id, ``n_shingles`` (distinct ones) and ``component_id``, the
    smallest id reachable over documents that share at least
    ``least_percent`` of a hundred of their joint shingles; null if no member
    has an id. Null texts and texts without words are linked with nothing.

    Texts with equal sets count as one. Those that share a band of their
    signatures become candidates, whose groups are compared on the whole sets.
    Only texts with a candidate are read again.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                       shingle_prints(F.col(text_col)).alias("found"))
    rows = stored(rows.select("id", "text_hash", "found.*"), "super_minhash")
    one = F.min(F.struct(F.col("id").isNull(), "id", "text_hash"))
    sets = rows.where("n_shingles > 0").groupBy("shingles").agg(
        one.alias("one"), F.first("bands").alias("bands"), F.first("n_shingles").alias("n"))
    sets = stored(sets.select("shingles", "one.id", "one.text_hash", "n", "bands", F.xxhash64("shingles").alias("node")),
                  "super_minhash")

    filed = sets.select("node", F.explode("bands").alias("band"))
    shared = filed.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    links = filed.join(stored(shared.select("band", "low"), "super_minhash"), "band")
    roots = connected_components(links.select(F.col("node").alias("a"), F.col("low").alias("b")))
    roots = roots.union(roots.select("root", "root")).distinct()

    chosen = sets.join(roots, "node").select("shingles", "n", "root", F.col("id").alias("own_id"), F.col("text_hash").alias("own_hash"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    same = F.col("id").eqNullSafe(F.col("own_id")) & (F.col("text_hash") == F.col("own_hash"))
    candidates = texts.join(chosen, same).select(F.col("shingles").alias("key"), "root", "n", "text")
    candidates = stored(candidates.dropDuplicates(["key"]), "super_minhash")

    joined = connected_components(_confirmed(candidates, least_percent))
    member = sets.join(joined, sets.shingles == joined.node, "left").select(
        "shingles", "id", F.coalesce("root", "shingles").alias("root"))
    lowest = member.groupBy("root").agg(F.min("id").alias("component_id"))
    groups = stored(member.join(lowest, "root").select("shingles", "component_id"), "super_minhash")
    found = rows.select("id", "n_shingles", "shingles").join(groups, "shingles", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    return found.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"))
