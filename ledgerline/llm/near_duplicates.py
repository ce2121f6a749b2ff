"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerline.operators.components import connected_components
from ledgerline.llm.corpus import fresh_name, utf8
from ledgerline.session import stored

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
#: Groups up to this size are compared pair by pair at once; larger ones member by member.
SMALL_GROUP = 16
#: Comparisons that one key's members may take in one task (about a second) before the rest is filed anew.
COMPARISONS = 1 << 29


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text: the majority of each bit over its shingles' hashes.

    A to Z are lower-cased, words are split at ASCII white space and repeated
    shingles count each time. A text with fewer words than a shingle is one
    shingle; one without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = np.cumsum([0, *map(len, words)]) + np.arange(len(words) + 1)
    size = min(shingle_words, len(words))
    spans = zip(starts[:-size].tolist(), (starts[size:] - 1).tolist())
    hashes = np.array([xxh64_intdigest(joined[i:j], HASH_SEED) for i, j in spans], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """``simhash`` of a text column, as a signed 64-bit integer."""
    @F.arrow_udf("long")
    def simhash_all(texts: pa.Array) -> pa.Array:
        prints = np.array([simhash(raw, shingle_words) for raw in utf8(texts)], np.uint64)
        return pa.array(prints.view(np.int64))
    return simhash_all(text)


def _edges(bits: int, segments: int) -> list[int]:
    return [bits * i // segments for i in range(segments + 1)]


def _filed(value: Column, bits: int, max_bits: int, segments: int, *within: Column) -> Column:
    """Keys under which the lowest ``bits`` bits of ``value`` are filed, so that close values share one.

    Two values within ``max_bits`` agree on some segment up to
    ``max_bits // segments`` bits, and the first ``max_bits % segments + 1``
    segments suffice at that distance if the rest are searched at one bit
    less. A value is filed under each segment as it is, and under the same
    with up to that many bits flipped. The key's lowest bit is 1 if bits were
    flipped and the seven above it number the segment; ``within`` are
    columns that a shared key also has to agree on.
    """
    radius, spare = divmod(max_bits, segments)
    edges = _edges(bits, segments)
    keys = []
    for number, (low, high) in enumerate(zip(edges, edges[1:])):
        reach = radius if number <= spare else radius - 1
        part = F.shiftrightunsigned(value, low).bitwiseAND((1 << (high - low)) - 1)
        for size in range(reach + 1):
            for flipped in combinations(range(high - low), size):
                near = part.bitwiseXOR(F.lit(sum(1 << b for b in flipped)))
                keys.append(F.struct(F.lit(2 * number + (size > 0)).cast("long").alias("kind"), near.alias("value")))
    return F.explode(F.transform(F.array(*keys), lambda key: F.shiftleft(
        F.xxhash64(F.shiftright(key.kind, 1), key.value, *within), 8).bitwiseOR(key.kind)))


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys and fingerprints of sorted batches, cut only between keys that differ in more than the lowest bit."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def joined():
        return tuple(np.concatenate(part) for part in zip(*held))

    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy()
        prints = batch.column(1).to_numpy().view(np.uint64)
        if not held or held[-1][0][-1] >> 1 != keys[-1] >> 1:
            cut = np.searchsorted(keys >> 1, keys[-1] >> 1)
            held.append((keys[:cut], prints[:cut]))
            yield joined()
            held, keys, prints = [], keys[cut:], prints[cut:]
        held.append((keys, prints))
    if held:
        yield joined()


def _chain(own: np.ndarray, near: np.ndarray, max_bits: int, comparisons: float) -> tuple[list, np.ndarray]:
    """Links that connect a group as all its close pairs with a member of ``own`` would, and members left over.

    ``own`` have the key's value themselves, ``near`` with flipped bits; two
    of ``near`` meet under a key of their own. Walks from member to member
    and takes each reached one out of the rest, so a dense group costs about
    one link a member, not one a pair. After ``comparisons`` the walk stops;
    all links still to be found are then among the members left over.
    """
    links, own_reached, near_reached = [], own[:0], own[:0]
    while len(own) + len(own_reached) and comparisons > 0:
        if len(near_reached) and len(own):
            member, near_reached, others = near_reached[0], near_reached[1:], near[:0]
        else:
            if not len(own_reached):
                own_reached, own = own[:1], own[1:]
            member, own_reached, others = own_reached[0], own_reached[1:], near
        close = np.bitwise_count(own ^ member) <= max_bits
        comparisons -= len(own) + len(others)
        if close.any():
            links.append((member, own[close]))
            own_reached, own = np.concatenate([own_reached, own[close]]), own[~close]
        close = np.bitwise_count(others ^ member) <= max_bits
        if close.any():
            links.append((member, near[close]))
            near_reached, near = np.concatenate([near_reached, near[close]]), near[~close]
    done = not len(own) + len(own_reached)
    return links, own if done else np.concatenate([own_reached, near_reached, own, near])


def _links(keys: np.ndarray, prints: np.ndarray, max_bits: int, comparisons: float) -> Iterator[tuple]:
    """Links (a, b, no key) inside the groups of adjacent keys, and members left over (a, no b, key)."""
    groups = keys >> 1
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    for start, size in zip(starts[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP]):
        members, flipped = prints[start:start + size], keys[start:start + size] & 1 == 1
        links, rest = _chain(members[~flipped], members[flipped], max_bits, comparisons)
        if links:
            yield np.repeat([a for a, _ in links], [len(b) for _, b in links]), np.concatenate([b for _, b in links]), None
        if len(rest):
            yield rest, None, np.full(len(rest), keys[start])
    ends = np.repeat(starts + sizes, sizes)
    rows = np.flatnonzero(np.repeat((sizes > 1) & (sizes <= SMALL_GROUP), sizes))
    for step in range(1, SMALL_GROUP):
        rows = rows[rows + step < ends[rows]]
        close = rows[np.bitwise_count(prints[rows] ^ prints[rows + step]) <= max_bits]
        if len(close):
            yield prints[close], prints[close + step], None


def _compared(filed: DataFrame, max_bits: int, comparisons: float) -> DataFrame:
    """Compare the fingerprints under each key; rows as ``_links`` gives them."""
    def column(values, size):
        return pa.nulls(size, pa.int64()) if values is None else pa.array(values.view(np.int64))

    def compare(batches):
        for keys, prints in _whole_groups(batches):
            if len(keys):
                for found in _links(keys, prints, max_bits, comparisons):
                    yield pa.RecordBatch.from_arrays([column(c, len(found[0])) for c in found], ["a", "b", "key"])

    grouped = filed.repartition(F.shiftright("key", 1)).sortWithinPartitions("key")
    return grouped.mapInArrow(compare, "a long, b long, key long")


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, segments: int = 3,
                      comparisons: int = COMPARISONS) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints at up to ``max_bits`` differing bits.

    Multi-index hashing: each fingerprint is filed under the small Hamming
    balls around its segments, and only fingerprints that share a key are
    compared, over all 64 bits. The links join the same components as all
    close pairs would.

    If many fingerprints share a key without being close, the task that
    compares them stops after ``comparisons``. Those left over are filed
    again, under that key and the segments of their other bits, which deals
    them over all tasks; no link is lost.
    """
    filed = prints.select(_filed(F.col("fingerprint"), 64, max_bits, segments).alias("key"), "fingerprint")
    found = stored(_compared(filed, max_bits, comparisons), "near_duplicates")
    links, rest = found.where("b is not null").select("a", "b"), found.where("b is null")
    if not rest.isEmpty():
        # Turned so that the shared segment comes last, the other bits are the lowest ones.
        turned, segment = F.lit(None).cast("long"), F.shiftright("key", 1).bitwiseAND(127)
        for number, high in enumerate(_edges(64, segments)[1:]):
            other = F.shiftrightunsigned("a", high % 64).bitwiseOR(F.shiftleft("a", -high % 64))
            turned = F.when(segment == number, other).otherwise(turned)
        rest = rest.select(F.col("a").alias("fingerprint"), "key", turned.alias("turned"))
        again = _filed(F.col("turned"), 64 - 64 // segments, max_bits, segments, F.col("key"))
        links = links.union(_compared(rest.select(again.alias("key"), "fingerprint"), max_bits, float("inf"))
                            .select("a", "b"))
    return links.distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Each document's fingerprint and near-duplicate group, one row per input row.

    Returns the id, ``fingerprint`` (signed 64-bit), ``text_hash`` and
    ``component_id``, the smallest id reachable over links of up to
    ``max_bits`` bits (null if no member has an id). Null and empty texts
    share fingerprint zero and so one group. Documents with equal
    fingerprints are linked through one entry, so groups of copies of any
    size cost one comparison.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = stored(rows.select("id", F.xxhash64("text").alias("text_hash"),
                              fingerprint(F.col("text"), shingle_words).alias("fingerprint")), "near_duplicates")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("id").alias("low")), "near_duplicates")
    roots = connected_components(fingerprint_links(distinct, max_bits))
    member = distinct.join(roots, distinct.fingerprint == roots.node, "left")
    member = stored(member.select("fingerprint", "low", F.coalesce("root", "fingerprint").alias("root")),
                    "near_duplicates")
    lowest = member.groupBy("root").agg(F.min("low").alias("component_id"))
    groups = stored(member.join(lowest, "root").select("fingerprint", "root", "component_id"), "near_duplicates")
    return rows.join(groups, "fingerprint").select(
        F.col("id").alias(id_col), "fingerprint", "text_hash", "root", "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, with all its columns.

    A null id sorts last; among rows with one id the smallest text hash
    stays, and of fully repeated rows one.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, max_bits)
    kept_id, kept_hash = fresh_name(docs, "kept_id"), fresh_name(docs, "kept_hash")
    first = F.min(F.struct(F.col(id_col).isNull(), F.col(id_col).alias(kept_id), F.col("text_hash").alias(kept_hash)))
    kept = stored(groups.groupBy("root").agg(first.alias("first")).select(f"first.{kept_id}", f"first.{kept_hash}"),
                  "near_duplicates")
    text_hash = fresh_name(docs, "text_hash")
    hashed = docs.withColumn(text_hash, F.xxhash64(text_col))
    same = F.col(id_col).eqNullSafe(F.col(kept_id)) & (F.col(text_hash) == F.col(kept_hash))
    return hashed.join(kept, same, "left_semi").dropDuplicates([id_col, text_hash]).drop(text_hash)
