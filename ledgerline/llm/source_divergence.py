"""How far the sources of each language differ in the words they use, and by which words."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.corpus import utf8
from ledgerline.session import stored

#: Everything but letters and non-ASCII characters ends a term; A to Z are lower-cased.
TERM_BYTES = bytes(c if chr(c).isalpha() or c > 127 else 32 for c in bytes(range(256)).lower())
#: Distinct terms that a task holds before it passes their counts on.
HELD_TERMS = 500_000
#: Counts, of terms by sources, whose trees are built and compared in one task.
TASK_CELLS = 1 << 18
#: Leaves of pairs of trees that are compared at once.
PAIR_LEAVES = 1 << 22
#: Rates are counted in billionths; every count is raised by two, so that no term is impossible.
SCALE, RAISE = 1_000_000_000, 2


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences of each term, and rows that hold it, from columns ``lang``, ``source`` and ``text``.

    Counts of one language, source and term may come in several rows. A row with the empty
    term stands for the group itself, so that groups without any term appear as well.
    """
    def emit(held) -> Iterator[pa.RecordBatch]:
        for (lang, source), (words, rows) in held.items():
            terms = [b"", *words]
            columns = [pa.array([lang] * len(terms), "string"), pa.array([source] * len(terms), "string"),
                       pa.array(terms, "binary").cast("string"), pa.array([0, *words.values()], "int64"),
                       pa.array([0, *map(rows.__getitem__, words)], "int64")]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "count", "rows"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = defaultdict(lambda: (Counter(), Counter()))
        for batch in batches:
            langs, sources = (batch.column(i).to_pylist() for i in range(2))
            for lang, source, text in zip(langs, sources, utf8(batch.column(2))):
                terms = text.translate(TERM_BYTES).split()
                words, rows = held[lang, source]
                words.update(terms)
                rows.update(set(terms))
            if sum(len(words) for words, _ in held.values()) > HELD_TERMS:
                yield from emit(held)
                held.clear()
        yield from emit(held)

    return docs.mapInArrow(count, "lang string, source string, term string, count long, rows long")


def rates(counts: np.ndarray, words: np.ndarray, terms: int) -> np.ndarray:
    """Smoothed share of each count in its group's ``words``, in whole billionths plus one."""
    if len(counts) and counts.max() > 9e9:  # the product would not fit 64 bits
        return (1 + SCALE * (counts.astype(object) + RAISE) // (words.astype(object) + RAISE * terms)).astype(np.int64)
    return 1 + SCALE * (counts + RAISE) // (words + RAISE * terms)


def shared_trees(leaves: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Binary trees over the rows of ``leaves``, in which equal subtrees are one node.

    Returns the distinct leaf values, for each level above them the two
    children of every node, and each row's root. The width is a power of two.
    """
    values, nodes = np.unique(leaves, return_inverse=True)
    nodes, levels, known = nodes.reshape(leaves.shape), [], len(values)
    while nodes.shape[1] > 1:
        pairs, place = np.unique(nodes[:, ::2] * known + nodes[:, 1::2], return_inverse=True)
        levels.append(np.stack(np.divmod(pairs, known), axis=1))
        nodes, known = place.reshape(len(leaves), -1), len(pairs)
    return values, levels, nodes[:, 0]


def tree_distances(counts: np.ndarray, words: np.ndarray, terms: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Summed term distances of each two groups, given their counts (groups by terms).

    The trees of two groups are walked together from their roots. Node pairs
    that were met before, in whatever groups with the same totals, are not
    walked again: each is priced once.
    """
    width = 1 << max(counts.shape[1] - 1, 0).bit_length()
    leaves = np.pad(counts, ((0, 0), (0, width - counts.shape[1])), constant_values=-1)
    values, levels, roots = shared_trees(leaves)
    totals, total = np.unique(words, return_inverse=True)
    firsts, seconds = np.triu_indices(len(counts), 1)

    def prices(depth: int, kind: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        nodes = len(levels[depth - 1]) if depth else len(values)
        pairs, place = np.unique((kind * nodes + a) * nodes + b, return_inverse=True)
        kind, b = np.divmod(pairs, nodes)
        kind, a = np.divmod(kind, nodes)
        if depth:
            below = levels[depth - 1]
            halves = prices(depth - 1, np.tile(kind, 2), below[a].T.ravel(), below[b].T.ravel())
            return (halves[:len(kind)] + halves[len(kind):])[place]
        p = rates(values[a], totals[kind // len(totals)], terms)
        q = rates(values[b], totals[kind % len(totals)], terms)
        return np.where(values[a] < 0, 0, (p - q) ** 2 // (p + q))[place]

    step = max(1, PAIR_LEAVES // width)
    kinds = total[firsts] * len(totals) + total[seconds]
    found = [prices(len(levels), kinds[i:i + step], roots[firsts[i:i + step]], roots[seconds[i:i + step]])
             for i in range(0, len(firsts), step)]
    return firsts, seconds, np.concatenate([np.empty(0, np.int64), *found])


def _block_distances(rows: pa.Table) -> pa.Table:
    """Distances of all sources over one block of a language's terms.

    Rows without a term list the sources with their word totals.
    """
    lang, terms = rows["lang"][0], rows["terms"][0].as_py()
    groups, own = rows.filter(pc.is_null(rows["term"])), rows.filter(pc.is_valid(rows["term"]))
    names = groups["source"].combine_chunks()
    source = own["source"].combine_chunks().to_pylist()
    number = {name: i for i, name in enumerate(names.to_pylist())}
    # Common terms first, so that the rare ones, mostly absent, form long equal stretches.
    ranked = sorted(set(zip((-total for total in own["total"].to_pylist()), own["term"].to_pylist())))
    place = {term: i for i, (_, term) in enumerate(ranked)}
    counts = np.zeros((len(names), len(place)), np.int64)
    counts[[number[s] for s in source], [place[t] for t in own["term"].to_pylist()]] = own["count"].to_numpy()
    a, b, values = tree_distances(counts, groups["words"].to_numpy(), terms)
    return pa.table({"lang": pa.array([lang.as_py()] * len(a), "string"), "a": names.take(pa.array(a)),
                     "b": names.take(pa.array(b)), "value": values})


def _rate(count: str, words: str) -> Column:
    """``rates`` as a Spark expression; decimals keep it exact at any size."""
    return F.expr(f"1 + CAST({SCALE} AS DECIMAL(10, 0)) * CAST({count} + {RAISE} AS DECIMAL(20, 0)) DIV ({words} + {RAISE} * terms)")


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      least_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """Distance of each source to the others of its language, and the terms it overuses most.

    Terms are runs of letters, lower-cased from A to Z; a language keeps those
    that at least ``least_docs`` of its rows hold. A term's distance between
    two groups is ``(p - q)^2 / (p + q)`` of its smoothed rates, all in whole
    numbers. Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and
    ``rank``: part ``pair`` has a row for each other source, with the sum over
    all kept terms; part ``term`` the ``top_terms`` terms that the source uses
    more than its language does. Null values count as empty ones; a source
    without terms still has its pairs. Repeated rows count each time.
    """
    text = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in
                         ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    counts = stored(term_counts(text).groupBy("lang", "source", "term").agg(
        F.sum("count").alias("count"), F.sum("rows").alias("rows")), "source_divergence")
    terms = counts.where("term <> ''").groupBy("lang", "term").agg(F.sum("count").alias("total"), F.sum("rows").alias("rows"))
    terms = stored(terms.where(F.col("rows") >= least_docs).drop("rows"), "source_divergence")
    kept = stored(counts.drop("rows").join(terms, ["lang", "term"]), "source_divergence")

    sources = counts.where("term = ''").select("lang", "source").join(
        kept.groupBy("lang", "source").agg(F.sum("count").alias("words")), ["lang", "source"], "left")
    sources = stored(sources.na.fill(0, ["words"]), "source_divergence")
    langs = sources.groupBy("lang").agg(F.count("*").alias("sources"), F.sum("words").alias("lang_words")).join(
        terms.groupBy("lang").agg(F.count("*").alias("terms")), "lang", "left").na.fill(0, ["terms"])
    blocks = F.greatest(F.lit(1), F.ceil(F.col("terms") * F.col("sources") / TASK_CELLS)).cast("int")
    langs = stored(langs.withColumn("blocks", blocks), "source_divergence")
    sources = sources.join(langs, "lang")

    columns = ["lang", "block", "terms", "source", "words", "term", "total", "count"]
    listed = sources.withColumns({
        "block": F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)), "term": F.lit(None).cast("string"),
        "total": F.lit(None).cast("long"), "count": F.lit(None).cast("long")}).select(columns)
    counted = kept.join(langs, "lang").withColumns({
        "block": F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int"), "words": F.lit(None).cast("long")}).select(columns)
    distances = listed.union(counted).groupBy("lang", "block").applyInArrow(
        _block_distances, "lang string, a string, b string, value long")
    distances = stored(distances.groupBy("lang", "a", "b").agg(F.sum("value").alias("value")), "source_divergence")
    pairs = distances.union(distances.select("lang", "b", "a", "value")).select(
        "lang", F.col("a").alias("source"), F.lit("pair").alias("part"), F.col("b").alias("item"), "value")

    used = kept.where("count > 0").join(sources, ["lang", "source"])
    used = used.withColumns({"p": _rate("count", "words"), "q": _rate("total", "lang_words")}).where("p > q")
    overused = used.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                           F.expr("(p - q) * (p - q) DIV (p + q)").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    overused = overused.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", F.row_number().over(order)).union(overused)
