"""Mix sources to target token counts by entropy balancing."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.corpus import all_columns, fresh_name
from ledgerline.session import stored

#: Documents of one source and size are spread over so many slices, so that no group of copies meets in one task.
SLICES = 256


def word_count(text: str) -> Column:
    """Words of a text column, split at ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_out(sizes: np.ndarray, weights: np.ndarray, total: float, most: float) -> np.ndarray:
    """Split ``total`` by weight, with no part above ``most`` times its size.

    What a full part cannot take goes to the others by weight, until none is
    above its limit. If all are full, the rest of ``total`` is left over.
    """
    limits, targets = most * sizes, np.zeros(len(sizes))
    open_parts = np.ones(len(sizes), bool)
    while open_parts.any():
        level = max(0.0, total - limits[~open_parts].sum()) / weights[open_parts].sum()
        over = open_parts & (level * weights > limits)
        if not over.any():
            targets[open_parts] = level * weights[open_parts]
            break
        open_parts &= ~over
    return np.where(open_parts, targets, limits)


def _rate(tilt: str, most: float) -> Column:
    """Expected copies of a document: its size's exponential tilt, at most ``most``."""
    return F.exp(F.least(F.col(tilt) * F.col("size"), F.lit(float(np.log(most)))))


def balance(cells: DataFrame, sources: pd.DataFrame, most: float, rounds: int = 60) -> pd.DataFrame:
    """Solve the dual of entropy balancing: one tilt per source that meets its target.

    Of all document rates between zero and ``most`` that meet the token
    targets, ``exp(tilt * size)``, cut at ``most``, stays closest to one copy
    each. The tilts minimise a convex function; every Newton step sums its
    slope and curvature over all sizes on the executors, and only one row per
    source returns. A bracket around each root keeps the steps safe.
    """
    state = sources.assign(tilt=0.0, low=-np.inf, high=np.inf)
    limit = np.log(most) / state["smallest"]
    full = state["target"] >= most * state["total"] * (1 - 1e-12)
    state.loc[full, "tilt"] = limit[full]
    waiting = ~full & (state["total"] > 0)
    state.loc[state["target"] <= 0, "tilt"] = -700.0
    waiting &= state["target"] > 0
    for _ in range(rounds):
        if not waiting.any():
            break
        tilts = cells.sparkSession.createDataFrame(state.loc[waiting, ["source_key", "tilt"]])
        rate = _rate("tilt", most)
        taken = F.col("documents") * F.col("size") * rate
        sums = cells.join(F.broadcast(tilts), "source_key").groupBy("source_key").agg(
            F.sum(taken).alias("taken"),
            F.sum(F.when(rate < most, taken * F.col("size")).otherwise(0.0)).alias("curve")).toPandas()
        now = state[["source_key"]].merge(sums, how="left", on="source_key")
        gap = now["taken"].to_numpy() - state["target"].to_numpy()
        state["high"] = np.where(waiting & (gap > 0), np.minimum(state["high"], state["tilt"]), state["high"])
        state["low"] = np.where(waiting & (gap <= 0), np.maximum(state["low"], state["tilt"]), state["low"])
        with np.errstate(divide="ignore", invalid="ignore"):
            step = state["tilt"] - gap / now["curve"].to_numpy()
        upper = np.minimum(state["high"], limit)
        lower = np.where(np.isfinite(state["low"]), state["low"], np.minimum(2 * upper, -1 / state["average"]))
        inside = (step > state["low"]) & (step < upper)
        waiting &= np.abs(gap) > 1e-7 * state["target"]
        state["tilt"] = np.where(waiting, np.where(inside, step, (lower + upper) / 2), state["tilt"])
    return state


def _spread_copies(cells: pd.DataFrame, most: int) -> pd.DataFrame:
    """Whole copies for each document size of one source, largest first.

    What rounding adds or leaves at one size is made up at the next, so the
    source ends within about one small document of its target. A source has
    at most as many rows here as its longest text has words.
    """
    cells = cells.sort_values("size", ascending=False)
    copies, owed = [], 0.0
    for size, documents, rate in zip(cells["size"], cells["documents"], cells["rate"]):
        owed += documents * rate * size
        whole = documents if not size else min(max(round(owed / size), 0), most * documents)
        owed -= whole * size
        copies.append(whole)
    return cells.assign(copies=copies)[["source_key", "size", "documents", "copies"]]


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: int = 2,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often to take each document, so that the sources meet their target shares of words.

    Sources in code point order, null last, have the ``weights`` in turn and
    share out ``share`` times all words; no source gets more than ``most``
    times its words and no document more than ``most`` copies. Adds a struct
    column ``mix`` with ``size``, ``source_size``, ``target`` and ``copies`` to
    every row, called ``mix_`` if ``docs`` has a ``mix``. Null and empty texts have size zero and stay once. Copies
    depend on ids and texts alone, so a rerun takes the same ones.
    """
    names = "mix", "mix_source", "mix_size", "mix_slice", "mix_order"
    mix, key, size, piece, order = (fresh_name(docs, name) for name in names)
    rows = docs.withColumns({
        key: F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")),
        size: word_count(text_col), order: F.xxhash64(F.col(id_col), F.col(text_col))})
    rows = rows.withColumn(piece, F.pmod(F.col(order), F.lit(SLICES)).cast("int"))
    cells = stored(rows.groupBy(F.col(key).alias("source_key"), F.col(size).alias("size"), F.col(piece).alias("slice"))
                   .agg(F.count("*").alias("in_slice")), "mixing")
    sizes = stored(cells.groupBy("source_key", "size").agg(F.sum("in_slice").alias("documents")), "mixing")
    words = F.col("documents") * F.col("size")
    sources = sizes.groupBy("source_key").agg(
        F.sum(words).cast("double").alias("total"), F.min(F.when(F.col("size") > 0, F.col("size"))).alias("smallest"),
        (F.sum(words) / F.sum("documents")).alias("average")).toPandas()
    if sources.empty:
        return docs.withColumn(mix, F.lit(None).cast("struct<size:long, source_size:long, target:double, copies:int>"))
    sources = sources.fillna({"smallest": 1}).sort_values(
        "source_key", key=lambda keys: keys.map(lambda k: (k == "", k.encode("utf8")))).reset_index(drop=True)
    turn = np.resize(np.array(weights, float), len(sources))
    sources["target"] = share_out(sources["total"].to_numpy(), turn, share * sources["total"].sum(), most)
    sources["average"] = sources["average"].clip(lower=1)

    # One row a source, made on the driver: broadcast, so that a large source's cells stay spread out.
    solved = F.broadcast(docs.sparkSession.createDataFrame(
        balance(sizes, sources, most)[["source_key", "tilt", "total", "target"]].round({"tilt": 12})))
    rated = sizes.join(solved, "source_key").withColumn("rate", _rate("tilt", most))
    quotas = rated.select("source_key", "size", "documents", "rate").groupBy("source_key").applyInPandas(
        lambda group: _spread_copies(group, most), "source_key string, size long, documents long, copies long")
    # Each slice gets its part of a size's copies, rounded so that the parts add up.
    upto = F.sum("in_slice").over(Window.partitionBy("source_key", "size").orderBy("slice"))
    shared = cells.join(quotas, ["source_key", "size"]).withColumn("upto", upto)
    part = F.expr("copies * upto DIV documents - copies * (upto - in_slice) DIV documents")
    quotas = stored(shared.select("source_key", "size", "slice", "in_slice", part.alias("copies")), "mixing")
    quotas = quotas.join(solved.select("source_key", "total", "target"), "source_key").select(
        F.col("source_key").alias(key), F.col("size").alias(size), F.col("slice").alias(piece),
        F.struct("in_slice", "copies", "total", "target").alias(mix))
    place = F.expr(f"row_number() OVER (PARTITION BY `{key}`, `{size}`, `{piece}` ORDER BY `{order}`, `{id_col}`)")
    copies = F.expr(f"{mix}.copies DIV {mix}.in_slice") + (place <= F.expr(f"{mix}.copies % {mix}.in_slice")).cast("int")
    return rows.join(quotas, [key, size, piece]).withColumn(mix, F.struct(
        F.col(size).alias("size"), F.col(f"{mix}.total").cast("long").alias("source_size"),
        F.col(f"{mix}.target").alias("target"), copies.cast("int").alias("copies"))).select(*all_columns(docs), mix)


def take_copies(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each document as often as ``mix_sources`` says, with the columns of ``docs``."""
    mix = fresh_name(docs, "mix")
    copies = F.explode(F.sequence(F.lit(1), F.col(f"{mix}.copies")))
    mixed = mix_sources(docs, **options).where(f"{mix}.copies > 0")
    return mixed.select(*all_columns(docs), copies.alias(fresh_name(docs, "copy"))).select(*all_columns(docs))
