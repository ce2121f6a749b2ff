"""Cut a corpus into shards along a Hilbert curve through its metadata."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.corpus import all_columns, fresh_name
from ledgerline.session import stored

#: Bits per dimension: each is cut into 32 ranges with about as many rows.
CURVE_BITS = 5
ROW_BITS = 33


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each column of ``cells`` (dimensions by points).

    Neighbours on the curve differ by one in one dimension.
    """
    x = cells.astype(np.int64).copy()
    for bit in reversed(range(1, bits)):
        top, below = 1 << bit, (1 << bit) - 1
        for i in range(len(x)):
            swap = np.where(x[i] & top, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(x[i] & top, below, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for bit in reversed(range(1, bits)):
        flip ^= np.where(x[-1] & (1 << bit), (1 << bit) - 1, 0)
    x ^= flip
    index = np.zeros_like(x[0])
    for bit in reversed(range(bits)):
        for i in range(len(x)):
            index = index << 1 | (x[i] >> bit & 1)
    return index


def _text_cuts(docs: DataFrame, column: str) -> list[str]:
    """The whole values at the quantiles of all rows, in order; one that spans several is repeated."""
    sizes = docs.groupBy(F.coalesce(column, F.lit("")).alias("value")).agg(F.count("*").alias("size"))
    sizes = sizes.repartitionByRange("value").sortWithinPartitions("value").withColumn("run", F.spark_partition_id())
    sizes = stored(sizes, "curve_shards")
    starts, total = [], 0
    for run, size in sorted(map(tuple, sizes.groupBy("run").agg(F.sum("size")).collect())):
        starts.append((run, total))
        total += size
    starts = sizes.sparkSession.createDataFrame(starts, "run int, start long")
    within = Window.partitionBy("run").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    upto = sizes.withColumn("upto", F.sum("size").over(within)).join(F.broadcast(starts), "run").select(
        "value", "size", (F.col("start") + F.col("upto")).alias("upto"))

    def passed(rows: Column) -> Column:
        return F.least(F.floor(rows * (1 << CURVE_BITS) / max(total, 1)), F.lit((1 << CURVE_BITS) - 1))

    cuts = upto.select("value", (passed(F.col("upto")) - passed(F.col("upto") - F.col("size"))).alias("times"))
    return [value for value, times in sorted(map(tuple, cuts.where("times > 0").collect())) for _ in range(times)]


def _sort_key(docs: DataFrame, column: str) -> Column:
    """A number that orders like the column; for text, how many of its cuts the value reaches."""
    if dict(docs.dtypes)[column] != "string":
        return F.coalesce(F.col(column).cast("double"), F.lit(float("-inf")))
    cuts = F.array(*map(F.lit, _text_cuts(docs, column))).cast("array<string>")
    return F.size(F.filter(cuts, lambda cut: cut <= F.coalesce(column, F.lit("")))).cast("double")


def along_curve(docs: DataFrame, dimensions: list[str]) -> Column:
    """Hilbert index of each row over ``dimensions``, each cut at quantiles of all rows."""
    keys = [_sort_key(docs, c) for c in dimensions]
    steps = [i / (1 << CURVE_BITS) for i in range(1, 1 << CURVE_BITS)]
    numbers = [i for i, c in enumerate(dimensions) if dict(docs.dtypes)[c] != "string"]
    found = docs.agg(F.lit(0), *[F.percentile_approx(keys[i], steps, 10_000) for i in numbers]).first()[1:]
    cuts = [np.arange(1, 1 << CURVE_BITS) for _ in dimensions]
    for i, cut in zip(numbers, found):
        cuts[i] = np.array(cut or [])

    @F.arrow_udf("long")
    def place(*columns: pa.Array) -> pa.Array:
        cells = [np.searchsorted(cut, c.to_numpy(zero_copy_only=False), "right") for cut, c in zip(cuts, columns)]
        return pa.array(hilbert_index(np.array(cells), CURVE_BITS))
    return place(*keys)


def cut_shards(docs: DataFrame, dimensions: list[str], shards: int, id_col: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot`` to every row, with shards of equal row counts along the curve.

    Rows sorted by their place on a Hilbert curve through the metadata are cut
    into runs, so each shard spans a narrow range of every dimension and a
    filter on any of them skips most files. Counts differ by one at most;
    slots count from zero without gaps. Nulls sort first; ties are spread by a
    hash of the id and then by their place in the input, so a large group of
    equal rows does not meet in one task. With fewer rows than shards the rest
    stay empty. Columns of ``docs`` called ``shard`` or ``slot`` stay, and the
    new ones get an underscore.
    """
    curve, tie, at, row = (fresh_name(docs, name) for name in ("curve", "tie", "at", "row"))
    placed = docs.withColumns({curve: along_curve(docs, dimensions), tie: F.xxhash64(id_col), at: F.monotonically_increasing_id()})
    placed = placed.repartitionByRange(curve, tie, at).sortWithinPartitions(curve, tie, at)
    # The id holds the number of the sorted partition above the row's place in it.
    ordered = stored(placed.drop(curve, tie, at).withColumn(row, F.monotonically_increasing_id()), "curve_shards")
    run = F.shiftright(row, ROW_BITS)
    counts = dict(ordered.groupBy(run.alias("run")).count().collect())
    before, total = {}, 0
    for number in sorted(counts):
        before[number] = total
        total += counts[number]
    place, of = fresh_name(docs, "place"), fresh_name(docs, "run")
    starts = ordered.sparkSession.createDataFrame(list(before.items()), f"`{of}` long, `{place}` long")
    placed = ordered.join(F.broadcast(starts), run == F.col(of)).withColumn(
        place, F.col(place) + F.col(row).bitwiseAND((1 << ROW_BITS) - 1))
    shard = F.expr(f"CAST(`{place}` * {shards} DIV {max(total, 1)} AS INT)").alias(fresh_name(docs, "shard"))
    first = F.expr(f"({place} * {shards} DIV {max(total, 1)} * {total} + {shards - 1}) DIV {shards}")
    return placed.select(*all_columns(docs), shard, (F.col(place) - first).alias(fresh_name(docs, "slot")))


def write_shards(sharded: DataFrame, path: str, shard_col: str = "shard") -> None:
    """Write one folder per shard; tasks write the stretches they hold, in curve order."""
    sharded.write.partitionBy(shard_col).parquet(path)
