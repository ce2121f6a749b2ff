"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import stored


def _point_to_lowest(links: DataFrame) -> DataFrame:
    """Add ``low``, the smaller of ``a`` and its lowest neighbour, to every link (a, b).

    The lowest neighbours are stored first, so the join reads two plain
    tables and adaptive execution can split the links of a hub.
    """
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    lowest = stored(lowest.select("a", F.least("a", "low").alias("low")), "components")
    return links.join(lowest, "a")


def _fingerprint(links: DataFrame) -> tuple:
    """Row count and order-free checksum, equal for equal sets of links."""
    mixed = F.xxhash64("a", "b")
    return tuple(links.agg(F.count("*"), F.bit_xor(mixed), F.sum(mixed % 1_000_003)).first())


def connected_components(links: DataFrame) -> DataFrame:
    """The lowest member of each linked node's component, as (node, root).

    ``links`` has columns ``a`` and ``b`` of one orderable type; direction,
    repeats and self-links do not matter, rows with a null are ignored.
    Nodes that are their own root are left out, so an empty table gives an
    empty result.

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the lowest node it knows. The
    number of rounds grows with the logarithm of the component size, and
    each round's links are written to shared storage.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = stored(links.where("a <> b").distinct(), "components")
    before = None
    while (now := _fingerprint(links)) != before:
        before = now
        both = links.union(links.select("b", "a"))
        large = _point_to_lowest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = stored(large.distinct(), "components")
        small = _point_to_lowest(large)
        links = small.select(F.col("b").alias("a"), F.col("low").alias("b")).union(small.select("a", "low"))
        links = stored(links.where("a <> b").distinct(), "components")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
