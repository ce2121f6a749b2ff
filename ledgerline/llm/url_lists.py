"""Evaluate fetched URLs against dated block and allow lists as they stood at fetch time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.corpus import all_columns, fresh_name


def validity_intervals(events: DataFrame) -> DataFrame:
    """Turn dated list changes into intervals [since, until) in which a pattern is listed.

    ``events`` has ``list_name``, ``effect`` (``block`` or ``allow``),
    ``pattern``, ``change`` (``add`` or ``remove``) and ``changed_at``. An entry
    counts from its addition to the next removal, or for good. Adding what is
    listed and removing what is not change nothing; of an addition and a
    removal at one time the removal counts last. Hosts are compared without
    regard to case, paths with it. Rows with a null pattern or
    time are ignored.
    """
    key = Window.partitionBy("list_name", "effect", "pattern").orderBy("changed_at", "change")
    known = events.where("pattern IS NOT NULL AND changed_at IS NOT NULL").withColumn("pattern", F.concat(
        F.lower(F.regexp_extract("pattern", "^[^/]*", 0)), F.regexp_extract("pattern", "^[^/]*(/.*?)?/*$", 1))).distinct()
    turns = known.withColumn("before", F.lag("change").over(key)).where("NOT change <=> before")
    return turns.withColumn("until", F.lead("changed_at").over(key)).where("change = 'add'").select(
        "list_name", "effect", "pattern", F.col("changed_at").alias("since"), "until")


def url_host(url: Column) -> Column:
    """Lower-case host of a URL, without user, port and final dot; empty if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*?)\.?(?::\d*)?(?:[/?#]|\s*$)", 1),
                              F.lit("")))


def _patterns_of(url: Column, depth: int) -> Column:
    """All patterns that cover a URL: its host and the domains above it, and path prefixes under the host.

    Paths are cut at slashes, down to the ``depth`` of the deepest listed one.
    """
    host = url_host(url)
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    path = F.regexp_extract(url, r"//[^/?#]*/([^?#]*)", 1)
    steps = F.slice(F.split(path, "/"), 1, max(depth, 1))
    prefixes = F.transform(F.sequence(F.lit(1), F.size(steps)),
                           lambda i: F.concat_ws("/", host, F.array_join(F.slice(steps, F.lit(1), i), "/")))
    return F.array_distinct(F.concat(domains, prefixes) if depth else domains)


def listed_at_fetch(captures: DataFrame, events: DataFrame, url_col: str = "url",
                    time_col: str = "fetched_at") -> DataFrame:
    """Add ``lists``, the lists that covered each capture when it was fetched, and ``blocked``.

    An as-of join: intervals are matched to distinct URLs first, so every
    capture meets one row that holds its URL's intervals, and the ones open
    at fetch time count. A pattern is a domain, which covers its subdomains,
    or a host with a path prefix. Allowing outweighs blocking. A null URL or
    time, and a URL without a host, is on no list. Columns of ``captures`` with
    these names stay, and the new ones get an underscore.
    """
    intervals = validity_intervals(events)
    depth = intervals.agg(F.max(F.size(F.split("pattern", "/")) - 1)).first()[0] or 0
    url, known = fresh_name(captures, "known_url"), fresh_name(captures, "intervals")
    urls = captures.select(F.col(url_col).alias(url)).where(F.col(url).isNotNull()).distinct()
    covering = urls.select(url, F.explode(_patterns_of(F.col(url), depth)).alias("pattern")).join(intervals, "pattern")
    covering = covering.groupBy(url).agg(F.collect_set(F.struct("effect", "list_name", "since", "until")).alias(known))
    at = F.col(time_col)
    active = F.filter(known, lambda x: (x["since"] <= at) & (x["until"].isNull() | (at < x["until"])))
    matched = captures.join(covering, F.col(url_col) == F.col(url), "left")
    effects = F.coalesce(F.transform(active, lambda x: x["effect"]), F.array().cast("array<string>"))
    lists = F.coalesce(F.transform(active, lambda x: x["list_name"]), F.array().cast("array<string>"))
    return matched.select(*all_columns(captures), F.array_sort(F.array_distinct(lists)).alias(fresh_name(captures, "lists")),
                          (F.array_contains(effects, "block") & ~F.array_contains(effects, "allow")).alias(fresh_name(captures, "blocked")))
