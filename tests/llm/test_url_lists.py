"""URLs on dated lists against a replay of all list changes up to the fetch."""

from __future__ import annotations

import datetime as dt
import random
from urllib.parse import urlsplit

from ledgerline.llm import url_lists

CAPTURES = "page_id long, url string, fetched_at timestamp, intervals string"
EVENTS = "list_name string, effect string, pattern string, change string, changed_at timestamp"


def day(number):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=number)


def covers(pattern, url):
    parts = urlsplit(url)
    host, path = (parts.hostname or "").rstrip("."), parts.path
    if "/" not in pattern:
        return host == pattern or host.endswith("." + pattern)
    return (host + path + "/").startswith(pattern.rstrip("/") + "/")


def test_lists_as_they_stood_at_fetch_time(spark):
    rng = random.Random(8)
    hosts = ["example.com", "shop.example.com", "a.b.example.org", "example.org", "xexample.com"]
    urls = [f"{s}://{p}{h}{port}/{path}" for s, p, port in (("https", "", ""), ("http", "user:pw@", ":8080")) for h in hosts
            for path in ("", "news", "news/today?x=1", "Newsroom#top", "a/b/c")]
    rows = [(i, rng.choice(urls), day(rng.randrange(60)), "as is") for i in range(600)]
    patterns = [*hosts, "com", "example.com/news", "example.com/Newsroom", "example.com/newsroom", "a.b.example.org/a/b/"]
    events = [(rng.choice(["one", "two"]), "block", rng.choice(patterns), rng.choice(["add", "remove"]), day(rng.randrange(60)))
              for _ in range(60)] + [("fine", "allow", "shop.example.com", "add", day(30))]
    got = url_lists.listed_at_fetch(spark.createDataFrame(rows, CAPTURES), spark.createDataFrame(events * 2, EVENTS))
    assert got.columns == ["page_id", "url", "fetched_at", "intervals", "lists", "blocked"]
    got = {r.page_id: r for r in got.collect()}
    assert len(got) == len(rows)
    for page_id, url, at, _ in rows:
        state = {}
        for name, effect, pattern, change, when in sorted(events, key=lambda e: (e[4], e[3])):
            if when <= at:
                state[name, effect, pattern] = change == "add"
        active = {(n, e) for (n, e, p), on in state.items() if on and covers(p, url)}
        assert got[page_id].lists == sorted({n for n, _ in active}), url
        assert got[page_id].blocked == ({e for _, e in active} == {"block"})


def test_odd_rows(spark):
    events = spark.createDataFrame([("one", "block", "Example.com", "add", day(0)), ("one", "block", None, "add", day(0)),
                                    ("one", "block", "x.com", "add", None),
                                    ("one", "block", "Y.org/Path//", "add", day(0))], EVENTS)
    urls = ["https://EXAMPLE.com./", "https://example.com", None, "", "no url", "//example.com/x", "http://example.com/" + "a/" * 20_000,
            "http://y.ORG/Path/a", "http://y.org/path/a"]
    rows = [(i, url, day(1), None) for i, url in enumerate(urls)] + [(9, urls[0], None, None), (0, urls[0], day(1), None)]
    got = url_lists.listed_at_fetch(spark.createDataFrame(rows, CAPTURES), events).collect()
    assert sorted((r.page_id, r.blocked) for r in got) == [
        (0, True), (0, True), (1, True), (2, False), (3, False), (4, False), (5, True), (6, True), (7, True), (8, False), (9, False)]
    none = url_lists.listed_at_fetch(spark.createDataFrame(rows, CAPTURES), events.limit(0)).collect()
    assert len(none) == 11 and not any(r.blocked or r.lists for r in none)
