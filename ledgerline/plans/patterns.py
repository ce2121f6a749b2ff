"""Patterns across transactions: lasting shifts of volume, and users tied together by shared addresses."""

from __future__ import annotations

import datetime as dt
import sys
from math import log

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.components import connected_components
from ledgerline.session import stored

# Functions of this module travel to the executors by value, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Fewest weeks between two changes.
LEAST_WEEKS = 4
RUNS = "currency string, first_week date, last_week date, weekly_mean double"


def steady_runs(counts: list[int], least: int = LEAST_WEEKS) -> list[tuple[int, int]]:
    """Cut a series into runs [start, end) around steady means.

    Minimises the squared distances to each run's mean plus a penalty for
    every further run, which grows with the usual change from one value to
    the next. Of equally good cuts the one with the earlier end counts.
    """
    size = len(counts)
    steps = [(b - a) ** 2 for a, b in zip(counts, counts[1:])]
    penalty = 3 * log(size) * max(1.0, sum(steps) / (2 * len(steps)) if steps else 0)
    sums, squares = [0], [0]
    for count in counts:
        sums.append(sums[-1] + count)
        squares.append(squares[-1] + count * count)

    def spread(i: int, j: int) -> float:
        return ((j - i) * (squares[j] - squares[i]) - (sums[j] - sums[i]) ** 2) / (j - i)

    best: dict[int, tuple[float, int]] = {}
    for start in [*range(size - least, least - 1, -1), 0]:
        best[start] = spread(start, size), size
        for end in reversed(range(start + least, size - least + 1)):
            cost = spread(start, end) + penalty + best[end][0]
            if cost <= best[start][0] * (1 + 1e-12):
                best[start] = cost, end
    runs, start = [], 0
    while start < size:
        runs.append((start, best[start][1]))
        start = best[start][1]
    return runs


def volume_change_points(tx: DataFrame) -> DataFrame:
    """Runs of weeks with a steady number of transactions, per raw currency value.

    Weeks run from Monday to Sunday and count if the whole week lies between
    the table's first and last date. A currency has one value a week, so its
    series is cut in one task, however many transactions it has.
    """
    dated = tx.where("transaction_date IS NOT NULL")
    first, last = dated.agg(F.min("transaction_date"), F.max("transaction_date")).first()
    if first is None:
        return tx.sparkSession.createDataFrame([], RUNS)
    first += dt.timedelta(days=-first.weekday() % 7)
    weeks = (last + dt.timedelta(days=1) - first).days // 7
    week = F.floor(F.datediff("transaction_date", F.lit(first)) / 7).cast("int")
    weekly = dated.groupBy("currency", week.alias("week")).agg(F.count(F.lit(1)).alias("n")).where(F.col("week").between(0, weeks - 1))

    def runs(rows: pd.DataFrame) -> pd.DataFrame:
        counts = rows.set_index("week")["n"].reindex(range(weeks), fill_value=0).tolist()
        return pd.DataFrame([(rows["currency"].iloc[0], first + dt.timedelta(weeks=i), first + dt.timedelta(weeks=j - 1),
                              sum(counts[i:j]) / (j - i)) for i, j in steady_runs(counts)],
                            columns=["currency", "first_week", "last_week", "weekly_mean"])

    return weekly.groupBy("currency").applyInPandas(runs, RUNS)


def linked_payment_users(tx: DataFrame, logs: DataFrame) -> DataFrame:
    """Groups of paying users tied together by network addresses in their transactions' logs.

    Users with a common address belong together, also through others. Each
    user is linked to the first one at every address, so an address that many
    share costs one link a user.
    """
    address = F.regexp_extract("message", r"(?:^|[ \t\r\n])ip=([^ \t\r\n]*)", 1)
    seen = logs.where("transaction_id IS NOT NULL").select("transaction_id", address.alias("address")).where("address <> ''").distinct()
    payers = tx.where("user_id IS NOT NULL").select("transaction_id", "user_id").distinct()
    users = stored(payers.join(seen, "transaction_id").select("user_id", "address").distinct(), "linked_users")
    lowest = users.groupBy("address").agg(F.min("user_id").alias("lowest"))
    roots = connected_components(users.join(lowest, "address").select(F.col("user_id").alias("a"), F.col("lowest").alias("b")))
    frauds = tx.groupBy("user_id").agg(F.max(F.coalesce(F.col("is_fraud") == 1, F.lit(False))).alias("fraud"))
    member = users.select("user_id").distinct().join(roots, F.col("user_id") == F.col("node"), "left")
    member = stored(member.select("user_id", F.coalesce("root", "user_id").alias("group_id")).join(frauds, "user_id"), "linked_users")
    groups = member.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_users"), F.count_if("fraud").alias("fraud_users"))
    return member.join(groups, "group_id").select("user_id", "group_id", "group_users", "fraud_users")
