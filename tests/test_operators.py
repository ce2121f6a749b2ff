"""Exact money arithmetic on edge values."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.functions import HALF_EVEN, HALF_UP, exact_mean, exact_sum


def test_money_on_edge_values(spark):
    # Negative cents, large amounts and ties in both rounding rules.
    rows = [("a", -0.01), ("a", -0.02), ("b", 49602453.91), ("b", 0.01), ("c", 0.05),
            ("c", 0.10), ("d", None), ("e", 0.02), ("e", 0.03)]
    df = spark.createDataFrame(rows, "g string, amount double")
    out = {r["g"]: r for r in df.groupBy("g").agg(
        exact_sum("amount").alias("s"), F.count("amount").alias("n")).select(
        "g", F.col("s").cast("double").alias("s"),
        exact_mean(F.col("s"), F.col("n"), HALF_UP).alias("up"),
        exact_mean(F.col("s"), F.col("n"), HALF_EVEN).alias("even")).collect()}
    assert (out["a"]["s"], out["a"]["up"], out["a"]["even"]) == (-0.03, -0.02, -0.02)
    assert (out["b"]["s"], out["b"]["up"], out["b"]["even"]) == (49602453.92, 24801226.96, 24801226.96)
    assert (out["c"]["s"], out["c"]["up"], out["c"]["even"]) == (0.15, 0.08, 0.08)
    assert (out["d"]["s"], out["d"]["up"], out["d"]["even"]) == (None, None, None)
    assert (out["e"]["s"], out["e"]["up"], out["e"]["even"]) == (0.05, 0.03, 0.02)
