"""Running totals, order-exact window totals and rounding."""

import math

from pyspark.sql import functions as F

from eventide.functions.money import cents
from eventide.operators.blocks import Scan, keyed_scan, plan_blocks, with_blocks
from tests.fixtures import TXN_SCHEMA




def test_cents(spark):
    df = spark.createDataFrame([(0.125,), (-0.125,), (1.005,), (float("nan"),), (None,)], "x double")
    got = [r.c for r in df.select(cents("x").alias("c")).collect()]
    assert got[:4] == [0.13, -0.12, 1.0, 0.0] and got[4] is None


def _sequential(values):
    s = 0.0
    for v in values:
        s = s + v
    return math.floor(s * 100 + 0.5) / 100 if not math.isnan(s) else 0.0


def test_keyed_scan_is_the_same_over_many_blocks(spark):
    rows = [(s, f"t{s}", f"u{s % 3}", "c", [1.005, 2.675, 0.1][s % 3] * (s % 11), s, s) for s in range(1, 2000)]
    rows += rows[10:15]
    df = spark.createDataFrame(rows, TXN_SCHEMA)
    scans = [Scan("n", F.lit(1).cast("long")), Scan("s", F.col("amount"))]
    one = keyed_scan(df, ["user_id"], "seq", scans).select("seq", "n", "s")
    many = keyed_scan(df, ["user_id"], "seq", scans, rows_per_block=50).select("seq", "n", "s")
    assert one.count() == len(rows)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))


def test_blocks_are_even_despite_an_outlier(spark):
    df = spark.range(1000).union(spark.createDataFrame([(10**15,)], "id long"))
    layout = plan_blocks(df, "id", 100)
    sizes = [r["count"] for r in with_blocks(df, "id", layout).groupBy("_block").count().collect()]
    assert len(sizes) == layout.blocks == 11 and max(sizes) <= 110
