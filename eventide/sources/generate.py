"""Synthetic transactions for trying out the jobs.

Every field is a hash of (seed, field, row id), so the table is the same
however Spark partitions the work, and any row can be recomputed on its own.
One event every ``interval_ms``; users and categories are uniform; amounts
are whole cents from 0.00 to 500.00; about ``late_share`` of the events are
back-dated by ``late_ms``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _draw(seed: int, field: str) -> Column:
    """A uniform 60-bit integer from md5(seed:field:id)."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(field), F.col("id").cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")


def _pick(values: list[str], draw: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (F.pmod(draw, F.lit(len(values))) + 1).cast("int"))


def generate_transactions(spark: SparkSession, rows: int, users: list[str], categories: list[str],
                          seed: int = 0, start_ms: int = 1_700_000_000_000,
                          interval_ms: int = 500, late_share: float = 0.1, late_ms: int = 20_000,
                          partitions: int | None = None) -> DataFrame:
    """``rows`` transactions with the table columns (seq, txn_id, ..., arrival_ms)."""
    base = spark.range(0, rows, numPartitions=partitions) if partitions else spark.range(0, rows)
    arrival = F.lit(start_ms) + F.col("id") * F.lit(interval_ms)
    late = F.pmod(_draw(seed, "late"), F.lit(1_000_000)) < F.lit(int(late_share * 1_000_000))
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit("txn"), F.col("id").cast("string")))
    txn_id = F.concat_ws("-", F.substring(digest, 1, 8), F.substring(digest, 9, 4), F.substring(digest, 13, 4),
                         F.substring(digest, 17, 4), F.substring(digest, 21, 12))
    return base.select(
        F.col("id").alias("seq"),
        txn_id.alias("txn_id"),
        _pick(users, _draw(seed, "user")).alias("user_id"),
        _pick(categories, _draw(seed, "category")).alias("category"),
        (F.pmod(_draw(seed, "amount"), F.lit(50_001)) / F.lit(100.0)).alias("amount"),
        (arrival - F.when(late, F.lit(late_ms)).otherwise(F.lit(0))).cast("long").alias("event_time_ms"),
        arrival.cast("long").alias("arrival_ms"))
