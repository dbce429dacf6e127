"""A per-user totals table kept current by upserts from each micro-batch.

Version N of the table is version N-1 with the batch folded in: every user's
stored row (count, unrounded sum, last arrival) enters first, then the
user's new records in arrival order, so sums continue exactly as the running
job adds them. Users without new records keep their row unchanged. Versions
are folders named for batch ids, so applying a batch again rewrites the same
version from the same inputs and changes nothing; readers take the newest
complete version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.money import amount_or_zero, cents
from eventide.streaming.windows import _committed_batches

TABLE_SCHEMA = "user_id string, txn_count long, amount_sum double, last_arrival_ms long"


class TotalsUpsert:
    """``foreachBatch`` handler maintaining the per-user totals table under ``root``."""

    def __init__(self, root: str, key: str = "user_id", order: str | list[str] = "record_id"):
        self.root, self.key = root.rstrip("/"), key
        self.order = [order] if isinstance(order, str) else order

    def _version(self, spark, before: int | None = None) -> DataFrame:
        done = [b for b in _committed_batches(spark, self.root) if before is None or b < before]
        if not done:
            return spark.createDataFrame([], TABLE_SCHEMA)
        return spark.read.schema(TABLE_SCHEMA).parquet(f"{self.root}/batch={done[-1]}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        table = self._version(spark, batch_id)
        seeds = table.select(F.col("user_id"), F.col("txn_count").alias("_n"), F.col("amount_sum").alias("_amt"),
                             F.col("last_arrival_ms").alias("_a"), F.lit(True).alias("_seed"))
        rows = batch.select(F.col(self.key).alias("user_id"), F.struct(*self.order).alias("_o"),
                            F.lit(1).cast("long").alias("_n"), amount_or_zero("amount").alias("_amt"),
                            F.col("arrival_ms").alias("_a"), F.lit(False).alias("_seed"))
        w = Window.partitionBy("user_id").orderBy(F.col("_seed").desc(), "_o")
        run = w.rowsBetween(Window.unboundedPreceding, 0)
        folded = (rows.unionByName(seeds, allowMissingColumns=True)
                  .withColumn("txn_count", F.sum("_n").over(run))
                  .withColumn("amount_sum", F.sum("_amt").over(run))
                  .withColumn("last_arrival_ms", F.max("_a").over(run))
                  .withColumn("_i", F.row_number().over(w))
                  .withColumn("_k", F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding,
                                                                       Window.unboundedFollowing)))
                  .filter(F.col("_i") == F.col("_k"))
                  .select("user_id", "txn_count", "amount_sum", "last_arrival_ms"))
        folded.write.mode("overwrite").parquet(f"{self.root}/batch={batch_id}")

    def current(self, spark) -> DataFrame:
        """The newest complete version, with totals rounded to cents."""
        return self._version(spark).select("user_id", "txn_count", cents("amount_sum").alias("total"),
                                           "last_arrival_ms")
