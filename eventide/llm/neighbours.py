"""The next row of a table in the order of a key, found without a global sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_next(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the next row by ascending ``key``; after the last comes the first.

    Rows are dealt to ranges of the key, each ordered on its own. The first row of
    each range is also given to the range before it. Equal keys are ordered by the
    hash of their columns; null keys come first.
    """
    spark = rows.sparkSession
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    edges = rows.select(F.percentile_approx(
        key, [i / parts for i in range(1, parts)], F.lit(100 * parts))).first()[0] or []
    range_of = F.lit(0)
    if edges:
        range_of = F.coalesce(F.size(F.filter(F.lit(sorted(set(edges))), lambda e: e <= F.col(key))), F.lit(0))
    dealt = rows.withColumn("_range", range_of).withColumn("_tie", F.xxhash64(*columns))

    # a few rows, one for each range
    least = F.min(F.struct(F.col(key).alias("_key"), F.col("_tie").alias("_least")))
    firsts = dealt.groupBy(F.col("_range").alias("_own")).agg(least.alias("_first")).select("_own", "_first.*")
    order = Window.orderBy("_own")
    firsts = firsts.withColumn("_before", F.lag("_own").over(order)).withColumn(
        "_before", F.coalesce("_before", F.max("_own").over(Window.partitionBy())))
    heads = (dealt.join(F.broadcast(firsts), (F.col("_range") == F.col("_own")) & F.col(key).eqNullSafe(F.col("_key"))
                        & (F.col("_tie") == F.col("_least")))
             .withColumn("_range", F.col("_before")).dropDuplicates(["_range"]))
    both = (dealt.withColumn("_extra", F.lit(False))
            .unionByName(heads.select(*dealt.columns, F.lit(True).alias("_extra"))))
    within = Window.partitionBy("_range").orderBy("_extra", key, "_tie")
    return (both.withColumns({f"next_{c}": F.lead(c).over(within) for c in columns})
            .where(~F.col("_extra")).drop("_range", "_tie", "_extra"))
