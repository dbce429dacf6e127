"""Mixing sources to target weights by Poisson replication.

Each document is repeated as often as a Poisson distribution says whose mean is
its source's target repetition rate. The draw inverts the distribution at a point
given by a seeded hash of the document, so a rerun repeats the same documents.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sources up to this many are looked up by broadcast; more are joined by shuffle.
BROADCAST_SOURCES = 10_000


def _uniform(*columns: Column | str) -> Column:
    """A number from 0 up to 1 from a hash of the columns."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 52)) / float(1 << 52)


def poisson_cumulative(mean: float) -> list[float]:
    """Probabilities of at most 0, 1, 2 and so on, up to where the rest is below 1e-12."""
    total, found, k = 0.0, [], 0
    while not found or (1 - total > 1e-12 and k < mean + 12 * math.sqrt(mean) + 30):
        total += math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) if mean else 1.0
        found.append(total)
        k += 1
    return found


def target_rates(sizes: Mapping[str | None, int], weights: Mapping[str | None, float] | None = None,
                 total: float | None = None) -> dict[str | None, float]:
    """Repetitions per document of each source, so that the mixture has ``weights``.

    The mixture holds ``total`` documents on average, by default as many as there
    are. Without ``weights`` all sources weigh the same. A source without weight
    gets none of the mixture; weights of absent sources are left out of the sum.
    """
    weights = {s: 1.0 if weights is None else weights.get(s, 0.0) for s in sizes}
    if any(w < 0 for w in weights.values()) or (sizes and not sum(weights.values())):
        raise ValueError("weights must not be negative, and one at least must be positive")
    total = sum(sizes.values()) if total is None else total
    return {s: total * w / sum(weights.values()) / sizes[s] for s, w in weights.items()}


def mix_sources(documents: DataFrame, weights: Mapping[str | None, float] | None = None, *,
                total: float | None = None, key: str = "doc_id", source: str = "source",
                seed: int = 17) -> DataFrame:
    """Repeat documents by their source's target rate and shuffle the result globally.

    Rows keep their columns and get ``copy``, from 0 for each document. A null
    source is a source of its own. Rows with equal or null keys draw by their whole
    row's text too, so that different rows draw on their own; fully equal rows
    repeat equally. An empty table gives an empty one. A column named ``copy`` is
    replaced.
    """
    spark = documents.sparkSession
    documents = documents.drop("copy")
    sizes = {r[source]: r["count"] for r in documents.groupBy(source).count().collect()}
    steps = [(s, poisson_cumulative(rate)) for s, rate in target_rates(sizes, weights, total).items()]
    curves = spark.createDataFrame(steps, "_source string, _steps array<double>")
    if len(steps) <= BROADCAST_SOURCES:
        curves = F.broadcast(curves)
    identity = [c for c in (key, "text") if c in documents.columns]
    drawn = (documents.join(curves, F.col(source).cast("string").eqNullSafe(F.col("_source")))
             .withColumn("_draw", _uniform(*identity, F.lit(seed)))
             .withColumn("_copies", F.size(F.filter("_steps", lambda p: p <= F.col("_draw")))))
    copies = (drawn.where("_copies > 0")
              .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)))
              .withColumn("_order", F.xxhash64(*identity, "copy", F.lit(seed + 1))))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (copies.repartition(parts, "_order").sortWithinPartitions("_order")
            .select(*documents.columns, "copy"))
