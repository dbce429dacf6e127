"""Merkle manifest of a dataset: one digest that vouches for all rows, and a proof for each row.

Rows are hashed into leaves. Within each group (a source, say) the leaves form a tree
in the order of their key: every three neighbours become one node, until one is left.
The groups' roots form a tree of their own in the same way, whose root vouches for
the whole dataset.

Of a tree only every fourth level is kept. A proof needs the levels between, too;
they are worked out again from the kept nodes below them, 81 at a time, and
thrown away once each node's siblings have been noted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from eventide.config import stage

# Neighbours that become one node, levels from one kept level to the next, and nodes between them.
FAN, STEP = 3, 4
RUN = FAN**STEP
PROOF = ArrayType(StructType([StructField("before", StringType()), StructField("after", StringType())]))


def leaf_digest(*columns: Column | str) -> Column:
    """SHA-256 (lowercase hex) of a row: each value as its UTF-8 length, ``:`` and text, null as ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf and its proof lead to."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def _levels(digests: list[str], steps: int) -> list[list[str]]:
    levels = [digests]
    for _ in range(steps):
        below = levels[-1]
        levels.append([hashlib.sha256("".join(below[i : i + FAN]).encode()).hexdigest()
                       for i in range(0, len(below), FAN)])
    return levels


@F.arrow_udf(StringType())
def _top(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """The node that a run of nodes becomes after so many steps."""
    for runs, steps in batches:
        yield pa.array([_levels(run, n)[-1][0] for run, n in zip(runs.to_pylist(), steps.to_pylist())], pa.string())


@F.arrow_udf(ArrayType(PROOF))
def _siblings(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """For each node of a run, the siblings to its left and right at every step, joined."""
    shape = to_arrow_type(ArrayType(PROOF))
    for runs, steps in batches:
        found = []
        for run, n in zip(runs.to_pylist(), steps.to_pylist()):
            levels, noted = _levels(run, n), []
            for i in range(len(run)):
                path = []
                for level in levels[:-1]:
                    first = i - i % FAN
                    path.append({"before": "".join(level[first:i]), "after": "".join(level[i + 1 : first + FAN])})
                    i //= FAN
                noted.append(path)
            found.append(noted)
        yield pa.array(found, shape)


@dataclass(frozen=True)
class Forest:
    """Trees in a folder: ``level=0`` holds their leaves, each next level the nodes kept above."""

    path: str
    height: int

    def level(self, spark: SparkSession, number: int) -> DataFrame:
        return spark.read.parquet(f"{self.path}/level={number}")


def _in_order(rows: DataFrame, order: list[str], path: str) -> DataFrame:
    """Write ``rows`` sorted over all files and return them with their ``place`` (from 0) in that order."""
    # The id counts the rows of each sorted range; the few ranges' sizes give where each begins.
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ranges.withColumn("_at", F.monotonically_increasing_id()).write.parquet(path)
    written = rows.sparkSession.read.parquet(path).withColumn("_range", F.shiftright("_at", 33))
    sizes = written.groupBy("_range").agg(F.count("*").alias("_rows"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    place = F.col("_start") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return written.join(F.broadcast(starts), "_range").withColumn("place", place).drop("_at", "_range", "_start")


def _with_depth(leaves: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add the number of steps to the root of a tree of ``size`` leaves that starts at ``tree``."""
    powers = F.array(*[F.lit(FAN**i).cast("long") for i in range(40)])
    sizes = sizes.withColumn("depth", F.size(F.filter(powers, lambda p: p < F.col("size"))))
    return leaves.join(sizes.drop("size"), "tree")


def _runs(nodes: DataFrame, level: int, *columns: str) -> DataFrame:
    """Nodes of a kept level gathered by the next kept node above them, with the steps up to it."""
    left = F.greatest(F.max("depth") - F.lit(STEP * level), F.lit(0))
    return nodes.groupBy("tree", F.floor(F.col("index") / RUN).alias("above")).agg(
        F.max("depth").alias("depth"), F.least(left, F.lit(STEP)).alias("steps"),
        F.sort_array(F.collect_list(F.struct("index", "digest", *columns))).alias("nodes"))


def _grow(leaves: DataFrame, path: str) -> Forest:
    """Write the leaves (``tree``, ``index``, ``depth``, ``digest``) and the kept levels above them.

    Trees that are complete stay as their single node until the tallest one is.
    """
    spark = leaves.sparkSession
    leaves.write.parquet(f"{path}/level=0")
    tallest = spark.read.parquet(f"{path}/level=0").agg(F.max("depth")).first()[0] or 0
    forest = Forest(path, -(-tallest // STEP))
    for level in range(forest.height):
        runs = _runs(forest.level(spark, level), level)
        (runs.select("tree", F.col("above").alias("index"), "depth", _top(F.col("nodes.digest"), F.col("steps")).alias("digest"))
         .write.parquet(f"{path}/level={level + 1}"))
    return forest


def _proofs(forest: Forest, above: DataFrame, facts: list[str], columns: list[str]) -> DataFrame:
    """Every leaf's ``proof``, down from ``above``, which has the proof of each tree's root and ``facts`` of the tree."""
    spark = above.sparkSession
    above = above.withColumn("index", F.lit(0).cast("long"))
    if not forest.height:
        return forest.level(spark, 0).join(above, ["tree", "index"])
    for level in reversed(range(forest.height)):
        own = columns if level == 0 else []
        runs = _runs(forest.level(spark, level), level, *own).join(
            above.withColumnRenamed("index", "above"), ["tree", "above"])
        noted = runs.withColumn("noted", _siblings(F.col("nodes.digest"), F.col("steps")))
        above = noted.select("tree", *facts, F.col("proof").alias("upper"), F.inline(F.arrays_zip("nodes", "noted"))) \
            .select("tree", *facts, "nodes.*", F.concat("noted", "upper").alias("proof"))
        if level:
            above = above.drop("digest")
    return above


@dataclass(frozen=True)
class Manifest:
    """A dataset's manifest: its ``root``, and the folders with the trees of the groups and over them.

    An empty dataset has no root.
    """

    root: str | None
    groups: Forest
    top: Forest
    columns: dict[str, str]

    def proofs(self, spark: SparkSession) -> DataFrame:
        """One row per leaf: its columns, ``subroot`` (its group's root) and ``proof``.

        A proof lists, from the leaf to the root, the digests before and after the node among its neighbours.
        """
        none = spark.range(1).select(F.col("id").alias("tree"), F.array().cast(PROOF).alias("proof"))
        over = _proofs(self.top, none, [], ["group"]).select(
            F.col("group").alias("tree"), F.col("digest").alias("subroot"), "proof")
        found = _proofs(self.groups, over, ["subroot"], list(self.columns.values()))
        return found.select(*[F.col(c).alias(name) for name, c in self.columns.items()], "subroot", "proof")


def write_manifest(leaves: DataFrame, path: str, *, group: str, key: str, digest: str) -> Manifest:
    """Build the manifest of rows hashed into ``digest``, in a new folder ``path``.

    Groups come in the order of their name, null first, and leaves by ``key``; equal
    keys by digest. Repeated rows are leaves of their own. The columns of ``leaves``
    come back with the proofs, whatever their names.
    """
    columns = {c: f"c{i}" for i, c in enumerate(leaves.columns)}
    renamed = stage(leaves.toDF(*columns.values()).withColumn("digest", F.col(columns[digest])), "leaves")
    placed = _in_order(renamed, [columns[group], columns[key], "digest"], f"{path}/leaves")
    # A group is known by the place of its first leaf, so null and odd names need no care.
    firsts = placed.groupBy(columns[group]).agg(F.min("place").alias("tree"), F.count("*").alias("size"))
    firsts = stage(firsts.withColumnRenamed(columns[group], "name"), "groups")
    own = placed.join(firsts.select("name", "tree"), F.col(columns[group]).eqNullSafe(F.col("name"))).drop("name")
    own = own.withColumn("index", F.col("place") - F.col("tree")).drop("place")
    groups = _grow(_with_depth(own, firsts.select("tree", "size")), f"{path}/groups")

    spark = leaves.sparkSession
    roots = groups.level(spark, groups.height).select(F.col("tree").alias("group"), "digest")
    row = _in_order(roots, ["group"], f"{path}/roots").withColumnRenamed("place", "index") \
        .withColumn("tree", F.lit(0).cast("long"))
    size = row.groupBy("tree").agg(F.count("*").alias("size"))
    top = _grow(_with_depth(row, size), f"{path}/top")
    root = top.level(spark, top.height).select("digest").first()
    return Manifest(root and root.digest, groups, top, columns)
