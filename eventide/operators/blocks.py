"""Ordered scans without a single-task window.

Running counts and sums per key, the largest earlier event time over all keys,
and the previous or next row of a key all depend on a total order (``seq``).
A plain ``Window.partitionBy(key).orderBy(seq)`` puts a whole key, or with no
key the whole table, into one task; a hot account with a third of all rows
would then stall the job.

Instead the order column is cut into contiguous *blocks* of about
``rows_per_block`` rows, at quantiles, so that outliers do not make them uneven. Each block is scanned by its own task. What a block
needs from the blocks before or after it (a running count and sum, a
running maximum, the neighbouring row) is first aggregated per (key, block),
carried across blocks on that small table, and injected back as one
synthetic row at the start or end of the block. A single window per
(key, block) then continues from the carried value, so sums continue
sequentially from the carry instead of being added afterwards.

Sums of doubles depend on the order of the additions, so a carry taken from
partial sums can be off in its last bits. Such carries are corrected until each
equals the sum that the block before it ends with; the result is then the same
as that of one pass over all rows, however many blocks there are.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.config import stage

BLOCK = "_block"
SYNTH = "_synthetic"
DEFAULT_ROWS_PER_BLOCK = 2_000_000


@dataclass(frozen=True)
class BlockLayout:
    """How an order column is cut into blocks (plus any extra statistics asked for).

    Every block but the first starts at one of ``edges``.
    """

    low: int
    edges: tuple = ()
    extras: tuple = ()

    @property
    def blocks(self) -> int:
        return len(self.edges) + 1

    def extra(self, name: str):
        return dict(self.extras).get(name)


def plan_blocks(df: DataFrame, order: str, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
                extra: dict[str, Column] | None = None) -> BlockLayout:
    """Choose blocks of about ``rows_per_block`` rows from the order column's quantiles.

    One small aggregate (min, count, and any ``extra`` aggregates the caller
    needs anyway, such as the largest event time), and a second one for the
    quantiles if there is more than one block; only those numbers reach the
    driver. Rows that share an order value stay in one block.
    """
    extra = extra or {}
    row = df.agg(F.min(order).alias("lo"), F.count(F.lit(1)).alias("n"),
                 *[c.alias(f"_x_{k}") for k, c in extra.items()]).first()
    extras = tuple((k, row[f"_x_{k}"]) for k in extra)
    blocks = math.ceil(row["n"] / max(1, rows_per_block))
    if row["lo"] is None or blocks <= 1:
        return BlockLayout(int(row["lo"] or 0), (), extras)
    shares = [i / blocks for i in range(1, blocks)]
    cuts = df.agg(F.percentile_approx(order, shares, max(10_000, 20 * blocks))).first()[0]
    return BlockLayout(int(row["lo"]), tuple(sorted({int(c) for c in cuts if c > row["lo"]})), extras)


def with_blocks(df: DataFrame, order: str, layout: BlockLayout, name: str = BLOCK) -> DataFrame:
    """Add the number of the block that each row's ``order`` value lies in."""
    if not layout.edges:
        return df.withColumn(name, F.lit(0).cast("long"))
    splits = [-math.inf, *sorted({float(e) for e in layout.edges}), math.inf]
    cut = Bucketizer(splits=splits, inputCol=order, outputCol=name, handleInvalid="keep")
    return cut.transform(df).withColumn(name, F.col(name).cast("long"))


@dataclass(frozen=True)
class Scan:
    """One running aggregate: ``kind`` is ``sum``, ``count`` or ``max``.

    ``inclusive`` scans cover rows up to and including the current one, rows
    with an equal order value counted one after the other; exclusive scans
    cover rows with a strictly smaller order value only, or with tiebreaks
    every row before the current one.
    """

    name: str
    value: Column
    kind: str = "sum"
    inclusive: bool = True


def _settled_carries(data: DataFrame, carried: DataFrame, keys: list[str], in_block: list[Column],
                     values: list[str]) -> DataFrame:
    """Correct the carried sums of doubles until each equals the sum the block before ends with.

    Every round scans all blocks at once from their present carries, and moves each
    carry by the errors found before it. A round settles at least one more block of a
    key; mostly all settle after two or three, since a sum that starts a few last
    bits off nearly always ends as many off.
    """
    parts = [*keys, BLOCK]
    rows = stage(data.select(*parts, SYNTH, *values, F.struct(*in_block).alias("_at")), "scan-values")
    scan = Window.partitionBy(*parts).orderBy(F.col(SYNTH).desc(), "_at", *[F.col(v).desc_nulls_last() for v in values])
    by_key = Window.partitionBy(*keys).orderBy(BLOCK)
    earlier = by_key.rowsBetween(Window.unboundedPreceding, -1)
    while True:
        sums = rows.unionByName(carried.select(*parts, SYNTH, *values), allowMissingColumns=True).withColumns(
            {f"_to{v}": F.sum(v).over(scan.rowsBetween(Window.unboundedPreceding, 0)) for v in values}
            | {"_n": F.row_number().over(scan)})
        ends = sums.groupBy(*parts).agg(
            *[F.max_by(f"_to{v}", "_n").alias(f"_to{v}") for v in values],
            *[F.max(F.when(F.col(SYNTH), F.col(v))).alias(f"_from{v}") for v in values])
        ends = ends.withColumns({f"_to{v}": F.lag(f"_to{v}").over(by_key) for v in values}
                                | {"_first": F.row_number().over(by_key) == 1}).where("not _first")
        ends = stage(ends.withColumns({
            f"_off{v}": F.when(F.col(f"_to{v}").eqNullSafe(F.col(f"_from{v}")), 0.0)
            .otherwise(F.col(f"_to{v}") - F.col(f"_from{v}")) for v in values}), "scan-carries")
        wrong = " or ".join(f"`_off{v}` != 0" for v in values)
        if ends.where(wrong).isEmpty():
            return carried
        moved = ends.select(*parts, *[
            (F.col(f"_to{v}") + F.coalesce(F.sum(f"_off{v}").over(earlier), F.lit(0.0))).alias(v) for v in values])
        others = [c for c in carried.columns if c not in (*parts, *values)]
        renamed = moved.select(*[F.col(p).alias(f"_m{p}") for p in parts], *values)
        same = [F.col(p).eqNullSafe(F.col(f"_m{p}")) for p in parts]
        carried = stage(carried.drop(*values).join(renamed, same).select(*parts, *values, *others), "scan-carries")


def keyed_scan(df: DataFrame, keys: list[str], order: str, scans: list[Scan],
               layout: BlockLayout | None = None,
               rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
               tiebreak: list[str] | None = None) -> DataFrame:
    """Add running aggregates per key in ``order``, spread over blocks.

    Keys compare by exact value and NULL forms its own group. ``tiebreak``
    columns order rows that share an order value.
    """
    layout = layout or plan_blocks(df, order, rows_per_block)
    data = with_blocks(df, order, layout)
    value_cols = {f"_v{i}": s.value for i, s in enumerate(scans)}
    data = data.withColumns(value_cols).withColumn(SYNTH, F.lit(False))

    parts = [F.col(k) for k in keys] + [F.col(BLOCK)]
    doubles = [f"_v{i}" for i, s in enumerate(scans)
               if s.kind == "sum" and data.schema[f"_v{i}"].dataType.typeName() == "double"]
    # Rows that tie come with larger values first: sums are then always added in the same
    # order, and of equal rows none misses the maximum that another one brings.
    in_block = [F.col(c) for c in [order, *(tiebreak or [])]]
    sort_cols = in_block + [F.col(v).desc_nulls_last() for v in [*doubles, *value_cols]]
    result_cols = {}
    if layout.blocks > 1:
        block_aggs = []
        for i, s in enumerate(scans):
            if s.kind == "max":
                block_aggs.append(F.max(f"_v{i}").alias(f"_b{i}"))
            else:
                block_aggs.append(F.sum(f"_v{i}").alias(f"_b{i}"))
        per_block = data.groupBy(*parts).agg(*block_aggs)
        before = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(BLOCK) \
            .rowsBetween(Window.unboundedPreceding, -1)
        carried = per_block.select(
            *parts,
            *[(F.max(f"_b{i}") if s.kind == "max" else F.sum(f"_b{i}")).over(before).alias(f"_v{i}")
              for i, s in enumerate(scans)],
            F.count(F.lit(1)).over(before).alias("_earlier"))
        carried = (carried.filter(F.col("_earlier") > 0).drop("_earlier")
                   .withColumn(SYNTH, F.lit(True))
                   .withColumn(order, F.lit(layout.low - 1).cast(df.schema[order].dataType)))
        if doubles:
            carried = _settled_carries(data, carried, keys, in_block, doubles)
        data = data.unionByName(carried, allowMissingColumns=True)

    by_block = Window.partitionBy(*parts).orderBy(F.col(SYNTH).desc(), *sort_cols)
    for i, s in enumerate(scans):
        if s.inclusive:
            frame = by_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        elif tiebreak:
            frame = by_block.rowsBetween(Window.unboundedPreceding, -1)
        else:
            frame = Window.partitionBy(*parts).orderBy(F.col(order)) \
                .rangeBetween(Window.unboundedPreceding, -1)
        agg = F.max(f"_v{i}") if s.kind == "max" else F.sum(f"_v{i}")
        result_cols[s.name] = agg.over(frame)
    out = data.withColumns(result_cols).filter(~F.col(SYNTH))
    return out.drop(SYNTH, BLOCK, *value_cols.keys())


def keyed_neighbours(df: DataFrame, keys: list[str], order: list[str], value: str,
                     prev_name: str | None = None, next_name: str | None = None,
                     layout: BlockLayout | None = None,
                     rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Add the previous and/or next row's ``value`` of the same key in ``order``.

    ``order[0]`` decides the blocks; rows of one key in neighbouring blocks
    are linked through one carried row per (key, block).
    """
    head = order[0]
    layout = layout or plan_blocks(df, head, rows_per_block)
    data = with_blocks(df, head, layout).withColumn(SYNTH, F.lit(0))
    parts = [F.col(k) for k in keys] + [F.col(BLOCK)]
    if layout.blocks > 1:
        edges = data.groupBy(*parts).agg(
            F.min_by(F.col(value), F.struct(*[F.col(c) for c in order])).alias("_first"),
            F.max_by(F.col(value), F.struct(*[F.col(c) for c in order])).alias("_last"))
        by_key = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(BLOCK)
        edges = edges.select(*parts,
                             F.lag("_last").over(by_key).alias("_prev_last"),
                             F.lag(BLOCK).over(by_key).alias("_prev_block"),
                             F.lead("_first").over(by_key).alias("_next_first"),
                             F.lead(BLOCK).over(by_key).alias("_next_block"))
        synth = []
        if prev_name:
            synth.append(edges.filter(F.col("_prev_block").isNotNull())
                         .select(*parts, F.col("_prev_last").alias(value), F.lit(-1).alias(SYNTH)))
        if next_name:
            synth.append(edges.filter(F.col("_next_block").isNotNull())
                         .select(*parts, F.col("_next_first").alias(value), F.lit(1).alias(SYNTH)))
        for s in synth:
            data = data.unionByName(s, allowMissingColumns=True)
    w = Window.partitionBy(*parts).orderBy(F.col(SYNTH), *[F.col(c) for c in order])
    cols = {}
    if prev_name:
        cols[prev_name] = F.lag(value).over(w)
    if next_name:
        cols[next_name] = F.lead(value).over(w)
    out = data.withColumns(cols).filter(F.col(SYNTH) == 0)
    return out.drop(SYNTH, BLOCK)
