"""Hard negatives: for pairs of an anchor and a positive, the rows of other labels that score nearly as high.

Scores are exact inner products, found by a vertical scan. A block of rows is held by
columns, one for each dimension. Each anchor reads them in the descending order of its
own components' sizes, so that the first ones decide most of the score. From the least
and largest values of the columns not yet read follow bounds on every row's score; rows
that can no longer be among the wanted ones are dropped, and the scan goes on with the rest.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.config import stage

# Rows and anchors that one task holds at a time, and dimensions read between two looks at the bounds.
BLOCK_ROWS, BLOCK_ANCHORS = 8192, 16384
STRIDE = 8
NO_LIMIT = 1 << 62


def _by_column(vectors: pd.Series, width: int) -> np.ndarray:
    """One row for each dimension; vectors that are too short are filled up with zeros."""
    if all(len(v) == width for v in vectors):
        return np.stack(vectors.to_numpy()).T
    return np.stack([np.pad(v, (0, width - len(v))) for v in vectors]).T


def _scan(anchor: np.ndarray, columns: np.ndarray, least: np.ndarray, most: np.ndarray, rows: np.ndarray,
          ids: np.ndarray, windows: list[tuple[int, int]], wanted: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Of ``rows``, the ``wanted`` highest scores within each window (from, to), and the rows that have them."""
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.stack([anchor * least, anchor * most])[:, order]
    # What the columns after each one can still add, at least and at most.
    low, high = (np.append(np.cumsum(e[::-1])[::-1], 0) for e in (ends.min(axis=0), ends.max(axis=0)))
    scores = np.zeros(len(rows), columns.dtype)
    for start in range(0, len(order), STRIDE):
        read = order[start : start + STRIDE]
        scores = scores + anchor[read] @ columns[read[:, None], rows]
        done = start + len(read)
        if done == len(order):
            break
        lowest, highest = scores + low[done], scores + high[done]
        open_rows = np.zeros(len(rows), bool)
        for floor, ceiling in windows:
            sure = lowest[(lowest >= floor) & (highest <= ceiling)]
            if len(sure) >= wanted:
                floor = np.partition(sure, -wanted)[-wanted]
            open_rows |= (lowest <= ceiling) & (highest >= floor)
        if not open_rows.all():
            rows, scores = rows[open_rows], scores[open_rows]
    found = []
    for floor, ceiling in windows:
        inside = np.flatnonzero((scores >= floor) & (scores <= ceiling))
        best = inside[np.lexsort((ids[rows[inside]], -scores[inside]))[:wanted]]
        found.append((rows[best], scores[best]))
    return found


def _best_in_block(anchors: pd.DataFrame, block: pd.DataFrame, same_label: bool, wanted: int) -> pd.DataFrame:
    """The best rows of a block for every window of every anchor; ``floors`` and ``ceilings`` give the windows."""
    out = []
    if len(anchors) and len(block):
        width = max(anchors["vector"].map(len).max(), block["vector"].map(len).max())
        queries, columns = (_by_column(side["vector"], width) for side in (anchors, block))
        if width and float(np.abs(queries).max()) * float(np.abs(columns).max()) * width < 2.0**52:
            queries, columns = queries.astype(float), columns.astype(float)
        least, most = (columns.min(axis=1), columns.max(axis=1))
        ids, labels = block["id"].to_numpy(), block["label"].to_numpy()
        rows_of = {label: np.flatnonzero((labels == label) == same_label) for label in anchors["label"].unique()}
        for i, anchor in enumerate(anchors.itertuples()):
            rows = rows_of[anchor.label]
            if same_label:
                rows = rows[ids[rows] != anchor.id]
            windows = list(zip(map(int, anchor.floors), map(int, anchor.ceilings)))
            for number, (at, scores) in enumerate(_scan(queries[:, i], columns, least, most, rows, ids, windows, wanted)):
                out.append(pd.DataFrame({"anchor": anchor.id, "window": number, "id": ids[at],
                                         "score": scores.astype(np.int64)}))
    return pd.concat(out) if out else pd.DataFrame(columns=["anchor", "window", "id", "score"])


def _best(rows: DataFrame, anchors: DataFrame, same_label: bool, wanted: int) -> DataFrame:
    """The best rows for every window of every anchor, as ``anchor``, ``window``, ``rank``, ``id`` and ``score``.

    Blocks of rows meet blocks of anchors, so no task holds more than one of each. Every
    block hands on its best rows only.
    """
    blocks = max(1, math.ceil(rows.count() / BLOCK_ROWS))
    teams = max(1, math.ceil(anchors.count() / BLOCK_ANCHORS))

    def dealt(table: DataFrame, own: str, own_parts: int, other: str, other_parts: int) -> DataFrame:
        return table.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_parts)).cast("int")) \
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1))))

    pairs = dealt(anchors, "team", teams, "block", blocks).groupBy("team", "block").cogroup(
        dealt(rows, "block", blocks, "team", teams).groupBy("team", "block"))
    found = pairs.applyInPandas(lambda a, b: _best_in_block(a, b, same_label, wanted),
                                "anchor long, window int, id long, score long")
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)


def hard_negatives(vectors: DataFrame, is_anchor: Column, *, key: str = "vec_id", label: str = "label",
                   vector: str = "embedding", positives: int = 5, negatives: int = 5,
                   least_percent: int = 80) -> DataFrame:
    """For each anchor and positive, the best rows of other labels with at most the positive's score.

    ``vector`` holds whole numbers whose inner products fit into a long. An anchor's
    positives are the ``positives`` best other rows of its label. Its negatives for a
    positive are the best rows of other labels that score from ``least_percent`` percent
    of the positive's score up to that score, ranked from 1; a positive with a negative
    score has none. Ties go to the smaller key. Rows without a key, label or vector, or
    with a null component, take no part.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"),
                          F.col(vector).cast("array<long>").alias("vector"), is_anchor.alias("is_anchor"))
    rows = stage(rows.where("id is not null and label is not null and forall(vector, x -> x is not null)"), "vectors")
    anchors, rows = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")
    everything = anchors.withColumns({"floors": F.array(F.lit(-NO_LIMIT)), "ceilings": F.array(F.lit(NO_LIMIT))})
    near = stage(_best(rows, everything, True, positives), "positives")

    # One window for each positive; its place in the lists is its rank.
    by_rank = F.sort_array(F.collect_list(F.struct("rank", "score")))
    bounds = near.groupBy(F.col("anchor").alias("id")).agg(by_rank.alias("near")).select(
        "id", F.transform("near", lambda p: F.ceil(p["score"].cast("decimal(20,0)") * F.lit(least_percent) / F.lit(100))
                          .cast("long")).alias("floors"),
        F.col("near.score").alias("ceilings"))
    hard = _best(rows, stage(anchors.join(bounds, "id"), "anchors"), False, negatives)
    pairs = near.select("anchor", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"),
                        F.col("score").alias("positive_score"))
    return hard.join(pairs, ["anchor", "window"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
