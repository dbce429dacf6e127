"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits the vectors of a group by random directions, again and again,
until its leaves are small. The two sides of a split overlap: vectors near the
middle go to both. Near-duplicates that one tree separates meet in another. Only
vectors in the same leaf are compared, exactly, and linked ones are joined to
components.

Every split cuts through a crowd, a group of near copies that is large beside a
leaf, so crowds are found first and kept out of the forest. Their vectors are
compared exactly with all that can be near them, in pairs of blocks that many tasks
share. Links are counted there and not listed, as their number grows with the square
of a crowd's size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.config import stage
from eventide.llm.components import connected_components

# Splits are placed by about this many vectors of a node.
SAMPLED_ROWS = 1024
# Levels of a tree that grow in one pass over the vectors.
LEVELS = 4
# Split tables up to this many nodes are broadcast (150 bytes each).
BROADCAST_NODES = 50_000
# Trees that look for crowds; a vector with near ones in this share of a full leaf is in one.
CROWD_TREES = 2
CROWD_SHARE = 0.25
# Vectors on each side of an exact comparison in one task.
BLOCK_ROWS = 4096


def _matrix(packed: pd.Series) -> np.ndarray:
    """Rows of numbers that tables carry as bytes, which cost far less to move than arrays."""
    return np.frombuffer(b"".join(packed), np.float64).reshape(len(packed), -1)


def _unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of length one, as bytes; rows whose vector cannot be compared are left out."""
    for batch in batches:
        vectors = batch.column(2)
        lengths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        filled = np.flatnonzero(lengths)
        starts = (np.cumsum(lengths) - lengths)[filled]
        numbers = vectors.flatten().to_numpy(zero_copy_only=False)
        usable, units = np.zeros(0, bool), [b""] * len(batch)
        if len(filled):
            # scaled by the largest component first, so that no square overflows or vanishes
            largest = np.maximum.reduceat(np.abs(numbers), starts)
            usable = np.isfinite(largest) & (largest > 0)
            scaled = numbers / np.repeat(np.where(usable, largest, 1.0), lengths[filled]) + 0.0
            with np.errstate(all="ignore"):
                scaled /= np.repeat(np.sqrt(np.add.reduceat(scaled * scaled, starts)), lengths[filled])
            units = [scaled[a : a + n].tobytes() for a, n in zip(starts[usable], lengths[filled][usable])]
        kept = pa.array(filled[usable])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(kept), batch.column(1).take(kept), pa.array(units[: len(kept)], pa.binary())],
            ["id", "group", "unit"])


def _directions(tree: int, depth: int, size: int, seed: int) -> np.ndarray:
    """One random direction for each of the next ``LEVELS`` levels of a tree."""
    return np.random.default_rng([seed, tree, depth, size]).normal(size=(size, LEVELS))


def _fit_node(sample: pd.DataFrame, leaf_rows: int, overlap: float, seed: int) -> bytes:
    """Lower and upper edge of the overlap for each of a node's splits, in heap order.

    Parts that hold ``leaf_rows`` vectors at most, by the sample's share, stay whole.
    """
    vectors = _matrix(sample["unit"])
    heights = vectors @ _directions(sample["tree"][0], sample["depth"][0], vectors.shape[1], seed)
    edges = np.full((2**LEVELS - 1, 2), np.nan)
    inside = {0: np.arange(len(vectors))}
    for split in range(2**LEVELS - 1):
        rows = inside.pop(split)
        if len(rows) * sample["count"][0] <= leaf_rows * len(vectors):
            inside |= {2 * split + 1: rows, 2 * split + 2: rows[:0]}
            continue
        at = heights[rows, int(np.log2(split + 1))]
        low, high = edges[split] = np.quantile(at, [0.5 - overlap / 2, 0.5 + overlap / 2])
        inside |= {2 * split + 1: rows[at <= high], 2 * split + 2: rows[at >= low]}
    return edges.tobytes()


def _routed(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[pa.RecordBatch]:
    """Send every vector down its node's splits; those in an overlap go both ways."""
    for batch in batches:
        rows = batch.to_pandas()
        for (tree, depth, _), part in rows.groupby(["tree", "depth", rows["unit"].str.len()]):
            vectors = _matrix(part["unit"])
            heights = vectors @ _directions(tree, depth, vectors.shape[1], seed)
            edges = _matrix(part["edges"]).reshape(len(part), -1, 2)
            at, split = np.arange(len(part)), np.zeros(len(part), int)
            for level in range(LEVELS):
                low, high = edges[at, split].T
                height = heights[at, level]
                left, right = ~(height > high), height >= low  # a node without a split goes left
                at = np.concatenate([at[left], at[right]])
                split = np.concatenate([2 * split[left] + 1, 2 * split[right] + 2])
            out = part.iloc[at][["id", "group", "tree", "unit"]]
            # the path so far is the node's name
            out["node"] = part["node"].to_numpy()[at] * 2**LEVELS + split - (2**LEVELS - 1)
            out["depth"] = np.int32(depth + LEVELS)
            yield pa.RecordBatch.from_pandas(out, schema=_NODE_TYPES, preserve_index=False)


_NODE = "id bigint, group bigint, tree int, unit binary, node bigint, depth int"
_NODE_TYPES = pa.schema([("id", pa.int64()), ("group", pa.int64()), ("tree", pa.int32()),
                         ("unit", pa.binary()), ("node", pa.int64()), ("depth", pa.int32())])


def _leaves(vectors: DataFrame, trees: int, leaf_rows: int, overlap: float, seed: int) -> Iterator[DataFrame]:
    """Grow the forest; each pass yields the nodes that have become leaves."""
    keys = ["group", "tree", "node", "depth"]
    roots = {"tree": F.explode(F.sequence(F.lit(0), F.lit(trees - 1))), "node": F.lit(1).cast("long"), "depth": F.lit(0)}
    sizes = stage(vectors.groupBy("group").count(), "group-sizes")
    large = sizes.where(F.col("count") > leaf_rows)
    # a group that fits into one leaf is the same in all trees
    yield (vectors.join(large, "group", "left_anti")
           .select("id", "group", F.lit(0).alias("tree"), "unit", F.lit(1).cast("long").alias("node"), F.lit(0).alias("depth")))
    nodes = vectors.select("id", "group", "unit").join(large.select("group"), "group", "left_semi").withColumns(roots)
    large = large.withColumns(roots)
    while number := large.count():
        large = F.broadcast(large) if number <= BROADCAST_NODES else large
        chance = F.pmod(F.xxhash64("id", "tree", "depth"), F.lit(1 << 30)) / float(1 << 30)
        sample = nodes.join(large, keys).where(chance * F.col("count") < SAMPLED_ROWS)

        def fitted(part: pd.DataFrame) -> pd.DataFrame:
            out = part[keys].head(1)
            return out.assign(edges=[_fit_node(part.reset_index(drop=True), leaf_rows, overlap, seed)])

        splits = stage(sample.select(*keys, "count", "unit").groupBy(*keys).applyInPandas(
            fitted, "group bigint, tree int, node bigint, depth int, edges binary"), "tree-splits")
        splits = F.broadcast(splits) if number <= BROADCAST_NODES else splits
        grown = nodes.join(splits, keys).mapInArrow(lambda batches: _routed(batches, seed), _NODE)
        nodes = stage(grown, "tree-nodes")
        large = stage(nodes.groupBy(*keys).count(), "tree-sizes").where(F.col("count") > leaf_rows)
        yield nodes.join(large, keys, "left_anti")


def _compared(leaf: pd.DataFrame, least: float) -> pd.DataFrame:
    """For each vector of a leaf, the others that are near enough."""
    vectors, ids = _matrix(leaf["unit"]), leaf["id"].to_numpy()
    found = []
    for start in range(0, len(ids), 1024):
        near = vectors[start : start + 1024] @ vectors.T >= least
        near[np.arange(len(near)), start + np.arange(len(near))] = False
        found += [(ids[start + i], ids[near[i]]) for i in np.flatnonzero(near.any(axis=1))]
    return pd.DataFrame(found, columns=["id", "near"])


def _leaf_crowds(leaf: pd.DataFrame, least: float, crowd_rows: float) -> pd.DataFrame:
    """Centres of the crowds that a leaf holds a part of."""
    vectors, found = _matrix(leaf["unit"]), []
    near = vectors @ vectors.T >= least
    while (sizes := near.sum(axis=1)).max() >= crowd_rows:
        members = near[sizes.argmax()].copy()
        centre = vectors[members].mean(axis=0)
        found.append(centre / np.linalg.norm(centre))
        near[members] = False
        near[:, members] = False
    return pd.DataFrame([(leaf["group"].iloc[0], centre) for centre in found], columns=["group", "centre"])


def _placed(batches: Iterator[pa.RecordBatch], centres: dict[int, list[tuple[int, np.ndarray]]],
            least: float) -> Iterator[pa.RecordBatch]:
    """The crowd that each vector is in, if any, and all crowds whose members can be near it."""
    # an angle twice as wide, and a little more for rounding
    reach = 2 * least**2 - 1 - 1e-9 if least > 0 else -2.0
    for batch in batches:
        rows = batch.to_pandas()
        crowd, around = np.full(len(rows), -1), [[] for _ in range(len(rows))]
        for group, at in rows.groupby("group").indices.items():
            if group in centres:
                names = np.array([name for name, _ in centres[group]])
                cosines = _matrix(rows["unit"].iloc[at]) @ np.stack([c for _, c in centres[group]]).T
                crowd[at] = np.where(cosines.max(axis=1) >= least, names[cosines.argmax(axis=1)], -1)
                for i, near in zip(at, cosines >= reach):
                    around[i] = names[near]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(crowd, pa.int64()), pa.array(around, pa.list_(pa.int64()))],
            [*batch.schema.names, "crowd", "around"])


def _crowds(vectors: DataFrame, leaf_rows: int, overlap: float, least: float, seed: int) -> DataFrame:
    """Add to each vector its ``crowd``, or -1, and the crowds ``around`` it.

    Vectors outside the crowds found so far are searched again until no crowd is left.
    """
    centres: dict[int, list[tuple[int, np.ndarray]]] = {}
    number = 0
    while True:
        placed = stage(vectors.mapInArrow(
            lambda batches: _placed(batches, centres, least),
            "id bigint, group bigint, unit binary, copies bigint, crowd bigint, around array<bigint>"), "crowds")
        rest = placed.where("crowd < 0")
        large = rest.groupBy("group").count().where(F.col("count") > leaf_rows).select("group")
        found = []
        for leaves in _leaves(rest.join(large, "group", "left_semi"), CROWD_TREES, leaf_rows, overlap, seed + number + 1):
            found += leaves.groupBy("group", "tree", "node", "depth").applyInPandas(
                lambda leaf: _leaf_crowds(leaf, least, CROWD_SHARE * leaf_rows), "group bigint, centre array<double>").collect()
        if not found:
            return placed
        new: dict[int, list[np.ndarray]] = {}
        for group, centre in found:
            others = new.setdefault(group, [])
            # parts of one crowd have nearly the same centre
            if not others or (np.stack(others) @ centre).max() < least:
                others.append(np.array(centre))
                centres.setdefault(group, []).append((number, others[-1]))
                number += 1


def _stars(near: np.ndarray, left: np.ndarray, right: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that connect the ids of both sides as all the near pairs do."""
    todo, fresh = near.any(axis=1), np.ones(len(right), bool)
    while todo.any():
        rows = np.array([todo.argmax()])
        hub = left[rows[0]]
        todo[rows] = False
        while len(rows):
            columns = np.flatnonzero(near[rows].any(axis=0) & fresh)
            fresh[columns] = False
            yield from ((i, hub) for i in right[columns])
            rows = np.flatnonzero(near[:, columns].any(axis=1) & todo)
            todo[rows] = False
            yield from ((i, hub) for i in left[rows])


def _block_links(block: pd.DataFrame, least: float) -> pd.DataFrame:
    """How many vectors are near each one, as ``others``, and links that connect them.

    A pair is counted for a vector in its own crowd's blocks, or in those of the
    other's crowd if it is in none.
    """
    whole = block["low"].iloc[0] == block["high"].iloc[0]
    sides = [block] * 2 if whole else [block[block["side"] == block[s]] for s in ("low", "high")]
    if not all(map(len, sides)):
        return pd.DataFrame(columns=["id", "others", "hub"])
    (a, b), (left, right) = sides, (_matrix(s["unit"]) for s in sides)
    near = np.concatenate([left[i : i + 1024] @ right.T >= least for i in range(0, len(left), 1024)])
    if whole:
        np.fill_diagonal(near, False)
    inside = [(s["crowd"] == s["centre"]).to_numpy() for s in sides]
    near[np.ix_(~inside[0], ~inside[1])] = False
    out = [pd.DataFrame(_stars(near, a["id"].to_numpy(), b["id"].to_numpy()), columns=["id", "hub"]).assign(others=0)]
    for side, other, pairs, own in [(a, b, near, inside[0]), (b, a, near.T, inside[1])][: 1 if whole else 2]:
        copies = other["copies"].to_numpy()
        counts = np.concatenate([pairs[i : i + 1024].astype(float) @ copies for i in range(0, len(side), 1024)])
        counted = own | (side["crowd"] < 0).to_numpy()
        out.append(pd.DataFrame({"id": side["id"], "others": counts.astype(int), "hub": side["id"]})[counted & (counts > 0)])
    return pd.concat(out)[["id", "others", "hub"]]


def _crowd_links(placed: DataFrame, least: float) -> DataFrame:
    """Links of the crowds' vectors with each other and with those outside, block by block."""
    rows = placed.select("id", "unit", "copies", "crowd", F.explode("around").alias("centre"))
    blocks = F.ceil(F.col("count") / BLOCK_ROWS).cast("int")
    dealt = (rows.join(rows.groupBy("centre").count().withColumn("blocks", blocks), "centre")
             .withColumn("side", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumns({"low": F.least("side", "other"), "high": F.greatest("side", "other")}).drop("count", "blocks", "other"))
    return dealt.groupBy("centre", "low", "high").applyInPandas(
        lambda block: _block_links(block, least), "id bigint, others bigint, hub bigint")


def near_duplicate_vectors(vectors: DataFrame, *, key: str = "vec_id", vector: str = "embedding",
                           label: str = "label", least_cosine: float = 0.93, trees: int = 10,
                           leaf_rows: int = 1500, overlap: float = 0.1, seed: int = 5) -> DataFrame:
    """Number of near vectors, component and whether to keep it, for every vector.

    Vectors are compared only within equal labels and dimensions. Null and zero
    vectors, and those with null or non-finite components or a null label, are
    linked with nothing. Equal vectors are compared once and counted as often as
    they occur. Of a component the smallest key is kept. Repeated keys with equal
    vectors count as one vector and give one row; rows without a key give none.

    All links of vectors in crowds are found. Those between other vectors are found
    with high probability, not surely: a pair is missed if all ``trees`` separate it.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"),
                          F.col(vector).cast("array<double>").alias("_v")).where("id is not null")
    units = rows.where("label is not null").select("id", F.xxhash64("label", F.size("_v")).alias("group"), "_v").mapInArrow(
        _unit_vectors, "id bigint, group bigint, unit binary")
    named = stage(units.withColumn("content", F.sha2("unit", 256)), "unit-vectors")
    classes = stage(named.groupBy("group", "content").agg(F.min("id").alias("first"), F.countDistinct("id").alias("copies")),
                    "vector-classes")
    distinct = (named.join(classes, ["group", "content"]).where("id = first").select("id", "group", "unit", "copies")
                .dropDuplicates(["id", "group"]))
    placed = _crowds(stage(distinct, "distinct-vectors"), leaf_rows, overlap, least_cosine, seed)
    in_crowds = stage(_crowd_links(placed, least_cosine), "crowd-links")

    near = None
    for leaves in _leaves(placed.where("crowd < 0"), trees, leaf_rows, overlap, seed):
        found = leaves.groupBy("group", "tree", "node", "depth").applyInPandas(
            lambda leaf: _compared(leaf, least_cosine), "id bigint, near array<bigint>")
        found = stage(found, "near-vectors")
        near = found if near is None else near.union(found)
    links = stage(near.select("id", F.explode("near").alias("other")).distinct(), "vector-links")

    copies = classes.select(F.col("first").alias("other"), "copies")
    linked = (links.join(copies, "other").select("id", F.col("copies").alias("others")).union(in_crowds.select("id", "others"))
              .groupBy(F.col("id").alias("first")).agg(F.sum("others").alias("others")))
    components = connected_components(links.where("id > other").union(in_crowds.select("id", "hub")), "id", "other")
    of_class = (classes.join(linked, "first", "left")
                .join(components.withColumnRenamed("id", "first"), "first", "left")
                .select("group", "content", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                        F.coalesce("component_id", "first").alias("component_id")))
    found = named.select("id", "group", "content").join(of_class, ["group", "content"]).select("id", "n_links", "component_id")
    return (rows.select("id").distinct().join(found.groupBy("id").agg(F.max("n_links").alias("n_links"),
                                                                      F.min("component_id").alias("component_id")), "id", "left")
            .select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(key) == F.col("component_id")))
