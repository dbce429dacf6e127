"""Exact Jaccard self-join of texts by their word shingles, up to connected groups.

Texts with equal shingle sets are handled once. In every set the shingles are put
in order, rare ones first; two sets that overlap enough must share one of the first
few. Sets on a common inverted list are compared by their first shingles alone, which
rules out nearly all that are not alike; the others form clusters. Within clusters links are
found by T-occurrence search: merge the short inverted lists of a text's shingles,
probe the long ones only for the candidates found (DivideSkip).
Since the result is the groups that links connect, texts already connected are not
compared again, and no table of all pairs arises.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.config import stage
from eventide.llm.buffers import bound_batches
from eventide.llm.components import connected_components
from eventide.llm.shingles import shingle_sets

# At most so many of the most repeated shingles are known to all tasks. Any order of the
# shingles gives the same links; this one keeps common passages out of the search.
COMMON_SHINGLES = 500_000
# Shingles of a cluster's texts held in one task; larger clusters are compared block by block.
BLOCK_SHINGLES = 2_500_000
# Order of the shingles within 63 bits: rare ones by their hashes, then common ones by rank.
COMMON_KEYS = 1 << 61
# Inverted lists up to this length are paired outright, at most four pairs for each entry.
SHORT_LIST = 8
# Texts up to this many are fetched for the search by broadcast of their ids (8 bytes each).
BROADCAST_IDS = 1_000_000
# Weight of list lengths in the choice of how many long lists to probe.
DIVIDE_WEIGHT = 0.01


def _repeated(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Shingles that several different sets of a batch hold, and how many."""
    for batch in batches:
        sets = list({s.tobytes(): s for s in shingle_sets(batch.column(0), width)}.values())
        found, counts = np.unique(np.concatenate(sets or [np.zeros(0, np.uint64)]), return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(found[counts > 1].view(np.int64)), pa.array(counts[counts > 1])], ["shingle", "texts"])


def _common_shingles(texts: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The most repeated shingles in ascending order, and their ranks, the commonest last."""
    counted = (texts.mapInArrow(lambda b: _repeated(b, width), "shingle bigint, texts bigint")
               .groupBy("shingle").agg(F.sum("texts").alias("texts"))
               .withColumn("band", F.floor(F.log2("texts") * 16)))
    # A few hundred numbers tell how many bands, from the commonest on, may be collected.
    counted, held, least = stage(counted, "repeated-shingles"), 0, math.inf
    for band in counted.groupBy("band").count().orderBy(F.desc("band")).collect():
        held += band["count"]
        if held > COMMON_SHINGLES:
            break
        least = float(band["band"])
    counted = counted.where(F.col("band") >= least).select("shingle", "texts").toPandas() \
        .sort_values(["texts", "shingle"], ascending=[False, True], ignore_index=True)
    common = counted["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(common)
    return common[order], len(common) - order


def least_overlap(size: int, percent: int) -> int:
    """Shingles that a set must share with one that is no larger, to be linked."""
    return -(-percent * size // 100)


def _content(found: np.ndarray) -> bytes:
    """A 128-bit hash of a shingle set."""
    return np.array([found.sum(), (found * found ^ found >> np.uint64(7)).sum()]).tobytes()


def _summaries(batches: Iterator[pa.RecordBatch], width: int, percent: int,
               common: tuple[np.ndarray, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Size, content hash and keys of the first shingles of every text's set."""
    shingles, ranks = common
    for batch in batches:
        sizes, contents, firsts = [], [], []
        for found in shingle_sets(batch.column(1), width):
            sizes.append(len(found))
            contents.append(_content(found))
            keys = (found >> np.uint64(3)).view(np.int64)
            if len(shingles):
                at = np.minimum(np.searchsorted(shingles, found), len(shingles) - 1)
                keys = np.sort(np.where(shingles[at] == found, COMMON_KEYS + ranks[at], keys), kind="stable")
            firsts.append(keys[: len(found) - least_overlap(len(found), percent) + 1])
        lengths = np.cumsum([0, *map(len, firsts)])
        flat = np.concatenate(firsts or [np.zeros(0, np.int64)])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(contents, pa.binary()),
             pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), pa.array(flat))],
            ["id", "n_shingles", "content", "firsts"])


class _Groups:
    """Disjoint groups of positions, merged as links are found."""

    def __init__(self, size: int) -> None:
        self.of = np.arange(size)
        self.members = {i: [i] for i in range(size)}

    def merge(self, a: int, b: int) -> None:
        a, b = sorted((self.of[a], self.of[b]), key=lambda g: -len(self.members[g]))
        moved = self.members.pop(b)
        self.of[moved] = a
        self.members[a] += moved


def linked_sets(sets: list[np.ndarray], sides: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect the sets as all links would, by T-occurrence search.

    Each set, from small to large, is searched among the sets before it. Of its
    inverted lists the longest are put aside; sets that the short lists name often
    enough are candidates, and are looked up in the long lists by binary search.
    With two ``sides``, links within a side are left to other blocks.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    tokens = np.concatenate([sets[i] for i in order])
    owners = np.repeat(np.arange(len(sets), dtype=np.int32), [len(sets[i]) for i in order])
    by_token = np.argsort(tokens, kind="stable")
    tokens, owners = tokens[by_token], owners[by_token]
    starts = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]]))
    distinct, ends = tokens[starts], np.append(starts[1:], len(tokens))
    sizes, sides, groups = np.array([len(sets[i]) for i in order]), sides[order], _Groups(len(sets))
    two_sided = len(set(sides)) > 1
    for query in range(len(sets)):
        size = sizes[query]
        needed = least_overlap(size, percent)
        smallest = np.searchsorted(sizes, needed)
        lists = np.searchsorted(distinct, sets[order[query]])
        lists = lists[np.argsort(ends[lists] - starts[lists], kind="stable")]
        longest = ends[lists[-1]] - starts[lists[-1]]
        aside = int(min(needed - 1, needed / (DIVIDE_WEIGHT * np.log2(longest + 1) + 1)))
        short, long = lists[: size - aside], lists[size - aside :]
        short = short[ends[short] - starts[short] > 1]
        if not len(short):
            continue
        merged = np.bincount(np.concatenate([owners[starts[i] : ends[i]] for i in short]), minlength=query + 1)[:query]
        merged[:smallest] = 0
        found = np.flatnonzero(merged >= needed - aside)
        if two_sided:
            found = found[sides[found] != sides[query]]
        found = found[np.argsort(-merged[found], kind="stable")]
        at_once = 8
        while len(found := found[groups.of[found] != groups.of[query]]):
            # few candidates at first: one link often settles all the others
            tried, found = found[:at_once], found[at_once:]
            at_once *= 64
            shared = merged[tried]
            for i in long:
                owner = owners[starts[i] : ends[i]]
                shared = shared + (owner[np.minimum(np.searchsorted(owner, tried), len(owner) - 1)] == tried)
            for other in tried[100 * shared >= percent * (size + sizes[tried] - shared)]:
                if groups.of[other] != groups.of[query]:
                    groups.merge(other, query)
                    yield order[query], order[other]


def possible_links(sizes: np.ndarray, firsts: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect all sets which may be similar, judged by the sorted keys of their first shingles.

    Up to the last key of the set that ends first, both sets are known, and so is what
    they share; beyond it they share at most what the one with fewer shingles left has.
    """
    order = np.argsort([f[-1] for f in firsts], kind="stable")
    firsts, sizes, groups = [firsts[i] for i in order], sizes[order], _Groups(len(order))
    lengths, lasts = np.array([len(f) for f in firsts]), np.array([f[-1] for f in firsts])
    keys, places = np.unique(np.concatenate(firsts), return_inverse=True)
    places, owners = places.ravel(), np.repeat(np.arange(len(order)), lengths)
    by_key, bounds = np.argsort(places, kind="stable"), np.cumsum([0, *np.bincount(places, minlength=len(keys))])
    owners, offsets = owners[by_key], np.cumsum([0, *lengths])
    for query in range(1, len(order)):
        own = places[offsets[query] : offsets[query + 1]]
        own = own[bounds[own + 1] - bounds[own] > 1]
        if not len(own):
            continue
        shared = np.bincount(np.concatenate([owners[bounds[i] : bounds[i + 1]] for i in own]), minlength=query + 1)[:query]
        found = np.flatnonzero(shared)
        found = found[groups.of[found] != groups.of[query]]
        left = np.minimum(sizes[found] - lengths[found], sizes[query] - np.searchsorted(firsts[query], lasts[found], "right"))
        for other in found[(100 + percent) * (shared[found] + left) >= percent * (sizes[found] + sizes[query])]:
            if groups.of[other] != groups.of[query]:
                groups.merge(other, query)
                yield order[query], order[other]


def _candidate_links(classes: DataFrame, percent: int) -> DataFrame:
    """Links that connect all sets which may be similar, judged by their first shingles."""
    everywhere = Window.partitionBy("shingle")
    entries = classes.select("class", "n_shingles", F.explode("firsts").alias("shingle"))
    shared = stage(entries.withColumns({"length": F.count("*").over(everywhere), "hub": F.min("class").over(everywhere)})
                   .where("length > 1"), "shared-shingles")
    short, long = shared.where(F.col("length") <= SHORT_LIST), shared.where(F.col("length") > SHORT_LIST)
    on_long = long.groupBy("class").agg(F.count("*").alias("long"))
    left, right = (short.select("shingle", F.col("class").alias(i), F.col("n_shingles").alias(f"{i}_size")) for i in "ab")
    smaller, larger = F.least("a_size", "b_size"), F.greatest("a_size", "b_size")
    pairs = (left.join(right, "shingle").where((F.col("a") < F.col("b")) & (100 * smaller >= percent * larger))
             .groupBy("a", "b", "a_size", "b_size").agg(F.count("*").alias("both")))
    for i in "ab":
        pairs = (pairs.join(on_long.select(F.col("class").alias(i), F.col("long").alias(f"{i}_long")), i, "left")
                 .fillna(0, [f"{i}_long"]))
    needed = F.ceil(percent * (smaller + larger) / (100 + percent))
    # beyond the first shingles, the larger set has at most this many in common with any other
    beyond = F.ceil(percent * larger / 100) - 1
    pairs = pairs.where(F.col("both") + F.least("a_long", "b_long") + beyond >= needed).select("a", "b")

    def search(sets: pd.DataFrame) -> pd.DataFrame:
        found = list(possible_links(sets["n_shingles"].to_numpy(), list(sets["firsts"]), percent))
        ids = sets["class"].to_numpy()
        return pd.DataFrame([(ids[a], ids[b]) for a, b in found], columns=["a", "b"])

    # lists of the same texts have the same least one, and are searched together, once
    lists = (long.select("class", "n_shingles", "hub").distinct()
             .withColumn("room", F.sum("n_shingles").over(Window.partitionBy("hub")) * (100 - percent) / 100))
    small = F.col("room") <= BLOCK_SHINGLES
    alike = (lists.where(small).select("class", "hub").join(classes.select("class", "n_shingles", "firsts"), "class")
             .groupBy("hub").applyInPandas(search, "a bigint, b bigint"))
    # those too large for one task are left to the search in clusters
    return pairs.union(alike).union(lists.where(~small & (F.col("class") != F.col("hub"))).select("class", "hub"))


def small_ids(ids: DataFrame) -> DataFrame:
    """A written table of ids, marked for broadcast if it is small, so that a join with texts need not move these."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def _cluster_links(texts: DataFrame, clusters: DataFrame, width: int, percent: int) -> DataFrame:
    """Search every cluster's texts for links, in blocks where a cluster is large."""
    # sets that can link are in the same band of sizes or in neighbouring ones
    width_of_band = 1.001 * math.log(100 / min(percent, 99))
    banded = clusters.withColumn("band", F.floor(F.log("n_shingles") / width_of_band))
    cluster = Window.partitionBy("component_id")
    rising = cluster.orderBy("band")
    bands = (banded.groupBy("component_id", "band").agg(F.sum("n_shingles").alias("total"))
             .withColumns({"whole": F.sum("total").over(cluster) <= BLOCK_SHINGLES, "blocks": F.ceil(F.col("total") / BLOCK_SHINGLES)})
             .withColumn("end", F.sum("blocks").over(rising)).withColumn("first", F.col("end") - F.col("blocks"))
             .withColumns({"from": F.when(F.lag("band").over(rising) == F.col("band") - 1, F.lag("first").over(rising)).otherwise(F.col("first")),
                           "to": F.when(F.lead("band").over(rising) == F.col("band") + 1, F.lead("end").over(rising)).otherwise(F.col("end"))}))
    others = F.when(F.col("whole"), F.array(F.lit(0).cast("long"))).otherwise(F.sequence("from", F.col("to") - 1))
    dealt = (banded.join(bands, ["component_id", "band"])
             .withColumn("side", F.when(F.col("whole"), 0).otherwise(F.col("first") + F.pmod(F.xxhash64("id"), F.col("blocks"))))
             .withColumn("other", F.explode(others))
             .select("id", "n_shingles", "component_id", "side", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high")))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s.view(np.int64) for s in shingle_sets(batch.column(1), width)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["id", "shingles"])

    wanted = small_ids(clusters.select("id"))
    # repeated rows go while they are texts, which take half the room of their shingles
    members = texts.join(wanted, "id", "left_semi").distinct()
    # different texts may share a key, and all of them are searched; those without words link with nothing
    rows = (members.mapInArrow(sets, "id bigint, shingles array<bigint>").where(F.size("shingles") > 0)
            .withColumn("n_shingles", F.size("shingles").cast("long"))
            .join(dealt, ["id", "n_shingles"]).drop("n_shingles"))

    def search(block: pd.DataFrame) -> pd.DataFrame:
        ids = block["id"].to_numpy()
        found = list(linked_sets([s.view(np.uint64) for s in block["shingles"]], block["side"].to_numpy(), percent))
        return pd.DataFrame([(ids[a], ids[b]) for a, b in found], columns=["a", "b"])

    return (rows.groupBy("component_id", "low", "high").applyInPandas(search, "a bigint, b bigint"))


def jaccard_groups(documents: DataFrame, *, key: str = "doc_id", text: str = "text", width: int = 4,
                   percent: int = 85) -> DataFrame:
    """``n_shingles`` and ``component_id`` of every document, by exact Jaccard links.

    Two documents link when their sets of ``width``-word shingles share at least
    ``percent`` percent of their union. The component's id is the smallest key
    reachable by links. A document without words links with nothing. Rows without a
    key get no component. Rows that share a key are one member of the group, so their
    links add up. Shingles are compared by 64-bit hashes.
    """
    bound_batches(documents.sparkSession)
    texts = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    common = _common_shingles(texts.select("text"), width)
    kind = "id bigint, n_shingles bigint, content binary, firsts array<bigint>"
    described = texts.mapInArrow(lambda b: _summaries(b, width, percent, common), kind)
    filled = described.where("n_shingles > 0 and id is not null")

    # one text for each distinct set
    classes = stage(filled.groupBy("content").agg(F.min(F.struct("id", "n_shingles", "firsts")).alias("least"))
                    .select(F.monotonically_increasing_id().alias("class"), "content", "least.*"), "shingle-classes")
    candidates = _candidate_links(classes, percent)
    for i in "ab":
        candidates = candidates.join(classes.select(F.col("class").alias(i), F.col("id").alias(f"{i}_id")), i)
    clusters = stage(connected_components(candidates, "a_id", "b_id")
                     .join(classes.select("id", "n_shingles").distinct(), "id"), "shingle-clusters")
    # described again rather than kept: the first shingles of all documents take much room
    summaries = stage(described.drop("firsts"), "shingle-summaries")
    links = _cluster_links(texts, clusters, width, percent)
    same_set = summaries.where("n_shingles > 0 and id is not null").select("id", "content").join(classes.select("content", F.col("id").alias("first")), "content")
    # equal sets of different rows link their keys through the first of them
    links = stage(links.union(same_set.where("id != first").select("id", "first")), "shingle-links")
    groups = connected_components(links, "a", "b")
    return (summaries.select("id", "n_shingles").join(groups, "id", "left")
            .select(F.col("id").alias(key), "n_shingles", F.coalesce("component_id", "id").alias("component_id")))
