"""Near-duplicate search against brute force, on rows that the tests make up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from corpus_pipeline import distinct_documents
from eventide.llm import embedding_duplicates, jaccard_join
from eventide.llm.components import connected_components
from eventide.llm.embedding_duplicates import near_duplicate_vectors
from eventide.llm.jaccard_join import jaccard_groups, linked_sets, possible_links


def _components(ids, links):
    group = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    found = {r.id: r.component_id for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100)}


def test_vectors_match_brute_force_in_small_leaves(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(60, 16))
    vectors = np.concatenate([centres + rng.normal(scale=0.05, size=centres.shape) for _ in range(5)])
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(vectors)]
    rows += [(900, rows[0][1], 0), (901, None, 0), (902, [0.0] * 16, 0), (903, [float("nan")] * 16, 0), (904, rows[0][1], None),
             (905, [None] * 16, 0), (906, [2 * x for x in rows[0][1]], 0), (906, [2 * x for x in rows[0][1]], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in near_duplicate_vectors(table, leaf_rows=50, trees=20).collect()}
    usable = [(i, np.array(v) / np.linalg.norm(v), k) for i, v, k in {r[0]: r for r in rows if r[0] < 901 or r[0] == 906}.values()]
    links = [(a, b) for a, v, k in usable for b, w, m in usable if a < b and k == m and v @ w >= 0.93]
    group = _components([r[0] for r in rows], links)
    assert {i: (r.n_links, r.component_id, r.kept) for i, r in found.items()} == {
        i: (sum(i in link for link in links), group[i], group[i] == i) for i in group}
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_groups_larger_than_a_leaf_keep_all_links(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "BLOCK_ROWS", 400)
    rng = np.random.default_rng(4)
    # two crowds side by side, and vectors at their edge
    centre = rng.normal(size=32)
    beside = centre + rng.normal(scale=0.45, size=32)
    spread = np.repeat([0.2, 0.2, 0.33], [900, 600, 100])[:, None]
    vectors = np.repeat([centre, beside, centre], [900, 600, 100], axis=0) + spread * rng.normal(size=(1600, 32))
    vectors = np.concatenate([vectors, rng.normal(size=(400, 32)), vectors[:50]])
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = units @ units.T >= 0.93
    np.fill_diagonal(near, False)
    component = np.arange(len(near))
    while (after := np.where(near, component, len(near)).min(axis=1).clip(max=component)).tolist() != component.tolist():
        component = after
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(table, leaf_rows=100).collect()}
    assert found == {i: (n, c) for i, (n, c) in enumerate(zip(near.sum(axis=1).tolist(), component.tolist()))}


def _shingles(text, width=4):
    words = (text or "").lower().split()
    return {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, min(len(words), 1)))}


@pytest.mark.parametrize("block", [1_000_000, 400])
def test_jaccard_groups_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", block)
    rng = random.Random(5)
    passage = " ".join(rng.choices("abcdefghij", k=40))
    texts = [None, "", "One two", "one TWO", "one", " \t\n"]
    for _ in range(30):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.choice([30, 80, 200]))]
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(words)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(9999)}"
            texts.append(" ".join(copy) + rng.choice(["", " " + passage]))
    texts += texts[20:40]
    sets = [_shingles(t) for t in texts]
    links = [(a, b) for b in range(len(sets)) for a in range(b)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    documents = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_groups(documents).collect()}
    group = _components(range(len(texts)), links)
    assert found == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert jaccard_groups(documents.limit(0)).count() == 0


def test_every_row_counts_where_ids_are_null_or_repeated(spark):
    one, two, other = (" ".join(f"{w}{i}" for i in range(60)) for w in "abc")
    rows = [(1, one), (1, one), (None, two), (None, two + " end"), (3, other), (3, one + " end"), (4, other + " end"), (None, "alone " * 9)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    kept = distinct_documents(spark, documents, "").collect()
    assert sorted((r.text[:2], r.doc_id or 0) for r in kept) == [("a0", 1), ("al", 0), ("b0", 0), ("c0", 3)]
    # a key's texts are one member: 3 is like 1 by one of them and like 4 by the other
    assert {r.doc_id: r.component_id for r in jaccard_groups(documents.where("doc_id > 0")).collect()} == {1: 1, 3: 1, 4: 1}


def test_blocks_of_two_sides_link_only_across():
    same = np.arange(100, dtype=np.uint64)
    assert list(linked_sets([same, same + np.uint64(1)], np.array([0, 0]), 85)) != []
    links = list(linked_sets([same, same, same], np.array([0, 0, 1]), 85))
    assert len(links) == 2 and all({0, 1} != set(link) for link in links)


def test_sets_that_share_one_rare_shingle_are_no_candidates():
    rng = np.random.default_rng(6)
    sets = [np.unique(np.append(rng.integers(1, 1 << 60, size), 0)) for size in rng.integers(90, 110, 40)]
    # one near copy among texts that have only their first shingle in common
    sets.append(np.sort(np.append(sets[7][:-5], rng.integers(1, 1 << 60, 5))))
    firsts = [s[: len(s) - jaccard_join.least_overlap(len(s), 85) + 1] for s in sets]
    links = list(possible_links(np.array([len(s) for s in sets]), firsts, 85))
    assert [set(link) for link in links] == [{7, 40}]
