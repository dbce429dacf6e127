"""The manifest against one built step by step in Python, on documents made up for the tests."""

from __future__ import annotations

import hashlib
import zlib

import pytest

from eventide.config import fresh_dir
from eventide.llm.merkle import write_manifest
from eventide.llm.queries import proven_documents

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def _sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(digests):
    """The root, and each leaf's siblings on the way to it."""
    paths, members, nodes = [[] for _ in digests], [[i] for i in range(len(digests))], digests
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for leaf in members[i]:
                    paths[leaf].append(("".join(nodes[j] for j in run if j < i), "".join(nodes[j] for j in run if j > i)))
        members = [[leaf for i in run for leaf in members[i]] for run in runs]
        nodes = [_sha(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], paths


def _leaf(row, text):
    return _sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)))


def _expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted(r for r in rows if r[1] == s) for s in sources}
    found = {s: _tree([_leaf(r, r[4]) for r in trees[s]]) for s in sources}
    root, over = _tree([found[s][0] for s in sources])
    out = {}
    for s, upper in zip(sources, over):
        for row, path in zip(trees[s], found[s][1]):
            path = path + upper
            cut = zlib.crc32(str(row[0]).encode()) % 2 == 0 and row[4] is not None
            node = _leaf(row, row[4].replace("\n", "") if cut else row[4])
            for before, after in path:
                node = _sha(before, node, after)
            out[row[0]] = (_leaf(row, row[4]), found[s][0], root, _sha(*(a + b for a, b in path)), node, node == root)
    return out


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 2, None: 1}, {"big": 700, "é": 82, "z": 81, "": 4, None: 3, "b": 1}])
def test_proofs_equal_brute_force(spark, sizes):
    rows = [(7 * i + k, s, None if i % 5 == 0 else "en", i, None if i % 7 == 3 else "é\n" * (i % 4))
            for k, (s, n) in enumerate(sizes.items()) for i in range(n)]
    folder = fresh_dir(spark, "documents")
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{folder}/documents.parquet")
    got = proven_documents(spark, folder).collect()
    assert len(got) == len(rows) and {r.doc_id: tuple(r)[1:] for r in got} == _expected(rows)
    assert len(rows) < 4 or {r.verified for r in got} == {True, False}


def test_empty_repeated_and_odd_rows(spark):
    schema = "tree string, `index` long, `a.b` string"
    empty = write_manifest(spark.createDataFrame([], schema), fresh_dir(spark, "m"), group="tree", key="index", digest="a.b")
    assert empty.root is None and empty.proofs(spark).count() == 0
    rows = [("x", None, "d1"), ("x", None, "d1"), ("x", 3, "d2"), (None, None, "d0")]
    manifest = write_manifest(spark.createDataFrame(rows, schema), fresh_dir(spark, "m"), group="tree", key="index", digest="a.b")
    assert manifest.root == _sha("d0", _sha("d1", "d1", "d2"))
    assert sorted(map(str, (tuple(r)[:3] for r in manifest.proofs(spark).collect()))) == sorted(map(str, rows))
