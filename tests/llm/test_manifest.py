"""Merkle manifests against hashing node by node."""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict

from builders import documents
from pyspark.sql import functions as F

from blotter.llm import jobs, manifest

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def _sha(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def _leaf(record: dict) -> str:
    return _sha(*["-" if record[c] is None else f"{len(str(record[c]).encode())}:{record[c]}" for c in COLUMNS])


def _tree(nodes: list[str]) -> tuple[str, list[list]]:
    """The root over ``nodes`` and, for each of them, the (left, right) siblings up to it."""
    paths = [[] for _ in nodes]
    members = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [(nodes[i:i + 16], members[i:i + 16]) for i in range(0, len(nodes), 16)]
        for run, below in runs:
            for slot, leaves in enumerate(below):
                for leaf in leaves:
                    paths[leaf].append(("".join(run[:slot]), "".join(run[slot + 1:])))
        nodes, members = [_sha(*run) for run, _ in runs], [sum(below, []) for _, below in runs]
    return nodes[0], paths


def _expected(rows: list[dict]) -> dict[str, tuple]:
    """Leaf to (subroot, root, siblings)."""
    by_source = defaultdict(list)
    for r in rows:
        by_source[r["source"]].append((r["doc_id"] is not None, r["doc_id"], _leaf(r)))
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _tree([leaf for *_, leaf in sorted(by_source[s])]) for s in names}
    root, above = _tree([trees[s][0] for s in names])
    return {leaf: (trees[s][0], root, path + above[i]) for i, s in enumerate(names)
            for (*_, leaf), path in zip(sorted(by_source[s]), trees[s][1])}


def test_manifest_of_a_table(spark, odd):
    rows = [r.asDict() for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]
    expected, records = _expected(rows), {r["doc_id"]: r for r in rows}
    found = jobs.document_manifest(spark, odd).collect()
    assert len(found) == len(rows)
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for r in found:
        record = dict(records[r.doc_id])
        subroot, root, path = expected[_leaf(record)]
        assert (r.leaf, r.subroot, r.root) == (_leaf(record), subroot, root)
        assert r.proof_sha256 == _sha(*[left + right for left, right in path])
        if zlib.crc32(str(r.doc_id).encode()) % 5 == 0 and record["text"]:
            record["text"] = record["text"].translate(lower)
        reached = _leaf(record)
        for left, right in path:
            reached = _sha(left, reached, right)
        assert r.folded_root == reached and r.verified == (reached == root)


def test_sizes_around_full_runs(spark):
    # One source each with a single record, a full run, one more, and more than two levels.
    sizes = {None: 1, "": 16, "b": 17, "é": 300, "z": 1}
    sources = [s for s, n in sizes.items() for _ in range(n)]
    docs = documents(spark, [f"text {i}" for i in range(len(sources))], sources, extra=["tree", "hash", "run"])
    docs = docs.unionByName(docs.where("doc_id < 3")).unionByName(docs.where("doc_id = 5").withColumn("doc_id", F.lit(None)))
    expected = _expected([r.asDict() for r in docs.collect()])
    found = manifest.merkle_manifest(docs, COLUMNS).collect()
    assert len(found) == len(sources) + 4
    for r in found:
        subroot, root, path = expected[r.leaf]
        assert r.verified and (r.subroot, r.root, r.folded_root) == (subroot, root, root)
        if r.doc_id is None or r.doc_id > 3:
            assert [tuple(step) for step in r.path] == path


def test_one_record_and_none(spark):
    only = documents(spark, ["alone"])
    row = manifest.merkle_manifest(only, COLUMNS).first()
    assert row.leaf == row.subroot == row.root and row.path == [] and row.verified
    assert manifest.merkle_manifest(only.limit(0), COLUMNS).count() == 0
