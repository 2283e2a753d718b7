"""Merkle manifests against trees built level by level in Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from sparkclim.llm import merkle

SCHEMA = "id long, lang string, text string, root int"


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def tree_root(nodes, fanout):
    while len(nodes) > 1:
        nodes = [digest(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0]


def expected_roots(rows, fanout):
    groups = {}
    for id_, lang, text, _ in rows:
        fields = [None if v is None else str(v) for v in (id_, text)]
        leaf = digest(*["-" if v is None else f"{len(v.encode())}:{v}" for v in fields])
        groups.setdefault((lang is not None, lang or ""), []).append((id_ is not None, id_ or 0, leaf))
    subroots = {k: tree_root([leaf for *_, leaf in sorted(v)], fanout) for k, v in groups.items()}
    return subroots, tree_root([subroots[k] for k in sorted(subroots)], fanout)


@pytest.mark.parametrize("fanout, block", [(2, 4), (3, 3), (2, 4096)])
def test_roots_and_proofs(spark, monkeypatch, fanout, block):
    monkeypatch.setattr(merkle, "BLOCK_LEAVES", block)
    rows = [(i * 7 % 101, "a" if i % 3 else "b", f"row {i}", i) for i in range(45)]
    rows += [(None, None, None, None), (5, "é", "", 1), (5, "é", "", 1), (7, "", "x" * 50_000, 2), (8, None, "é", 2)]
    leaves = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", merkle.leaf_digest("id", "text"))
    got = merkle.manifest(leaves, "lang", "id", fanout=fanout)
    changed = merkle.folded_root(merkle.leaf_digest("id", F.concat("text", F.lit("!"))), F.col("proof"))
    found = got.withColumns({"folded": merkle.folded_root(F.col("leaf"), F.col("proof")), "changed": changed}).collect()
    subroots, root = expected_roots(rows, fanout)
    assert len(found) == len(rows)
    assert {((r.lang is not None, r.lang or ""), r.subroot) for r in found} == set(subroots.items())
    assert all(r.root == r.folded == root for r in found)
    assert all(r.changed != root for r in found if r.text is not None)


def test_small_tables(spark):
    empty = spark.createDataFrame([], SCHEMA).withColumn("leaf", merkle.leaf_digest("id"))
    assert merkle.manifest(empty, "lang", "id").count() == 0
    one = spark.createDataFrame([(1, "a", "", 0)], SCHEMA).withColumn("leaf", merkle.leaf_digest("id"))
    row = merkle.manifest(one, "lang", "id").first()
    assert (row.root, row.subroot, row.proof) == (digest("1:1"), digest("1:1"), [])
