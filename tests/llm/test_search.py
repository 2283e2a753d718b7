"""Highest inner products against a comparison of all pairs."""

import math
import random

from pyspark.sql import functions as F

from sparkclim.llm import search

SCHEMA = "vec_id long, embedding array<float>, score string"


def test_equals_all_pairs_with_ties_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(search, "LEAST_SHARD_ROWS", 8)
    monkeypatch.setattr(search, "TILE_QUERIES", 7)
    rng = random.Random(4)
    vectors = {i: [rng.choice([-0.5, 0.25, 0.1, 0.7]) for _ in range(3)] for i in range(400)}
    vectors |= {i: [0.5, 0.5, 0.5] for i in range(400, 460)}
    vectors |= {500: [1e30, -1e30, 2.0], 505: [3e9, 3e9, 1.0], 510: [0.5], 515: [0.25], 520: []}
    odd = [(600, None), (605, [None, 0.5, 0.5]), (610, [float("nan"), 0.1, 0.1]), (615, [float("inf"), 1.0, 1.0]), (None, [1.0, 1.0, 1.0]), (10, vectors[10])]
    rows = [(i, v, "x") for i, v in [*vectors.items(), *odd]]
    got = {}
    for r in search.top_inner_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0, 5).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))

    stored = {i: [math.floor(256 * float(x)) for x in r] for i, r in
              ((r.vec_id, r.embedding) for r in spark.createDataFrame([(i, v, "") for i, v in vectors.items()], SCHEMA).collect())}

    def product(a, b):
        return min(max(sum(x * y for x, y in zip(a, b)), -2**63), 2**63 - 1)

    expected = {}
    for q in (i for i in stored if i % 5 == 0):
        scores = sorted((-product(stored[q], v), i) for i, v in stored.items() if i != q and len(v) == len(stored[q]))[:5]
        if scores:
            expected[q] = [(n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    assert {q: sorted(v) for q, v in got.items()} == expected


def test_empty_table(spark):
    assert search.top_inner_products(spark.createDataFrame([], SCHEMA), F.lit(True), 5).count() == 0
