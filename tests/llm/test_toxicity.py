"""The toxicity network: gradients, held-out accuracy and odd rows. Its insults are made up."""

import random

import numpy as np
import pytest

from sparkclim.llm import toxicity

SCHEMA = "doc_id long, text string, score string"


def test_gradient_equals_finite_differences():
    network, rng = toxicity.Network(1, np.float64, [b"one", b"insult"]), np.random.default_rng(0)
    features = network.features([b"one", b"two", b"\xc3\xa9", b"insult"])
    rows = np.full((3, toxicity.WINDOW), -1)
    rows[0, :9], rows[1, :3], labels = rng.integers(0, 4, 9), [3, 0, 3], np.array([1.0, 0.0, 1.0])

    def loss():
        return network.gradient(features, network.embed(features), rows, labels)

    gradient = loss()[1]
    for name, values in network.p.items():
        for at in np.argsort(-np.abs(gradient[name]).ravel())[:3]:
            place = np.unravel_index(at, values.shape)
            old = values[place]
            values[place] = old + 1e-5
            above = loss()[0]
            values[place] = old - 1e-5
            below = loss()[0]
            values[place] = old
            assert gradient[name][place] == pytest.approx((above - below) / 2e-5, rel=1e-3, abs=1e-8)


def documents(n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["".join(rng.choice(["an", "er", "th", "lo", "ti"]) for _ in range(rng.randrange(1, 4))) for _ in range(rng.randrange(5, 400))]
        toxic = int(rng.random() < 0.3)
        for _ in range(toxic * (1 + len(words) // 60)):
            words[rng.randrange(len(words))] = "vomkrat" + rng.choice(["an", "er", "th", "lo"])
        rows.append((i, " ".join(words), toxic))
    return rows


def test_held_out_accuracy_and_odd_rows(spark):
    learned, tests = documents(500, 1), documents(200, 2)
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in learned] + [(800, None, None), (801, "", None)], SCHEMA)
    labels = spark.createDataFrame([(i, y) for i, _, y in learned] + [(800, 1), (801, 0), (802, 1), (3, None), (None, 1)], "doc_id long, toxic int")
    network = toxicity.fit(docs, labels)
    odd = [(900, None, None), (901, "", None), (902, "an " * 100_000 + "vomkrater", None), (902, "an " * 100_000 + "vomkrater", None), (None, "x", None)]
    found = toxicity.score(spark.createDataFrame([(i, t, "x") for i, t, _ in tests] + odd, SCHEMA), network).collect()
    by_id = {r.doc_id: r.score for r in found}
    assert len(found) == len(tests) + len(odd) and all(0 <= r.score <= 1 for r in found)
    assert sum((by_id[i] >= 0.5) == y for i, _, y in tests) > 0.95 * len(tests)
    assert by_id[902] > 0.5 > by_id[900] == by_id[901]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    network = toxicity.fit(empty, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score(empty, network).count() == 0
    assert 0 < toxicity.score(spark.createDataFrame([(1, "a", "")], SCHEMA), network).first().score < 1


def test_passages_of_half_a_window_lie_whole_in_one():
    half = toxicity.WINDOW // 2
    for length in (half, 40, 100, 333):
        starts = toxicity.windows(length)
        assert all(any(s <= at and at + half <= s + toxicity.WINDOW for s in starts) for at in range(length - half + 1))
