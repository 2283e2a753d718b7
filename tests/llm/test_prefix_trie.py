"""The conversation trie against all prefixes listed in Python. The turns are made up."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sparkclim.llm import prefix_trie as T

SCHEMA = "conv_id long, at int, role string, text string, depth string"


def expected_nodes(conversations):
    members = defaultdict(list)
    for id_, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(id_)
    children = Counter(n[:-1] for n in members if n)
    rows = set()
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(ids), len(node), parent, len(ids), children[node], sum(not children[n] for n in below), saved, ends))
    return rows


def test_all_prefixes(spark):
    rng = random.Random(8)
    conversations = {i: tuple((rng.choice("ua"), rng.choice(["hi", "two words", ""])) for _ in range(rng.randrange(6))) for i in range(-3, 150)}
    conversations |= {i: conversations[5] + (("u", "same"),) for i in range(500, 600)}
    conversations[700] = tuple(("u", f"turn {i}") for i in range(200))
    rows = [(i, at, role, text, "x") for i, turns in conversations.items() for at, (role, text) in enumerate(turns)]
    rows += [(i, -1, None, None, None) for i in conversations] + [(None, 1, "u", "lost", None)]
    trie = T.prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), [F.col("at")])
    found = trie.nodes.join(T.end_digests(trie.ends), "key", "left").drop("key", "parent").collect()
    digest = {sha256(e[-1].encode()).hexdigest(): e[-1] for e in expected_nodes(conversations)}
    got = {(r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, digest[r.ends_sha256] if r.ends_sha256 else "") for r in found}
    assert len(found) == len(got) and got == expected_nodes(conversations)


@pytest.mark.parametrize("rows", [1, 2, 3, 7, 1000])
def test_shards_of_any_size_hold_the_same_nodes(monkeypatch, rows):
    monkeypatch.setattr(T, "SHARD_ROWS", rows)
    conversations = {1: "abcab", 2: "abc", 3: "", 4: "abcab", 5: "b", 9: "abcabcc"}
    turns = [(i, None, 0) for i in conversations] + [(i, t.encode(), 1) for i, text in conversations.items() for t in text]
    columns = zip(*sorted(turns, key=lambda r: r[0]))
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["conv_id", "digest", "words"])
    members, ended, depths = defaultdict(list), defaultdict(list), {}
    for part in T.shard_nodes(iter([batch])):
        for node in part.to_pylist():
            members[node["key"]] += node["members"]
            ended[node["key"]] += node["ended"]
            depths[node["key"]] = node["depth"]
    prefixes = {text[:i] for text in conversations.values() for i in range(len(text) + 1)}
    expected = sorted((len(p), [i for i, t in conversations.items() if t.startswith(p)], [i for i, t in conversations.items() if t == p]) for p in prefixes)
    assert sorted((depths[k], members[k], ended[k]) for k in members) == expected


def test_empty_table(spark):
    trie = T.prefix_trie(spark.createDataFrame([], SCHEMA), [F.col("at")])
    assert trie.nodes.count() == 0 and T.end_digests(trie.ends).count() == 0
