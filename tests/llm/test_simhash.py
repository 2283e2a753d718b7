"""Near-duplicate groups against a comparison of all pairs."""

import random

import xxhash

from sparkclim.llm.components import connected_components
from sparkclim.llm.simhash import close_pairs, fingerprint, near_duplicates

SCHEMA = "doc_id long, text string, id string, fingerprint int"


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes, close):
    """Smallest member reachable from each node, by repeated search."""
    found = {}
    for start in sorted(nodes):
        if start in found:
            continue
        todo = [start]
        while todo:
            a = todo.pop()
            if a not in found:
                found[a] = start
                todo += [b for b in nodes if b not in found and close(a, b)]
    return found


def test_documents_group_as_all_pairs_do(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(25):
        base = [rng.choice(words) for _ in range(400)]
        texts.append(" ".join(base))
        for _ in range(3):
            other = list(base)
            other[rng.randrange(400)] = "Changed"
            texts.append(" ".join(other))
    texts += ["", None, "One", "one", "two  words\n", "Öl ÖL und", texts[0], "long " * 70_000]
    rows = [(10 + i, t, "x", 1) for i, t in enumerate(texts)]
    got = {r[0]: (int(r[1], 16), r[2]) for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    prints = {i: plain_fingerprint(t) for i, t, _, _ in rows}
    expected = groups(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {i: f for i, (f, _) in got.items()} == prints
    assert {i: c for i, (_, c) in got.items()} == expected
    assert len(set(expected.values())) < len(rows) - 20


def test_close_pairs_at_each_distance(spark):
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(8)}
    for _ in range(4):
        values |= {v ^ (1 << rng.randrange(64)) for v in values}
    values = [v - (1 << 64) if v >> 63 else v for v in values]
    nodes = spark.createDataFrame(list(enumerate(values)), "node long, fingerprint long")
    for bits in (0, 1, 2, 3):
        found = {r.node: r.component for r in connected_components(close_pairs(nodes, bits)).collect()}
        far = 1 << 64
        expected = groups(range(len(values)), lambda a, b: ((values[a] ^ values[b]) % far).bit_count() <= bits)
        assert {i: found.get(i, i) for i in range(len(values))} == expected


def test_odd_tables(spark):
    rows = [(1, "a b c d", "x", 1), (1, "a b c d", "x", 1), (None, "a b c d", None, None), (2, None, None, None)]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (1, 1), (1, 1), (2, 2)]
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_a_long_path(spark):
    links = [(i, i + 1) for i in range(200)] + [(500, 501), (501, 500), (7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 201)}, 501: 500}
