"""Exact deduplication against grouping in Python."""

import numpy as np
from pyspark.sql import functions as F

from sparkclim.llm import exact

SCHEMA = "doc_id long, text string, keep_id string"


def test_filters_keep_every_fingerprint_and_count():
    rng = np.random.default_rng(4)
    for size, range_bits in ((1, 6), (2, 0), (5000, 6), (5000, 12)):
        start = 5 if range_bits else 0
        values = rng.integers(0, 1 << 63, size, dtype=np.uint64) >> np.uint64(range_bits)
        # Many values in few quotients, the last ones included, so that runs are pushed past their home slots.
        values[: size // 2] = (np.uint64((1 << 64) - 1) >> np.uint64(range_bits)) - np.arange(size // 2, dtype=np.uint64)
        values, counts = exact.added(values | np.uint64(start << (64 - range_bits)) if range_bits else values, rng.integers(1, 9, size))
        found, n = exact.read_filter(exact.build_filter(values, counts, range_bits), start, range_bits)
        assert (found == values).all() and (n == counts).all()


def test_groups_equal_texts(spark):
    texts = ["", None, " ", "one", "One", "one ", "x" * 200_000, "é", "é"]
    rows = [(i, texts[i * i % len(texts)], "clash") for i in range(300)] + [(1000 + i, "hot", None) for i in range(400)]
    rows += [(7000, "hot", None), (7000, "hot", None), (None, "one", None), (None, "alone", None), (9000, "single", None)]
    groups = {}
    for id_, text, _ in rows:
        groups.setdefault(text or "", []).append(id_)
    expected = set()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        expected |= {(i, keep, len(ids), i == keep, text) for i in ids}
    got = exact.equal_texts(spark.createDataFrame(rows, SCHEMA).repartition(7))
    names = spark.createDataFrame([(t,) for t in groups], "text string").select("text", F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"))
    found = got.join(names, "text_sha256").select("doc_id", "keep_id", "group_size", "kept", "text").collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_empty_table(spark):
    assert exact.equal_texts(spark.createDataFrame([], SCHEMA)).count() == 0
