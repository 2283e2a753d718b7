"""Near-duplicate documents by SimHash, linked by meet-in-the-middle ball hashing."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkclim.llm.components import connected_components
from sparkclim.llm.texts import lower_words, map_batches
from sparkclim.session import checkpoint_dir

BITS = 64
SEED = 42
BLOCK = 1 << 16  # shingles hashed at a time, so that long texts need no more memory


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of a text's word shingles, repeats included, as a signed integer.

    A bit is set if it is set in over half of the shingles' XXH64 values. A
    text shorter than a shingle is hashed whole; one without words gives 0.
    """
    words = lower_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    starts, ends = starts[:n].tolist(), ends[-n:].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for at in range(0, n, BLOCK):
        spans = zip(starts[at:at + BLOCK], ends[at:at + BLOCK])
        hashes = np.array([digest(joined[s:e], SEED) for s, e in spans], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints differ in ``max_bits`` bits or fewer, directly or through others.

    Returns one row per input row: ``id_column``, ``fingerprint`` (16
    hexadecimal digits) and ``component_id``, the smallest id of its group, its
    own included.

    Documents with one fingerprint are one node, so copies never meet in pairs.
    Each node is sent to every value within half the distance, and two nodes
    are close exactly if they meet at some value. At most 65 nodes can meet at
    one value when ``max_bits`` is 2, so no group is large. Links go to the first node
    met there and are checked by their bit distance.

    A null text counts as empty: its fingerprint is 0, linked like any other.
    Rows that repeat an id keep their rows. A row whose id is null gets a null
    group and links nothing. An empty table gives an empty result. Other
    columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))

    def hashed(batch: pa.RecordBatch) -> dict:
        return {"id": batch.column("id"), "fingerprint": [fingerprint(t, shingle) for t in batch.column("text").to_pylist()]}

    prints = map_batches(source, hashed, "id long, fingerprint long", "text").checkpoint()
    nodes = prints.where("id is not null").groupBy("fingerprint").agg(F.min("id").alias("node"))
    groups = connected_components(close_pairs(nodes, max_bits))
    labels = nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(labels, "fingerprint", "left").select(
        F.col("id").alias(id_column),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def close_pairs(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` that join all ``nodes`` (``fingerprint, node``) within ``max_bits`` bits of each other.

    Each fingerprint is sent to all values within the smaller half of the
    distance, marked near, and within the larger half. At a shared value, every
    fingerprint is within ``max_bits`` of any near one, so links to the first
    near one keep together all that are close.
    """
    near, far = max_bits // 2, max_bits - max_bits // 2
    flips = [(sum(1 << b for b in bits), r > near) for r in range(far + 1) for bits in combinations(range(BITS), r)]
    masks = F.array(*[F.struct(F.lit(m - (1 << 64) if m >> 63 else m).alias("mask"), F.lit(f).alias("far")) for m, f in flips])
    sent = nodes.select("fingerprint", "node", F.inline(masks)).select(
        F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("value"), "far", "fingerprint", "node"
    )
    first = F.first(F.struct("far", "fingerprint", "node")).over(Window.partitionBy("value").orderBy("far", "node"))
    return (
        sent.withColumn("first", first)
        .where(~F.col("first.far") & (F.col("first.node") != F.col("node")))
        .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("first.fingerprint"))) <= max_bits)
        .select(F.col("first.node").alias("a"), F.col("node").alias("b"))
        .distinct()
    )
