"""Exact deduplication: counting quotient filters find texts that may repeat, and their bytes decide.

Each task packs the fingerprints of its texts into counting quotient filters.
The filters of one range of fingerprints merge without loss, since their
remainders are sorted. Only texts whose fingerprint counts more than one are
then compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkclim.llm.stored import spread_join, stored

#: A task closes its filters after so many texts, which bounds its memory.
FILTER_TEXTS = 1 << 21
#: Fingerprints that one merge holds, on average.
MERGED_TEXTS = 1 << 18


def build_filter(fingerprints: np.ndarray, counts: np.ndarray, range_bits: int) -> bytes:
    """A counting quotient filter of ascending fingerprints that share their first ``range_bits`` bits.

    The next bits of a fingerprint are its quotient, its home slot; the rest is
    the remainder that is stored. Remainders of one quotient form a sorted run in the
    first free slots from home on. One bit for each quotient tells whether it has a
    run, and one for each slot whether a run ends there.
    """
    bits = max(int(len(fingerprints) * 1.1).bit_length(), 1)
    own = fingerprints << np.uint64(range_bits)
    quotients = (own >> np.uint64(64 - bits)).astype(np.int64)
    order = np.arange(len(own))
    slots = np.maximum.accumulate(quotients - order) + order
    size = max(1 << bits, int(slots[-1]) + 1)
    occupied, run_ends = np.zeros(1 << bits, bool), np.zeros(size, bool)
    occupied[quotients] = True
    run_ends[slots[np.append(quotients[1:] != quotients[:-1], True)]] = True
    remainders, counters = np.zeros(size, np.uint64), np.zeros(size, np.uint32)
    remainders[slots], counters[slots] = own << np.uint64(bits), counts
    head = np.array([bits, size], np.int64)
    return b"".join(a.tobytes() for a in (head, np.packbits(occupied), np.packbits(run_ends), remainders, counters))


def read_filter(packed: bytes, start: int, range_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The ascending fingerprints of a filter and their counts; ``start`` is their shared first bits."""
    bits, size = (int(v) for v in np.frombuffer(packed, np.int64, 2))
    at = 16
    occupied = np.unpackbits(np.frombuffer(packed, np.uint8, ((1 << bits) + 7) // 8, at), count=1 << bits)
    at += ((1 << bits) + 7) // 8
    run_ends = np.unpackbits(np.frombuffer(packed, np.uint8, (size + 7) // 8, at), count=size)
    at += (size + 7) // 8
    remainders, counters = np.frombuffer(packed, np.uint64, size, at), np.frombuffer(packed, np.uint32, size, at + 8 * size)
    used = np.flatnonzero(counters)
    run = (np.cumsum(run_ends) - run_ends)[used]
    quotients = np.flatnonzero(occupied)[run].astype(np.uint64)
    own = (quotients << np.uint64(64 - bits)) | (remainders[used] >> np.uint64(bits))
    shared = np.uint64(start << (64 - range_bits)) if range_bits else np.uint64(0)
    return (own >> np.uint64(range_bits)) | shared, counters[used].astype(np.int64)


def added(fingerprints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct fingerprints in ascending order with their summed counts."""
    order = np.argsort(fingerprints, kind="stable")
    fingerprints, counts = fingerprints[order], counts[order]
    first = np.flatnonzero(np.append(True, fingerprints[1:] != fingerprints[:-1]))
    return fingerprints[first], np.add.reduceat(counts, first)


def repeated_fingerprints(prints: DataFrame, total: int) -> DataFrame:
    """``fingerprint, copies`` of the 64-bit fingerprints that occur more than once in the single column of ``prints``."""
    range_bits = max((total // MERGED_TEXTS).bit_length(), 6)

    def filters(held: list[np.ndarray]) -> pa.RecordBatch:
        values = np.concatenate(held).view(np.uint64)
        distinct, counts = added(values, np.ones(len(values), np.int64))
        starts, first = np.unique(distinct >> np.uint64(64 - range_bits), return_index=True)
        parts = zip(np.split(distinct, first[1:]), np.split(counts, first[1:]))
        packed = pa.array([build_filter(f, c, range_bits) for f, c in parts], pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(starts.astype(np.int64)), packed], ["start", "filter"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch.column(0).to_numpy())
                n += batch.num_rows
            if n >= FILTER_TEXTS:
                yield filters(held)
                held, n = [], 0
        if held:
            yield filters(held)

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        start = key[0].as_py()
        read = [read_filter(f.as_py(), start, range_bits) for f in table.column("filter")]
        values, counts = added(*(np.concatenate(part) for part in zip(*read)))
        again = counts > 1
        return pa.table({"fingerprint": values[again].view(np.int64), "copies": counts[again]})

    built = prints.mapInArrow(build, "start long, filter binary")
    return built.groupBy("start").applyInArrow(merge, "fingerprint long, copies long")


def equal_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents with equal texts: ``id_column, keep_id, group_size, kept, text_sha256``.

    The largest id of a group stays. A null text is an empty one. To compare
    texts in another form, pass them in that form. Rows that repeat an id and a
    text count in ``group_size``, but give one result row. Among equal texts,
    rows without an id go if any has one. Other columns don't matter.
    """
    text = F.coalesce(text_column, F.lit(""))
    texts = docs.select(F.col(id_column).alias("id"), text.alias("held")).withColumn("fingerprint", F.xxhash64("held"))
    total = docs.count()
    repeated = stored(repeated_fingerprints(texts.select("fingerprint"), total), "repeated")
    verified = (
        spread_join(texts, repeated, "fingerprint", "id", "copies", total)
        .groupBy("held").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1").select(F.sha2(F.col("held").cast("binary"), 256).alias("text_sha256"), "keep_id", "group_size")
    )
    digests = texts.select("id", F.sha2(F.col("held").cast("binary"), 256).alias("text_sha256"))
    joined = spread_join(digests, stored(verified, "equal-texts"), "text_sha256", "id", "group_size", total, "left")
    keep = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return joined.select(
        F.col("id").alias(id_column), keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        keep.eqNullSafe(F.col("id")).alias("kept"), "text_sha256",
    ).distinct()
