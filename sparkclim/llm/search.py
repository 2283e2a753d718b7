"""Exact nearest vectors by inner product, in tiles of queries and shards."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkclim.session import checkpoint_dir

TILE_QUERIES = 16_384
SHARD_ROWS = 65_536
LEAST_SHARD_ROWS = 1_024
FAN_IN = 16
SCORED_AT_ONCE = 4_000_000
LONG = np.iinfo(np.int64)


def top_inner_products(vectors: DataFrame, queries: Column, k: int, scale: float = 256.0,
                       id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` highest inner products of each query with all other rows.

    Vectors are made integer first: each component x becomes floor(scale * x),
    so scores are exact. ``queries`` is a condition that picks the query rows.
    Returns ``query_id, rank`` (from 1)``, vec_id, score``; equal scores go by the
    smaller id. A query with fewer than ``k`` others gets all of them.

    Queries and rows are dealt into tiles of bounded size by a hash of their
    id. Each pair of a query tile and a shard is one matrix product that keeps
    ``k`` results per query, and these lists are merged in a tree of
    ``FAN_IN`` lists at a time, so no task sees more than a tile.

    A vector that is null, or holds a null or non-finite component, takes no
    part; neither does a null id. Vectors of different lengths aren't compared.
    Rows that repeat an id count once, with the smallest of their vectors.
    Products beyond 64 bits count as the largest or smallest long.
    """
    checkpoint_dir(vectors.sparkSession)
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (
        vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("v"), F.coalesce(queries, F.lit(False)).alias("query"))
        .where(F.col("id").isNotNull() & F.col("v").isNotNull() & finite)
        .groupBy("id").agg(F.min("v").alias("v"), F.max("query").alias("query"))
        .withColumn("size", F.size("v"))
        .checkpoint()
    )
    n_rows, n_queries = rows.agg(F.count("*"), F.count_if("query")).first()
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    n_shards = max(1, math.ceil(n_rows / SHARD_ROWS), min(4 * cores, n_rows // LEAST_SHARD_ROWS))
    n_tiles = max(1, math.ceil(n_queries / TILE_QUERIES))
    tile, shard = (F.pmod(F.xxhash64("id"), F.lit(n)).cast("int") for n in (n_tiles, n_shards))
    asked = rows.where("query").select("id", "v", "size", tile.alias("tile"), F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))).alias("shard"))
    held = rows.select(
        F.col("id").alias("row_id"), F.col("v").alias("row"), F.col("size").alias("row_size"),
        F.explode(F.sequence(F.lit(0), F.lit(n_tiles - 1))).alias("row_tile"), shard.alias("row_shard"),
    )

    def score_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        return best_of_tile(left, right, k, scale)

    lists = asked.groupBy("size", "tile", "shard").cogroup(held.groupBy("row_size", "row_tile", "row_shard")).applyInArrow(
        score_tile, "query_id long, shard int, best array<struct<below: long, vec_id: long>>"
    )
    while n_shards > 1:
        n_shards = math.ceil(n_shards / FAN_IN)
        lists = lists.groupBy("query_id", F.floor(F.col("shard") / FAN_IN).cast("int").alias("shard")).agg(
            F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias("best")
        )
    return lists.select("query_id", F.posexplode("best")).select(
        "query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", F.bitwise_not("col.below").alias("score")
    )


def best_of_tile(queries: pa.Table, rows: pa.Table, k: int, scale: float) -> pa.Table:
    """The best ``k`` rows of a shard for each query of a tile.

    ``below`` is -1 - score, so that ascending order puts the best first and
    every long has its counterpart.
    """
    kind = pa.list_(pa.struct([("below", pa.int64()), ("vec_id", pa.int64())]))
    names = ["query_id", "shard", "best"]
    if not queries.num_rows or not rows.num_rows:
        return pa.table([pa.array([], t) for t in (pa.int64(), pa.int32(), kind)], names)
    q_ids, q = _matrix(queries.column("id"), queries.column("v"), scale)
    ids, x = _matrix(rows.column("row_id"), rows.column("row"), scale)
    step = max(1, SCORED_AT_ONCE // len(ids))
    best = []
    for at in range(0, len(q_ids), step):
        scores = _products(q[at:at + step], x)
        own = q_ids[at:at + step, None] == ids
        left = len(ids) - own.sum(axis=1)
        below = np.where(own, LONG.max, -1 - scores)
        kth = np.partition(below, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
        at_query, at_row = np.nonzero(below <= kth[:, None])
        values = below[at_query, at_row]
        order = np.lexsort((ids[at_row], own[at_query, at_row], values, at_query))
        firsts = np.searchsorted(at_query[order], np.arange(len(scores)))
        for first, n in zip(firsts, np.minimum(left, k)):
            chosen = order[first:first + n]
            best.append([{"below": b, "vec_id": i} for b, i in zip(values[chosen].tolist(), ids[at_row[chosen]].tolist())])
    shard = pa.array([rows.column("row_shard")[0].as_py()] * len(q_ids), pa.int32())
    return pa.table([pa.array(q_ids), shard, pa.array(best, kind)], names)


def _matrix(ids: pa.ChunkedArray, vectors: pa.ChunkedArray, scale: float) -> tuple[np.ndarray, np.ndarray]:
    values = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return ids.to_numpy(), np.floor(scale * values).reshape(len(ids), -1) if len(values) else np.zeros((len(ids), 0))


def _products(q: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Exact integer products: in doubles where every sum fits their 53 bits, else in Python's integers."""
    if not q.shape[1]:
        return np.zeros((len(q), len(x)), np.int64)
    if np.abs(q).max() * np.abs(x).max() * q.shape[1] < 2.0**53:
        return (q @ x.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(q) @ whole(x).T, LONG.min, LONG.max).astype(np.int64)
