"""Connected components of a link table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkclim.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked node with the smallest node of its component.

    ``links`` has two columns ``a`` and ``b`` of one orderable type; direction,
    repeats, self-links and rows with a null end don't matter. Returns
    ``node, component`` for every node that has a link to another, except the
    smallest node of each component.

    Each pass hangs the neighbours of a node under its smallest neighbour,
    first the larger ones, then the smaller ones, which shortens every path
    until each component is one star. Links stay distributed; each pass is
    checkpointed, so a lost executor costs one pass at most.
    """
    checkpoint_dir(links.sparkSession)
    edges = (
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct()
        .checkpoint()
    )
    state = _state(edges)
    while state[0]:
        edges = _small_star(_large_star(edges)).checkpoint()
        previous, state = state, _state(edges)
        if state == previous:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _state(edges: DataFrame) -> tuple:
    """Row count and order-free checksum; equal states mean that a pass changed nothing."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.inline(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where(F.col("v") > F.col("u")).join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    pairs = edges.join(least, "u").select(
        F.inline(F.array(F.struct(F.col("u"), F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v"))))
    )
    return pairs.where(F.col("u") != F.col("v")).distinct()
