"""Intermediate tables in the shared folder, and joins whose large groups are spread over tasks."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkclim.session import checkpoint_dir

#: Groups with more than one in so many of all rows are spread, so there are fewer of them than this.
SPREAD = 10_000
#: Removes the shuffle files of a query when it has ended.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder beside the checkpoints and read it back.

    Later steps start from its files, also after an executor is lost, and the
    planner knows its size. The shuffle files behind it are no longer needed and removed.
    """
    spark = df.sparkSession
    path, before = f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4()}", spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def spread_join(rows: DataFrame, groups: DataFrame, key: str, spread_by: str, size: str, total: int, how: str = "inner") -> DataFrame:
    """Join ``rows`` to ``groups``, one row for each ``key``, of which ``size`` rows are expected.

    A group of over 1/``SPREAD`` of the ``total`` rows is copied to several
    parts, and its rows are dealt to them by a hash of ``spread_by``. The list
    of such groups has fewer than ``SPREAD`` entries at any scale, so it can be
    broadcast.
    """
    share = max(total // SPREAD, 1)
    parts = F.ceil(F.col(size) / share).cast("int")
    large = groups.where(F.col(size) > share).select(key, parts.alias("parts"))
    dealt = rows.join(F.broadcast(large), key, "left").withColumn("part", F.pmod(F.xxhash64(spread_by), F.coalesce("parts", F.lit(1))).cast("int"))
    copies = groups.withColumn("part", F.explode(F.sequence(F.lit(0), F.greatest(parts, F.lit(1)) - 1)))
    return dealt.drop("parts").join(copies, [key, "part"], how).drop("part")
