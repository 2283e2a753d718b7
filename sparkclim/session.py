"""Session helpers: building a session and sizing small dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Per-file metadata (a few short columns per file) is broadcast only when the
# listing holds at most this many rows, some tens of megabytes; beyond it the
# join shuffles.
BROADCAST_ROW_LIMIT = 500_000


def build_session(app_name: str = "sparkclim", master: str | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at
    runtime, and splits skewed join partitions.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    return builder.getOrCreate()


def small(df: DataFrame, bound: DataFrame | None = None, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Return ``df`` marked for broadcast when it holds at most ``max_rows`` rows.

    ``bound`` is a stored table with at least as many rows as ``df`` (for
    example the file listing that per-file metadata is derived from); counting
    it is cheaper than evaluating ``df``. The check counts at most
    ``max_rows + 1`` rows. Above the bound the frame is returned unmarked and
    the join falls back to a shuffle join chosen by the optimizer.

    Tiny configuration tables (seasons, periods, rules, runs) need no call:
    the optimizer's own size estimate broadcasts them.
    """
    n = (df if bound is None else bound).limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that must survive lost executors cut lineage there. The setting is
    read from the session and handed to the context when the context has no
    checkpoint folder yet; without it the job stops with an error rather than
    falling back to a folder local to one machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise ValueError("spark.checkpoint.dir is not set; set it to a folder shared by the cluster")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path
