"""Refreshing stored indicator results after the archive changes.

The result table is stored in versions (``version=<n>`` folders) with a
pointer dataset (``_current``) naming the live one, and a fingerprint per
run of everything it was computed from (``_fingerprints``): value rows, files,
baseline run, catalog, periods and seasons. A refresh:

1. computes per-run fingerprints straight from the value rows (one scan and
   a map-side aggregate: row count and an order-independent hash sum) and
   stores them, so that rows arriving from then on count as changed next time,
2. finds runs that changed, appeared or lost all their days,
3. widens that set to whole baseline groups (a historical run and every run
   compared with it), because a changed historical run changes its
   scenarios' deltas,
4. ingests and evaluates those groups only and keeps the stored rows of
   every other run,
5. writes the merged result as the next version and then moves the pointer.

A refresh stopped before step 5 leaves the pointer on the old version; the
rerun overwrites the unfinished version, so no row is duplicated.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkclim.operators.series import base_runs
from sparkclim.plans.catalog import RESULT_COLUMNS, evaluate_catalog
from sparkclim.session import small
from sparkclim.sources.catalog import parse_catalog
from sparkclim.sources.ingest import ensemble_daily, ensemble_file_metadata
from sparkclim.sources.tables import Archive


def settings_checksum(archive: Archive) -> int:
    """An order-free checksum of what all results depend on: enabled catalog rows, periods and seasons."""
    catalog = parse_catalog(archive.indicator_catalog).where("enabled")
    rows = [t.select(F.xxhash64(F.lit(i), F.to_json(F.struct("*"))).cast("decimal(38,0)").alias("h"))
            for i, t in enumerate((catalog, archive.climate_periods, archive.season_months))]
    total = rows[0].unionByName(rows[1]).unionByName(rows[2]).agg(F.sum("h")).first()[0]
    return int(total or 0)


def run_fingerprints(archive: Archive) -> DataFrame:
    """Per ensemble run: the number of counted value rows and an
    order-independent checksum (a sum of row hashes) over those rows, the
    decoding fields of their files, the run's baseline run and the settings.

    It reads the value table once with a narrow aggregate that combines
    map-side down to one row per run, so finding what changed costs a scan,
    not an ingest. A row that arrives, changes or disappears, a file that a
    rule now drops, a changed unit, calendar or cutoff, another baseline run,
    and a changed catalog, period or season all change it.
    """
    meta = ensemble_file_metadata(archive)
    files = meta.select(
        "file_id", "run_id",
        F.xxhash64("file_id", "var_name", "kind", "scale", "offset", "epoch_dn", "cutoff").alias("file_hash"),
    )
    rows = archive.grid_values.select("file_id", "cell_id", "time_value", "value", "ingested_at").join(
        small(files, archive.archive_files), "file_id"
    )
    h = F.xxhash64("file_hash", "cell_id", "time_value", "value", "ingested_at")
    sums = rows.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_rows"), F.sum(h.cast("decimal(38,0)")).alias("checksum"))
    shared = F.xxhash64(F.lit(str(settings_checksum(archive))), "base_run_id").cast("decimal(38,0)")
    return sums.join(base_runs(archive.model_runs), "run_id", "left").select(
        "run_id", "n_rows", (F.col("checksum") + shared).cast("decimal(38,0)").alias("checksum")
    )


def _root(path: str) -> str:
    return path.rstrip("/")


def current_version(spark: SparkSession, path: str) -> int | None:
    """The live version number, or None for an empty table."""
    try:
        rows = spark.read.parquet(f"{_root(path)}/_current").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return int(rows[0]["version"]) if rows else None


def read_results(spark: SparkSession, path: str) -> DataFrame:
    v = current_version(spark, path)
    if v is None:
        raise ValueError(f"no stored results under {path}")
    return spark.read.parquet(f"{_root(path)}/version={v}").select(*RESULT_COLUMNS)


def _fingerprints(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{_root(path)}/_fingerprints/version={version}")


def store_fingerprints(archive: Archive, path: str, version: int) -> DataFrame:
    """Write the fingerprints of a version before its results are computed, and read them back."""
    run_fingerprints(archive).write.mode("overwrite").parquet(f"{_root(path)}/_fingerprints/version={version}")
    return _fingerprints(archive.spark, path, version)


def write_version(spark: SparkSession, path: str, version: int, results: DataFrame) -> None:
    """Write one complete version, then point the table at it."""
    root = _root(path)
    (
        results.select(*RESULT_COLUMNS).hint("rebalance", "indicator")
        .sortWithinPartitions("indicator", "run_id", "cell_id", "season", "period")
        .write.mode("overwrite")
        .partitionBy("indicator")
        .parquet(f"{root}/version={version}")
    )
    spark.createDataFrame([(version,)], "version long").coalesce(1).write.mode("overwrite").parquet(
        f"{root}/_current"
    )


def store_results(archive: Archive, path: str) -> None:
    """Compute the catalog from scratch and store it as the first version."""
    store_fingerprints(archive, path, 1)
    write_version(archive.spark, path, 1, evaluate_catalog(archive))


def refresh_results(archive: Archive, path: str) -> DataFrame:
    """Bring the stored results up to date with ``archive``; returns them.

    Only the value rows of the affected runs are ingested again: their files
    are a small semi-join filter on the value table."""
    spark = archive.spark
    old_version = current_version(spark, path)
    if old_version is None:
        store_results(archive, path)
        return read_results(spark, path)
    new_fp = store_fingerprints(archive, path, old_version + 1)
    old_fp = _fingerprints(spark, path, old_version)
    changed = (
        old_fp.alias("o")
        .join(new_fp.alias("n"), "run_id", "full_outer")
        .filter(
            F.col("o.n_rows").isNull() | F.col("n.n_rows").isNull()
            | (F.col("o.n_rows") != F.col("n.n_rows")) | (F.col("o.checksum") != F.col("n.checksum"))
        )
        .select("run_id")
    )
    groups = base_runs(archive.model_runs).select(
        "run_id", F.coalesce("base_run_id", "run_id").alias("group_run_id")
    )
    touched_groups = groups.join(changed, "run_id").select("group_run_id").distinct()
    affected = groups.join(touched_groups, "group_run_id").select("run_id").unionByName(changed).distinct()
    affected_files = ensemble_file_metadata(archive).join(affected, "run_id", "left_semi").select("file_id")
    values = archive.grid_values.join(small(affected_files, archive.archive_files), "file_id", "left_semi")
    fresh = evaluate_catalog(archive, ensemble_daily(archive, values=values, series_groups=True))
    kept = read_results(spark, path).join(affected, "run_id", "left_anti")
    merged = kept.unionByName(fresh.select(*RESULT_COLUMNS))
    write_version(spark, path, old_version + 1, merged)
    return read_results(spark, path)
