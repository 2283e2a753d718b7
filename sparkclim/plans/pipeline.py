"""The whole atlas job: from the archive tables to stored indicator results.

Steps, each a Spark job over the whole archive:

1. curate the file lists per variable and write them (one text file per list),
2. ingest the ensemble into the daily table and write it partitioned by run,
3. read the stored daily table back and evaluate the catalog on it, with the
   change from the baseline,
4. write the results partitioned by indicator.

Reading the stored daily table in step 3 cuts the lineage: the catalog plan
starts from Parquet files, so a lost executor re-reads a file instead of
re-running the ingest.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from sparkclim.plans.catalog import evaluate_catalog, write_results
from sparkclim.sources import ingest as I
from sparkclim.sources.manifest import build_file_lists, file_list_counts, write_file_lists
from sparkclim.sources.tables import Archive


def build_atlas(spark: SparkSession, folder: str, out: str) -> dict[str, str]:
    """Run the atlas job on the tables in ``folder``, writing under ``out``.
    Returns the paths written."""
    archive = Archive(spark, folder)
    root = out.rstrip("/")
    paths = {"file_lists": f"{root}/file_lists", "file_counts": f"{root}/file_counts",
             "daily": f"{root}/daily", "indicators": f"{root}/indicators"}
    lists = build_file_lists(archive.archive_files, archive.archive_rules)
    write_file_lists(lists, paths["file_lists"])
    file_list_counts(lists).coalesce(1).write.mode("overwrite").parquet(paths["file_counts"])
    I.write_daily_table(I.ensemble_daily(archive), paths["daily"])
    daily = I.read_daily_table(spark, paths["daily"]).select(*I.DAILY_KEYS, *I.DAILY_VARIABLES)
    write_results(evaluate_catalog(archive, daily), paths["indicators"])
    return paths
