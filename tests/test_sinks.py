"""Writing tables: partitioned layouts, and reruns that add no rows."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from sparkclim.plans import jobs
from sparkclim.sources import ingest as I
from sparkclim.sources.manifest import write_file_lists
from support import table_folder


def test_daily_table_rerun_adds_nothing(spark, scratch):
    folder = table_folder("sf0.001")
    daily = jobs.ingest_ensemble_daily(spark, folder)
    path = os.path.join(scratch, "daily")
    I.write_daily_table(daily, path)
    I.write_daily_table(daily, path)
    I.append_daily(jobs.ingest_urban_subdaily(spark, folder), path)
    stored = I.read_daily_table(spark, path)
    assert {os.path.basename(p) for p in glob.glob(os.path.join(path, "run_id=*"))} == {
        f"run_id={r['run_id']}" for r in stored.select("run_id").distinct().collect()
    }
    ensemble = stored.join(daily.select("run_id").distinct(), "run_id", "left_semi")
    assert ensemble.select(*daily.columns).exceptAll(daily).count() == 0
    assert stored.count() == stored.select(*I.DAILY_KEYS).distinct().count()


def test_appending_keeps_earlier_days(spark, scratch):
    daily = jobs.ingest_urban_subdaily(spark, table_folder("sf0.001"))
    path = os.path.join(scratch, "daily")
    months = [daily.where(f"month between {m} and {m + 2}") for m in (1, 3, 3)]
    for part in (months[0].withColumn("tas", F.lit(-99.0)), *months[1:], months[0].where("month < 3")):
        I.append_daily(part, path)
    stored, expected = I.read_daily_table(spark, path).select(*daily.columns), daily.where("month <= 5")
    assert stored.exceptAll(expected).count() == 0 and expected.exceptAll(stored).count() == 0


def test_file_lists_one_sorted_file_per_list(spark, scratch):
    lists = jobs.build_file_lists(spark, table_folder("sf0.01"))
    path = os.path.join(scratch, "lists")
    write_file_lists(lists, path)
    for code_dir in glob.glob(os.path.join(path, "list=*")):
        parts = [p for p in glob.glob(os.path.join(code_dir, "part-*")) if os.path.getsize(p) > 0]
        assert len(parts) == 1, code_dir
        lines = open(parts[0]).read().splitlines()
        assert lines == sorted(set(lines))
        code = os.path.basename(code_dir).split("=", 1)[1]
        assert len(lines) == lists.filter(F.col("list") == code).count()


def test_regridded_table_keeps_its_cell_map(spark, scratch):
    folder = table_folder("sf0.001")
    path = os.path.join(scratch, "obs")
    I.write_regridded(jobs.ingest_observed_regridded(spark, folder), jobs.nearest_cell_map(spark, folder), path)
    cell_map = spark.read.parquet(os.path.join(path, "_cell_map"))
    assert cell_map.columns == ["cell_id", "obs_cell_id", "distance_km"]
    assert spark.read.parquet(os.path.join(path, "daily")).count() > 0
