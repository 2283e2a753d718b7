"""Binning a 3-hourly product to days, with gaps and missing values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sparkclim.sources.ingest import subdaily_daily
from sparkclim.sources.tables import Archive


def _archive(spark, var_name: str, units: str) -> Archive:
    # Made-up product: one 3-hourly file over four days of one cell. Day 1
    # and day 4 hold 1.0 at every step, day 2 has no rows, day 3 only
    # missing values (NULL, NaN and a fill value), and one step is repeated.
    runs = spark.createDataFrame([(9, "urb", "3hr", "gregorian")],
                                 "run_id long, project string, frequency string, calendar string")
    files = spark.createDataFrame(
        [(90, 9, "/arch/x.nc", var_name, units, "gregorian", "hours since 2001-01-01 00:00:00")],
        "file_id long, run_id long, path string, var_name string, units string, calendar string, time_units string",
    )
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    for day, values in ((0, [1.0] * 8), (2, [None, float("nan"), 1e20] + [None] * 5), (3, [1.0] * 8)):
        for step, v in enumerate(values):
            rows.append((90, 5, float(day * 24 + step * 3), v, t0))
    rows.append((90, 5, 3.0, 1.0, t0 + dt.timedelta(days=1)))
    values = spark.createDataFrame(rows, "file_id long, cell_id long, time_value double, value float, ingested_at timestamp")
    return Archive(spark, "", {"model_runs": runs, "archive_files": files, "grid_values": values})


@pytest.mark.parametrize("variable,expected", [("tas", [1.0, None, None, 1.0]), ("pr", [8.0, None, None, 8.0])])
def test_days_with_gaps(spark, variable, expected):
    archive = _archive(spark, variable, "degC" if variable == "tas" else "mm")
    out = subdaily_daily(archive, variable).orderBy("year", "month", "day").collect()
    assert [(r["year"], r["month"], r["day"]) for r in out] == [(2001, 1, d) for d in (1, 2, 3, 4)]
    assert [r[variable] for r in out] == expected


def test_unknown_variable_code_is_rejected(spark):
    with pytest.raises(ValueError, match="unknown variable code"):
        subdaily_daily(_archive(spark, "tas", "degC"), "hurs")


def test_daily_maximum(spark):
    archive = _archive(spark, "tasmax", "degC")
    out = subdaily_daily(archive, "tasmax").filter(F.col("day") == 1).first()
    assert out["tasmax"] == 1.0
