"""Observed days follow the Gregorian calendar, whatever a file's label says."""

import datetime as dt

from sparkclim.sources.ingest import observed_daily
from sparkclim.sources.tables import Archive


def test_calendar_label_does_not_shift_days(spark):
    # Made-up product: one value on each of two days, in a file labelled with a 360-day year.
    now = dt.datetime(2024, 1, 1)
    archive = Archive(spark, "", {
        "model_runs": spark.createDataFrame([(3, "obs", "day", "OBS-25")], "run_id long, project string, frequency string, domain string"),
        "archive_files": spark.createDataFrame(
            [(30, 3, "/arch/o.nc", "tas", "degC", "360_day", "days since 1990-03-01 00:00:00")],
            "file_id long, run_id long, path string, var_name string, units string, calendar string, time_units string"),
        "grid_values": spark.createDataFrame(
            [(30, 5, 0.0, 1.0, now), (30, 5, 31.0, 2.0, now)], "file_id long, cell_id long, time_value double, value float, ingested_at timestamp"),
    })
    out = {(r.year, r.month, r.day): r.tas for r in observed_daily(archive).collect()}
    assert out == {(1990, 3, 1): 1.0, (1990, 4, 1): 2.0}
