"""Calendar arithmetic on day numbers, and the size of what it compiles to."""

import re
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from sparkclim.functions import calendars as cal
from sparkclim.sources.ingest import dated_values, daily_from_copies


def expected_date(dn, kind):
    """Counted with Python's dates; years without 29 February take their months from 2001."""
    if kind == cal.CAL_360:
        return dn // 360, dn % 360 // 30 + 1, dn % 30 + 1
    if kind == cal.CAL_365:
        day = date(2001, 1, 1) + timedelta(dn % 365)
        return dn // 365, day.month, day.day
    day = date(1970, 1, 1) + timedelta(dn)
    return day.year, day.month, day.day


def test_day_numbers_become_dates_and_back(spark):
    numbers = [(n, kind) for kind in (cal.CAL_360, cal.CAL_365, cal.CAL_GREGORIAN) for n in [*range(-800, 800), 10_957, 12_053, 730_000]]
    found = spark.createDataFrame(numbers, "dn long, kind string").withColumn("d", cal.date_of_day_number(F.col("dn"), F.col("kind")))
    for r in found.withColumn("again", cal.day_number(F.col("d.year"), F.col("d.month"), F.col("d.day"), F.col("kind"))).collect():
        assert (*r.d, r.again) == (*expected_date(r.dn, r.kind), r.dn)


def test_last_day_number_of_dates_that_a_calendar_lacks(spark):
    cases = [(20051231, cal.CAL_360, 2005, 12, 30), (20040229, cal.CAL_365, 2004, 2, 28), (20050230, cal.CAL_GREGORIAN, 2005, 2, 28),
             (20050230, cal.CAL_360, 2005, 2, 30), (20050000, cal.CAL_GREGORIAN, 2004, 12, 31), (20059999, cal.CAL_365, 2005, 12, 31)]
    rows = spark.createDataFrame(cases, "ymd long, kind string, year int, month int, day int")
    last = cal.last_day_number(F.col("ymd"), F.col("kind"))
    assert rows.where(last == cal.day_number(F.col("year"), F.col("month"), F.col("day"), F.col("kind"))).count() == len(cases)


def test_decoding_values_is_compiled(spark, capsys):
    """The JVM interprets methods of more than 8000 bytes, which takes several times as long for each value."""
    row = (1, 2, 0, cal.CAL_360, datetime(2024, 1, 1), 20051231, 721_799, 721_000, 5.5, 280.0, 1.0, -273.15)
    schema = ("run_id long, cell_id long, var_code int, kind string, ingested_at timestamp_ntz, cutoff long, last_dn long, "
              "epoch_dn long, time_value double, value double, scale double, offset double")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        daily_from_copies(dated_values(spark.createDataFrame([row], schema))).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
