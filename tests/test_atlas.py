"""The atlas catalog against plain Python loops over every series."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from support import table_folder
from sparkclim.plans import atlas, jobs
from sparkclim.plans.indicators import statistic_indicator
from sparkclim.sources.ingest import ensemble_daily
from sparkclim.sources.tables import Archive

MONTH_STARTS = [0, 31, 59, 90, 120, 151, 181, 212, 243, 273, 304, 334]


def day_number(calendar, year, month, day):
    if calendar == "360_day":
        return year * 360 + month * 30 + day
    if calendar in ("noleap", "365_day"):
        return year * 365 + MONTH_STARTS[month - 1] + day
    return dt.date(year, month, day).toordinal()


def stretches(days, breaks):
    """Series days cut where a date is missing, or whole."""
    parts = []
    for d in days:
        if not parts or breaks and d["n"] != parts[-1][-1]["n"] + 1:
            parts.append([])
        parts[-1].append(d)
    return parts


def yearly_mean(days, variable, by_year):
    if any(d[variable] is None for d in days):
        return None
    return sum(by_year.values()) / len(by_year)


def spells(days, breaks):
    for part in stretches(days, breaks):
        run = []
        for d in [*part, {"pr": 1.0}]:
            if d["pr"] is not None and d["pr"] < 1:
                run.append(d)
            elif run:
                yield run[len(run) - 1 - len(run) // 2]["year"], len(run)
                run = []


def longest_dry(days, breaks=True):
    years = {d["year"]: 0 for d in days}
    for year, length in spells(days, breaks):
        years[year] = max(years[year], length)
    return yearly_mean(days, "pr", years)


def dry_weeks(days, breaks):
    years = {d["year"]: 0 for d in days}
    for year, length in spells(days, breaks):
        years[year] += length >= 7
    return yearly_mean(days, "pr", years)


def wettest_3_days(days):
    years = defaultdict(float)
    if any(d["pr"] is None for d in days):
        return None
    for part in stretches(days, True):
        for i in range(1, len(part) - 1):
            year = part[i]["year"]
            years[year] = max(years[year], sum(d["pr"] for d in part[i - 1:i + 2]))
    return sum(years.values()) / len(years) if years else None


def hot_days(days):
    years = {d["year"]: 0 for d in days}
    if any(d["tasmax"] is None for d in days):
        return None
    for i in range(2, len(days)):
        years[days[i]["year"]] += sum(d["tasmax"] for d in days[i - 2:i + 1]) / 3 > 20
    return sum(years.values()) / len(years)


EXPECTED = {"A03": hot_days, "B02": wettest_3_days, "B03": longest_dry, "B04": lambda d: dry_weeks(d, True), "B05": lambda d: dry_weeks(d, False)}


def test_thresholds_spell_lengths_and_gaps(spark):
    archive = Archive(spark, table_folder("sf0.001"))
    calendars = {r.run_id: r.calendar for r in archive.model_runs.collect()}
    months = {r.season: r.months for r in archive.season_months.collect()}
    periods = {r.period: range(r.start_year, r.end_year + 1) for r in archive.climate_periods.collect()}
    # Most series lack some day, and then have no value; with days filled in, far more are compared.
    daily = ensemble_daily(archive, series_groups=True)
    daily = daily.withColumns({c: F.when(F.col("cell_id") % 2 == 0, F.coalesce(c, F.lit(v))).otherwise(F.col(c)) for c, v in (("pr", 0.5), ("tasmax", 21.0))})
    series = defaultdict(list)
    for r in daily.orderBy("year", "month", "day").collect():
        day = {"year": r.year, "n": day_number(calendars[r.run_id], r.year, r.month, r.day), "pr": r.pr, "tasmax": r.tasmax}
        for season in (s for s, m in months.items() if r.month in m):
            for period in (p for p, years in periods.items() if r.year in years):
                series[r.run_id, r.cell_id, season, period].append(day)
    got = {(r.indicator, r.run_id, r.cell_id, r.season, r.period): r.value for r in atlas.evaluate_atlas_catalog(archive, daily=daily).collect()}
    assert {k[0] for k in got} == {"A01", "A02", "A03", "A04", "A05", "A06", "B01", "B02", "B03", "B04", "B05", "B06"}
    compared = 0
    for code, expected in EXPECTED.items():
        for key, days in series.items():
            if code != "A03" or key[2] == "ann":
                value, found = expected(days), got[code, *key]
                assert value is found is None or math.isclose(value, found, abs_tol=1e-6), (code, key, value, found)
                compared += value is not None
    assert compared > 50
    assert any(got["B04", *k] != got["B05", *k] for k in series)


def test_windows_stay_within_periods(spark):
    """Windows found in all years of a season at once give what the days of each period give, also where
    periods overlap or leave out years."""
    archive = Archive(spark, table_folder("sf0.001"))
    archive = archive.with_tables(climate_periods=spark.createDataFrame(
        [("base", 2003, 2003), ("late", 2005, 2008), ("long", 2003, 2006), ("never", 2008, 2003)], "period string, start_year int, end_year int"))
    daily = ensemble_daily(archive, series_groups=True).fillna({"pr": 2.5, "tasmax": 21.0})
    names = {r.script_function: r.query for r in archive.function_names.collect()}
    apart = {name: lambda code, query=query, **a: replace(atlas.PARAMETRIC[query](code, **a), by_season=False)
             for name, query in names.items() if query in atlas.PARAMETRIC}
    one, other = (atlas.evaluate_atlas_catalog(archive, functions, daily).select("*", F.round("value", 9), F.round("delta", 9)).drop("value", "delta")
                  for functions in (None, apart))
    assert one.exceptAll(other).count() == other.exceptAll(one).count() == 0 < one.count()


def test_defaults_equal_the_built_in_indicator(spark):
    folder = table_folder("sf0.001")
    rows = jobs.evaluate_atlas_catalog(spark, folder).where("indicator = 'A04' and season = 'ann'")
    built_in = jobs.hot_spell_days_28(spark, folder)
    assert rows.select(*built_in.columns).exceptAll(built_in).count() == 0 and rows.count() == built_in.count()


def test_unknown_functions_are_reported_until_the_caller_adds_them(spark):
    archive = Archive(spark, table_folder("sf0.001"))
    assert [r.code for r in atlas.unknown_functions(archive).collect()] == ["B07"]
    own = {"cloudDays": lambda name: statistic_indicator(name, "hurs", "mean", {})}
    assert atlas.unknown_functions(archive, own).count() == 0
    assert atlas.evaluate_atlas_catalog(archive, own).where("indicator = 'B07'").count() > 0


def test_an_argument_that_a_function_lacks_is_an_error():
    definition = {"id": "X", "statistic": "custom", "custom_function": "f", "seasons": "all", "arguments": {"colour": "red"}}
    with pytest.raises(TypeError):
        atlas.atlas_indicators([definition], {"f": atlas.PARAMETRIC["snowfall_days"]})
