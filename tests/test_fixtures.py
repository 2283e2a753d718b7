"""Indicators on small hand-built series with known answers.

The series are the classic demonstration inputs of the indicator
definitions (a sinusoidal heatwave, a cooling ramp, a rain pulse, dry
spells, a warming spring) plus edge cases: spells across a year end,
warm-up of the three-day window, years without a growing season, a 360-day
calendar, a one-day year. Each has a variant with missing days, whose
masked indicators must be NULL.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from sparkclim.functions import derived as D
from sparkclim.plans.jobs import indicator_table
from sparkclim.sources.tables import Archive

VARIABLES = ["tas", "tasmax", "tasmin", "pr", "sfcWind", "sfcWindmax", "rsds", "hurs"]
SCHEMA = ("run_id long, cell_id long, year int, month int, day int, "
          + ", ".join(f"{v} double" for v in VARIABLES))


def gregorian_days(start: dt.date, n: int) -> list[tuple[int, int, int]]:
    return [((start + dt.timedelta(days=i)).year, (start + dt.timedelta(days=i)).month,
             (start + dt.timedelta(days=i)).day) for i in range(n)]


def daily_frame(spark, dates, **columns):
    rows = []
    for i, (y, m, d) in enumerate(dates):
        rows.append((1, 10, y, m, d, *[None if columns.get(v) is None else columns[v][i] for v in VARIABLES]))
    return spark.createDataFrame(rows, SCHEMA)


def archive(spark) -> Archive:
    runs = spark.createDataFrame(
        [(1, "ens5", "GCM", "historical", "r1", "RCM", "day", "standard")],
        "run_id long, project string, driving_model string, experiment string, member string, "
        "regional_model string, frequency string, calendar string",
    )
    seasons = spark.createDataFrame([("ann", list(range(1, 13))), ("JJA", [6, 7, 8])], "season string, months array<int>")
    periods = spark.createDataFrame([("whole", 1900, 2200)], "period string, start_year int, end_year int")
    return Archive(spark, "", {"model_runs": runs, "season_months": seasons, "climate_periods": periods})


def value(spark, name, daily, season="ann"):
    rows = indicator_table(archive(spark), name, daily).filter(F.col("season") == season).collect()
    assert len(rows) == 1
    return rows[0]["value"]


def blank(values, positions):
    return [None if i in positions else v for i, v in enumerate(values)]


Y2000 = dt.date(2000, 1, 1)


def test_heatwave_sinusoid(spark):
    t = range(21)
    tasmax = [22 + 10 * math.sin(2 * math.pi * i / 180) + 0.5 * math.sin(math.e * i) for i in t]
    d = daily_frame(spark, gregorian_days(Y2000, 21), tasmax=tasmax)
    assert value(spark, "hot_spell_days_25", d) == 11
    assert value(spark, "hot_spell_days_28", d) == 2
    missing = daily_frame(spark, gregorian_days(Y2000, 21), tasmax=blank(tasmax, {13, 14}))
    assert value(spark, "hot_spell_days_25", missing) is None


def test_freeze_thaw_ramp(spark):
    m = [2 - 0.3 * i for i in range(21)]
    d = daily_frame(spark, gregorian_days(Y2000, 21), tasmax=[v + 3 for v in m], tasmin=[v - 3 for v in m])
    assert value(spark, "freeze_thaw_days", d) == 17
    missing = daily_frame(spark, gregorian_days(Y2000, 21), tasmax=[v + 3 for v in m],
                          tasmin=blank([v - 3 for v in m], {13, 14}))
    assert value(spark, "freeze_thaw_days", missing) is None


def test_snowfall_ramp(spark):
    tas = [4 - 0.25 * i for i in range(30)]
    d = daily_frame(spark, gregorian_days(Y2000, 30), tas=tas, pr=[4.0] * 30)
    # Day 10 has exactly 1 mm of snow, which does not count.
    assert value(spark, "snowfall_days", d) == 19
    missing = daily_frame(spark, gregorian_days(Y2000, 30), tas=tas, pr=blank([4.0] * 30, {25, 26}))
    assert value(spark, "snowfall_days", missing) is None


def test_rain_pulse(spark):
    pr = [1.0] * 30
    pr[12], pr[13], pr[14] = 25.0, 40.0, 15.0
    d = daily_frame(spark, gregorian_days(Y2000, 30), pr=pr)
    assert value(spark, "max_5_day_precip", d) == pytest.approx(82)
    assert value(spark, "max_14_day_precip", d) == pytest.approx(91)
    missing = daily_frame(spark, gregorian_days(Y2000, 30), pr=blank(pr, {25, 26}))
    assert value(spark, "max_5_day_precip", missing) is None


def test_two_dry_spells(spark):
    pr = [0.0 if 5 <= i <= 10 or 20 <= i <= 31 else 10.0 for i in range(40)]
    d = daily_frame(spark, gregorian_days(Y2000, 40), pr=pr)
    assert value(spark, "dry_spells_5", d) == 2
    assert value(spark, "dry_spells_10", d) == 1
    missing = daily_frame(spark, gregorian_days(Y2000, 40), pr=blank(pr, {35, 36}))
    assert value(spark, "dry_spells_5", missing) is None


def test_longest_dry_spell(spark):
    pr = [0.0 if 10 <= i <= 20 else 10.0 for i in range(30)]
    d = daily_frame(spark, gregorian_days(Y2000, 30), pr=pr)
    assert value(spark, "longest_dry_spell", d) == 11


def test_warming_spring(spark):
    tas = [-2 + 0.08 * i for i in range(182)]
    tasmin = [v - 4 for v in tas]
    tasmin[95], tasmin[102], tasmin[110] = -1.5, -0.8, -2.2
    d = daily_frame(spark, gregorian_days(Y2000, 182), tas=tas, tasmin=tasmin)
    assert value(spark, "spring_frost_days", d) == 3
    assert value(spark, "growing_start", d) == 94
    assert value(spark, "growing_end", d) == 182
    assert value(spark, "growing_length", d) == 89
    missing = daily_frame(spark, gregorian_days(Y2000, 182), tas=blank(tas, set(range(172, 182))),
                          tasmin=blank(tasmin, set(range(172, 182))))
    assert value(spark, "spring_frost_days", missing) is None
    assert value(spark, "growing_start", missing) is None


def test_two_year_cycle(spark):
    tas = [10 + 15 * math.sin(2 * math.pi * i / 365) + 5 * math.sin(math.e * i) for i in range(730)]
    d = daily_frame(spark, gregorian_days(Y2000, 730), tas=tas, tasmax=[v + 4 for v in tas],
                    tasmin=[v - 4 for v in tas])
    assert value(spark, "diurnal_range", d) == pytest.approx(8)
    assert value(spark, "annual_range", d) == pytest.approx(39.794935, abs=1e-6)


def test_potential_evaporation_branches(spark):
    temps = [-5.0, 12.5, 0.0, -1.2, -1e-9, None]
    df = spark.createDataFrame([(t, 200.0) for t in temps], "tas double, rsds double")
    out = [r[0] for r in df.select(D.potential_evaporation(F.col("tas"), F.col("rsds"))).collect()]
    expected = [1.667930, 2.884823, 1.960277, 2.002898, 2.110828]
    assert out[:5] == pytest.approx(expected, abs=1e-6)
    assert out[5] is None
    zero = df.select(D.potential_evaporation(F.col("tas"), F.col("rsds"), missing_as_zero=True)).collect()
    assert zero[5][0] == 0.0


def test_spell_across_year_end(spark):
    dates = gregorian_days(dt.date(2000, 12, 20), 22)
    pr = [0.0 if (y, m, d) >= (2000, 12, 29) and (y, m, d) <= (2001, 1, 3) else 10.0 for y, m, d in dates]
    d = daily_frame(spark, dates, pr=pr)
    # One 6-day spell, centred on 31 December: 2000 has it, 2001 has none.
    assert value(spark, "longest_dry_spell", d) == 3
    assert value(spark, "dry_spells_5", d) == 0.5


def test_summer_slices_join_across_years(spark):
    dates = [x for x in gregorian_days(dt.date(2000, 6, 1), 92)] + gregorian_days(dt.date(2001, 6, 1), 92)
    pr = [0.0 if (y == 2000 and m == 8 and d >= 29) or (y == 2001 and m == 6 and d <= 3) else 10.0
          for y, m, d in dates]
    d = daily_frame(spark, dates, pr=pr)
    # In the JJA slice, 31 August 2000 is followed by 1 June 2001: one 6-day spell.
    assert value(spark, "dry_spells_5", d, season="JJA") == 0.5


def test_window_warm_up(spark):
    flat = daily_frame(spark, gregorian_days(Y2000, 10), tasmax=[28.0] * 10)
    assert value(spark, "hot_spell_days_28", flat) == 0
    hot = daily_frame(spark, gregorian_days(Y2000, 10), tasmax=[30.0] * 10)
    assert value(spark, "hot_spell_days_28", hot) == 8


def test_year_without_season(spark):
    dates = gregorian_days(dt.date(2001, 1, 1), 730)
    tas = [10.0 if y == 2001 else 0.0 for y, _, _ in dates]
    d = daily_frame(spark, dates, tas=tas)
    assert value(spark, "growing_start", d) == 6
    assert value(spark, "growing_end", d) == 365
    assert value(spark, "growing_length", d) == 360


def test_positions_not_day_of_year(spark):
    dates = gregorian_days(dt.date(2001, 3, 1), 306)
    d = daily_frame(spark, dates, tas=[10.0] * 306)
    assert value(spark, "growing_start", d) == 6
    assert value(spark, "growing_end", d) == 306


def test_360_day_calendar(spark):
    dates = [(2001, m, day) for m in range(1, 13) for day in range(1, 31)]
    d = daily_frame(spark, dates, tas=[10.0] * 360)
    assert value(spark, "growing_end", d) == 360
    assert value(spark, "growing_length", d) == 355


def test_count_threshold_is_inclusive(spark):
    dates = gregorian_days(Y2000, 366)
    pr = [0.0] * 366
    pr[100] = 10.0
    d = daily_frame(spark, dates, pr=pr)
    assert value(spark, "p_heavy10", d) == 1


def test_one_day_year_weighs_as_a_year(spark):
    dates = gregorian_days(dt.date(2099, 1, 1), 366)
    d = daily_frame(spark, dates, tasmin=[-1.0] * 366, tasmax=[1.0] * 366)
    assert dates[-1] == (2100, 1, 1)
    assert value(spark, "freeze_thaw_days", d) == 183
