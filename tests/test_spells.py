"""Dry spells that cross year ends, against a plain count over made-up series."""

from __future__ import annotations

import math
import random
import re

from support import table_folder
from sparkclim.plans import jobs
from sparkclim.plans.indicators import dry_spell_count, evaluate, longest_dry_spell


def made_up_series(rng: random.Random) -> list[tuple[int, int, int, float | None]]:
    """A few days of some years, often dry for whole years; one series in ten lacks a value."""
    dry = rng.choice([0.5, 0.8, 0.95, 1.0])
    days = []
    for year in range(2000, 2008):
        dates = rng.sample([(m, d) for m in (1, 2, 12) for d in range(1, 5)], rng.choice([0, 1, 2, 5, 12]))
        days += [(year, m, d, 0.0 if rng.random() < dry else 3.0) for m, d in sorted(dates)]
    if days and rng.random() < 0.1:
        days[0] = (*days[0][:3], None)
    return days


def spell_years(days) -> list[tuple[int, int]]:
    """Year of the middle day and length of each spell."""
    found, first = [], None
    for i, day in enumerate([*days, (0, 0, 0, 3.0)]):
        if day[3] < 1:
            first = i if first is None else first
        elif first is not None:
            found.append((days[i - 1 - (i - first) // 2][0], i - first))
            first = None
    return found


def test_spells_belong_to_the_year_of_their_middle_day(spark):
    rng = random.Random(3)
    series = {cell: days for cell in range(300) if (days := made_up_series(rng))}
    rows = spark.createDataFrame([(cell, *day) for cell, days in series.items() for day in days], "cell_id long, year int, month int, day int, pr double")
    got = evaluate(rows, [longest_dry_spell("longest"), dry_spell_count("fives", 5)], ["cell_id"]).collect()
    assert len(got) == len(series)
    for r in got:
        days = series[r.cell_id]
        if any(d[3] is None for d in days):
            assert r.v_longest is None and r.v_fives is None
            continue
        years, spells = {d[0] for d in days}, spell_years(days)
        longest = sum(max([0, *(n for y, n in spells if y == year)]) for year in years) / len(years)
        assert math.isclose(r.v_longest, longest), (days, r)
        assert math.isclose(r.v_fives, sum(n >= 5 for _, n in spells) / len(years)), (days, r)


def test_daily_rows_are_not_sorted_again_for_spells(spark):
    for job in (jobs.longest_dry_spell, jobs.evaluate_catalog, jobs.evaluate_atlas_catalog):
        sorts = re.findall(r"Sort \[([^\]]*)\]", job(spark, table_folder("sf0.001"))._jdf.queryExecution().executedPlan().toString())
        assert sorts and not any("_start#" in s for s in sorts), sorts
