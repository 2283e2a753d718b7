"""Series slicing and partitioning.

A series is one run's cell's days restricted to a season (a set of months)
and a period (an inclusive range of years), in day order. Seasons and
periods may overlap, so a day can belong to several series.

All series of a cell, for a run and for the historical run it is compared
with, are placed in one partition by hashing ``(group_run_id, cell_id)``.
Every later window, yearly and series aggregate, and the baseline lookup,
groups by a superset of those columns, so the whole indicator plan runs on
that single exchange.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SERIES_KEYS = ["group_run_id", "run_id", "cell_id", "season", "period"]
DAY_ORDER = ["year", "month", "day"]


def base_runs(runs: DataFrame) -> DataFrame:
    """Each run's baseline run: the historical run with equal driving model,
    member and regional model (a historical run is its own). NULL when there
    is none; when several qualify, the smallest run_id is used."""
    member = ["driving_model", "member", "regional_model"]
    hist = (
        runs.filter(F.col("experiment") == "historical")
        .groupBy(*member)
        .agg(F.min("run_id").alias("base_run_id"))
    )
    return runs.select("run_id", *member).join(hist, member, "left").select("run_id", "base_run_id")


def with_groups(daily: DataFrame, runs: DataFrame) -> DataFrame:
    """Attach ``base_run_id`` and the partition key ``group_run_id``."""
    return daily.join(base_runs(runs), "run_id", "left").withColumn(
        "group_run_id", F.coalesce(F.col("base_run_id"), F.col("run_id"))
    )


def season_month_table(seasons: DataFrame) -> DataFrame:
    """(season, month) rows from the season table's month lists."""
    return seasons.select("season", F.explode("months").alias("month")).distinct()


def period_year_table(periods: DataFrame) -> DataFrame:
    """(period, year) rows for every year of each inclusive period, with its first and last year."""
    return periods.filter(F.col("start_year") <= F.col("end_year")).select(
        "period", "start_year", "end_year", F.explode(F.sequence("start_year", "end_year")).alias("year")
    )


def partition_series(daily: DataFrame, runs: DataFrame) -> DataFrame:
    """Hash-partition daily rows by (group_run_id, cell_id)."""
    return with_groups(daily, runs).repartition("group_run_id", "cell_id")


def slice_seasons(daily: DataFrame, runs: DataFrame, seasons: DataFrame, season_names: list[str] | None = None) -> DataFrame:
    """Daily rows, one copy per season they belong to.

    The month table is tiny, so the optimizer broadcasts it and slicing runs
    inside the partitions created by :func:`partition_series` without another
    exchange. A daily table with ``group_run_id`` and ``base_run_id`` columns
    is taken as already partitioned.
    """
    sm = season_month_table(seasons)
    if season_names is not None:
        sm = sm.filter(F.col("season").isin(season_names))
    # A daily table that already carries its groups (see
    # ``ensemble_daily(series_groups=True)``) is partitioned by them.
    d = daily if "group_run_id" in daily.columns else partition_series(daily, runs)
    return d.join(sm, "month")


def slice_series(
    daily: DataFrame,
    runs: DataFrame,
    seasons: DataFrame,
    periods: DataFrame,
    season_names: list[str] | None = None,
    by_season: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Daily rows, one copy per (season, period) slice they belong to; periods are
    joined like seasons (see :func:`slice_seasons`).

    ``by_season`` adds columns to the rows of all periods' years before they are copied
    to each period, so that what it sorts doesn't grow with the number of periods.
    """
    rows, years = slice_seasons(daily, runs, seasons, season_names), period_year_table(periods)
    if by_season is not None:
        rows = by_season(rows.join(years.select("year").distinct(), "year", "left_semi"))
    return rows.join(years, "year")
