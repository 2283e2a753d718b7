"""Positional window operators over daily series.

Every window here counts rows, not dates: in a summer slice, 31 August is
followed by the next year's 1 June. Windows over a series (``series``) and
over one year of it (``yearly``) use the same sort order, so Spark sorts each
partition once for all of them. Dry spells are numbered within each year too;
those that cross year ends are joined from the few yearly rows.

All functions take the series key columns and add columns to a DataFrame
that is already partitioned so that each series lies in one partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkclim.functions.calendars import day_number


def series_window(keys: list[str]):
    return Window.partitionBy(*keys).orderBy(*[c for c in ("year", "month", "day") if c not in keys])


def yearly_window(keys: list[str]):
    return Window.partitionBy(*keys, "year").orderBy("month", "day")


def add_segments(df: DataFrame, keys: list[str]) -> DataFrame:
    """Number the stretches of consecutive dates of each series (``segment``).

    ``kind`` names the calendar rule of the row's run. A window within one ``segment``
    spans no gap such as that from 31 August to the next 1 June.
    """
    w = series_window(keys)
    df = df.withColumn("day_number", day_number(F.col("year"), F.col("month"), F.col("day"), F.col("kind")))
    df = df.withColumn("after_gap", (F.col("day_number") - F.lag("day_number").over(w) != 1).cast("int"))
    return df.withColumn("segment", F.coalesce(F.sum("after_gap").over(w.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0)))


def trailing_mean_full(value: str, keys: list[str], n: int) -> Column:
    """Mean of the day and the ``n - 1`` series days before it; NULL unless
    all ``n`` rows exist and hold a value."""
    w = series_window(keys).rowsBetween(1 - n, 0)
    return F.when(F.count(value).over(w) == n, F.avg(value).over(w))


def anchored_sum_full(value: str, keys: list[str], n: int, k: int) -> Column:
    """Sum of an ``n``-day block placed on its ``k``-th day (1-based): the
    block runs from ``k - 1`` days before to ``n - k`` days after. NULL unless
    all ``n`` rows exist and hold a value."""
    w = series_window(keys).rowsBetween(1 - k, n - k)
    return F.when(F.count(value).over(w) == n, F.sum(value).over(w))


def add_window_years(df: DataFrame, keys: list[str], name: str, before: int, after: int, break_at_gaps: bool = False) -> DataFrame:
    """Add ``<name>_from`` and ``<name>_to``, the years of the first and last row of each row's
    window, which reaches ``before`` rows back and ``after`` rows on. With ``break_at_gaps``
    a value whose window spans several segments (see :func:`add_segments`) becomes NULL."""
    w = series_window(keys)
    df = df.withColumns({f"{name}_from": F.lag("year", before).over(w), f"{name}_to": F.lead("year", after).over(w)})
    if break_at_gaps:
        df = df.withColumn(name, F.when(F.lag("segment", before).over(w) == F.lead("segment", after).over(w), F.col(name)))
    return df


def hot_state(value: str, keys: list[str], threshold: float, n: int = 3) -> Column:
    """True when the trailing ``n``-day mean exists and is above the threshold."""
    return F.coalesce(trailing_mean_full(value, keys, n) > threshold, F.lit(False))


def add_dry_spells(df: DataFrame, keys: list[str], dry: Column, prefix: str = "spell", cut: Column | None = None) -> DataFrame:
    """Number maximal runs of consecutive dry series rows.

    Adds ``<prefix>_i`` (1-based row number), ``<prefix>_dry``, ``<prefix>_start``
    (row number of the run's first day; a wet row has that of the row after it) and
    ``<prefix>_last`` (true on a run's last day, NULL on the last row of the series,
    where the run may go on in the next one). A NULL ``dry`` counts as not dry. Runs
    are cut by wet days, series ends and before rows where ``cut`` is true.
    """
    i, dcol, start = f"{prefix}_i", f"{prefix}_dry", f"{prefix}_start"
    w = series_window(keys)
    df = df.withColumn(dcol, F.coalesce(dry, F.lit(False))).withColumn(i, F.row_number().over(w))
    begins = F.when(~F.col(dcol), F.col(i) + 1)
    if cut is not None:
        begins = begins.when(cut, F.col(i))
    df = df.withColumn(start, F.coalesce(F.max(begins).over(w.rowsBetween(Window.unboundedPreceding, 0)), F.lit(1)))
    return df.withColumn(f"{prefix}_last", F.col(dcol) & (F.lead(start).over(w) != F.col(start)))


def spell_year_aggs(prefix: str, cut: Column | None = None) -> dict[str, Column]:
    """Yearly aggregates over rows whose spells :func:`add_dry_spells` numbered within each year.

    ``<prefix>_days``, ``<prefix>_head`` and ``<prefix>_tail`` are the year's rows and
    the dry ones that it begins and ends with; ``<prefix>_cut`` says whether ``cut``
    is true on its first row.
    """
    i, start = F.col(f"{prefix}_i"), F.col(f"{prefix}_start")
    return {
        f"{prefix}_days": F.max(i),
        f"{prefix}_head": F.coalesce(F.max(F.when(start == 1, i)), F.lit(0)),
        f"{prefix}_tail": F.max(i) + 1 - F.max(start),
        f"{prefix}_cut": F.lit(False) if cut is None else F.coalesce(F.max(F.when(i == 1, cut)), F.lit(False)),
    }


def add_year_end_spells(years: DataFrame, keys: list[str], prefix: str = "spell") -> DataFrame:
    """Join dry spells across year ends, from the yearly rows of :func:`spell_year_aggs`.

    Adds ``<prefix>_first`` and ``<prefix>_final``: the whole length of the spell that
    holds the year's first day, and of another one that holds its last day. Each
    is NULL where there is none or its middle day (``end - floor(length / 2)``, the
    earlier one for even lengths) lies in another year.
    """
    days, head, tail, cut = (F.col(f"{prefix}_{c}") for c in ("days", "head", "tail", "cut"))
    dry_year = head == days
    forward = Window.partitionBy(*keys).orderBy("year")
    backward = Window.partitionBy(*keys).orderBy(F.desc("year"))

    def beside(df: DataFrame, name: str, w, edge: Column, apart: Column) -> DataFrame:
        """Dry days next to each year in the years before it in ``w``; ``edge`` are those on its far side."""
        df = df.withColumn("seen", F.sum(days).over(w.rowsBetween(Window.unboundedPreceding, 0)))
        wet_until = F.when(~dry_year, F.col("seen") - edge).when(apart, F.col("seen") - days)
        until = F.coalesce(F.max(wet_until).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        return df.withColumn(name, F.when(apart, 0).otherwise(F.col("seen") - days - until))

    df = years.withColumn("next_cut", F.coalesce(F.lead(cut).over(forward), F.lit(False)))
    df = beside(df, "dry_before", forward, tail, cut)
    df = beside(df, "dry_after", backward, head, F.col("next_cut"))

    def centred(own: Column, before: Column, after: Column) -> Column:
        return F.when((own > 0) & (own + after > before) & (after <= before + own), before + own + after)

    before, after = F.col("dry_before"), F.col("dry_after")
    return df.withColumns({
        f"{prefix}_first": centred(head, before, F.when(dry_year, after).otherwise(0)),
        f"{prefix}_final": F.when(~dry_year, centred(tail, F.lit(0), after)),
    }).drop("seen", "next_cut", "dry_before", "dry_after")


def add_growing_features(df: DataFrame, keys: list[str], tas: str = "tas", tasmin: str = "tasmin",
                         threshold: float = 5.0, window: int = 6, frost: float = 0.0,
                         with_frost: bool = True) -> DataFrame:
    """Per-row growing-season features within each year of a series.

    ``gs_pos`` is the 1-based row number within the year; ``gs_hit`` is true on
    the last day of a window of ``window`` consecutive rows of the year that
    all have ``tas`` above the threshold; ``gs_cumfrost`` is the running count
    of days with ``tasmin`` below ``frost`` up to the row. The yearly
    aggregates in :func:`growing_year_aggs` read the season start and end and
    the spring frost count from these without a second pass.
    """
    wy = yearly_window(keys)
    warm = F.coalesce(F.col(tas) > threshold, F.lit(False)).cast("int")
    df = df.withColumn("gs_pos", F.row_number().over(wy)).withColumn(
        "gs_hit", F.sum(warm).over(wy.rowsBetween(1 - window, 0)) == window
    )
    if with_frost:
        frost_day = F.coalesce(F.col(tasmin) < frost, F.lit(False)).cast("int")
        df = df.withColumn("gs_frost", frost_day).withColumn(
            "gs_cumfrost", F.sum(frost_day).over(wy.rowsBetween(Window.unboundedPreceding, 0))
        )
    return df


def growing_year_aggs(cutoff_month: int = 6, cutoff_day: int = 23, with_frost: bool = True) -> dict[str, Column]:
    """Yearly aggregates over rows carrying :func:`add_growing_features`.

    ``gs_start``/``gs_end``: position of the last day of the first/last warm
    window (NULL if none). ``gs_frost_days``: frost days from the start to the
    position of the cutoff day, both included; 0 when the year has no start,
    no cutoff day, or starts after it.
    """
    out = {
        "gs_start": F.min(F.when(F.col("gs_hit"), F.col("gs_pos"))),
        "gs_end": F.max(F.when(F.col("gs_hit"), F.col("gs_pos"))),
    }
    if with_frost:
        is_cut = (F.col("month") == cutoff_month) & (F.col("day") == cutoff_day)
        cut_pos = F.min(F.when(is_cut, F.col("gs_pos")))
        frost_to_cut = F.max(F.when(is_cut, F.col("gs_cumfrost")))
        start = out["gs_start"]
        before_start = F.min_by(F.col("gs_cumfrost") - F.col("gs_frost"), F.when(F.col("gs_hit"), F.col("gs_pos")))
        out["gs_frost_days"] = F.when(
            start.isNotNull() & cut_pos.isNotNull() & (start <= cut_pos), frost_to_cut - before_start
        ).otherwise(F.lit(0))
    return out
