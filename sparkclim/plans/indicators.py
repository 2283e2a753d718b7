"""Climate indicators as three layers of column expressions.

Each indicator reduces a series (one run's cell's days in a season and a
period) to one value, in three layers that every indicator shares:

1. daily features: row expressions and positional windows over the series,
2. yearly aggregates, grouped by series and calendar year,
3. a series aggregate over the years, usually the unweighted mean.

Because all indicators are written this way, one indicator and the whole
catalog run the same plan: one exchange (see ``operators.series``), one sort of
the daily rows for all windows, and two hash aggregates.

Masking: an indicator listing ``mask`` variables is NULL for a series in
which any day lacks one of them. Statistics (mean, meanmax, meanmin, count)
skip missing days instead.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkclim.functions import derived as D
from sparkclim.operators import windows as W
from sparkclim.operators.series import SERIES_KEYS

Feature = Callable[[DataFrame, list[str]], DataFrame]

# Features whose windows stay within one year.
YEARLY_FEATURES = {"growing"}

# Comparison operators of count statistics.
COMPARISONS = {"lt": operator.lt, "le": operator.le, "gt": operator.gt, "ge": operator.ge}


def variable_column(name: str) -> Column:
    """A daily variable by code; ``potevap`` is derived from tas and rsds."""
    if name == "potevap":
        return D.potential_evaporation(F.col("tas"), F.col("rsds"))
    return F.col(name)


@dataclass(frozen=True)
class Indicator:
    """An indicator as features, yearly aggregates and a final aggregate.

    ``features`` maps a feature id to a function adding columns; ``stage``
    orders them (those that others need first). ``yearly`` maps
    aggregate names to expressions; names are shared between indicators that
    need the same aggregate. ``across_years`` maps ids to functions adding columns
    to the yearly rows, from other years of the series. ``final`` aggregates the yearly rows.

    ``by_season`` says that the features can also be added to all years of a season at once
    (see :func:`season_features`). ``windows`` then names those that can reach
    beyond a period; they have ``<name>_from`` and ``<name>_to`` beside them.
    """

    name: str
    final: Column
    yearly: dict[str, Column] = field(default_factory=dict)
    features: dict[str, tuple[int, Feature]] = field(default_factory=dict)
    mask: tuple[str, ...] = ()
    ann_only: bool = False
    across_years: dict[str, Feature] = field(default_factory=dict)
    windows: tuple[str, ...] = ()
    by_season: bool = False

    @property
    def within_years(self) -> bool:
        """Whether each year's values depend on that year's days alone."""
        return self.features.keys() <= YEARLY_FEATURES

    def renamed(self, name: str) -> "Indicator":
        return replace(self, name=name)


# ---------------------------------------------------------------------------
# Statistics over days (skip missing days)


def stat_mean(name: str, variable: str) -> Indicator:
    """Mean over the series' non-missing days, every day weighing the same."""
    v = variable_column(variable)
    s, n = f"sum_{variable}", f"n_{variable}"
    return Indicator(
        name,
        final=F.when(F.sum(n) > 0, F.sum(s) / F.sum(n)),
        yearly={s: F.sum(v), n: F.count(v)},
    )


def stat_meanmax(name: str, variable: str) -> Indicator:
    """Unweighted mean over years of the yearly maximum; years without a value skipped."""
    a = f"max_{variable}"
    return Indicator(name, final=F.avg(a), yearly={a: F.max(variable_column(variable))})


def stat_meanmin(name: str, variable: str) -> Indicator:
    a = f"min_{variable}"
    return Indicator(name, final=F.avg(a), yearly={a: F.min(variable_column(variable))})


def stat_count(name: str, variable: str, op: str, threshold: float) -> Indicator:
    """Mean yearly count of days with ``variable op threshold``. A year whose
    days all lack the variable is skipped; a year without a passing day is 0."""
    if op not in COMPARISONS:
        raise ValueError(f"unknown comparison {op!r}")
    v = variable_column(variable)
    test = COMPARISONS[op](v, F.lit(float(threshold)))
    a = f"count_{variable}_{op}_{threshold:g}".replace(".", "p").replace("-", "m")
    return Indicator(
        name,
        final=F.avg(a),
        yearly={a: F.sum(F.when(v.isNull(), F.lit(None)).when(test, 1).otherwise(0))},
    )


STATISTICS = {"mean": stat_mean, "meanmax": stat_meanmax, "meanmin": stat_meanmin}


def statistic_indicator(name: str, variable: str, statistic: str, arguments: dict[str, str]) -> Indicator:
    """An indicator from a catalog statistic and its arguments."""
    if statistic == "count":
        return stat_count(name, variable, arguments.get("op", "gt"), float(arguments.get("threshold", "0")))
    if statistic not in STATISTICS:
        raise ValueError(f"unknown statistic {statistic!r}")
    return STATISTICS[statistic](name, variable)


# ---------------------------------------------------------------------------
# Indicators with their own logic (masked on any missing input day)


def _masked(final: Column, mask: tuple[str, ...]) -> Column:
    ok = None
    for v in mask:
        cond = F.max(f"miss_{v}") == 0
        ok = cond if ok is None else ok & cond
    return final if ok is None else F.when(ok, final)


def _tag(number: float) -> str:
    """A number as part of a column name."""
    return f"{number:g}".replace(".", "p").replace("-", "m").replace("+", "")


# With ``break_at_gaps`` a window or spell ends where the next series day is not
# the next date. The rows then need the calendar rule of their run, ``kind``.
SEGMENTS = {"segment": (0, W.add_segments)}


def hot_spell_days(name: str, threshold: float, break_at_gaps: bool = False) -> Indicator:
    """Mean yearly days whose trailing 3-day mean daily maximum is above the
    threshold; windows cross year ends, the first two series days never count."""
    feat = f"hot_{_tag(threshold)}" + "_seg" * break_at_gaps
    y = f"ndays_{feat}"

    def add(df: DataFrame, keys: list[str]) -> DataFrame:
        df = df.withColumn(feat, W.hot_state("tasmax", keys, threshold))
        return W.add_window_years(df, keys, feat, 2, 0, break_at_gaps)

    return Indicator(name, final=F.avg(y), yearly={y: F.sum(F.coalesce(feat, F.lit(False)).cast("int"))},
                     features={feat: (1, add), **(SEGMENTS if break_at_gaps else {})}, mask=("tasmax",), ann_only=True,
                     windows=(feat,), by_season=True)


def max_n_day_precip(name: str, n: int, k: int, break_at_gaps: bool = False) -> Indicator:
    """Mean yearly maximum of complete ``n``-day totals, each placed on its
    ``k``-th day, which decides the year."""
    feat = f"roll_pr_{n}_{k}" + "_seg" * break_at_gaps
    y = f"max_{feat}"

    def add(df: DataFrame, keys: list[str]) -> DataFrame:
        df = df.withColumn(feat, W.anchored_sum_full("pr", keys, n, k))
        return W.add_window_years(df, keys, feat, k - 1, n - k, break_at_gaps)

    return Indicator(name, final=F.avg(y), yearly={y: F.max(feat)},
                     features={feat: (1, add), **(SEGMENTS if break_at_gaps else {})}, mask=("pr",),
                     windows=(feat,), by_season=True)


def _spells(name: str, threshold: float, break_at_gaps: bool, yearly: Callable[[str, Column], dict[str, Column]],
            total: Callable[[str], Column]) -> Indicator:
    """An indicator of dry spells, days with ``pr`` below the threshold; a spell
    belongs to the year of its middle day.

    ``yearly`` gives aggregates of the lengths of spells inside a year, and
    ``total`` the year's value with the spells at its first and last day.
    """
    prefix = f"spell_{_tag(threshold)}" + "_seg" * break_at_gaps
    cut = F.col("after_gap") == 1 if break_at_gaps else None
    inside = F.when(F.col(f"{prefix}_last") & (F.col(f"{prefix}_start") > 1), F.col(f"{prefix}_i") - F.col(f"{prefix}_start") + 1)

    def add(df: DataFrame, keys: list[str]) -> DataFrame:
        return W.add_dry_spells(df, [*keys, "year"], F.col("pr") < threshold, prefix, cut)

    def join_years(years: DataFrame, keys: list[str]) -> DataFrame:
        return W.add_year_end_spells(years, keys, prefix)

    return Indicator(name, final=F.avg(total(prefix)), yearly=W.spell_year_aggs(prefix, cut) | yearly(prefix, inside),
                     features={prefix: (1, add), **(SEGMENTS if break_at_gaps else {})}, mask=("pr",),
                     across_years={prefix: join_years}, by_season=True)


def longest_dry_spell(name: str, threshold: float = 1.0, break_at_gaps: bool = False) -> Indicator:
    """Mean yearly longest dry spell; a spell belongs to the year of
    its middle day, and a year without one counts 0."""
    return _spells(
        name, threshold, break_at_gaps,
        yearly=lambda p, inside: {f"{p}_longest": F.max(inside)},
        total=lambda p: F.coalesce(F.greatest(f"{p}_longest", f"{p}_first", f"{p}_final"), F.lit(0)),
    )


def dry_spell_count(name: str, min_length: int, threshold: float = 1.0, break_at_gaps: bool = False) -> Indicator:
    """Mean yearly number of dry spells at least ``min_length`` days long."""
    def long_enough(length: Column) -> Column:
        return F.coalesce(length >= min_length, F.lit(False)).cast("int")

    return _spells(
        name, threshold, break_at_gaps,
        yearly=lambda p, inside: {f"{p}_count_{min_length}": F.sum(long_enough(inside))},
        total=lambda p: F.col(f"{p}_count_{min_length}") + long_enough(F.col(f"{p}_first")) + long_enough(F.col(f"{p}_final")),
    )


def _add_growing(df: DataFrame, keys: list[str]) -> DataFrame:
    return W.add_growing_features(df, keys)


def _growing_yearly(name: str) -> Column:
    return W.growing_year_aggs()[name]


def growing_start(name: str) -> Indicator:
    """Mean position of the growing-season start over years that have one."""
    return Indicator(name, final=F.avg("gs_start"), yearly={"gs_start": _growing_yearly("gs_start")},
                     features={"growing": (1, _add_growing)}, mask=("tas",), ann_only=True)


def growing_end(name: str) -> Indicator:
    """Mean position of the growing-season end over years that have one."""
    return Indicator(name, final=F.avg("gs_end"), yearly={"gs_end": _growing_yearly("gs_end")},
                     features={"growing": (1, _add_growing)}, mask=("tas",), ann_only=True)


def growing_length(name: str) -> Indicator:
    """Mean of end - start + 1 over years that have a season."""
    return Indicator(
        name,
        final=F.avg(F.col("gs_end") - F.col("gs_start") + 1),
        yearly={"gs_start": _growing_yearly("gs_start"), "gs_end": _growing_yearly("gs_end")},
        features={"growing": (1, _add_growing)}, mask=("tas",), ann_only=True,
    )


def spring_frost_days(name: str) -> Indicator:
    """Mean over all years of frost days from the season start to 23 June."""
    return Indicator(
        name,
        final=F.avg("gs_frost_days"),
        yearly={"gs_frost_days": _growing_yearly("gs_frost_days")},
        features={"growing": (1, _add_growing)}, mask=("tas", "tasmin"), ann_only=True,
    )


def annual_range(name: str) -> Indicator:
    """Mean yearly spread between the highest and lowest daily mean temperature."""
    return Indicator(name, final=F.avg("yrange_tas"), yearly={"yrange_tas": F.max("tas") - F.min("tas")},
                     mask=("tas",), ann_only=True)


def diurnal_range(name: str) -> Indicator:
    """Mean of tasmax - tasmin over all series days, with no yearly step."""
    dtr = D.diurnal_range(F.col("tasmax"), F.col("tasmin"))
    return Indicator(
        name,
        final=F.when(F.sum("n_dtr") > 0, F.sum("sum_dtr") / F.sum("n_dtr")),
        yearly={"sum_dtr": F.sum(dtr), "n_dtr": F.count(dtr)},
        mask=("tasmax", "tasmin"),
    )


def freeze_thaw_days(name: str, threshold: float = 0.0) -> Indicator:
    """Mean yearly days whose range straddles the threshold (both strict)."""
    y = f"ndays_thaw_{_tag(threshold)}"
    flag = D.freeze_thaw(F.col("tasmax"), F.col("tasmin"), threshold)
    return Indicator(name, final=F.avg(y), yearly={y: F.sum(F.coalesce(flag, F.lit(False)).cast("int"))},
                     mask=("tasmax", "tasmin"))


def snowfall_days(name: str, threshold: float = 1.0) -> Indicator:
    """Mean yearly days with snowfall above the threshold (mm)."""
    y = f"ndays_snow_{_tag(threshold)}"
    snow = D.snowfall(F.col("pr"), F.col("tas"))
    return Indicator(name, final=F.avg(y), yearly={y: F.sum(F.coalesce(snow > threshold, F.lit(False)).cast("int"))},
                     mask=("pr", "tas"))


# Indicators with their own logic, by function name.
CUSTOM_INDICATORS: dict[str, Callable[[str], Indicator]] = {
    "annual_range": annual_range,
    "diurnal_range": diurnal_range,
    "hot_spell_days_28": lambda n: hot_spell_days(n, 28.0),
    "hot_spell_days_25": lambda n: hot_spell_days(n, 25.0),
    "growing_length": growing_length,
    "growing_start": growing_start,
    "growing_end": growing_end,
    "spring_frost_days": spring_frost_days,
    "freeze_thaw_days": freeze_thaw_days,
    "max_5_day_precip": lambda n: max_n_day_precip(n, 5, 3),
    "max_14_day_precip": lambda n: max_n_day_precip(n, 14, 7),
    "longest_dry_spell": longest_dry_spell,
    "dry_spells_5": lambda n: dry_spell_count(n, 5),
    "dry_spells_10": lambda n: dry_spell_count(n, 10),
    "snowfall_days": snowfall_days,
}

# Indicators defined by a statistic, by name: (variable, statistic, arguments, ann_only).
STATISTIC_INDICATORS: dict[str, tuple[str, str, dict[str, str]]] = {
    "t_mean": ("tas", "mean", {}),
    "t_max_mean": ("tasmax", "mean", {}),
    "t_min_mean": ("tasmin", "mean", {}),
    "t_hottest": ("tasmax", "meanmax", {}),
    "t_coldest": ("tasmin", "meanmin", {}),
    "t_frost": ("tasmin", "count", {"threshold": "0", "op": "lt"}),
    "t_ice": ("tasmax", "count", {"threshold": "0", "op": "lt"}),
    "p_mean": ("pr", "mean", {}),
    "p_wettest": ("pr", "meanmax", {}),
    "p_heavy10": ("pr", "count", {"threshold": "10", "op": "ge"}),
    "p_heavy20": ("pr", "count", {"threshold": "20", "op": "ge"}),
    "p_dry": ("pr", "count", {"threshold": "1", "op": "lt"}),
    "w_mean": ("sfcWind", "mean", {}),
    "w_storm": ("sfcWindmax", "count", {"threshold": "25", "op": "gt"}),
    "r_sw": ("rsds", "mean", {}),
    "r_pevap": ("potevap", "mean", {}),
}


def indicator(name: str) -> Indicator:
    """A built-in indicator by name."""
    if name in CUSTOM_INDICATORS:
        return CUSTOM_INDICATORS[name](name)
    if name in STATISTIC_INDICATORS:
        variable, statistic, args = STATISTIC_INDICATORS[name]
        return statistic_indicator(name, variable, statistic, args)
    raise KeyError(f"unknown indicator {name!r}")


# ---------------------------------------------------------------------------
# Evaluation


def _add_features(df: DataFrame, indicators: list[Indicator], keys: list[str]) -> DataFrame:
    features: dict[str, tuple[int, Feature]] = {}
    for ind in indicators:
        features.update(ind.features)
    for _, (_, add) in sorted(features.items(), key=lambda kv: (kv[1][0], kv[0])):
        df = add(df, keys)
    return df


def season_features(indicators: list[Indicator], keys: list[str]) -> Callable[[DataFrame], DataFrame] | None:
    """A function that adds the indicators' features to rows of a season that have no
    period yet, or None if one of them needs the days of each period apart."""
    if not all(i.by_season or i.within_years for i in indicators):
        return None
    return lambda rows: _add_features(rows, indicators, [k for k in keys if k != "period"])


def evaluate(sliced: DataFrame, indicators: list[Indicator], keys: list[str] | None = None,
             period_years: DataFrame | None = None, has_features: bool = False) -> DataFrame:
    """Evaluate indicators over sliced daily rows; one row per series.

    Returns the series keys and one ``v_<name>`` column per indicator. Rows of
    ``sliced`` must be partitioned so that each series is in one partition.
    An ``ann_only`` indicator is NULL outside season ``ann``.

    Indicators that are all ``within_years`` can take rows without a period, and
    ``period_years`` (period, year) instead: each year is then summed up once,
    however many periods it belongs to.

    With ``has_features`` the rows carry what :func:`season_features` adds. Windows
    that reach beyond the row's period then don't count.
    """
    keys = list(SERIES_KEYS if keys is None else keys)
    day_keys = keys if period_years is None else [k for k in keys if k != "period"]
    yearly: dict[str, Column] = {}
    across: dict[str, Feature] = {}
    masks: list[str] = []
    for ind in indicators:
        yearly.update(ind.yearly)
        across.update(ind.across_years)
        masks.extend(v for v in ind.mask if v not in masks)
    df = sliced if period_years is None else sliced.join(period_years.select("year").distinct(), "year", "left_semi")
    if has_features:
        df = df.withColumns({
            name: F.when((F.col(f"{name}_from") >= F.col("start_year")) & (F.col(f"{name}_to") <= F.col("end_year")), F.col(name))
            for name in sorted({w for ind in indicators for w in ind.windows})
        })
    else:
        df = _add_features(df, indicators, day_keys)
    for v in masks:
        yearly[f"miss_{v}"] = F.max(F.col(v).isNull().cast("int"))
    y = df.groupBy(*day_keys, "year").agg(*[c.alias(n) for n, c in yearly.items()])
    if period_years is not None:
        y = y.join(period_years, "year")
    for _, add in sorted(across.items()):
        y = add(y, keys)
    finals = []
    for ind in indicators:
        value = _masked(ind.final, ind.mask).cast("double")
        if ind.ann_only and "season" in keys:
            value = F.when(F.col("season") == "ann", value)
        finals.append(value.alias(f"v_{ind.name}"))
    return y.groupBy(*keys).agg(*finals)
