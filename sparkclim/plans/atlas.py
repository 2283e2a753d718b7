"""Catalogs of other atlases: own function names, thresholds, spell lengths and windows.

A custom row names a function; a table says which built-in indicator that is,
and the row's arguments replace its numbers. Callers can add functions of their own.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkclim.functions.calendars import calendar_kind
from sparkclim.operators.series import SERIES_KEYS, slice_series
from sparkclim.plans import indicators as I
from sparkclim.plans.catalog import RESULT_COLUMNS, add_deltas, indicator_from_definition, long_results
from sparkclim.sources.catalog import enabled_definitions, parse_catalog
from sparkclim.sources.ingest import ensemble_daily
from sparkclim.sources.tables import Archive

IndicatorFunction = Callable[..., I.Indicator]

# Built-in indicators whose numbers arguments can replace. Each takes the row's
# name and arguments: ``threshold``, ``days``, ``target_day`` and ``gaps``.
PARAMETRIC: dict[str, IndicatorFunction] = {
    "hot_spell_days_28": lambda name, threshold=28, gaps=None: I.hot_spell_days(name, float(threshold), gaps == "break"),
    "freeze_thaw_days": lambda name, threshold=0: I.freeze_thaw_days(name, float(threshold)),
    "snowfall_days": lambda name, threshold=1: I.snowfall_days(name, float(threshold)),
    "max_5_day_precip": lambda name, days=5, target_day=3, gaps=None: I.max_n_day_precip(name, int(days), int(target_day), gaps == "break"),
    "longest_dry_spell": lambda name, threshold=1, gaps=None: I.longest_dry_spell(name, float(threshold), gaps == "break"),
    "dry_spells_5": lambda name, days=5, threshold=1, gaps=None: I.dry_spell_count(name, int(days), float(threshold), gaps == "break"),
}


def known_functions(names: DataFrame, functions: dict[str, IndicatorFunction] | None = None) -> dict[str, IndicatorFunction]:
    """What each function name of a catalog stands for; ``functions`` are the caller's own, which come first."""
    built_in = I.CUSTOM_INDICATORS | PARAMETRIC
    return {r.script_function: built_in[r.query] for r in names.collect() if r.query in built_in} | (functions or {})


def unknown_functions(archive: Archive, functions: dict[str, IndicatorFunction] | None = None) -> DataFrame:
    """Enabled catalog rows that can't be evaluated because nobody has their function."""
    known = list(known_functions(archive.function_names, functions))
    custom = parse_catalog(archive.atlas_catalog).where("enabled and statistic = 'custom'")
    return custom.where(F.col("custom_function").isNull() | ~F.col("custom_function").isin(known)).select(
        F.col("id").alias("code"), F.col("custom_script").alias("script_path"), F.col("custom_function").alias("script_function")
    )


def atlas_indicators(definitions: list[dict], known: dict[str, IndicatorFunction]) -> list[I.Indicator]:
    """The indicators of all rows whose function is known. An argument that a function doesn't take is an error."""
    found = []
    for d in definitions:
        if d["statistic"] != "custom":
            found.append(indicator_from_definition(d))
        elif d["custom_function"] in known:
            made = known[d["custom_function"]](d["id"], **(d["arguments"] or {}))
            found.append(replace(made, ann_only=(d["seasons"] or "all") == "ann"))
    return found


def evaluate_atlas_catalog(archive: Archive, functions: dict[str, IndicatorFunction] | None = None,
                           daily: DataFrame | None = None) -> DataFrame:
    """Every enabled row of the atlas catalog per run, cell, season and period, with its change from the baseline.

    Rows with an unknown function give no result (see :func:`unknown_functions`). All others are
    evaluated in one plan over daily rows that are shuffled once. With ``gaps`` set to ``break`` no window
    or spell spans days that aren't consecutive dates in the run's calendar.
    """
    definitions = enabled_definitions(parse_catalog(archive.atlas_catalog))
    indicators = atlas_indicators(definitions, known_functions(archive.function_names, functions))
    daily = ensemble_daily(archive, series_groups=True) if daily is None else daily
    if any("segment" in i.features for i in indicators):
        kinds = archive.model_runs.select("run_id", calendar_kind(F.col("calendar"), strict=False).alias("kind"))
        daily = daily.join(kinds, "run_id")
    keys = SERIES_KEYS + ["base_run_id"]
    features = I.season_features(indicators, keys)
    sliced = slice_series(daily, archive.model_runs, archive.season_months, archive.climate_periods, by_season=features)
    wide = I.evaluate(sliced, indicators, keys, has_features=features is not None)
    deltas = {d["id"]: d["delta_type"] or "subtract" for d in definitions}
    return long_results(add_deltas(wide, indicators, deltas), indicators).select(*RESULT_COLUMNS)
