"""Named jobs: each takes a session and the folder of archive tables and
returns a DataFrame. They are the entry points a scheduler or notebook calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkclim.operators import combine
from sparkclim.operators import quality as Q
from sparkclim.operators import spatial as S
from sparkclim.operators.series import period_year_table, slice_seasons, slice_series
from sparkclim.plans import atlas
from sparkclim.plans import catalog as C
from sparkclim.plans import comparisons
from sparkclim.plans import daily as DV
from sparkclim.plans.indicators import evaluate, indicator
from sparkclim.sources import ingest as I
from sparkclim.sources import listing as L
from sparkclim.sources import manifest as M
from sparkclim.sources import slabs as G
from sparkclim.sources.catalog import parse_catalog
from sparkclim.sources.listing import listing_matches
from sparkclim.sources.tables import Archive

INDICATOR_COLUMNS = ["run_id", "cell_id", "season", "period", "value"]


def indicator_table(archive: Archive, name: str, daily: DataFrame | None = None) -> DataFrame:
    """One built-in indicator per run, cell, season and period."""
    ind = indicator(name)
    daily = I.ensemble_daily(archive, series_groups=True) if daily is None else daily
    seasons = ["ann"] if ind.ann_only else None
    if ind.within_years:
        rows = slice_seasons(daily, archive.model_runs, archive.season_months, seasons)
        wide = evaluate(rows, [ind], period_years=period_year_table(archive.climate_periods))
    else:
        wide = evaluate(slice_series(daily, archive.model_runs, archive.season_months, archive.climate_periods, seasons), [ind])
    return wide.select("run_id", "cell_id", "season", "period", F.col(f"v_{name}").alias("value"))


def _indicator_job(name: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return indicator_table(Archive(spark, folder), name)

    job.__name__ = name
    job.__doc__ = f"Indicator {name} per run, cell, season and period."
    return job


# Temperature
t_mean = _indicator_job("t_mean")
t_max_mean = _indicator_job("t_max_mean")
t_min_mean = _indicator_job("t_min_mean")
t_hottest = _indicator_job("t_hottest")
t_coldest = _indicator_job("t_coldest")
t_frost = _indicator_job("t_frost")
t_ice = _indicator_job("t_ice")
annual_range = _indicator_job("annual_range")
diurnal_range = _indicator_job("diurnal_range")
hot_spell_days_28 = _indicator_job("hot_spell_days_28")
hot_spell_days_25 = _indicator_job("hot_spell_days_25")
freeze_thaw_days = _indicator_job("freeze_thaw_days")
growing_length = _indicator_job("growing_length")
growing_start = _indicator_job("growing_start")
growing_end = _indicator_job("growing_end")
spring_frost_days = _indicator_job("spring_frost_days")
# Precipitation
p_mean = _indicator_job("p_mean")
p_wettest = _indicator_job("p_wettest")
max_5_day_precip = _indicator_job("max_5_day_precip")
max_14_day_precip = _indicator_job("max_14_day_precip")
p_heavy10 = _indicator_job("p_heavy10")
p_heavy20 = _indicator_job("p_heavy20")
p_dry = _indicator_job("p_dry")
longest_dry_spell = _indicator_job("longest_dry_spell")
dry_spells_5 = _indicator_job("dry_spells_5")
dry_spells_10 = _indicator_job("dry_spells_10")
snowfall_days = _indicator_job("snowfall_days")
# Wind and radiation
w_mean = _indicator_job("w_mean")
w_storm = _indicator_job("w_storm")
r_sw = _indicator_job("r_sw")
r_pevap = _indicator_job("r_pevap")


def ingest_ensemble_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The clean daily ensemble table: one row per run, cell and day."""
    return I.ensemble_daily(Archive(spark, folder))


def rejected_ensemble_files(spark: SparkSession, folder: str) -> DataFrame:
    """Counted ensemble files left out of the daily table because their unit
    label, calendar label or time units are unknown, with the reason."""
    return I.rejected_files(Archive(spark, folder))


def excluded_ensemble_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ensemble files dropped by the listing rules, with the ids of the
    exclude rules that drop them."""
    return I.excluded_files(Archive(spark, folder))


def evaluate_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Every enabled catalog indicator with its change from the baseline."""
    return C.evaluate_catalog(Archive(spark, folder))


def ensemble_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Spread of every catalog indicator and its change across the runs of
    each experiment, per cell, season and period."""
    a = Archive(spark, folder)
    return C.ensemble_statistics(C.evaluate_catalog(a), a.model_runs)


# ---------------------------------------------------------------------------
# Ingest of the other products


def ingest_urban_subdaily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mean temperature of the 3-hourly urban product."""
    return I.subdaily_daily(Archive(spark, folder), "tas")


def urban_daily_max(spark: SparkSession, folder: str) -> DataFrame:
    """Daily maximum temperature of the 3-hourly urban product."""
    return I.subdaily_daily(Archive(spark, folder), "tasmax").select(*I.DAILY_KEYS, "tasmax")


def nearest_cell_map(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest observation-grid cell of every model-grid cell."""
    a = Archive(spark, folder)
    return S.nearest_cell_map(
        a.grid_cells.filter(F.col("grid_name") == "neu12"), a.grid_cells.filter(F.col("grid_name") == "obs25")
    )


def ingest_observed_regridded(spark: SparkSession, folder: str) -> DataFrame:
    """Observed daily temperature put onto the model grid by nearest cell."""
    a = Archive(spark, folder)
    mapping = nearest_cell_map(spark, folder).select("cell_id", "obs_cell_id")
    obs = I.observed_daily(a).withColumnRenamed("cell_id", "obs_cell_id")
    return obs.join(mapping, "obs_cell_id").select(
        "run_id", "cell_id", "obs_cell_id", "year", "month", "day", "tas"
    )


# ---------------------------------------------------------------------------
# Listing, manifest and catalog


def catalog_by_delta_period(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog with its change from every period in turn, over series that join historical and scenario days."""
    return comparisons.catalog_by_delta_period(Archive(spark, folder))


def evaluate_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog for the observed, urban, reanalysis and adjusted products."""
    a = Archive(spark, folder)
    urban = ingest_urban_subdaily(spark, folder).join(urban_daily_max(spark, folder), I.DAILY_KEYS, "full_outer")
    return comparisons.evaluate_datasets(a, {
        "observed": ingest_observed_regridded(spark, folder).drop("obs_cell_id"),
        "urban": urban,
        "reanalysis": G.reanalysis_daily(a.grid_slabs, a.grid_cells),
        "adjusted": G.adjusted_daily(a.grid_slabs, a.grid_cells),
    })


def indicator_bias(spark: SparkSession, folder: str) -> DataFrame:
    """How far each model run's indicators lie from those of the observed and reanalysis data."""
    a = Archive(spark, folder)
    references = comparisons.evaluate_datasets(a, {
        "observed": ingest_observed_regridded(spark, folder).drop("obs_cell_id"),
        "reanalysis": G.reanalysis_daily(a.grid_slabs, a.grid_cells),
    })
    return comparisons.indicator_bias(evaluate_catalog(spark, folder), references, C.catalog_plan(a)[1])


def evaluate_atlas_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The indicators of another atlas's catalog, with its own function names and arguments."""
    return atlas.evaluate_atlas_catalog(Archive(spark, folder))


def read_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The indicator catalog as typed definitions."""
    return parse_catalog(Archive(spark, folder).indicator_catalog)


def build_file_lists(spark: SparkSession, folder: str) -> DataFrame:
    """One curated file list per variable (list, path)."""
    a = Archive(spark, folder)
    return M.build_file_lists(a.archive_files, a.archive_rules)


def file_list_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of files in each curated list, empty lists included."""
    return M.file_list_counts(build_file_lists(spark, folder))


def listing_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    """Which exclude and restore rules match each archive path, and whether
    the file is kept."""
    a = Archive(spark, folder)
    return listing_matches(a.archive_files, a.archive_rules).select("file_id", "rule_id", "kind", "kept")


def manifest_facets(spark: SparkSession, folder: str) -> DataFrame:
    """Run facets parsed from archive file names."""
    return M.manifest_facets(Archive(spark, folder).archive_files)


def repair_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Which file-name repair rules fire for each model run."""
    a = Archive(spark, folder)
    return L.repair_flags(a.model_runs, a.archive_files, a.archive_rules)


# ---------------------------------------------------------------------------
# Packed gridded files


def scan_gridded_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every value of the packed gridded files, by slab, time step and grid point."""
    a = Archive(spark, folder)
    return G.scan_gridded_files(a.grid_slabs, a.grid_cells)


def ingest_reanalysis_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rows of the 3-hourly reanalysis per cell, with all its variables."""
    a = Archive(spark, folder)
    return G.reanalysis_daily(a.grid_slabs, a.grid_cells)


def ingest_adjusted_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rows of the bias-adjusted model runs, in each run's own calendar."""
    a = Archive(spark, folder)
    return G.adjusted_daily(a.grid_slabs, a.grid_cells)


# ---------------------------------------------------------------------------
# Checks


def unit_normalization_report(spark: SparkSession, folder: str) -> DataFrame:
    """Working unit, scale and offset of each file's unit label."""
    return Q.unit_normalization_report(Archive(spark, folder).archive_files)


def decode_time_axis(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar date and hour of every stored (file, time value)."""
    a = Archive(spark, folder)
    return Q.decode_time_axis(a.grid_values, a.archive_files)


def time_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run, variable, cell and day combinations stored more than once."""
    a = Archive(spark, folder)
    return Q.time_duplicate_report(a.grid_values, a.archive_files)


def combine_files_strict(spark: SparkSession, folder: str) -> DataFrame:
    """One series per run and variable whose files agree; other file sets are refused whole."""
    a = Archive(spark, folder)
    return combine.combine_files_strict(a.grid_values, a.archive_files)


def run_file_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and variable: day coverage, gaps and overlaps of its files."""
    a = Archive(spark, folder)
    return Q.run_file_coverage(a.grid_values, a.archive_files)


def daily_step_check(spark: SparkSession, folder: str) -> DataFrame:
    """Strict and median-step daily checks per run and cell."""
    a = Archive(spark, folder)
    return Q.daily_step_check(I.ensemble_daily(a), a.model_runs)


# ---------------------------------------------------------------------------
# Views of the daily table


def _daily_view(fn):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return fn(I.ensemble_daily(Archive(spark, folder)))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


freeze_thaw_flags = _daily_view(DV.freeze_thaw_flags)
potential_evaporation = _daily_view(DV.potential_evaporation)
diurnal_range_skew = _daily_view(DV.diurnal_range_skew)
reconstruct_extremes = _daily_view(DV.reconstruct_extremes)
snowfall_amount = _daily_view(DV.snowfall_amount)
heatwave_state_days = _daily_view(DV.heatwave_state_days)
dry_spell_runs = _daily_view(DV.dry_spell_runs)
growing_season_years = _daily_view(DV.growing_season_years)
annual_statistics = _daily_view(DV.annual_statistics)

# Box of the regional cutout: longitude and latitude bounds, inclusive.
CUTOUT_BOX = {"lon_min": -8.0, "lon_max": -6.5, "lat_min": 44.0, "lat_max": 45.2}


def cutout_region(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rows of cells whose centre lies in the regional box."""
    a = Archive(spark, folder)
    return S.cutout_box(I.ensemble_daily(a), a.grid_cells, **CUTOUT_BOX)


def season_period_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days and years each run and cell contributes to every slice."""
    a = Archive(spark, folder)
    return DV.season_period_days(I.ensemble_daily(a), a.season_months, a.climate_periods)


def member_series(spark: SparkSession, folder: str) -> DataFrame:
    """Scenario runs prefixed with their member's historical days."""
    a = Archive(spark, folder)
    return DV.member_series(I.ensemble_daily(a), a.model_runs)


def custom_indicator_udf(spark: SparkSession, folder: str) -> DataFrame:
    """Registered user functions of the catalog over each run, cell, season
    and period series (the NumPy range indicators are registered as
    examples, under the catalog's script and function names)."""
    from sparkclim.plans import udf

    udf.register_examples()
    a = Archive(spark, folder)
    return udf.custom_indicators_from_catalog(a, I.ensemble_daily(a, series_groups=True))
