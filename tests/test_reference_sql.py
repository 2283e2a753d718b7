"""Each query against its reference SQL, run by DuckDB on the same tables.

The queries run over whole tables: the small scale, and the odd copy with
NULLs, NaNs, fill values, repeated rows, conflicting copies and files
without units, calendar or time units.
"""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from support import duck, table_folder
from sparkclim.operators import quality_sql as QS
from sparkclim.plans import daily_sql as DS
from sparkclim.plans import jobs
from sparkclim.plans.indicators_sql import ENSEMBLE_STATISTICS_SQL, EVALUATE_CATALOG_SQL, INDICATOR_SQL
from sparkclim.sources import listing_sql as LS
from sparkclim.sources import slabs_sql as GS
from sparkclim.sources.ensemble_daily_sql import (
    ENSEMBLE_DAILY_SQL,
    EXCLUDED_ENSEMBLE_FILES_SQL,
    REJECTED_ENSEMBLE_FILES_SQL,
)

REFERENCE_SQL = {
    "ingest_ensemble_daily": ENSEMBLE_DAILY_SQL,
    "evaluate_catalog": EVALUATE_CATALOG_SQL,
    "ensemble_statistics": ENSEMBLE_STATISTICS_SQL,
    "rejected_ensemble_files": REJECTED_ENSEMBLE_FILES_SQL,
    "excluded_ensemble_files": EXCLUDED_ENSEMBLE_FILES_SQL,
    "ingest_urban_subdaily": QS.INGEST_URBAN_SUBDAILY_SQL,
    "urban_daily_max": QS.URBAN_DAILY_MAX_SQL,
    "ingest_observed_regridded": QS.INGEST_OBSERVED_REGRIDDED_SQL,
    "nearest_cell_map": QS.NEAREST_CELL_MAP_SQL,
    "decode_time_axis": QS.DECODE_TIME_AXIS_SQL,
    "time_duplicate_report": QS.TIME_DUPLICATE_REPORT_SQL,
    "run_file_coverage": QS.RUN_FILE_COVERAGE_SQL,
    "build_file_lists": LS.BUILD_FILE_LISTS_SQL,
    "file_list_counts": LS.FILE_LIST_COUNTS_SQL,
    "listing_exclusions": LS.LISTING_EXCLUSIONS_SQL,
    "repair_flags": LS.REPAIR_FLAGS_SQL,
    "manifest_facets": LS.MANIFEST_FACETS_SQL,
    "unit_normalization_report": LS.UNIT_NORMALIZATION_REPORT_SQL,
    "read_catalog": LS.READ_CATALOG_SQL,
    "freeze_thaw_flags": DS.FREEZE_THAW_FLAGS_SQL,
    "potential_evaporation": DS.POTENTIAL_EVAPORATION_SQL,
    "diurnal_range_skew": DS.DIURNAL_RANGE_SKEW_SQL,
    "reconstruct_extremes": DS.RECONSTRUCT_EXTREMES_SQL,
    "snowfall_amount": DS.SNOWFALL_AMOUNT_SQL,
    "heatwave_state_days": DS.HEATWAVE_STATE_DAYS_SQL,
    "dry_spell_runs": DS.DRY_SPELL_RUNS_SQL,
    "growing_season_years": DS.GROWING_SEASON_YEARS_SQL,
    "annual_statistics": DS.ANNUAL_STATISTICS_SQL,
    "season_period_days": DS.SEASON_PERIOD_DAYS_SQL,
    "cutout_region": DS.CUTOUT_REGION_SQL,
    "member_series": DS.MEMBER_SERIES_SQL,
    "daily_step_check": DS.DAILY_STEP_CHECK_SQL,
    "combine_files_strict": QS.COMBINE_FILES_STRICT_SQL,
    "scan_gridded_files": GS.SCAN_GRIDDED_FILES_SQL,
    "ingest_reanalysis_daily": GS.REANALYSIS_DAILY_SQL,
    "ingest_adjusted_daily": GS.ADJUSTED_DAILY_SQL,
    **INDICATOR_SQL,
}


def _check(spark, folder_name: str, name: str) -> None:
    folder = table_folder(folder_name)
    result = getattr(jobs, name)(spark, folder).toPandas()
    expected = duck(folder).sql(REFERENCE_SQL[name]).df()
    assert_same_rows(result, expected)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_small_scale(spark, name):
    _check(spark, "sf0.001", name)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_odd_rows(spark, name):
    _check(spark, "odd", name)


@pytest.mark.parametrize("name", ["ingest_ensemble_daily", "evaluate_catalog"])
def test_medium_scale(spark, name):
    _check(spark, "sf0.01", name)
