"""Plan checks: what a query costs in shuffles, and what reaches the scan."""

from __future__ import annotations

import re

from support import table_folder
from sparkclim.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _value_exchanges(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "Exchange hashpartitioning" in line or "Exchange rangepartitioning" in line
            or "Exchange SinglePartition" in line]


def _value_shuffles(plan: str) -> tuple[list[str], list[str]]:
    """Exchanges of value rows: the one after the map-side choice among
    copies, and the one by series group."""
    lines = [line for line in _value_exchanges(plan) if "group_run_id" in line]
    dedupe = [line for line in lines if "var_code" in line]
    series = [line for line in lines if "var_code" not in line]
    return dedupe, series


def test_indicator_shuffles_values_twice(spark):
    plan = _plan(jobs.longest_dry_spell(spark, table_folder("sf0.001")))
    dedupe, series = _value_shuffles(plan)
    assert len(dedupe) == 1 and len(series) == 1, (dedupe, series)
    assert "REPARTITION_BY_COL" in series[0]
    assert "SinglePartition" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_catalog_shuffles_values_twice(spark):
    plan = _plan(jobs.evaluate_catalog(spark, table_folder("sf0.001")))
    dedupe, series = _value_shuffles(plan)
    assert len(dedupe) == 1 and len(series) == 1, (dedupe, series)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_value_scan_reads_only_needed_columns(spark):
    df = jobs.ingest_ensemble_daily(spark, table_folder("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    value_scan = [s for s in schemas if "time_value" in s]
    assert value_scan and all("ingested_at" in s and "listed_at" not in s for s in value_scan)


def test_cutout_pushes_box_to_grid_scan(spark):
    plan = _plan(jobs.cutout_region(spark, table_folder("sf0.001")))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(lon", plan)


def test_yearly_values_are_summed_up_once_for_all_periods(spark):
    for job in (jobs.p_wettest, jobs.growing_length):
        keys = re.findall(r"HashAggregate\(keys=\[([^\]]*)\]", _plan(job(spark, table_folder("sf0.001"))))
        assert any("season#" in k and "year#" in k for k in keys) and any("period#" in k for k in keys)
        assert not any("period#" in k and "year#" in k for k in keys), keys


def test_catalogs_sort_days_once_for_all_periods(spark):
    for job in (jobs.evaluate_catalog, jobs.evaluate_atlas_catalog):
        daily = [s for s in re.findall(r"Sort \[([^\]]*)\]", _plan(job(spark, table_folder("sf0.001")))) if "day#" in s]
        assert len(daily) == 1 and "period#" not in daily[0], daily


def test_delivery_times_are_compared_as_stored(spark):
    plan = _plan(jobs.ingest_ensemble_daily(spark, table_folder("sf0.001")))
    assert "timestampdiff" not in plan.lower() and "SortAggregate" not in plan
