"""Baselines of any period, and the catalog for other products, against the plain catalog."""

from __future__ import annotations

import math

import pytest

from support import table_folder
from sparkclim.plans import jobs
from sparkclim.sources.ingest import ensemble_daily


def test_bias_of_the_archive(spark):
    folder = table_folder("sf0.001")
    got = jobs.indicator_bias(spark, folder).collect()
    keys = ("indicator", "cell_id", "season", "period")
    known = {}
    for r in jobs.evaluate_datasets(spark, folder).where("dataset in ('observed', 'reanalysis')").collect():
        known.setdefault(tuple(r[k] for k in keys), []).append((r.dataset, r.run_id))
    expected = [(*(r[k] for k in keys), r.run_id, *one) for r in jobs.evaluate_catalog(spark, folder).collect() for one in known.get(tuple(r[k] for k in keys), [])]
    assert sorted((*(r[k] for k in keys), r.run_id, r.dataset, r.reference_run_id) for r in got) == sorted(expected)
    assert {r.dataset for r in got if r.bias is not None} == {"observed", "reanalysis"}
