"""Laws between queries, invariance to partitioning, and brute-force checks."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from support import table_folder
from sparkclim.plans import jobs
from sparkclim.plans.jobs import indicator_table
from sparkclim.sources import ingest as I
from sparkclim.sources.tables import Archive

KEYS = ["run_id", "cell_id", "season", "period"]


@pytest.fixture(scope="module")
def odd_daily(spark):
    return I.ensemble_daily(Archive(spark, table_folder("odd"))).cache()


def test_longer_spells_are_rarer(spark):
    folder = table_folder("sf0.001")
    five = jobs.dry_spells_5(spark, folder).alias("a")
    ten = jobs.dry_spells_10(spark, folder).alias("b")
    bad = five.join(ten, KEYS).filter(F.col("b.value") > F.col("a.value"))
    assert bad.count() == 0
    hot = jobs.hot_spell_days_28(spark, folder).alias("a")
    warm = jobs.hot_spell_days_25(spark, folder).alias("b")
    assert hot.join(warm, KEYS).filter(F.col("a.value") > F.col("b.value")).count() == 0


def test_partitioning_does_not_change_results(spark, odd_daily):
    archive = Archive(spark, table_folder("odd"))
    names = ["longest_dry_spell", "growing_length", "hot_spell_days_28", "max_14_day_precip"]
    for name in names:
        one = indicator_table(archive, name, odd_daily.coalesce(1))
        many = indicator_table(archive, name, odd_daily.repartition(13, "day"))
        assert one.exceptAll(many).count() == 0, name


def _haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, a)))


def test_discovered_listing_feeds_the_file_lists(spark, scratch):
    import os

    from sparkclim.sources.manifest import build_file_lists, discover_files

    # Made-up archive layout with one-byte files: two tas files, one excluded by rule.
    names = ["tas/tas_NEU-12_M_historical_r1_R_v1_day_2001-2002.nc",
             "tas/redelivery/tas_NEU-12_M_historical_r1_R_v1_day_2001-2002.nc",
             "pr/pr_NEU-12_M_historical_r1_R_v1_day_2001-2002.nc",
             "pr/notes.txt"]
    for n in names:
        os.makedirs(os.path.join(scratch, os.path.dirname(n)), exist_ok=True)
        with open(os.path.join(scratch, n), "w") as f:
            f.write("x")
    listing = discover_files(spark, scratch)
    assert listing.count() == 3
    rules = spark.createDataFrame([(1, "exclude", "*/redelivery/*", None, None)],
                                  "rule_id long, kind string, pattern string, target string, argument string")
    lists = {(r["list"], os.path.basename(r["path"])) for r in build_file_lists(listing, rules).collect()}
    assert lists == {("tas", "tas_NEU-12_M_historical_r1_R_v1_day_2001-2002.nc"),
                     ("pr", "pr_NEU-12_M_historical_r1_R_v1_day_2001-2002.nc")}


def test_user_functions_equal_built_in_indicators(spark):
    folder = table_folder("odd")
    custom = jobs.custom_indicator_udf(spark, folder)
    pairs = {"t_yrange": jobs.annual_range, "t_drange": jobs.diurnal_range}
    for indicator, built_in in pairs.items():
        got = custom.filter(F.col("indicator") == indicator).drop("indicator")
        expected = built_in(spark, folder)
        assert got.count() == expected.count() > 0
        joined = got.alias("g").join(expected.alias("e"), KEYS, "full")
        differing = joined.filter(
            ~(F.col("g.value").isNull() & F.col("e.value").isNull())
            & ~(F.abs(F.col("g.value") - F.col("e.value")) < 1e-9)
        )
        assert differing.count() == 0, indicator
