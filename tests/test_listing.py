"""Listing rules: any number of them decides which files count."""

from sparkclim.sources.listing import counted_files


def test_many_rules(spark):
    rules = [(i, "exclude", f"*/made_up_{i}.nc", None, None) for i in range(10_001)]
    rules += [(20_000, "restore", "*/made_up_7.nc", "tas", None), (20_001, "exclude", None, None, None)]
    files = [("/a/made_up_0.nc", "tas"), ("/a/made_up_10000.nc", "pr"), ("/a/made_up_7.nc", "tas"), ("/a/made_up_7.nc", "pr"), ("/a/other.nc", "pr"), (None, "pr")]
    kept = counted_files(
        spark.createDataFrame(files, "path string, var_name string"),
        spark.createDataFrame(rules, "rule_id long, kind string, pattern string, target string, argument string"),
    )
    assert {tuple(r) for r in kept.collect()} == {files[2], files[4], files[5]}
