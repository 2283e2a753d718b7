"""Archive listing rules: exclusions, add-backs and file-name repairs.

Rules are a small table. ``exclude`` and ``restore`` rules carry a glob on the
full path; a restore rule names the variable it gives back. ``repair`` rules
carry a regular expression searched in the base name of a run's files, and
the repair action (``target``) with its ``argument``.

Rules are configuration, like the indicator catalog: they are read once on
the driver and compiled into column expressions (one pattern for all exclude
rules and one for each restored variable). Deciding whether a file counts is then a row-level
``filter``, and listing which rules match a file is a generator over the
file rows: the file listing is never joined with the rules, never paired
with all of them, and never shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkclim.functions.globs import base_name, glob_regex_text

RULE_COLUMNS = ["rule_id", "kind", "pattern", "target", "argument"]


def rule_list(rules: DataFrame | list[dict]) -> list[dict]:
    """The rules as plain dictionaries, read once."""
    if isinstance(rules, list):
        return rules
    return [r.asDict() for r in rules.select(*RULE_COLUMNS).collect()]


def _globs(rules: list[dict]) -> list[dict]:
    return [r for r in rules if r["kind"] in ("exclude", "restore") and r["pattern"] is not None]


def _matches_any(path: Column, globs: list[dict]) -> Column:
    """True when one of the globs matches ``path``."""
    if not globs:
        return F.lit(False)
    return path.rlike("|".join(f"(?:{glob_regex_text(r['pattern'])})" for r in globs))


def _restored(path: Column, list_col: Column, globs: list[dict]) -> Column:
    """True when a restore glob for ``list_col`` matches ``path``."""
    by_target: dict[str, list[dict]] = {}
    for r in globs:
        if r["kind"] == "restore" and r["target"] is not None:
            by_target.setdefault(r["target"], []).append(r)
    restored = F.lit(False)
    for target, own in by_target.items():
        restored = restored | (_matches_any(path, own) & (list_col == F.lit(target)))
    return F.coalesce(restored, F.lit(False))


def dropped_by_rules(path: Column, list_col: Column, rules: list[dict]) -> Column:
    """True when an exclude glob matches ``path`` and no restore glob for
    ``list_col`` does."""
    globs = _globs(rules)
    excluded = _matches_any(path, [r for r in globs if r["kind"] == "exclude"])
    return F.coalesce(excluded & ~_restored(path, list_col, globs), F.lit(False))


def counted_files(files: DataFrame, rules: DataFrame | list[dict]) -> DataFrame:
    """Files that survive the listing rules (restore compared with ``var_name``)."""
    return files.filter(~dropped_by_rules(F.col("path"), F.col("var_name"), rule_list(rules)))


def listing_matches(files: DataFrame, rules: DataFrame | list[dict], list_col: Column | None = None) -> DataFrame:
    """One row per file and exclude/restore rule whose glob matches its path.

    ``list_col`` is the variable a restore must name (by default the file's
    ``var_name``). ``kept`` is false for an exclude match unless a restore rule
    for that variable also matches, and true for a restore match exactly when
    it names the variable.
    """
    list_col = F.col("var_name") if list_col is None else list_col
    globs = _globs(rule_list(rules))
    schema = "file_id long, path string, _list string, rule_id long, kind string, kept boolean"
    if not globs:
        return files.sparkSession.createDataFrame([], schema)
    path = F.col("path")
    entries = F.array(*[
        F.struct(
            F.lit(r["rule_id"]).cast("long").alias("rule_id"),
            F.lit(r["kind"]).alias("kind"),
            F.lit(r["target"]).cast("string").alias("target"),
            path.rlike(glob_regex_text(r["pattern"])).alias("hit"),
        )
        for r in globs
    ])
    m = files.select(
        "file_id", "path", list_col.alias("_list"),
        _restored(path, list_col, globs).alias("_restored"),
        F.inline(F.filter(entries, lambda e: F.coalesce(e["hit"], F.lit(False)))),
    )
    return m.select(
        "file_id", "path", "_list", "rule_id", "kind",
        F.when(F.col("kind") == "exclude", F.col("_restored"))
        .otherwise(F.coalesce(F.col("target") == F.col("_list"), F.lit(False)))
        .alias("kept"),
    )


def _repairs(rules: list[dict], action: str | None = None) -> list[dict]:
    return [r for r in rules if r["kind"] == "repair" and r["pattern"] and (action is None or r["target"] == action)]


def repair_flags(runs: DataFrame, files: DataFrame, rules: DataFrame | list[dict]) -> DataFrame:
    """One row per run and repair rule, with whether the rule fires for it:
    its regular expression is found in the base name of at least one of the
    run's files. One match repairs the whole run.

    Each file row tests every repair pattern (a generator, not a join), one
    aggregate per run collects the hits, and each run row lists the rules.
    """
    repairs = _repairs(rule_list(rules))
    schema = "run_id long, rule_id long, action string, argument string, fires boolean"
    if not repairs:
        return runs.sparkSession.createDataFrame([], schema)
    base = base_name(F.col("path"))
    hits = F.array(*[
        F.struct(F.lit(r["rule_id"]).cast("long").alias("rule_id"), base.rlike(r["pattern"]).alias("hit"))
        for r in repairs
    ])
    fired = (
        files.filter(F.col("run_id").isNotNull())
        .select("run_id", F.inline(hits))
        .groupBy("run_id", "rule_id")
        .agg(F.max(F.coalesce(F.col("hit"), F.lit(False)).cast("int")).alias("_fires"))
    )
    listed = F.array(*[
        F.struct(
            F.lit(r["rule_id"]).cast("long").alias("rule_id"),
            F.lit(r["target"]).cast("string").alias("action"),
            F.lit(r["argument"]).cast("string").alias("argument"),
        )
        for r in repairs
    ])
    grid = runs.select("run_id", F.inline(listed))
    return grid.join(fired, ["run_id", "rule_id"], "left").select(
        "run_id", "rule_id", "action", "argument", F.coalesce(F.col("_fires") == 1, F.lit(False)).alias("fires")
    )


def run_cutoffs(files: DataFrame, rules: DataFrame | list[dict]) -> DataFrame:
    """Per run, the earliest cutoff (integer YYYYMMDD) of a ``truncate_after``
    repair whose regular expression is found in the base name of one of the
    run's files; runs without one are absent."""
    base = base_name(F.col("path"))
    candidate = None
    for r in _repairs(rule_list(rules), "truncate_after"):
        if not r["argument"]:
            continue
        cutoff = F.lit(int(r["argument"].strip().replace("-", "")))
        c = F.when(base.rlike(r["pattern"]), cutoff)
        candidate = c if candidate is None else F.least(candidate, c)
    if candidate is None:
        return files.sparkSession.createDataFrame([], "run_id long, cutoff long")
    return (
        files.filter(F.col("run_id").isNotNull())
        .select("run_id", candidate.alias("cutoff"))
        .filter(F.col("cutoff").isNotNull())
        .groupBy("run_id")
        .agg(F.min("cutoff").alias("cutoff"))
    )
