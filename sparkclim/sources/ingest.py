"""Ingest jobs: decoded archive values to clean daily tables.

The value table holds one row per file, grid cell and time step. Each job
joins it to the (small) per-file metadata, decodes time in the file's
calendar, cleans missing and fill values, converts to working units and
aggregates to one row per run, cell and day. Per-file work (parsing time
units, choosing unit conversions, applying listing rules) runs on the file
table, never per value.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkclim.functions import calendars as cal
from sparkclim.functions import units as U
from sparkclim.operators.series import base_runs
from sparkclim.session import small
from sparkclim.sources.listing import counted_files, listing_matches, rule_list, run_cutoffs
from sparkclim.sources.tables import Archive

# Variable codes of the daily table, in column order.
DAILY_VARIABLES = ["tas", "tasmax", "tasmin", "pr", "sfcWind", "sfcWindmax", "rsds", "hurs"]
DAILY_KEYS = ["run_id", "cell_id", "year", "month", "day"]

# Daily resampling of sub-daily values per variable code.
SUBDAILY_REDUCERS = {"tas": "mean", "tasmax": "max", "tasmin": "min", "pr": "sum", "sfcWind": "mean"}
# Other names under which sub-daily files hold a variable.
SUBDAILY_NAMES = {"tas": ["T_2M"], "tasmax": ["T_2M"], "tasmin": ["T_2M"]}


def file_metadata(files: DataFrame, strict_calendar: bool = True) -> DataFrame:
    """Per-file decoding and conversion fields.

    Adds the calendar rule, the parsed time axis, the unit conversion and
    ``accepted``: false for a file whose units, calendar or time units are
    unknown.
    """
    kind = cal.calendar_kind(F.col("calendar"), strict=strict_calendar)
    return (
        files.withColumn("kind", kind)
        .withColumn("axis", cal.time_axis(F.col("time_units"), F.col("kind")))
        .withColumn("scale", U.unit_scale(F.col("units")))
        .withColumn("offset", U.unit_offset(F.col("units")))
        .withColumn(
            "accepted",
            F.col("kind").isNotNull()
            & F.col("scale").isNotNull()
            & F.col("axis.unit_seconds").isNotNull()
            & F.col("axis.epoch_dn").isNotNull(),
        )
    )


def run_files(archive: Archive, project: str | None, frequency: str | None,
              domain: str | None = None) -> DataFrame:
    """Files tied to runs of the given project, frequency and domain."""
    runs = archive.model_runs
    if project is not None:
        runs = runs.filter(F.col("project") == project)
    if frequency is not None:
        runs = runs.filter(F.col("frequency") == frequency)
    if domain is not None:
        runs = runs.filter(F.col("domain") == domain)
    return archive.archive_files.join(runs.select("run_id"), "run_id")


def ensemble_files(archive: Archive, project: str = "ens5", frequency: str = "day") -> DataFrame:
    """Counted files of the ensemble runs, with decoding metadata."""
    files = counted_files(run_files(archive, project, frequency), archive.archive_rules)
    return file_metadata(files)


def rejected_files(archive: Archive, project: str = "ens5", frequency: str = "day") -> DataFrame:
    """Counted ensemble files that cannot be read: unknown units, calendar or
    time units. The daily table leaves them out."""
    meta = ensemble_files(archive, project, frequency)
    return meta.filter(~F.col("accepted")).select(
        "file_id", "run_id", "path", "units", "calendar", "time_units",
        F.concat_ws(
            ",",
            F.when(F.col("scale").isNull(), F.lit("units")),
            F.when(F.col("kind").isNull(), F.lit("calendar")),
            F.when(
                F.col("axis.unit_seconds").isNull() | (F.col("kind").isNotNull() & F.col("axis.epoch_dn").isNull()),
                F.lit("time_units"),
            ),
        ).alias("reason"),
    )


def excluded_files(archive: Archive, project: str = "ens5", frequency: str = "day") -> DataFrame:
    """Ensemble files dropped by the listing rules, with the rules that drop them."""
    files = run_files(archive, project, frequency)
    m = listing_matches(files, archive.archive_rules)
    return (
        m.filter((F.col("kind") == "exclude") & ~F.col("kept"))
        .groupBy("file_id", "path")
        .agg(F.array_sort(F.collect_set("rule_id")).alias("rule_ids"))
    )


def delivery_order(w: Column, ingested_at: Column) -> Column:
    """Preference among copies of one value: the later delivery wins.
    ``max_by`` passes over copies without an order, so a missing value is
    chosen only where there is no other. The time stays as it is stored,
    because converting it costs more than the rest of a value's decoding."""
    return F.when(w.isNotNull(), ingested_at)


def ensemble_file_metadata(archive: Archive, project: str = "ens5", frequency: str = "day") -> DataFrame:
    """Counted, readable files of the ensemble runs with what decoding needs:
    calendar rule, epoch day number, unit scale and offset, and the run's
    truncation cutoff (integer YYYYMMDD, NULL for none), also as the day number
    ``last_dn`` in the file's calendar.

    The listing rules are read once and compiled into the filter, so this
    small plan has a single exchange (the per-run cutoff)."""
    rules = rule_list(archive.archive_rules)
    files = counted_files(run_files(archive, project, frequency), rules)
    meta = file_metadata(files).filter(F.col("accepted"))
    cutoffs = run_cutoffs(files, rules)
    return meta.join(F.broadcast(cutoffs), "run_id", "left").select(
        "file_id", "run_id", "var_name", variable_code(F.col("var_name")).alias("var_code"),
        "kind", "scale", "offset", F.col("axis.epoch_dn").alias("epoch_dn"), "cutoff",
        F.when(F.col("cutoff").isNotNull(), cal.last_day_number(F.col("cutoff"), F.col("kind"))).alias("last_dn"),
    )


def variable_code(var_name: Column) -> Column:
    """Position of a variable in :data:`DAILY_VARIABLES` (NULL for others).
    Value rows carry this small integer instead of the name."""
    code = None
    for i, name in enumerate(DAILY_VARIABLES):
        code = F.when(var_name == name, F.lit(i)) if code is None else code.when(var_name == name, F.lit(i))
    return code


def ensemble_daily(archive: Archive, project: str = "ens5", frequency: str = "day",
                   values: DataFrame | None = None, series_groups: bool = False) -> DataFrame:
    """One row per run, cell and day of the ensemble, one column per variable.

    Values are in working units (degC, mm, m/s, W/m2, %). Repeated rows of a
    file, cell and time step are one value: a non-missing copy wins over a
    missing one, then the latest delivery. Runs with a firing
    ``truncate_after`` repair lose the days after its cutoff.

    With ``series_groups`` the rows also carry ``base_run_id`` (the run's
    historical run) and ``group_run_id`` (that run, or the run itself), and
    the daily rows come out hash-partitioned by ``(group_run_id, cell_id)``.
    Every later step of an indicator plan (series windows, yearly and series
    aggregates, the baseline lookup) groups by a superset of those columns,
    so it adds no exchange: the whole plan, ingest included, shuffles value
    rows twice (see :func:`daily_from_values`).
    """
    meta = ensemble_file_metadata(archive, project, frequency)
    group_keys: list[str] = []
    if series_groups:
        groups = base_runs(archive.model_runs)
        meta = meta.join(groups, "run_id", "left").withColumn(
            "group_run_id", F.coalesce(F.col("base_run_id"), F.col("run_id"))
        ).drop("base_run_id")
        group_keys = ["group_run_id"]
    gv = archive.grid_values if values is None else values
    v = gv.select("file_id", "cell_id", "time_value", "value", "ingested_at").join(
        small(meta, archive.archive_files), "file_id"
    )
    daily = daily_from_values(v, group_keys)
    if series_groups:
        # A broadcast join of the small run table keeps the partitioning.
        daily = daily.join(F.broadcast(groups), "run_id", "left").select(
            "group_run_id", "base_run_id", *DAILY_KEYS, *DAILY_VARIABLES
        )
    return daily


def daily_from_values(v: DataFrame, group_keys: list[str] | None = None) -> DataFrame:
    """Pivot decoded value rows (joined to file metadata) into daily rows.

    ``group_keys`` are per-run columns carried into the output. Per run,
    cell, day and variable one value is kept: a non-missing copy wins, then
    the latest delivery. That choice is made first, in an aggregate whose
    partial step runs before its shuffle, so repeated copies collapse where
    they are read and a hot group of copies never reaches one task whole.
    The surviving values are then hash-partitioned by
    ``(group_run_id, cell_id)`` (or ``(run_id, cell_id)``) and spread into
    one column per variable inside those partitions, which later series
    windows reuse.
    """
    return daily_from_copies(dated_values(v, group_keys), group_keys)


def dated_values(v: DataFrame, group_keys: list[str] | None = None) -> DataFrame:
    """Value rows joined to file metadata as run, cell, day, ``var_code``, ``w`` in working units and ``order``,
    by which copies are preferred; days after a run's cutoff are left out.

    The day number is computed in its own projection so that the calendar
    arithmetic reads a column instead of repeating the expression.
    """
    group_keys = list(group_keys or [])
    if "var_code" not in v.columns:
        v = v.withColumn("var_code", variable_code(F.col("var_name")))
    staged = v.select(
        *group_keys, "run_id", "cell_id", "var_code", "kind", "ingested_at", "last_dn",
        (F.col("epoch_dn") + F.floor(F.col("time_value"))).cast("long").alias("dn"),
        U.to_working(F.col("value"), F.col("scale"), F.col("offset")).alias("w"),
    )
    date = cal.date_of_day_number(F.col("dn"), F.col("kind"))
    return staged.filter(F.col("last_dn").isNull() | (F.col("dn") <= F.col("last_dn"))).select(
        *group_keys, "run_id", "cell_id",
        date["year"].alias("year"), date["month"].alias("month"), date["day"].alias("day"),
        "var_code", "w", delivery_order(F.col("w"), F.col("ingested_at")).alias("order"),
    )


def daily_from_copies(rows: DataFrame, group_keys: list[str] | None = None) -> DataFrame:
    """Daily rows from :func:`dated_values`: the preferred copy of each value, one column per variable."""
    group_keys = list(group_keys or [])
    keys = [*group_keys, *DAILY_KEYS]
    cluster = ["group_run_id", "cell_id"] if "group_run_id" in group_keys else ["run_id", "cell_id"]
    chosen = rows.groupBy(*keys, "var_code").agg(F.max_by(F.col("w"), F.col("order")).alias("w"))
    return chosen.repartition(*cluster).groupBy(*keys).agg(
        *[F.max(F.when(F.col("var_code") == i, F.col("w"))).alias(name) for i, name in enumerate(DAILY_VARIABLES)]
    )


def write_daily_table(daily: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a daily table as Parquet partitioned by run.

    Rows are dealt to tasks by run, and Spark splits large runs and merges small
    ones by the sizes it has just shuffled; each file is sorted by cell and day.
    Overwrite replaces only the runs being written (dynamic partition
    overwrite), so rerunning after a failure does not duplicate days.
    """
    (
        daily.hint("rebalance", "run_id")
        .sortWithinPartitions("run_id", "cell_id", "year", "month", "day")
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(path)
    )


def to_daily_columns(daily: DataFrame) -> DataFrame:
    """The daily table's columns, with NULL for variables a product lacks
    (the urban and observed products hold temperature only)."""
    return daily.select(
        *DAILY_KEYS,
        *[(F.col(v) if v in daily.columns else F.lit(None)).cast("double").alias(v) for v in DAILY_VARIABLES],
    )


def append_daily(daily: DataFrame, path: str) -> None:
    """Add days to a stored daily table.

    Stored days of the same runs stay, unless ``daily`` holds them too: then
    the new row counts. So appending again after a stop doesn't duplicate days. Only
    the folders of these runs are replaced, after all rows have been written.
    """
    new = to_daily_columns(daily)
    try:
        stored = to_daily_columns(read_daily_table(daily.sparkSession, path))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return write_daily_table(new, path)
    earlier = stored.join(new.select("run_id").distinct(), "run_id", "left_semi").join(new.select(*DAILY_KEYS), DAILY_KEYS, "left_anti")
    write_daily_table(new.unionByName(earlier.select(*new.columns)), path)


def write_regridded(daily: DataFrame, mapping: DataFrame, path: str) -> None:
    """Write regridded daily rows (partitioned by run) and the cell mapping
    they were made with as a side table under ``<path>/_cell_map``."""
    write_daily_table(daily, f"{path.rstrip('/')}/daily")
    mapping.repartition(1).write.mode("overwrite").parquet(f"{path.rstrip('/')}/_cell_map")


def read_daily_table(spark, path: str) -> DataFrame:
    """Read a daily table written by :func:`write_daily_table`."""
    df = spark.read.parquet(path)
    return df.select(*DAILY_KEYS, *[c for c in df.columns if c not in DAILY_KEYS])


# ---------------------------------------------------------------------------
# Sub-daily products


def _dedup_steps(v: DataFrame) -> DataFrame:
    """One value per file, cell and time step (latest delivery wins)."""
    # The axis fields depend on the file only; grouping by them carries them.
    return v.groupBy(
        "run_id", "file_id", "cell_id", "time_value", "kind", "unit_seconds", "epoch_dn", "epoch_sod"
    ).agg(F.max_by(F.col("w"), delivery_order(F.col("w"), F.col("ingested_at"))).alias("w"))


def subdaily_daily(archive: Archive, variable: str = "tas", frequency: str = "3hr",
                   values: DataFrame | None = None) -> DataFrame:
    """Bin a sub-daily product to days: one row per run, cell and day.

    Days run from the first to the last day of each file's steps, for every
    cell of the file; a day without any value is NULL. The reducer follows the
    variable: mean for ``tas`` and ``sfcWind``, max for ``tasmax``, min for
    ``tasmin``, sum for ``pr`` (NULL when the day has no value). Files of other
    variables don't count.
    """
    if variable not in SUBDAILY_REDUCERS:
        raise ValueError(f"unknown variable code {variable!r}; expected one of {sorted(SUBDAILY_REDUCERS)}")
    files = run_files(archive, None, frequency).filter(F.col("var_name").isin(variable, *SUBDAILY_NAMES.get(variable, [])))
    meta = file_metadata(files, strict_calendar=False).filter(
        F.col("axis.unit_seconds").isNotNull() & F.col("axis.epoch_dn").isNotNull()
    ).select(
        "file_id", "run_id", "kind", F.coalesce(F.col("scale"), F.lit(1.0)).alias("scale"),
        F.coalesce(F.col("offset"), F.lit(0.0)).alias("offset"),
        F.col("axis.unit_seconds").alias("unit_seconds"), F.col("axis.epoch_dn").alias("epoch_dn"),
        F.col("axis.epoch_sod").alias("epoch_sod"),
    )
    gv = archive.grid_values if values is None else values
    v = gv.join(small(meta, archive.archive_files), "file_id").select(
        "run_id", "file_id", "cell_id", "time_value", "ingested_at", "kind", "unit_seconds", "epoch_dn", "epoch_sod",
        U.to_working(F.col("value"), F.col("scale"), F.col("offset")).alias("w"),
    )
    steps = _dedup_steps(v)
    t = cal.decode_offset(F.col("time_value"), F.col("unit_seconds"), F.col("epoch_dn"), F.col("epoch_sod"), F.col("kind"))
    steps = steps.select("run_id", "file_id", "cell_id", "kind", "w", t["dn"].alias("dn"))
    # Skeleton of every day in each file's span for each of its cells, so that
    # days without rows appear with a NULL value.
    span = steps.groupBy("file_id").agg(F.min("dn").alias("first_dn"), F.max("dn").alias("last_dn"))
    cells = steps.select("run_id", "file_id", "cell_id", "kind").distinct()
    skeleton = cells.join(small(span, archive.archive_files), "file_id").select(
        "run_id", "cell_id", "kind",
        F.explode(F.sequence(F.col("first_dn"), F.col("last_dn"))).alias("dn"),
        F.lit(None).cast("double").alias("w"),
    )
    allrows = steps.select("run_id", "cell_id", "kind", "dn", "w").unionByName(skeleton)
    reducer = SUBDAILY_REDUCERS[variable]
    w = F.col("w")
    agg = {
        "mean": F.avg(w),
        "max": F.max(w),
        "min": F.min(w),
        "sum": F.when(F.count(w) > 0, F.sum(w)),
    }[reducer]
    daily = allrows.groupBy("run_id", "cell_id", "dn", "kind").agg(agg.alias(variable))
    date = cal.date_of_day_number(F.col("dn"), F.col("kind"))
    return daily.select(
        "run_id", "cell_id", date["year"].alias("year"), date["month"].alias("month"),
        date["day"].alias("day"), F.col(variable).cast("double").alias(variable),
    )


# ---------------------------------------------------------------------------
# Observed product on its own grid


def observed_daily(archive: Archive, domain: str = "OBS-25") -> DataFrame:
    """Observed daily values on the observation grid: one row per run, cell
    and day, degC, repeated rows counted once. Observed days are Gregorian,
    whatever calendar a file names."""
    files = run_files(archive, None, None, domain=domain).withColumn("calendar", F.lit(cal.CAL_GREGORIAN))
    meta = file_metadata(files).filter(F.col("axis.epoch_dn").isNotNull()).select(
        "file_id", "run_id", "kind", F.col("axis.epoch_dn").alias("epoch_dn"),
        F.coalesce(F.col("scale"), F.lit(1.0)).alias("scale"), F.coalesce(F.col("offset"), F.lit(0.0)).alias("offset"),
    )
    v = archive.grid_values.join(small(meta, archive.archive_files), "file_id")
    d = cal.decode_days(F.col("time_value"), F.col("epoch_dn"), F.lit(cal.CAL_GREGORIAN))
    rows = v.select(
        "run_id", "cell_id", d["year"].alias("year"), d["month"].alias("month"), d["day"].alias("day"),
        U.to_working(F.col("value"), F.col("scale"), F.col("offset")).alias("w"),
        "ingested_at",
    )
    return rows.groupBy(*DAILY_KEYS).agg(
        F.max_by("w", delivery_order(F.col("w"), F.col("ingested_at"))).alias("tas")
    )
