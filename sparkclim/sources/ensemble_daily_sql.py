"""Reference SQL (DuckDB dialect) for the clean daily ensemble table.

Copies of one run, variable, cell and day resolve as in the Spark ingest: a
non-missing value wins over a missing one, then the latest delivery
(``arg_max`` skips NULL values).

It states, in plain SQL over the archive tables, what
:func:`sparkclim.sources.ingest.ensemble_daily` computes, so that tests can
compare the two on small tables. The SQL is written independently of the
Spark plan: globs become ``LIKE`` patterns, and calendar dates are computed
with explicit day arithmetic.

``ENSEMBLE_DAILY_CTES`` ends with a CTE named ``daily``; other reference
queries build on it.
"""

# Unit labels the ingest accepts (value * scale + offset gives working units).
ACCEPTED_UNITS = ("K", "Kelvin", "degC", "degree_Celsius", "degrees C", "kg m-2 s-1", "mm", "mm/day",
                  "m s-1", "m/s", "W m-2", "%")
# Calendar labels the ingest accepts; a missing label counts as Gregorian.
ACCEPTED_CALENDARS = ("360_day", "noleap", "365_day", "standard", "gregorian", "proleptic_gregorian")


def _sql_list(values: tuple[str, ...]) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


ENSEMBLE_DAILY_CTES = f"""
WITH ens_runs AS (
    SELECT run_id FROM model_runs WHERE project = 'ens5' AND frequency = 'day'
),
listed AS (
    SELECT f.file_id, f.run_id, f.path, f.var_name, f.units, f.calendar, f.time_units
    FROM archive_files f JOIN ens_runs r ON f.run_id = r.run_id
),
globs AS (
    SELECT kind, target,
           replace(replace(replace(replace(pattern, '\\', '\\\\'), '%', '\\%'), '_', '\\_'), '*', '%') AS like_pattern
    FROM archive_rules WHERE kind IN ('exclude', 'restore')
),
counted AS (
    SELECT l.* FROM listed l
    WHERE NOT EXISTS (
        SELECT 1 FROM globs g
        WHERE g.kind = 'exclude' AND l.path LIKE g.like_pattern ESCAPE '\\'
          AND NOT EXISTS (
              SELECT 1 FROM globs h
              WHERE h.kind = 'restore' AND h.target = l.var_name AND l.path LIKE h.like_pattern ESCAPE '\\'
          )
    )
),
truncation AS (
    SELECT c.run_id, min(CAST(replace(trim(r.argument), '-', '') AS BIGINT)) AS cutoff
    FROM counted c JOIN archive_rules r
      ON r.kind = 'repair' AND r.target = 'truncate_after'
     AND regexp_matches(regexp_extract(c.path, '[^/]*$'), r.pattern)
    GROUP BY c.run_id
),
meta AS (
    SELECT file_id, run_id, var_name,
           CASE WHEN calendar = '360_day' THEN 360 WHEN calendar IN ('noleap', '365_day') THEN 365 ELSE 0 END AS cal,
           CAST(regexp_extract(time_units, 'since\\s+(-?\\d+)-(\\d+)-(\\d+)', 1) AS BIGINT) AS ey,
           CAST(regexp_extract(time_units, 'since\\s+(-?\\d+)-(\\d+)-(\\d+)', 2) AS BIGINT) AS em,
           CAST(regexp_extract(time_units, 'since\\s+(-?\\d+)-(\\d+)-(\\d+)', 3) AS BIGINT) AS ed,
           CASE WHEN units IN ('K', 'Kelvin') THEN -273.15 ELSE 0.0 END AS add_units,
           CASE WHEN units = 'kg m-2 s-1' THEN 86400.0 ELSE 1.0 END AS mul_units
    FROM counted
    WHERE units IN ({_sql_list(ACCEPTED_UNITS)})
      AND (calendar IS NULL OR calendar IN ({_sql_list(ACCEPTED_CALENDARS)}))
      AND regexp_matches(time_units, '^\\s*(days|hours|minutes|seconds)\\s+since\\s+-?\\d+-\\d+-\\d+')
),
vals AS (
    SELECT m.run_id, v.cell_id, m.var_name, m.cal, m.ey, m.em, m.ed, v.ingested_at,
           CAST(floor(v.time_value) AS BIGINT) AS k,
           CASE WHEN v.value IS NULL OR isnan(v.value) OR abs(v.value) >= 1e19 THEN NULL
                ELSE CAST(v.value AS DOUBLE) * m.mul_units + m.add_units END AS w
    FROM grid_values v JOIN meta m ON v.file_id = m.file_id
),
numbered AS (
    SELECT *,
           CASE WHEN cal = 360 THEN ey * 360 + (em - 1) * 30 + (ed - 1) + k
                WHEN cal = 365 THEN ey * 365 + [0, 31, 59, 90, 120, 151, 181, 212, 243, 273, 304, 334][em] + (ed - 1) + k
           END AS n,
           CASE WHEN cal = 0 THEN make_date(ey, em, ed) + CAST(k AS INTEGER) END AS gdate
    FROM vals
),
dated AS (
    SELECT run_id, cell_id, var_name, w, ingested_at,
           CAST(CASE WHEN cal = 0 THEN year(gdate) ELSE floor(n / cal) END AS INTEGER) AS year,
           CAST(CASE WHEN cal = 0 THEN month(gdate)
                     WHEN cal = 360 THEN floor((n - floor(n / 360) * 360) / 30) + 1
                     ELSE len(list_filter([31, 59, 90, 120, 151, 181, 212, 243, 273, 304, 334],
                                          lambda x: x <= n - floor(n / 365) * 365)) + 1 END AS INTEGER) AS month,
           CAST(CASE WHEN cal = 0 THEN day(gdate)
                     WHEN cal = 360 THEN (n - floor(n / 360) * 360) - floor((n - floor(n / 360) * 360) / 30) * 30 + 1
                     ELSE n - floor(n / 365) * 365
                          - [0, 31, 59, 90, 120, 151, 181, 212, 243, 273, 304, 334][
                                len(list_filter([31, 59, 90, 120, 151, 181, 212, 243, 273, 304, 334],
                                                lambda x: x <= n - floor(n / 365) * 365)) + 1] + 1 END AS INTEGER) AS day
    FROM numbered
),
daily AS (
    SELECT d.run_id, d.cell_id, d.year, d.month, d.day,
           arg_max(w, ingested_at) FILTER (WHERE var_name = 'tas') AS tas,
           arg_max(w, ingested_at) FILTER (WHERE var_name = 'tasmax') AS tasmax,
           arg_max(w, ingested_at) FILTER (WHERE var_name = 'tasmin') AS tasmin,
           arg_max(w, ingested_at) FILTER (WHERE var_name = 'pr') AS pr,
           arg_max(w, ingested_at) FILTER (WHERE var_name = 'sfcWind') AS sfcWind,
           arg_max(w, ingested_at) FILTER (WHERE var_name = 'sfcWindmax') AS sfcWindmax,
           arg_max(w, ingested_at) FILTER (WHERE var_name = 'rsds') AS rsds,
           arg_max(w, ingested_at) FILTER (WHERE var_name = 'hurs') AS hurs
    FROM dated d LEFT JOIN truncation t ON d.run_id = t.run_id
    WHERE t.cutoff IS NULL OR d.year * 10000 + d.month * 100 + d.day <= t.cutoff
    GROUP BY d.run_id, d.cell_id, d.year, d.month, d.day
)"""

ENSEMBLE_DAILY_SQL = ENSEMBLE_DAILY_CTES + "\nSELECT * FROM daily"

# Counted ensemble files the daily table leaves out, with the reasons.
REJECTED_ENSEMBLE_FILES_SQL = ENSEMBLE_DAILY_CTES + f"""
SELECT file_id, run_id, path, units, calendar, time_units,
       concat_ws(',',
           CASE WHEN units IS NULL OR units NOT IN ({_sql_list(ACCEPTED_UNITS)}) THEN 'units' END,
           CASE WHEN calendar IS NOT NULL AND calendar NOT IN ({_sql_list(ACCEPTED_CALENDARS)}) THEN 'calendar' END,
           CASE WHEN time_units IS NULL
                  OR NOT regexp_matches(time_units, '^\\s*(days|hours|minutes|seconds)\\s+since\\s+-?\\d+-\\d+-\\d+')
                THEN 'time_units' END) AS reason
FROM counted
WHERE file_id NOT IN (SELECT file_id FROM meta)"""

# Ensemble files dropped by the listing rules, with the exclude rules that match.
EXCLUDED_ENSEMBLE_FILES_SQL = ENSEMBLE_DAILY_CTES + """,
exclude_globs AS (
    SELECT rule_id,
           replace(replace(replace(replace(pattern, '\\', '\\\\'), '%', '\\%'), '_', '\\_'), '*', '%') AS like_pattern
    FROM archive_rules WHERE kind = 'exclude'
)
SELECT l.file_id, l.path, list_sort(list(DISTINCT e.rule_id)) AS rule_ids
FROM listed l JOIN exclude_globs e ON l.path LIKE e.like_pattern ESCAPE '\\'
WHERE l.file_id NOT IN (SELECT file_id FROM counted)
GROUP BY l.file_id, l.path"""
