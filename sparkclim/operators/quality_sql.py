"""Reference SQL (DuckDB dialect) for the archive checks and the spatial and
sub-daily products: time decoding, duplicate and coverage reports, the
nearest-cell map, the regridded observations and the urban daily tables.

The nearest-cell map is stated here as a brute-force comparison of every
pair of cells, which is only meant for the small test grids; the Spark side
never forms all pairs.
"""

# Per-file calendar and time axis: unit seconds, epoch date and epoch second of day.
FILE_AXES_CTE = """axes AS (
    SELECT file_id, run_id, var_name,
           CASE WHEN calendar = '360_day' THEN 360 WHEN calendar IN ('noleap', '365_day') THEN 365 ELSE 0 END AS cal,
           CASE regexp_extract(time_units, '^\\s*(\\w+)\\s+since', 1)
                WHEN 'days' THEN 86400 WHEN 'hours' THEN 3600 WHEN 'minutes' THEN 60 WHEN 'seconds' THEN 1 END AS unit_s,
           CAST(regexp_extract(time_units, 'since\\s+(-?\\d+)-(\\d+)-(\\d+)', 1) AS BIGINT) AS ey,
           CAST(regexp_extract(time_units, 'since\\s+(-?\\d+)-(\\d+)-(\\d+)', 2) AS BIGINT) AS em,
           CAST(regexp_extract(time_units, 'since\\s+(-?\\d+)-(\\d+)-(\\d+)', 3) AS BIGINT) AS ed,
           coalesce(CAST(nullif(regexp_extract(time_units, 'since\\s+\\S+[ T](\\d+):(\\d+)', 1), '') AS BIGINT), 0) * 3600
             + coalesce(CAST(nullif(regexp_extract(time_units, 'since\\s+\\S+[ T](\\d+):(\\d+)', 2), '') AS BIGINT), 0) * 60
             AS epoch_sod
    FROM archive_files
)"""

# Decoded steps: seconds from the epoch's midnight split into whole days and hour.
DECODED_CTE = """steps AS (
    SELECT v.file_id, v.cell_id, v.time_value, v.value, v.ingested_at, a.run_id, a.var_name, a.cal,
           a.ey, a.em, a.ed,
           floor(round(a.epoch_sod + v.time_value * a.unit_s, 6) / 86400) AS k,
           round(a.epoch_sod + v.time_value * a.unit_s, 6)
             - floor(round(a.epoch_sod + v.time_value * a.unit_s, 6) / 86400) * 86400 AS sod
    FROM grid_values v LEFT JOIN axes a ON a.file_id = v.file_id
),
numbered AS (
    SELECT *,
           CASE WHEN cal = 360 THEN ey * 360 + (em - 1) * 30 + (ed - 1) + k
                WHEN cal = 365 THEN ey * 365 + [0, 31, 59, 90, 120, 151, 181, 212, 243, 273, 304, 334][em] + (ed - 1) + k
                ELSE date_diff('day', DATE '1970-01-01', make_date(ey, em, ed)) + k END AS dn
    FROM steps
),
decoded AS (
    SELECT *,
           CAST(CASE WHEN cal = 360 THEN floor(dn / 360) WHEN cal = 365 THEN floor(dn / 365)
                     ELSE year(DATE '1970-01-01' + CAST(dn AS INTEGER)) END AS INTEGER) AS year,
           CAST(CASE WHEN cal = 360 THEN floor((dn - floor(dn / 360) * 360) / 30) + 1
                     WHEN cal = 365 THEN len(list_filter([31, 59, 90, 120, 151, 181, 212, 243, 273, 304, 334],
                                                         lambda x: x <= dn - floor(dn / 365) * 365)) + 1
                     ELSE month(DATE '1970-01-01' + CAST(dn AS INTEGER)) END AS INTEGER) AS month,
           CAST(CASE WHEN cal = 360 THEN dn - floor(dn / 30) * 30 + 1
                     WHEN cal = 365 THEN dn - floor(dn / 365) * 365
                          - [0, 31, 59, 90, 120, 151, 181, 212, 243, 273, 304, 334][
                                len(list_filter([31, 59, 90, 120, 151, 181, 212, 243, 273, 304, 334],
                                                lambda x: x <= dn - floor(dn / 365) * 365)) + 1] + 1
                     ELSE day(DATE '1970-01-01' + CAST(dn AS INTEGER)) END AS INTEGER) AS day,
           CAST(floor(sod / 3600) AS INTEGER) AS hour,
           CASE WHEN value IS NULL OR isnan(value) OR abs(value) >= 1e19 THEN NULL ELSE CAST(value AS DOUBLE) END AS clean
    FROM numbered
)"""

DECODE_TIME_AXIS_SQL = f"""WITH {FILE_AXES_CTE}, {DECODED_CTE}
SELECT DISTINCT file_id, time_value, year, month, day, hour FROM decoded"""

TIME_DUPLICATE_REPORT_SQL = f"""WITH {FILE_AXES_CTE}, {DECODED_CTE}
SELECT run_id, var_name, cell_id, year, month, day, count(*) AS n_rows, count(DISTINCT file_id) AS n_files,
       count(DISTINCT clean) AS n_values
FROM decoded WHERE run_id IS NOT NULL AND dn IS NOT NULL
GROUP BY run_id, var_name, cell_id, year, month, day HAVING count(*) > 1"""

RUN_FILE_COVERAGE_SQL = f"""WITH {FILE_AXES_CTE}, {DECODED_CTE},
file_days AS (
    SELECT DISTINCT run_id, var_name, file_id, dn, year, month, day FROM decoded WHERE run_id IS NOT NULL
),
groups AS (
    SELECT run_id, var_name, count(DISTINCT file_id) AS n_files FROM file_days GROUP BY run_id, var_name
),
days AS (
    SELECT run_id, var_name, dn, year, month, day, count(*) AS nf
    FROM file_days WHERE dn IS NOT NULL GROUP BY ALL
),
per_run AS (
    SELECT run_id, var_name,
           printf('%04d-%02d-%02d', arg_min(year, dn), arg_min(month, dn), arg_min(day, dn)) AS first_day,
           printf('%04d-%02d-%02d', arg_max(year, dn), arg_max(month, dn), arg_max(day, dn)) AS last_day,
           count(*) AS n_days,
           CAST(max(dn) - min(dn) + 1 - count(*) AS BIGINT) AS gap_days,
           count(CASE WHEN nf > 1 THEN 1 END) AS shared_days
    FROM days GROUP BY run_id, var_name
)
SELECT g.run_id, g.var_name, g.n_files, p.first_day, p.last_day, coalesce(p.n_days, 0) AS n_days, p.gap_days,
       coalesce(p.shared_days, 0) AS shared_days
FROM groups g LEFT JOIN per_run p ON p.run_id = g.run_id AND p.var_name IS NOT DISTINCT FROM g.var_name"""

# Haversine distance in km between cell centres on a sphere of radius 6371 km.
NEAREST_CELL_MAP_SQL = """WITH pairs AS (
    SELECT d.cell_id, s.cell_id AS obs_cell_id,
           2 * 6371.0 * asin(sqrt(least(1.0,
               sin(radians(s.lat - d.lat) / 2) ^ 2
               + cos(radians(d.lat)) * cos(radians(s.lat)) * sin(radians(s.lon - d.lon) / 2) ^ 2))) AS distance_km
    FROM grid_cells d, grid_cells s WHERE d.grid_name = 'neu12' AND s.grid_name = 'obs25'
)
SELECT cell_id, arg_min(obs_cell_id, (distance_km, obs_cell_id)) AS obs_cell_id, min(distance_km) AS distance_km
FROM pairs GROUP BY cell_id"""

INGEST_OBSERVED_REGRIDDED_SQL = f"""WITH obs_files AS (
    SELECT f.file_id, f.run_id,
           CAST(regexp_extract(f.time_units, 'since\\s+(-?\\d+)-(\\d+)-(\\d+)', 1) AS INTEGER) AS ey,
           CAST(regexp_extract(f.time_units, 'since\\s+(-?\\d+)-(\\d+)-(\\d+)', 2) AS INTEGER) AS em,
           CAST(regexp_extract(f.time_units, 'since\\s+(-?\\d+)-(\\d+)-(\\d+)', 3) AS INTEGER) AS ed
    FROM archive_files f JOIN model_runs r ON r.run_id = f.run_id WHERE r.domain = 'OBS-25'
),
obs_days AS (
    SELECT o.run_id, v.cell_id AS obs_cell_id,
           make_date(o.ey, o.em, o.ed) + CAST(floor(v.time_value) AS INTEGER) AS dt,
           arg_max(CASE WHEN v.value IS NULL OR isnan(v.value) OR abs(v.value) >= 1e19 THEN NULL
                        ELSE CAST(v.value AS DOUBLE) END, v.ingested_at) AS tas
    FROM grid_values v JOIN obs_files o ON o.file_id = v.file_id
    GROUP BY ALL
),
mapping AS ({NEAREST_CELL_MAP_SQL})
SELECT o.run_id, m.cell_id, o.obs_cell_id, CAST(year(o.dt) AS INTEGER) AS year, CAST(month(o.dt) AS INTEGER) AS month,
       CAST(day(o.dt) AS INTEGER) AS day, o.tas
FROM obs_days o JOIN mapping m ON m.obs_cell_id = o.obs_cell_id"""


def _urban_daily(reducer: str, column: str) -> str:
    return f"""WITH urban_files AS (
    SELECT f.file_id, f.run_id,
           CAST(regexp_extract(f.time_units, 'since\\s+(-?\\d+)-(\\d+)-(\\d+)', 1) AS INTEGER) AS ey,
           CAST(regexp_extract(f.time_units, 'since\\s+(-?\\d+)-(\\d+)-(\\d+)', 2) AS INTEGER) AS em,
           CAST(regexp_extract(f.time_units, 'since\\s+(-?\\d+)-(\\d+)-(\\d+)', 3) AS INTEGER) AS ed
    FROM archive_files f JOIN model_runs r ON r.run_id = f.run_id WHERE r.frequency = '3hr'
),
stamped AS (
    SELECT u.run_id, v.file_id, v.cell_id, v.time_value,
           CAST(make_timestamp(u.ey, u.em, u.ed, 0, 0, 0) + to_microseconds(CAST(round(v.time_value * 3600e6) AS BIGINT)) AS DATE) AS dt,
           arg_max(CASE WHEN v.value IS NULL OR isnan(v.value) OR abs(v.value) >= 1e19 THEN NULL
                        ELSE CAST(v.value AS DOUBLE) END, v.ingested_at) AS w
    FROM grid_values v JOIN urban_files u ON u.file_id = v.file_id
    GROUP BY ALL
),
spans AS (
    SELECT file_id, min(dt) AS first_dt, max(dt) AS last_dt FROM stamped GROUP BY file_id
),
skeleton AS (
    SELECT DISTINCT c.run_id, c.cell_id, CAST(unnest(generate_series(s.first_dt, s.last_dt, INTERVAL 1 DAY)) AS DATE) AS dt
    FROM (SELECT DISTINCT run_id, file_id, cell_id FROM stamped) c JOIN spans s ON s.file_id = c.file_id
)
SELECT k.run_id, k.cell_id, CAST(year(k.dt) AS INTEGER) AS year, CAST(month(k.dt) AS INTEGER) AS month,
       CAST(day(k.dt) AS INTEGER) AS day, CAST({reducer}(t.w) AS DOUBLE) AS {column}
FROM skeleton k LEFT JOIN stamped t ON t.run_id = k.run_id AND t.cell_id = k.cell_id AND t.dt = k.dt
GROUP BY k.run_id, k.cell_id, k.dt"""


INGEST_URBAN_SUBDAILY_SQL = _urban_daily("avg", "tas")
URBAN_DAILY_MAX_SQL = _urban_daily("max", "tasmax")

COMBINE_FILES_STRICT_SQL = f"""WITH {FILE_AXES_CTE}, {DECODED_CTE},
held AS (SELECT * FROM decoded WHERE run_id IS NOT NULL AND var_name IS NOT NULL),
files AS (SELECT run_id, var_name, file_id, list_sort(list(DISTINCT cell_id)) AS cells, bool_or(dn IS NULL) AS unread
          FROM held GROUP BY run_id, var_name, file_id),
sets AS (SELECT run_id, var_name, count(DISTINCT cells) = 1 AND NOT bool_or(unread) AS fits FROM files GROUP BY run_id, var_name),
joined AS (SELECT run_id, var_name, cell_id, year, month, day, hour, count(DISTINCT clean) AS n, max(clean) AS value
          FROM held GROUP BY run_id, var_name, cell_id, year, month, day, hour)
SELECT s.run_id, s.var_name, cell_id, year, month, day, hour, value
FROM joined s JOIN sets USING (run_id, var_name)
WHERE fits AND NOT EXISTS (SELECT 1 FROM joined o WHERE o.run_id = s.run_id AND o.var_name = s.var_name AND o.n > 1)"""
