"""Reference SQL (DuckDB dialect) for packed gridded files and the daily products made of them.

Each point's place in the array is worked out from its indices here, while the
Spark side works out the indices from the place.
"""

from sparkclim.operators.quality_sql import DECODED_CTE, FILE_AXES_CTE

# Slabs take the place of files, and their points that of the value table; the
# step and grid indices travel in the column of the loading time.
POINTS_CTE = f"""archive_files AS (
    SELECT slab_id AS file_id, run_id, var_name, calendar, time_units FROM grid_slabs
),
readable AS (
    SELECT * FROM grid_slabs
    WHERE list_contains(dims, time_name) AND list_contains(dims, 'y') AND list_contains(dims, 'x')
      AND len(dims) = len(shape) AND coalesce(list_product(shape), 1) = len(data)
      AND len(list_filter(range(1, len(dims) + 1), lambda i: shape[i] <> CASE dims[i] WHEN time_name THEN len(times)
              WHEN 'y' THEN len(iy) WHEN 'x' THEN len(ix) ELSE 1 END)) = 0
      AND regexp_matches(time_units, '^\\s*(days|hours|minutes|seconds)\\s+since\\s+\\d+-\\d+-\\d+')
),
points AS (
    SELECT s.*, t.i AS t, y.i AS y, x.i AS x,
           data[1 + CAST(list_sum(list_transform(range(1, len(dims) + 1), lambda i:
               CASE dims[i] WHEN time_name THEN t.i WHEN 'y' THEN y.i WHEN 'x' THEN x.i ELSE 0 END
               * coalesce(list_product(shape[i + 1:]), 1))) AS BIGINT)] AS packed
    FROM readable s, unnest(range(len(times))) t(i), unnest(range(len(iy))) y(i), unnest(range(len(ix))) x(i)
),
model_cells AS (SELECT iy, ix, min(cell_id) AS cell_id FROM grid_cells WHERE grid_name = 'neu12' GROUP BY iy, ix),
grid_values AS (
    SELECT p.slab_id AS file_id, c.cell_id, p.times[p.t + 1] AS time_value,
           CASE WHEN p.packed IS DISTINCT FROM p.fill_value
                THEN p.packed * coalesce(p.scale_factor, 1) + coalesce(p.add_offset, 0) END AS value,
           {{'step': CAST(p.t AS INTEGER), 'iy': p.iy[p.y + 1], 'ix': p.ix[p.x + 1]}} AS ingested_at
    FROM points p LEFT JOIN model_cells c ON c.iy = p.iy[p.y + 1] AND c.ix = p.ix[p.x + 1]
),
{FILE_AXES_CTE}, {DECODED_CTE}"""

SCAN_GRIDDED_FILES_SQL = f"""WITH {POINTS_CTE}
SELECT file_id AS slab_id, ingested_at.step AS step, ingested_at.iy AS iy, ingested_at.ix AS ix, cell_id,
       year, month, day, hour, clean AS value
FROM decoded"""

# Working values of the counted slabs of one product; the best copy of each comes first.
COUNTED = """counted AS (
    SELECT d.*, s.var_name AS name,
           CASE WHEN s.units IN ('K', 'Kelvin') THEN clean - 273.15 WHEN s.units = 'kg m-2 s-1' THEN clean * 86400 ELSE clean END AS w
    FROM decoded d JOIN grid_slabs s ON s.slab_id = d.file_id
    WHERE s.product = '{product}' AND s.var_name IN ({names}) AND s.units IN (
        'K', 'Kelvin', 'degC', 'degree_Celsius', 'degrees C', 'kg m-2 s-1', 'mm', 'mm/day', 'm s-1', 'm/s', 'W m-2', '%')
),
best AS (
    SELECT * FROM counted WHERE cell_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY w IS NULL, file_id DESC, ingested_at.step DESC) = 1
)"""

REANALYSIS_DAILY_SQL = f"""WITH {POINTS_CTE},
{COUNTED.format(product="nra3", names="'t2m', 'mx2t', 'mn2t', 'tp', 'ws10'", keys="cell_id, name, dn, sod")},
days AS (SELECT unnest(range(CAST(min(dn) AS BIGINT), CAST(max(dn) AS BIGINT) + 1)) AS dn FROM counted),
every AS (SELECT DISTINCT cell_id, days.dn FROM counted, days WHERE cell_id IS NOT NULL)
SELECT e.cell_id, CAST(year(DATE '1970-01-01' + CAST(e.dn AS INTEGER)) AS INTEGER) AS year,
       CAST(month(DATE '1970-01-01' + CAST(e.dn AS INTEGER)) AS INTEGER) AS month,
       CAST(day(DATE '1970-01-01' + CAST(e.dn AS INTEGER)) AS INTEGER) AS day,
       avg(w) FILTER (name = 't2m') AS tas, max(w) FILTER (name = 'mx2t') AS tasmax, min(w) FILTER (name = 'mn2t') AS tasmin,
       CASE WHEN count(*) FILTER (name = 'tp') > 0 THEN coalesce(sum(w) FILTER (name = 'tp'), 0) END AS pr,
       avg(w) FILTER (name = 'ws10') AS "sfcWind"
FROM every e LEFT JOIN best b ON b.cell_id = e.cell_id AND b.dn = e.dn
GROUP BY e.cell_id, e.dn"""

ADJUSTED_DAILY_SQL = f"""WITH {POINTS_CTE},
{COUNTED.format(product="adj1", names="'tas', 'tasmax', 'tasmin', 'pr'", keys="run_id, cell_id, name, dn")}
SELECT run_id, cell_id, year, month, day, max(w) FILTER (name = 'tas') AS tas, max(w) FILTER (name = 'tasmax') AS tasmax,
       max(w) FILTER (name = 'tasmin') AS tasmin, max(w) FILTER (name = 'pr') AS pr
FROM best WHERE run_id IS NOT NULL GROUP BY run_id, cell_id, year, month, day"""
