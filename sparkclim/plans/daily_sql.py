"""Reference SQL (DuckDB dialect) for the per-day and per-year views of the
daily table and the checks on it.

Each constant states what the Spark view of the same name in
:mod:`sparkclim.plans.daily` (or :mod:`sparkclim.operators.quality`,
:mod:`sparkclim.operators.spatial`) returns, built on the reference daily
table; tests compare the two on small tables.
"""

from sparkclim.plans.indicators_sql import POTEVAP_SQL_EXPR, SNOWFALL_EXPR
from sparkclim.sources.ensemble_daily_sql import ENSEMBLE_DAILY_CTES

DAY_COLUMNS = "run_id, cell_id, year, month, day"

FREEZE_THAW_FLAGS_SQL = f"""{ENSEMBLE_DAILY_CTES}
SELECT {DAY_COLUMNS},
       CASE WHEN tasmin IS NULL OR tasmax IS NULL THEN NULL ELSE tasmin < 0 AND tasmax > 0 END AS straddle
FROM daily"""

POTENTIAL_EVAPORATION_SQL = f"""{ENSEMBLE_DAILY_CTES}
SELECT {DAY_COLUMNS}, CAST({POTEVAP_SQL_EXPR} AS DOUBLE) AS potevap FROM daily"""

DIURNAL_RANGE_SKEW_SQL = f"""{ENSEMBLE_DAILY_CTES}
SELECT {DAY_COLUMNS}, tasmax - tasmin AS dtr, tas - (tasmax + tasmin) / 2 AS skew FROM daily"""

RECONSTRUCT_EXTREMES_SQL = f"""{ENSEMBLE_DAILY_CTES},
ranged AS (SELECT *, tasmax - tasmin AS dtr, tas - (tasmax + tasmin) / 2 AS skew FROM daily)
SELECT {DAY_COLUMNS}, tas - skew + dtr / 2 AS tasmax, tas - skew - dtr / 2 AS tasmin FROM ranged"""

SNOWFALL_AMOUNT_SQL = f"""{ENSEMBLE_DAILY_CTES}
SELECT {DAY_COLUMNS}, {SNOWFALL_EXPR} AS snow, ({SNOWFALL_EXPR}) > 1 AS snow_day FROM daily"""

HEATWAVE_STATE_DAYS_SQL = f"""{ENSEMBLE_DAILY_CTES},
three_day AS (
    SELECT {DAY_COLUMNS},
           CASE WHEN count(tasmax) OVER w = 3 THEN avg(tasmax) OVER w END AS mean3
    FROM daily
    WINDOW w AS (PARTITION BY run_id, cell_id ORDER BY year, month, day ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
)
SELECT {DAY_COLUMNS}, mean3, coalesce(mean3 > 28, false) AS hot FROM three_day"""

DRY_SPELL_RUNS_SQL = f"""{ENSEMBLE_DAILY_CTES},
series_rows AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, cell_id ORDER BY year, month, day) AS rn,
           coalesce(pr < 1, false) AS dry,
           printf('%04d-%02d-%02d', year, month, day) AS date_text
    FROM daily
),
islands AS (
    SELECT *, rn - row_number() OVER (PARTITION BY run_id, cell_id, dry ORDER BY rn) AS island FROM series_rows
),
spells AS (
    SELECT run_id, cell_id, island, min(rn) AS first_rn, max(rn) AS last_rn, count(*) AS length
    FROM islands WHERE dry GROUP BY run_id, cell_id, island
)
SELECT s.run_id, s.cell_id, a.date_text AS start, b.date_text AS "end", c.date_text AS centre,
       CAST(s.length AS INTEGER) AS length
FROM spells s
JOIN series_rows a ON a.run_id = s.run_id AND a.cell_id = s.cell_id AND a.rn = s.first_rn
JOIN series_rows b ON b.run_id = s.run_id AND b.cell_id = s.cell_id AND b.rn = s.last_rn
JOIN series_rows c ON c.run_id = s.run_id AND c.cell_id = s.cell_id AND c.rn = s.last_rn - s.length // 2"""

GROWING_SEASON_YEARS_SQL = f"""{ENSEMBLE_DAILY_CTES},
positions AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, cell_id, year ORDER BY month, day) AS pos,
           sum(CASE WHEN tas > 5 THEN 1 ELSE 0 END) OVER (
               PARTITION BY run_id, cell_id, year ORDER BY month, day ROWS BETWEEN 5 PRECEDING AND CURRENT ROW
           ) AS warm6
    FROM daily
),
years AS (
    SELECT run_id, cell_id, year,
           min(CASE WHEN warm6 = 6 THEN pos END) AS gstart,
           max(CASE WHEN warm6 = 6 THEN pos END) AS gend,
           min(CASE WHEN month = 6 AND day = 23 THEN pos END) AS p23
    FROM positions GROUP BY run_id, cell_id, year
)
SELECT y.run_id, y.cell_id, y.year,
       CAST(coalesce(y.gstart, 0) AS INTEGER) AS start, CAST(coalesce(y.gend, 0) AS INTEGER) AS "end",
       CAST(count(CASE WHEN p.tasmin < 0 AND p.pos BETWEEN y.gstart AND y.p23 THEN 1 END) AS INTEGER) AS frost_days
FROM years y JOIN positions p ON p.run_id = y.run_id AND p.cell_id = y.cell_id AND p.year = y.year
GROUP BY y.run_id, y.cell_id, y.year, y.gstart, y.gend"""

ANNUAL_STATISTICS_SQL = f"""{ENSEMBLE_DAILY_CTES}
SELECT run_id, cell_id, year, max(tasmax) AS txx, min(tasmin) AS tnn, sum(pr) AS prtot,
       CASE WHEN count(tasmin) > 0 THEN count(CASE WHEN tasmin < 0 THEN 1 END) END AS frost_days
FROM daily GROUP BY run_id, cell_id, year"""

SEASON_PERIOD_DAYS_SQL = f"""{ENSEMBLE_DAILY_CTES},
season_month AS (SELECT DISTINCT season, unnest(months) AS month FROM season_months)
SELECT d.run_id, d.cell_id, s.season, p.period, count(*) AS n_days, count(DISTINCT d.year) AS n_years,
       min(d.year) AS first_year, max(d.year) AS last_year
FROM daily d JOIN season_month s ON s.month = d.month
JOIN climate_periods p ON d.year BETWEEN p.start_year AND p.end_year
GROUP BY d.run_id, d.cell_id, s.season, p.period"""

CUTOUT_REGION_SQL = f"""{ENSEMBLE_DAILY_CTES}
SELECT d.* FROM daily d
WHERE d.cell_id IN (SELECT cell_id FROM grid_cells WHERE lon BETWEEN -8.0 AND -6.5 AND lat BETWEEN 44.0 AND 45.2)"""

MEMBER_SERIES_SQL = f"""{ENSEMBLE_DAILY_CTES},
scenario AS (
    SELECT s.run_id, min(h.run_id) AS hist_run_id
    FROM model_runs s LEFT JOIN model_runs h
      ON h.experiment = 'historical' AND h.driving_model = s.driving_model AND h.member = s.member
     AND h.regional_model = s.regional_model
    WHERE s.experiment <> 'historical'
    GROUP BY s.run_id
),
own AS (
    SELECT d.* FROM daily d JOIN scenario s ON s.run_id = d.run_id
),
firsts AS (
    SELECT run_id, cell_id, min(year * 10000 + month * 100 + day) AS first_key FROM own GROUP BY run_id, cell_id
)
SELECT run_id, cell_id, year, month, day, run_id AS source_run_id, tas, tasmax, tasmin, pr FROM own
UNION ALL
SELECT f.run_id, d.cell_id, d.year, d.month, d.day, d.run_id AS source_run_id, d.tas, d.tasmax, d.tasmin, d.pr
FROM firsts f JOIN scenario s ON s.run_id = f.run_id
JOIN daily d ON d.run_id = s.hist_run_id AND d.cell_id = f.cell_id
WHERE d.year * 10000 + d.month * 100 + d.day < f.first_key"""

# Day numbers in the run's own calendar, for the step check.
DAILY_STEP_CHECK_SQL = f"""{ENSEMBLE_DAILY_CTES},
day_numbers AS (
    SELECT d.run_id, d.cell_id,
           CASE WHEN r.calendar = '360_day' THEN d.year * 360 + (d.month - 1) * 30 + d.day - 1
                WHEN r.calendar IN ('noleap', '365_day')
                     THEN d.year * 365 + [0, 31, 59, 90, 120, 151, 181, 212, 243, 273, 304, 334][d.month] + d.day - 1
                ELSE date_diff('day', DATE '1970-01-01', make_date(d.year, d.month, d.day)) END AS dn
    FROM daily d JOIN model_runs r ON r.run_id = d.run_id
),
steps AS (
    SELECT run_id, cell_id, dn - lag(dn) OVER (PARTITION BY run_id, cell_id ORDER BY dn) AS step FROM day_numbers
)
SELECT run_id, cell_id, count(*) AS n_days, coalesce(bool_and(step = 1), true) AS strict,
       CAST(median(step) AS DOUBLE) AS median_step
FROM steps GROUP BY run_id, cell_id"""
