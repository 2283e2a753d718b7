"""Reference SQL (DuckDB dialect) for the built-in indicators and the catalog.

Each entry states, in plain SQL over the archive tables, what the Spark
indicator of the same name returns: one value per run, cell, season and
period. Tests run both on small tables and compare. The SQL is formulated
independently of the Spark plan where it can be: dry spells are found as
gaps and islands of row numbers, growing seasons by a join back to the days.
"""

from sparkclim.sources.ensemble_daily_sql import ENSEMBLE_DAILY_CTES

SERIES_KEYS_SQL = "run_id, cell_id, season, period"

# Daily rows copied into every season and period slice they fall in.
SERIES_DAYS_CTES = ENSEMBLE_DAILY_CTES + """,
season_month AS (
    SELECT DISTINCT season, unnest(months) AS month FROM season_months
),
series_days AS (
    SELECT d.*, s.season, p.period
    FROM daily d
    JOIN season_month s ON d.month = s.month
    JOIN climate_periods p ON d.year BETWEEN p.start_year AND p.end_year
)"""

# Daily potential evaporation (mm/day) from tas (degC) and rsds (W/m2).
POTEVAP_EXPR = """(CASE WHEN tas >= 0 THEN
    0.4437 + 2 * 1.429e-2 * tas + 3 * 2.651e-4 * tas ^ 2 + 4 * 3.031e-6 * tas ^ 3
      + 5 * 2.034e-8 * tas ^ 4 + 6 * 6.137e-11 * tas ^ 5
  WHEN tas < 0 THEN
    0.5035 + 2 * 1.886e-2 * tas + 3 * 4.176e-4 * tas ^ 2 + 4 * 5.825e-6 * tas ^ 3
      + 5 * 4.839e-8 * tas ^ 4 + 6 * 1.839e-10 * tas ^ 5
  END)"""
POTEVAP_SQL_EXPR = f"(0.7 * {POTEVAP_EXPR} * rsds * 0.0864 / (2.465 * ({POTEVAP_EXPR} + 0.667)))"


def _mean(expr: str) -> str:
    return f"""{SERIES_DAYS_CTES}
SELECT {SERIES_KEYS_SQL}, CAST(avg({expr}) AS DOUBLE) AS value
FROM series_days GROUP BY {SERIES_KEYS_SQL}"""


def _yearly_extreme(fn: str, column: str) -> str:
    return f"""{SERIES_DAYS_CTES},
yearly AS (
    SELECT {SERIES_KEYS_SQL}, year, {fn}({column}) AS y FROM series_days GROUP BY {SERIES_KEYS_SQL}, year
)
SELECT {SERIES_KEYS_SQL}, CAST(avg(y) AS DOUBLE) AS value FROM yearly GROUP BY {SERIES_KEYS_SQL}"""


def _count(column: str, test: str) -> str:
    return f"""{SERIES_DAYS_CTES},
yearly AS (
    SELECT {SERIES_KEYS_SQL}, year,
           CASE WHEN count({column}) = 0 THEN NULL ELSE count(CASE WHEN {column} {test} THEN 1 END) END AS y
    FROM series_days GROUP BY {SERIES_KEYS_SQL}, year
)
SELECT {SERIES_KEYS_SQL}, CAST(avg(y) AS DOUBLE) AS value FROM yearly GROUP BY {SERIES_KEYS_SQL}"""


def _masked_yearly(per_year: str, complete: str, ann_only: bool, extra_ctes: str = "", source: str = "series_days") -> str:
    """Mean over the series' years of ``per_year``; NULL when ``complete``
    fails on any day of the series."""
    where = "WHERE season = 'ann'" if ann_only else ""
    return f"""{SERIES_DAYS_CTES}{extra_ctes},
yearly AS (
    SELECT {SERIES_KEYS_SQL}, year, {per_year} AS y, bool_and({complete}) AS ok
    FROM {source} {where} GROUP BY {SERIES_KEYS_SQL}, year
)
SELECT {SERIES_KEYS_SQL}, CAST(CASE WHEN bool_and(ok) THEN avg(y) END AS DOUBLE) AS value
FROM yearly GROUP BY {SERIES_KEYS_SQL}"""


def _hot_spell(threshold: float) -> str:
    extra = f""",
three_day AS (
    SELECT *,
           count(*) OVER w AS n3,
           avg(tasmax) OVER w AS mean3
    FROM series_days WHERE season = 'ann'
    WINDOW w AS (PARTITION BY {SERIES_KEYS_SQL} ORDER BY year, month, day ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
)"""
    return _masked_yearly(f"count(CASE WHEN n3 = 3 AND mean3 > {threshold} THEN 1 END)", "tasmax IS NOT NULL",
                          True, extra, "three_day")


def _max_n_day(before: int, after: int) -> str:
    n = before + after + 1
    return f"""{SERIES_DAYS_CTES},
rolling AS (
    SELECT *, count(*) OVER w AS n, sum(pr) OVER w AS total
    FROM series_days
    WINDOW w AS (PARTITION BY {SERIES_KEYS_SQL} ORDER BY year, month, day
                 ROWS BETWEEN {before} PRECEDING AND {after} FOLLOWING)
),
yearly AS (
    SELECT {SERIES_KEYS_SQL}, year, max(CASE WHEN n = {n} THEN total END) AS y, bool_and(pr IS NOT NULL) AS ok
    FROM rolling GROUP BY {SERIES_KEYS_SQL}, year
)
SELECT {SERIES_KEYS_SQL}, CAST(CASE WHEN bool_and(ok) THEN avg(y) END AS DOUBLE) AS value
FROM yearly GROUP BY {SERIES_KEYS_SQL}"""


# Dry spells as islands: consecutive dry rows share rn minus their rank among dry rows.
DRY_SPELL_CTES = f""",
pr_rows AS (
    SELECT {SERIES_KEYS_SQL}, year, pr,
           row_number() OVER (PARTITION BY {SERIES_KEYS_SQL} ORDER BY year, month, day) AS rn,
           coalesce(pr < 1, false) AS dry
    FROM series_days
),
islands AS (
    SELECT *, rn - row_number() OVER (PARTITION BY {SERIES_KEYS_SQL}, dry ORDER BY rn) AS island
    FROM pr_rows
),
spells AS (
    SELECT {SERIES_KEYS_SQL}, island, count(*) AS len, max(rn) - count(*) // 2 AS centre_rn
    FROM islands WHERE dry GROUP BY {SERIES_KEYS_SQL}, island
),
placed AS (
    SELECT s.run_id, s.cell_id, s.season, s.period, p.year, s.len
    FROM spells s JOIN pr_rows p
      ON p.run_id = s.run_id AND p.cell_id = s.cell_id AND p.season = s.season AND p.period = s.period
     AND p.rn = s.centre_rn
),
spell_years AS (
    SELECT y.run_id, y.cell_id, y.season, y.period, y.year, y.ok,
           coalesce(max(p.len), 0) AS longest,
           count(CASE WHEN p.len >= 5 THEN 1 END) AS n5,
           count(CASE WHEN p.len >= 10 THEN 1 END) AS n10
    FROM (SELECT {SERIES_KEYS_SQL}, year, bool_and(pr IS NOT NULL) AS ok FROM pr_rows GROUP BY ALL) y
    LEFT JOIN placed p
      ON p.run_id = y.run_id AND p.cell_id = y.cell_id AND p.season = y.season AND p.period = y.period
     AND p.year = y.year
    GROUP BY y.run_id, y.cell_id, y.season, y.period, y.year, y.ok
)"""


def _dry_spell(column: str) -> str:
    return f"""{SERIES_DAYS_CTES}{DRY_SPELL_CTES}
SELECT {SERIES_KEYS_SQL}, CAST(CASE WHEN bool_and(ok) THEN avg({column}) END AS DOUBLE) AS value
FROM spell_years GROUP BY {SERIES_KEYS_SQL}"""


# Growing season per year: positions within the year, warm windows of six rows.
GROWING_CTES = f""",
positions AS (
    SELECT *,
           row_number() OVER (PARTITION BY {SERIES_KEYS_SQL}, year ORDER BY month, day) AS pos,
           sum(CASE WHEN tas > 5 THEN 1 ELSE 0 END) OVER (
               PARTITION BY {SERIES_KEYS_SQL}, year ORDER BY month, day ROWS BETWEEN 5 PRECEDING AND CURRENT ROW
           ) AS warm6
    FROM series_days WHERE season = 'ann'
),
season_years AS (
    SELECT {SERIES_KEYS_SQL}, year,
           min(CASE WHEN warm6 = 6 THEN pos END) AS gstart,
           max(CASE WHEN warm6 = 6 THEN pos END) AS gend,
           min(CASE WHEN month = 6 AND day = 23 THEN pos END) AS p23,
           bool_and(tas IS NOT NULL) AS ok_tas,
           bool_and(tas IS NOT NULL AND tasmin IS NOT NULL) AS ok_frost
    FROM positions GROUP BY {SERIES_KEYS_SQL}, year
),
frost_years AS (
    SELECT s.run_id, s.cell_id, s.season, s.period, s.year, s.ok_frost,
           count(CASE WHEN p.tasmin < 0 AND p.pos BETWEEN s.gstart AND s.p23 THEN 1 END) AS frost
    FROM season_years s JOIN positions p
      ON p.run_id = s.run_id AND p.cell_id = s.cell_id AND p.season = s.season AND p.period = s.period
     AND p.year = s.year
    GROUP BY s.run_id, s.cell_id, s.season, s.period, s.year, s.ok_frost
)"""


def _growing(expr: str) -> str:
    return f"""{SERIES_DAYS_CTES}{GROWING_CTES}
SELECT {SERIES_KEYS_SQL}, CAST(CASE WHEN bool_and(ok_tas) THEN avg({expr}) END AS DOUBLE) AS value
FROM season_years GROUP BY {SERIES_KEYS_SQL}"""


SPRING_FROST_DAYS_SQL = f"""{SERIES_DAYS_CTES}{GROWING_CTES}
SELECT {SERIES_KEYS_SQL}, CAST(CASE WHEN bool_and(ok_frost) THEN avg(frost) END AS DOUBLE) AS value
FROM frost_years GROUP BY {SERIES_KEYS_SQL}"""

DIURNAL_RANGE_SQL = f"""{SERIES_DAYS_CTES}
SELECT {SERIES_KEYS_SQL},
       CAST(CASE WHEN bool_and(tasmax IS NOT NULL AND tasmin IS NOT NULL) THEN avg(tasmax - tasmin) END AS DOUBLE) AS value
FROM series_days GROUP BY {SERIES_KEYS_SQL}"""

# Snow share: 1 at or below 0 degC, 0 at or above 2 degC, linear between.
SNOWFALL_EXPR = "pr * CASE WHEN tas <= 0 THEN 1.0 WHEN tas >= 2 THEN 0.0 ELSE 1 - tas / 2 END"

INDICATOR_SQL = {
    "t_mean": _mean("tas"),
    "t_max_mean": _mean("tasmax"),
    "t_min_mean": _mean("tasmin"),
    "t_hottest": _yearly_extreme("max", "tasmax"),
    "t_coldest": _yearly_extreme("min", "tasmin"),
    "t_frost": _count("tasmin", "< 0"),
    "t_ice": _count("tasmax", "< 0"),
    "annual_range": _masked_yearly("max(tas) - min(tas)", "tas IS NOT NULL", True),
    "diurnal_range": DIURNAL_RANGE_SQL,
    "hot_spell_days_28": _hot_spell(28),
    "hot_spell_days_25": _hot_spell(25),
    "freeze_thaw_days": _masked_yearly("count(CASE WHEN tasmin < 0 AND tasmax > 0 THEN 1 END)",
                                       "tasmin IS NOT NULL AND tasmax IS NOT NULL", False),
    "growing_start": _growing("gstart"),
    "growing_end": _growing("gend"),
    "growing_length": _growing("gend - gstart + 1"),
    "spring_frost_days": SPRING_FROST_DAYS_SQL,
    "p_mean": _mean("pr"),
    "p_wettest": _yearly_extreme("max", "pr"),
    "max_5_day_precip": _max_n_day(2, 2),
    "max_14_day_precip": _max_n_day(6, 7),
    "p_heavy10": _count("pr", ">= 10"),
    "p_heavy20": _count("pr", ">= 20"),
    "p_dry": _count("pr", "< 1"),
    "longest_dry_spell": _dry_spell("longest"),
    "dry_spells_5": _dry_spell("n5"),
    "dry_spells_10": _dry_spell("n10"),
    "snowfall_days": _masked_yearly(f"count(CASE WHEN {SNOWFALL_EXPR} > 1 THEN 1 END)",
                                    "pr IS NOT NULL AND tas IS NOT NULL", False),
    "w_mean": _mean("sfcWind"),
    "w_storm": _count("sfcWindmax", "> 25"),
    "r_sw": _mean("rsds"),
    "r_pevap": _mean(POTEVAP_SQL_EXPR),
}


def _catalog_union() -> str:
    parts = []
    for name, sql in INDICATOR_SQL.items():
        body = sql.strip()
        parts.append(f"SELECT '{name}' AS query_name, * FROM ({body})")
    return "\nUNION ALL\n".join(parts)


# Every enabled catalog row, its value per series and the change from the
# baseline: the same indicator, cell and season in period 'base' of the
# historical run of the same driving model, member and regional model.
EVALUATE_CATALOG_SQL = f"""
WITH results AS (
{_catalog_union()}
),
catalog AS (
    SELECT id, seasons, delta_type,
           CASE WHEN statistic = 'custom' THEN custom_function ELSE id END AS query_name
    FROM indicator_catalog
    WHERE enabled = 'x' AND NOT starts_with(id, '##')
),
base_run AS (
    SELECT r.run_id, min(h.run_id) AS base_run_id
    FROM model_runs r JOIN model_runs h
      ON h.experiment = 'historical' AND h.driving_model = r.driving_model AND h.member = r.member
     AND h.regional_model = r.regional_model
    GROUP BY r.run_id
),
valued AS (
    SELECT c.id AS indicator, c.delta_type, r.run_id, r.cell_id, r.season, r.period, r.value
    FROM catalog c JOIN results r ON r.query_name = c.query_name
    WHERE c.seasons <> 'ann' OR r.season = 'ann'
)
SELECT v.indicator, v.run_id, v.cell_id, v.season, v.period, v.value,
       CAST(CASE WHEN v.delta_type = 'subtract' THEN v.value - b.value
                 WHEN v.delta_type = 'divide' THEN CASE WHEN b.value <> 0 THEN v.value / b.value END
            END AS DOUBLE) AS delta
FROM valued v
LEFT JOIN base_run br ON br.run_id = v.run_id
LEFT JOIN valued b
  ON b.indicator = v.indicator AND b.run_id = br.base_run_id AND b.cell_id = v.cell_id
 AND b.season = v.season AND b.period = 'base'
"""

# Spread of each catalog indicator across the runs of one experiment.
ENSEMBLE_STATISTICS_SQL = f"""
WITH catalog_results AS ({EVALUATE_CATALOG_SQL})
SELECT c.indicator, r.experiment, c.cell_id, c.season, c.period,
       count(c.value) AS n_runs, avg(c.value) AS value_mean, min(c.value) AS value_min,
       max(c.value) AS value_max, CAST(median(c.value) AS DOUBLE) AS value_median,
       avg(c.delta) AS delta_mean, CAST(median(c.delta) AS DOUBLE) AS delta_median
FROM catalog_results c JOIN model_runs r ON r.run_id = c.run_id
GROUP BY c.indicator, r.experiment, c.cell_id, c.season, c.period
"""
