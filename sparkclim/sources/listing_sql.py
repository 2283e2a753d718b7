"""Reference SQL (DuckDB dialect) for the listing, manifest and catalog
queries: curated file lists, rule matches, repair flags, file-name facets,
unit labels and the parsed indicator catalog.

Globs become ``LIKE`` patterns here (``*`` to ``%``, with ``_`` and ``%``
escaped), independently of the regular expressions the Spark side builds.
"""

# The variable codes that get a curated file list.
LIST_CODES_SQL = "SELECT unnest(['tas', 'tasmax', 'tasmin', 'pr', 'sfcWind', 'sfcWindmax', 'rsds', 'hurs']) AS list"

GLOB_RULES_CTE = """globs AS (
    SELECT rule_id, kind, target,
           replace(replace(replace(replace(pattern, '\\', '\\\\'), '%', '\\%'), '_', '\\_'), '*', '%') AS like_pattern
    FROM archive_rules WHERE kind IN ('exclude', 'restore')
)"""

LISTING_EXCLUSIONS_SQL = f"""WITH {GLOB_RULES_CTE},
matches AS (
    SELECT f.file_id, f.var_name, g.rule_id, g.kind, g.target
    FROM archive_files f JOIN globs g ON f.path LIKE g.like_pattern ESCAPE '\\'
)
SELECT m.file_id, m.rule_id, m.kind,
       CASE WHEN m.kind = 'exclude'
            THEN EXISTS (SELECT 1 FROM matches r WHERE r.file_id = m.file_id AND r.kind = 'restore'
                         AND r.target = m.var_name)
            ELSE coalesce(m.target = m.var_name, false) END AS kept
FROM matches m"""

BUILD_FILE_LISTS_SQL = f"""WITH {GLOB_RULES_CTE},
codes AS ({LIST_CODES_SQL}),
candidates AS (
    SELECT DISTINCT c.list, f.path
    FROM archive_files f JOIN codes c
      ON starts_with(regexp_extract(f.path, '[^/]*$'), c.list || '_')
     AND ends_with(f.path, '.nc')
     AND contains('/' || f.path, '/' || c.list || '/')
)
SELECT list, path FROM candidates c
WHERE NOT EXISTS (
    SELECT 1 FROM globs e WHERE e.kind = 'exclude' AND c.path LIKE e.like_pattern ESCAPE '\\'
      AND NOT EXISTS (SELECT 1 FROM globs r WHERE r.kind = 'restore' AND r.target = c.list
                      AND c.path LIKE r.like_pattern ESCAPE '\\')
)"""

FILE_LIST_COUNTS_SQL = f"""WITH lists AS ({BUILD_FILE_LISTS_SQL}),
codes AS ({LIST_CODES_SQL})
SELECT c.list, count(DISTINCT l.path) AS n_files FROM codes c LEFT JOIN lists l ON l.list = c.list GROUP BY c.list"""

REPAIR_FLAGS_SQL = """SELECT r.run_id, p.rule_id, p.target AS action, p.argument,
       EXISTS (SELECT 1 FROM archive_files f WHERE f.run_id = r.run_id
               AND regexp_matches(regexp_extract(f.path, '[^/]*$'), p.pattern)) AS fires
FROM model_runs r, (SELECT * FROM archive_rules WHERE kind = 'repair') p"""

MANIFEST_FACETS_SQL = """WITH names AS (
    SELECT file_id, string_split(regexp_replace(regexp_extract(path, '[^/]*$'), '\\.nc$', ''), '_') AS tok
    FROM archive_files WHERE ends_with(regexp_extract(path, '[^/]*$'), '.nc')
),
standard AS (
    SELECT file_id, 'standard' AS scheme, tok[1] AS variable, tok[2] AS domain, tok[3] AS driving_model,
           tok[4] AS experiment, tok[5] AS member, tok[6] AS regional_model, tok[7] AS version,
           tok[8] AS frequency, tok[9] AS dates
    FROM names WHERE len(tok) = 9
),
own AS (
    SELECT file_id, 'own' AS scheme, tok[1] AS variable, tok[9] AS domain, tok[4] AS driving_model,
           tok[5] AS experiment, tok[6] AS member, tok[7] AS regional_model, tok[8] AS version,
           tok[10] AS frequency, tok[11] AS dates
    FROM names WHERE len(tok) = 11 AND tok[2] = 'own'
)
SELECT file_id, scheme, variable, domain, driving_model, experiment, member, regional_model, version, frequency,
       string_split(dates, '-')[1] AS start, string_split(dates, '-')[2] AS "end"
FROM (SELECT * FROM standard UNION ALL SELECT * FROM own)"""

UNIT_NORMALIZATION_REPORT_SQL = """WITH units_table(units, working_units, scale, "offset") AS (
    VALUES ('K', 'degC', 1.0, -273.15), ('Kelvin', 'degC', 1.0, -273.15),
           ('degC', 'degC', 1.0, 0.0), ('degree_Celsius', 'degC', 1.0, 0.0), ('degrees C', 'degC', 1.0, 0.0),
           ('kg m-2 s-1', 'mm', 86400.0, 0.0), ('mm', 'mm', 1.0, 0.0), ('mm/day', 'mm', 1.0, 0.0),
           ('m s-1', 'm/s', 1.0, 0.0), ('m/s', 'm/s', 1.0, 0.0), ('W m-2', 'W/m2', 1.0, 0.0), ('%', '%', 1.0, 0.0)
)
SELECT f.file_id, f.units, u.working_units, CAST(u.scale AS DOUBLE) AS scale, CAST(u."offset" AS DOUBLE) AS "offset",
       u.units IS NOT NULL AS accepted
FROM archive_files f LEFT JOIN units_table u ON u.units = f.units
WHERE f.run_id IS NOT NULL AND f.units IS NOT NULL"""

READ_CATALOG_SQL = """SELECT id, enabled = 'x' AS enabled,
       list_transform(string_split(variables, ','), lambda v: trim(v)) AS variables,
       datasets, seasons, time_binning, statistic, lower(skipna) = 'true' AS skipna, delta_type,
       CAST(json(replace(additional_arguments, '''', '"')) AS MAP(VARCHAR, VARCHAR)) AS arguments,
       nullif(custom_script, '') AS custom_script, nullif(custom_function, '') AS custom_function
FROM indicator_catalog WHERE NOT starts_with(id, '##')"""
