"""Spark-native climate indicator engine.

The package turns decoded gridded climate-model values into a clean daily
table, derives daily variables, and reduces each grid cell's daily series to
climate indicators per season and period, with the change from a baseline.

Layout:

- ``sources``: reading the archive tables, decoding gridded files, the
  indicator catalog, listing rules, file lists and the ingest jobs that build
  the daily table.
- ``functions``: column expressions (calendars, units, globs, derived
  variables) that stay inside Spark's code generation.
- ``operators``: reusable DataFrame transformations (series slicing, rolling
  windows, dry spells, growing season, spatial joins, data checks).
- ``plans``: the indicator catalog and the jobs that evaluate it.
- ``streaming``: keeping the daily table current from a stream of values.
"""

__version__ = "0.1.0"
