"""Unit labels and their conversion to working units.

Working units: degC for temperature, mm (per day) for precipitation, m/s for
wind, W/m2 for radiation and % for humidity. ``working = value * scale +
offset``. Labels match exactly, case included; any other label is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unit label -> (working unit, scale, offset).
UNIT_CONVERSIONS = {
    "K": ("degC", 1.0, -273.15),
    "Kelvin": ("degC", 1.0, -273.15),
    "degC": ("degC", 1.0, 0.0),
    "degree_Celsius": ("degC", 1.0, 0.0),
    "degrees C": ("degC", 1.0, 0.0),
    "kg m-2 s-1": ("mm", 86400.0, 0.0),
    "mm": ("mm", 1.0, 0.0),
    "mm/day": ("mm", 1.0, 0.0),
    "m s-1": ("m/s", 1.0, 0.0),
    "m/s": ("m/s", 1.0, 0.0),
    "W m-2": ("W/m2", 1.0, 0.0),
    "%": ("%", 1.0, 0.0),
}

# A stored value at or beyond this magnitude is a fill value, not data.
FILL_THRESHOLD = 1e19


def _lookup(units: Column, pick) -> Column:
    expr = None
    for label, conv in UNIT_CONVERSIONS.items():
        cond = units == F.lit(label)
        val = F.lit(pick(conv))
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return expr


def working_units(units: Column) -> Column:
    return _lookup(units, lambda c: c[0])


def unit_scale(units: Column) -> Column:
    return _lookup(units, lambda c: c[1]).cast("double")


def unit_offset(units: Column) -> Column:
    return _lookup(units, lambda c: c[2]).cast("double")


def clean_value(value: Column) -> Column:
    """NULL for a missing value: NULL, NaN or a fill value of magnitude >= 1e19."""
    v = value.cast("double")
    return F.when(v.isNull() | F.isnan(v) | (F.abs(v) >= FILL_THRESHOLD), F.lit(None)).otherwise(v)


def to_working(value: Column, scale: Column, offset: Column) -> Column:
    """Clean a stored value and convert it to its working unit."""
    return clean_value(value) * scale + offset
