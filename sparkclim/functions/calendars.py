"""Model calendars as integer column arithmetic.

Climate models use calendars that Spark's date type cannot hold: a 360-day
calendar has 30 February. Dates are therefore kept as ``year``, ``month`` and
``day`` integers, and a day number counts days in the series' own calendar.
Spark's date functions are used only for Gregorian calendars.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Calendar labels and the day-counting rule each follows.
CAL_360 = "360"
CAL_365 = "365"
CAL_GREGORIAN = "gregorian"
CALENDAR_KINDS = {
    "360_day": CAL_360,
    "noleap": CAL_365,
    "365_day": CAL_365,
    "standard": CAL_GREGORIAN,
    "gregorian": CAL_GREGORIAN,
    "proleptic_gregorian": CAL_GREGORIAN,
}

# Days before each month in a year without 29 February.
NOLEAP_MONTH_START = [0, 31, 59, 90, 120, 151, 181, 212, 243, 273, 304, 334]



def _unix_epoch() -> Column:
    return F.lit("1970-01-01").cast("date")


def calendar_kind(calendar: Column, strict: bool = True) -> Column:
    """Map a calendar label to its counting rule.

    A missing label means Gregorian, the default of the CF conventions. With
    ``strict`` an unknown label gives NULL (the file is rejected); otherwise
    every label that is not 360-day or no-leap counts as Gregorian.
    """
    expr = F.when(calendar.isNull(), F.lit(CAL_GREGORIAN))
    for label, kind in CALENDAR_KINDS.items():
        expr = expr.when(calendar == F.lit(label), F.lit(kind))
    if not strict:
        expr = expr.otherwise(F.lit(CAL_GREGORIAN))
    return expr


def day_number(year: Column, month: Column, day: Column, kind: Column) -> Column:
    """Days since the calendar's own origin for a (year, month, day)."""
    noleap_start = F.element_at(F.array(*[F.lit(v) for v in NOLEAP_MONTH_START]), month)
    return (
        F.when(kind == CAL_360, year.cast("long") * 360 + (month - 1) * 30 + (day - 1))
        .when(kind == CAL_365, year.cast("long") * 365 + noleap_start + (day - 1))
        .when(
            kind == CAL_GREGORIAN,
            F.datediff(F.make_date(year, month, day), _unix_epoch()).cast("long"),
        )
    )


def date_of_day_number(dn: Column, kind: Column) -> Column:
    """Inverse of :func:`day_number`: a struct of ``year``, ``month``, ``day``.

    Months without 29 February are those of 2001, so Spark's date functions
    read them too. The expression stays short because it runs for every stored
    value: the JVM doesn't compile the very long methods that a chain of month
    limits leads to, and interprets them instead.
    """
    dn = dn.cast("long")
    r360 = F.pmod(dn, F.lit(360))
    date = F.when(kind == CAL_GREGORIAN, F.date_add(_unix_epoch(), dn.cast("int"))).when(
        kind == CAL_365, F.date_add(F.lit("2001-01-01").cast("date"), F.pmod(dn, F.lit(365)).cast("int"))
    )
    year = F.when(kind == CAL_360, F.floor(dn / 360)).when(kind == CAL_365, F.floor(dn / 365)).otherwise(F.year(date))
    month = F.when(kind == CAL_360, F.floor(r360 / 30) + 1).otherwise(F.month(date))
    day = F.when(kind == CAL_360, r360 % 30 + 1).otherwise(F.dayofmonth(date))
    return F.struct(
        year.cast("int").alias("year"), month.cast("int").alias("month"), day.cast("int").alias("day")
    )


_TIME_UNITS = r"^\s*(days|hours|minutes|seconds)\s+since\s+(-?\d+)-(\d+)-(\d+)(?:[ T](\d+):(\d+)(?::(\d+(?:\.\d*)?))?)?"
_UNIT_SECONDS = {"days": 86400, "hours": 3600, "minutes": 60, "seconds": 1}


def parse_time_units(time_units: Column) -> Column:
    """Parse '<unit> since YYYY-MM-DD hh:mm:ss' into a struct.

    Fields: ``unit_seconds`` (NULL for an unreadable string), the epoch
    ``year``, ``month``, ``day`` and ``second_of_day``.
    """

    def grp(i: int) -> Column:
        return F.regexp_extract(time_units, _TIME_UNITS, i)

    unit = grp(1)
    unit_seconds = None
    for name, secs in _UNIT_SECONDS.items():
        cond = unit == name
        unit_seconds = (
            F.when(cond, F.lit(secs)) if unit_seconds is None else unit_seconds.when(cond, F.lit(secs))
        )

    def num(i: int) -> Column:
        g = grp(i)
        return F.when(g == "", F.lit(0.0)).otherwise(g.cast("double"))

    return F.struct(
        unit_seconds.cast("double").alias("unit_seconds"),
        F.when(unit != "", grp(2).cast("int")).alias("year"),
        F.when(unit != "", grp(3).cast("int")).alias("month"),
        F.when(unit != "", grp(4).cast("int")).alias("day"),
        (num(5) * 3600 + num(6) * 60 + num(7)).alias("second_of_day"),
    )


def time_axis(time_units: Column, kind: Column) -> Column:
    """Per-file time axis: ``unit_seconds``, ``epoch_dn`` (day number of the
    epoch date in the calendar) and ``epoch_sod`` (its second of day).

    Evaluate it once per file, not per value: the string parsing then stays
    out of the per-row work.
    """
    tu = parse_time_units(time_units)
    return F.struct(
        tu["unit_seconds"].alias("unit_seconds"),
        day_number(tu["year"], tu["month"], tu["day"], kind).alias("epoch_dn"),
        tu["second_of_day"].alias("epoch_sod"),
    )


def decode_offset(
    time_value: Column, unit_seconds: Column, epoch_dn: Column, epoch_sod: Column, kind: Column
) -> Column:
    """Decode a time number against a parsed axis (see :func:`time_axis`).

    Returns a struct of ``year``, ``month``, ``day``, ``hour`` and ``dn`` (the
    day number in the calendar). Fractions of an hour are dropped.
    """
    # Seconds from the epoch's midnight, rounded to the microsecond so that
    # binary fractions such as 0.1 day do not fall short of a boundary.
    total = F.round(epoch_sod + time_value * unit_seconds, 6)
    day_offset = F.floor(total / 86400)
    second_of_day = total - day_offset * 86400
    dn = epoch_dn + day_offset
    date = date_of_day_number(dn, kind)
    return F.struct(
        date["year"].alias("year"),
        date["month"].alias("month"),
        date["day"].alias("day"),
        F.floor(second_of_day / 3600).cast("int").alias("hour"),
        dn.alias("dn"),
    )


def day_and_second(time_value: Column, unit_seconds: Column, epoch_dn: Column, epoch_sod: Column) -> Column:
    """The calendar day number and second of day of a time value, as a
    struct of ``dn`` and ``sod``. Select it in its own projection and pass
    ``dn`` to :func:`date_of_day_number` afterwards: the calendar arithmetic
    then reads a column instead of repeating this expression."""
    total = F.round(epoch_sod + time_value * unit_seconds, 6)
    day_offset = F.floor(total / 86400)
    return F.struct((epoch_dn + day_offset).cast("long").alias("dn"), (total - day_offset * 86400).alias("sod"))


def decode_days(time_value: Column, epoch_dn: Column, kind: Column) -> Column:
    """Date of a daily step: the floored value counts whole days after the
    epoch date. Returns ``year``, ``month``, ``day`` and ``dn``."""
    dn = epoch_dn + F.floor(time_value)
    date = date_of_day_number(dn, kind)
    return F.struct(date["year"].alias("year"), date["month"].alias("month"),
                    date["day"].alias("day"), dn.alias("dn"))


def decode_time(time_value: Column, time_units: Column, kind: Column) -> Column:
    """Decode a 'units since epoch' number in a calendar in one expression.

    Returns a struct of ``year``, ``month``, ``day``, ``hour`` and ``dn``.
    """
    tu = parse_time_units(time_units)
    total = F.round(tu["second_of_day"] + time_value * tu["unit_seconds"], 6)
    day_offset = F.floor(total / 86400)
    second_of_day = total - day_offset * 86400
    dn = day_number(tu["year"], tu["month"], tu["day"], kind) + day_offset
    date = date_of_day_number(dn, kind)
    return F.struct(
        date["year"].alias("year"),
        date["month"].alias("month"),
        date["day"].alias("day"),
        F.floor(second_of_day / 3600).cast("int").alias("hour"),
        dn.alias("dn"),
    )


def ymd_key(year: Column, month: Column, day: Column) -> Column:
    """An integer YYYYMMDD that orders dates in any calendar."""
    return year.cast("long") * 10000 + month * 100 + day


def last_day_number(ymd: Column, kind: Column) -> Column:
    """Number of the calendar's last day on or before an integer YYYYMMDD, which the calendar itself may lack."""
    start = day_number(F.floor(ymd / 10000).cast("int"), F.lit(1), F.lit(1), kind)

    def before(dn: Column) -> Column:
        date = date_of_day_number(dn, kind)
        return ymd_key(date["year"], date["month"], date["day"]) <= ymd

    return F.array_max(F.filter(F.sequence(start - 1, start + 366), before))


def date_text(year: Column, month: Column, day: Column) -> Column:
    """'YYYY-MM-DD' for a calendar date (30 February included)."""
    return F.format_string("%04d-%02d-%02d", year, month, day)
