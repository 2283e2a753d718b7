"""Derived daily variables as column expressions.

All inputs are in working units (degC, mm, W/m2). A NULL input gives a NULL
output unless stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Coefficients c0..c5 of the saturation-slope polynomial for potential
# evaporation, for temperatures at or above zero and below zero (degC).
POTEVAP_COEFFS_WARM = (0.4437, 1.429e-2, 2.651e-4, 3.031e-6, 2.034e-8, 6.137e-11)
POTEVAP_COEFFS_COLD = (0.5035, 1.886e-2, 4.176e-4, 5.825e-6, 4.839e-8, 1.839e-10)
# Radiation factor, W/m2 to MJ/m2/day, latent heat and psychrometric constant.
POTEVAP_ALPHA = 0.7
POTEVAP_RAD_FACTOR = 0.0864
POTEVAP_LATENT_HEAT = 2.465
POTEVAP_PSYCHRO = 0.667


def _slope(t: Column, coeffs: tuple[float, ...]) -> Column:
    # s = sum_k (k+1) c_k T^k, evaluated by Horner's rule.
    acc = F.lit((len(coeffs)) * coeffs[-1])
    for k in range(len(coeffs) - 2, -1, -1):
        acc = acc * t + F.lit((k + 1) * coeffs[k])
    return acc


def potential_evaporation(tas: Column, rsds: Column, missing_as_zero: bool = False) -> Column:
    """Radiation-based potential evaporation in mm/day.

    ``s`` is the saturation slope polynomial, whose coefficients switch at 0
    degC, so the result jumps there. The result is
    ``0.7 s R 0.0864 / (2.465 (s + 0.667))``. A missing temperature gives NULL,
    or 0 with ``missing_as_zero``.
    """
    t = tas.cast("double")
    s = F.when(t >= 0, _slope(t, POTEVAP_COEFFS_WARM)).when(t < 0, _slope(t, POTEVAP_COEFFS_COLD))
    out = (POTEVAP_ALPHA * s * rsds * POTEVAP_RAD_FACTOR) / (POTEVAP_LATENT_HEAT * (s + POTEVAP_PSYCHRO))
    if missing_as_zero:
        out = F.when(t.isNull() & rsds.isNotNull(), F.lit(0.0)).otherwise(out)
    return out


def diurnal_range(tasmax: Column, tasmin: Column) -> Column:
    """Daily temperature range."""
    return tasmax - tasmin


def diurnal_skew(tas: Column, tasmax: Column, tasmin: Column) -> Column:
    """Position of the daily mean within the range: mean minus midpoint."""
    return tas - (tasmax + tasmin) / 2


def extremes_from_range(tas: Column, dtr: Column, skew: Column) -> tuple[Column, Column]:
    """Rebuild (tasmax, tasmin) from mean, range and asymmetry."""
    mid = tas - skew
    return mid + dtr / 2, mid - dtr / 2


def snow_share(tas: Column) -> Column:
    """Fraction of precipitation falling as snow: 1 at or below 0 degC, 0 at or
    above 2 degC, linear between. NULL temperature gives NULL."""
    return F.when(tas <= 0, F.lit(1.0)).when(tas >= 2, F.lit(0.0)).when(tas.isNotNull(), 1 - tas / 2)


def snowfall(pr: Column, tas: Column) -> Column:
    """Snowfall amount in mm."""
    return pr * snow_share(tas)


def freeze_thaw(tasmax: Column, tasmin: Column, threshold: float = 0.0) -> Column:
    """True when the day's range straddles the threshold, both ends strict;
    NULL when either input is missing (even if the other one already fails)."""
    return F.when(tasmax.isNotNull() & tasmin.isNotNull(), (tasmin < threshold) & (tasmax > threshold))
