"""Rounding, safe division and finiteness checks for double columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, rint, try_divide, when

# Decimal places for ratios, scores and rates in the output tables.
DECIMAL_PLACES = 4


def round_half_even(value: Column, places: int | None = DECIMAL_PLACES) -> Column:
    """Return the equivalent of ``bround(value, places)``, or the value unchanged if ``places`` is None.

    ``bround`` first converts every double to a decimal string. Only values near a rounding tie need that;
    for the rest, floating-point arithmetic gives the same result several times faster.
    """
    if places is None:
        return value
    scale = float(10**places)
    scaled = value * scale
    rounded = rint(scaled)
    use_fast_path = (F.abs(scaled - rounded) < 0.499) & (F.abs(scaled) < 1e12)
    return when(use_fast_path, rounded / scale + 0.0).otherwise(bround(value, places))


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide and round to four decimal places. Return null if either input is null or the denominator is 0."""
    return round_half_even(try_divide(numerator, denominator))


def is_finite(value: Column | str) -> Column:
    """Return whether the value is neither NaN nor infinite. Null input yields null."""
    return F.abs(value) < float("inf")
