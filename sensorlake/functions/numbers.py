"""Comparison and rounding helpers for floating-point temperatures."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sums of doubles vary slightly with row order. Differences below this tolerance are treated as rounding error.
FLOAT_TOLERANCE = 1e-9
_TOLERANCE_PLACES = 9


def is_finite(number: Column) -> Column:
    """Return false for NaN and infinite values. Uses a range check to allow Parquet predicate pushdown."""
    return (number > -math.inf) & (number < math.inf)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(number), number)


def exceeds(number: Column, threshold: Column | float) -> Column:
    """Check whether ``number`` exceeds ``threshold`` by more than the floating-point tolerance."""
    return number - threshold > FLOAT_TOLERANCE


def round_half_up(number: Column, scale: int) -> Column:
    """Round half away from zero, first removing floating-point error that could affect tie-breaking."""
    return F.round(F.round(number, _TOLERANCE_PLACES), scale)


def round_half_even(number: Column, scale: int) -> Column:
    """Round half to even, first removing floating-point error that could affect tie-breaking."""
    return F.bround(F.bround(number, _TOLERANCE_PLACES), scale)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))
