"""Floating-point helpers that keep results independent of summation order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EPSILON = 1e-9
SCORE_SCALE = 1e9
# Values that differ only by floating-point noise quantize to the same value at this scale.
FINE_SCORE_SCALE = 1e12


def column(value: Column | str) -> Column:
    """Convert a column name to a Column, passing Columns through unchanged."""
    return F.col(value) if isinstance(value, str) else value


def double(value: float | None) -> Column:
    """Return a literal of type double, even when the value is null."""
    return F.lit(value).cast("double")


def snap_to_zero(value: Column | str) -> Column:
    """Replace values within ``EPSILON`` of zero with 0, removing cancellation error."""
    return F.when(F.abs(value) < EPSILON, 0.0).otherwise(column(value))


def quantize_score(score: Column | str) -> Column:
    """Quantize a score to integer units of 1e-9 so rounding error does not break ranking ties."""
    return F.floor(column(score) * SCORE_SCALE + 0.5)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if either is null or the denominator is zero."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def floor_power_of_two(count: Column | str) -> Column:
    """Round a positive count down to a power of two."""
    return F.pow(2, F.length(F.bin(count)) - 1).cast("bigint")


def clip(value: Column, lower: Column, upper: Column) -> Column:
    """Clip a value to the range [lower, upper], preserving nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def snap_to_unit_range(value: Column) -> Column:
    """Remove rounding error from a sum bounded by [-1, 1] by clipping it and snapping to zero."""
    return snap_to_zero(clip(value, F.lit(-1.0), F.lit(1.0)))


def stable_mean(value: Column | str) -> Column:
    """Return a mean aggregate that is exact when all values are equal.

    A plain mean of equal values can be off in the last bit, and normalizing to unit length would
    amplify that error into a spurious preference.
    """
    return clip(F.avg(value), F.min(value), F.max(value))
