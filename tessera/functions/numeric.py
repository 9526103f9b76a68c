"""Exact and non-failing arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT = "decimal(38,0)"


def exact(value: Column) -> Column:
    """Widen an integer column to a 38-digit decimal so sums and products cannot overflow."""
    return value.cast(EXACT)


def exact_sum(value: Column) -> Column:
    """Exact sum of an integer column, NULL when no value is non-NULL."""
    return F.sum(exact(value))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; NULL when either is NULL or the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def whole_number(text: Column) -> Column:
    """Text of an optional minus sign and digits only, as a bigint; else NULL."""
    return F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("bigint"))


def mean_half_up(total: Column, count: Column, places: int) -> Column:
    """Exact mean ``total / count`` rounded half away from zero, as a double.

    ``total`` is an exact decimal(38,0) sum and ``count`` the number of summed values.
    The quotient is formed with integer arithmetic, so a mean that lies exactly on a
    rounding boundary is never misrounded by an intermediate binary or decimal step.
    NULL when count is 0 or NULL.
    """
    scale = F.lit(10**places).cast(EXACT)
    scaled = total.cast(EXACT) * scale
    divisor = F.when(count > 0, count.cast(EXACT))
    remainder = scaled % divisor
    quotient = ((scaled - remainder) / divisor).cast(EXACT)
    carry = F.when(F.abs(remainder) * 2 >= divisor, F.signum(scaled).cast(EXACT)).otherwise(F.lit(0).cast(EXACT))
    return ((quotient + carry) / scale).cast("double")
