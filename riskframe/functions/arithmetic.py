"""Arithmetic expressions with the null handling that the feature definitions require."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    equal_null,
    floor,
    greatest,
    lit,
    nanvl,
    try_divide,
    try_multiply,
    when,
)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning infinity with the sign of x for x/0 and null for 0/0.

    The infinity propagates to the group's maximum and mean and invalidates them; dropping it would
    give a misleading finite value. Use ``try_divide`` where x/0 should simply be null.
    """
    signed_infinity = try_multiply(numerator, lit(math.inf))
    zero_division_case = when(equal_null(denominator, lit(0)), signed_infinity)
    return nan_to_null(zero_division_case.otherwise(try_divide(numerator, denominator)))


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark treats NaN as larger than any other number."""
    return nanvl(value, lit(None))


def floor_divide(value: Column, divisor: float) -> Column:
    """Divide and round toward negative infinity, returning a double."""
    quotient = value / divisor
    # Doubles from 2 ** 53 up are already integral, and larger ones overflow ``floor``'s bigint.
    return when(F.abs(quotient) < 2.0**53, floor(quotient)).otherwise(quotient)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def positive_part(value: Column) -> Column:
    """Clip negative values to 0; null also becomes 0."""
    return greatest(value, lit(0.0))
