"""Exact decimal arithmetic.

Spark's ``avg`` and ``/`` round to six places, so rounding their result to cents causes double
rounding: a true mean of 0.0049998 becomes 0.01. These helpers round each quotient only once.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, count, when

TOTAL_TYPE = "decimal(22,2)"
_BIGINT_DIGITS = 18


def rounded_ratio(
    numerator: Column, denominator: Column, precision: int = 12, scale: int = 2
) -> Column:
    """Return the exact quotient rounded half away from zero, or null if ``denominator`` is 0.

    This rounding mode depends only on the first discarded digit, so it is enough to truncate the
    quotient to ``scale + 1`` places and round once in the final cast.
    """
    scaled = numerator * 10 ** (scale + 1)
    divisor = when(denominator != 0, denominator)
    if precision < _BIGINT_DIGITS:
        quotient = call_function("div", scaled, divisor)
    else:
        quotient = ((scaled - scaled % divisor) / divisor).cast("decimal(30,0)")
    return (quotient * Decimal(1).scaleb(-scale - 1)).cast(
        f"decimal({precision},{scale})"
    )


def exact_mean(column: str) -> Column:
    """Return the mean of the non-null amounts rounded to cents, or null if there are none."""
    return rounded_ratio(F.sum(column), count(column))


def total(column: Column | str) -> Column:
    """Sum the non-null amounts and cast to ``TOTAL_TYPE``, the type shared by all totals."""
    return F.sum(column).cast(TOTAL_TYPE)
