"""Ratios of counts."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, lit, try_divide, when


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def rounded_ratio(numerator: Column, denominator: Column, decimals: int = 4) -> Column:
    """Divide two counts with exact half-even rounding, returning null if the denominator is zero.

    Rounding a floating-point quotient would mishandle ties with no exact binary representation.
    """
    scaled = numerator.cast("decimal(38,0)") * 10**decimals
    denominator = denominator.cast("decimal(38,0)")
    quotient = call_function("div", scaled, denominator)
    twice_rem = 2 * (scaled % denominator)
    round_up = (twice_rem > denominator) | (
        (twice_rem == denominator) & (quotient % 2 == 1)
    )
    return when(denominator > 0, (quotient + round_up.cast("long")) / 10**decimals)
