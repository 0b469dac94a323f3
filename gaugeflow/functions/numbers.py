"""Numeric expressions: reading values, quality codes and exact rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Values at or above this are the service's "no value" sentinels (999999, 999999999).
SENTINEL_LIMIT = 999999

#: Warehouse type of a reading value (cm for levels, m3/s for discharge).
VALUE_TYPE = "decimal(18,6)"


def reading_value(text: Column, limit: float = SENTINEL_LIMIT) -> Column:
    """Reading text as a decimal; NULL when missing, not a number, NaN or a sentinel.

    The comparison is made on a wide decimal so huge sentinels never overflow
    into a wrong value; negative levels are valid and kept.
    """
    wide = text.try_cast("decimal(38,6)")
    return F.when(wide < F.lit(limit), wide.try_cast(VALUE_TYPE))


def double_reading_value(value: Column, limit: float = SENTINEL_LIMIT) -> Column:
    """A numeric payload value as a decimal; NULL when NaN, missing or a sentinel."""
    return F.when(~F.isnan(value) & (value < F.lit(limit)), value.cast("decimal(38,6)").try_cast(VALUE_TYPE))


def quality_code(text: Column) -> Column:
    """Quality code text ('00', '0', '0.0', '25') as a small integer; NULL when not numeric."""
    return text.try_cast("decimal(12,4)").try_cast("smallint")


def mean_half_up(total: Column, count: Column, digits: int = 1) -> Column:
    """``total / count`` rounded half away from zero, computed exactly.

    Decimal division in Spark rounds the quotient to a fixed scale first, so
    rounding that quotient again can move a value just below a tie up to the
    next step.  Here the quotient is split into an integer part and an exact
    remainder, and the remainder alone decides the last digit.  NULL when
    ``count`` is 0 or either input is NULL.
    """
    n = count.cast("decimal(20,0)")
    scaled = F.abs(total).cast("decimal(38,6)") * F.lit(10 ** digits).cast("decimal(10,0)")
    rest = scaled % n
    whole = ((scaled - rest) / n).cast("decimal(38,0)")
    bumped = whole + F.when(rest * 2 >= n, 1).otherwise(0)
    signed = F.when(total < 0, -bumped).otherwise(bumped)
    return F.when(n > 0, signed.cast("double") / (10 ** digits))


def round_half_up(value: Column, digits: int = 1) -> Column:
    """Round a decimal half away from zero and return a double."""
    return F.round(value, digits).cast("double")
