"""Exact decimal arithmetic, half-even rounding and number text.

Temperatures are stored as doubles with two (Celsius) or three (Fahrenheit)
decimals. Averages and unit conversions are computed on the exact decimal
value and rounded half to even, so results do not depend on the order in
which Spark adds the partial sums of a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact type for stored temperatures (at most 4 decimals survive the cast).
TEMP_DECIMAL = "decimal(12,4)"


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact(c) -> Column:
    """The stored double as an exact decimal; null if it is no possible temperature."""
    return as_col(c).try_cast(TEMP_DECIMAL)


def exact_sum(c) -> Column:
    """Sum of the exact decimal values (an algebraic aggregate)."""
    return F.sum(exact(c))


def mean_half_even(total: Column, count: Column, digits: int = 2) -> Column:
    """round_half_even(total / count, digits) as a double; null when count is 0."""
    return F.when(count > 0, F.bround(total / count, digits).cast("double"))


def convert_c_to_f(c, digits: int = 1) -> Column:
    """Celsius to Fahrenheit on the exact decimal, rounded half to even."""
    return F.bround(exact(c) * 9 / 5 + 32, digits).cast("double")


def convert_f_to_c(c, digits: int = 1) -> Column:
    """Fahrenheit to Celsius on the exact decimal, rounded half to even."""
    return F.bround((exact(c) - 32) * 5 / 9, digits).cast("double")


def plain_number_text(c, data_type: str = "double") -> Column:
    """Display text of a number: plain digits, at most 6 fraction digits,
    trailing zeros and a trailing point removed, never scientific; null stays
    null. Integers are written as plain digits."""
    col = as_col(c)
    if data_type in ("int", "integer", "bigint", "long", "smallint", "tinyint"):
        return col.cast("string")
    text = col.cast("decimal(24,6)").cast("string")
    return F.when(text.contains("."), F.regexp_replace(text, r"\.?0+$", "")).otherwise(text)


def na_text(c: Column) -> Column:
    """Text of a value with null written as NA (as R's paste does)."""
    return F.coalesce(c.cast("string"), F.lit("NA"))
