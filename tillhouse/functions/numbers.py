"""Strict parsers for numeric strings. Each returns null for invalid input.

A plain cast would accept `NaN`, `Infinity` and `1d`, and would reject `3.0` as a count.
"""

import decimal
import sys

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, btrim, lit, regexp_replace, when
from pyspark.sql.types import DecimalType

from tillhouse.schemas import MONEY

# Matches digits with an optional sign, fraction, exponent and surrounding spaces.
DECIMAL_PATTERN = r"\A *[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)? *\z"

# Matches everything in a decimal number except the mantissa digits.
EXPONENT_OR_NON_DIGIT_PATTERN = r"[eE].*|\D"

WHOLE_NUMBER_TYPE = DecimalType(16, 0)


def is_number(text: Column) -> Column:
    """Return whether `text` is a decimal number, or null for null input."""
    return text.rlike(DECIMAL_PATTERN)


def is_finite(number: Column) -> Column:
    """Return whether a double is neither infinite nor NaN, or null for null input.

    Uses a range check to allow predicate pushdown.
    """
    return number.between(-sys.float_info.max, sys.float_info.max)


def to_double(text: Column) -> Column:
    """Parse `text` as a double with no extra rounding. Return null if it is invalid or out of range."""
    number = text.try_cast("double")
    return when(is_number(text) & is_finite(number), number)


def to_decimal(text: Column, decimal_type: DecimalType = MONEY) -> Column:
    """Parse `text` as `decimal_type`, rounding half away from zero. Return null if it is invalid or out of range."""
    # Rescaling a value such as 1E-99999999 would take minutes, so replace tiny values with 0 before casting.
    underflows = F.abs(text.try_cast("double")) < 10.0 ** -(decimal_type.scale + 1)
    return when(
        is_number(text), when(underflows, "0").otherwise(text).try_cast(decimal_type)
    )


def to_count(text: Column) -> Column:
    """Parse `text` as a bigint if it is a whole number (`3`, `3.0`, `0.3E1`) of at most 16 digits."""
    rounded = to_decimal(text, WHOLE_NUMBER_TYPE).cast("bigint")
    # Compare digits instead of values to detect arbitrarily small fractional parts.
    return when(
        _significant_digits(text) == _significant_digits(rounded.cast("string")),
        rounded,
    )


def exact_sum(texts: Column) -> Column:
    """Sum the valid numbers in a string array, rounding once to a double. Return null if there are none.

    Uses Python decimals because Spark's 38-digit precision cannot hold both 1E17 and 1E-25.
    """

    @arrow_udf("double")
    def sum_arrays(batch: pa.Array) -> pa.Array:
        def sum_decimals(values: list[str]) -> float:
            # Skip values that are 0 as a double: expanding one such as 1E-99999999 would take minutes.
            return float(sum(decimal.Decimal(text) for text in values if float(text)))

        with decimal.localcontext(decimal.Context(prec=decimal.MAX_PREC)):
            return pa.array(
                [
                    sum_decimals(values) if values else None
                    for values in batch.to_pylist()
                ],
                pa.float64(),
            )

    return sum_arrays(F.filter(texts, lambda text: to_double(text).isNotNull()))


def _significant_digits(text: Column) -> Column:
    return btrim(regexp_replace(text, EXPONENT_OR_NON_DIGIT_PATTERN, ""), lit("0"))
