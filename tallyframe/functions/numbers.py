"""Strict numeric parsing, missing-value handling, rounding and number formatting."""

import sys
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, exp, format_string, lit, rint, when

from tallyframe.functions.columns import ColumnOrName, as_column

# Java regexes. Possessive quantifiers prevent backtracking, so long non-numeric fields fail in linear time.
INTEGER_PATTERN = r"[+-]?+[0-9]++"
DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"


def is_finite(value: ColumnOrName) -> Column:
    """Return true if the value is neither NaN nor infinite. Uses a range check to allow predicate pushdown."""
    return as_column(value).between(-sys.float_info.max, sys.float_info.max)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), as_column(value))


def _match_or_null(text: ColumnOrName, pattern: str) -> Column:
    text = as_column(text)
    return when(text.rlike(rf"\A *+{pattern} *+\z"), text)


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a finite double, or return null. Allows surrounding spaces but, unlike a cast, rejects `NaN` and `1d`."""
    return finite_or_null(_match_or_null(text, DECIMAL_PATTERN).try_cast("double"))


def is_decimal(text: ColumnOrName) -> Column:
    """Return true if `parse_decimal` would succeed. Parses the string only once, even inside a conditional."""
    return (
        F.abs(_match_or_null(text, DECIMAL_PATTERN).try_cast("double"))
        <= sys.float_info.max
    )


def parse_integer(text: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse an optionally signed integer as `data_type`, returning null on invalid input or overflow."""
    return _match_or_null(text, INTEGER_PATTERN).try_cast(data_type)


def round_down_to(value: ColumnOrName, step: float) -> Column:
    """Round down to a multiple of `step`. The result is a double to avoid integer overflow."""
    quotient = as_column(value) / step
    rounded = rint(quotient)
    return (rounded - (rounded > quotient).cast("double")) * step


def format_fixed_point(value: ColumnOrName, decimals: int) -> Column:
    """Format the value with exactly `decimals` decimal places, half-even rounding and no thousands separators."""
    value = as_column(value)
    return when(
        value.isNotNull(), format_string(f"%.{decimals}f", bround(value, decimals))
    )


def sigmoid(log_odds: ColumnOrName) -> Column:
    """Convert log odds to a probability."""
    return 1.0 / (1.0 + exp(-as_column(log_odds)))


def evaluate_polynomial(value: ColumnOrName, coefficients: Sequence[float]) -> Column:
    """A polynomial's value by Horner's rule. The constant term comes first."""
    value = as_column(value)
    result = lit(float(coefficients[-1]))
    for coefficient in reversed(coefficients[:-1]):
        result = result * value + float(coefficient)
    return result
