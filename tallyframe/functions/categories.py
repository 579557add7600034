"""Categorical encoding helpers. Strings are matched exactly and nulls are preserved."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import floor, get, lit, when

from tallyframe.functions.columns import ColumnOrName, as_column


def is_present(value: ColumnOrName, missing_value: Any) -> Column:
    """Return true if the value is neither null nor the source's missing-value sentinel."""
    value = as_column(value)
    return value.isNotNull() & (value != missing_value)


def recode(
    value: ColumnOrName, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Recode values using a small mapping. Unmapped values become `default`."""
    value = as_column(value)
    recoded = when(value.isNull(), None)
    for old, new in mapping.items():
        recoded = recoded.when(value == old, new)
    return recoded.otherwise(default)


def ordinal_label(code: ColumnOrName, labels: Sequence[str]) -> Column:
    """Return the label for a zero-based code, or null if the code is out of range."""
    return get(lit(list(labels)), as_column(code))


def ordinal_code(value: ColumnOrName, levels: Sequence[Any], first: int = 0) -> Column:
    """Return the value's index in `levels`, starting at `first`, or null if it is not listed.

    Use it as a sort key to order groups by level rather than alphabetically.
    """
    return recode(value, {level: code for code, level in enumerate(levels, first)})


def collapse_levels(value: ColumnOrName, keep: Sequence[Any], other: Any) -> Column:
    """Replace every level not in `keep` with `other`."""
    value = as_column(value)
    return when(~value.isin(*keep), other).otherwise(value)


def indicator(value: ColumnOrName, level: Any) -> Column:
    """Return a dummy variable: 1 for `level` and 0 for all other levels, which form the reference category."""
    return (as_column(value) == level).cast("int")


def binarize(value: ColumnOrName, threshold: float) -> Column:
    """Convert an ordinal value to a binary label: 1 at or above the threshold, otherwise 0."""
    return (as_column(value) >= threshold).cast("int")


def bin_index(value: ColumnOrName, width: float) -> Column:
    """Return the value's fixed-width bin index, for methods that need categorical input."""
    return floor(as_column(value) / width)
