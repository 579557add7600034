"""Small helpers for building expressions."""

import json
from collections.abc import Iterable
from functools import reduce
from operator import add, and_
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, lit
from pyspark.sql.types import DataType

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return col(column) if isinstance(column, str) else column


def nested_literal(value: Any, data_type: DataType | str) -> Column:
    """Build a nested literal from lists, dicts, numbers and strings.

    The value is sent to the JVM as one JSON string, which Catalyst constant-folds. Generated code references
    the constant rather than inlining it, so a loop that changes the value reuses the compiled code.
    """
    return from_json(lit(json.dumps(value, default=str)), data_type)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(and_, conditions, lit(True))


def weighted_sum(columns: Iterable[ColumnOrName], weights: Iterable[float]) -> Column:
    """Return the weighted sum of the columns, added from left to right."""
    return reduce(
        add, (as_column(c) * float(w) for c, w in zip(columns, weights, strict=True))
    )
