"""General-purpose column and aggregation helpers."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, isnotnull, lit, max_by, when

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a string array literal. Passing a list to ``lit`` would make several JVM calls per element."""
    return lit(np.array(list(values), dtype=str))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def all_not_null(*cols: ColumnOrName) -> Column:
    """Check that all columns are non-null. Empty strings are allowed."""
    return all_of(isnotnull(col) for col in cols)


def all_non_empty(*cols: ColumnOrName) -> Column:
    """Check that all string columns are non-null and non-empty."""
    return all_of(as_column(col) != "" for col in cols)


def is_finite(col: ColumnOrName) -> Column:
    """Check that the value is finite. NaN fails because Spark orders it above infinity."""
    return F.abs(col) < math.inf


def finite_or_null(col: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(col), as_column(col))


def last_non_null(col: ColumnOrName, order_by: ColumnOrName) -> Column:
    """Return the group's last non-null value by ``order_by``, regardless of partitioning."""
    return max_by(col, when(isnotnull(col), as_column(order_by)))


def total(col: ColumnOrName) -> Column:
    """Return the group's sum, 0 if it has no non-null values, or null if the sum is not finite."""
    return finite_or_null(coalesce(F.sum(col), lit(0.0)))


def mean(col: ColumnOrName) -> Column:
    """Return the group's mean, or null if it has no non-null values or the sum overflows."""
    return finite_or_null(avg(col))
