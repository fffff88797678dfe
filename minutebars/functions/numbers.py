"""Predicates and cleaning functions for doubles that may be null, NaN or infinite."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR."""
    return reduce(operator.or_, conditions)


def is_finite(name: str) -> Column:
    """Return true for finite values and false (never null) otherwise."""
    return F.col(name).isNotNull() & (F.abs(name) < math.inf)


def is_positive(name: str) -> Column:
    """Return a filter for finite positive values. NaN fails, as Spark sorts it above infinity."""
    return (F.col(name) > 0) & (F.col(name) < math.inf)


def nan_to_null(name: str) -> Column:
    """Replace NaN with null, leaving infinities unchanged."""
    return F.when(~F.isnan(name), F.col(name))


def is_non_constant(name: str) -> Column:
    """Check whether a group has multiple distinct values. Unlike a variance test, this is exact."""
    return F.min(name) < F.max(name)


def correlation(left: str, right: str) -> Column:
    """Compute a group's Pearson correlation; null, not an error, if either column is constant."""
    denominator = F.stddev_pop(left) * F.stddev_pop(right)
    return F.when(
        is_non_constant(left) & is_non_constant(right),
        F.try_divide(F.covar_pop(left, right), denominator),
    )
