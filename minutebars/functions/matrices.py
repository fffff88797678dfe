"""Convert per-symbol daily series to matrix rows for vectorized processing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from minutebars.session import register_module_by_value

register_module_by_value(__name__)


def collect_daily_series(value: Column) -> Column:
    """Aggregate a symbol's ``(day, value)`` points into a list. Expects at most one per day."""
    return F.collect_list(
        F.struct(F.unix_date("trade_date").alias("day"), value.alias("value"))
    )


def series_days(series: pa.ListArray) -> np.ndarray:
    """Return the sorted distinct days across all series."""
    return np.unique(series.flatten().field("day").to_numpy())


def series_matrix(
    series: pa.ListArray, days: np.ndarray, fill_value: float
) -> np.ndarray:
    """Build a matrix with one row per series and one column per day. ``days`` must be sorted."""
    points = series.flatten()
    row_indices = np.repeat(np.arange(len(series)), series.value_lengths().to_numpy())
    col_indices = np.searchsorted(days, points.field("day").to_numpy())
    matrix = np.full((len(series), len(days)), fill_value)
    matrix[row_indices, col_indices] = points.field("value").to_numpy(
        zero_copy_only=False
    )
    return matrix
