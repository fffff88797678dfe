"""The calendar dimension: one row per distinct bar timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def calendar_attributes(timestamps: DataFrame) -> DataFrame:
    """Derive the eleven calendar columns from each ``datetime``.

    ``year`` is the calendar year while ``week`` is the ISO week, so 2024-12-30 is week 1 of 2024.
    ``weekday`` runs from 1 on Sunday to 7 on Saturday.
    """
    day = F.col("datetime").cast("date")
    return timestamps.select(
        "datetime",
        day.alias("date"),
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.dayofmonth(day).alias("day"),
        F.quarter(day).alias("quarter"),
        F.weekofyear(day).alias("week"),
        F.dayofweek(day).alias("weekday"),
        F.hour("datetime").alias("hour"),
        F.minute("datetime").alias("minute"),
        F.second("datetime").alias("second"),
    )


def bar_times(bars: DataFrame) -> DataFrame:
    """Select the non-null bar timestamps as ``datetime``."""
    return bars.select(F.col("date").alias("datetime")).dropna()


def build_calendar(bars: DataFrame) -> DataFrame:
    """Build one calendar row per distinct bar timestamp. Only the timestamp column is shuffled."""
    return calendar_attributes(bar_times(bars).distinct())
