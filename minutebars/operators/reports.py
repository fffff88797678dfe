"""Dashboard reports over the star schema.

Facts are aggregated per symbol and day before being joined to a dimension. This shrinks the join
input by a factor of a few hundred and removes skew across symbols.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minutebars.functions.clock import minute_of_day
from minutebars.operators.bars import trade_date

_PERIOD_PARTS = {
    "year": F.year,
    "quarter": F.quarter,
    "month": F.month,
    "day": F.dayofmonth,
}


def _build_sum_columns() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("bar_count", "volume", "turnover")]


def summarize_sectors(
    daily_bars: DataFrame, companies: DataFrame, exchanges: DataFrame
) -> DataFrame:
    """Aggregate trading by day, sector, country and currency. Unknown companies group under nulls."""
    return (
        daily_bars.join(companies, "symbol", "left")
        .groupBy("trade_date", "sector", "exchange")
        .agg(F.count("*").alias("symbol_count"), *_build_sum_columns())
        .join(exchanges, "exchange", "left")
        .groupBy("trade_date", "sector", "country", "currency")
        .agg(
            F.weekofyear("trade_date").alias("week"),
            F.dayofweek("trade_date").alias("weekday"),
            F.sum("symbol_count").alias("symbol_count"),
            *_build_sum_columns(),
        )
    )


def rollup_by_calendar(daily_bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Roll up each exchange's totals by day, month, quarter, year and all time."""
    parts = list(_PERIOD_PARTS)
    grouping_sets = [["exchange", *parts[:depth]] for depth in range(len(parts) + 1)]
    grain_candidates = (
        F.when(F.col(part).isNotNull(), part) for part in reversed(parts)
    )
    totals = (
        daily_bars.join(companies, "symbol", "left")
        .withColumns(
            {
                name: extract_part("trade_date")
                for name, extract_part in _PERIOD_PARTS.items()
            }
        )
        .groupingSets(grouping_sets, "exchange", *parts)
        .agg(F.count_distinct("symbol").alias("symbol_count"), *_build_sum_columns())
    )
    grain = F.coalesce(*grain_candidates, F.lit("all")).alias("grain")
    return totals.select("exchange", grain, *totals.columns[1:])


def compute_volume_profile(bars: DataFrame, slot_minutes: int = 30) -> DataFrame:
    """Compute each symbol's volume distribution by intraday time slot, across all days."""
    volume = F.col("volume")
    symbol_window = Window.partitionBy("symbol")
    slot = minute_of_day(F.col("date"), slot_minutes).alias("slot_minute")
    cumulative_volume = F.sum(volume).over(symbol_window.orderBy("slot_minute"))
    total_volume = F.sum(volume).over(symbol_window)
    return (
        bars.groupBy("symbol", trade_date().alias("day"), slot)
        .agg(F.count("*").alias("bar_count"), F.sum(volume).alias("volume"))
        .withColumn("day_no", F.dense_rank().over(symbol_window.orderBy("day")))
        .groupBy("symbol", "slot_minute")
        .agg(
            F.sum("bar_count").alias("bar_count"),
            F.sum(volume).alias("volume"),
            F.max("day_no").alias("day_no"),
        )
        .select(
            "symbol",
            "slot_minute",
            "bar_count",
            (volume / F.max("day_no").over(symbol_window)).alias("mean_volume"),
            F.try_divide(volume, total_volume).alias("volume_share"),
            F.try_divide(cumulative_volume, total_volume).alias("cumulative_share"),
        )
    )
