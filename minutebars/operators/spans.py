"""Spans: partial aggregates of trades that can be merged in any order into bars or bursts.

A span has the ``first`` and the ``last`` trade, the ``high`` and ``low`` price, the total
``shares`` and a ``tick_count``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minutebars.functions.clock import add_elapsed_minutes, floor_instant
from minutebars.operators.rows import join_skewed
from minutebars.schemas import DOUBLE, TIMESTAMP, LONG, struct

# Structs compare field by field, so trades are ordered by timestamp and then by tick ID.
TRADE = struct(ts=TIMESTAMP, tick_id=LONG, price=DOUBLE)


def every(trades: DataFrame, interval_minutes: int) -> DataFrame:
    """Build one span per symbol and ``bar_start``, using tumbling windows of ``interval_minutes``."""
    trade_spans = trades.withColumns(
        {
            "bar_start": floor_instant(F.col("ts"), interval_minutes),
            "first": F.struct(*TRADE.names),
            "last": F.struct(*TRADE.names),
            "high": F.col("price"),
            "low": F.col("price"),
            "tick_count": F.lit(1),
        }
    )
    return merge(trade_spans, ["symbol", "bar_start"])


def merge(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate spans into one span per key."""
    return spans.groupBy(*keys).agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.sum("shares").alias("shares"),
        F.sum("tick_count").alias("tick_count"),
    )


def merge_spans(spans: DataFrame, gap_minutes: int) -> DataFrame:
    """Sessionize each symbol's spans, merging those that overlap or are at most ``gap_minutes`` apart.

    Trades within an interval of that length always share a burst, so pre-aggregate them with
    ``every``. Even a hot symbol's window partition then has at most one row per interval.
    """
    symbol_window = Window.partitionBy("symbol").orderBy("first.ts", "first.tick_id")
    previous_end = F.max("last.ts").over(
        symbol_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_burst = F.col("first.ts") > add_elapsed_minutes(previous_end, gap_minutes)
    sessionized = spans.withColumn("after_pause", is_new_burst).withColumn(
        "burst_no", F.count_if("after_pause").over(symbol_window)
    )
    return merge(sessionized, ["symbol", "burst_no"]).drop("burst_no")


def extend(bursts: DataFrame, new_spans: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge ``new_spans`` into ``bursts``, re-sorting only bursts within the affected time range."""
    time_bounds = new_spans.groupBy("symbol").agg(
        add_elapsed_minutes(F.min("first.ts"), -gap_minutes).alias("since"),
        add_elapsed_minutes(F.max("last.ts"), gap_minutes).alias("until"),
    )
    is_affected = (F.col("last.ts") >= F.col("since")) & (
        F.col("first.ts") <= F.col("until")
    )
    columns = new_spans.drop("bar_start").columns
    bursts = join_skewed(bursts, time_bounds, ["symbol"], "left")
    affected_bursts = bursts.filter(is_affected).select(columns)
    merged_bursts = merge_spans(
        affected_bursts.union(new_spans.select(columns)), gap_minutes
    )
    return (
        bursts.filter(~is_affected.eqNullSafe(True))
        .select(columns)
        .unionByName(merged_bursts)
    )


def with_bar_columns(spans: DataFrame) -> DataFrame:
    """Add the ``open``, ``close`` and ``volume`` bar columns."""
    return spans.withColumns(
        {
            "open": F.col("first.price"),
            "close": F.col("last.price"),
            "volume": F.col("shares").cast("double"),
        }
    )


def with_burst_columns(spans: DataFrame) -> DataFrame:
    """Add the bar columns and the timestamps of the first and last trades."""
    return with_bar_columns(spans).withColumns(
        {"first_ts": F.col("first.ts"), "last_ts": F.col("last.ts")}
    )
