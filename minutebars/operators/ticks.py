"""Aggregate trade ticks into bars, running totals and sliding windows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, time, timedelta
from functools import reduce
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutebars.functions import clock
from minutebars.functions.intervals import BarInterval, common_step_minutes
from minutebars.functions.numbers import is_positive
from minutebars.market import ZONE
from minutebars.operators import spans
from minutebars.operators.cuts import Cuts
from minutebars.operators.ordered import as_of_join, with_running_aggregates
from minutebars.operators.rows import evaluate_once
from minutebars.schemas import OHLCV

# Sentinel tick id for bars, so that a bar sorts before every trade with the same timestamp.
_MIN_TICK_ID = -(2**63)


def filter_valid_ticks(ticks: DataFrame) -> DataFrame:
    """Keep ticks with a symbol, a timestamp and positive price and size, including duplicates."""
    has_symbol_and_ts = F.col("symbol").isNotNull() & F.col("ts").isNotNull()
    return ticks.filter(
        has_symbol_and_ts & is_positive("price") & (F.col("shares") > 0)
    )


def deduplicate_valid_ticks(ticks: DataFrame) -> DataFrame:
    """Return the distinct valid ticks. Rows that share a ``tick_id`` are duplicates."""
    return (
        filter_valid_ticks(ticks)
        .select("tick_id", "symbol", "ts", "price", "shares")
        .distinct()
    )


def filter_ticks_as_of(
    ticks: DataFrame, as_of: datetime, days: int = 1, zone: str = ZONE
) -> DataFrame:
    """Keep ticks from the last ``days`` local dates with event and arrival times before ``as_of``.

    All bounds are literals, so the predicates are pushed down to the scan.
    """
    if as_of.tzinfo is None or days < 1:
        raise ValueError("as_of needs a time zone, and days must be at least 1")
    first_day = as_of.astimezone(ZoneInfo(zone)).date() - timedelta(days=days - 1)
    start = datetime.combine(first_day, time.min, ZoneInfo(zone))
    in_time_range = (F.col("ts") >= start) & (F.col("ts") < as_of)
    return ticks.filter(in_time_range & (F.col("received_at") < as_of))


def build_interval_bars(
    ticks: DataFrame, intervals: Sequence[str], zone: str = ZONE
) -> DataFrame:
    """Build bars for each of ``intervals``, with the start as both an instant and a local time.

    Ticks are pre-aggregated once, at the largest step that divides every interval. Longer intervals
    are rolled up from these base bars, and an interval equal to the step needs no further shuffle.
    """
    parsed_intervals = [BarInterval.parse(label) for label in dict.fromkeys(intervals)]
    step_minutes = common_step_minutes(parsed_intervals)
    typed_ticks = ticks.withColumn("shares", F.col("shares").cast("double"))
    base_bars = evaluate_once(spans.every(typed_ticks, step_minutes))
    bar_dfs = [
        base_bars.withColumn("bar_interval", F.lit(interval.label))
        for interval in parsed_intervals
        if interval.minute_count == step_minutes
    ]
    rollup_keys = [
        F.struct(
            F.lit(interval.label).alias("bar_interval"),
            interval.first_instant(F.col("first.ts"), zone).alias("bar_start"),
        )
        for interval in parsed_intervals
        if interval.minute_count != step_minutes
    ]
    if rollup_keys:
        exploded_bars = base_bars.drop("bar_start").select(
            "*", F.inline(F.array(*rollup_keys))
        )
        bar_dfs.append(
            spans.merge(exploded_bars, ["symbol", "bar_start", "bar_interval"])
        )
    return spans.with_bar_columns(reduce(DataFrame.unionByName, bar_dfs)).select(
        "bar_interval",
        "symbol",
        "bar_start",
        clock.to_local_ntz(F.col("bar_start"), zone).alias("date"),
        *OHLCV,
        "tick_count",
    )


def with_running_vwap(ticks: DataFrame, zone: str = ZONE) -> DataFrame:
    """Compute the running volume, high, low and VWAP at each valid tick, per symbol and day."""
    splitter = Cuts.drawn_from(ticks, F.unix_micros("ts"), F.col("tick_id"))
    chunked = splitter.with_chunk(deduplicate_valid_ticks(ticks))
    chunked = chunked.withColumn("trade_date", clock.local_date(F.col("ts"), zone))
    session_keys = ["symbol", "trade_date"]
    aggs = {
        "running_shares": (F.sum, F.col("shares")),
        "running_high": (F.max, F.col("price")),
        "running_low": (F.min, F.col("price")),
        "turnover": (F.sum, F.col("price") * F.col("shares")),
    }
    return with_running_aggregates(
        chunked, session_keys, ["ts", "tick_id"], F.col("chunk"), aggs
    ).select(
        "tick_id",
        *session_keys,
        "running_shares",
        "running_high",
        "running_low",
        (F.col("turnover") / F.col("running_shares")).alias("running_vwap"),
    )


def compare_with_last_bar(
    ticks: DataFrame, bars: DataFrame, zone: str = ZONE
) -> DataFrame:
    """Compare each valid tick's price with the close of its symbol's last completed minute bar."""
    traded_at = clock.to_local_micros(F.col("ts"), zone)
    completed_bars = bars.select(
        "symbol",
        (clock.ntz_to_micros(F.col("date")) + clock.MICROS_PER_MINUTE).alias("at"),
        F.lit(_MIN_TICK_ID).alias("tick_id"),
        F.col("date").alias("bar_date"),
        F.col("close").alias("bar_close"),
    )
    splitter = Cuts.drawn_from(
        ticks.withColumn("at", traded_at), F.col("at"), F.col("tick_id")
    )
    events = splitter.with_chunk(
        deduplicate_valid_ticks(ticks).withColumn("at", traded_at)
    )
    return as_of_join(
        events, splitter.with_chunk(completed_bars), ["symbol"], "at", F.col("chunk")
    ).select(
        "tick_id",
        "symbol",
        "bar_date",
        "bar_close",
        (F.col("price") / F.col("bar_close")).alias("price_ratio"),
    )


def aggregate_sector_windows(
    ticks: DataFrame,
    companies: DataFrame,
    length_minutes: int = 15,
    slide_minutes: int = 5,
) -> DataFrame:
    """Aggregate trading activity by sliding window, sector and exchange.

    Ticks are pre-aggregated by symbol and slide interval before the join, then by sector and slide
    interval before being exploded into the overlapping windows.
    """
    if length_minutes % slide_minutes:
        raise ValueError("a window's length must be a multiple of its slide")
    slide_start = clock.floor_instant(F.col("ts"), slide_minutes).alias("window_start")
    symbol_totals = ticks.groupBy("symbol", slide_start).agg(
        F.count("*").alias("tick_count"),
        F.sum("shares").alias("shares"),
        F.sum(F.col("price") * F.col("shares")).alias("turnover"),
    )
    keys = ["window_start", "sector", "exchange"]
    sector_totals = add_up_trading(
        symbol_totals.join(companies, "symbol", "left"), keys
    )
    window_starts = (
        clock.add_elapsed_minutes(F.col("window_start"), -offset)
        for offset in range(0, length_minutes, slide_minutes)
    )
    return add_up_trading(
        sector_totals.withColumn("window_start", F.explode(F.array(*window_starts))),
        keys,
    )


def add_up_trading(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum ``tick_count``, ``shares`` and ``turnover``, grouped by ``keys``."""
    sums = (F.sum(name).alias(name) for name in ("tick_count", "shares", "turnover"))
    return parts.groupBy(*keys).agg(*sums)
