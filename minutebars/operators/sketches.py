"""Approximate aggregations using bounded-size sketches, which tasks build locally and then merge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutebars.functions.clock import local_date, to_local_ntz, week_start
from minutebars.market import SCHEDULE, PollSchedule
from minutebars.operators.bars import has_key, trade_date
from minutebars.schemas import BAR_KEY

# 2^14 registers take 16 KB and give a standard error of 0.8%.
HLL_REGISTER_BITS = 14
# The quantile rank error is at most 0.1% of a group's rows.
QUANTILE_ACCURACY = 1_000
PERCENTILES = (50, 90, 99)
# With this many counters, the error in a frequent item's count is under 0.03% of all rows.
MAX_TRACKED_ITEMS = 10_000


def build_daily_sketches(stored_bars: DataFrame) -> DataFrame:
    """Compute each day's exact row count and HyperLogLog sketches of its symbols and bar keys."""
    return (
        stored_bars.filter(has_key())
        .groupBy(trade_date().alias("trade_date"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64("symbol"), HLL_REGISTER_BITS).alias("symbols"),
            F.hll_sketch_agg(F.xxhash64(*BAR_KEY), HLL_REGISTER_BITS).alias("bars"),
        )
    )


def estimate_period_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct symbols and bars per day, week and month using only the daily sketches."""
    day = F.col("trade_date")
    period_starts = {
        "day": day,
        "week": week_start(day),
        "month": F.trunc(day, "month"),
    }
    periods = (
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    )
    return (
        sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("symbols")).alias("symbol_estimate"),
            F.hll_sketch_estimate(F.hll_union_agg("bars")).alias("bar_estimate"),
        )
    )


def _build_percentile_columns(name: str) -> list[Column]:
    quantiles = F.percentile_approx(
        name, [p / 100 for p in PERCENTILES], QUANTILE_ACCURACY
    )
    return [
        quantiles[index].alias(f"p{p}_{name}") for index, p in enumerate(PERCENTILES)
    ]


def estimate_delivery_latency(
    bars: DataFrame, schedule: PollSchedule = SCHEDULE
) -> DataFrame:
    """Estimate delivery latency per day. A bar is late if sent after its scheduled poll minute."""
    local_sent_at = to_local_ntz(F.col("sent_at"), schedule.zone)
    latency_seconds = (
        (local_sent_at - F.col("date")).cast("decimal(18, 6)").cast("double")
    )
    return (
        bars.withColumn("seconds", latency_seconds)
        .groupBy(local_sent_at.cast("date").alias("sent_date"))
        .agg(
            F.count("*").alias("message_count"),
            F.count_if(F.col("seconds") >= 60 * (schedule.lag_minutes + 1)).alias(
                "late_count"
            ),
            F.max("seconds").alias("max_seconds"),
            *_build_percentile_columns("seconds"),
        )
    )


def estimate_trade_size_quantiles(trades: DataFrame) -> DataFrame:
    """Compute the minimum, maximum and approximate percentiles of trade size per symbol."""
    return trades.groupBy("symbol").agg(
        F.count("*").alias("tick_count"),
        F.min("shares").alias("min_shares"),
        F.max("shares").alias("max_shares"),
        *_build_percentile_columns("shares"),
    )


def estimate_frequent_symbols(ticks: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return the symbols estimated to account for at least ``min_share`` of a UTC week's rows."""
    top_symbols = F.expr(
        f"approx_top_k(symbol, {int(2 / min_share)}, {MAX_TRACKED_ITEMS})"
    )
    return (
        ticks.filter(F.col("symbol").isNotNull())
        .groupBy(
            week_start(local_date(F.col("received_at"), "UTC")).alias("week_start")
        )
        .agg(F.count("*").alias("week_rows"), top_symbols.alias("frequent"))
        .select(
            "week_start",
            "week_rows",
            F.inline("frequent").alias("symbol", "row_estimate"),
        )
        .filter(F.col("row_estimate") >= min_share * F.col("week_rows"))
        .select("week_start", "symbol", "week_rows", "row_estimate")
    )
