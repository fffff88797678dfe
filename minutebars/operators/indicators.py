"""Technical indicators over each symbol's minute bars. All expect one valid bar per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from minutebars.functions import clock
from minutebars.operators import ordered
from minutebars.operators.bars import trade_date, trade_week


def price_bands(bars: DataFrame, period: int = 20, num_std: float = 2.0) -> DataFrame:
    """Compute the moving average, Bollinger Bands and Donchian channel over ``period`` bars."""

    def build_rolling_stats(window: WindowSpec) -> dict[str, Column]:
        rolling_window = window.rowsBetween(1 - period, Window.currentRow)
        return {
            "complete": F.row_number().over(window) >= period,
            "mean": F.avg("close").over(rolling_window),
            "spread": F.stddev_pop("close").over(rolling_window),
            "highest": F.max("high").over(rolling_window),
            "lowest": F.min("low").over(rolling_window),
        }

    indicators = {
        "moving_average": F.col("mean"),
        "upper_band": F.col("mean") + num_std * F.col("spread"),
        "lower_band": F.col("mean") - num_std * F.col("spread"),
        "channel_high": F.col("highest"),
        "channel_low": F.col("lowest"),
    }
    with_stats = ordered.with_row_window(
        bars, ["symbol"], ["date"], trade_week(), build_rolling_stats, before=period - 1
    )
    output_cols = (
        F.when(F.col("complete"), expr).alias(name) for name, expr in indicators.items()
    )
    return with_stats.select("symbol", "date", *output_cols)


def realized_volatility(bars: DataFrame) -> DataFrame:
    """Compute the square root of the sum of squared bar-to-bar log returns per symbol and day."""
    day_window = Window.partitionBy("symbol", "trade_date").orderBy("date")
    log_return = F.col("move")
    return (
        bars.withColumn("trade_date", trade_date())
        .withColumn("move", F.log(F.col("close") / F.lag("close").over(day_window)))
        .groupBy("symbol", "trade_date")
        .agg(
            F.count(log_return).alias("move_count"),
            F.sqrt(F.sum(log_return * log_return)).alias("volatility"),
            F.max(F.abs(log_return)).alias("largest_move"),
        )
    )


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Return each symbol's maximum drawdown with its peak, trough and recovery dates.

    A drawdown recovers at the next bar that closes at the running peak. Each week is reduced to its
    largest drawdown and its first such bar, so the per-symbol step handles only one row per week.
    """
    date = F.col("date")
    peak = F.struct("close", clock.reverse_time_key(date).alias("earliness"), "date")
    with_peak = ordered.with_running_aggregates(
        bars, ["symbol"], ["date"], trade_week(), {"peak": (F.max, peak)}
    ).withColumns(
        {
            "week": trade_week(),
            "depth": 1 - F.col("close") / F.col("peak.close"),
            "at_peak": F.when(F.col("close") == F.col("peak.close"), date),
        }
    )
    rest_of_week = Window.partitionBy("symbol", "week").orderBy(date.desc())
    drawdown = F.struct(
        "depth",
        clock.reverse_time_key(date).alias("earliness"),
        F.col("peak.date").alias("peak_date"),
        date.alias("trough_date"),
        "recovery_date",
    )
    later_weeks = (
        Window.partitionBy("symbol")
        .orderBy(F.desc("week"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    recovery_date = F.coalesce("fall.recovery_date", F.min("at_peak").over(later_weeks))
    date_cols = (
        F.when(F.col("fall.depth") > 0, F.col("fall")[name]).alias(name)
        for name in ("peak_date", "trough_date", "recovery_date")
    )
    return (
        with_peak.withColumn("recovery_date", F.min("at_peak").over(rest_of_week))
        .groupBy("symbol", "week")
        .agg(F.max(drawdown).alias("fall"), F.min("at_peak").alias("at_peak"))
        .withColumn("recovery", recovery_date)
        .groupBy("symbol")
        .agg(
            F.max(F.col("fall").withField("recovery_date", F.col("recovery"))).alias(
                "fall"
            )
        )
        .select("symbol", F.col("fall.depth").alias("max_drawdown"), *date_cols)
    )


def macd(bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9) -> DataFrame:
    """Compute the fast and slow EMAs of close, the MACD line and the signal line.

    An EMA of an EMA is a fixed linear combination of the two EMAs taken separately. The signal line
    can therefore be derived from three EMAs of close, all computed in a single pass.
    """
    if signal in (fast, slow):
        raise ValueError("the signal span must differ from the fast and the slow span")
    spans = {"ema_fast": fast, "ema_slow": slow, "ema_signal": signal}

    def build_signal_term(name: str) -> Column:
        decay = ordered.get_decay_factor(spans[name])
        signal_decay = ordered.get_decay_factor(signal)
        return (
            decay
            * (1 - signal_decay)
            / (decay - signal_decay)
            * (F.col(name) - F.col("ema_signal"))
        )

    closes = bars.select("symbol", "date", "close")
    numbered = ordered.with_row_number(
        closes, ["symbol"], ["date"], trade_week(), "bar_no"
    )
    return ordered.with_exponential_averages(
        numbered, ["symbol"], "bar_no", "close", spans
    ).select(
        "symbol",
        "date",
        "ema_fast",
        "ema_slow",
        (F.col("ema_fast") - F.col("ema_slow")).alias("macd"),
        (build_signal_term("ema_fast") - build_signal_term("ema_slow")).alias(
            "signal_line"
        ),
    )
