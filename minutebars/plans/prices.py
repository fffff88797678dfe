"""Price jobs: per-symbol bars at any interval and the indicators computed from them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from minutebars.market import ZONE, column_to_symbol
from minutebars.operators import (
    backtest,
    bars,
    corporate_actions,
    indicators,
    reports,
    returns,
    spikes,
    ticks,
)
from minutebars.operators.polls import only_symbols
from minutebars.plans.inputs import read_bars, read_daily, read_trades
from minutebars.schemas import OHLCV
from minutebars.session import get_job_dir
from minutebars.sources.landed import read_table
from minutebars.sources.tables import save

LOOKBACK_AS_OF = datetime(2025, 1, 15, 15, tzinfo=UTC)

# Watchlist tickers, used as the column names of the wide export.
WATCHLIST_COLUMNS = tuple(
    "qovx zulq vexq jarq xobl qimz wuxo yqel kzov uxqa fyzq oqju nqyx".split()
)


def bar_history_lookback(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = LOOKBACK_AS_OF,
    days: int = 1,
    interval: str = "1m",
    zone: str = ZONE,
) -> DataFrame:
    """Build point-in-time bars for the tracked symbols over a lookback window.

    Serves the producer's history request from raw trades. Trades that arrived after ``as_of``
    are excluded, so the result is reproducible.
    """
    as_of_ticks = ticks.filter_ticks_as_of(
        read_table(spark, data_dir, "trade_ticks"), as_of, days, zone
    )
    history = ticks.build_interval_bars(
        ticks.deduplicate_valid_ticks(as_of_ticks), [interval], zone
    )
    tracked_bars = only_symbols(history, read_table(spark, data_dir, "tracked_symbols"))
    return tracked_bars.select("symbol", "bar_start", *OHLCV)


def ticks_to_interval_bars(
    spark: SparkSession,
    data_dir: str,
    intervals: Sequence[str] = ("1m", "1h", "1d"),
    zone: str = ZONE,
) -> DataFrame:
    """Aggregate the full trade history into bars at each of the given intervals.

    ``bar_start`` is an instant and ``date`` is its local time, so the hour repeated when daylight
    saving time ends produces two bars with the same ``date``.
    """
    return ticks.build_interval_bars(read_trades(spark, data_dir), intervals, zone)


def running_session_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the day's running volume, range and volume-weighted average price (VWAP) to each trade.

    VWAP is the standard execution benchmark. Trades are ordered by event time, not arrival time.
    """
    return ticks.with_running_vwap(read_table(spark, data_dir, "trade_ticks"))


def daily_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate minute bars into the daily price table, overwriting any existing table."""
    return save(
        read_daily(spark, data_dir), f"{get_job_dir(spark, out_dir)}/daily_bars"
    )


def resample_bars(
    spark: SparkSession,
    data_dir: str,
    intervals: Sequence[str] = ("5m", "15m", "1h", "1wk", "1mo"),
) -> DataFrame:
    """Resample the stored minute bars to coarser intervals for charting.

    Intervals are aligned to local time. Weeks begin on Monday.
    """
    stored_row_count = read_table(spark, data_dir, "stored_bars").count()
    return bars.resample(
        read_bars(spark, data_dir), intervals, most_bars=stored_row_count
    )


def fill_minute_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a regular minute series by forward-filling the last price into missing minutes.

    Prices are never filled overnight or backwards. ``minutes_stale`` is the age of the price.
    """
    return bars.forward_fill_minutes(read_bars(spark, data_dir))


def export_watchlist_closes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    columns: Sequence[str] = WATCHLIST_COLUMNS,
) -> DataFrame:
    """Export closes as a wide table with a column per symbol, for dashboards and spreadsheets."""
    wide_df = bars.pivot_closes(
        read_bars(spark, data_dir), {name: column_to_symbol(name) for name in columns}
    )
    return save(wide_df, f"{get_job_dir(spark, out_dir)}/watchlist_closes")


def split_adjusted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust daily closes and volumes for later splits, so they are comparable over time."""
    actions = corporate_actions.actions(read_table(spark, data_dir, "universe_polls"))
    return corporate_actions.adjust_for_splits(read_daily(spark, data_dir), actions)


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns, broken down into the overnight gap and the intraday move.

    The previous day is the symbol's last one with bars, however old. Prices are not split-adjusted.
    """
    return returns.with_returns(read_daily(spark, data_dir))


def intraday_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's intraday volume distribution in half-hour buckets."""
    return reports.compute_volume_profile(read_bars(spark, data_dir))


def rolling_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-bar moving average, volatility bands and high-low channel for each bar.

    The bands are two standard deviations from the average. A symbol's first 19 bars have nulls.
    """
    return indicators.price_bands(read_bars(spark, data_dir))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily realized volatility from its bar-to-bar returns.

    Overnight returns are excluded, and the result is not annualised.
    """
    return indicators.realized_volatility(read_bars(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum peak-to-trough drawdown and when it recovered."""
    return indicators.max_drawdown(read_bars(spark, data_dir))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars whose volume exceeds five times the median of the preceding hour."""
    return spikes.volume_spikes(read_bars(spark, data_dir))


def macd_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MACD (12- and 26-bar EMAs) and its signal line over each symbol's full history."""
    return indicators.macd(read_bars(spark, data_dir))


def backtest_breakout_trades(
    spark: SparkSession, data_dir: str, channel_bars: int = 20, trail: float = 0.99
) -> DataFrame:
    """Backtest an intraday breakout strategy with a trailing stop and return its trades.

    By default, it buys after a close above the previous 20 highs, and sells 1% below the peak or
    at the end of the day.
    """
    return backtest.breakout_trades(read_bars(spark, data_dir), channel_bars, trail)
