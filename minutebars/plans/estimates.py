"""Single-pass approximate aggregations, using bounded-size sketches with a small, known error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from minutebars.operators import messages, sketches
from minutebars.plans.inputs import read_trades
from minutebars.session import get_job_dir
from minutebars.sources.landed import read_table
from minutebars.sources.tables import save


def approx_active_symbols(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save daily sketches and estimate distinct symbol and bar counts per day, week and month.

    Weekly and monthly counts use only the saved sketches. Estimates are usually within 2%.
    """
    daily = sketches.build_daily_sketches(read_table(spark, data_dir, "stored_bars"))
    return sketches.estimate_period_counts(
        save(daily, f"{get_job_dir(spark, out_dir)}/daily_sketches")
    )


def approx_delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily latency of bars reaching the topic, compared with the intended lag.

    Counts and the maximum are exact. Quantiles have a rank error of about 0.1%.
    """
    published_bars = messages.decode_valid_bars(
        read_table(spark, data_dir, "bar_messages")
    )
    return sketches.estimate_delivery_latency(published_bars)


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trade size quantiles per symbol, for setting block-trade thresholds."""
    return sketches.estimate_trade_size_quantiles(read_trades(spark, data_dir))


def approx_busiest_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the trade feed's most frequent symbols per week, for sizing and load balancing.

    Includes every symbol with at least 0.5% of a week's rows, and none with under 0.4%.
    """
    return sketches.estimate_frequent_symbols(
        read_table(spark, data_dir, "trade_ticks")
    )
