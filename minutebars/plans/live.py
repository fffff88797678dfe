"""Streaming jobs that maintain tables for dashboards and monitoring."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutebars.market import SCHEDULE, PollSchedule
from minutebars.operators.deliveries import expected_bars
from minutebars.plans.inputs import stream_bars
from minutebars.session import get_job_dir
from minutebars.sources.landed import read_table, stream_table
from minutebars.sources.tables import Table
from minutebars.sources.topics import Topic
from minutebars.sources.warehouse import FACTS, KEYED_LAYOUTS
from minutebars.streaming import quotes, trades
from minutebars.streaming.runner import StreamRunner

# The topic retains nothing from before this instant, so earlier polls cannot be checked.
TOPIC_START = datetime(2024, 12, 27, tzinfo=UTC)


def stream_latest_quote(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: Topic | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a table of the latest bar for each symbol.

    A late-arriving older bar never overwrites a newer one, but a correction to the latest does.
    """
    job_dir = get_job_dir(spark, out_dir)
    latest_quotes = Table(f"{job_dir}/quote_board", quotes.QUOTE_BOARD)
    writer = quotes.upsert_latest_quotes(
        stream_bars(spark, data_dir, topic), latest_quotes
    )
    StreamRunner(spark, job_dir, every).run(quote_board=writer)
    return latest_quotes.read(spark)


def stream_daily_bars(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: Topic | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update daily bars incrementally as minute bars, duplicates and corrections arrive.

    A correction fully retracts the replaced bar, so it can lower a daily high or remove a row.
    """
    job_dir = get_job_dir(spark, out_dir)
    minute_bars = Table(f"{job_dir}/live_daily_minutes", KEYED_LAYOUTS[FACTS])
    daily_bars = Table(f"{job_dir}/live_daily_bars", quotes.DAILY_BARS)
    writer = quotes.daily_bars(
        stream_bars(spark, data_dir, topic), minute_bars, daily_bars
    )
    StreamRunner(spark, job_dir, every).run(live_daily_bars=writer)
    return daily_bars.read(spark)


def stream_drop_repeated_bars(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: Topic | None = None,
    every: str | None = None,
) -> DataFrame:
    """Drop consecutive duplicates of each bar, keeping only new bars and corrections.

    A message is kept if its values differ from the previous message for the same bar, however old
    that is. ``version_no`` numbers the retained messages of each bar.
    """
    job_dir = get_job_dir(spark, out_dir)
    versions = Table(f"{job_dir}/bar_versions", quotes.BAR_VERSIONS)
    writer = quotes.append_distinct_versions(
        stream_bars(spark, data_dir, topic), versions
    )
    StreamRunner(spark, job_dir, every).run(bar_versions=writer)
    return versions.read(spark)


def stream_price_jump_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: Topic | None = None,
    every: str | None = None,
    limit: float = 0.02,
) -> DataFrame:
    """Alert when a symbol's close moves more than ``limit`` (default 2%) from its last known close.

    Only bars newer than any seen so far for the symbol are evaluated. Alerts are never retracted.
    """
    job_dir = get_job_dir(spark, out_dir)
    closes = Table(f"{job_dir}/last_closes", quotes.LAST_CLOSES)
    alerts = Table(f"{job_dir}/price_alerts", quotes.ALERTS)
    writer = quotes.append_price_jump_alerts(
        stream_bars(spark, data_dir, topic), closes, alerts, limit
    )
    StreamRunner(spark, job_dir, every).run(price_alerts=writer)
    return alerts.read(spark)


def stream_delivery_check(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: Topic | None = None,
    every: str | None = None,
    schedule: PollSchedule = SCHEDULE,
    since: datetime = TOPIC_START,
    tolerance_minutes: int = 10,
) -> DataFrame:
    """Match polls against the topic to check which expected bars were delivered on time.

    A ``match_count`` of 0 means no message contained the bar within the tolerance of its poll.
    """
    job_dir = get_job_dir(spark, out_dir)
    events = Table(f"{job_dir}/delivery_events", quotes.DELIVERY_EVENTS)
    outcomes = Table(f"{job_dir}/deliveries", quotes.DELIVERY_OUTCOMES)
    polls = stream_table(spark, data_dir, "universe_polls").filter(
        F.col("polled_at") >= since
    )
    expected = expected_bars(polls, schedule)
    published = stream_bars(spark, data_dir, topic)
    writer = quotes.upsert_delivery_outcomes(
        expected, published, events, outcomes, tolerance_minutes
    )
    StreamRunner(spark, job_dir, every).run(deliveries=writer)
    return outcomes.read(spark)


def stream_ticks_to_bars(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    batch_bytes: int | None = None,
    lag_minutes: int = SCHEDULE.lag_minutes,
) -> DataFrame:
    """Aggregate streaming ticks into one-minute bars, writing late ticks to a separate table.

    A bar appears with its first tick and is finalized once it is ``lag_minutes`` old.
    """
    job_dir = get_job_dir(spark, out_dir)
    bars = Table(f"{job_dir}/live_minute_bars", trades.MINUTE_BARS)
    late_ticks = Table(f"{job_dir}/late_ticks", trades.LATE_TICKS)
    ticks = stream_table(spark, data_dir, "trade_ticks", batch_bytes)
    StreamRunner(spark, job_dir, every).run(
        live_minute_bars=trades.upsert_minute_bars(ticks, bars, lag_minutes),
        late_ticks=trades.append_late_ticks(ticks, late_ticks, lag_minutes),
    )
    return bars.read(spark)


def stream_sector_activity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    batch_bytes: int | None = None,
    lag_minutes: int = SCHEDULE.lag_minutes,
) -> DataFrame:
    """Aggregate trading activity by sector over 15-minute windows that slide every 5 minutes.

    Trades that arrive ``lag_minutes`` late are dropped. Unknown companies are grouped under nulls.
    """
    job_dir = get_job_dir(spark, out_dir)
    windows = Table(f"{job_dir}/sector_windows", trades.SECTOR_WINDOWS)
    ticks = stream_table(spark, data_dir, "trade_ticks", batch_bytes)
    read_companies = partial(read_table, spark, data_dir, "stock_info")
    writer = trades.upsert_sector_activity(ticks, read_companies, windows, lag_minutes)
    StreamRunner(spark, job_dir, every).run(sector_windows=writer)
    return windows.read(spark)


def stream_trading_bursts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    batch_bytes: int | None = None,
    lag_minutes: int = SCHEDULE.lag_minutes,
    quiet_minutes: int = 5,
) -> DataFrame:
    """Sessionize each symbol's trades into bursts, using ``quiet_minutes`` as the inactivity gap.

    Bursts describe a thinly traded stock better than fixed-interval bars. Open bursts are included,
    and trades that arrive ``lag_minutes`` late are dropped.
    """
    job_dir = get_job_dir(spark, out_dir)
    bursts = Table(f"{job_dir}/trading_bursts", trades.BURSTS)
    ticks = stream_table(spark, data_dir, "trade_ticks", batch_bytes)
    writer = trades.upsert_trading_bursts(ticks, bursts, lag_minutes, quiet_minutes)
    StreamRunner(spark, job_dir, every).run(trading_bursts=writer)
    return bursts.read(spark)
