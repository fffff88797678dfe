"""Streaming tables built from the trade feed.

Processed tick IDs are stored in a table, so duplicates are detected even in late or out-of-order
files. Each micro-batch is aggregated and merged into the target table, so the latest bars, windows
and bursts are available immediately. There is no watermark for a bad timestamp to advance.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from minutebars.functions.clock import add_elapsed_minutes, floor_instant, local_date
from minutebars.operators import spans
from minutebars.operators.ticks import (
    add_up_trading,
    aggregate_sector_windows,
    filter_valid_ticks,
)
from minutebars.schemas import (
    DOUBLE,
    TIMESTAMP,
    LONG,
    OHLCV,
    STRING,
    TICK,
    double_fields,
    struct,
)
from minutebars.session import cached
from minutebars.sources.layout import TableLayout
from minutebars.sources.tables import Table
from minutebars.streaming.compaction import DailyCompactor
from minutebars.streaming.runner import foreach_batch

PROCESSED_TICKS = TableLayout(
    struct(tick_id=LONG, received_at=TIMESTAMP),
    key=["tick_id"],
    partition_time="received_at",
    by_load=True,
)
LATE_TICKS = TableLayout(TICK)
MINUTE_BARS = TableLayout(
    struct(
        symbol=STRING,
        bar_start=TIMESTAMP,
        **double_fields(OHLCV),
        tick_count=LONG,
        first=spans.TRADE,
        last=spans.TRADE,
    ),
    key=["symbol", "bar_start"],
    hidden=["first", "last"],
    partition_time="bar_start",
    by_load=True,
)
SECTOR_WINDOWS = TableLayout(
    struct(
        window_start=TIMESTAMP,
        sector=STRING,
        exchange=STRING,
        tick_count=LONG,
        shares=LONG,
        turnover=DOUBLE,
    ),
    key=["window_start", "sector", "exchange"],
    partition_time="window_start",
)
BURSTS = TableLayout(
    struct(
        symbol=STRING,
        first_ts=TIMESTAMP,
        last_ts=TIMESTAMP,
        **double_fields(["open", "high", "low", "close"]),
        tick_count=LONG,
        shares=LONG,
        first=spans.TRADE,
        last=spans.TRADE,
    ),
    key=["symbol", "first_ts"],
    hidden=["high", "low", "first", "last"],
    partition_time="last_ts",
)


def _is_late(reference_time: Column, lag_minutes: int) -> Column:
    return F.col("received_at") >= add_elapsed_minutes(reference_time, lag_minutes)


def filter_on_time_ticks(
    ticks_df: DataFrame, reference_time: Column, lag_minutes: int
) -> DataFrame:
    """Return valid ticks received less than ``lag_minutes`` after ``reference_time``.

    Duplicates are kept. Lateness is computed per tick, so it does not depend on batch boundaries.
    """
    return filter_valid_ticks(ticks_df).filter(~_is_late(reference_time, lag_minutes))


def _foreach_deduplicated_batch(
    trades_df: DataFrame, table: Table, handler: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Return a writer that passes deduplicated trades to ``handler``.

    Batches already applied to ``table`` are skipped. Duplicates are identical rows, so only the
    IDs received in the same minutes as the batch are read.
    """
    tick_ids_table = Table(f"{table.path}_tick_ids", PROCESSED_TICKS)
    compactor = DailyCompactor(tick_ids_table)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        if table.has_applied(batch_df.sparkSession, load_id):
            return
        compactor.before(batch_df, load_id)
        with cached(
            tick_ids_table.new_in_load(batch_df.distinct(), load_id)
        ) as new_ticks_df:
            tick_ids_table.put_load(new_ticks_df, load_id)
            handler(new_ticks_df, load_id)

    return foreach_batch(trades_df, process_batch)


def upsert_minute_bars(
    ticks_df: DataFrame, table: Table, lag_minutes: int
) -> DataStreamWriter:
    """Upsert one-minute bars, accepting ticks until ``lag_minutes`` after each bar's start."""
    compactor = DailyCompactor(table)

    def merge_bars(bars_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        return spans.with_bar_columns(
            spans.merge(bars_df.withColumnRenamed("volume", "shares"), key_columns)
        )

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        bars_df = spans.with_bar_columns(spans.every(batch_df, 1))
        compactor.before(bars_df, load_id)
        table.merge(bars_df, merge_bars, load_id)

    trades_df = filter_on_time_ticks(ticks_df, floor_instant(F.col("ts")), lag_minutes)
    return _foreach_deduplicated_batch(trades_df, table, process_batch)


def append_late_ticks(
    ticks_df: DataFrame, table: Table, lag_minutes: int
) -> DataStreamWriter:
    """Append valid ticks that arrived after their minute bar closed, leaving them unmodified."""
    is_late = _is_late(floor_instant(F.col("ts")), lag_minutes)
    return table.append_stream(filter_valid_ticks(ticks_df).filter(is_late))


def upsert_sector_activity(
    ticks_df: DataFrame,
    read_companies: Callable[[], DataFrame],
    table: Table,
    lag_minutes: int,
) -> DataStreamWriter:
    """Upsert sliding-window trading totals per sector, reloading the companies for every batch."""

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        table.merge(
            aggregate_sector_windows(batch_df, read_companies()),
            add_up_trading,
            load_id,
        )

    return _foreach_deduplicated_batch(
        filter_on_time_ticks(ticks_df, F.col("ts"), lag_minutes), table, process_batch
    )


def upsert_trading_bursts(
    ticks_df: DataFrame, table: Table, lag_minutes: int, gap_minutes: int
) -> DataStreamWriter:
    """Upsert trading bursts (session windows) per symbol, including open ones.

    A new trade may merge two existing bursts.
    """

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        spark = batch_df.sparkSession
        with cached(spans.every(batch_df, gap_minutes)) as new_spans_df:
            # A new trade cannot affect bursts that ended more than one session gap before it.
            cutoff_date = local_date(
                add_elapsed_minutes(F.min("first.ts"), -gap_minutes), "UTC"
            )
            first_day = new_spans_df.agg(cutoff_date.cast("string")).first()[0]
            if first_day is None:
                return
            days = [day for day in table.days(spark) if day >= first_day]
            bursts_df = spans.extend(
                table.stored(spark, days), new_spans_df, gap_minutes
            )
            table.rewrite(spans.with_burst_columns(bursts_df), days, load_id)

    return _foreach_deduplicated_batch(
        filter_on_time_ticks(ticks_df, F.col("ts"), lag_minutes), table, process_batch
    )
