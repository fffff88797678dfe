"""Backtest an intraday breakout strategy on minute bars."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from minutebars.operators.bars import trade_date, trade_week
from minutebars.operators.ordered import with_row_window
from minutebars.session import register_module_by_value

register_module_by_value(__name__)

_TRADE_COLUMN_TYPES = {
    "symbol": "string",
    "entry_date": "timestamp_ntz",
    "entry_price": "double",
    "exit_date": "timestamp_ntz",
    "exit_price": "double",
    "exit_reason": "string",
}


def breakout_trades(
    bars: DataFrame, channel_bars: int = 20, trail: float = 0.99
) -> DataFrame:
    """Return the trades of a breakout strategy with at most one open position per symbol.

    A close above the highest high of the previous ``channel_bars`` triggers a buy at the next open
    of the same day. An open position is sold at the close of the day's last bar. Before then, a
    trailing stop sells at the next open if a close falls below ``trail`` times the highest close
    since entry. No position is held overnight, so days are simulated in parallel, each starting at
    its first breakout. Only this stateful simulation runs outside the JVM.
    """

    def detect_breakout(window: WindowSpec) -> dict[str, Column]:
        channel_high = F.max("high").over(window.rowsBetween(-channel_bars, -1))
        has_full_lookback = F.row_number().over(window) > channel_bars
        return {"breaks_out": has_full_lookback & (F.col("close") > channel_high)}

    day_window = Window.partitionBy("symbol", trade_date()).orderBy("date")
    lead_cols = (
        F.lead(name).over(day_window).alias(f"next_{name}") for name in ("date", "open")
    )
    prices = bars.select("symbol", "date", "open", "high", "close")
    return (
        with_row_window(
            prices,
            ["symbol"],
            ["date"],
            trade_week(),
            detect_breakout,
            before=channel_bars,
        )
        .withColumn("begun", F.bool_or("breaks_out").over(day_window))
        .select("symbol", "date", "close", "breaks_out", *lead_cols, "begun")
        .filter("begun")
        .drop("begun")
        .mapInArrow(
            partial(_simulate_trades, trail=trail),
            ", ".join(map(" ".join, _TRADE_COLUMN_TYPES.items())),
        )
        .select(
            "symbol",
            "entry_date",
            "exit_date",
            "entry_price",
            "exit_price",
            "exit_reason",
        )
        .withColumn("trade_return", F.col("exit_price") / F.col("entry_price") - 1)
    )


def _simulate_trades(
    batches: Iterator[pa.RecordBatch], trail: float
) -> Iterator[pa.RecordBatch]:
    """Simulate trades over each day's sorted bars, keeping only the open position as state."""
    entry, peak = None, 0.0
    for batch in batches:
        trades = []
        columns = (column.to_pylist() for column in batch.columns)
        for symbol, date, close, is_breakout, next_date, next_open in zip(
            *columns, strict=True
        ):
            if entry is None:
                if is_breakout and next_date is not None:
                    entry, peak = (symbol, next_date, next_open), 0.0
            elif next_date is None:
                trades.append((*entry, date, close, "day_end"))
                entry = None
            elif close < trail * (peak := max(peak, close)):
                trades.append((*entry, next_date, next_open, "stop"))
                entry = None
        if trades:
            yield pa.record_batch(
                list(zip(*trades, strict=True)), list(_TRADE_COLUMN_TYPES)
            )
