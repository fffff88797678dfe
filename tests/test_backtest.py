"""Test the breakout strategy against manually calculated trades."""

from __future__ import annotations

from datetime import timedelta

from minutebars.operators.backtest import breakout_trades
from minutebars.schemas import STORED_BAR
from minutebars.session import overridden
from tests.builders import clock, make_df, make_stored_bar, collect_sorted_tuples


def test_positions_open_stop_out_reopen_and_close_at_day_end(spark):
    closes = [10, 11, 12, 13, 15, 14, 16, 17, 18, 18, 9, 30]
    times = [
        clock("2024-01-02 23:50") + timedelta(minutes=n) for n in range(len(closes))
    ]
    price_series = list(zip(times, closes, strict=True))
    rows = [
        make_stored_bar(1, ts, symbol, close)
        for symbol in "AB"
        for ts, close in price_series
    ]
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        trades = collect_sorted_tuples(
            breakout_trades(make_df(spark, rows, STORED_BAR), channel_bars=2)
        )
    assert [trade[:-1] for trade in trades] == [
        (symbol, *trade)
        for symbol in "AB"
        for trade in [
            (times[3], times[6], 13, 16, "stop"),
            (times[7], times[9], 17, 18, "day_end"),
        ]
    ]
