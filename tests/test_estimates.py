"""Test that approximate aggregation jobs match exact results within their error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from minutebars.operators.sketches import estimate_frequent_symbols
from minutebars.plans import estimates
from tests.builders import make_df, collect_sorted_tuples, utc
from tests.compare import query

PERIOD_COUNTS_SQL = """
SELECT grain, date_trunc(grain, date)::DATE AS period_start, count(*), count(DISTINCT symbol),
       count(DISTINCT (date, symbol))
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM stored_bars)
WHERE date IS NOT NULL AND symbol IS NOT NULL
GROUP BY ALL
"""
LATENCIES_SQL = """
SELECT sent::DATE AS sent_date, list_sort(list((epoch_us(sent) - epoch_us(date)) / 1e6))
FROM (SELECT date, timezone('Europe/Warsaw', sent_at) AS sent FROM valid_messages)
GROUP BY ALL
"""
TRADE_SIZES_SQL = (
    "SELECT symbol, list_sort(list(shares)) FROM usable_trades GROUP BY ALL"
)
WEEKLY_TRAFFIC_SQL = """
SELECT date_trunc('week', received_at)::DATE AS week_start, symbol, count(*),
       sum(count(*)) OVER (PARTITION BY week_start)::BIGINT
FROM trade_ticks
WHERE symbol IS NOT NULL
GROUP BY week_start, symbol
"""


def run_exact_query(statement: str, data_dir: str) -> list[tuple]:
    rows = sorted(tuple(row.values()) for row in query(statement, data_dir).to_pylist())
    assert rows
    return rows


def assert_quantiles_within_tolerance(
    quantiles: list[float], sorted_values: list[float]
) -> None:
    """Assert each quantile is in ``sorted_values``, with a rank error of at most 0.5% plus one."""
    assert quantiles == sorted(quantiles)
    rank_tolerance = 0.005 * len(sorted_values) + 1
    for probability, quantile in zip((0.5, 0.9, 0.99), quantiles, strict=True):
        min_rank = bisect_left(sorted_values, quantile) + 1
        max_rank = bisect_right(sorted_values, quantile)
        assert min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= probability * len(sorted_values)
            <= max_rank + rank_tolerance
        )


def test_distinct_counts_are_within_five_percent(spark, any_dir):
    result = collect_sorted_tuples(estimates.approx_active_symbols(spark, any_dir))
    for estimated, exact in zip(
        result, run_exact_query(PERIOD_COUNTS_SQL, any_dir), strict=True
    ):
        assert estimated[:3] == exact[:3]
        assert estimated[3:] == pytest.approx(exact[3:], rel=0.05, abs=2)


def test_latency_quantiles_are_within_rank_tolerance(spark, any_dir):
    result = collect_sorted_tuples(estimates.approx_delivery_latency(spark, any_dir))
    for row, (day, latencies) in zip(
        result, run_exact_query(LATENCIES_SQL, any_dir), strict=True
    ):
        assert row[:4] == (
            day,
            len(latencies),
            sum(seconds >= 1020 for seconds in latencies),
            latencies[-1],
        )
        assert_quantiles_within_tolerance(list(row[4:]), latencies)


def test_trade_size_quantiles_are_within_rank_tolerance(spark, any_dir):
    result = collect_sorted_tuples(
        estimates.approx_trade_size_quantiles(spark, any_dir)
    )
    for row, (symbol, trade_sizes) in zip(
        result, run_exact_query(TRADE_SIZES_SQL, any_dir), strict=True
    ):
        assert row[:4] == (symbol, len(trade_sizes), trade_sizes[0], trade_sizes[-1])
        assert_quantiles_within_tolerance(list(row[4:]), trade_sizes)


def test_frequent_symbols_are_included_and_infrequent_symbols_excluded(spark, any_dir):
    estimates_by_key = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(
            estimates.approx_busiest_symbols(spark, any_dir)
        )
    }
    for week, symbol, row_count, weekly_total in run_exact_query(
        WEEKLY_TRAFFIC_SQL, any_dir
    ):
        if (week, symbol) in estimates_by_key:
            assert row_count >= 0.004 * weekly_total
            expected_count = pytest.approx(row_count, abs=0.001 * weekly_total)
            assert estimates_by_key.pop((week, symbol)) == (
                weekly_total,
                expected_count,
            )
        else:
            assert row_count < 0.005 * weekly_total
    assert not estimates_by_key


def test_frequent_symbol_is_found_when_cardinality_exceeds_sketch_capacity(spark):
    symbols = [f"S{number}" for number in range(100_000)]
    symbols[::200] = ["BUSY"] * 500
    symbols[1::260] = ["NEARLY"] * 385
    rows = [(symbol, utc("2024-01-02")) for symbol in symbols]
    frequent_symbols = estimate_frequent_symbols(
        make_df(spark, rows, "symbol string, received_at timestamp")
    )
    assert collect_sorted_tuples(frequent_symbols, "symbol", "row_estimate") == [
        ("BUSY", pytest.approx(500, abs=100))
    ]
