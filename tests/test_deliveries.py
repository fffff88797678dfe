"""Test poll-to-message matching against a brute-force reference implementation."""

from __future__ import annotations

from datetime import timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from minutebars.operators.deliveries import match_deliveries
from tests.builders import clock, make_df, collect_sorted_tuples, utc

POLL_SCHEMA = (
    "poll_id long, polled_at timestamp, ts timestamp, date timestamp_ntz, symbol string"
)
MESSAGE_SCHEMA = "seq long, sent_at timestamp, date timestamp_ntz, symbol string"
TS = utc("2025-01-02 09:00")
DATE = clock("2025-01-02 10:00")
DUE = utc("2025-01-02 09:16")


def generate_events(min_step: int, max_step: int, count: int):
    """Return a strategy for lists of at least ``count`` (timestamp, symbol) pairs.

    Timestamps use ten-second steps so that many fall exactly on a window boundary.
    """
    timestamps = st.integers(min_step, max_step).map(
        lambda step: DUE + timedelta(seconds=10 * step)
    )
    return st.lists(st.tuples(timestamps, st.sampled_from("AAB")), min_size=count)


@given(
    generate_events(0, 5, count=8),
    generate_events(-14, 19, count=40),
    st.sampled_from([1, 2]),
)
def test_each_poll_counts_messages_within_its_tolerance_window(
    spark, poll_events, message_events, tolerance_minutes
):
    polls = [
        (poll_id, polled_at, TS, DATE, symbol)
        for poll_id, (polled_at, symbol) in enumerate(poll_events)
    ]
    messages = [
        (seq, sent_at, DATE, symbol)
        for seq, (sent_at, symbol) in enumerate(message_events)
    ]

    def build_expected_row(poll_id, polled_at, ts, _, symbol):
        matches = [
            seq
            for seq, sent_at, _, message_symbol in messages
            if message_symbol == symbol
            and abs(sent_at - polled_at) <= timedelta(minutes=tolerance_minutes)
        ]
        return poll_id, ts, symbol, len(matches), min(matches, default=None)

    result_df = match_deliveries(
        make_df(spark, polls, POLL_SCHEMA),
        make_df(spark, messages, MESSAGE_SCHEMA),
        tolerance_minutes,
    )
    assert collect_sorted_tuples(result_df) == [
        build_expected_row(*poll) for poll in polls
    ]


def test_tolerance_under_one_minute_is_rejected(spark):
    with pytest.raises(ValueError, match="at least one minute"):
        match_deliveries(
            make_df(spark, [], POLL_SCHEMA), make_df(spark, [], MESSAGE_SCHEMA), 0
        )
