"""Test local times, bar intervals and calendar attributes around DST transitions and year ends."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from minutebars.functions import clock as times
from minutebars.functions.intervals import BarInterval, common_step_minutes
from minutebars.market import ZONE
from minutebars.operators.calendar import build_calendar
from minutebars.operators.ticks import build_interval_bars, filter_ticks_as_of
from minutebars.schemas import TICK
from minutebars.session import overridden
from tests.builders import clock, make_df, collect_sorted_tuples, utc

# Both sides of the spring and autumn DST transitions in Warsaw, and of the spring one in New York.
INSTANTS = [
    utc("1969-12-31 23:59:59.999999"),
    utc("2024-03-10 01:30"),
    utc("2024-03-10 07:00"),
    utc("2024-03-31 00:59:59"),
    utc("2024-03-31 01:00"),
    utc("2024-10-26 22:00"),
    utc("2024-10-27 00:30"),
    utc("2024-10-27 01:30"),
    utc("2024-12-31 23:00:00.000001"),
]


@pytest.mark.parametrize(
    "session_zone", ["UTC", ZONE, "America/New_York", "Asia/Kathmandu"]
)
def test_time_functions_ignore_session_time_zone(spark, session_zone):
    def build_expected_row(instant: datetime) -> tuple:
        local = instant.astimezone(ZoneInfo(ZONE)).replace(tzinfo=None)
        minute = instant.replace(second=0, microsecond=0)
        earlier = instant - timedelta(minutes=16)
        return instant, local, local.date(), local.replace(tzinfo=UTC), minute, earlier

    ts = F.col("ts")
    with overridden(spark, {"spark.sql.session.timeZone": session_zone}):
        result_df = make_df(
            spark, [(instant,) for instant in INSTANTS], "ts timestamp"
        ).withColumns(
            {
                "local": times.to_local_ntz(ts, ZONE),
                "day": times.local_date(ts, ZONE),
                "as_if_utc": times.ntz_to_utc_instant(times.to_local_ntz(ts, ZONE)),
                "minute": times.floor_instant(ts),
                "earlier": times.add_elapsed_minutes(ts, -16),
            }
        )
        assert collect_sorted_tuples(result_df) == [
            build_expected_row(instant) for instant in INSTANTS
        ]


@given(
    st.lists(st.datetimes(datetime(1900, 1, 1), datetime(9999, 12, 31)), min_size=20)
)
def test_calendar_matches_python_datetime(spark, generated_timestamps):
    year_ends = map(clock, ["2021-01-03", "2023-12-31 23:59:59", "2024-12-30 09:00"])
    timestamps = [*generated_timestamps, *year_ends, clock("2024-03-10 02:30")]

    def build_expected_row(ts: datetime) -> tuple:
        periods = (ts.month + 2) // 3, ts.isocalendar().week, ts.isoweekday() % 7 + 1
        return (
            ts,
            ts.date(),
            ts.year,
            ts.month,
            ts.day,
            *periods,
            ts.hour,
            ts.minute,
            ts.second,
        )

    bars = make_df(
        spark, [(ts,) for ts in [*timestamps, *timestamps, None]], "date timestamp_ntz"
    )
    assert collect_sorted_tuples(build_calendar(bars)) == [
        build_expected_row(ts) for ts in sorted(set(timestamps))
    ]


@pytest.mark.parametrize("label", ["", "0m", "7m", "5h", "2d", "1 m"])
def test_unsupported_bar_interval_is_rejected(label):
    with pytest.raises(ValueError, match="unsupported bar interval"):
        BarInterval.parse(label)


@pytest.mark.parametrize(
    ("labels", "step"), [(["1m", "1d"], 1), (["1h", "90m"], 30), (["1h", "1mo"], 15)]
)
def test_common_step_divides_every_interval(labels, step):
    assert common_step_minutes(map(BarInterval.parse, labels)) == step


def make_ticks_df(spark, *instants: datetime):
    rows = [(n, "AAA.WA", ts, float(n), 1, ts) for n, ts in enumerate(instants, 1)]
    return make_df(spark, rows, TICK)


def test_dst_overlap_produces_two_hourly_bars_and_one_daily_bar(spark):
    trades = make_ticks_df(spark, utc("2024-10-27 00:30"), utc("2024-10-27 01:30"))
    bars = build_interval_bars(trades, ["1h", "1d"])
    assert collect_sorted_tuples(
        bars, "bar_interval", "bar_start", "date", "open", "close"
    ) == [
        ("1d", utc("2024-10-26 22:00"), clock("2024-10-27 00:00"), 1.0, 2.0),
        ("1h", utc("2024-10-27 00:00"), clock("2024-10-27 02:00"), 1.0, 1.0),
        ("1h", utc("2024-10-27 01:00"), clock("2024-10-27 02:00"), 2.0, 2.0),
    ]


def test_daily_bars_respect_fractional_hour_utc_offset(spark):
    trades = make_ticks_df(spark, utc("2024-06-03 18:14"), utc("2024-06-03 18:15"))
    bars = build_interval_bars(trades, ["1d"], "Asia/Kathmandu")
    assert collect_sorted_tuples(bars, "date") == [
        (clock("2024-06-03"),),
        (clock("2024-06-04"),),
    ]


def test_lookback_spans_local_dates_with_exclusive_end(spark):
    boundaries = [
        "2024-10-25 21:59:59",
        "2024-10-25 22:00",
        "2024-10-27 11:59:59",
        "2024-10-27 12:00",
    ]
    filtered_ticks = filter_ticks_as_of(
        make_ticks_df(spark, *map(utc, boundaries)), utc("2024-10-27 12:00"), days=2
    )
    assert collect_sorted_tuples(filtered_ticks, "tick_id") == [(2,), (3,)]


def test_lookback_rejects_naive_datetime(spark):
    with pytest.raises(ValueError, match="time zone"):
        filter_ticks_as_of(make_ticks_df(spark), clock("2024-10-27 12:00"))
