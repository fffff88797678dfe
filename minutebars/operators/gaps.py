"""Gap detection: find runs of consecutive minutes with missing bars or polls.

Each day's minutes are collected into a set, which is partially aggregated before the shuffle and
never exceeds 1,440 elements regardless of the day's row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutebars.functions.clock import ntz_at_minute, minute_of_day, to_local_ntz
from minutebars.market import SCHEDULE, SESSION_MINUTES, PollSchedule
from minutebars.operators.bars import has_key, trade_date


def missing_runs(minutes: Column, bounds: range | None = None) -> Column:
    """Return the ``(start, length)`` of each gap in a set of minutes.

    Gaps lie between two elements of the set. If ``bounds`` is given, leading and trailing gaps in
    that range are also included.
    """
    if bounds is not None:
        minutes = F.concat(minutes, F.lit([bounds.start - 1, bounds.stop]))
    sorted_minutes = F.sort_array(minutes)
    gaps = F.zip_with(
        sorted_minutes,
        F.slice(sorted_minutes, 2, F.size(minutes)),
        lambda minute, next_minute: F.struct(
            (minute + 1).alias("start"), (next_minute - minute - 1).alias("length")
        ),
    )
    return F.filter(gaps, lambda gap: gap["length"] > 0)


def _bar_minutes(bars: DataFrame) -> DataFrame:
    return bars.filter(has_key()).select(
        "symbol",
        trade_date().alias("day"),
        minute_of_day(F.col("date")).alias("minute"),
    )


def _gap_columns(start_alias: str, end_alias: str, length_alias: str) -> list[Column]:
    return [
        ntz_at_minute(F.col("day"), F.col("start")).alias(start_alias),
        ntz_at_minute(F.col("day"), F.col("start") + F.col("length") - 1).alias(
            end_alias
        ),
        F.col("length").alias(length_alias),
    ]


def bar_gaps(bars: DataFrame) -> DataFrame:
    """Return the intraday gaps between each symbol's consecutive bars."""
    return (
        _bar_minutes(bars)
        .groupBy("symbol", "day")
        .agg(F.collect_set("minute").alias("minutes"))
        .select("symbol", "day", F.inline(missing_runs(F.col("minutes"))))
        .select("symbol", *_gap_columns("gap_start", "gap_end", "missing_minutes"))
    )


def feed_outages(
    bars: DataFrame, session: range = SESSION_MINUTES, min_minutes: int = 5
) -> DataFrame:
    """Return the intervals of each trading session in which no symbol has a bar."""
    return (
        _bar_minutes(bars)
        .filter(F.col("minute").between(session[0], session[-1]))
        .groupBy("day")
        .agg(F.collect_set("minute").alias("minutes"))
        .select("day", F.inline(missing_runs(F.col("minutes"), session)))
        .filter(F.col("length") >= min_minutes)
        .select(*_gap_columns("outage_start", "outage_end", "outage_minutes"))
    )


def poll_audit(polls: DataFrame, schedule: PollSchedule = SCHEDULE) -> DataFrame:
    """Count missed and repeated scheduled minutes for each day from the first poll to the last."""
    local_time = to_local_ntz(F.col("polled_at"), schedule.zone)
    in_schedule = F.col("minute").between(schedule.minutes[0], schedule.minutes[-1])
    polls_per_minute = (
        polls.select("poll_id", "polled_at")
        .distinct()
        .groupBy(
            local_time.cast("date").alias("poll_date"),
            minute_of_day(local_time).alias("minute"),
        )
        .agg(F.count("*").alias("polls"))
    )
    date_spine = polls.agg(
        F.sequence(
            F.min(local_time).cast("date"), F.max(local_time).cast("date")
        ).alias("days")
    ).select(F.explode("days").alias("poll_date"))

    polled_minutes = F.collect_set(F.when(in_schedule, F.col("minute")))
    longest_gap = F.array_max(missing_runs(polled_minutes, schedule.minutes)["length"])
    return (
        polls_per_minute.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("poll_date")
        .agg(
            F.sum(F.when(in_schedule, F.col("polls")).otherwise(0)).alias(
                "polls_inside"
            ),
            F.sum(F.when(~in_schedule, F.col("polls")).otherwise(0)).alias(
                "polls_outside"
            ),
            (len(schedule.minutes) - F.size(polled_minutes)).alias("missed_minutes"),
            F.count_if(in_schedule & (F.col("polls") > 1))
            .cast("int")
            .alias("repeated_minutes"),
            F.coalesce(longest_gap, F.lit(0)).alias("longest_miss"),
        )
    )
