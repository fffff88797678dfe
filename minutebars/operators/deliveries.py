"""Detect duplicates, price jumps and missing bars from the order and timing of topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutebars.functions import clock
from minutebars.functions.numbers import is_finite
from minutebars.market import SCHEDULE, PollSchedule
from minutebars.operators import ordered
from minutebars.operators.bars import find_corrections, trade_week
from minutebars.operators.polls import get_due_bars
from minutebars.operators.rows import join_skewed
from minutebars.schemas import BAR, BAR_KEY, NUMERIC_COLUMNS

# Distribute the polls and messages of a single bar across tasks in 100 ms chunks.
_CHUNK_MICROS = 100_000


def distinct_versions(bars: DataFrame) -> DataFrame:
    """Drop consecutive duplicate bars per key and number the remaining versions.

    An aggregation finds each key's first version. Only the few keys that were sent more than once
    are sorted to find later versions.
    """
    first_versions = bars.groupBy(*BAR_KEY).agg(
        F.min("seq").alias("seq"),
        *(F.min_by(name, "seq").alias(name) for name in NUMERIC_COLUMNS),
        F.lit(1).alias("version_no"),
    )
    corrections = find_corrections(bars, "seq").drop("previous")
    numbered = ordered.with_row_number(
        corrections, BAR_KEY, ["seq"], F.col("chunk"), "version_no"
    )
    later_versions = numbered.withColumn(
        "version_no", F.col("version_no").cast("int") + 1
    )
    return first_versions.unionByName(later_versions.drop("chunk")).select(
        "seq", *BAR.names, "version_no"
    )


def filter_in_order_closes(bars: DataFrame) -> DataFrame:
    """Return the positive closes that were the latest for their symbol on arrival.

    Only a bar's first message qualifies, and only if it arrived before that of every later bar.
    """
    first_arrivals = (
        bars.filter(F.col("close") > 0)
        .groupBy("symbol", "date")
        .agg(F.min("seq").alias("seq"), F.min_by("close", "seq").alias("close"))
    )
    with_min_seq = ordered.with_running_aggregates(
        first_arrivals,
        keys=["symbol"],
        order=[F.desc("date")],
        chunk=-trade_week(),
        totals={"earliest": (F.min, F.col("seq"))},
    )
    return with_min_seq.filter(F.col("seq") == F.col("earliest")).select(
        "seq", "symbol", "date", "close"
    )


def find_price_jumps(closes: DataFrame, threshold: float) -> DataFrame:
    """Return in-order closes whose relative change from the previous one exceeds ``threshold``."""
    close = F.col("close")
    prev_close = F.col("previous.close")
    return (
        ordered.with_previous_value(
            closes, ["symbol"], ["date"], trade_week(), F.struct("date", "close")
        )
        .filter(
            (close > (1 + threshold) * prev_close)
            | (close < (1 - threshold) * prev_close)
        )
        .withColumns(
            {"previous_date": F.col("previous.date"), "previous_close": prev_close}
        )
        .drop("previous")
    )


def expected_bars(polls: DataFrame, schedule: PollSchedule = SCHEDULE) -> DataFrame:
    """Return the priced bars that each poll should have published, including duplicates."""
    priced_bars = get_due_bars(polls, schedule).filter(is_finite("close"))
    return priced_bars.dropna(subset="symbol").select(
        "poll_id", "polled_at", "ts", *BAR_KEY
    )


def match_deliveries(
    expected: DataFrame, sent: DataFrame, tolerance_minutes: int
) -> DataFrame:
    """Count the messages for each expected bar that were sent within the tolerance of its poll.

    ``expected`` must be unique per poll and bar. All polls of a bar fall within one minute, so each
    tolerance window includes the first poll's time. Two running totals anchored there, one backward
    and one forward, give the count for every window without joining polls to messages.
    """
    if tolerance_minutes < 1:
        raise ValueError("the tolerance must be at least one minute")
    bar_keys = [*BAR_KEY, "ts"]
    direction = F.col("direction")
    tolerance_micros = tolerance_minutes * clock.MICROS_PER_MINUTE
    agg_funcs = {"match_count": F.sum, "first_seq": F.min}

    first_polls = expected.groupBy(*bar_keys).agg(
        F.unix_micros(F.min("polled_at")).alias("centre")
    )
    offset = F.unix_micros("sent_at") - F.col("centre")
    arrivals = (
        join_skewed(sent.select(*BAR_KEY, "seq", "sent_at"), first_polls, BAR_KEY)
        .filter(F.abs(offset) <= tolerance_micros + clock.MICROS_PER_MINUTE)
        .withColumn("direction", F.when(offset > 0, 1).otherwise(-1))
        .groupBy(
            *bar_keys, direction, (direction * F.unix_micros("sent_at")).alias("reach")
        )
        .agg(F.count("*").alias("match_count"), F.min("seq").alias("first_seq"))
    )
    window_bounds = (
        expected.select(*bar_keys, "polled_at", F.lit(0).alias("match_count"))
        .distinct()
        .withColumn("direction", F.explode(F.lit([-1, 1])))
        .withColumn("reach", direction * F.unix_micros("polled_at") + tolerance_micros)
    )
    running_totals = ordered.with_running_aggregates(
        arrivals.unionByName(window_bounds, allowMissingColumns=True),
        keys=[*bar_keys, "direction"],
        order=["reach", F.asc_nulls_first("polled_at")],
        chunk=F.floor(F.col("reach") / _CHUNK_MICROS),
        totals={name: (agg_func, F.col(name)) for name, agg_func in agg_funcs.items()},
    )
    join_keys = ["symbol", "ts", "polled_at"]
    window_totals = (
        running_totals.filter(F.col("polled_at").isNotNull())
        .groupBy(*join_keys)
        .agg(*(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()))
    )
    return join_skewed(expected, window_totals, join_keys).select(
        "poll_id", "ts", "symbol", *agg_funcs
    )
