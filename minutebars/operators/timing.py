"""Bar restatement and tick lateness metrics for tuning the publishing lag."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutebars.functions.clock import floor_instant, local_date, whole_minutes_between
from minutebars.functions.numbers import is_finite
from minutebars.market import ZONE
from minutebars.operators.bars import numbers
from minutebars.operators.polls import PUBLISHING_ORDER, unpivot_to_bars
from minutebars.operators.rows import join_skewed
from minutebars.operators.ticks import filter_valid_ticks


def count_restatements_by_age(polls: DataFrame) -> DataFrame:
    """Count how often the provider later restated a bar, by the bar's age at poll time.

    An observation is *checked* if the same bar is observed again later, and *restated* if its
    values differ from the latest observation.
    """
    observations = (
        unpivot_to_bars(polls)
        .filter(is_finite("close"))
        .select("symbol", "ts", *PUBLISHING_ORDER, numbers().alias("bar"))
        .distinct()
        .withColumn("place", F.struct(*PUBLISHING_ORDER))
    )
    latest_observations = observations.groupBy("symbol", "ts").agg(
        F.max(F.struct("place", "bar")).alias("last")
    )
    age = whole_minutes_between(F.col("ts"), F.col("polled_at"))
    return (
        join_skewed(observations, latest_observations, ["symbol", "ts"])
        .groupBy(age.alias("age_minutes"))
        .agg(
            F.count("*").alias("sighting_count"),
            F.count_if(F.col("place") != F.col("last.place")).alias("checked_count"),
            F.count_if(F.col("bar") != F.col("last.bar")).alias("restated_count"),
        )
        .withColumn("restated_share", F.try_divide("restated_count", "checked_count"))
    )


def compute_lateness_by_lag(
    ticks: DataFrame, lags: Sequence[int], zone: str = ZONE
) -> DataFrame:
    """Count the late ticks and incomplete minute bars per day for each candidate lag.

    Ticks and bars are counted separately. A bar's delay is the maximum delay of its ticks, which
    duplicates do not affect, so bars are aggregated before deduplication shuffles their ticks
    across all tasks. Each lag is a separate column, so more lags multiply only the output rows.
    """
    minute = floor_instant(F.col("ts"))
    delay = whole_minutes_between(minute, F.col("received_at")).alias("delay")
    tick_delays = filter_valid_ticks(ticks).select(
        "tick_id", "symbol", minute.alias("minute"), delay
    )
    bar_delays = tick_delays.groupBy("symbol", "minute").agg(
        F.max("delay").alias("delay")
    )

    def count_by_lag(df: DataFrame, total_col: str, late_col: str) -> DataFrame:
        lag_counts = (
            F.struct(
                F.lit(lag).alias("lag_minutes"),
                F.count("*").alias(total_col),
                F.count_if(F.col("delay") >= lag).alias(late_col),
            )
            for lag in sorted(set(lags))
        )
        return (
            df.groupBy(local_date(F.col("minute"), zone).alias("trade_date"))
            .agg(F.array(*lag_counts).alias("outcomes"))
            .select("trade_date", F.inline("outcomes"))
        )

    return count_by_lag(tick_delays.distinct(), "tick_count", "late_ticks").join(
        count_by_lag(bar_delays, "bar_count", "incomplete_bars"),
        ["trade_date", "lag_minutes"],
    )
