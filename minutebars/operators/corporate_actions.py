"""Dividends and splits, which the provider reports alongside prices but the producer omits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minutebars.functions.clock import local_date
from minutebars.functions.numbers import any_of, is_positive
from minutebars.market import ZONE
from minutebars.operators.polls import explode_cells

# Maps each action type to its source field in a poll cell.
ACTION_FIELDS = {"dividend": "dividends", "split": "stock_splits"}


def actions(polls: DataFrame, zone: str = ZONE) -> DataFrame:
    """Return one corporate action per symbol, day and type, with the latest reported amount."""
    action_structs = (
        F.struct(F.lit(action).alias("action_type"), F.col(field).alias("amount"))
        for action, field in ACTION_FIELDS.items()
    )
    reported_actions = (
        explode_cells(polls)
        .filter(
            F.col("symbol").isNotNull()
            & any_of(map(is_positive, ACTION_FIELDS.values()))
        )
        .select(
            "symbol", "poll_id", "polled_at", "ts", F.inline(F.array(*action_structs))
        )
        .filter(is_positive("amount"))
    )
    return reported_actions.groupBy(
        "symbol", local_date(F.col("ts"), zone).alias("trade_date"), "action_type"
    ).agg(
        F.max(F.struct("polled_at", "amount"))["amount"].alias("amount"),
        F.min("polled_at").alias("first_seen_at"),
        F.count_distinct("poll_id").alias("poll_count"),
    )


def adjust_for_splits(daily: DataFrame, corporate_actions: DataFrame) -> DataFrame:
    """Back-adjust each daily close and volume for all later stock splits.

    Splits and daily bars are unioned into one timeline per symbol, newest first. A bar sorts before
    a split on the same date because it already reflects that split.
    """
    splits = corporate_actions.filter(F.col("action_type") == "split")
    timeline = daily.select("symbol", "trade_date", "close", "volume").unionByName(
        splits.select("symbol", "trade_date", "amount"), allowMissingColumns=True
    )
    window = Window.partitionBy("symbol").orderBy(
        F.desc("trade_date"), F.asc_nulls_first("amount")
    )
    factor = F.col("split_factor")
    return (
        timeline.withColumn(
            "split_factor", F.coalesce(F.product("amount").over(window), F.lit(1.0))
        )
        .filter(F.col("amount").isNull())
        .select(
            "symbol",
            "trade_date",
            "close",
            factor,
            F.try_divide("close", factor).alias("adjusted_close"),
            (F.col("volume") * factor).alias("adjusted_volume"),
        )
    )
