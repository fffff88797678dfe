"""Identify rows past their retention period and compute statistics on the resulting tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutebars.functions.numbers import is_finite
from minutebars.operators.bars import trade_date
from minutebars.operators.rows import join_skewed


def get_latest_dates(facts: DataFrame) -> DataFrame:
    """Return the timestamp of each symbol's most recent bar as ``latest``."""
    return facts.groupBy("symbol").agg(F.max("date").alias("latest"))


def with_expired_flag(
    facts: DataFrame, latest_dates: DataFrame, cutoff: datetime
) -> DataFrame:
    """Flag rows dated before ``cutoff`` as ``expired``, except for each symbol's latest bar."""
    is_before_cutoff = F.col("date") < F.lit(cutoff.isoformat()).cast("timestamp_ntz")
    is_expired = is_before_cutoff.eqNullSafe(True) & ~F.col("date").eqNullSafe(
        F.col("latest")
    )
    joined = join_skewed(facts, latest_dates, ["symbol"], "left")
    return joined.select(*facts.columns, is_expired.alias("expired"))


def filter_referenced_calendar_rows(calendar: DataFrame, facts: DataFrame) -> DataFrame:
    """Keep calendar rows referenced by at least one fact."""
    referenced_times = facts.select(F.col("date").alias("datetime")).distinct()
    return calendar.join(referenced_times, "datetime", "left_semi")


def compute_daily_table_stats(
    facts: DataFrame, archive: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Count rows and distinct timestamps per table and day, plus symbols and volume for bar tables."""

    def with_table_name(df: DataFrame, name: str) -> DataFrame:
        return df.withColumn("table_name", F.lit(name))

    calendar_times = with_table_name(
        calendar.select(F.col("datetime").alias("date")), "calendar"
    )
    is_bar_table = F.col("table_name") != "calendar"
    return (
        with_table_name(facts, "facts")
        .unionByName(with_table_name(archive, "archive"))
        .unionByName(calendar_times, allowMissingColumns=True)
        .groupBy("table_name", trade_date().alias("trade_date"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("date").alias("time_count"),
            F.when(is_bar_table, F.count_distinct("symbol")).alias("symbol_count"),
            F.sum(F.when(is_finite("volume"), F.col("volume"))).alias("volume_sum"),
        )
    )
