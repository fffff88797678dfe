"""Deduplicate, validate and resample bars from the append-only fact table for reporting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minutebars.functions import clock
from minutebars.functions.intervals import BarInterval
from minutebars.functions.numbers import all_of, is_finite
from minutebars.operators.cuts import Cuts
from minutebars.operators.ordered import with_previous_value
from minutebars.operators.rows import latest_per_key, join_skewed
from minutebars.schemas import BAR, BAR_KEY, NUMERIC_COLUMNS

# Target number of bars per resampling task. A task holds at most one group per bar and interval.
BARS_PER_TASK = 250_000


def trade_date() -> Column:
    """Return the wall-clock date of a bar."""
    return F.col("date").cast("date")


def trade_week() -> Column:
    """Return a bar's week index, used to split a symbol's history into chunks.

    A week has about ten thousand minutes, so it is small enough for any task.
    """
    return F.floor(F.unix_date(trade_date()) / 7)


def numbers() -> Column:
    """Return the OHLCV values as a struct, in which null equals null and NaN equals NaN."""
    return F.struct(*NUMERIC_COLUMNS)


def has_key() -> Column:
    """Check that a row has both a timestamp and a symbol."""
    return all_of(F.col(name).isNotNull() for name in BAR_KEY)


def is_within_price_range() -> Column:
    """Check that open and close are between low and high."""
    return all_of(
        F.col(name).between(F.col("low"), F.col("high")) for name in ("open", "close")
    )


def is_valid_bar() -> Column:
    """Check for finite OHLCV values, positive and consistent prices, and non-negative volume."""
    all_finite = all_of(map(is_finite, NUMERIC_COLUMNS))
    return (
        all_finite
        & (F.col("low") > 0)
        & is_within_price_range()
        & (F.col("volume") >= 0)
    )


def get_latest_bars(stored_bars: DataFrame) -> DataFrame:
    """Return the most recently loaded version for each timestamp and symbol."""
    return latest_per_key(
        stored_bars.filter(has_key()).select("load_seq", *BAR.names),
        BAR_KEY,
        ["load_seq"],
    )


def get_valid_bars(stored_bars: DataFrame) -> DataFrame:
    """Return the latest bars, dropping invalid ones without falling back to older versions."""
    return get_latest_bars(stored_bars).filter(is_valid_bar()).select(*BAR.names)


def compact(stored_bars: DataFrame) -> DataFrame:
    """Return the latest bar for each key, with its version count and stored row count."""
    versions = (
        stored_bars.filter(has_key())
        .groupBy(*BAR_KEY, "load_seq")
        .agg(
            *(F.first(name).alias(name) for name in NUMERIC_COLUMNS),
            F.count("*").alias("copies"),
        )
    )
    return versions.groupBy(*BAR_KEY).agg(
        *(F.max_by(name, "load_seq").alias(name) for name in NUMERIC_COLUMNS),
        F.count("*").alias("version_count"),
        F.sum("copies").alias("row_count"),
    )


def find_corrections(versions: DataFrame, order_col: str) -> DataFrame:
    """Return the versions whose OHLCV values differ from the ``previous`` values for their key.

    Versions are ordered by ``order_col``, and tied rows must be duplicates. Few keys have multiple
    versions, and only those are sorted. Keys skewed by retry storms are split into chunks however
    their ``order_col`` values are distributed. The output includes each row's ``chunk`` for
    downstream window operations.
    """
    resent_keys = (
        versions.groupBy(*BAR_KEY)
        .agg((F.min(order_col) < F.max(order_col)).alias("resent"))
        .filter("resent")
    )
    splitter = Cuts.drawn_from(
        versions, clock.ntz_to_micros(F.col("date")), F.col(order_col)
    )
    candidates = (
        join_skewed(versions, resent_keys, BAR_KEY)
        .select(order_col, *BAR.names)
        .distinct()
    )
    candidates = splitter.with_chunk(candidates)
    lagged = with_previous_value(
        candidates, BAR_KEY, [order_col], F.col("chunk"), numbers()
    )
    return lagged.filter(F.col("previous") != numbers())


def merge_with_action(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge stored and incoming bars, keeping the higher ``seq`` per key with a ``merge_action``.

    A bar that replaces another is marked ``unchanged`` or ``updated``. Otherwise it keeps its
    action. If both have the same ``seq``, the stored action takes precedence, because the incoming
    ``inserted`` sorts before all other actions.
    """
    latest_values = {name: F.max_by(name, "seq") for name in NUMERIC_COLUMNS}
    is_unchanged = all_of(
        value.eqNullSafe(F.min_by(name, "seq")) for name, value in latest_values.items()
    )
    action = (
        F.when(F.min("seq") == F.max("seq"), F.max("merge_action"))
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    return versions.groupBy(*keys).agg(
        *(value.alias(name) for name, value in latest_values.items()),
        F.max("seq").alias("seq"),
        action.alias("merge_action"),
    )


def _ohlcv_aggregates() -> list[Column]:
    return [
        F.min_by("open", "date").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "date").alias("close"),
        F.sum("volume").alias("volume"),
        F.count("*").alias("bar_count"),
    ]


def daily(bars: DataFrame) -> DataFrame:
    """Aggregate to one bar per symbol and day, with turnover and volume-weighted average price."""
    return (
        bars.groupBy("symbol", trade_date().alias("trade_date"))
        .agg(
            *_ohlcv_aggregates(),
            F.sum(F.col("close") * F.col("volume")).alias("turnover"),
        )
        .withColumn("vwap", F.try_divide("turnover", "volume"))
    )


def resample(
    bars: DataFrame, intervals: Sequence[str], most_bars: int | None = None
) -> DataFrame:
    """Resample bars to each of the wall-clock ``intervals``.

    Bars are repartitioned by symbol and week before being exploded per interval. Intervals within a
    week are therefore aggregated locally, and longer ones shuffle only partial aggregates. The
    partition count scales with the number of bars. Pass an upper bound as ``most_bars`` to avoid
    counting them.
    """
    parsed_intervals = [BarInterval.parse(label) for label in intervals]
    num_bars = bars.count() if most_bars is None else most_bars
    num_partitions = max(
        num_bars // BARS_PER_TASK + 1, bars.sparkSession.sparkContext.defaultParallelism
    )
    bars_by_week = bars.withColumn("week", clock.week_start(trade_date()))
    bars_by_week = bars_by_week.repartition(num_partitions, "symbol", "week")
    results = []
    if short_intervals := [
        interval for interval in parsed_intervals if interval.within_week
    ]:
        results.append(
            _aggregate_ohlcv(bars_by_week, short_intervals, "week").drop("week")
        )
    if long_intervals := [
        interval for interval in parsed_intervals if not interval.within_week
    ]:
        results.append(_aggregate_ohlcv(bars_by_week, long_intervals))
    return reduce(DataFrame.unionByName, results)


def _aggregate_ohlcv(
    bars: DataFrame, intervals: Sequence[BarInterval], *keys: str
) -> DataFrame:
    buckets = (
        F.struct(
            F.lit(interval.label).alias("bar_interval"),
            interval.first_clock(F.col("date")).alias("bar_start"),
        )
        for interval in intervals
    )
    exploded = bars.select("*", F.inline(F.array(*buckets)))
    return exploded.groupBy("bar_interval", "symbol", "bar_start", *keys).agg(
        *_ohlcv_aggregates()
    )


def forward_fill_minutes(bars: DataFrame) -> DataFrame:
    """Return a row for every minute between a symbol's first and last whole-minute bar of each day.

    Missing minutes are forward-filled with the previous close and zero volume.
    """
    minutes_stale = F.col("minutes_stale")
    day_window = Window.partitionBy("symbol", trade_date()).orderBy("date")
    gap_minutes = F.coalesce(
        F.lead("minute").over(day_window) - F.col("minute") - 1, F.lit(0)
    )
    return (
        bars.filter(F.col("date") == clock.floor_ntz(F.col("date")))
        .withColumn("minute", clock.minute_of_day(F.col("date")))
        .withColumn("quiet_minutes", gap_minutes)
        .withColumn("minutes_stale", F.explode(F.sequence(F.lit(0), "quiet_minutes")))
        .select(
            "symbol",
            (F.col("date") + clock.minutes(minutes_stale)).alias("date"),
            "close",
            F.when(minutes_stale == 0, F.col("volume")).otherwise(0.0).alias("volume"),
            minutes_stale,
        )
    )


def pivot_closes(bars: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Pivot closes to one row per timestamp. ``columns`` maps each column name to its symbol."""
    closes = (
        F.max(F.when(F.col("symbol") == symbol, F.col("close"))).alias(name)
        for name, symbol in columns.items()
    )
    return (
        bars.filter(F.col("symbol").isin(*columns.values()))
        .groupBy("date")
        .agg(*closes)
    )
