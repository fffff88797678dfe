"""Transform the quote provider's poll responses into bars that are due for publishing.

A response has one row per poll and bar minute: ``poll_id``, ``polled_at``, ``ts`` and one cell per
symbol. *Wide* responses have a struct column per symbol; *packed* responses have a ``cells`` array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from minutebars.functions.clock import (
    add_elapsed_minutes,
    floor_instant,
    minute_of_day,
    to_local_ntz,
)
from minutebars.functions.numbers import any_of, is_finite, nan_to_null
from minutebars.functions.payload import to_json_number
from minutebars.market import (
    SCHEDULE,
    SYMBOL_SUFFIX,
    ZONE,
    PollSchedule,
    column_to_symbol,
)
from minutebars.operators.rows import latest_per_key, join_skewed, lowercase_columns
from minutebars.schemas import BAR_KEY, NUMERIC_COLUMNS

POLL_COLUMNS = ("poll_id", "polled_at", "ts")
PUBLISHING_ORDER = ("polled_at", "poll_id", "cell_no")


def gate_open(schedule: PollSchedule) -> Column:
    """Return whether a row's poll ran within the schedule's publishing hours."""
    local_time = to_local_ntz(F.col("polled_at"), schedule.zone)
    in_hours = minute_of_day(local_time).between(
        schedule.minutes[0], schedule.minutes[-1]
    )
    return (
        in_hours & (F.weekday(local_time) < 5) if schedule.weekdays_only else in_hours
    )


def target_minute(schedule: PollSchedule) -> Column:
    """Return the bar minute a poll publishes, derived from the data so replays are deterministic."""
    return floor_instant(add_elapsed_minutes(F.col("polled_at"), -schedule.lag_minutes))


def filter_due_rows(polls: DataFrame, schedule: PollSchedule = SCHEDULE) -> DataFrame:
    """Keep rows that exactly match the target minute of a poll run within publishing hours."""
    return polls.filter((F.col("ts") == target_minute(schedule)) & gate_open(schedule))


def only_symbols(df: DataFrame, symbols: DataFrame) -> DataFrame:
    """Keep rows whose symbol is in ``symbols``. Spark broadcasts the list only if it is small."""
    return join_skewed(df, symbols.select("symbol").distinct(), ["symbol"], "left_semi")


def explode_cells(polls: DataFrame, suffix: str = SYMBOL_SUFFIX) -> DataFrame:
    """Explode wide or packed responses to one row per cell, with ``symbol`` and index ``cell_no``."""

    def explode_array(cell_array: Column, *extra_columns: Column) -> DataFrame:
        exploded = polls.select(
            *POLL_COLUMNS, F.posexplode(cell_array).alias("cell_no", "cell")
        )
        return lowercase_columns(
            exploded.select(*POLL_COLUMNS, "cell_no", *extra_columns, "cell.*")
        )

    column_types = {field.name: field.dataType for field in polls.schema}
    if isinstance(column_types.get("cells"), ArrayType):
        return explode_array(F.col("cells"))
    struct_columns = [
        name for name, dtype in column_types.items() if isinstance(dtype, StructType)
    ]
    if not struct_columns:
        raise ValueError("answers need a cells array or a struct column per symbol")
    symbol = F.lit([column_to_symbol(name, suffix) for name in struct_columns])[
        F.col("cell_no")
    ]
    return explode_array(
        F.array(*(f"`{name}`" for name in struct_columns)), symbol.alias("symbol")
    )


def unpivot_to_bars(
    polls: DataFrame, zone: str = ZONE, suffix: str = SYMBOL_SUFFIX
) -> DataFrame:
    """Return one bar per cell with at least one numeric value, with local time as ``date``.

    Empty cells are filtered out before the dividend and split columns are dropped, so a cell with
    only a dividend or a split is kept as a bar with null OHLCV values.
    """
    cells = explode_cells(polls, suffix)
    id_columns = (*POLL_COLUMNS, "cell_no", "symbol")
    has_value = any_of(
        nan_to_null(name).isNotNull()
        for name in cells.columns
        if name not in id_columns
    )
    return cells.filter(has_value).select(
        *id_columns,
        to_local_ntz(F.col("ts"), zone).alias("date"),
        *(nan_to_null(name).alias(name) for name in NUMERIC_COLUMNS),
    )


def get_due_bars(
    polls: DataFrame, schedule: PollSchedule = SCHEDULE, suffix: str = SYMBOL_SUFFIX
) -> DataFrame:
    """Return the bars to publish, filtering first so that only the few due rows are unpivoted."""
    return unpivot_to_bars(filter_due_rows(polls, schedule), schedule.zone, suffix)


def explain_polls(polls: DataFrame, schedule: PollSchedule = SCHEDULE) -> DataFrame:
    """Report each poll's publishing-hours check, target minute, and whether the response had it."""
    target_ts = target_minute(schedule)
    return (
        polls.select(*POLL_COLUMNS)
        .distinct()
        .groupBy("poll_id", "polled_at")
        .agg(
            F.count("*").alias("minute_count"),
            F.bool_or(F.col("ts") == target_ts).alias("has_target"),
        )
        .select(
            "poll_id",
            "polled_at",
            gate_open(schedule).alias("gate_open"),
            target_ts.alias("target_ts"),
            to_local_ntz(target_ts, schedule.zone).alias("target_date"),
            "minute_count",
            "has_target",
        )
    )


def get_latest_complete_bars(
    polls: DataFrame, symbols: DataFrame, schedule: PollSchedule = SCHEDULE
) -> DataFrame:
    """Return the latest version of each bar that was complete when polled, in its published form."""
    complete_rows = polls.filter(
        F.col("polled_at") >= add_elapsed_minutes(F.col("ts"), schedule.lag_minutes)
    )
    bar_versions = unpivot_to_bars(complete_rows, schedule.zone).filter(
        is_finite("close")
    )
    latest_bars = latest_per_key(
        bar_versions, BAR_KEY, ["polled_at", "poll_id", "ts", "cell_no"]
    )
    tracked_bars = only_symbols(latest_bars, symbols)
    return tracked_bars.select(
        *BAR_KEY, *(to_json_number(name).alias(name) for name in NUMERIC_COLUMNS)
    )
