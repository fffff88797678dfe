"""Skew-resistant window operations that never shuffle all of a key's rows to one task.

A window partitioned by symbol sends a symbol's whole history to one task, and one symbol can be a
third of the feed. These operators split each key into *chunks*, such as days, process the chunks in
parallel, and pass only a few rows per chunk through a second, per-key window. Results match those
of a regular window. The chunk expression must be non-decreasing in the sort order. If no calendar
period is guaranteed to fit in a task, ``cuts.Cuts`` derives the chunks from the data.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from minutebars.functions import clock

AggregateFunction = Callable[[str], Column]
WindowColumns = Callable[[WindowSpec], dict[str, Column]]

_MIN_WEIGHT = 1e-180


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    chunk: Column,
    totals: Mapping[str, tuple[AggregateFunction, Column]],
) -> DataFrame:
    """Add running aggregates over each key's rows, up to and including the current row.

    ``totals`` maps each new column to ``F.sum``, ``F.min`` or ``F.max`` and the value to aggregate.
    Each chunk is seeded with one carry-over row holding the aggregate of all preceding chunks.
    """
    values = {name: value for name, (_, value) in totals.items()}
    agg_exprs = {name: agg_func(name) for name, (agg_func, _) in totals.items()}
    chunked = df.withColumns({"_chunk": chunk, "_own": F.lit(True), **values})

    preceding_chunks = (
        Window.partitionBy(*keys)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = (
        chunked.groupBy(*keys, "_chunk")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .withColumns(
            {name: expr.over(preceding_chunks) for name, expr in agg_exprs.items()}
        )
        .withColumn("_own", F.lit(False))
    )
    running_window = (
        Window.partitionBy(*keys, "_chunk")
        .orderBy("_own", *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        chunked.unionByName(carryover, allowMissingColumns=True)
        .withColumns(
            {name: expr.over(running_window) for name, expr in agg_exprs.items()}
        )
        .filter("_own")
        .drop("_chunk", "_own")
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    chunk: Column,
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each key."""
    return with_running_aggregates(
        df, keys, order, chunk, {output_col: (F.sum, F.lit(1).cast("long"))}
    )


def with_row_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: Column,
    build_columns: WindowColumns,
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Add window columns that look at most ``before`` rows back and ``after`` rows ahead.

    Interior rows are computed within their chunk. Boundary rows are computed in a per-key window
    that contains only the few rows near each chunk boundary.
    """
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    key_window = Window.partitionBy(*keys).orderBy(*order)

    def is_near_boundary(head_rows: int, tail_rows: int) -> Column:
        in_head = F.row_number().over(chunk_window) <= head_rows
        in_tail = F.lead(F.lit(False), tail_rows, default=True).over(chunk_window)
        return in_head | in_tail if tail_rows else in_head

    context_rows = before + after
    flagged = df.withColumn("_chunk", chunk).withColumns(
        {
            "_open": is_near_boundary(before, after),
            "_needed": is_near_boundary(context_rows, context_rows),
        }
    )
    interior_df = flagged.withColumns(build_columns(chunk_window)).filter("NOT _open")
    boundary_df = (
        flagged.filter("_needed").withColumns(build_columns(key_window)).filter("_open")
    )
    return interior_df.unionByName(boundary_df).drop("_chunk", "_open", "_needed")


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: Column,
    value: Column,
) -> DataFrame:
    """Add ``value`` lagged by one row as ``previous``, which is null for each key's first row."""

    def build_lag_column(window: WindowSpec) -> dict[str, Column]:
        return {"previous": F.lag(value).over(window)}

    return with_row_window(df, keys, order, chunk, build_lag_column, before=1)


def with_range_window(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    build_columns: WindowColumns,
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Add window columns that look at most ``before`` minutes back and ``after`` minutes ahead.

    The window is ordered by the wall-clock ``time_col`` in microseconds, for use with range frames.
    Rows are chunked by day, and those near midnight are replicated to any day that needs them.
    """

    def get_epoch_day(offset_minutes: int) -> Column:
        return F.unix_date(
            (F.col(time_col) + clock.minutes(offset_minutes)).cast("date")
        )

    return (
        df.withColumn("_micros", clock.ntz_to_micros(F.col(time_col)))
        .withColumn(
            "_chunk",
            F.explode(F.sequence(get_epoch_day(-after), get_epoch_day(before))),
        )
        .withColumns(
            build_columns(Window.partitionBy(*keys, "_chunk").orderBy("_micros"))
        )
        .filter(F.col("_chunk") == get_epoch_day(0))
        .drop("_chunk", "_micros")
    )


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    time_col: str,
    chunk: Column,
) -> DataFrame:
    """Left join each event to the latest state for its key at or before its ``time_col``.

    States must be unique per key and time. Unmatched events are kept with null state columns. Both
    sides are sorted into one timeline, so an event never matches more than one state. Each chunk
    that has events is seeded with the last state from the preceding chunks.
    """
    state_cols = [name for name in states.columns if name not in events.columns]
    chunked_events = events.withColumns({"_chunk": chunk, "_event": F.lit(True)})
    state = F.struct(time_col, *state_cols)
    chunked_states = states.select(*keys, chunk.alias("_chunk"), state.alias("_state"))

    def forward_fill_state(
        partition_cols: Sequence[str], *order: str | Column
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.last("_state", ignorenulls=True).over(running_window)

    chunk_starts = chunked_events.select(*keys, "_chunk", "_event").distinct()
    chunk_end_states = chunked_states.groupBy(*keys, "_chunk").agg(
        F.max("_state").alias("_state")
    )
    carryover = (
        chunk_starts.unionByName(chunk_end_states, allowMissingColumns=True)
        .withColumn(
            "_state", forward_fill_state(keys, "_chunk", F.asc_nulls_last("_event"))
        )
        .filter("_event")
        .drop("_event")
    )
    all_states = chunked_states.unionByName(carryover).withColumn(
        time_col, F.col("_state")[time_col]
    )
    return (
        chunked_events.unionByName(all_states, allowMissingColumns=True)
        .withColumn(
            "_state",
            forward_fill_state(
                [*keys, "_chunk"], time_col, F.asc_nulls_first("_event")
            ),
        )
        .filter("_event")
        .select(
            *events.columns, *(F.col("_state")[name].alias(name) for name in state_cols)
        )
    )


def get_decay_factor(span: int) -> float:
    """Return the per-row decay factor (1 - alpha) of an EMA over ``span`` rows."""
    if span < 2:
        raise ValueError("an exponential average spans at least 2 rows")
    return (span - 1) / (span + 1)


def with_exponential_averages(
    df: DataFrame,
    keys: Sequence[str],
    row_number_col: str,
    value: str,
    spans: Mapping[str, int],
) -> DataFrame:
    """Add exponential moving averages of ``value``, each seeded with the key's first value.

    ``row_number_col`` numbers each key's rows from 1. Unrolled, the recurrence is a running sum in
    which a row's weight decays with age. Rows are split into blocks short enough for the weights
    not to underflow a double, and each block starts from the decayed totals of all earlier blocks.
    """
    decays = {name: get_decay_factor(span) for name, span in spans.items()}
    block_size = int(math.log(_MIN_WEIGHT, min(decays.values())))
    index = F.col(row_number_col) - 1
    rows_to_block_end = block_size - 1 - index % block_size
    weights = {
        name: F.pow(F.lit(decay), rows_to_block_end) for name, decay in decays.items()
    }
    terms = {
        name: F.when(index == 0, 1.0).otherwise(1 - decay)
        * F.col(value)
        * weights[name]
        for name, decay in decays.items()
    }
    blocks = df.withColumns({"_block": F.floor(index / block_size), **terms})

    # Propagate each block's total to later blocks until its weight underflows to zero.
    max_blocks_ahead = math.ceil(
        math.log(math.ulp(0.0), max(decays.values())) / block_size
    )
    carryover = (
        blocks.groupBy(*keys, "_block")
        .agg(F.count("*").alias("_rows"), *(F.sum(name).alias(name) for name in decays))
        .filter(F.col("_rows") == block_size)
        .withColumn("_ahead", F.explode(F.sequence(F.lit(1), F.lit(max_blocks_ahead))))
        .select(
            *keys,
            (F.col("_block") + F.col("_ahead")).alias("_block"),
            *(
                (F.col(name) * F.pow(F.lit(decay), F.col("_ahead") * block_size)).alias(
                    name
                )
                for name, decay in decays.items()
            ),
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(F.asc_nulls_first(row_number_col))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    averages = {
        name: F.when(index == 0, F.col(value)).otherwise(
            F.sum(name).over(running_window) / weights[name]
        )
        for name in decays
    }
    return (
        blocks.unionByName(carryover, allowMissingColumns=True)
        .withColumns(averages)
        .filter(F.col(row_number_col).isNotNull())
        .drop("_block")
    )
