"""Test the chunked operators against reference implementations over each key's full history."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from minutebars.operators import ordered
from tests.builders import make_df, collect_sorted_tuples

SCHEMA = "key string, time long, value long"
SERIES_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from("aaab"), st.integers(-80, 80), st.none() | st.integers(-9, 9)
    ),
    min_size=30,
    unique_by=lambda row: row[:2],
)
CHUNK_WIDTH_STRATEGY = st.sampled_from([1, 7, 40, 1000])


def build_chunk_id_column(width: int):
    return F.floor(F.col("time") / width)


def get_ordered_values(rows, key: str) -> list[int | None]:
    return [value for row_key, _, value in sorted(rows) if row_key == key]


@given(SERIES_STRATEGY, CHUNK_WIDTH_STRATEGY)
def test_running_aggregates_carry_across_chunks(spark, rows, width):
    def build_expected_row(key, time, _):
        non_null_values = [
            v for k, t, v in rows if k == key and t <= time and v is not None
        ]
        return (
            key,
            time,
            sum(non_null_values) if non_null_values else None,
            max(non_null_values, default=None),
        )

    aggregates = {"total": (F.sum, F.col("value")), "peak": (F.max, F.col("value"))}
    series_df = make_df(spark, rows, SCHEMA)
    result = ordered.with_running_aggregates(
        series_df, ["key"], ["time"], build_chunk_id_column(width), aggregates
    )
    assert collect_sorted_tuples(result.drop("value")) == [
        build_expected_row(*row) for row in sorted(rows)
    ]


@given(SERIES_STRATEGY, CHUNK_WIDTH_STRATEGY, st.integers(0, 5), st.integers(0, 3))
def test_row_window_spans_chunk_boundaries(spark, rows, width, preceding, following):
    def build_window_columns(window):
        return {
            "around": F.collect_list("value").over(
                window.rowsBetween(-preceding, following)
            )
        }

    expected = [
        [
            value
            for value in values[max(0, i - preceding) : i + following + 1]
            if value is not None
        ]
        for values in (get_ordered_values(rows, "a"), get_ordered_values(rows, "b"))
        for i in range(len(values))
    ]
    result = ordered.with_row_window(
        make_df(spark, rows, SCHEMA),
        ["key"],
        ["time"],
        build_chunk_id_column(width),
        build_window_columns,
        preceding,
        following,
    )
    assert [row[-1] for row in collect_sorted_tuples(result)] == expected


@given(SERIES_STRATEGY, SERIES_STRATEGY, CHUNK_WIDTH_STRATEGY)
def test_as_of_join_returns_latest_state_even_if_null(spark, events, states, width):
    def build_expected_row(key, time, value):
        prior_values = get_ordered_values(
            [state for state in states if state[1] <= time], key
        )
        return key, time, value, prior_values[-1] if prior_values else None

    states_df = make_df(spark, states, SCHEMA).withColumnRenamed("value", "state")
    duplicated_events_df = make_df(spark, events * 2, SCHEMA)
    result = ordered.as_of_join(
        duplicated_events_df, states_df, ["key"], "time", build_chunk_id_column(width)
    )
    assert collect_sorted_tuples(result) == [
        build_expected_row(*event) for event in sorted(events) for _ in range(2)
    ]


@pytest.mark.parametrize("spans", [{"fast": 2, "slow": 200}, {"fast": 9, "slow": 26}])
def test_exponential_averages_match_recursive_ema_across_blocks(spark, spans):
    rng = Random(1)
    values = [rng.choice([1, 1, 1, 100]) * rng.uniform(1, 2) for _ in range(9_000)]
    rows = [("a", row_number, value) for row_number, value in enumerate(values, 1)]
    series_df = make_df(spark, rows, "key string, number long, value double")

    result = ordered.with_exponential_averages(
        series_df, ["key"], "number", "value", spans
    )

    averages_pdf = result.orderBy("number").toPandas()
    for name, span in spans.items():
        expected_ema = averages_pdf["value"].ewm(span=span, adjust=False).mean()
        np.testing.assert_allclose(averages_pdf[name], expected_ema, rtol=1e-11)
