"""Tests for converting provider responses to messages and publishing them to a topic."""

from __future__ import annotations

import logging
import math
from datetime import time, timedelta

import pytest
from pyspark.sql import functions as F

from minutebars.market import PollSchedule
from minutebars.operators import messages, polls
from minutebars.operators.rows import lowercase_columns
from minutebars.plans.loading import listing_to_warehouse
from minutebars.schemas import STORED_BAR
from minutebars.session import overridden
from minutebars.sources.topics import FolderTopic, KafkaTopic, open_topic
from minutebars.streaming.producer import publish
from tests.builders import (
    clock,
    make_df,
    write_landed_file,
    make_listing_page,
    make_stored_bar,
    collect_sorted_tuples,
    utc,
    parse_warsaw_time,
)

TEN_AM = clock("2024-01-02 10:00")
POLL_SCHEMA = "poll_id long, polled_at timestamp, ts timestamp"
PROVIDER_CELL_SCHEMA = (
    "struct<Close: double, High: double, Low: double, Open: double, Volume: double,"
    " Dividends: double, `Stock Splits`: double>"
)


def get_poll_decisions(spark, poll_times, schedule):
    rows = [
        (poll_id, parse_warsaw_time(ts), parse_warsaw_time(ts))
        for poll_id, ts in enumerate(poll_times)
    ]
    decisions_df = polls.explain_polls(make_df(spark, rows, POLL_SCHEMA), schedule)
    return [
        row[1:]
        for row in collect_sorted_tuples(
            decisions_df, "poll_id", "gate_open", "target_date"
        )
    ]


def test_publishing_hours_are_inclusive_and_lag_uses_elapsed_time(spark):
    cases = {
        "2024-01-02 09:14:59": (False, clock("2024-01-02 08:58")),
        "2024-01-02 09:15:00": (True, clock("2024-01-02 08:59")),
        "2024-01-02 17:15:59": (True, clock("2024-01-02 16:59")),
        "2024-01-02 17:16:00": (False, clock("2024-01-02 17:00")),
        "2024-01-06 12:00:00": (True, clock("2024-01-06 11:44")),
        "2024-03-31 03:05:00": (False, clock("2024-03-31 01:49")),
    }
    assert get_poll_decisions(spark, cases, PollSchedule()) == list(cases.values())


def test_schedule_configures_timezone_hours_lag_and_weekends(spark):
    schedule = PollSchedule(
        "UTC", time(11), time(11), lag_minutes=1440, weekdays_only=True
    )
    cases = {
        "2024-01-05 12:00:30": (True, clock("2024-01-04 11:00")),
        "2024-01-05 11:00:30": (False, clock("2024-01-04 10:00")),
        "2024-01-06 12:00:30": (False, clock("2024-01-05 11:00")),
    }
    assert get_poll_decisions(spark, cases, schedule) == list(cases.values())


@pytest.mark.parametrize(
    "settings",
    [{"zone": "Mars/Olympus"}, {"first_poll": time(18)}, {"lag_minutes": -1}],
)
def test_rejects_invalid_schedule(settings):
    with pytest.raises(ValueError):
        PollSchedule(**settings)


def test_unpivots_wide_responses_with_provider_column_names(spark):
    partial_bar = (math.nan, 11, 10, math.inf, 0, 0, 0)
    dividend_only = (*[None] * 5, 0.5, 0)
    rows = [
        (1, utc("2024-01-02 09:20"), utc("2024-01-02 09:00"), partial_bar, (None,) * 7),
        (
            1,
            utc("2024-01-02 09:20"),
            utc("2024-01-02 09:01"),
            (math.nan,) * 7,
            dividend_only,
        ),
        (1, utc("2024-01-02 09:20"), utc("2024-01-02 09:02"), None, None),
    ]
    wide_df = make_df(
        spark,
        rows,
        f"{POLL_SCHEMA}, `AAA.WA` {PROVIDER_CELL_SCHEMA}, `1bb` {PROVIDER_CELL_SCHEMA}",
    )
    assert collect_sorted_tuples(
        polls.unpivot_to_bars(wide_df), *STORED_BAR.names[1:]
    ) == [
        (TEN_AM, "AAA.WA", None, 11, 10, math.inf, 0),
        (clock("2024-01-02 10:01"), "1BB.WA", None, None, None, None, None),
    ]


def test_rejects_responses_without_symbol_columns(spark):
    with pytest.raises(ValueError, match="struct column per symbol"):
        polls.explode_cells(make_df(spark, [], POLL_SCHEMA))


def test_rejects_column_names_differing_only_in_case(spark):
    with pytest.raises(ValueError, match="only in case"):
        lowercase_columns(spark.range(1).select("id", F.col("id").alias("ID")))


def read_published_bars(spark, topic):
    return collect_sorted_tuples(
        messages.decode_valid_bars(topic.read(spark)), "seq", "close"
    )


def test_publish_appends_in_order_across_partitions(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        for start in (0, 200):
            bars = [
                make_stored_bar(n, TEN_AM, "AAA.WA", n)
                for n in reversed(range(start, start + 200))
            ]
            publish(
                make_df(spark, bars, STORED_BAR).repartition(5), topic, ["load_seq"]
            )
    offsets, closes = zip(*read_published_bars(spark, topic), strict=True)
    assert len(set(offsets)) == 400
    assert closes == tuple(range(400))


def test_publish_is_idempotent_per_load_id(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    bars_df = make_df(spark, [make_stored_bar(1, TEN_AM, "AAA.WA", 7)], STORED_BAR)
    for load_id in ("run-11", "run-11", "run-1"):
        publish(bars_df, topic, ["load_seq"], load_id)
    assert read_published_bars(spark, topic) == [(1, 7), (2, 7)]


def test_unencodable_bars_are_logged_and_skipped(spark, tmp_path, caplog):
    topic = FolderTopic(str(tmp_path))
    bars = [
        make_stored_bar(1, None, "A", 1),
        make_stored_bar(2, TEN_AM, None, 2),
        make_stored_bar(3, TEN_AM, "A", 3),
    ]
    with caplog.at_level(logging.WARNING):
        assert publish(make_df(spark, bars, STORED_BAR), topic, ["load_seq"]) == 2
    assert "skipped 2 bars" in caplog.text
    assert [close for _, close in read_published_bars(spark, topic)] == [3]


def test_empty_input_publishes_nothing(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    assert publish(make_df(spark, [], STORED_BAR), topic, ["load_seq"]) == 0
    assert read_published_bars(spark, topic) == []


def test_open_topic_parses_folder_and_kafka_uris():
    assert open_topic("/data/topic") == FolderTopic("/data/topic")
    assert open_topic("hdfs://lake/topic?batch_bytes=9") == FolderTopic(
        "hdfs://lake/topic", 9
    )
    kafka_topic = open_topic(
        "kafka://one.example:9092,two.example:9092?maxOffsetsPerTrigger=500"
    )
    assert kafka_topic.source_options() == {
        "kafka.bootstrap.servers": "one.example:9092,two.example:9092",
        "subscribe": "stock_data",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
    }
    assert open_topic("kafka://one.example:9092/bars").sink_options()["topic"] == "bars"


def test_converts_kafka_records_to_messages(spark):
    sent_at = utc("2024-01-02 09:16")
    schema = "key binary, value binary, partition int, offset long, timestamp timestamp"
    records_df = make_df(spark, [(b"A", b"{}", 3, 41, sent_at)], schema)
    assert collect_sorted_tuples(KafkaTopic.as_messages(records_df)) == [
        (41, sent_at, b"{}", sent_at, 3)
    ]


def test_kafka_output_is_partitioned_by_symbol_and_sorted(spark):
    bars = [
        make_stored_bar(-n, TEN_AM + timedelta(minutes=n), f"S{n % 3}", 1)
        for n in range(60)
    ]
    shuffled_df = make_df(spark, bars, STORED_BAR).repartition(4)
    sorted_df = KafkaTopic("one.example:9092").line_up(shuffled_df, ["load_seq"])
    sorted_pdf = sorted_df.withColumn("task", F.spark_partition_id()).toPandas()
    for _, symbol_pdf in sorted_pdf.groupby("symbol"):
        assert symbol_pdf["task"].nunique() == 1
        assert symbol_pdf["load_seq"].is_monotonic_increasing


def test_kafka_output_skips_shuffle_without_sort_columns(spark):
    bars_df = make_df(spark, [make_stored_bar(1, TEN_AM, "AAA.WA", 1)], STORED_BAR)
    assert KafkaTopic("one.example:9092").line_up(bars_df, ()) is bars_df


def test_keeps_latest_poll_regardless_of_arrival_order(spark, tmp_path):
    def make_poll(poll_id: int, second: int, symbol: str, close: float) -> tuple:
        cell = symbol, close, close, close, close, 1.0, 0.0, 0.0
        return (
            poll_id,
            parse_warsaw_time(f"2024-01-02 10:16:{second:02d}"),
            parse_warsaw_time("2024-01-02 10:00"),
            [cell],
        )

    page = make_listing_page([("First", "AAA"), ("Second", "BBB"), ("Third", "CCC")])
    write_landed_file(
        tmp_path, "listing_pages", [(1, "listing", utc("2024-01-01"), page)]
    )
    first_batch = [
        make_poll(1, 40, "AAA.WA", 20),
        make_poll(2, 5, "BBB.WA", 10),
        make_poll(9, 5, "CCC.WA", 20),
    ]
    second_batch = [
        make_poll(3, 5, "AAA.WA", 10),
        make_poll(4, 40, "BBB.WA", 20),
        make_poll(8, 5, "CCC.WA", 10),
    ]
    for batch in (first_batch, second_batch):
        write_landed_file(tmp_path, "universe_polls", batch)
        facts_df = listing_to_warehouse(spark, str(tmp_path), f"{tmp_path}/out")
    assert collect_sorted_tuples(facts_df, "close") == [(20,)] * 3
