"""Jobs that reshape and audit the provider's poll responses and publish their bars."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from minutebars.market import SCHEDULE, SYMBOL_SUFFIX, ZONE, PollSchedule
from minutebars.operators import bars, corporate_actions, gaps, messages, polls
from minutebars.schemas import BAR
from minutebars.session import get_job_dir
from minutebars.sources.landed import read_table, stream_table
from minutebars.sources.tables import save
from minutebars.sources.topics import FolderTopic, Topic
from minutebars.streaming import producer
from minutebars.streaming.runner import StreamRunner


def unpivot_wide_history(
    spark: SparkSession, data_dir: str, zone: str = ZONE, suffix: str = SYMBOL_SUFFIX
) -> DataFrame:
    """Unpivot the wide watchlist responses into one bar per poll, minute and symbol.

    Empty cells, dividends and splits are dropped, and NaN becomes null.
    """
    responses = read_table(spark, data_dir, "watchlist_polls")
    return polls.unpivot_to_bars(responses, zone, suffix).select("poll_id", *BAR.names)


def poll_gate_and_target(
    spark: SparkSession, data_dir: str, schedule: PollSchedule = SCHEDULE
) -> DataFrame:
    """Report each poll's schedule check result, target minute and whether it returned that minute.

    This is the first place to look when a minute is missing from the topic.
    """
    return polls.explain_polls(read_table(spark, data_dir, "universe_polls"), schedule)


def audit_poll_schedule(
    spark: SparkSession, data_dir: str, schedule: PollSchedule = SCHEDULE
) -> DataFrame:
    """Count how often the watchlist poller missed or repeated a minute each day.

    Days without any polls are included, as they are the most severe gaps.
    """
    return gaps.poll_audit(read_table(spark, data_dir, "watchlist_polls"), schedule)


def extract_corporate_actions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the dividends and splits from poll responses, which published messages omit.

    Many polls report the same action, so actions are deduplicated, keeping the latest amount.
    """
    actions = corporate_actions.actions(read_table(spark, data_dir, "universe_polls"))
    return save(actions, f"{get_job_dir(spark, out_dir)}/corporate_actions")


def publish_watchlist_bars(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: Topic | None = None,
    schedule: PollSchedule = SCHEDULE,
    suffix: str = SYMBOL_SUFFIX,
) -> DataFrame:
    """Publish the delayed minute's bars for each watchlist poll within trading hours.

    This is the batch version of the producer, used for replays: every run republishes all due
    bars. Returns the topic's contents.
    """
    topic = topic or FolderTopic(f"{get_job_dir(spark, out_dir)}/topic")
    responses = read_table(spark, data_dir, "watchlist_polls")
    producer.publish_due(polls.get_due_bars(responses, schedule, suffix), topic)
    return messages.extract_payload_fields(topic.read(spark)).drop("seq")


def publish_watchlist_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: Topic | None = None,
    schedule: PollSchedule = SCHEDULE,
    suffix: str = SYMBOL_SUFFIX,
    every: str | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Publish the delayed minute's bars from wide watchlist responses as they land.

    Symbols are taken from the response columns at startup. On restart, the stream processes only
    newly landed polls, regardless of their age, without duplicates. Returns the topic's contents.
    """
    job_dir = get_job_dir(spark, out_dir)
    topic = topic or FolderTopic(f"{job_dir}/topic")
    responses = stream_table(spark, data_dir, "watchlist_polls", batch_bytes)
    writer = producer.publish_polls(responses, None, topic, schedule, suffix)
    StreamRunner(spark, job_dir, every).run(publish_watchlist=writer)
    return messages.extract_payload_fields(topic.read(spark)).drop("seq")


def publish_universe_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: Topic | None = None,
    schedule: PollSchedule = SCHEDULE,
    every: str | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Publish the delayed minute's bar for every tracked symbol as polls land.

    This is the streaming version of the producer. On restart, it resumes with the polls it has
    not yet published. Returns the topic's contents.
    """
    job_dir = get_job_dir(spark, out_dir)
    topic = topic or FolderTopic(f"{job_dir}/topic")
    responses = stream_table(spark, data_dir, "universe_polls", batch_bytes)
    read_tracked_symbols = partial(read_table, spark, data_dir, "tracked_symbols")
    writer = producer.publish_polls(responses, read_tracked_symbols, topic, schedule)
    StreamRunner(spark, job_dir, every).run(publish=writer)
    return messages.extract_payload_fields(topic.read(spark)).drop("seq")


def republish_stored_bars(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Republish the latest version of each stored bar to a topic, using ``load_seq`` as its offset.

    This bootstraps a new consumer with more history than the live topic retains. For a folder
    topic, a rerun appends only the missing offsets.
    """
    topic = topic or FolderTopic(f"{get_job_dir(spark, out_dir)}/refilled_topic")
    latest_bars = bars.get_latest_bars(read_table(spark, data_dir, "stored_bars"))
    producer.publish(latest_bars.withColumnRenamed("load_seq", "seq"), topic, order=())
    return messages.extract_payload_fields(topic.read(spark)).withColumnRenamed(
        "seq", "load_seq"
    )
