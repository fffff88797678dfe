"""Producer that encodes bars as messages and publishes them to a topic."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from minutebars.market import SCHEDULE, SYMBOL_SUFFIX, PollSchedule
from minutebars.operators import messages, polls
from minutebars.session import cached
from minutebars.sources.topics import Topic
from minutebars.streaming.runner import foreach_batch

log = logging.getLogger(__name__)


def publish(
    bars: DataFrame, topic: Topic, order: Sequence[str], load_id: str | None = None
) -> int:
    """Publish one message per bar. Skip bars that cannot be encoded and return the number skipped."""
    topic.create(bars.sparkSession)
    observation = Observation()
    encoded_df = messages.encode(topic.line_up(bars, order)).observe(
        observation, F.count("*").alias("bars"), F.count("value").alias("messages")
    )
    topic.send(encoded_df.filter(F.col("value").isNotNull()), load_id)

    counts = observation.get
    skipped_count = counts["bars"] - counts["messages"]
    log.info("published %d bars", counts["messages"])
    if skipped_count:
        log.warning("skipped %d bars that cannot be encoded", skipped_count)
    return skipped_count


def publish_due(due_bars: DataFrame, topic: Topic, load_id: str | None = None) -> int:
    """Publish due bars in the order in which they were polled.

    Each message carries its poll metadata, so a late-arriving poll cannot overwrite newer bars.
    """
    source_columns = {"source_time": F.col("polled_at"), "source_no": F.col("poll_id")}
    # Cache because the sort reads its input twice, first to sample the range partition bounds.
    with cached(due_bars):
        return publish(
            due_bars.withColumns(source_columns), topic, polls.PUBLISHING_ORDER, load_id
        )


def publish_polls(
    responses: DataFrame,
    read_symbols: Callable[[], DataFrame] | None,
    topic: Topic,
    schedule: PollSchedule = SCHEDULE,
    suffix: str = SYMBOL_SUFFIX,
) -> DataStreamWriter:
    """Return a writer that publishes due bars from a stream of wide or packed poll responses.

    The optional symbol list is reloaded for every batch, so it can be refreshed without a restart.
    """

    def publish_batch(due_bars: DataFrame, load_id: str) -> None:
        filtered_bars = (
            polls.only_symbols(due_bars, read_symbols()) if read_symbols else due_bars
        )
        publish_due(filtered_bars, topic, load_id)

    topic.create(responses.sparkSession)
    return foreach_batch(polls.get_due_bars(responses, schedule, suffix), publish_batch)
