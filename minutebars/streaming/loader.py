"""Consumer that loads a topic into the fact and calendar tables of the keyed and append-only stores."""

from __future__ import annotations

import logging
import warnings
from collections.abc import Callable, Iterable, Iterator
from contextlib import nullcontext
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from minutebars import schemas
from minutebars.functions.clock import ntz_to_utc_instant
from minutebars.operators import messages
from minutebars.operators.calendar import bar_times, calendar_attributes, build_calendar
from minutebars.operators.rows import create_empty_df
from minutebars.session import cached
from minutebars.sources.connectors import is_outage
from minutebars.sources.layout import TableLayout
from minutebars.sources.tables import Table
from minutebars.sources.topics import Topic
from minutebars.sources.warehouse import (
    APPEND_ONLY_LAYOUTS,
    CALENDAR,
    FACTS,
    KEYED_LAYOUTS,
    Sink,
    Store,
)
from minutebars.streaming.compaction import DailyCompactor
from minutebars.streaming.copies import deduplicate, deduplicate_within_watermark
from minutebars.streaming.runner import StreamRunner, foreach_batch

log = logging.getLogger(__name__)

# Maximum decoded input per sink micro-batch, so that a large backlog is merged incrementally.
SINK_BATCH_BYTES = 64 * 2**30

DECODED_MESSAGES = TableLayout(schemas.struct(schemas.REJECTED_MESSAGE, schemas.BAR))
QUARANTINE = TableLayout(schemas.REJECTED_MESSAGE, key=["source_no", "seq"])


class SinksSkipped(RuntimeWarning):
    """Warns that an unreachable store's sinks were skipped and will catch up in a later run."""


def fact_upsert(bars: DataFrame, table: Sink) -> DataStreamWriter:
    """Upsert bars by timestamp and symbol, keeping the bar from the latest message."""
    return foreach_batch(bars, _make_upsert_handler(table))


def validated_fact_upsert(
    records: DataFrame, table: Sink, quarantine: Table
) -> DataStreamWriter:
    """Like ``fact_upsert``, but for raw messages with at-least-once delivery.

    Invalid messages are written to ``quarantine``, deduplicated by source and sequence number.
    """
    upsert = _make_upsert_handler(table)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        with cached(batch_df):
            quarantine.upsert(messages.filter_rejected_messages(batch_df))
            upsert(messages.filter_valid_messages(batch_df), load_id)

    return foreach_batch(
        messages.drop_valid_payloads(messages.decode(records)), process_batch
    )


def _make_upsert_handler(facts: Sink) -> Callable[[DataFrame, str], None]:
    """Return a batch upsert handler that compacts past days. Databases manage their own compaction."""
    if not isinstance(facts, Table):
        return facts.upsert
    compactor = DailyCompactor(facts)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        # Skip caching for an empty table: with nothing to compact, the batch is read only once.
        with (
            nullcontext() if facts.is_empty(batch_df.sparkSession) else cached(batch_df)
        ):
            compactor.before(batch_df, load_id)
            facts.upsert(batch_df, load_id)

    return process_batch


def fact_append(bars: DataFrame, table: Sink) -> DataStreamWriter:
    """Append every bar, including duplicates and corrections."""
    return table.append_stream(bars)


def calendar_upsert(bars: DataFrame, table: Sink) -> DataStreamWriter:
    """Upsert one calendar row per bar timestamp, deduplicating on the table's key."""
    return foreach_batch(
        bars.select("date"),
        lambda batch_df, _: _insert_missing_calendar_rows(
            table, build_calendar(batch_df)
        ),
    )


def keyed_upsert(bars: DataFrame, facts: Sink, calendar: Sink) -> DataStreamWriter:
    """Upsert both keyed tables from one read, writing the calendar first for referential integrity."""
    upsert = _make_upsert_handler(facts)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        with cached(batch_df):
            _insert_missing_calendar_rows(calendar, build_calendar(batch_df))
            upsert(batch_df, load_id)

    return foreach_batch(bars, process_batch)


def calendar_append(bars: DataFrame, table: Sink) -> DataStreamWriter:
    """Append one calendar row per bar timestamp, using stateful deduplication."""
    return _append_calendar(deduplicate(bar_times(bars)), table)


def watermarked_calendar_append(
    bars: DataFrame, table: Sink, watermark_delay: str
) -> DataStreamWriter:
    """Like ``calendar_append``, but evict state and drop late rows after ``watermark_delay``."""
    event_time = ntz_to_utc_instant(F.col("datetime"))
    return _append_calendar(
        deduplicate_within_watermark(bar_times(bars), event_time, watermark_delay),
        table,
    )


def _insert_missing_calendar_rows(calendar: Sink, df: DataFrame) -> None:
    """Insert missing calendar rows. Equivalent to an upsert, as the timestamp determines the row."""
    if isinstance(calendar, Table):
        calendar.gather_files(df.sparkSession)
    calendar.append_new(df)


def _append_calendar(new_times: DataFrame, table: Sink) -> DataStreamWriter:
    # A retried batch emits the same timestamps, so insert only missing rows to stay idempotent.
    writer = foreach_batch(
        calendar_attributes(new_times),
        lambda batch_df, _: _insert_missing_calendar_rows(table, batch_df),
    )
    return writer.outputMode("update")


@dataclass(frozen=True)
class WarehouseLoader:
    """Loads a topic into four sinks and a quarantine table, each with its own checkpoint.

    One query decodes the topic into a table under ``work_dir``, which the sinks stream from. Each
    message is thus parsed once rather than five times, while the sinks remain independent. A sink
    reads about ``batch_bytes`` per micro-batch, or less if the topic's own limit is lower.
    """

    topic: Topic
    keyed_store: Store
    append_store: Store
    work_dir: str
    batch_bytes: int = SINK_BATCH_BYTES

    @property
    def quarantine(self) -> Table:
        """The table of rejected messages, with their payloads and rejection reasons."""
        return Table(f"{self.work_dir}/quarantine", QUARANTINE)

    @property
    def sinks(self) -> dict[str, Sink]:
        """The target tables, keyed by sink name."""
        return {
            "fact_append": self.append_store.table(FACTS, APPEND_ONLY_LAYOUTS),
            "calendar_append": self.append_store.table(CALENDAR, APPEND_ONLY_LAYOUTS),
            "fact_upsert": self.keyed_store.table(FACTS, KEYED_LAYOUTS),
            "calendar_upsert": self.keyed_store.table(CALENDAR, KEYED_LAYOUTS),
        }

    def run(
        self, spark: SparkSession, trigger_interval: str | None = None
    ) -> list[str]:
        """Load available data, or keep loading at ``trigger_interval``. Return the sinks that ran.

        If the keyed store is unreachable, its sinks are skipped with a ``SinksSkipped`` warning
        and catch up in a later run. Any other error is raised.
        """
        self.append_store.create(spark, APPEND_ONLY_LAYOUTS)
        writers = {"fact_append": fact_append, "calendar_append": calendar_append}
        try:
            self.keyed_store.create(spark, KEYED_LAYOUTS)
        except Exception as error:
            if not is_outage(error):
                raise
            log.warning("the keyed store is unreachable: %s", error)
            warnings.warn("the keyed sinks were skipped", SinksSkipped, stacklevel=2)
        else:
            writers |= {"fact_upsert": fact_upsert, "calendar_upsert": calendar_upsert}

        runner = StreamRunner(spark, self.work_dir, trigger_interval)
        decoded_table = Table(f"{self.work_dir}/decoded", DECODED_MESSAGES)
        max_batch_bytes = min(
            self.batch_bytes,
            getattr(self.topic, "batch_bytes", None) or self.batch_bytes,
        )

        def start_queries() -> Iterator[StreamingQuery]:
            parsed_df = messages.drop_valid_payloads(
                messages.decode(self.topic.read_stream(spark))
            )
            yield runner.start_upstream(
                "decode", decoded_table.append_stream(parsed_df)
            )
            decoded_df = decoded_table.read_stream(spark, max_batch_bytes)
            for name, writer in writers.items():
                yield runner.start(
                    name,
                    writer(
                        messages.filter_valid_messages(decoded_df), self.sinks[name]
                    ),
                )
            yield runner.start(
                "quarantine",
                self.quarantine.append_stream(
                    messages.filter_rejected_messages(decoded_df)
                ),
            )

        runner.wait(start_queries())
        return list(writers)

    def totals_by_time(
        self, spark: SparkSession, sink_names: Iterable[str]
    ) -> DataFrame:
        """Return row counts per sink and bar time, plus symbol, close and volume totals for facts."""
        return (
            self._contents(spark, sink_names)
            .groupBy("sink", "datetime")
            .agg(
                F.count("*").alias("row_count"),
                F.nullif(F.count_distinct("symbol"), F.lit(0)).alias("symbol_count"),
                F.sum("close").alias("close_sum"),
                F.sum("volume").alias("volume_sum"),
            )
        )

    def sizes(self, spark: SparkSession) -> DataFrame:
        """Return each sink's row count and total volume, to show the lag between sinks."""

        def summarize_sink(name: str) -> DataFrame:
            return self._contents(spark, [name]).agg(
                F.lit(name).alias("sink"),
                F.count("*").alias("row_count"),
                F.sum("volume").alias("volume_sum"),
            )

        return reduce(DataFrame.union, map(summarize_sink, self.sinks))

    def _contents(self, spark: SparkSession, sink_names: Iterable[str]) -> DataFrame:
        """Union the sinks under a common schema. Calendar rows have a timestamp and null bar fields."""

        def read_sink(name: str) -> DataFrame:
            df = self.sinks[name].read(spark)
            if "datetime" in df.columns:
                times_df = df.select(F.col("datetime").alias("date"))
                df = create_empty_df(spark, schemas.BAR).unionByName(
                    times_df, allowMissingColumns=True
                )
            return df.withColumnRenamed("date", "datetime").withColumn(
                "sink", F.lit(name)
            )

        return reduce(DataFrame.union, map(read_sink, sink_names))
