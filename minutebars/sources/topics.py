"""Topics connecting the producer to consumers, backed by Kafka or by a folder that emulates it.

All topics are read as ``schemas.TOPIC_MESSAGE``. Later messages by ``MESSAGE_ORDER`` take precedence.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from minutebars.market import TOPIC
from minutebars.schemas import RECORD_WITH_HEADERS, SOURCE, TOPIC_MESSAGE
from minutebars.sources.files import Folder
from minutebars.sources.landed import stream_files

# Each batch is staged here before it is published. Readers ignore names starting with an underscore.
_DRAFT_DIR = "_draft"
# Kafka record header holding the poll timestamp, as a decimal string of epoch microseconds.
POLL_HEADER = "polled_at"


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. Each batch is published atomically as a subfolder.

    Supports one producer at a time. Each subfolder is named after its highest sequence number, so
    the end of the log can be found from a directory listing.
    """

    path: str
    batch_bytes: int | None = None

    def create(self, spark: SparkSession) -> None:
        """Create the folder, so that consumers can start before anything is published."""
        Folder(spark, self.path).create()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages."""
        return spark.read.schema(TOPIC_MESSAGE).parquet(
            self.path, recursiveFileLookup=True
        )

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Read existing and future messages as a stream."""
        return stream_files(spark, self.path, TOPIC_MESSAGE, self.batch_bytes)

    def line_up(self, bars: DataFrame, order: Sequence[str]) -> DataFrame:
        """Sort ``bars`` by ``order`` and assign sequence numbers starting after the end of the log.

        The sort is range-partitioned and each task numbers its own rows, so the sequence has gaps.
        Bars that already have a ``seq`` keep it, and are dropped if it is already in the log.
        """
        last_batch = Folder(bars.sparkSession, self.path).last_name("upto-*")
        if "seq" in bars.columns:
            return (
                bars.join(self.read(bars.sparkSession), "seq", "left_anti")
                if last_batch
                else bars
            )
        last_seq = int(last_batch.split("-")[1]) if last_batch else 0
        return bars.orderBy(*order).withColumn(
            "seq", F.monotonically_increasing_id() + last_seq + 1
        )

    def send(self, messages: DataFrame, load_id: str | None = None) -> None:
        """Append messages to the log. Retries of an already published ``load_id`` are ignored."""
        observation = Observation()
        source_columns = (name for name in SOURCE.names if name in messages.columns)
        (
            messages.select(
                "seq",
                F.current_timestamp().alias("sent_at"),
                "key",
                "value",
                *source_columns,
            )
            .observe(observation, F.max("seq").alias("seq"))
            .write.mode("overwrite")
            .parquet(f"{self.path}/{_DRAFT_DIR}")
        )
        folder = Folder(messages.sparkSession, self.path)
        last_seq = observation.get["seq"]
        load_id = load_id or uuid.uuid4()
        if last_seq is not None and not folder.has(f"upto-*-{load_id}"):
            folder.rename(_DRAFT_DIR, f"upto-{max(last_seq, 0):019d}-{load_id}")


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once delivery. Requires Spark's Kafka connector."""

    servers: str
    name: str = TOPIC
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def source_options(self) -> dict[str, str]:
        """Return reader options: this topic from the earliest offset, unless ``options`` override it."""
        subscription = {"subscribe": self.name, "startingOffsets": "earliest"}
        return {"kafka.bootstrap.servers": self.servers, **subscription, **self.options}

    def sink_options(self) -> dict[str, str]:
        """Return writer options."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    @staticmethod
    def as_records(messages: DataFrame) -> DataFrame:
        """Convert messages to Kafka records, with the poll timestamp in a header if available."""
        if "source_time" not in messages.columns:
            return messages.select("key", "value")
        polled_at = F.unix_micros("source_time").cast("string").cast("binary")
        header = F.struct(F.lit(POLL_HEADER).alias("key"), polled_at.alias("value"))
        return messages.select("key", "value", F.array(header).alias("headers"))

    @staticmethod
    def as_messages(records: DataFrame) -> DataFrame:
        """Convert Kafka records to the ``TOPIC_MESSAGE`` schema.

        Offsets are not comparable across partitions, so a message is identified by partition and
        offset but ordered by timestamp first. This is the poll timestamp, or the broker timestamp
        if the header is missing or malformed.
        """
        source_time = F.col("timestamp")
        if "headers" in records.columns:
            source_time = F.coalesce(_parse_polled_at(F.col("headers")), source_time)
        source_columns = {
            "source_time": source_time,
            "source_no": F.col("partition").cast("long"),
        }
        renames = {"offset": "seq", "timestamp": "sent_at"}
        return (
            records.withColumns(source_columns)
            .withColumnsRenamed(renames)
            .select(*TOPIC_MESSAGE.names)
        )

    def create(self, spark: SparkSession) -> None:
        """Do nothing, as topic creation is left to the broker."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages."""
        reader = spark.read.format("kafka").options(**self.source_options())
        return self.as_messages(reader.load(includeHeaders=True))

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Read retained and future messages as a stream."""
        reader = spark.readStream.format("kafka").options(**self.source_options())
        return self.as_messages(reader.load(includeHeaders=True))

    def line_up(self, bars: DataFrame, order: Sequence[str]) -> DataFrame:
        """Repartition by symbol and sort by ``order``, as Kafka only preserves order within a task.

        If ``order`` is empty, the bars keep their existing partitioning.
        """
        return (
            bars.repartition("symbol").sortWithinPartitions(*order) if order else bars
        )

    def send(self, messages: DataFrame, load_id: str | None = None) -> None:
        """Write messages to Kafka. Retrying a load sends its messages again."""
        self.as_records(messages).write.format("kafka").options(
            **self.sink_options()
        ).save()


@dataclass(frozen=True)
class RecordDump:
    """A read-only Parquet dump of Kafka records, including their partitions and offsets."""

    path: str
    batch_bytes: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages."""
        reader = spark.read.schema(RECORD_WITH_HEADERS)
        return KafkaTopic.as_messages(
            reader.parquet(self.path, recursiveFileLookup=True)
        )

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Read existing and future messages as a stream."""
        records = stream_files(spark, self.path, RECORD_WITH_HEADERS, self.batch_bytes)
        return KafkaTopic.as_messages(records)


Topic = FolderTopic | KafkaTopic | RecordDump


def open_topic(address: str) -> Topic:
    """Open the topic at ``kafka://host:port[/name][?option=value]`` or ``folder[?batch_bytes=N]``.

    Prefix a folder with ``records:`` to read it as a dump of Kafka records.
    """
    parts = urlsplit(address)
    options = dict(parse_qsl(parts.query))
    if parts.scheme == "kafka":
        return KafkaTopic(parts.netloc, parts.path.strip("/") or TOPIC, options)
    size_options = {name: int(value) for name, value in options.items()}
    topic_cls = RecordDump if parts.scheme == "records" else FolderTopic
    return topic_cls(address.partition("?")[0].removeprefix("records:"), **size_options)


def _parse_polled_at(headers: Column) -> Column:
    poll_headers = F.filter(headers, lambda header: header["key"] == POLL_HEADER)
    return F.timestamp_micros(
        F.get(poll_headers, 0)["value"].cast("string").try_cast("long")
    )
