"""Start streaming queries, await their termination and propagate failures."""

from __future__ import annotations

import logging
from collections import deque
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from minutebars.session import overridden

log = logging.getLogger(__name__)

# No query buffers rows for a watermark, so no-data micro-batches would have nothing to write.
_QUERY_SETTINGS = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
# Stateful streams disable adaptive query execution, but batch handlers need it to handle skew.
_BATCH_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
_POLL_SECONDS = 1


class StreamFailure(RuntimeError):
    """Raised when one or more queries fail. ``causes`` maps query names to their exceptions."""

    def __init__(self, causes: dict[str, Exception]) -> None:
        super().__init__(f"failed: {', '.join(causes)}")
        self.causes = causes


@dataclass(frozen=True)
class StreamRunner:
    """Run streaming queries, each with its own checkpoint under ``<folder>/checkpoints``.

    If ``every`` is a trigger interval, such as ``"1 minute"``, queries run until stopped. Otherwise
    they process the available data and terminate, and the next run resumes from the checkpoint.
    """

    spark: SparkSession
    folder: str
    every: str | None = None

    def run(self, **writers: DataStreamWriter) -> None:
        """Run the named writers concurrently and wait for them to terminate."""
        self.wait(self.start(name, writer) for name, writer in writers.items())

    def start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query named after its checkpoint path, which ends in ``name``."""
        checkpoint_path = f"{self.folder}/checkpoints/{name}"
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        named_writer = writer.queryName(checkpoint_path).option(
            "checkpointLocation", checkpoint_path
        )
        with overridden(self.spark, _QUERY_SETTINGS):
            return named_writer.trigger(**trigger).start()

    def start_upstream(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query that feeds other queries. In ``availableNow`` mode, wait for it to finish."""
        query = self.start(name, writer)
        if not self.every:
            self.wait([query])
        return query

    def wait(self, queries: Iterable[StreamingQuery]) -> None:
        """Block until all queries have terminated, and raise if any failed.

        In ``availableNow`` mode, the remaining queries finish first. With a trigger interval, the
        first failure stops all queries so that the process exits and its supervisor detects it.
        """
        active_queries: deque[StreamingQuery] = deque()
        failures = {}
        try:
            active_queries.extend(queries)
            while active_queries and not (failures and self.every):
                try:
                    if active_queries[0].awaitTermination(_POLL_SECONDS):
                        active_queries.popleft()
                    else:
                        active_queries.rotate(-1)
                except StreamingQueryException as error:
                    name = active_queries.popleft().name.rpartition("/")[2]
                    log.error("%s failed: %s", name, error)
                    failures[name] = error
        finally:
            for query in active_queries:
                query.stop()
        if failures:
            raise StreamFailure(failures) from next(iter(failures.values()))


def foreach_batch(
    stream_df: DataFrame, handler: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Return a writer that calls ``handler(batch_df, load_id)``. The ID is stable across replays."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with overridden(spark, _BATCH_SETTINGS):
            handler(batch_df, f"{query_id}-{batch_id}")

    return stream_df.writeStream.foreachBatch(process_batch)
