"""Stream deduplication across micro-batches and restarts.

Streaming ``dropDuplicates`` has no partial aggregation, so it shuffles all duplicates of a value to
the one task that holds its state. An aggregation lets each task deduplicate locally before the
shuffle. The result must be written in update mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deduplicate(df: DataFrame) -> DataFrame:
    """Emit each distinct row only in its first micro-batch, however late its duplicates arrive."""
    batch_time = F.current_timestamp()
    return (
        df.withColumn("seen", batch_time)
        .groupBy(*df.columns)
        .agg(F.min("seen").alias("first_seen"))
        .filter(F.col("first_seen") == batch_time)
        .drop("first_seen")
    )


def deduplicate_within_watermark(
    df: DataFrame, event_time: Column, watermark_delay: str
) -> DataFrame:
    """Like ``deduplicate``, but evict state ``watermark_delay`` behind the latest ``event_time``.

    Rows that arrive behind the watermark are dropped, even if they are not duplicates.
    """
    # The watermark starts at the epoch and would drop rows at or before it, even in the first batch.
    timestamped_df = df.withColumn(
        "event_time", F.greatest(event_time, F.timestamp_seconds(F.lit(1)))
    )
    return deduplicate(
        timestamped_df.withWatermark("event_time", watermark_delay)
    ).drop("event_time")
