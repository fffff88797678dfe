"""Readers for the cleaned inputs shared across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from minutebars.operators import bars, messages, returns, ticks
from minutebars.sources.landed import read_table, table_path
from minutebars.sources.topics import FolderTopic, Topic


def read_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid trades, deduplicated."""
    return ticks.deduplicate_valid_ticks(read_table(spark, data_dir, "trade_ticks"))


def read_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest version of each stored bar, dropping it if invalid."""
    return bars.get_valid_bars(read_table(spark, data_dir, "stored_bars"))


def read_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid bars, aggregated by symbol and day."""
    return bars.daily(read_bars(spark, data_dir))


def read_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each symbol's daily close-to-close returns."""
    return returns.get_non_null_returns(read_daily(spark, data_dir))


def get_landed_topic(data_dir: str) -> FolderTopic:
    """Return a topic backed by the landed ``bar_messages`` dump."""
    return FolderTopic(table_path(data_dir, "bar_messages"))


def stream_bars(
    spark: SparkSession, data_dir: str, topic: Topic | None = None
) -> DataFrame:
    """Stream valid bars from the start of ``topic``, which defaults to the landed topic."""
    return messages.decode_valid_bars(
        (topic or get_landed_topic(data_dir)).read_stream(spark)
    )
