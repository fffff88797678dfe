"""Streaming tables built from the decoded quote topic.

Order-dependent queries keep their state in tables and process each micro-batch with regular
DataFrame operations. Per-key state callbacks would send all rows of a hot key to a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from minutebars.operators import deliveries
from minutebars.operators.bars import daily, is_valid_bar, trade_date
from minutebars.operators.rows import join_skewed
from minutebars.schemas import (
    BAR,
    BAR_KEY,
    BOOLEAN,
    DATE,
    DOUBLE,
    TIMESTAMP,
    INT,
    LONG,
    NUMERIC_COLUMNS,
    OHLCV,
    STRING,
    TIMESTAMP_NTZ,
    double_fields,
    struct,
)
from minutebars.session import cached
from minutebars.sources.layout import TableLayout
from minutebars.sources.tables import Table
from minutebars.streaming.compaction import DailyCompactor
from minutebars.streaming.runner import foreach_batch

QUOTE_BOARD = TableLayout(
    struct(
        symbol=STRING,
        date=TIMESTAMP_NTZ,
        **double_fields(NUMERIC_COLUMNS),
        seq=LONG,
        message_count=LONG,
    ),
    key=["symbol"],
    version=["message_count"],
)
DAILY_BARS = TableLayout(
    struct(symbol=STRING, trade_date=DATE, **double_fields(OHLCV), bar_count=LONG),
    key=["symbol", "trade_date"],
    partition_time="trade_date",
)
BAR_VERSIONS = TableLayout(
    struct(
        seq=LONG,
        date=TIMESTAMP_NTZ,
        symbol=STRING,
        **double_fields(NUMERIC_COLUMNS),
        version_no=INT,
    ),
    key=[*BAR_KEY, "seq"],
    partition_time="date",
)
LAST_CLOSES = TableLayout(
    struct(seq=LONG, symbol=STRING, date=TIMESTAMP_NTZ, close=DOUBLE),
    key=["symbol"],
    version=["date"],
)
ALERTS = TableLayout(
    struct(LAST_CLOSES.schema, previous_date=TIMESTAMP_NTZ, previous_close=DOUBLE),
    key=BAR_KEY,
    partition_time="date",
)
DELIVERY_EVENTS = TableLayout(
    struct(
        date=TIMESTAMP_NTZ,
        symbol=STRING,
        is_poll=BOOLEAN,
        id=LONG,
        at=TIMESTAMP,
        ts=TIMESTAMP,
    ),
    key=[*BAR_KEY, "is_poll", "id"],
    partition_time="date",
)
DELIVERY_OUTCOMES = TableLayout(
    struct(poll_id=LONG, ts=TIMESTAMP, symbol=STRING, match_count=LONG, first_seq=LONG),
    key=["poll_id", "ts", "symbol"],
    version=["match_count"],
    partition_time="ts",
    by_load=True,
)

# Map the generic ID and timestamp columns of a delivery event to the names for each event type.
_POLL_COLUMN_RENAMES = {"id": "poll_id", "at": "polled_at"}
_MESSAGE_COLUMN_RENAMES = {"id": "seq", "at": "sent_at"}


def _read_matching_rows(table: Table, batch_df: DataFrame) -> DataFrame:
    return join_skewed(
        table.stored_near(batch_df),
        batch_df.select(*BAR_KEY).distinct(),
        BAR_KEY,
        "left_semi",
    )


def upsert_latest_quotes(bars_df: DataFrame, quotes_table: Table) -> DataStreamWriter:
    """Upsert each symbol's latest bar and message count, using one state row per symbol."""
    quotes_df = bars_df.groupBy("symbol").agg(
        F.max(F.struct("date", "seq", *NUMERIC_COLUMNS)).alias("newest"),
        F.count("*").alias("message_count"),
    )
    updates_df = quotes_df.select("symbol", "newest.*", "message_count")
    return foreach_batch(
        updates_df, lambda batch_df, _: quotes_table.upsert(batch_df)
    ).outputMode("update")


def daily_bars(
    bars_df: DataFrame, minute_table: Table, daily_table: Table
) -> DataStreamWriter:
    """Upsert daily bars as new and corrected minute bars arrive.

    A correction can lower a high or invalidate a day's only bar, which a running aggregate cannot
    retract. Only the daily bars affected by a batch are recomputed from the upserted minute bars.
    """
    compactor = DailyCompactor(minute_table)
    key_columns = list(daily_table.layout.key)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        spark = batch_df.sparkSession
        if daily_table.has_applied(spark, load_id):
            return
        with cached(batch_df):
            compactor.before(batch_df, load_id)
            minute_table.upsert(batch_df, load_id)
            days = minute_table.days_of(batch_df)
            batch_keys_df = batch_df.select(
                "symbol", trade_date().alias("trade_date")
            ).distinct()
            minute_df = minute_table.stored(spark, days).withColumn(
                "trade_date", trade_date()
            )
            daily_df = daily(
                join_skewed(
                    minute_df.filter(is_valid_bar()),
                    batch_keys_df,
                    key_columns,
                    "left_semi",
                )
            )
            unchanged_df = daily_table.stored(spark, days).join(
                batch_keys_df, key_columns, "left_anti"
            )
            daily_table.rewrite(
                unchanged_df.union(daily_df.select(unchanged_df.columns)), days, load_id
            )

    return foreach_batch(
        bars_df.select(*minute_table.layout.schema.names), process_batch
    )


def append_distinct_versions(
    bars_df: DataFrame, versions_table: Table
) -> DataStreamWriter:
    """Append new bars and corrections, dropping duplicates caused by retries.

    Each batch is unioned with the stored versions of its bars so that version numbering continues.
    On replay, the batch's messages match the versions already stored and count as duplicates.
    """

    def process_batch(batch_df: DataFrame, _: str) -> None:
        with cached(batch_df):
            combined_df = (
                _read_matching_rows(versions_table, batch_df)
                .select(*batch_df.columns)
                .union(batch_df)
            )
            versions_table.append_new(deliveries.distinct_versions(combined_df))

    return foreach_batch(bars_df.select("seq", *BAR.names), process_batch)


def append_price_jump_alerts(
    bars_df: DataFrame, last_closes_table: Table, alerts_table: Table, threshold: float
) -> DataStreamWriter:
    """Append an alert when a close moves more than ``threshold`` from the symbol's last known close.

    Alerts are written before the last closes are updated, so a replayed batch either reads the
    same closes and produces the same alerts, or is skipped as already applied.
    """

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        spark = batch_df.sparkSession
        if last_closes_table.has_applied(spark, load_id):
            return
        combined_df = last_closes_table.stored(spark).union(batch_df)
        with cached(deliveries.filter_in_order_closes(combined_df)) as closes_df:
            alerts_table.append_new(deliveries.find_price_jumps(closes_df, threshold))
            last_closes_table.rewrite(
                last_closes_table.layout.winners(closes_df), load_id=load_id
            )

    return foreach_batch(bars_df.select(*LAST_CLOSES.schema.names), process_batch)


def upsert_delivery_outcomes(
    expected_df: DataFrame,
    bars_df: DataFrame,
    events_table: Table,
    outcomes_table: Table,
    tolerance_minutes: int,
) -> DataStreamWriter:
    """Match each bar a poll should have published to its messages and upsert the outcome.

    Both streams are appended to one event log, from which the bars in each batch are rematched.
    Unlike an outer stream-stream join, this reports the latest polls without waiting for a
    watermark and tolerates any amount of lag between the streams.
    """

    def to_events(
        df: DataFrame, column_mapping: dict[str, str], is_poll: bool
    ) -> DataFrame:
        event_columns = {
            event_name: F.col(source_name)
            for event_name, source_name in column_mapping.items()
        }
        return df.withColumns({**event_columns, "is_poll": F.lit(is_poll)})

    polls_df = to_events(expected_df, _POLL_COLUMN_RENAMES, True)
    messages_df = to_events(bars_df, _MESSAGE_COLUMN_RENAMES, False)
    events_df = polls_df.unionByName(messages_df, allowMissingColumns=True).select(
        *events_table.layout.schema.names
    )

    def process_batch(batch_df: DataFrame, _: str) -> None:
        with cached(batch_df):
            events_table.append_new(batch_df.distinct())
            with cached(
                _read_matching_rows(events_table, batch_df)
            ) as stored_events_df:
                outcomes_df = deliveries.match_deliveries(
                    stored_events_df.filter("is_poll").withColumnsRenamed(
                        _POLL_COLUMN_RENAMES
                    ),
                    stored_events_df.filter("NOT is_poll").withColumnsRenamed(
                        _MESSAGE_COLUMN_RENAMES
                    ),
                    tolerance_minutes,
                )
                outcomes_table.upsert(outcomes_df)

    return foreach_batch(events_df, process_batch)
