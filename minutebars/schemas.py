"""Declared schemas of the landed feeds, the wire message and the warehouse tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

STRING = StringType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
DATE = DateType()
TIMESTAMP = TimestampType()
TIMESTAMP_NTZ = TimestampNTZType()


def struct(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the nullable ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def double_fields(names: Iterable[str]) -> dict[str, DataType]:
    """Map each column name to ``DoubleType``, for use with ``struct``."""
    return dict.fromkeys(names, DOUBLE)


BAR_KEY = ("date", "symbol")
PRICE_COLUMNS = ("close", "high", "low", "open")
NUMERIC_COLUMNS = (*PRICE_COLUMNS, "volume")
OHLCV = ("open", "high", "low", "close", "volume")
CORPORATE_ACTIONS = ("dividends", "stock_splits")
COMPANY_FIELDS = ("name", "sector", "industry", "exchange")
CALENDAR_PARTS = (
    "year",
    "month",
    "day",
    "quarter",
    "week",
    "weekday",
    "hour",
    "minute",
    "second",
)

TICK = struct(
    tick_id=LONG,
    symbol=STRING,
    ts=TIMESTAMP,
    price=DOUBLE,
    shares=LONG,
    received_at=TIMESTAMP,
)
CELL = struct(
    symbol=STRING, **double_fields(NUMERIC_COLUMNS), **double_fields(CORPORATE_ACTIONS)
)
PACKED_POLL = struct(
    poll_id=LONG, polled_at=TIMESTAMP, ts=TIMESTAMP, cells=ArrayType(CELL)
)
PAGE = struct(page_id=LONG, url=STRING, fetched_at=TIMESTAMP, html=STRING)
SYMBOL = struct(symbol=STRING)

MESSAGE = struct(seq=LONG, sent_at=TIMESTAMP, value=BINARY)
# An offset only orders messages within one batch from one writer, so a topic message may also
# carry its source time and origin (the poll or the broker partition). Nulls sort first.
SOURCE = struct(source_time=TIMESTAMP, source_no=LONG)
TOPIC_MESSAGE = struct(MESSAGE, SOURCE)
MESSAGE_ORDER = (*SOURCE.names, "seq")
REJECTED_MESSAGE = struct(TOPIC_MESSAGE, reject_reason=STRING)
BROKER_RECORD = struct(partition=INT, offset=LONG, timestamp=TIMESTAMP, value=BINARY)
RECORD_WITH_HEADERS = struct(
    BROKER_RECORD, headers=ArrayType(struct(key=STRING, value=BINARY))
)

# The JSON payload of a message. Date is the bar's local time, encoded in epoch
# milliseconds as if it were UTC.
PAYLOAD = struct(
    Date=LONG,
    Symbol=STRING,
    Close=DOUBLE,
    High=DOUBLE,
    Low=DOUBLE,
    Open=DOUBLE,
    Volume=DOUBLE,
)

BAR = struct(date=TIMESTAMP_NTZ, symbol=STRING, **double_fields(NUMERIC_COLUMNS))
STORED_BAR = struct(struct(load_seq=LONG), BAR)
CALENDAR = struct(
    datetime=TIMESTAMP_NTZ, date=DATE, **dict.fromkeys(CALENDAR_PARTS, INT)
)
COMPANY = struct(symbol=STRING, **dict.fromkeys(COMPANY_FIELDS, STRING))
COMPANY_UPDATE = struct(struct(update_id=LONG), COMPANY, updated_at=TIMESTAMP)
EXCHANGE = struct(exchange=STRING, country=STRING, currency=STRING)
