"""Encode and decode bar messages. Everything except profiling supports both batch and streaming."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutebars.functions import payload
from minutebars.functions.clock import local_date
from minutebars.functions.numbers import any_of
from minutebars.operators.rows import (
    evaluate_once,
    latest_per_key,
    broadcast_join_by_day,
    lowercase_columns,
)
from minutebars.schemas import BAR, BAR_KEY, NUMERIC_COLUMNS, PAYLOAD
from minutebars.session import materialize

_UNTYPED_PAYLOAD = f"struct<{', '.join(f'{name}: variant' for name in PAYLOAD.names)}>"


def encode(bars: DataFrame) -> DataFrame:
    """Replace the bar columns with a message ``key`` and ``value``; other columns pass through.

    Messages are keyed by symbol so that the broker preserves per-symbol order. A bar with a null
    timestamp, or a symbol that is null or invalid UTF-8, cannot be encoded and gets a null value.
    """
    is_encodable = F.col("date").isNotNull() & F.is_valid_utf8("symbol")
    return bars.select(
        *(name for name in bars.columns if name not in BAR.names),
        F.col("symbol").cast("binary").alias("key"),
        F.when(is_encodable, payload.serialize_bar()).alias("value"),
    )


def extract_payload_fields(messages: DataFrame) -> DataFrame:
    """Return ``seq`` and the raw fields of well-formed messages, with ``Date`` as ``date_ms``."""
    parsed = messages.select(
        "seq", payload.parse_canonical_payload(F.col("value")).alias("bar")
    )
    return lowercase_columns(parsed.select("seq", "bar.*")).withColumnRenamed(
        "date", "date_ms"
    )


def _with_parsed_json(messages: DataFrame, value: Column, shape: str) -> DataFrame:
    """Parse ``value`` into ``_object``, or null if it is not exactly one UTF-8 JSON object."""
    framed = messages.withColumn("_object", payload.parse_framed(value))
    return framed.withColumn(
        "_object", payload.extract_framed_object(F.col("_object"), value, shape)
    )


def decode(messages: DataFrame) -> DataFrame:
    """Add the seven bar columns and a ``reject_reason`` to every message.

    Each field is parsed independently and is null if missing or of the wrong type. The reason is
    null for a valid message, and otherwise the first of ``malformed`` (not one JSON object, or a
    price or volume that is neither a number nor null), ``bad_date`` and ``missing_symbol``.
    """
    value = F.col("value")
    canonical = F.col("_plain")
    fallback = F.col("_object")
    types = {name: F.col(f"_type_of_{name}") for name in BAR.names}
    fields = {
        field.name.lower(): F.coalesce(
            canonical[field.name],
            payload.cast_variant_strict(
                fallback[field.name], types[field.name.lower()], field.dataType
            ),
        )
        for field in PAYLOAD
    }
    has_type_mismatch = any_of(
        F.col(name).isNull() & (types[name] != "VOID") for name in NUMERIC_COLUMNS
    )
    reject_reason = (
        F.when(
            (canonical.isNull() & fallback.isNull()) | has_type_mismatch, "malformed"
        )
        .when(F.col("date").isNull(), "bad_date")
        .when(F.col("symbol").isNull(), "missing_symbol")
    )
    return (
        messages.withColumn(
            "_plain",
            F.when(
                payload.is_canonical_payload(value),
                payload.parse_canonical_payload(value),
            ),
        )
        .transform(
            _with_parsed_json, F.when(canonical.isNull(), value), _UNTYPED_PAYLOAD
        )
        .withColumns(
            {
                f"_type_of_{n.lower()}": F.schema_of_variant(fallback[n])
                for n in PAYLOAD.names
            }
        )
        .withColumns(fields)
        .withColumn("date", payload.millis_to_ntz(F.col("date")))
        .select(*messages.columns, *BAR.names, reject_reason.alias("reject_reason"))
        .transform(evaluate_once)
    )


def filter_valid_messages(decoded: DataFrame) -> DataFrame:
    """Return the bars from valid messages, keeping metadata columns such as ``seq``."""
    return decoded.filter(F.col("reject_reason").isNull()).drop(
        "value", "reject_reason"
    )


def filter_rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return invalid messages with their raw payload and reject reason."""
    return decoded.filter(F.col("reject_reason").isNotNull()).drop(*BAR.names)


def drop_valid_payloads(decoded: DataFrame) -> DataFrame:
    """Keep the raw payload only for quarantined rows, shrinking valid rows to a third the size."""
    return decoded.withColumn(
        "value", F.when(F.col("reject_reason").isNotNull(), F.col("value"))
    )


def decode_valid_bars(messages: DataFrame) -> DataFrame:
    """Decode ``messages`` and keep the valid ones."""
    return filter_valid_messages(decode(messages))


def latest_bars(messages: DataFrame) -> DataFrame:
    """Return the bar and ``seq`` of the last valid message in the log for each date and symbol."""
    return latest_per_key(decode_valid_bars(messages).drop("sent_at"), BAR_KEY, ["seq"])


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Count messages per UTC day, top-level field and JSON type, with their share of the day.

    Payloads that are not a single JSON object count under a null field of type ``unreadable``.
    """
    parsed = _with_parsed_json(messages, F.col("value"), "map<string, variant>").select(
        "seq", local_date(F.col("sent_at"), "UTC").alias("sent_date"), "_object"
    )
    fields = parsed.withColumn("unreadable", F.col("_object").isNull()).select(
        "seq",
        "sent_date",
        "unreadable",
        F.posexplode_outer("_object").alias("position", "field_name", "field"),
    )
    json_type = F.coalesce(
        F.when(F.col("unreadable"), "unreadable"), payload.json_type(F.col("type"))
    )
    field_counts = materialize(
        fields.withColumn("type", F.schema_of_variant("field"))
        .groupBy("sent_date", "field_name", json_type.alias("json_type"))
        .agg(
            F.count("*").alias("message_count"),
            F.min("seq").alias("first_seq"),
            F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("messages_begun"),
        )
    )
    daily_totals = field_counts.groupBy("sent_date").agg(
        F.sum("messages_begun").alias("day_count")
    )
    return (
        broadcast_join_by_day(
            field_counts.filter(F.col("json_type").isNotNull()),
            daily_totals,
            "sent_date",
        )
        .withColumn("share", F.col("message_count") / F.col("day_count"))
        .drop("messages_begun", "day_count")
    )
