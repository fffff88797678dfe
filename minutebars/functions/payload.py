"""Serialize and parse the JSON payload of a bar message.

``from_json`` is fast but lenient: it coerces a numeric symbol to a string, accepts single quotes
and ``NaN``, and cannot distinguish a null price from one of the wrong type. It is therefore used
only for the canonical format that producers write. The few other payloads are parsed strictly
using the variant type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from minutebars.functions.clock import micros_to_ntz, ntz_to_seconds
from minutebars.functions.numbers import is_finite
from minutebars.schemas import DOUBLE, LONG, NUMERIC_COLUMNS, PAYLOAD, STRING

DECIMALS = 10
LAST_MILLISECOND_OF_9999 = 253_402_300_799_999

_CANONICAL_VALUE_PATTERNS = {
    LONG: r"[1-9]\d{0,17}+",
    STRING: r'"[\w.]*+"',
    DOUBLE: r"(?:-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?+\d++)?+|null)",
}
_CANONICAL_FIELD_PATTERNS = (
    f'"{field.name}": ?+{_CANONICAL_VALUE_PATTERNS[field.dataType]}'
    for field in PAYLOAD
)
_CANONICAL_PAYLOAD_PATTERN = rf"\A\{{{', ?+'.join(_CANONICAL_FIELD_PATTERNS)}\}}\z"


def to_json_number(name: str) -> Column:
    """Round to ten decimals. NaN and infinities, which JSON cannot represent, become null."""
    return F.when(is_finite(name), F.round(name, DECIMALS))


def serialize_bar() -> Column:
    """Serialize a row's bar columns as UTF-8 JSON, with explicit nulls for missing numbers."""
    fields = {
        "date": F.floor(ntz_to_seconds(F.col("date")) * 1000).cast("long"),
        "symbol": F.col("symbol"),
        **{name: to_json_number(name) for name in NUMERIC_COLUMNS},
    }
    record = F.struct(*(fields[name.lower()].alias(name) for name in PAYLOAD.names))
    return F.to_json(record, {"ignoreNullFields": "false"}).cast("binary")


def is_canonical_payload(value: Column) -> Column:
    """Check whether a payload exactly matches the schema's field names, order and types."""
    return value.cast("string").rlike(_CANONICAL_PAYLOAD_PATTERN)


def parse_canonical_payload(value: Column) -> Column:
    """Parse a payload that is known to be well formed into a struct."""
    return F.from_json(value.cast("string"), PAYLOAD)


def parse_framed(value: Column) -> Column:
    """Parse ``[<value>,<hash of value>]``, returning null unless it is valid UTF-8 JSON.

    The parser stops after the first complete value and ignores trailing text. Inside the frame,
    such text either invalidates the array or shifts the hash, which ``extract_framed_object``
    detects.
    """
    text = value.cast("string")
    frame = F.concat(
        F.lit("["), text, F.lit(","), F.xxhash64(value).cast("string"), F.lit("]")
    )
    return F.when(F.is_valid_utf8(text), F.try_parse_json(frame))


def extract_framed_object(framed: Column, value: Column, schema: str) -> Column:
    """Return the single JSON object in ``value`` as the struct or map type ``schema``, or null."""
    hash_matches = F.try_variant_get(framed, "$[1]", "long") == F.xxhash64(value)
    return F.when(hash_matches, F.try_variant_get(framed, "$[0]", schema))


def json_type(variant_type: Column) -> Column:
    """Map a ``schema_of_variant`` type to its JSON type name."""
    return (
        F.when(is_number(variant_type), "number")
        .when(variant_type == "VOID", "null")
        .otherwise(F.lower(F.substring_index(variant_type, "<", 1)))
    )


def is_number(variant_type: Column) -> Column:
    """Check whether a ``schema_of_variant`` type represents a JSON number."""
    return variant_type.startswith("DECIMAL") | variant_type.isin("BIGINT", "DOUBLE")


def cast_variant_strict(
    field: Column, variant_type: Column, target_type: DataType
) -> Column:
    """Cast a variant to string, double or long, returning null if its JSON type does not match.

    The only exception is that a string of digits is accepted as a long.
    """
    is_string = variant_type == "STRING"
    type_checks = {
        STRING: is_string,
        DOUBLE: is_number(variant_type),
        LONG: (variant_type == "BIGINT")
        | (is_string & field.cast("string").rlike(r"\A[0-9]+\z")),
    }
    return F.when(type_checks[target_type], field.try_cast(target_type))


def millis_to_ntz(millis: Column) -> Column:
    """Convert wall-clock epoch millis to NTZ, truncated to seconds; null outside 1970-9999."""
    in_range = millis.between(0, LAST_MILLISECOND_OF_9999)
    return F.when(in_range, micros_to_ntz((millis - millis % 1000) * 1000))
