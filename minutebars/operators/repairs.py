"""Recover bars from invalid messages, using only repairs that preserve their meaning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutebars.functions import payload
from minutebars.functions.numbers import all_of, any_of
from minutebars.operators.rows import evaluate_once
from minutebars.schemas import BAR, DOUBLE, LONG, NUMERIC_COLUMNS, PAYLOAD, STRING

_JSON_OBJECT_TYPE = "map<string, variant>"
_JSON_NUMBER_PATTERN = r"\A-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?\z"
_ISO_TIMESTAMP_PATTERN = (
    r"\A(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?:\.\d+)?\z"
)


def repair_messages(messages: DataFrame) -> DataFrame:
    """Add the repaired bar columns, the applied ``repairs`` and a ``recovered`` flag to each message.

    ``unwrap`` extracts the object from a single-element array. ``rename`` falls back to the
    lowercase name of a missing field. ``unquote`` casts a string containing a JSON number to that
    number, and ``iso_date`` parses a string like ``2024-01-02T10:00:00`` as local time. A message is
    recovered if it is valid after these repairs. Otherwise its bar columns must be ignored.
    """
    value, fields = F.col("value"), F.col("_fields")
    object_array = payload.extract_framed_object(
        F.col("_framed"), value, f"array<{_JSON_OBJECT_TYPE}>"
    )

    def get_string(name: str) -> Column:
        return cast_strict(name, STRING)

    def cast_strict(name: str, data_type) -> Column:
        return payload.cast_variant_strict(
            F.col(f"_{name}"), F.col(f"_type_of_{name}"), data_type
        )

    def is_missing(name: str) -> Column:
        return F.nvl(F.col(f"_type_of_{name}") == "VOID", F.lit(True))

    unquoted_numbers = {
        n: F.when(
            get_string(n).rlike(_JSON_NUMBER_PATTERN), get_string(n).try_cast(DOUBLE)
        )
        for n in NUMERIC_COLUMNS
    }
    iso_ts = F.regexp_extract(get_string("date"), _ISO_TIMESTAMP_PATTERN, 1).try_cast(
        "timestamp_ntz"
    )
    epoch_ts = payload.millis_to_ntz(cast_strict("date", LONG))
    bar_columns = {
        "date": F.coalesce(epoch_ts, F.when(F.year(iso_ts) >= 1970, iso_ts)),
        "symbol": get_string("symbol"),
        **{
            name: F.coalesce(cast_strict(name, DOUBLE), unquoted_numbers[name])
            for name in NUMERIC_COLUMNS
        },
    }
    repair_flags = {
        "unwrap": F.col("_unwrapped").isNotNull(),
        "rename": any_of(
            fields[n].isNull() & fields[n.lower()].isNotNull() for n in PAYLOAD.names
        ),
        "unquote": any_of(number.isNotNull() for number in unquoted_numbers.values()),
        "iso_date": iso_ts.isNotNull(),
    }
    repair_names = F.array_compact(
        F.array(*(F.when(flag, name) for name, flag in repair_flags.items()))
    )
    has_key = F.col("date").isNotNull() & F.col("symbol").isNotNull()
    is_valid = has_key & all_of(
        F.col(name).isNotNull() | is_missing(name) for name in NUMERIC_COLUMNS
    )
    return (
        messages.withColumn("_framed", payload.parse_framed(value))
        .withColumn("_unwrapped", F.when(F.size(object_array) == 1, object_array[0]))
        .withColumn(
            "_bare",
            payload.extract_framed_object(F.col("_framed"), value, _JSON_OBJECT_TYPE),
        )
        .withColumn("_fields", F.nvl("_unwrapped", "_bare"))
        .withColumns(
            {
                f"_{n.lower()}": F.nvl(fields[n], fields[n.lower()])
                for n in PAYLOAD.names
            }
        )
        .withColumns(
            {f"_type_of_{name}": F.schema_of_variant(f"_{name}") for name in BAR.names}
        )
        .withColumns(bar_columns)
        .select(
            *messages.columns,
            is_valid.alias("recovered"),
            repair_names.alias("repairs"),
            *BAR.names,
        )
        .transform(evaluate_once)
    )
