"""Tests for encoding and decoding bar messages. The malformed payloads are synthetic."""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timedelta

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from minutebars.operators import messages
from minutebars.schemas import BAR, MESSAGE, PAYLOAD, STORED_BAR
from tests.builders import clock, make_df, make_payload, collect_sorted_tuples, utc

TEN_AM = clock("2024-01-02 10:00")
VALID_PAYLOAD = make_payload(TEN_AM)
EPOCH = datetime(1970, 1, 1)

EXPECTED_REJECTION_REASONS = {
    VALID_PAYLOAD: None,
    b" \n" + VALID_PAYLOAD + b"\t": None,
    make_payload(TEN_AM, Date="1704189600000"): None,
    make_payload(TEN_AM, Date=1704189600999): None,
    make_payload(TEN_AM, Date=0): None,
    make_payload(TEN_AM, Date=253402300799999): None,
    make_payload(TEN_AM, extra={"Close": "x", "Date": []}): None,
    make_payload(TEN_AM, note="x" * 300_000): None,
    make_payload(TEN_AM, close=None): None,
    make_payload(TEN_AM, close=7): None,
    make_payload(TEN_AM, close=10**30): None,
    make_payload(TEN_AM, close=-1.5e-300): None,
    make_payload(TEN_AM, symbol=""): None,
    make_payload(TEN_AM, symbol='Ż, "Ó": {.WA'): None,
    b'{"Symbol": "A", "D\\u0061te": 5000}': None,
    None: "malformed",
    b"": "malformed",
    b"null": "malformed",
    b"upstream timeout": "malformed",
    VALID_PAYLOAD[:-1]: "malformed",
    VALID_PAYLOAD + b"x": "malformed",
    VALID_PAYLOAD + VALID_PAYLOAD: "malformed",
    VALID_PAYLOAD + b", " + VALID_PAYLOAD: "malformed",
    VALID_PAYLOAD + b", 1]": "malformed",
    b"[" + VALID_PAYLOAD + b"]": "malformed",
    VALID_PAYLOAD.replace(b'"', b"'"): "malformed",
    VALID_PAYLOAD.replace(b"AAA", b"A\xffA"): "malformed",
    VALID_PAYLOAD.replace(b"10.5", b"010.5"): "malformed",
    make_payload(TEN_AM, close=math.nan): "malformed",
    make_payload(TEN_AM, Low="1.5"): "malformed",
    make_payload(TEN_AM, Volume=True): "malformed",
    make_payload(TEN_AM, symbol=None, Date="abc", Open=[1]): "malformed",
    b"{}": "bad_date",
    make_payload(TEN_AM, Date=-1): "bad_date",
    make_payload(TEN_AM, Date=253402300800000): "bad_date",
    make_payload(TEN_AM, Date=10**30): "bad_date",
    make_payload(TEN_AM, Date=1704189600000.0): "bad_date",
    make_payload(TEN_AM, Date=" 1704189600000"): "bad_date",
    make_payload(TEN_AM, Date=True): "bad_date",
    make_payload(TEN_AM, symbol=None, Date="2024-01-02"): "bad_date",
    make_payload(TEN_AM, symbol=None): "missing_symbol",
    make_payload(TEN_AM, symbol=11): "missing_symbol",
    VALID_PAYLOAD.replace(b"Symbol", b"symbol"): "missing_symbol",
}


def decode_payloads(spark, payloads):
    rows = [(seq, utc("2024-01-02 18:00"), value) for seq, value in enumerate(payloads)]
    return messages.decode(make_df(spark, rows, MESSAGE))


def parse_bar_with_python(payload: bytes | None) -> tuple:
    """Parse the seven bar columns with the standard library JSON parser."""
    try:
        fields = json.loads(payload.decode(), parse_constant=int)
        millis, symbol, *numbers = (fields.get(name) for name in PAYLOAD.names)
    except (AttributeError, ValueError):
        return (None,) * 7
    has_valid_date = (
        re.fullmatch("[0-9]+", str(millis)) and int(millis) < 253402300800000
    )
    return (
        EPOCH + timedelta(seconds=int(millis) // 1000) if has_valid_date else None,
        symbol if isinstance(symbol, str) else None,
        *(
            float(number) if type(number) in (int, float) else None
            for number in numbers
        ),
    )


def assert_decode_matches_python_parser(spark, payloads):
    expected = [
        (seq, *parse_bar_with_python(value)) for seq, value in enumerate(payloads)
    ]
    assert (
        collect_sorted_tuples(decode_payloads(spark, payloads), "seq", *BAR.names)
        == expected
    )


def test_decode_assigns_first_matching_reject_reason(spark):
    assert (
        dict(
            collect_sorted_tuples(
                decode_payloads(spark, EXPECTED_REJECTION_REASONS),
                "value",
                "reject_reason",
            )
        )
        == EXPECTED_REJECTION_REASONS
    )


def test_fields_of_edge_case_payloads_are_parsed_independently(spark):
    assert_decode_matches_python_parser(spark, list(EXPECTED_REJECTION_REASONS))


JSON_VALUE_STRATEGY = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-10, 10**20),
    st.integers(0, 10**14).map(str),
    st.floats(allow_nan=False, allow_infinity=False),
    st.text(max_size=5),
    st.lists(st.integers(), max_size=1),
)


@given(
    st.lists(
        st.dictionaries(st.sampled_from(PAYLOAD.names), JSON_VALUE_STRATEGY),
        min_size=60,
    )
)
def test_decode_matches_python_parser_for_arbitrary_objects(spark, json_objects):
    assert_decode_matches_python_parser(
        spark, [json.dumps(obj).encode() for obj in json_objects]
    )


BAR_STRATEGY = st.tuples(
    st.datetimes(EPOCH, datetime(9999, 12, 31)).map(
        lambda ts: ts.replace(microsecond=0)
    ),
    st.text(max_size=8),
    *[
        st.none()
        | st.integers(-(10**14), 10**14).map(lambda unscaled: unscaled / 10**10)
    ]
    * 5,
)


@given(st.lists(BAR_STRATEGY, min_size=30))
def test_encode_decode_round_trip(spark, bars):
    rows = [(seq, *bar) for seq, bar in enumerate(bars)]
    round_trip_df = messages.decode(messages.encode(make_df(spark, rows, STORED_BAR)))
    assert (
        collect_sorted_tuples(
            round_trip_df.filter("reject_reason IS NULL"), *STORED_BAR.names
        )
        == rows
    )


def test_encoded_message_matches_wire_schema_with_explicit_nulls(spark):
    bar = (
        TEN_AM + timedelta(microseconds=1999),
        "AAA.WA",
        1 / 3,
        math.nan,
        -math.inf,
        None,
        12e6,
    )
    [(key, value)] = collect_sorted_tuples(messages.encode(make_df(spark, [bar], BAR)))
    assert key == b"AAA.WA"
    assert list(json.loads(value).items()) == [
        ("Date", 1704189600001),
        ("Symbol", "AAA.WA"),
        ("Close", 0.3333333333),
        ("High", None),
        ("Low", None),
        ("Open", None),
        ("Volume", 12e6),
    ]


def test_invalid_utf8_symbol_encodes_to_null_payload(spark):
    bars_df = make_df(spark, [(TEN_AM, "AAA.WA", *[1.0] * 5)], BAR)
    invalid_df = bars_df.withColumn("symbol", F.lit(b"\xff").cast("string"))
    assert collect_sorted_tuples(messages.encode(invalid_df), "value") == [(None,)]


def test_every_message_is_accepted_or_rejected_with_original_payload(spark):
    decoded_df = messages.drop_valid_payloads(
        decode_payloads(spark, EXPECTED_REJECTION_REASONS)
    )
    valid_seqs = [
        (seq,)
        for seq, reason in enumerate(EXPECTED_REJECTION_REASONS.values())
        if reason is None
    ]
    assert (
        collect_sorted_tuples(messages.filter_valid_messages(decoded_df), "seq")
        == valid_seqs
    )
    rejected_payloads = {
        value
        for (value,) in collect_sorted_tuples(
            messages.filter_rejected_messages(decoded_df), "value"
        )
    }
    assert rejected_payloads == {
        value for value, reason in EXPECTED_REJECTION_REASONS.items() if reason
    }
