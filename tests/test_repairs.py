"""Tests for repairing invalid messages, using synthetic, deliberately corrupted payloads."""

from __future__ import annotations

from minutebars.plans import loading, sql
from tests.builders import (
    clock,
    write_landed_file,
    make_payload,
    collect_sorted_tuples,
    utc,
)
from tests.compare import assert_matches_sql

TEN_AM = clock("2024-01-02 10:00")
MULTI_DEFECT_PAYLOAD = make_payload(
    TEN_AM, close="-1.05e1", Date="2024-01-02T10:00:00.999"
).replace(b"Date", b"date")
EXPECTED_REPAIRS = {
    b"[%s]" % make_payload(TEN_AM): ["unwrap"],
    make_payload(TEN_AM).replace(b"Symbol", b"symbol"): ["rename"],
    make_payload(TEN_AM, Volume="1", symbol="AAA.WA", high="unused"): ["unquote"],
    make_payload(TEN_AM, Date="2024-01-02T10:00:00", Low=None): ["iso_date"],
    b" [ %s ] " % MULTI_DEFECT_PAYLOAD: ["unwrap", "rename", "unquote", "iso_date"],
}
UNREPAIRABLE_PAYLOADS = [
    None,
    b"[]",
    b"[[%s]]" % make_payload(TEN_AM),
    b"[%s, 1]" % make_payload(TEN_AM),
    b"[%s] x" % make_payload(TEN_AM),
    make_payload(TEN_AM, None)[:-1] + b', "symbol": "AAA.WA"}',
    make_payload(TEN_AM).replace(b"Symbol", b"SYMBOL"),
    *(
        make_payload(TEN_AM, Close=text)
        for text in ["1,5", " 1", "01", "1.", "+1", "NaN", "", "1\n", [1]]
    ),
    *(make_payload(TEN_AM, Date=text) for text in """
        2024-02-30T10:00:00 2024-01-02T24:00:00 2024-01-02T10:00:60 2024-01-02T10:00:00Z
        2024-01-02T10:00 2024-01-02 1969-12-31T23:59:59
        """.split()),
]


def test_applies_only_safe_repairs(spark, tmp_path):
    payloads = [*EXPECTED_REPAIRS, *UNREPAIRABLE_PAYLOADS, make_payload(TEN_AM)]
    write_landed_file(
        tmp_path,
        "bar_messages",
        [(seq, utc("2024-01-02"), payload) for seq, payload in enumerate(payloads)],
    )
    result = loading.repair_rejected_messages(spark, str(tmp_path), f"{tmp_path}/out")

    expected = [(repairs, TEN_AM) for repairs in EXPECTED_REPAIRS.values()] + [
        (None, None)
    ] * len(UNREPAIRABLE_PAYLOADS)
    assert [
        row[1:] for row in collect_sorted_tuples(result, "seq", "repairs", "date")
    ] == expected
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/unrepaired_messages")
    assert [
        value for _, value in collect_sorted_tuples(quarantine_df, "seq", "value")
    ] == UNREPAIRABLE_PAYLOADS
    assert_matches_sql(result, sql.get_job_sql("repair_rejected_messages"), tmp_path)
