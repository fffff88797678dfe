"""Test store and topic connectors using local files and synthetic records instead of servers."""

from __future__ import annotations

import json
from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from minutebars import cli
from minutebars.plans import loading
from minutebars.schemas import BAR, BROKER_RECORD, RECORD_WITH_HEADERS
from minutebars.sources.connectors import is_outage
from minutebars.sources.topics import POLL_HEADER, KafkaTopic, open_topic
from minutebars.sources.warehouse import CALENDAR, FACTS, KEYED_LAYOUTS, ConnectorStore
from tests.builders import (
    make_arrow_table,
    clock,
    make_df,
    write_landed_file,
    make_message,
    make_payload,
    collect_sorted_tuples,
    utc,
)


def make_orc_store(base_dir, **kwargs) -> ConnectorStore:
    return ConnectorStore("orc", {"path": f"{base_dir}/{{table}}"}, **kwargs)


def test_append_only_store_is_rejected_as_keyed_store(spark, odd_dir, tmp_path):
    with pytest.raises(ValueError, match="cannot upsert"):
        loading.load_warehouse_stream(
            spark, odd_dir, keyed_store=make_orc_store(tmp_path)
        )


def test_unknown_format_raises(spark, odd_dir):
    with pytest.raises(Exception, match="DATA_SOURCE_NOT_FOUND"):
        loading.load_warehouse_stream(
            spark, odd_dir, keyed_store=ConnectorStore("ork", {}, True)
        )


def test_unknown_host_is_classified_as_outage(spark):
    with pytest.raises(Py4JJavaError) as exc_info:
        spark._jvm.java.net.InetAddress.getByName("[no address")
    assert is_outage(exc_info.value)
    assert not is_outage(PermissionError("wrong password"))


def test_exit_code_reports_skipped_sinks(spark, odd_dir, tmp_path, monkeypatch):
    def raise_connection_refused(*_):
        raise ConnectionRefusedError

    config_path = tmp_path / "store.json"
    config_path.write_text(
        json.dumps({"format": "orc", "options": {}, "replaces_by_key": True})
    )
    monkeypatch.setattr(ConnectorStore, "create", raise_connection_refused)
    assert (
        cli.main(["load_warehouse_stream", odd_dir, f"--keyed-store={config_path}"])
        == 3
    )


def test_ddl_declares_namespace_and_primary_keys():
    store = ConnectorStore("any", {}, replaces_by_key=True, dialect="cql")
    keyspace_ddl, facts_ddl, calendar_ddl, companies_ddl, exchanges_ddl = store.ddl()
    assert keyspace_ddl.startswith(
        "CREATE KEYSPACE IF NOT EXISTS dw_stock WITH replication"
    )
    assert facts_ddl.endswith('"seq" BIGINT, PRIMARY KEY ("date", "symbol"))')
    assert calendar_ddl.endswith('"second" INT, PRIMARY KEY ("datetime"))')
    assert companies_ddl.endswith('PRIMARY KEY ("symbol"))')
    assert exchanges_ddl == (
        "CREATE TABLE IF NOT EXISTS dw_stock.exchange_info_dim"
        ' ("exchange" TEXT, "country" TEXT, "currency" TEXT, PRIMARY KEY ("exchange"))'
    )
    schema_ddl, facts_ddl, *_ = replace(store, dialect="sql").ddl()
    assert (
        schema_ddl == "CREATE SCHEMA IF NOT EXISTS dw_stock"
        and '"close" DOUBLE PRECISION' in facts_ddl
    )


def test_keyed_connector_does_not_receive_stale_updates(spark, tmp_path):
    def execute_ddl(statement: str) -> None:
        for name, layout in KEYED_LAYOUTS.items():
            if f".{name} " in statement:
                make_df(spark, [], layout.schema).write.mode("ignore").orc(
                    f"{tmp_path}/keyed/{name}"
                )

    stores = {
        "keyed_store": make_orc_store(
            tmp_path / "keyed", replaces_by_key=True, execute=execute_ddl
        ),
        "append_store": make_orc_store(tmp_path / "append"),
    }
    for seq in (5, 3, 8):
        write_landed_file(
            tmp_path, "bar_messages", [make_message(seq, "10:00", close=float(seq))]
        )
    topic = open_topic(f"{tmp_path}/bar_messages.parquet?batch_bytes=1")
    loading.load_warehouse_stream(spark, str(tmp_path), topic=topic, **stores)

    assert collect_sorted_tuples(
        spark.read.orc(f"{tmp_path}/keyed/{FACTS}"), "seq", "close"
    ) == [(5, 5), (8, 8)]
    appended_facts = spark.read.orc(f"{tmp_path}/append/{FACTS}")
    assert (appended_facts.columns, appended_facts.count()) == (BAR.names, 3)
    for store in ("keyed", "append"):
        assert spark.read.orc(f"{tmp_path}/{store}/{CALENDAR}").count() == 1


def test_correction_is_not_overwritten_by_original_from_lagging_partition(
    spark, tmp_path
):
    bar_time = clock("2024-01-02 10:00")
    original = 0, 900, utc("2024-01-02 09:16"), make_payload(bar_time, close=1.0)
    correction = 1, 7, utc("2024-01-02 09:17"), make_payload(bar_time, close=2.0)
    # Deliberately malformed payloads at the same offset in two partitions.
    malformed = [
        (partition, 8, utc("2024-01-02 09:18"), b"{broken") for partition in (0, 1)
    ]
    topic = open_topic(f"records:{tmp_path}/records.parquet")
    for records in ([correction, malformed[1]], [original, *malformed, *malformed]):
        write_landed_file(tmp_path, "records", make_arrow_table(records, BROKER_RECORD))
        facts = loading.load_keyed_facts(spark, str(tmp_path), str(tmp_path), topic)
        assert collect_sorted_tuples(facts, "close", "source_no", "seq") == [
            (2.0, 1, 7)
        ]
    rejected_records = spark.read.parquet(f"{tmp_path}/rejected_records")
    assert collect_sorted_tuples(rejected_records, "source_no", "seq") == [
        (0, 8),
        (1, 8),
    ]


def test_latest_poll_is_not_overwritten_by_late_arriving_older_poll(spark, tmp_path):
    bar_time = clock("2024-01-02 10:00")
    topic = open_topic(f"records:{tmp_path}/records")
    for offset, (polled_at, close) in enumerate(
        [("09:16:40", 20.0), ("09:16:05", 10.0)]
    ):
        rows = [
            (
                b"key",
                make_payload(bar_time, close=close),
                utc(f"2024-01-02 {polled_at}"),
            )
        ]
        messages = spark.createDataFrame(
            rows, "key binary, value binary, source_time timestamp"
        )
        broker_metadata = {
            "partition": F.lit(0),
            "offset": F.lit(offset).cast("long"),
            "timestamp": F.lit(utc(f"2024-01-02 09:2{offset}")),
        }
        records = KafkaTopic.as_records(messages).withColumns(broker_metadata)
        records.write.mode("append").parquet(topic.path)
        facts = loading.load_keyed_facts(spark, str(tmp_path), str(tmp_path), topic)
        assert collect_sorted_tuples(facts, "close", "seq") == [(20.0, 0)]


def test_missing_or_malformed_poll_header_falls_back_to_broker_timestamp(spark):
    # Deliberately malformed header values, plus a valid value under a different header key.
    malformed_headers = [
        [(POLL_HEADER, value)] for value in (None, b"", b"noon", b"\xff", b"9" * 30)
    ]
    variants = [None, [], [("trace", b"1")], *malformed_headers]
    rows = [
        (0, n, utc("2024-01-02 09:16"), b"{}", headers)
        for n, headers in enumerate(variants)
    ]
    messages = KafkaTopic.as_messages(spark.createDataFrame(rows, RECORD_WITH_HEADERS))
    assert messages.filter("source_time = sent_at").count() == len(variants)


def test_messages_without_source_time_have_no_headers(spark):
    backfill_messages = spark.createDataFrame([], "seq long, key binary, value binary")
    assert KafkaTopic.as_records(backfill_messages).columns == ["key", "value"]
