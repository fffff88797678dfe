"""Tests for the four-sink loader: store outages, sink failures, connectors and continuous runs."""

from __future__ import annotations

import json
import os
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest

from minutebars.plans import loading
from minutebars.sources.staging import write_partitions
from minutebars.sources.topics import FolderTopic
from minutebars.sources.warehouse import (
    CALENDAR,
    FACTS,
    ConnectorStore,
    FolderStore,
    open_store,
)
from minutebars.streaming.loader import SinksSkipped, WarehouseLoader
from minutebars.streaming.runner import StreamRunner, StreamFailure, foreach_batch
from tests.builders import (
    clock,
    write_landed_file,
    make_message,
    make_payload,
    collect_sorted_tuples,
    utc,
)

# The second batch has a duplicate bar and a synthetic malformed payload. The last batch has a
# late-arriving bar and a correction that sets close to null.
BATCHES = [
    [
        make_message(1, "10:00"),
        make_message(2, "10:00", "1BB.WA", 20.0),
        make_message(3, "10:01"),
    ],
    [
        make_message(4, "10:01"),
        make_message(5, "12:00"),
        (6, utc("2024-01-02 18:00"), b"{broken"),
    ],
    [make_message(7, "12:01")],
    [
        make_message(8, "09:30"),
        make_message(9, "10:00", close=None),
        make_message(10, "11:32"),
    ],
]


@pytest.fixture
def load(tmp_path) -> WarehouseLoader:
    return WarehouseLoader(
        FolderTopic(f"{tmp_path}/bar_messages.parquet"),
        FolderStore.at(f"{tmp_path}/keyed"),
        FolderStore.at(f"{tmp_path}/append"),
        f"{tmp_path}/work",
    )


def counts(spark, loader) -> tuple[int, ...]:
    """Return row counts for the append fact and calendar sinks, then their upsert counterparts."""
    row_counts = dict(collect_sorted_tuples(loader.sizes(spark), "sink", "row_count"))
    return tuple(row_counts[name] for name in loader.sinks)


def count_rows_via_catalog(spark, store: FolderStore, table_name: str) -> int:
    spark.catalog.refreshTable(f"{store.namespace}.{table_name}")
    return spark.table(f"{store.namespace}.{table_name}").count()


def refuse(*_):
    raise ConnectionError("the store went away")


def test_upsert_sinks_catch_up_after_outage(spark, tmp_path, load):
    write_landed_file(tmp_path, "bar_messages", BATCHES[0])
    load.run(spark)
    assert counts(spark, load) == (3, 2, 3, 2)

    for batch in BATCHES[1:]:
        write_landed_file(tmp_path, "bar_messages", batch)
    degraded_loader = replace(
        load, keyed_store=ConnectorStore("orc", {}, True, execute=refuse)
    )
    with pytest.warns(SinksSkipped):
        assert degraded_loader.run(spark) == ["fact_append", "calendar_append"]
    assert counts(spark, load) == (9, 6, 3, 2)

    load.run(spark)
    assert counts(spark, load) == (9, 6, 7, 6)
    corrected_df = load.sinks["fact_upsert"].read(spark).filter("close IS NULL")
    assert collect_sorted_tuples(corrected_df, "date", "symbol") == [
        (clock("2024-01-02 10:00"), "AAA.WA")
    ]
    assert collect_sorted_tuples(
        load.quarantine.read(spark), "value", "reject_reason"
    ) == [(b"{broken", "malformed")]
    assert count_rows_via_catalog(spark, load.keyed_store, FACTS) == 7
    assert count_rows_via_catalog(spark, load.keyed_store, CALENDAR) == 6
    assert count_rows_via_catalog(spark, load.append_store, FACTS) == 9


def test_failed_sinks_are_reported_without_blocking_others(
    spark, tmp_path, load, monkeypatch
):
    def fail_keyed_store_writes(df, path, *args):
        write = refuse if path.startswith(load.keyed_store.root) else write_partitions
        write(df, path, *args)

    write_landed_file(tmp_path, "bar_messages", BATCHES[0])
    with monkeypatch.context() as patch, pytest.raises(StreamFailure) as exc_info:
        patch.setattr(
            "minutebars.sources.tables.write_partitions", fail_keyed_store_writes
        )
        load.run(spark)
    assert set(exc_info.value.causes) == {"fact_upsert", "calendar_upsert"}
    assert counts(spark, load) == (3, 2, 0, 0)

    load.run(spark)
    assert counts(spark, load) == (3, 2, 3, 2)


def test_continuous_load_ingests_new_messages(spark, tmp_path, load):
    def wait_for_batch(batch_id: int) -> None:
        commits = [
            tmp_path / f"work/checkpoints/{sink}/commits/{batch_id}"
            for sink in load.sinks
        ]
        deadline = time.monotonic() + 180
        while not all(commit.exists() for commit in commits):
            assert not load_future.done(), load_future.exception()
            assert time.monotonic() < deadline
            time.sleep(0.2)

    write_landed_file(tmp_path, "bar_messages", BATCHES[0])
    with ThreadPoolExecutor(1) as pool:
        load_future = pool.submit(load.run, spark, "1 second")
        try:
            wait_for_batch(0)
            write_landed_file(tmp_path, "bar_messages", BATCHES[1])
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert counts(spark, load) == (5, 3, 4, 3)


def test_one_failure_stops_all_long_running_queries(spark, tmp_path, load):
    write_landed_file(tmp_path, "bar_messages", BATCHES[0])
    stream_df = load.topic.read_stream(spark)
    with pytest.raises(StreamFailure, match="broken"):
        StreamRunner(spark, load.work_dir, every="1 second").run(
            healthy=stream_df.writeStream.format("noop"),
            broken=foreach_batch(stream_df, refuse),
        )
    assert not spark.streams.active


def test_every_sink_processes_backlog_in_size_limited_batches(spark, tmp_path, load):
    for batch in BATCHES[:3]:
        write_landed_file(tmp_path, "bar_messages", batch)
    replace(load, topic=replace(load.topic, batch_bytes=1)).run(spark)
    assert all(
        (tmp_path / f"work/checkpoints/{sink}/commits/2").exists()
        for sink in load.sinks
    )
    assert counts(spark, load) == (6, 4, 5, 4)


def test_stream_compacts_closed_date_partitions_and_keeps_them_queryable(
    spark, tmp_path
):
    store = FolderStore.at(f"{tmp_path}/keyed")
    next_day_message = (
        11,
        utc("2024-01-03 09:16"),
        make_payload(clock("2024-01-03 10:00")),
    )
    for batch in (BATCHES[0][:2], BATCHES[2], [next_day_message]):
        write_landed_file(tmp_path, "bar_messages", batch)
    topic = FolderTopic(f"{tmp_path}/bar_messages.parquet", batch_bytes=1)
    loading.load_warehouse_stream(spark, str(tmp_path), str(tmp_path), topic, store)
    closed_partition_dir = tmp_path / "keyed" / FACTS / "trade_date=2024-01-02"
    assert len(list(closed_partition_dir.rglob("part-*.parquet"))) == 1
    assert count_rows_via_catalog(spark, store, FACTS) == 4

    spark.sql(f"DROP TABLE {store.namespace}.{FACTS}")
    store.create(spark)
    assert count_rows_via_catalog(spark, store, FACTS) == 4


def test_loads_new_file_with_old_modification_time(spark, tmp_path):
    write_landed_file(tmp_path, "bar_messages", BATCHES[0])
    loading.stream_fact_append(spark, str(tmp_path), f"{tmp_path}/out")
    write_landed_file(tmp_path, "bar_messages", BATCHES[2])
    os.utime(tmp_path / "bar_messages.parquet" / "0001.parquet", (1, 1))
    assert (
        loading.stream_fact_append(spark, str(tmp_path), f"{tmp_path}/out").count() == 4
    )


@pytest.mark.parametrize("given_to", [(), ("create",), ("create", "load")])
def test_facts_and_dimensions_share_one_namespace(
    spark, odd_dir, tmp_path, default_namespace, given_to
):
    out_dirs = dict.fromkeys(given_to, f"{tmp_path}/first store")
    loading.create_warehouse_schema(spark, odd_dir, out_dirs.get("create"))
    loading.load_warehouse_stream(spark, odd_dir, out_dirs.get("load"))
    join_sql = "SELECT * FROM dw_stock.stock_data_fact JOIN dw_stock.stock_info_dim USING (symbol)"
    assert spark.sql(join_sql).count() > 0
    assert len(spark.catalog.listTables(default_namespace)) == 4
    if given_to:
        with pytest.raises(ValueError, match="already lives in"):
            FolderStore(f"{tmp_path}/second").create(spark)


def test_temporary_warehouses_are_isolated_per_feed(spark, tmp_path, default_namespace):
    results = []
    for feed, batch in zip("ab", (BATCHES[0], BATCHES[2]), strict=True):
        write_landed_file(tmp_path / feed, "bar_messages", batch)
        results.append(loading.load_warehouse_stream(spark, str(tmp_path / feed)))
    assert [result.count() for result in results] == [4 * 2, 4 * 1]
    assert spark.table(f"{default_namespace}.{FACTS}").count() == 1


def test_store_config_resolves_secrets_from_environment(tmp_path, monkeypatch):
    # The URL and password are dummy test values.
    options = {
        "url": "jdbc:example://db",
        "password": "${DB_PASSWORD}",
        "dbtable": "dw.{table}",
    }
    monkeypatch.setenv("DB_PASSWORD", "not-a-secret")
    config_path = tmp_path / "store.json"
    config_path.write_text(
        json.dumps({"format": "jdbc", "options": options, "replaces_by_key": True})
    )

    table = open_store(str(config_path)).table(CALENDAR)
    assert table.options == options | {
        "password": "not-a-secret",
        "dbtable": "dw.date_dim",
    }
    assert "not-a-secret" not in repr(table)


def test_bounded_calendar_drops_only_late_events_and_evicts_old_state(spark, tmp_path):
    epoch_message = 0, utc("2024-01-02 18:00"), make_payload(clock("1970-01-01"))
    for batch in [[epoch_message, *BATCHES[0]], *BATCHES[1:]]:
        write_landed_file(tmp_path, "bar_messages", batch)
        calendar_df = loading.stream_calendar_bounded_state(
            spark, str(tmp_path), f"{tmp_path}/out"
        )

    times = collect_sorted_tuples(calendar_df, "hour", "minute")
    assert times == [(0, 0), (10, 0), (10, 1), (11, 32), (12, 0), (12, 1)]
    state_df = spark.read.format("statestore").load(
        f"{tmp_path}/out/checkpoints/timely_calendar"
    )
    assert state_df.count() == 3


def test_bounded_calendar_drops_no_events_from_single_batch_backlog(spark, odd_dir):
    bounded_df = loading.stream_calendar_bounded_state(spark, odd_dir)
    assert collect_sorted_tuples(bounded_df) == collect_sorted_tuples(
        loading.stream_calendar_append(spark, odd_dir)
    )
