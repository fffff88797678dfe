"""Tests for keyed Parquet tables: which files a merge rewrites, and mid-merge crash recovery."""

from __future__ import annotations

import re
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from minutebars.schemas import DOUBLE, LONG, STRING, TIMESTAMP_NTZ, struct
from minutebars.sources.files import Folder
from minutebars.sources.layout import TableLayout
from minutebars.sources.tables import Table
from tests.builders import clock, make_df, collect_sorted_tuples
from tests.compare import get_physical_plan

MONDAY = clock("2024-01-08 10:00")
TUESDAY = clock("2024-01-09 10:00")
UNPARTITIONED_LAYOUT = TableLayout(
    struct(date=TIMESTAMP_NTZ, symbol=STRING, close=DOUBLE, seq=LONG),
    key=["date", "symbol"],
    version=["seq"],
    hidden=["seq"],
)
DAY_PARTITIONED_LAYOUT = replace(UNPARTITIONED_LAYOUT, partition_time="date")
LOAD_PARTITIONED_LAYOUT = replace(DAY_PARTITIONED_LAYOUT, by_load=True)
parametrize_layouts = pytest.mark.parametrize(
    "layout",
    [UNPARTITIONED_LAYOUT, DAY_PARTITIONED_LAYOUT, LOAD_PARTITIONED_LAYOUT],
    ids=["whole", "by_day", "by_load"],
)


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def crash(*_):
    raise SimulatedCrash


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, values, UNPARTITIONED_LAYOUT.schema)


def list_parquet_files(table: Table) -> set[Path]:
    return set(Path(table.path).rglob("part-*.parquet"))


def add_up(parts, key):
    return parts.groupBy(*key).agg(
        F.sum("close").alias("close"), F.max("seq").alias("seq")
    )


@parametrize_layouts
def test_upsert_keeps_highest_version_regardless_of_order(
    spark, tmp_path, rows, layout
):
    table = Table(f"{tmp_path}/bars", layout)
    table.upsert(rows((MONDAY, "A", 1, 1), (MONDAY, "A", 5, 5), (TUESDAY, "B", 2, 2)))
    updates_df = rows(
        (MONDAY, "A", 3, 3), (TUESDAY, "B", None, 6), (TUESDAY, "C", 7, 7)
    )
    table.upsert(updates_df)
    table.upsert(updates_df)
    table.upsert(rows())
    assert collect_sorted_tuples(table.read(spark)) == [
        (MONDAY, "A", 5),
        (TUESDAY, "B", None),
        (TUESDAY, "C", 7),
    ]


def test_upsert_rewrites_only_load_partitions_with_updated_keys(spark, tmp_path, rows):
    table = Table(f"{tmp_path}/bars", LOAD_PARTITIONED_LAYOUT)
    table.upsert(rows((MONDAY, "A", 1, 1), (TUESDAY, "A", 2, 2)))
    first_load_files = list_parquet_files(table)
    table.upsert(rows((TUESDAY, "B", 3, 3), (TUESDAY, "C", 4, 4)))
    assert first_load_files < list_parquet_files(table)

    table.upsert(rows((TUESDAY, "B", 5, 5)))
    assert first_load_files < list_parquet_files(table)
    assert collect_sorted_tuples(table.read(spark), "close") == [(1,), (2,), (4,), (5,)]


def test_append_new_preserves_existing_files_and_rows(spark, tmp_path, rows):
    table = Table(f"{tmp_path}/bars", DAY_PARTITIONED_LAYOUT)
    table.append_new(rows((MONDAY, "A", 1, 1)))
    files_before = list_parquet_files(table)
    table.append_new(rows((MONDAY, "A", 9, 9), (MONDAY, "B", 2, 2)))
    assert files_before < list_parquet_files(table)
    assert collect_sorted_tuples(table.read(spark), "symbol", "close") == [
        ("A", 1),
        ("B", 2),
    ]


@parametrize_layouts
def test_crash_during_overwrite_recovers_without_data_loss_or_double_counting(
    spark, tmp_path, rows, monkeypatch, layout
):
    table = Table(f"{tmp_path}/bars", layout)
    table.merge(rows((MONDAY, "A", 1, 1), (MONDAY, "B", 2, 2)), add_up, "load-1")

    def delete_files_and_crash(*_):
        for file in list_parquet_files(table):
            file.unlink()
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(
            "minutebars.sources.staging.write_partitions", delete_files_and_crash
        )
        table.merge(rows((MONDAY, "A", 10, 3), (MONDAY, "C", 4, 4)), add_up, "load-2")

    assert table.has_applied(spark, "load-2")
    assert collect_sorted_tuples(table.read(spark), "symbol", "close") == [
        ("A", 11),
        ("B", 2),
        ("C", 4),
    ]


@parametrize_layouts
def test_crash_during_staging_leaves_table_unchanged(
    spark, tmp_path, rows, monkeypatch, layout
):
    table = Table(f"{tmp_path}/bars", layout)
    table.merge(rows((MONDAY, "A", 1, 1)), add_up, "load-1")
    second_load_df = rows((MONDAY, "A", 10, 2), (TUESDAY, "A", 5, 3))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "mark", crash)
        table.merge(second_load_df, add_up, "load-2")

    assert not table.has_applied(spark, "load-2")
    assert collect_sorted_tuples(table.read(spark), "close") == [(1,)]
    table.merge(second_load_df, add_up, "load-2")
    assert collect_sorted_tuples(table.read(spark), "date", "close") == [
        (MONDAY, 11),
        (TUESDAY, 5),
    ]


@pytest.mark.parametrize(
    "layout",
    [DAY_PARTITIONED_LAYOUT, LOAD_PARTITIONED_LAYOUT],
    ids=["by_day", "by_load"],
)
def test_rewrite_with_no_rows_clears_day_partition(spark, tmp_path, rows, layout):
    table = Table(f"{tmp_path}/bars", layout)
    table.replace(rows((MONDAY, "A", 1, 1), (TUESDAY, "A", 2, 2)))
    table.rewrite(rows(), ["2024-01-08"])
    assert collect_sorted_tuples(table.read(spark)) == [(TUESDAY, "A", 2)]


def test_seed_writes_once_and_replace_drops_old_partitions(spark, tmp_path, rows):
    table = Table(f"{tmp_path}/bars", DAY_PARTITIONED_LAYOUT)
    table.seed(rows((MONDAY, "A", 1, 1)))
    table.seed(rows((MONDAY, "A", 2, 2)))
    assert collect_sorted_tuples(table.read(spark)) == [(MONDAY, "A", 1)]
    table.replace(rows((TUESDAY, "A", 3, 3)))
    assert collect_sorted_tuples(table.read(spark)) == [(TUESDAY, "A", 3)]


def test_compacts_days_before_cutoff_and_preserves_versions(spark, tmp_path, rows):
    table = Table(f"{tmp_path}/bars", LOAD_PARTITIONED_LAYOUT)
    table.upsert(rows((MONDAY, "A", 1, 5), (TUESDAY, "A", 2, 5)))
    table.upsert(rows((MONDAY, "B", 3, 6), (TUESDAY, "B", 4, 6)))

    assert table.compact(spark, before=date(2024, 1, 9)) == ["2024-01-08"]
    assert table.compact(spark, before=date(2024, 1, 9)) == []
    assert len(list_parquet_files(table)) == 3

    table.upsert(rows((MONDAY, "A", 0, 4), (MONDAY, "B", 9, 7)))
    assert collect_sorted_tuples(table.read(spark), "close") == [(1,), (2,), (4,), (9,)]


def test_partitioning_by_load_requires_key_and_partition_time():
    with pytest.raises(ValueError, match="needs a key and a partition time"):
        replace(UNPARTITIONED_LAYOUT, by_load=True)


def test_stored_near_pushes_down_batch_time_range_filters(spark, tmp_path, rows):
    table = Table(f"{tmp_path}/bars", LOAD_PARTITIONED_LAYOUT)
    timestamps = [MONDAY + timedelta(minutes=30 * step) for step in range(60)]
    table.upsert(rows(*((ts, "A", 1, 1) for ts in timestamps)))
    stored_df = table.stored_near(
        rows(
            (timestamps[0], "B", 2, 2),
            (timestamps[9], "B", 2, 2),
            (timestamps[50], "B", 2, 2),
        )
    )
    assert collect_sorted_tuples(stored_df, "date") == [
        (timestamps[0],),
        (timestamps[9],),
        (timestamps[50],),
    ]
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(epoch_minute",
        get_physical_plan(stored_df),
    )


def test_retried_load_treats_own_keys_as_new_and_is_excluded_from_compaction(
    spark, tmp_path, rows
):
    table = Table(f"{tmp_path}/bars", LOAD_PARTITIONED_LAYOUT)
    table.put_load(rows((MONDAY, "A", 1, 1)), "load-1")
    table.put_load(rows((MONDAY, "B", 2, 2)), "load-2")
    assert table.compact(spark, before=date(2024, 1, 9), open_load="load-2") == []
    batch_df = rows((MONDAY, "A", 1, 1), (MONDAY, "B", 2, 2))
    assert collect_sorted_tuples(table.new_in_load(batch_df, "load-2"), "symbol") == [
        ("B",)
    ]


def test_small_files_are_compacted_when_file_count_exceeds_limit(spark, tmp_path, rows):
    table = Table(f"{tmp_path}/bars", UNPARTITIONED_LAYOUT)
    file_counts = []
    for symbol in "ABC":
        table.append_new(rows((MONDAY, symbol, 1, 1)).coalesce(1))
        table.gather_files(spark, most=2)
        file_counts.append(len(list_parquet_files(table)))
    assert file_counts == [1, 2, 1]
    assert collect_sorted_tuples(table.read(spark), "symbol") == [
        ("A",),
        ("B",),
        ("C",),
    ]
