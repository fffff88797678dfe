"""Recovery and idempotency tests: restarts, crashes and reruns must not change a job's output."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pyarrow as pa
import pytest

from minutebars.plans import sql
from minutebars.sources.tables import Table
from tests import odd_market
from tests.builders import (
    LANDED_SCHEMAS,
    make_arrow_table,
    delete_last_commits,
    get_isolated_jobs,
    write_landed_file,
    utc,
)
from tests.compare import assert_matches_sql, assert_same_rows

JOBS = get_isolated_jobs()
STREAMING_JOBS = [
    *(name for name in sql.list_sql_jobs() if "stream" in name.split("_")),
    "listing_to_warehouse",
    "load_keyed_facts",
]
TRADE_STREAMING_JOBS = [
    "stream_ticks_to_bars",
    "stream_sector_activity",
    "stream_trading_bursts",
]
BATCH_WRITE_JOBS = [
    "archive_expired_bars",
    "backfill_missed_bars",
    "build_calendar_dimension",
    "compact_stored_bars",
    "create_warehouse_schema",
    "daily_bars",
    "listing_to_warehouse",
    "merge_topic_into_facts",
    "quarantine_bad_messages",
    "refresh_symbol_list",
    "repair_rejected_messages",
    "republish_stored_bars",
    "upsert_stock_info",
]
ARRIVAL_ORDER_COLUMNS = {
    "bar_messages": ["seq"],
    "trade_ticks": ["received_at"],
    "universe_polls": ["polled_at", "poll_id"],
    "watchlist_polls": ["polled_at", "poll_id"],
}
NUM_BATCHES = 3


def split_feed_into_batches() -> list[dict[str, pa.Table]]:
    """Batch the edge-case dataset in arrival order. Tied timestamps and duplicates span batches."""
    batches = [{} for _ in range(NUM_BATCHES)]
    for name, rows in odd_market.tables().items():
        table = make_arrow_table(rows, LANDED_SCHEMAS[name])
        if name not in ARRIVAL_ORDER_COLUMNS:
            batches[0][name] = table
            continue
        sorted_table = table.sort_by(
            [(column, "ascending") for column in ARRIVAL_ORDER_COLUMNS[name]]
        )
        batch_size = len(table) // NUM_BATCHES + 1
        for i, batch in enumerate(batches):
            batch[name] = sorted_table.slice(i * batch_size, batch_size)
    return batches


def check_stream_with_crashes(
    spark, folder: Path, parts: list[dict], name: str
) -> None:
    data_dir = folder / name / "landed"
    out_dir = folder / name / "out"
    for batch in parts:
        delete_last_commits(out_dir)
        for table_name, rows in batch.items():
            write_landed_file(data_dir, table_name, rows)
        result = JOBS[name](spark, str(data_dir), str(out_dir))
    assert_matches_sql(result, sql.get_job_sql(name), data_dir)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_recovers_from_restarts_and_replayed_batches(
    spark, tmp_path, side_by_side, name
):
    side_by_side(
        partial(check_stream_with_crashes, spark, tmp_path, split_feed_into_batches())
    )


@pytest.mark.parametrize("name", BATCH_WRITE_JOBS)
def test_batch_job_rerun_is_idempotent(spark, odd_dir, tmp_path, side_by_side, name):
    def check_job(job: str) -> None:
        JOBS[job](spark, odd_dir, str(tmp_path / job))
        rerun_df = JOBS[job](spark, odd_dir, str(tmp_path / job))
        assert_matches_sql(rerun_df, sql.get_job_sql(job), odd_dir)

    side_by_side(check_job)


def test_listing_merge_is_idempotent(spark, odd_dir, tmp_path):
    merge = partial(
        JOBS["merge_listing_into_stock_info"], spark, odd_dir, str(tmp_path)
    )
    first_run = merge().toArrow()
    second_run = merge().toArrow()
    assert set(second_run["merge_action"].to_pylist()) == {"kept"}
    assert_same_rows(
        second_run.drop_columns("merge_action"), first_run.drop_columns("merge_action")
    )


@pytest.mark.parametrize("name", TRADE_STREAMING_JOBS)
def test_out_of_order_files_and_future_timestamps_drop_no_trades(
    spark, tmp_path, side_by_side, name
):
    def check_job(job: str) -> None:
        ticks = odd_market.tables()["trade_ticks"]
        future_ts = utc("2099-01-01 10:00")
        write_landed_file(
            tmp_path / job,
            "trade_ticks",
            [(-7, "AAA.WA", future_ts, 1.0, 1, future_ts), *ticks[::3]],
        )
        write_landed_file(
            tmp_path / job, "stock_info", odd_market.tables()["stock_info"]
        )
        for rows in (ticks[1::3], ticks[2::3] + ticks[::2]):
            write_landed_file(tmp_path / job, "trade_ticks", rows)
        result = JOBS[job](
            spark, str(tmp_path / job), str(tmp_path / job / "out"), batch_bytes=1
        )
        assert_matches_sql(result, sql.get_job_sql(job), tmp_path / job)
        assert list((tmp_path / job / "out").glob("checkpoints/*/commits/2"))

    side_by_side(check_job)


@pytest.mark.parametrize("finished_steps", [1, 2])
def test_interrupted_archiving_recovers_without_data_loss_or_duplicates(
    spark, market_dir, tmp_path, monkeypatch, finished_steps
):
    allowed_rewrites = iter([Table.rewrite] * finished_steps)
    archive = partial(JOBS["archive_expired_bars"], spark, market_dir, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(Table, "rewrite", lambda *args: next(allowed_rewrites)(*args))
        archive()
    assert_matches_sql(archive(), sql.get_job_sql("archive_expired_bars"), market_dir)
