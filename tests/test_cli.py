"""Test the CLI and the shared working directory used by jobs."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from minutebars import cli
from minutebars.session import CHECKPOINT_DIR_KEY, get_job_dir, get_shared_dir
from tests.builders import clock, collect_sorted_tuples, utc


@pytest.mark.parametrize("name", cli.discover_jobs())
def test_every_job_prints_help(capsys, name):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([name, "--help"])
    assert exc_info.value.code == 0
    assert "data_dir" in capsys.readouterr().out


def test_job_catalogue_is_up_to_date():
    catalogue = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text("utf-8")
    for name, job in cli.discover_jobs().items():
        assert f"| `{name}` | {job.__doc__.splitlines()[0]} |" in catalogue


def test_producer_options_are_reflected_in_consumer_output(spark, odd_dir, tmp_path):
    topic_arg = f"--topic={tmp_path}/topic"
    output_path = f"{tmp_path}/result"
    schedule_args = [
        "--zone=UTC",
        "--first-poll=08:16",
        "--last-poll=08:16",
        "--weekdays-only",
    ]

    assert (
        cli.main(
            [
                "publish_watchlist_bars",
                odd_dir,
                topic_arg,
                *schedule_args,
                "--suffix=.XX",
            ]
        )
        == 0
    )
    assert (
        cli.main(["stream_fact_upsert", odd_dir, topic_arg, f"--save={output_path}"])
        == 0
    )

    rows = collect_sorted_tuples(spark.read.parquet(output_path), "date", "symbol")
    assert {(ts, symbol[-3:]) for ts, symbol in rows} == {
        (clock("2024-12-30 08:00"), ".XX")
    }


def test_lookback_applies_as_of_days_and_interval_options(spark, odd_dir, tmp_path):
    lookback_args = ["--as-of=2024-12-31T12:00+01:00", "--days=2", "--interval=1d"]
    assert (
        cli.main(
            ["bar_history_lookback", odd_dir, *lookback_args, f"--save={tmp_path}/bars"]
        )
        == 0
    )
    bar_starts = collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/bars"), "bar_start"
    )
    assert set(bar_starts) == {(utc("2024-12-29 23:00"),)}


def test_unknown_time_zone_is_a_usage_error(capsys):
    with pytest.raises(SystemExit):
        cli.main(["poll_gate_and_target", "landed", "--zone=Mars/Olympus"])
    assert "unknown time zone" in capsys.readouterr().err


def test_failed_stream_returns_nonzero_exit_code(spark, tmp_path):
    # This synthetic file is deliberately not valid Parquet.
    (tmp_path / "bar_messages.parquet").write_text("not a table")
    assert cli.main(["stream_fact_append", str(tmp_path)]) == 1


def make_cluster_session_stub(conf: dict[str, str]) -> SimpleNamespace:
    """Return a minimal stub of a cluster SparkSession for resolving the shared directory."""
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_job_dirs_are_unique_and_under_configured_checkpoint_dir():
    session = make_cluster_session_stub({CHECKPOINT_DIR_KEY: "hdfs://lake/shared/"})
    first_dir = get_job_dir(session, None)
    second_dir = get_job_dir(session, None)
    assert first_dir != second_dir
    assert first_dir.startswith("hdfs://lake/shared/minutebars-")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(make_cluster_session_stub({}))
