"""Test jobs against their reference SQL on typical and edge-case data, and run on empty tables."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.sql import DataFrameWriter

from minutebars.plans import sql
from tests.builders import LANDED_SCHEMAS, get_isolated_jobs, write_landed_file
from tests.compare import assert_matches_sql, get_physical_plan

JOBS = get_isolated_jobs()
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty_market")
    for name in LANDED_SCHEMAS:
        write_landed_file(data_dir, name, [])
    return str(data_dir)


def assert_no_unscalable_operators(df) -> None:
    plan = get_physical_plan(df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.fixture(scope="module", autouse=True)
def inspected_writes(spark):
    """Check the physical plans of Parquet writes and checkpoints for unscalable operators.

    A job that materializes its result does its work there, so the returned plan alone is not enough.
    """
    original_write = DataFrameWriter.parquet
    original_checkpoint = type(spark.range(0)).checkpoint

    def checked_write(writer, path):
        assert_no_unscalable_operators(writer._df)
        original_write(writer, path)

    def checked_checkpoint(df):
        assert_no_unscalable_operators(df)
        return original_checkpoint(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", checked_write)
        patch.setattr(type(spark.range(0)), "checkpoint", checked_checkpoint)
        yield


def check_against_sql(spark, data_dir: str, name: str) -> None:
    result_df = JOBS[name](spark, data_dir)
    assert_matches_sql(result_df, sql.get_job_sql(name), data_dir)
    assert_no_unscalable_operators(result_df)


@pytest.mark.parametrize("name", sql.list_sql_jobs())
def test_job_matches_sql(spark, market_dir, side_by_side, name):
    side_by_side(partial(check_against_sql, spark, market_dir))


@pytest.mark.parametrize("name", sql.list_sql_jobs())
def test_job_matches_sql_on_edge_cases(spark, odd_dir, side_by_side, name):
    side_by_side(partial(check_against_sql, spark, odd_dir))


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_empty_tables(spark, empty_dir, side_by_side, name):
    def check_row_count(job_name: str) -> None:
        expected_count = (
            26 if job_name == "create_warehouse_schema" else 0
        )  # One row per column.
        assert len(JOBS[job_name](spark, empty_dir).collect()) == expected_count

    side_by_side(check_row_count)
