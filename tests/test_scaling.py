"""Tests for query plans on large or skewed input: pushdown, shuffles and hot key splitting."""

from __future__ import annotations

import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from minutebars.operators import spikes
from minutebars.operators.bars import find_corrections, daily
from minutebars.operators.cuts import Cuts
from minutebars.operators.polls import only_symbols
from minutebars.operators.rows import join_by_day, join_skewed
from minutebars.plans import (
    audits,
    estimates,
    live,
    loading,
    markets,
    prices,
    publishing,
    sql,
)
from minutebars.session import overridden
from minutebars.sources.landed import read_table
from tests import odd_market
from tests.builders import (
    clock,
    write_landed_file,
    make_message,
    make_stored_bar,
    collect_sorted_tuples,
    utc,
)
from tests.compare import assert_matches_sql, get_physical_plan

# Make small inputs behave like tables too large to broadcast or process in a single task.
LARGE_SCALE_SPARK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which one symbol accounts for a third of the rows."""
    symbol = F.when(F.col("id") % 3 == 0, "HOT").otherwise(
        F.concat(F.lit("S"), F.col("id") % 500)
    )
    return spark.range(0, 90_000, numPartitions=8).withColumn("symbol", symbol)


def get_shuffle_keys(df) -> list[list[str]]:
    partitionings = re.findall(
        r"Arguments: hashpartitioning\((.*)", get_physical_plan(df)
    )
    return [re.findall(r"(\w+)#", columns) for columns in partitionings]


@pytest.mark.parametrize(
    "join",
    [
        lambda df: join_skewed(df, df.groupBy("symbol").count(), ["symbol"]),
        lambda df: only_symbols(df, df),
    ],
    ids=["lookup", "only_symbols"],
)
def test_skew_join_splits_hot_key_when_broadcast_is_disabled(spark, skewed, join):
    with overridden(spark, LARGE_SCALE_SPARK_CONF):
        counts_df = join(skewed).groupBy("symbol", "id").count()
        assert counts_df.toArrow().num_rows == 90_000
    assert "skew=true" in get_physical_plan(counts_df)


def test_skewed_timestamp_is_split_into_small_ordered_chunks(skewed):
    splitter = Cuts.drawn_from(skewed, micros=F.lit(0), tie=F.col("id"))
    chunked_pdf = splitter.with_chunk(skewed).orderBy("id").toPandas()
    assert len(chunked_pdf) == 90_000
    assert chunked_pdf.groupby("symbol").chunk.is_monotonic_increasing.all()
    assert chunked_pdf.groupby(["symbol", "chunk"]).size().max() < len(chunked_pdf) / 10


@pytest.mark.parametrize(
    "job",
    [
        prices.running_session_vwap,
        audits.ticks_against_last_bar,
        markets.sector_turnover_as_of,
    ],
)
def test_splitting_skewed_hour_preserves_results(spark, tmp_path, job):
    odd_market.write_landed_tables(tmp_path)
    auction_ts = utc("2024-12-31 23:00")
    times = [
        auction_ts + timedelta(seconds=max(0, n - 4_000) / 10) for n in range(8_000)
    ]
    skewed_ticks = [(n, "QOVX.WA", ts, 9 + n % 7, 5, ts) for n, ts in enumerate(times)]
    write_landed_file(tmp_path, "trade_ticks", skewed_ticks)
    assert_matches_sql(
        job(spark, str(tmp_path)), sql.get_job_sql(job.__name__), tmp_path
    )


def test_retry_storm_is_chunked_despite_outlier_sequence_number(spark, tmp_path):
    load_seqs = [*range(20_000), 2**62]
    retried_bars = [
        make_stored_bar(seq, clock("2024-01-02 10:00"), "AAA.WA", 1 + seq // 3 % 5)
        for seq in load_seqs
    ]
    write_landed_file(tmp_path, "stored_bars", retried_bars)
    corrections_pdf = find_corrections(
        read_table(spark, str(tmp_path), "stored_bars"), "load_seq"
    ).toPandas()
    assert corrections_pdf.groupby("chunk").size().max() < len(corrections_pdf) / 8
    history_df = audits.bar_revision_history(spark, str(tmp_path))
    assert_matches_sql(history_df, sql.get_job_sql("bar_revision_history"), tmp_path)


def test_chunking_dense_bars_by_hour_preserves_volume_spikes(spark, tmp_path):
    times = [
        clock("2024-01-02 18:00") + timedelta(seconds=2.5 * n) for n in range(20_000)
    ]
    dense_bars = [
        make_stored_bar(n, ts, "AAA.WA", 1, 1.1 ** (n * n % 53))
        for n, ts in enumerate(times)
    ]
    write_landed_file(tmp_path, "stored_bars", dense_bars)
    chunked_df = spikes.split_into_chunks(
        read_table(spark, str(tmp_path), "stored_bars"), 3_600_000_000
    )
    assert (
        chunked_df.toPandas()["opens"].cumsum().value_counts().max() == 3 * 3600 / 2.5
    )
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}):
        spikes_df = prices.volume_spikes(spark, str(tmp_path))
        assert_matches_sql(spikes_df, sql.get_job_sql("volume_spikes"), tmp_path)


@pytest.mark.parametrize("most", [100, 1])
def test_join_by_day_never_shuffles_by_day_alone(spark, skewed, most):
    facts_df = skewed.withColumn("day", F.col("id") % 3)
    days_df = spark.range(2).toDF("day")
    with overridden(spark, LARGE_SCALE_SPARK_CONF):
        joined_df = join_by_day(facts_df, days_df, "day", most=most)
        assert ["day"] not in get_shuffle_keys(joined_df)
        assert ("Broadcast" in get_physical_plan(joined_df)) == (most > 1)
        assert joined_df.count() == 60_000


def test_micro_batch_reaggregates_only_affected_symbols(spark, tmp_path, monkeypatch):
    aggregated_symbols = []

    def spy_on_daily(bars_df):
        aggregated_symbols.append(collect_sorted_tuples(bars_df, "symbol"))
        return daily(bars_df)

    monkeypatch.setattr("minutebars.streaming.quotes.daily", spy_on_daily)
    for batch in (
        [make_message(1, "10:00"), make_message(2, "10:00", "BBB.WA")],
        [make_message(3, "10:01")],
    ):
        write_landed_file(tmp_path, "bar_messages", batch)
        daily_df = live.stream_daily_bars(spark, str(tmp_path), f"{tmp_path}/out")
    assert aggregated_symbols[1] == [("AAA.WA",)] * 2
    assert collect_sorted_tuples(daily_df, "symbol", "bar_count") == [
        ("AAA.WA", 2),
        ("BBB.WA", 1),
    ]


def test_lookback_filters_are_pushed_down_to_scan(spark, market_dir):
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(prices.bar_history_lookback(spark, market_dir))
    pushed_filters = " ".join(re.findall(r"PushedFilters: .*", plan))
    for predicate in (
        "GreaterThanOrEqual(ts,",
        "LessThan(ts,",
        "LessThan(received_at,",
    ):
        assert predicate in pushed_filters


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (
            publishing.poll_gate_and_target,
            "poll_id:bigint,polled_at:timestamp,ts:timestamp",
        ),
        (audits.find_bar_gaps, "date:timestamp_ntz,symbol:string"),
        (estimates.approx_busiest_symbols, "symbol:string,received_at:timestamp"),
    ],
)
def test_scan_prunes_unused_columns(spark, market_dir, job, columns):
    assert f"ReadSchema: struct<{columns}>" in get_physical_plan(job(spark, market_dir))


@pytest.mark.parametrize(
    "job", [loading.decode_bar_messages, publishing.unpivot_wide_history]
)
def test_reshaping_avoids_shuffles_and_python_udfs(spark, market_dir, job):
    assert not re.search(
        "Exchange|Python|Arrow", get_physical_plan(job(spark, market_dir))
    )


def test_filtering_on_decoded_columns_parses_each_message_once(spark, market_dir):
    plan = get_physical_plan(estimates.approx_delivery_latency(spark, market_dir))
    assert plan.count("from_json(") == 1


@pytest.mark.parametrize(
    "job", [prices.ticks_to_interval_bars, prices.bar_history_lookback]
)
def test_trades_are_never_shuffled_by_symbol_alone(spark, market_dir, job):
    with overridden(spark, LARGE_SCALE_SPARK_CONF):
        dedup_keys, aggregation_keys, *_ = get_shuffle_keys(job(spark, market_dir))
    assert "tick_id" in dedup_keys
    assert "bar_start" in aggregation_keys


def test_all_intervals_share_one_trade_aggregation(spark, market_dir):
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            len(get_shuffle_keys(prices.ticks_to_interval_bars(spark, market_dir))) == 3
        )


def test_resampling_avoids_per_interval_shuffles(spark, market_dir):
    resampled_df = prices.resample_bars(spark, market_dir, ["5m", "1h", "1d", "1wk"])
    assert get_shuffle_keys(resampled_df) == [["date", "symbol"], ["symbol", "week"]]


def test_resampling_parallelism_scales_with_bar_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("minutebars.operators.bars.BARS_PER_TASK", 100)
    times = [
        clock("2023-12-20 09:00") + timedelta(minutes=131 * n) for n in range(6_000)
    ]
    bars = [make_stored_bar(n, ts, "AAA.WA", 1 + n % 17) for n, ts in enumerate(times)]
    write_landed_file(tmp_path, "stored_bars", bars)
    resampled_df = prices.resample_bars(spark, str(tmp_path))
    assert_matches_sql(resampled_df, sql.get_job_sql("resample_bars"), tmp_path)
    partition_ids = resampled_df.select(
        F.spark_partition_id().alias("task")
    ).toPandas()["task"]
    assert partition_ids.value_counts().max() < len(partition_ids) / 10


def test_top_movers_applies_partial_window_limit_before_shuffle(spark, market_dir):
    plan = get_physical_plan(markets.top_movers_daily(spark, market_dir))
    assert "row_number(), 10, Partial" in plan


def test_late_bar_aggregation_is_first_shuffle_after_scan(spark, market_dir):
    with overridden(spark, LARGE_SCALE_SPARK_CONF):
        lateness_df = audits.tick_lateness_by_lag(spark, market_dir)
        plan_nodes = re.findall(
            r"Location:|hashpartitioning\(\w+", get_physical_plan(lateness_df)
        )
    assert plan_nodes[plan_nodes.index("hashpartitioning(symbol") - 1] == "Location:"


def test_lateness_deduplicates_ticks_and_uses_last_arrival_per_bar(spark, tmp_path):
    ts = utc("2024-01-02 10:00")
    arrivals = [(1, "AAA.WA", 0), (2, "AAA.WA", 5), (2, "AAA.WA", 5), (3, "BBB.WA", 2)]
    ticks = [
        (n, symbol, ts, 9.0, 5, ts + timedelta(minutes=delay))
        for n, symbol, delay in arrivals
    ]
    write_landed_file(tmp_path, "trade_ticks", ticks)
    lateness_df = audits.tick_lateness_by_lag(spark, str(tmp_path), [2, 5, 6]).drop(
        "trade_date"
    )
    assert collect_sorted_tuples(lateness_df) == [
        (2, 3, 2, 2, 2),
        (5, 3, 1, 2, 1),
        (6, 3, 0, 2, 0),
    ]
