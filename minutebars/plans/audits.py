"""Data quality checks for the feeds and the warehouse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from minutebars.operators import bars, gaps, messages, quality, ticks, timing
from minutebars.plans.inputs import read_bars
from minutebars.session import get_job_dir
from minutebars.sources.landed import read_table
from minutebars.sources.tables import save


def validate_bar_values(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the latest version of each one-minute bar and save the rule violations.

    The rules are ``missing_value``, ``nonpositive_price``, ``outside_range``, ``negative_volume``,
    ``off_minute`` and ``outside_session``.
    """
    latest_bars = bars.get_latest_bars(read_table(spark, data_dir, "stored_bars"))
    return save(
        quality.find_rule_violations(latest_bars),
        f"{get_job_dir(spark, out_dir)}/bar_violations",
    )


def bar_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field-level history of corrections to stored bars.

    A bar resent unchanged produces no row, but a revert to an earlier value does.
    """
    return quality.find_revisions(read_table(spark, data_dir, "stored_bars"))


def find_bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intraday gaps in each symbol's minute bars, as candidates for a backfill."""
    return gaps.bar_gaps(read_table(spark, data_dir, "stored_bars"))


def find_feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely feed outages: periods of a trading session in which no symbol has a bar.

    Gaps under five minutes are treated as normal inactivity, and days without bars as holidays.
    """
    return gaps.feed_outages(read_table(spark, data_dir, "stored_bars"))


def universe_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare tracked and stored symbols to find those that are missing, stale or untracked.

    ``stale_days`` counts the trading days since a symbol's last bar.
    """
    return quality.compute_symbol_coverage(
        read_table(spark, data_dir, "tracked_symbols"),
        read_table(spark, data_dir, "stored_bars"),
    )


def find_misspelled_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored symbols that match a tracked one except for case or padding, and their bars.

    Symbols are matched exactly everywhere, so these bars are missing from their company's reports.
    """
    return quality.find_misspellings(
        read_table(spark, data_dir, "tracked_symbols"),
        read_table(spark, data_dir, "stored_bars"),
    )


def star_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned foreign keys from facts to companies to exchanges, and the affected facts.

    Referential integrity is not enforced, and reports group the affected facts under nulls.
    """
    tables = ("stored_bars", "stock_info", "exchange_info")
    return quality.find_orphan_keys(
        *(read_table(spark, data_dir, name) for name in tables)
    )


def reconcile_topic_with_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the warehouse against the topic for the days that both cover.

    Counts the bars that match, differ, or exist on only one side, per day and symbol.
    """
    return quality.reconcile_bars(
        messages.latest_bars(read_table(spark, data_dir, "bar_messages")),
        bars.get_latest_bars(read_table(spark, data_dir, "stored_bars")),
    )


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload fields and types to detect drift that a fixed schema would hide.

    Returns one row per day, field and JSON type, with its share of that day's messages.
    """
    return messages.profile_payload_fields(read_table(spark, data_dir, "bar_messages"))


def bar_restatements_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the provider's restatement rate by bar age, to check that the lag is long enough.

    The producer publishes each minute only once, so later changes never reach the warehouse.
    """
    return timing.count_restatements_by_age(
        read_table(spark, data_dir, "watchlist_polls")
    )


def tick_lateness_by_lag(
    spark: SparkSession, data_dir: str, lags: Sequence[int] = (2, 5, 16, 60, 1440)
) -> DataFrame:
    """Count the late ticks and incomplete bars per day that streaming would have at each lag."""
    return timing.compute_lateness_by_lag(
        read_table(spark, data_dir, "trade_ticks"), lags
    )


def ticks_against_last_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-check every trade's price against its symbol's last completed stored bar.

    A ``price_ratio`` far from 1 indicates an error in one of the two feeds.
    """
    raw_ticks = read_table(spark, data_dir, "trade_ticks")
    return ticks.compare_with_last_bar(raw_ticks, read_bars(spark, data_dir))
