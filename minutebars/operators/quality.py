"""Warehouse data quality checks: rule violations, corrections, coverage and referential integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minutebars.functions.clock import floor_ntz, minute_of_day
from minutebars.functions.markup import strip_whitespace
from minutebars.functions.numbers import all_of, any_of, is_finite
from minutebars.market import SESSION_MINUTES
from minutebars.operators.bars import (
    find_corrections,
    has_key,
    numbers,
    trade_date,
    is_within_price_range,
)
from minutebars.operators.rows import broadcast_join_by_day
from minutebars.schemas import BAR_KEY, NUMERIC_COLUMNS, PRICE_COLUMNS
from minutebars.session import materialize


def find_rule_violations(
    bars: DataFrame, session_minutes: range = SESSION_MINUTES
) -> DataFrame:
    """Return one row per bar and violated rule. The session includes the closing auction minute."""
    date = F.col("date")
    rules = {
        "missing_value": ~all_of(map(is_finite, NUMERIC_COLUMNS)),
        "nonpositive_price": any_of(
            is_finite(name) & (F.col(name) <= 0) for name in PRICE_COLUMNS
        ),
        "outside_range": all_of(map(is_finite, PRICE_COLUMNS))
        & ~is_within_price_range(),
        "negative_volume": is_finite("volume") & (F.col("volume") < 0),
        "off_minute": date != floor_ntz(date),
        "outside_session": ~minute_of_day(date).between(
            session_minutes.start, session_minutes.stop
        ),
    }
    violations = F.array(
        *(F.when(is_violated, name) for name, is_violated in rules.items())
    )
    return bars.select(*BAR_KEY, F.explode(violations).alias("rule_name")).dropna(
        subset="rule_name"
    )


def find_revisions(stored_bars: DataFrame) -> DataFrame:
    """Return one row per numeric field changed by a later load of a bar, with old and new values."""
    field_changes = (
        F.struct(
            F.lit(name).alias("field_name"),
            F.col("previous")[name].alias("old_value"),
            F.col(name).alias("new_value"),
        )
        for name in NUMERIC_COLUMNS
    )
    return (
        find_corrections(stored_bars.filter(has_key()), "load_seq")
        .select("load_seq", *BAR_KEY, F.inline(F.array(*field_changes)))
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
        .select("load_seq", "field_name", *BAR_KEY, "old_value", "new_value")
    )


def reconcile_bars(topic_bars: DataFrame, warehouse_bars: DataFrame) -> DataFrame:
    """Count matching, differing and unmatched bars per symbol, for each day present in both inputs.

    Each input must be unique on the bar key.
    """
    topic_values = F.col("sent")
    warehouse_values = F.col("held")
    counts = materialize(
        topic_bars.select(*BAR_KEY, numbers().alias("sent"))
        .join(
            warehouse_bars.select(*BAR_KEY, numbers().alias("held")),
            list(BAR_KEY),
            "full",
        )
        .groupBy(trade_date().alias("trade_date"), "symbol")
        .agg(
            F.count_if(topic_values == warehouse_values).alias("matching"),
            F.count_if(topic_values != warehouse_values).alias("differing"),
            F.count_if(warehouse_values.isNull()).alias("topic_only"),
            F.count_if(topic_values.isNull()).alias("warehouse_only"),
        )
    )
    shared_count = F.col("matching") + F.col("differing")
    is_covered = all_of(
        F.sum(shared_count + F.col(side)) > 0
        for side in ("topic_only", "warehouse_only")
    )
    shared_days = (
        counts.groupBy("trade_date").agg(is_covered.alias("covered")).filter("covered")
    )
    return broadcast_join_by_day(counts, shared_days, "trade_date", "left_semi")


def compute_symbol_coverage(
    tracked_symbols: DataFrame, stored_bars: DataFrame
) -> DataFrame:
    """Report status, bar counts and staleness in market days for each tracked or stored symbol."""
    symbol_days = materialize(
        stored_bars.filter(has_key())
        .select(*BAR_KEY)
        .distinct()
        .groupBy("symbol", trade_date().alias("day"))
        .agg(
            F.count("*").alias("bars"),
            F.min("date").alias("first"),
            F.max("date").alias("last"),
        )
    )
    # This window is unpartitioned, but its input is only one row per calendar day.
    stale_days = F.row_number().over(Window.orderBy(F.desc("day"))).cast("long") - 1
    market_days = (
        symbol_days.select("day").distinct().withColumn("stale_days", stale_days)
    )
    symbol_stats = symbol_days.groupBy("symbol").agg(
        F.sum("bars").alias("bar_count"),
        F.count("*").alias("day_count"),
        F.min("first").alias("first_bar"),
        F.max("last").alias("last_bar"),
        F.max("day").alias("day"),
    )
    status = (
        F.when(F.col("tracked").isNull(), "untracked")
        .when(F.col("last_bar").isNull(), "silent")
        .otherwise("covered")
    )
    return (
        tracked_symbols.select("symbol", F.lit(True).alias("tracked"))
        .distinct()
        .join(broadcast_join_by_day(symbol_stats, market_days, "day"), "symbol", "full")
        .fillna(0, ["bar_count", "day_count"])
        .withColumn("status", status)
        .select(
            "symbol",
            "status",
            "bar_count",
            "day_count",
            "first_bar",
            "last_bar",
            "stale_days",
        )
    )


def find_misspellings(tracked_symbols: DataFrame, stored_bars: DataFrame) -> DataFrame:
    """Find untracked symbols that match a tracked symbol after trimming and uppercasing.

    ``recoverable_bars`` counts the minutes stored only under the misspelled symbol.
    """
    bar_keys = stored_bars.filter(has_key()).select(*BAR_KEY)
    misspelled_keys = materialize(
        bar_keys.withColumn(
            "tracked_symbol", F.upper(strip_whitespace(F.col("symbol")))
        )
        .filter(F.col("symbol") != F.col("tracked_symbol"))
        .distinct()
    )
    join_keys = ["date", "tracked_symbol"]
    matched_keys = (
        bar_keys.toDF(*join_keys)
        .distinct()
        .join(misspelled_keys, join_keys, "left_semi")
    )
    symbols = tracked_symbols.select("symbol").distinct()
    return (
        misspelled_keys.join(
            matched_keys.withColumn("twin", F.lit(True)), join_keys, "left"
        )
        .groupBy("symbol", "tracked_symbol")
        .agg(
            F.count("*").alias("bar_count"),
            F.count_if(F.col("twin").isNull()).alias("recoverable_bars"),
            F.min("date").alias("first_bar"),
            F.max("date").alias("last_bar"),
        )
        .join(symbols.toDF("tracked_symbol"), "tracked_symbol", "left_semi")
        .join(symbols, "symbol", "left_anti")
    )


def find_orphan_keys(
    stored_bars: DataFrame, companies: DataFrame, exchanges: DataFrame
) -> DataFrame:
    """Find orphaned foreign keys from facts to companies and from companies to exchanges.

    Facts are pre-aggregated, so every join processes at most one row per symbol.
    """
    fact_counts = stored_bars.groupBy("symbol").agg(F.count("*").alias("fact_rows"))
    without_company = fact_counts.join(companies, "symbol", "left_anti").select(
        F.lit("fact_to_stock").alias("link"),
        F.col("symbol").alias("missing_key"),
        F.col("fact_rows").alias("row_count"),
        "fact_rows",
    )
    without_exchange = (
        companies.join(exchanges, "exchange", "left_anti")
        .join(fact_counts, "symbol", "left")
        .fillna(0, ["fact_rows"])
        .groupBy(
            F.lit("stock_to_exchange").alias("link"),
            F.col("exchange").alias("missing_key"),
        )
        .agg(F.count("*").alias("row_count"), F.sum("fact_rows").alias("fact_rows"))
    )
    return without_company.unionByName(without_exchange)
