"""The company dimension: SCD Type 2 history and point-in-time lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from minutebars.functions.clock import local_date, local_midnight
from minutebars.market import ZONE
from minutebars.operators import ordered
from minutebars.operators.cuts import Cuts
from minutebars.operators.rows import latest_per_key, join_skewed
from minutebars.schemas import COMPANY_FIELDS
from minutebars.session import materialize


def deduplicate_updates(updates: DataFrame) -> DataFrame:
    """Keep the last update received for each symbol and ``updated_at``."""
    valid_updates = updates.filter(F.col("symbol").isNotNull())
    return latest_per_key(valid_updates, ["symbol", "updated_at"], ["update_id"])


def build_scd2_history(companies: DataFrame, updates: DataFrame) -> DataFrame:
    """Build each company's SCD Type 2 history, with version numbers and validity periods.

    The stored record has no start time and the latest version has no end time. An update that
    changes no attributes does not create a version.
    """
    deduplicated = deduplicate_updates(updates).withColumnRenamed(
        "updated_at", "valid_from"
    )
    splitter = Cuts.drawn_from(
        updates.withColumnRenamed("updated_at", "valid_from"),
        F.unix_micros("valid_from"),
        F.lit(0),
    )
    records = deduplicated.drop("update_id").unionByName(
        companies, allowMissingColumns=True
    )
    attributes = F.struct(*COMPANY_FIELDS)
    keys = ["symbol"]
    order_cols = ["valid_from"]
    chunk = F.col("chunk")

    def compute_valid_to(window: WindowSpec) -> dict[str, Column]:
        return {"valid_to": F.lead("valid_from").over(window)}

    lagged = ordered.with_previous_value(
        splitter.with_chunk(records), keys, order_cols, chunk, attributes
    )
    changed = lagged.filter(~attributes.eqNullSafe(F.col("previous"))).drop("previous")
    versioned = ordered.with_row_number(
        materialize(changed), keys, order_cols, chunk, "version_no"
    )
    return ordered.with_row_window(
        versioned, keys, order_cols, chunk, compute_valid_to, after=1
    ).select(
        "symbol",
        F.col("version_no").cast("int"),
        "valid_from",
        "valid_to",
        *COMPANY_FIELDS,
    )


def upsert_names(companies: DataFrame, names: DataFrame) -> DataFrame:
    """Upsert ``names`` by symbol and add a ``merge_action``. Nulls never overwrite stored names."""
    listed_name = F.col("listed_name")
    action = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(
            listed_name.isNotNull() & ~listed_name.eqNullSafe(F.col("name")), "renamed"
        )
        .otherwise("kept")
    )
    return (
        companies.withColumn("stored", F.lit(True))
        .join(names.withColumnRenamed("name", "listed_name"), "symbol", "full")
        .withColumns({"name": F.coalesce(listed_name, "name"), "merge_action": action})
        .select("symbol", *COMPANY_FIELDS, "merge_action")
    )


def turnover_as_of(
    trades: DataFrame, companies: DataFrame, updates: DataFrame, zone: str = ZONE
) -> DataFrame:
    """Aggregate daily turnover by each company's sector and exchange as of the trade time.

    On most days a company has no updates, so its trades for the day are pre-aggregated into one row
    before the as-of join. Trades keep their own timestamps only on days with an update.
    """

    def sector_exchange_struct(name: str) -> Column:
        return F.struct("sector", "exchange").alias(name)

    trade_date = local_date(F.col("ts"), zone).alias("trade_date")
    versions = deduplicate_updates(updates).select(
        "symbol", F.col("updated_at").alias("ts"), sector_exchange_struct("updated")
    )
    change_days = versions.select(
        "symbol", trade_date, F.lit(True).alias("changes")
    ).distinct()
    lookup_time = F.when(F.col("changes"), F.col("ts")).otherwise(
        local_midnight(F.col("trade_date"), zone)
    )
    tick_count, turnover = (
        F.sum(name).alias(name) for name in ("tick_count", "turnover")
    )
    trade_totals = materialize(
        join_skewed(
            trades.withColumn("trade_date", trade_date),
            change_days,
            ["symbol", "trade_date"],
            "left",
        )
        .withColumns(
            {"tick_count": F.lit(1), "turnover": F.col("price") * F.col("shares")}
        )
        .groupBy("symbol", "trade_date", lookup_time.alias("ts"))
        .agg(tick_count, turnover)
    )
    timeline = trade_totals.select("symbol", "ts").union(
        updates.select("symbol", "updated_at")
    )
    splitter = Cuts.drawn_from(timeline, F.unix_micros("ts"), tie=F.lit(0))
    trade_totals = splitter.with_chunk(trade_totals)
    versions = splitter.with_chunk(versions)
    return (
        ordered.as_of_join(trade_totals, versions, ["symbol"], "ts", F.col("chunk"))
        .groupBy("symbol", "trade_date", "updated")
        .agg(tick_count, turnover)
        .join(
            companies.select("symbol", sector_exchange_struct("original")),
            "symbol",
            "left",
        )
        .withColumn("placed", F.coalesce("updated", "original"))
        .groupBy("trade_date", "placed.sector", "placed.exchange")
        .agg(tick_count, F.count_distinct("symbol").alias("symbol_count"), turnover)
    )
