"""Infer a company's sector by comparing its daily returns with those of other companies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minutebars.operators.rows import join_by_day
from minutebars.session import materialize

# Daily log returns are clipped to the first limit. Those beyond the second are splits or errors.
RETURN_CLIP_LIMIT = 0.05
MAX_PLAUSIBLE_RETURN = 0.3

# Returns are quantized to this many integer steps per RMS return, so that their sums are exact.
_QUANTIZATION_STEPS = 1_000
# Sentinel for each symbol's first day, which has no return. It joins every symbol to every sector.
_ANY_DAY = -(2**31)


def compute_scaled_returns(daily: DataFrame, min_days: int) -> DataFrame:
    """Compute RMS-normalized daily log returns for each symbol with at least ``min_days`` days."""
    symbol_window = Window.partitionBy("symbol")
    log_return = F.log("close") - F.lag(F.log("close")).over(
        symbol_window.orderBy("trade_date")
    )
    daily_return = F.col("move")
    clipped = F.signum(daily_return) * F.least(
        F.abs(daily_return), F.lit(RETURN_CLIP_LIMIT)
    )
    scaled = F.try_divide(
        _QUANTIZATION_STEPS * clipped,
        F.sqrt(F.avg(clipped * clipped).over(symbol_window)),
    )
    return (
        daily.withColumns(
            {"move": log_return, "day_count": F.count("*").over(symbol_window)}
        )
        .filter(F.col("day_count") >= min_days)
        .filter(daily_return.isNull() | (F.abs(daily_return) < MAX_PLAUSIBLE_RETURN))
        .select(
            "symbol",
            F.when(daily_return.isNull(), _ANY_DAY)
            .otherwise(F.unix_date("trade_date"))
            .alias("day"),
            F.coalesce(scaled.cast("long"), F.lit(0)).alias("move"),
        )
    )


def infer_sectors(
    daily: DataFrame, companies: DataFrame, min_days: int = 21
) -> DataFrame:
    """Assign each company the sector whose mean daily returns are closest to its own.

    This is a nearest-centroid classifier with exact leave-one-out: a symbol's returns are
    subtracted from its sector's totals, so its label never leaks into its prediction. A prediction
    that differs from the known sector suggests that the record should be reviewed.
    """
    known_sector = F.nullif(F.lower(F.trim("sector")), F.lit("")).alias("known_sector")
    labels = companies.select("symbol", known_sector)
    returns = materialize(
        compute_scaled_returns(daily, min_days).join(labels, "symbol")
    )
    sector_totals = (
        returns.dropna(subset="known_sector")
        .groupBy("day", F.col("known_sector").alias("sector"))
        .agg(F.sum("move").alias("total"), F.count("*").alias("members"))
    )
    is_own_sector = F.col("sector").eqNullSafe(F.col("known_sector")).cast("long")
    peer_count = F.col("members") - is_own_sector
    # Shrink the centroid with a pseudo-observation at zero to avoid overfitting very small sectors.
    centroid = (F.col("total") - is_own_sector * F.col("move")) / (peer_count + 1)
    excess_distance = F.sum(centroid * (centroid - 2 * F.col("move")))
    candidate = F.when(
        F.max(peer_count) > 0, F.struct(excess_distance.alias("distance"), "sector")
    )
    return (
        join_by_day(returns, sector_totals, "day", "left")
        .groupBy("symbol", "known_sector", "sector")
        .agg(candidate.alias("candidate"))
        .groupBy("symbol", "known_sector")
        .agg(F.min("candidate")["sector"].alias("predicted_sector"))
    )
