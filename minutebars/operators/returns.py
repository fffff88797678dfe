"""Daily returns and the market-wide metrics derived from them.

All operators work on one row per symbol and day, so a window partitioned by symbol or sector
contains at most one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minutebars.functions.numbers import correlation, is_non_constant
from minutebars.operators.rows import join_by_day, broadcast_join_by_day
from minutebars.session import materialize

_APPROX_PERCENTILE_ACCURACY = 10_000


def with_returns(daily_bars: DataFrame) -> DataFrame:
    """Compute each symbol's close-to-close daily return and its overnight and intraday components."""
    symbol_window = Window.partitionBy("symbol").orderBy("trade_date")
    previous_close = F.lag("close").over(symbol_window)
    return daily_bars.select(
        "symbol",
        "trade_date",
        F.lag("trade_date").over(symbol_window).alias("previous_date"),
        "close",
        (F.col("close") / previous_close - 1).alias("daily_return"),
        (F.col("open") / previous_close - 1).alias("overnight_return"),
        (F.col("close") / F.col("open") - 1).alias("intraday_return"),
    )


def get_non_null_returns(daily_bars: DataFrame) -> DataFrame:
    """Get the close and daily return for every day except each symbol's first."""
    returns = with_returns(daily_bars).filter(F.col("daily_return").isNotNull())
    return returns.select("symbol", "trade_date", "close", "daily_return")


def get_top_movers(returns: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each day's top gainers and losers. Tasks keep only their local top N before the shuffle."""
    daily_return = F.col("daily_return")
    rank_window = Window.partitionBy("trade_date", "side").orderBy(
        F.abs(daily_return).desc(), "symbol"
    )
    return (
        returns.filter(daily_return != 0)
        .withColumn("side", F.when(daily_return > 0, "gainer").otherwise("loser"))
        .withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= top_n)
        .select("trade_date", "side", "rank_no", "symbol", "close", daily_return)
    )


def compute_market_breadth(daily_bars: DataFrame) -> DataFrame:
    """Compute daily advancers, decliners, unchanged, new highs and lows, and the advance-decline line."""
    close = F.col("close")
    symbol_window = Window.partitionBy("symbol").orderBy("trade_date")
    preceding_window = symbol_window.rowsBetween(Window.unboundedPreceding, -1)
    flags = {
        "advancers": close > F.lag(close).over(symbol_window),
        "decliners": close < F.lag(close).over(symbol_window),
        "unchanged": close == F.lag(close).over(symbol_window),
        "new_highs": close > F.max(close).over(preceding_window),
        "new_lows": close < F.min(close).over(preceding_window),
    }
    # This window is unpartitioned, but its input is only one row per calendar day.
    advance_decline_line = F.sum(F.col("advancers") - F.col("decliners")).over(
        Window.orderBy("trade_date")
    )
    return (
        daily_bars.withColumns(flags)
        .groupBy("trade_date")
        .agg(*(F.count_if(name).alias(name) for name in flags))
        .withColumn("advance_decline_line", advance_decline_line)
    )


def compute_sector_index(
    returns: DataFrame, companies: DataFrame, base_level: float = 100.0
) -> DataFrame:
    """Compute an equal-weighted index per sector by compounding its members' mean daily return."""
    sectors = companies.select("symbol", "sector").filter(F.col("sector").isNotNull())
    sector_window = Window.partitionBy("sector").orderBy("trade_date")
    return (
        returns.join(sectors, "symbol")
        .groupBy("sector", "trade_date")
        .agg(
            F.count("*").alias("member_count"),
            F.avg("daily_return").alias("mean_return"),
        )
        .withColumn(
            "index_level",
            base_level * F.product(1 + F.col("mean_return")).over(sector_window),
        )
    )


def compute_market_returns(returns: DataFrame) -> DataFrame:
    """Compute the exact daily median return as ``market`` without shuffling a whole day to one task.

    Approximate percentiles give lower and upper bounds on the median. Clamping values to these
    bounds preserves the median and leaves under 0.1% of the distinct values to aggregate.
    """
    margin = 3 / _APPROX_PERCENTILE_ACCURACY
    bounds = F.percentile_approx(
        "daily_return", [0.5 - margin, 0.5 + margin], _APPROX_PERCENTILE_ACCURACY
    )
    daily_bounds = returns.groupBy("trade_date").agg(bounds.alias("bracket"))
    clamped = F.least(
        F.greatest("daily_return", F.col("bracket")[0]), F.col("bracket")[1]
    )
    return (
        broadcast_join_by_day(returns, daily_bounds, "trade_date")
        .groupBy("trade_date")
        .agg(F.median(clamped).alias("market"))
    )


def compute_betas(returns: DataFrame, min_days: int = 10) -> DataFrame:
    """Fit a least-squares regression of each symbol's returns on the market's median return."""
    returns = materialize(returns.select("symbol", "trade_date", "daily_return"))
    slope = F.try_divide(F.covar_pop("daily_return", "market"), F.var_pop("market"))
    beta = F.when(is_non_constant("market"), slope)
    return (
        broadcast_join_by_day(returns, compute_market_returns(returns), "trade_date")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("day_count"),
            beta.alias("beta"),
            (F.avg("daily_return") - beta * F.avg("market")).alias("alpha"),
            correlation("daily_return", "market").alias("correlation"),
        )
        .filter(F.col("day_count") >= min_days)
    )


def compute_watchlist_correlations(
    returns: DataFrame, watchlist: DataFrame, min_days: int = 20
) -> DataFrame:
    """Correlate every symbol with each watchlist symbol over the days on which both have a return.

    Each return joins to at most one row per watchlist symbol, so the cost is linear in market size.
    """
    returns = materialize(returns.select("symbol", "trade_date", "daily_return"))
    watchlist_returns = returns.join(
        watchlist, "symbol", "left_semi"
    ).withColumnsRenamed({"symbol": "watch_symbol", "daily_return": "watch_return"})
    return (
        join_by_day(returns, watchlist_returns, "trade_date")
        .filter(F.col("symbol") != F.col("watch_symbol"))
        .groupBy("watch_symbol", "symbol")
        .agg(
            F.count("*").alias("day_count"),
            correlation("daily_return", "watch_return").alias("correlation"),
        )
        .filter(F.col("day_count") >= min_days)
    )
