"""Cross-symbol analytics jobs at the sector, exchange and market level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from minutebars.operators import comovement, companies, factors, reports, returns
from minutebars.plans.inputs import read_daily, read_returns, read_trades
from minutebars.session import get_job_dir
from minutebars.sources.landed import read_table
from minutebars.sources.tables import save


def sector_daily_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the dashboard's main report: trading activity by day, sector, country and currency."""
    summary = reports.summarize_sectors(
        read_daily(spark, data_dir),
        read_table(spark, data_dir, "stock_info"),
        read_table(spark, data_dir, "exchange_info"),
    )
    return save(summary, f"{get_job_dir(spark, out_dir)}/sector_daily_summary")


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each exchange's totals at every calendar level, from daily to all-time.

    ``grain`` identifies the level, and date parts below that level are null.
    """
    return reports.rollup_by_calendar(
        read_daily(spark, data_dir), read_table(spark, data_dir, "stock_info")
    )


def sector_turnover_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily turnover by each company's sector and exchange as of the trade time."""
    return companies.turnover_as_of(
        read_trades(spark, data_dir),
        read_table(spark, data_dir, "stock_info"),
        read_table(spark, data_dir, "stock_info_updates"),
    )


def top_movers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and losers for each day."""
    return returns.get_top_movers(read_returns(spark, data_dir))


def market_breadth_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily advancers, decliners, new highs and lows, and the advance-decline line."""
    return returns.compute_market_breadth(read_daily(spark, data_dir))


def sector_index_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-weighted, chain-linked daily price index for each sector."""
    return returns.compute_sector_index(
        read_returns(spark, data_dir), read_table(spark, data_dir, "stock_info")
    )


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's market beta from its daily returns.

    The market return is the daily median. Each symbol needs at least ten returns.
    """
    return returns.compute_betas(read_returns(spark, data_dir))


def watchlist_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate every symbol's returns with each watchlist symbol's, to find peers and hedges.

    Each pair needs returns on at least 20 overlapping days, and only overlapping days are used.
    """
    return returns.compute_watchlist_correlations(
        read_returns(spark, data_dir), read_table(spark, data_dir, "watchlist")
    )


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of correlated symbols within each industry.

    Two symbols are linked if their returns correlate above 0.75 over at least 15 overlapping days.
    """
    return comovement.comovement_groups(
        read_returns(spark, data_dir), read_table(spark, data_dir, "stock_info")
    )


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the leading common factor of daily returns and each symbol's loading on it."""
    return factors.leading_factor(read_returns(spark, data_dir))
