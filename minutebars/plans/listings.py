"""Jobs that parse listing pages and maintain the company dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutebars.market import LISTING_TABLE_CLASS, SYMBOL_SUFFIX
from minutebars.operators import companies, listings
from minutebars.schemas import COMPANY, TIMESTAMP, LONG, struct
from minutebars.session import get_job_dir
from minutebars.sources.landed import read_table
from minutebars.sources.layout import TableLayout
from minutebars.sources.tables import Table, save
from minutebars.sources.warehouse import COMPANIES, KEYED_LAYOUTS

VERSIONED_COMPANIES = TableLayout(
    struct(COMPANY, updated_at=TIMESTAMP, update_id=LONG),
    key=["symbol"],
    version=["updated_at", "update_id"],
    hidden=["update_id"],
)


def extract_listing_rows(
    spark: SparkSession, data_dir: str, table_class: str = LISTING_TABLE_CLASS
) -> DataFrame:
    """Extract the cells of the company table from every stored page.

    Returns one row per non-header table row, with the raw cell text. Pages without the table
    produce no rows.
    """
    pages = read_table(spark, data_dir, "listing_pages").select("page_id", "html")
    return listings.table_rows(pages, table_class)


def refresh_symbol_list(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table_class: str = LISTING_TABLE_CLASS,
    suffix: str = SYMBOL_SUFFIX,
) -> DataFrame:
    """Scrape the stored pages and overwrite the table of symbols to poll.

    Returns one row per table row with a ticker, so symbols can repeat across pages. Malformed pages
    and rows with too few cells are skipped.
    """
    pages = read_table(spark, data_dir, "listing_pages").select("page_id", "html")
    symbols = listings.extract_listed_symbols(pages, table_class, suffix)
    return save(symbols, f"{get_job_dir(spark, out_dir)}/symbols")


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect new listings, delistings and renames between successive fetches of each page.

    A fetch with no companies, such as an error page, is ignored rather than treated as a mass
    delisting.
    """
    return listings.detect_listing_changes(
        listings.extract_listed_symbols(read_table(spark, data_dir, "listing_pages"))
    )


def company_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols by company, following renames and ticker changes transitively.

    Two symbols are linked if they were ever listed under the same name. Join on ``group_symbol``
    to combine their histories.
    """
    pages = read_table(spark, data_dir, "listing_pages").select("html")
    return listings.group_symbols_by_company(listings.extract_listed_symbols(pages))


def merge_listing_into_stock_info(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert newly listed symbols into the company dimension and update existing names.

    Only the latest page for each URL is used. Sector, industry and exchange are never changed, and
    ``merge_action`` records what this run did to each row.
    """
    job_dir = get_job_dir(spark, out_dir)
    dimension = Table(f"{job_dir}/{COMPANIES}", KEYED_LAYOUTS[COMPANIES])
    dimension.seed(read_table(spark, data_dir, "stock_info"))

    listed = listings.extract_listed_symbols(
        read_table(spark, data_dir, "listing_pages")
    )
    merged = companies.upsert_names(
        dimension.read(spark), listings.get_latest_company_names(listed)
    )
    merge_result = save(merged, f"{job_dir}/listing_merge")
    dimension.rewrite(merge_result)
    return dimension.read(spark).join(
        merge_result.select("symbol", "merge_action"), "symbol"
    )


def upsert_stock_info(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert possibly late or duplicate company updates, keeping the latest record per symbol.

    Each update is a full record, so its nulls overwrite existing values. Updates without a symbol
    are quarantined in a separate table.
    """
    job_dir = get_job_dir(spark, out_dir)
    dimension = Table(f"{job_dir}/current_stock_info", VERSIONED_COMPANIES)
    null_version = {
        "updated_at": F.lit(None).cast(TIMESTAMP),
        "update_id": F.lit(None).cast(LONG),
    }
    dimension.seed(read_table(spark, data_dir, "stock_info").withColumns(null_version))

    updates = read_table(spark, data_dir, "stock_info_updates")
    save(updates.filter(F.col("symbol").isNull()), f"{job_dir}/updates_without_symbol")
    dimension.upsert(updates.filter(F.col("symbol").isNotNull()))
    return dimension.read(spark)


def stock_info_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and save the SCD Type 2 history of the company dimension.

    Point-in-time reports join on the validity periods, which have no gaps or overlaps.
    """
    history = companies.build_scd2_history(
        read_table(spark, data_dir, "stock_info"),
        read_table(spark, data_dir, "stock_info_updates"),
    )
    return save(history, f"{get_job_dir(spark, out_dir)}/stock_info_history")
