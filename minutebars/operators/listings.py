"""Extract symbols and company names from stored listing pages and detect changes across fetches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutebars.functions import markup
from minutebars.market import LISTING_TABLE_CLASS, SYMBOL_SUFFIX
from minutebars.operators.cuts import Cuts
from minutebars.operators.graph import symbol_groups
from minutebars.operators.ordered import with_previous_value
from minutebars.operators.rows import evaluate_once, latest_per_key, join_skewed
from minutebars.session import materialize

# Cell indices of the company name and the ticker within a table row.
NAME_CELL = 0
TICKER_CELL = 2

_FETCH_ORDER = ("fetched_at", "page_id")


def table_rows(
    pages: DataFrame,
    table_class: str = LISTING_TABLE_CLASS,
    positions: Sequence[int] | None = None,
) -> DataFrame:
    """Extract the ``cells`` of every row in each page's company table, skipping the header.

    ``row_no`` starts at 1. All page columns except ``html`` pass through. Pages without the table
    produce no rows, and no page raises an error. ``positions`` selects a subset of the cells.
    """
    page_columns = [name for name in pages.columns if name != "html"]
    rows = markup.extract_table_rows(
        markup.extract_first_table(F.col("html"), table_class)
    )
    return (
        pages.filter(F.col("html").contains(table_class))
        .select(*page_columns, F.posexplode(rows).alias("row_no", "row"))
        .filter(F.col("row_no") > 0)
        .select(
            *page_columns,
            "row_no",
            markup.extract_cell_texts(F.col("row"), positions).alias("cells"),
        )
    )


def extract_listed_symbols(
    pages: DataFrame,
    table_class: str = LISTING_TABLE_CLASS,
    suffix: str = SYMBOL_SUFFIX,
) -> DataFrame:
    """Extract ``symbol`` and ``name`` from every table row with a ticker, keeping duplicates."""
    rows = table_rows(pages, table_class, [TICKER_CELL, NAME_CELL])
    ticker, name = (markup.strip_whitespace(F.col("cells")[index]) for index in (0, 1))
    stripped = rows.withColumns({"symbol": ticker, "name": name})
    return (
        evaluate_once(stripped.drop("cells"))
        .filter(F.col("symbol") != "")
        .withColumn("symbol", F.concat("symbol", F.lit(suffix)))
    )


def get_latest_company_names(listings: DataFrame) -> DataFrame:
    """Return the symbols on each URL's latest non-empty page, with their minimum non-empty name."""
    listings = materialize(listings.select("url", *_FETCH_ORDER, "symbol", "name"))
    latest_pages = latest_per_key(
        listings.select("url", *_FETCH_ORDER), ["url"], _FETCH_ORDER
    )
    return (
        listings.join(latest_pages, "page_id", "left_semi")
        .groupBy("symbol")
        .agg(F.min(F.nullif("name", F.lit(""))).alias("name"))
    )


def detect_listing_changes(listings: DataFrame) -> DataFrame:
    """Return the symbols added, removed or renamed since the previous fetch of the same URL.

    Pages are ordered using only their metadata. Each page's rows are then compared only with those
    of the next page, so the work per task does not grow with a URL's history.
    """
    entries = materialize(
        listings.groupBy("url", *_FETCH_ORDER, "symbol").agg(
            F.min("name").alias("name")
        )
    )
    splitter = Cuts.drawn_from(
        entries, F.unix_micros("fetched_at"), F.col("page_id"), key="url"
    )
    page_pairs = with_previous_value(
        splitter.with_chunk(entries.select("url", *_FETCH_ORDER).distinct()),
        keys=["url"],
        order=_FETCH_ORDER,
        chunk=F.col("chunk"),
        value=F.col("page_id"),
    ).filter(F.col("previous").isNotNull())
    paired_entries = page_pairs.select(
        *_FETCH_ORDER, F.explode(F.array("previous", "page_id")).alias("source")
    ).join(entries.select(F.col("page_id").alias("source"), "symbol", "name"), "source")

    is_current_page = F.col("source") == F.col("page_id")
    old_name = F.col("old_name")
    new_name = F.col("new_name")
    change_type = (
        F.when(old_name.isNull(), "added")
        .when(new_name.isNull(), "removed")
        .otherwise("renamed")
    )
    return (
        paired_entries.groupBy("page_id", "symbol", "fetched_at")
        .agg(
            F.min(F.when(~is_current_page, F.col("name"))).alias("old_name"),
            F.min(F.when(is_current_page, F.col("name"))).alias("new_name"),
        )
        .filter(~old_name.eqNullSafe(new_name))
        .select(
            "page_id",
            "symbol",
            "fetched_at",
            change_type.alias("change_type"),
            old_name,
            new_name,
        )
    )


def group_symbols_by_company(listings: DataFrame) -> DataFrame:
    """Group symbols that are transitively connected by shared company names.

    Each symbol is linked only to the minimum symbol with the same name. This gives the same
    components as linking every pair, with one edge per row regardless of how common the name is.
    """
    symbol_names = materialize(listings.select("symbol", "name").distinct())
    named = symbol_names.filter(F.col("name") != "")
    min_symbols = named.groupBy("name").agg(F.min("symbol").alias("left"))
    edges = join_skewed(named, min_symbols, ["name"]).select(
        "left", F.col("symbol").alias("right")
    )
    return symbol_groups(symbol_names.select("symbol").distinct(), edges)
