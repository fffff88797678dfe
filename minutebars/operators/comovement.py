"""Group the symbols within an industry whose daily returns are correlated.

Each pair is correlated over its own overlapping days, which no index can answer exactly. Each
industry is therefore split into bounded-size blocks, and each pair of blocks (a tile) is compared
in its own task using a few matrix products. Instead of emitting all pairs, a task emits one edge
per symbol, linking it to its component within the tile. This distributes an industry of any size
evenly across the cluster.

Two optimizations prune most tiles without affecting the result. Identical series are deduplicated.
Then, after each block is compared with the first, symbols are reassigned to blocks by the
components found so far, so that comparisons within a component can be skipped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minutebars.functions.matrices import (
    collect_daily_series,
    series_days,
    series_matrix,
)
from minutebars.operators.graph import (
    connected_components,
    min_component_labels,
    symbol_groups,
)
from minutebars.operators.rows import join_skewed
from minutebars.session import materialize, register_module_by_value

register_module_by_value(__name__)

SYMBOLS_PER_BLOCK = 1_000

# A variance this small relative to the sum of squares is rounding error in a constant series.
_ROUNDING_TOLERANCE = 1e-12


def _correlation_mask(
    left: np.ndarray, right: np.ndarray, min_days: int, threshold: float
) -> np.ndarray:
    """Flag the correlated row pairs of ``left`` and ``right``, ignoring days missing in either."""
    x_mask = (~np.isnan(left)).astype(float)
    y_mask = (~np.isnan(right.T)).astype(float)
    x, y = np.nan_to_num(left), np.nan_to_num(right.T)
    num_days = x_mask @ y_mask
    x_sum = x @ y_mask
    y_sum = x_mask @ y
    x_squares = num_days * (x**2 @ y_mask)
    y_squares = num_days * (x_mask @ y**2)
    x_variance = x_squares - x_sum**2
    y_variance = y_squares - y_sum**2
    covariance = num_days * (x @ y) - x_sum * y_sum
    has_variance = (x_variance > _ROUNDING_TOLERANCE * x_squares) & (
        y_variance > _ROUNDING_TOLERANCE * y_squares
    )
    above_threshold = covariance > threshold * np.sqrt(np.abs(x_variance * y_variance))
    return (num_days >= min_days) & has_variance & above_threshold


def _compute_tile_edges(tile: pa.Table, min_days: int, threshold: float) -> pa.Table:
    """Link each symbol in a tile to the first symbol of its component in the correlation graph."""
    series = tile["series"].combine_chunks()
    matrix = series_matrix(series, series_days(series), np.nan)
    lower, upper = (
        np.flatnonzero(pc.equal(tile["block"], tile[side]))
        for side in ("lower", "upper")
    )
    rows, columns = np.nonzero(
        _correlation_mask(matrix[lower], matrix[upper], min_days, threshold)
    )
    roots = min_component_labels(lower[rows], upper[columns], len(tile))
    non_roots = np.flatnonzero(roots != np.arange(len(tile)))
    return pa.table(
        {
            "left": tile["symbol"].take(roots[non_roots]),
            "right": tile["symbol"].take(non_roots),
        }
    )


def comovement_groups(
    returns: DataFrame,
    companies: DataFrame,
    min_days: int = 15,
    threshold: float = 0.75,
    block_symbols: int = SYMBOLS_PER_BLOCK,
) -> DataFrame:
    """Group each industry's symbols into components linked by correlations above ``threshold``."""
    industries = companies.select("symbol", "industry").filter(
        F.col("industry").isNotNull()
    )
    daily_return = F.col("daily_return")
    has_variance = F.var_pop(daily_return) > _ROUNDING_TOLERANCE * F.avg(
        daily_return * daily_return
    )
    symbol_series = materialize(
        returns.groupBy("symbol")
        .agg(
            F.sort_array(collect_daily_series(daily_return)).alias("series"),
            has_variance.alias("varies"),
        )
        .filter(F.size("series") >= min_days)
        .join(industries, "symbol")
    )
    # Identical series have a correlation of 1, unless they are constant, where it is undefined.
    candidates = symbol_series.filter(F.col("varies") & F.lit(threshold < 1))
    deduplicated = candidates.groupBy("industry", "series").agg(
        F.min("symbol").alias("symbol")
    )
    representatives = materialize(deduplicated)
    duplicates = join_skewed(
        candidates,
        representatives.withColumnRenamed("symbol", "left"),
        ["industry", "series"],
    )

    def compute_edges(tiles: DataFrame) -> DataFrame:
        return tiles.groupBy("industry", "lower", "upper").applyInArrow(
            lambda tile: _compute_tile_edges(tile, min_days, threshold),
            "left string, right string",
        )

    block_counts = representatives.groupBy("industry").agg(
        F.ceil(F.count("*") / block_symbols).alias("blocks")
    )
    bucketed = join_skewed(representatives, block_counts, ["industry"])
    bucketed = bucketed.withColumn("block", F.pmod(F.xxhash64("symbol"), "blocks"))
    initial_edges = materialize(compute_edges(_build_initial_tiles(bucketed)))
    remaining = bucketed.filter(F.col("blocks") > 1).drop("block", "blocks")
    edges = duplicates.select("left", F.col("symbol").alias("right")).union(
        initial_edges
    )
    if not remaining.isEmpty():
        components = materialize(
            connected_components(remaining, initial_edges, "symbol")
        )
        edges = edges.union(
            compute_edges(build_remaining_tiles(components, block_symbols))
        )
    return symbol_groups(symbol_series.select("symbol", "industry"), edges)


def _replicate_to_tiles(symbols: DataFrame, partner_blocks: Column) -> DataFrame:
    """Replicate each symbol to the tiles pairing its ``block`` with each of ``partner_blocks``."""
    tile_key = {
        "lower": F.least("block", "partner"),
        "upper": F.greatest("block", "partner"),
    }
    replicated = symbols.withColumn("partner", F.explode(partner_blocks)).withColumns(
        tile_key
    )
    return replicated.select("industry", "lower", "upper", "block", "symbol", "series")


def _all_block_ids() -> Column:
    return F.sequence(F.lit(0), F.col("blocks") - 1)


def _build_initial_tiles(bucketed: DataFrame) -> DataFrame:
    """Pair every block with block 0, which is a random sample and so finds all large components."""
    return _replicate_to_tiles(
        bucketed,
        F.when(F.col("block") == 0, _all_block_ids()).otherwise(F.array(F.lit(0))),
    )


def build_remaining_tiles(components: DataFrame, block_symbols: int) -> DataFrame:
    """Build tiles covering every pair of symbols in an industry that do not share a ``component``.

    A component large enough to fill a block gets a dedicated range of blocks, which are not
    compared with each other.
    """
    component_sizes = components.groupBy("industry", "component").count()
    large_component_id = F.when(F.col("count") >= block_symbols, F.col("component"))
    grouped = join_skewed(
        components, component_sizes, ["industry", "component"]
    ).withColumn("shelf", F.array(large_component_id))
    industry_window = Window.partitionBy("industry")
    block_ranges = (
        grouped.groupBy("industry", "shelf")
        .agg(F.ceil(F.count("*") / block_symbols).alias("own"))
        .withColumn(
            "first", F.sum("own").over(industry_window.orderBy("shelf")) - F.col("own")
        )
        .withColumn("blocks", F.sum("own").over(industry_window))
    )
    with_ranges = join_skewed(grouped, block_ranges, ["industry", "shelf"])
    start = F.col("first")
    end = F.col("first") + F.col("own")
    is_shared_range = F.col("shelf")[0].isNull()
    partner_blocks = F.filter(
        _all_block_ids(),
        lambda block_id: is_shared_range | (block_id < start) | (block_id >= end),
    )
    block = start + F.pmod(F.xxhash64("symbol"), "own")
    return _replicate_to_tiles(with_ranges.withColumn("block", block), partner_blocks)
