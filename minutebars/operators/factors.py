"""Extract the leading common factor from daily returns.

The symbol-by-day matrix stays partitioned by symbol. Only a few vectors with one entry per day are
collected to the driver, and their size is bounded regardless of the number of symbols.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutebars.functions.matrices import collect_daily_series, series_matrix
from minutebars.session import materialize, register_module_by_value

register_module_by_value(__name__)

MAX_BASIS_CELLS = 250_000
_TOLERANCE = 1e-10
_MAX_PASSES = 500


def _normalize_rows(batch: pa.RecordBatch, days: np.ndarray) -> np.ndarray:
    matrix = series_matrix(batch["series"], days, 0.0)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _gram_matrix_product(
    series_df: DataFrame, days: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute ``A.T @ A @ basis`` for row-normalized ``A`` by summing per-partition products."""

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros_like(basis)
        for batch in batches:
            matrix = _normalize_rows(batch, days)
            product += matrix.T @ (matrix @ basis)
        yield pa.record_batch(
            {"cell": np.arange(product.size), "value": product.ravel()}
        )

    partial_sums = series_df.mapInArrow(multiply_partition, "cell long, value double")
    cells = (
        partial_sums.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    return cells["value"].to_numpy().reshape(basis.shape)


def _leading_eigenpair(
    series_df: DataFrame, days: np.ndarray, width: int
) -> tuple[float, np.ndarray]:
    """Return the squared leading singular value and its right singular vector.

    Uses subspace iteration. If ``width`` equals the number of days, the basis spans the whole space
    and the first iteration is exact.
    """
    product = np.random.default_rng(0).standard_normal((len(days), width))
    for _ in range(_MAX_PASSES):
        basis = np.linalg.qr(product).Q
        product = _gram_matrix_product(series_df, days, basis)
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
        top_value = eigenvalues[-1]
        top_vector = basis @ eigenvectors[:, -1]
        if (
            np.linalg.norm(product @ eigenvectors[:, -1] - top_value * top_vector)
            <= _TOLERANCE * top_value
        ):
            return float(top_value), top_vector
    raise RuntimeError(f"the leading factor did not settle in {_MAX_PASSES} passes")


def leading_factor(
    returns: DataFrame, min_days: int = 20, max_basis_cells: int = MAX_BASIS_CELLS
) -> DataFrame:
    """Return each symbol's loading on the leading factor and the share of variation it explains.

    Each symbol's log returns are L2-normalized so that volatile symbols do not dominate.
    """
    series_df = materialize(
        returns.groupBy("symbol")
        .agg(collect_daily_series(F.log1p("daily_return")).alias("series"))
        .filter(
            (F.size("series") >= min_days)
            & F.exists("series", lambda p: p["value"] != 0)
        )
    )
    calendar = (
        series_df.select(F.explode("series.day").alias("day")).distinct().toArrow()
    )
    days = np.sort(calendar["day"].to_numpy())
    if len(days) == 0:
        return series_df.select(
            "symbol", *(F.lit(0.0).alias(n) for n in ("loading", "explained_share"))
        )
    width = min(len(days), max(2, max_basis_cells // len(days)))
    eigenvalue, eigenvector = _leading_eigenpair(series_df, days, width)

    def compute_loadings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            loading = _normalize_rows(batch, days) @ eigenvector / np.sqrt(eigenvalue)
            yield pa.record_batch({"symbol": batch["symbol"], "loading": loading})

    loadings = series_df.mapInArrow(compute_loadings, "symbol string, loading double")
    loading_sum, symbol_count = loadings.agg(F.sum("loading"), F.count("*")).first()
    return loadings.withColumns(
        {
            "loading": F.col("loading") * (1 if loading_sum >= 0 else -1),
            "explained_share": F.lit(eigenvalue / symbol_count),
        }
    )
