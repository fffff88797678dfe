"""Tests for the ML jobs: brute-force reference checks, holdout accuracy and label leakage."""

from __future__ import annotations

from datetime import date
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from minutebars.models import sectors
from minutebars.operators import factors
from minutebars.plans import markets
from minutebars.plans.inputs import read_daily, read_returns
from minutebars.schemas import STORED_BAR
from minutebars.sources.landed import read_table
from tests.builders import collect_sorted_tuples
from tests.compare import query

VOLUME_EXAMPLES_SQL = """
SELECT symbol, trade_date, ln(1 + volume) AS actual, lag(ln(1 + volume)) OVER in_order AS baseline
FROM daily_prices
WINDOW in_order AS (PARTITION BY symbol ORDER BY trade_date)
QUALIFY row_number() OVER in_order > 5 AND trade_date >= '2024-12-09'
"""
DIRECTION_EXAMPLES_SQL = """
SELECT this.symbol, this.date, next.close > this.close AS went_up
FROM sound_bars AS this
JOIN sound_bars AS next ON next.symbol = this.symbol AND next.date = this.date + INTERVAL 1 MINUTE
WHERE next.close <> this.close AND this.date >= '2024-12-09'
"""
HOURLY_PROFILES_SQL = """
SELECT symbol, [len([h FOR h IN hours IF h = wanted]) / len(hours) FOR wanted IN range(9, 17)]
FROM (SELECT symbol, list(hour(date)) AS hours FROM sound_bars
      WHERE hour(date) BETWEEN 9 AND 16 GROUP BY symbol HAVING count(*) >= 50)
"""
KNOWN_SECTORS_SQL = """
SELECT symbol, nullif(lower(trim(sector)), '') AS known_sector FROM stock_info
WHERE symbol IN (SELECT symbol FROM daily_prices GROUP BY symbol HAVING count(*) > 20)
"""
FACTOR_RETURNS_SQL = """
SELECT symbol, trade_date, ln(1 + daily_return) AS move FROM known_returns
WINDOW of_symbol AS (PARTITION BY symbol)
QUALIFY count(*) OVER of_symbol >= 20 AND bool_or(daily_return <> 0) OVER of_symbol
"""


def test_own_label_does_not_leak_into_sector_prediction(spark, market_dir):
    companies_df = read_table(spark, market_dir, "stock_info")
    is_target = F.col("symbol") == "QOVX.WA"

    def predict_with_label(label: str | None) -> list[tuple]:
        labels_df = companies_df.withColumn(
            "sector", F.when(is_target, label).otherwise(F.col("sector"))
        )
        predictions_df = sectors.infer_sectors(read_daily(spark, market_dir), labels_df)
        return collect_sorted_tuples(
            predictions_df.where(is_target), "predicted_sector"
        )

    [(baseline_prediction,)] = predict_with_label(None)
    for label in (baseline_prediction, "energy", "a sector of one"):
        assert predict_with_label(label) == [(baseline_prediction,)]


def assert_is_leading_singular_vector(loadings_df, data_dir: str) -> None:
    log_returns = query(FACTOR_RETURNS_SQL, data_dir).to_pandas()
    matrix = log_returns.pivot(
        index="symbol", columns="trade_date", values="move"
    ).fillna(0)
    u, singular_values, _ = np.linalg.svd(
        matrix.div(np.linalg.norm(matrix, axis=1), axis=0)
    )
    loadings_pdf = loadings_df.orderBy("symbol").toPandas()
    assert list(loadings_pdf.symbol) == list(matrix.index)
    np.testing.assert_allclose(
        loadings_pdf.loading, u[:, 0] * np.sign(u[:, 0].sum()), atol=1e-8
    )
    np.testing.assert_allclose(
        loadings_pdf.explained_share, singular_values[0] ** 2 / len(matrix)
    )


def test_factor_loadings_match_full_svd(spark, any_dir):
    assert_is_leading_singular_vector(
        markets.market_factor_loadings(spark, any_dir), any_dir
    )


def test_reduced_basis_converges_to_same_factor(spark, odd_dir):
    loadings_df = factors.leading_factor(
        read_returns(spark, odd_dir), max_basis_cells=200
    )
    assert_is_leading_singular_vector(loadings_df, odd_dir)
