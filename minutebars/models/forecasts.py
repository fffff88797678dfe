"""Forecasting models trained and scored on a chronological train/test split."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from minutebars.functions.clock import MICROS_PER_MINUTE
from minutebars.operators.bars import trade_date
from minutebars.operators.ordered import with_range_window
from minutebars.session import materialize

RECENT_DAYS = 5
# A large one-minute log return. Features saturate beyond this value, so a mistyped price
# has no more influence than a sharp real move.
LARGE_MOVE = 0.003
_RIDGE_REG_PARAM = 1e-3


def _prepare_training_data(examples: DataFrame, label_col: str) -> DataFrame:
    return examples.select(
        array_to_vector("features").alias("features"),
        F.col(label_col).cast("double").alias("label"),
    )


def _linear_score(model: LinearRegressionModel | LogisticRegressionModel) -> Column:
    """Return the dot product of the model's coefficients and ``features``, plus the intercept.

    Unlike ``transform``, this stays in generated code and does not serialize the training summary.
    """
    weights = enumerate(model.coefficients.toArray().tolist())
    return (
        sum(weight * F.col("features")[index] for index, weight in weights)
        + model.intercept
    )


def build_volume_examples(daily: DataFrame) -> DataFrame:
    """Return each day's log volume, with ``features`` built only from the symbol's earlier days.

    Volume reverts to a per-symbol mean, so the features are trailing averages over three horizons.
    The bar count distinguishes a busy day from a quiet one with a single block trade.
    """
    window = Window.partitionBy("symbol").orderBy("trade_date")
    log_volume = F.log1p("volume")
    trailing_averages = (
        F.avg(value).over(window.rowsBetween(frame_start, -1))
        for value in (log_volume, F.log("bar_count"))
        for frame_start in (-1, -RECENT_DAYS, Window.unboundedPreceding)
    )
    return (
        daily.select(
            "symbol",
            "trade_date",
            log_volume.alias("actual"),
            F.lag(log_volume).over(window).alias("baseline"),
            F.array(*trailing_averages).alias("features"),
            F.row_number().over(window).alias("day_no"),
        )
        .filter(F.col("day_no") > RECENT_DAYS)
        .drop("day_no")
    )


def forecast_volume(daily: DataFrame, cutoff: date) -> DataFrame:
    """Fit a ridge regression on the days before ``cutoff`` and forecast the remaining days."""
    examples = materialize(build_volume_examples(daily))
    train_df = examples.filter(F.col("trade_date") < cutoff)
    predicted = F.col("baseline")
    if not train_df.isEmpty():
        model = LinearRegression(regParam=_RIDGE_REG_PARAM).fit(
            _prepare_training_data(train_df, "actual")
        )
        predicted = _linear_score(model)
    test_df = examples.filter(F.col("trade_date") >= cutoff)
    return test_df.withColumn("predicted", predicted).drop("features")


def build_direction_examples(bars: DataFrame) -> DataFrame:
    """Label bars whose close differs from the next minute's, with ``features`` free of look-ahead.

    To capture bid-ask bounce, the features describe the close relative to recent prices.
    """

    def neighboring_closes(window: WindowSpec) -> dict[str, Column]:
        offsets = {"next": 1, "one_before": -1, "two_before": -2}
        return {
            name: F.max("close").over(
                window.rangeBetween(*[offset * MICROS_PER_MINUTE] * 2)
            )
            for name, offset in offsets.items()
        }

    def scaled_return(start_col: str, end_col: str) -> Column:
        return F.tanh((F.log(end_col) - F.log(start_col)) / LARGE_MOVE)

    close = F.col("close")
    high = F.col("high")
    low = F.col("low")
    features = [
        scaled_return("open", "close"),
        scaled_return("one_before", "close"),
        scaled_return("two_before", "one_before"),
        F.try_divide(close - low, high - low) - 0.5,
    ]
    return (
        with_range_window(
            bars, ["symbol"], "date", neighboring_closes, before=2, after=1
        )
        .filter(F.col("next") != close)
        .select(
            "symbol",
            "date",
            (F.col("next") > close).alias("went_up"),
            F.array(*(F.coalesce(feature, F.lit(0.0)) for feature in features)).alias(
                "features"
            ),
        )
    )


def predict_direction(bars: DataFrame, cutoff: date) -> DataFrame:
    """Fit a logistic regression on the bars before ``cutoff`` and score the remaining bars."""
    examples = materialize(build_direction_examples(bars))
    train_df = examples.filter(trade_date() < cutoff)
    probability = F.lit(0.5)
    if not train_df.isEmpty():
        model = LogisticRegression(regParam=_RIDGE_REG_PARAM, tol=1e-4).fit(
            _prepare_training_data(train_df, "went_up")
        )
        probability = 1 / (1 + F.exp(-_linear_score(model)))
    test_df = examples.filter(trade_date() >= cutoff)
    return test_df.select(
        "symbol", "date", "went_up", probability.alias("probability_up")
    )
