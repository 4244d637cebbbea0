"""A linear regression, pooled across all symbols, that predicts the next daily return."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.numbers import clamp
from martwright.operators.frames import single_row_df
from martwright.plans.market.bars import BAR_KEY
from martwright.plans.market.indicators import symbol_date_window, with_rsi, with_trend

# Each feature is an (indicator expression, lag in rows) pair.
FEATURES = [
    ("daily_price_return", 1),
    ("daily_price_return", 2),
    ("daily_price_return", 3),
    ("close / ma_5 - 1", 1),
    ("ma_5 / ma_20 - 1", 1),
    ("(rsi - 50) / 500", 1),
]

# Clip features and labels so that outliers from stock splits and bad ticks do not dominate the fit.
_MAX_ABS_VALUE = 0.1


def build_examples(bars: DataFrame) -> DataFrame:
    """Build one example per return between positive closes, lagging ``features`` to avoid leakage."""
    indicators = with_trend(with_rsi(bars.filter("close > 0")))
    features = [
        F.zeroifnull(F.lag(_clip(F.expr(indicator)), lag).over(symbol_date_window()))
        for indicator, lag in FEATURES
    ]
    return indicators.select(
        *BAR_KEY,
        F.col("daily_price_return").alias("actual_return"),
        F.array(*features).alias("features"),
    ).filter("actual_return IS NOT NULL")


def train(examples: DataFrame) -> LinearRegressionModel:
    """Fit a ridge regression in one pass over the examples.

    An all-zero example acts as a prior, so the model predicts a zero return if the input is empty.
    """
    labelled_examples = examples.select(
        _clip(F.col("actual_return")).alias("label"), "features"
    )
    prior = single_row_df(
        examples.sparkSession, F.lit(0.0), F.lit([0.0] * len(FEATURES))
    )
    return LinearRegression(solver="normal", regParam=1e-3).fit(
        _with_feature_vector(labelled_examples.union(prior))
    )


def predict(model: LinearRegressionModel, examples: DataFrame) -> DataFrame:
    """Return the ``actual_return`` and ``predicted_return`` for each example.

    Predictions are rounded to 12 decimals, as later digits depend on training task completion order.
    """
    return model.transform(_with_feature_vector(examples)).selectExpr(
        *BAR_KEY, "actual_return", "round(prediction, 12) AS predicted_return"
    )


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the model RMSE, zero-baseline RMSE and actual/predicted correlation."""
    return predictions.selectExpr(
        "count(*) AS n_returns",
        "sqrt(avg(power(actual_return - predicted_return, 2))) AS rmse",
        "sqrt(avg(power(actual_return, 2))) AS zero_rmse",
        """try_divide(covar_pop(actual_return, predicted_return),
                      stddev_pop(actual_return) * stddev_pop(predicted_return)) AS correlation""",
    )


def _clip(value: Column) -> Column:
    return clamp(value, -_MAX_ABS_VALUE, _MAX_ABS_VALUE)


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("features"))
