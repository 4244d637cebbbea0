"""Logistic regression model for churn propensity.

The features exclude ids and the suspension date, which would leak the label.
"""

from __future__ import annotations

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.numbers import clamp, finite_or_null
from martwright.operators.frames import union_by_name
from martwright.plans.churn.marts import TENURE_BANDS
from martwright.scratch import cached

# Plausible range of each numeric feature. Values are clamped to it and log-scaled to [-1, 1].
NUMERIC_FEATURE_RANGES = {
    "curr_ann_amt": (200, 6000),
    "days_tenure": (30, 10_000),
    "age_in_years": (18, 100),
    "income": (10_000, 300_000),
    "length_of_residence": (1, 40),
}
BOOLEAN_FEATURES = ["has_children", "home_owner", "college_degree", "good_credit"]
CATEGORICAL_FEATURES = ["marital_status", "home_market_value", "state", "county"]

HOLDOUT_MODULUS = 5

_NUM_HASH_FEATURES = 256
_L2_PENALTY = 20.0


def prepare_labelled_data(extract: DataFrame) -> DataFrame:
    """Deduplicate the extract, drop customers with conflicting rows and add a ``held_out`` flag."""
    deduplicated = extract.filter("individual_id IS NOT NULL").distinct()
    agg_exprs = [
        F.first(name).alias(name)
        for name in (
            *NUMERIC_FEATURE_RANGES,
            *BOOLEAN_FEATURES,
            *CATEGORICAL_FEATURES,
            "churn",
        )
    ]
    customers = deduplicated.groupBy("individual_id").agg(
        F.count("*").alias("n_rows"), *agg_exprs
    )
    is_holdout = F.col("individual_id") % HOLDOUT_MODULUS == 0
    return (
        customers.filter("n_rows = 1").drop("n_rows").withColumn("held_out", is_holdout)
    )


def train(customers: DataFrame) -> GeneralizedLinearRegressionModel:
    """Fit the model on non-holdout rows labelled 0 or 1. Training takes only a few iterations.

    One synthetic row per class, with null inputs, acts as a prior so that fitting succeeds even if
    a class is absent. The total L2 penalty is fixed, so its effect shrinks as the data grows.
    """
    prior = customers.sparkSession.range(0, 2, numPartitions=1).selectExpr(
        "double(id) AS churn"
    )
    labelled = union_by_name(
        [customers.filter("NOT held_out AND churn IN (0, 1)"), prior]
    )
    with cached(_with_features(labelled).select("features", "churn")) as training_data:
        estimator = GeneralizedLinearRegression(
            family="binomial",
            labelCol="churn",
            regParam=_L2_PENALTY / training_data.count(),
            tol=1e-4,
        )
        return estimator.fit(training_data)


def score(model: GeneralizedLinearRegressionModel, customers: DataFrame) -> DataFrame:
    """Predict each customer's churn ``probability``, even if features or the label are missing.

    Results are rounded to nine decimals, as later digits depend on training task completion order.
    """
    scored = model.transform(_with_features(customers))
    probability = F.round("prediction", 9).alias("probability")
    return scored.select("individual_id", "held_out", "churn", probability)


def quality(scores: DataFrame) -> DataFrame:
    """Return one row of holdout metrics: ROC AUC, churn rate and mean probability.

    Probabilities are binned to four decimals, so the global window sorts at most 10,001 rows.
    """
    bins = (
        scores.filter("held_out AND churn IN (0, 1)")
        .groupBy(F.round("probability", 4).alias("chance"))
        .agg(F.expr("sum(churn) AS leavers"), F.expr("sum(1 - churn) AS stayers"))
    )
    negatives_below = (
        F.sum("stayers").over(Window.orderBy("chance")) - F.col("stayers") / 2
    )
    return bins.withColumn("outranked", negatives_below).selectExpr(
        "bigint(sum(leavers + stayers)) AS people",
        "try_divide(sum(leavers * outranked), sum(leavers) * sum(stayers)) AS auc",
        "sum(leavers) / sum(leavers + stayers) AS churn_rate",
        "sum(chance * (leavers + stayers)) / sum(leavers + stayers) AS mean_probability",
    )


def _with_features(customers: DataFrame) -> DataFrame:
    """Add the ``features`` vector. Missing numeric values are imputed as 0, the scaled midpoint."""
    numeric_features = {}
    for name, (low, high) in NUMERIC_FEATURE_RANGES.items():
        log_scaled = F.log(high / low, clamp(finite_or_null(name), low, high) / low)
        numeric_features[f"log_{name}"] = F.zeroifnull(2 * log_scaled - 1)
    for name in BOOLEAN_FEATURES:
        numeric_features[f"is_{name}"] = F.expr(
            f"CASE {name} WHEN 1 THEN 1 WHEN 0 THEN -1 ELSE 0 END"
        )
    inputs = customers.withColumns(
        numeric_features | {"tenure_band": TENURE_BANDS.label("days_tenure")}
    )
    hasher = FeatureHasher(
        inputCols=[*CATEGORICAL_FEATURES, "tenure_band"],
        outputCol="categories",
        numFeatures=_NUM_HASH_FEATURES,
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_features, "categories"], outputCol="features"
    )
    return assembler.transform(hasher.transform(inputs))
