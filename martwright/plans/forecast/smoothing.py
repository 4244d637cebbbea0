"""Simple exponential smoothing, tuned for each series."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.plans.forecast.series import MIN_POINTS, points
from martwright.session import register_pickle_by_value

register_pickle_by_value(__name__)

ALPHAS = tuple(step / 20 for step in range(1, 21))

# Relative tolerance for treating sums of squared errors as equal. Ties go to the smallest alpha.
_TIE_TOLERANCE = 1e-9


def tune_alpha(observations: DataFrame, alphas: Sequence[float] = ALPHAS) -> DataFrame:
    """Return each series' best ``alpha`` by one-step squared error, with ``forecast`` and ``rmse``.

    The recursion needs each series' full history, which is limited to one value per date. Spark
    would interpret it step by step; NumPy vectorizes it across all series and alphas in a batch.
    """

    @F.arrow_udf("alpha double, level double, errors double")
    def select_best_fit_udf(histories: pa.Array) -> pa.Array:
        return _select_best_fits(histories, np.sort(alphas).astype(np.float64))

    histories = (
        points(observations)
        .groupBy("series")
        .agg(
            F.count("*").alias("n_points"),
            F.expr("sort_array(collect_list(struct(ts, value))).value AS history"),
        )
        .filter(F.col("n_points") >= MIN_POINTS)
    )
    return histories.withColumn("best", select_best_fit_udf("history")).selectExpr(
        "series",
        "n_points",
        "best.alpha",
        "best.level AS forecast",
        "sqrt(best.errors / (n_points - 1)) AS rmse",
    )


def _select_best_fits(histories: pa.Array, alphas: np.ndarray) -> pa.Array:
    values = histories.flatten().to_numpy()
    lengths = histories.value_lengths().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    levels = np.repeat(values[offsets, None], len(alphas), axis=1)
    sse = np.zeros_like(levels)
    for step in range(1, lengths.max()):
        active_idx = np.flatnonzero(lengths > step)
        error = values[offsets[active_idx] + step, None] - levels[active_idx]
        levels[active_idx] += alphas * error
        sse[active_idx] += error * error

    best_alpha_idx = (
        sse <= sse.min(axis=1, keepdims=True) * (1 + _TIE_TOLERANCE)
    ).argmax(axis=1)
    best_fit_idx = np.arange(len(histories)), best_alpha_idx
    return pa.StructArray.from_arrays(
        [alphas[best_alpha_idx], levels[best_fit_idx], sse[best_fit_idx]],
        ["alpha", "level", "errors"],
    )
