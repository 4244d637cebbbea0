"""Test that jobs that train models, partition data or iterate can handle empty input."""

from __future__ import annotations

import pytest

from martwright.catalog import QUERIES


@pytest.mark.parametrize(
    "name",
    [
        "article_search_build",
        "channel_transitions",
        "churn_hotspots",
        "churn_nearest_intersection",
        "churn_propensity",
        "forecast_pooled_model",
        "related_articles",
        "session_csv_load",
        "stream_bar_upsert",
        "vector_cells",
    ],
)
def test_empty_input_returns_empty_result(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
