"""Test that sketch-based estimates stay within their documented error bounds."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pytest

from martwright.plans.audit.jobs import CATALOG_TABLES, SKEW_PRONE_COLUMNS
from martwright.plans.audit.queries import heavy_keys_approx, warehouse_catalog
from martwright.plans.churn.queries import premium_quantiles_approx
from martwright.plans.sessions.expected_sql import SESSION_SUMMARY
from martwright.plans.sessions.queries import rolling_active_users_approx
from martwright.sources.schemas import RAW_TABLES
from tests.comparing import connect_duckdb


@pytest.fixture(params=["odd_dir", "large_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def exact(data_dir):
    with connect_duckdb(data_dir) as connection:
        yield lambda sql: connection.sql(sql).fetchall()


def test_rolling_active_users(spark, data_dir, exact):
    users = dict(
        exact(f"SELECT ts::DATE, list(userid) FROM ({SESSION_SUMMARY}) GROUP BY 1")
    )
    result = rolling_active_users_approx(spark, data_dir).collect()
    assert {row.day: row.joined_rows for row in result} == {
        d: len(u) for d, u in users.items()
    }
    for row in result:
        for window_days in (1, 7, 30):
            active = {
                u
                for lag in range(window_days)
                for u in users.get(row.day - timedelta(lag), [])
            }
            assert row[f"users_{window_days}d"] == pytest.approx(
                len(active), rel=0.05, abs=2
            )


def test_heavy_hitters(spark, data_dir, exact):
    result = heavy_keys_approx(spark, data_dir).collect()
    for table, key in SKEW_PRONE_COLUMNS.items():
        counts = dict(
            exact(f"SELECT {key}::VARCHAR, count({key}) FROM {table} GROUP BY 1")
        )
        total = sum(counts.values())
        reported = {row.key_value: row for row in result if row.table_name == table}
        assert {
            value for value, count in counts.items() if count >= total / 100
        } <= set(reported)
        for value, row in reported.items():
            assert row.total_rows == total and counts[value] >= total / 200
            assert row.estimated_rows == pytest.approx(counts[value], abs=total / 200)


def test_premium_quantiles(spark, data_dir, exact):
    groups = dict(exact("""
            SELECT (state, churn = 1), list(curr_ann_amt ORDER BY curr_ann_amt)
            FROM autoinsurance_churn_staging WHERE churn IN (0, 1) AND isfinite(curr_ann_amt)
            GROUP BY 1"""))
    result = premium_quantiles_approx(spark, data_dir).collect()
    assert {row[:2]: row.n_rows for row in result} == {
        g: len(v) for g, v in groups.items()
    }
    for row in result:
        for percentile in (10, 50, 90, 99):
            ranks = 1 + np.flatnonzero(np.equal(groups[row[:2]], row[f"p{percentile}"]))
            assert (
                np.abs(ranks - percentile / 100 * row.n_rows).min()
                <= row.n_rows / 200 + 1
            )


def test_catalog_profiles_every_column(spark, data_dir, exact):
    range_sql_by_type = {
        "string": "NULL, NULL, NULL, NULL, max(length(v))",
        **dict.fromkeys(["bigint", "double"], "min(v), max(v), NULL, NULL, NULL"),
    }
    temporal_range_sql = "NULL, NULL, min(v)::TIMESTAMP, max(v)::TIMESTAMP, NULL"
    catalog = warehouse_catalog(spark, data_dir).collect()
    assert len(catalog) == sum(len(RAW_TABLES[table]) for table in CATALOG_TABLES)
    for table, name, position, data_type, *stats in catalog:
        approx_distinct = stats.pop(3)
        assert RAW_TABLES[table][position - 1].simpleString() == f"{name}:{data_type}"
        value_sql = (
            f"if(isfinite({name}), {name}, NULL)" if data_type == "double" else name
        )
        ((exact_distinct, *expected),) = exact(f"""
            SELECT count(DISTINCT v), count(*), count(*) - count({name}), count({name}) - count(v),
                   {range_sql_by_type.get(data_type, temporal_range_sql)}
            FROM (SELECT {name}, {value_sql} AS v FROM {table})""")
        assert stats == expected
        assert approx_distinct == pytest.approx(exact_distinct, rel=0.05, abs=2)


def test_catalog_includes_columns_of_empty_tables(spark, empty_dir):
    column_stats = {
        tuple(row)[4:] for row in warehouse_catalog(spark, empty_dir).collect()
    }
    assert column_stats == {(0, 0, 0, 0, *[None] * 5)}
