"""Test idempotency of the insurance jobs and accuracy of the churn propensity model."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from martwright.plans.churn import extracts, jobs, propensity, queries
from martwright.plans.churn.staging import Staged
from martwright.sources.tables import filter_loaded_between, read_source
from martwright.streaming.queries import stream_churn_counts
from tests.comparing import assert_matches_sql, assert_rows, collect_sorted_rows
from tests.odd_tables import write_tables


def test_rerun_completes_build_interrupted_after_fact_table(spark, warehouse, odd_dir):
    staging = Staged.from_folder(spark, odd_dir)
    facts = collect_sorted_rows(
        jobs.build_star_schema(warehouse, staging)["fact_churn"]
    )
    models = jobs.build_marts(warehouse, staging)
    assert_rows(models["fact_churn"], facts)
    totals = (
        models["churn_metrics"].groupBy("category").agg(F.sum("churn_count")).collect()
    )
    assert [total for _, total in totals] == [len(facts)] * 5
    assert not any(
        "social_security_number" in model.columns for model in models.values()
    )
    assert spark.table("int_customer_enriched").count() > 0


def test_late_arrival_merges_are_order_independent_and_idempotent(
    spark, warehouse, odd_dir
):
    staging = Staged.from_folder(spark, odd_dir)
    cutoff = date(2025, 1, 1)
    raw_df = staging.raw("termination")
    for start, end in [(cutoff, None), (None, cutoff), (None, cutoff)]:
        fact_df = jobs.merge_late_arrivals(
            warehouse, staging, filter_loaded_between(raw_df, start, end)
        )
    null_key_df = raw_df.where("individual_id IS NULL OR acct_suspd_date IS NULL")
    assert_rows(
        warehouse.read("quarantine.unkeyed_terminations"),
        collect_sorted_rows(null_key_df),
    )
    assert_rows(
        fact_df, collect_sorted_rows(queries.fact_churn_late_merge(spark, odd_dir))
    )


def test_duplicate_join_keys_are_counted_without_row_explosion(spark, tmp_path):
    churn_date = date(2025, 3, 9)
    customer = {"individual_id": 1}
    policies = [
        customer | {"address_id": 7, "age_in_years": 30.0 + n % 10} for n in range(1000)
    ]
    tables = {
        "termination_staging": [
            customer | {"acct_suspd_date": churn_date, "loaded_on": churn_date}
        ]
        * 1000,
        "customer_staging": policies,
        "demographic_staging": [customer] * 1000,
        "autoinsurance_churn_staging": [customer | {"churn": 1.0}, customer] * 500,
        "address_staging": [
            {"address_id": 7, "state": state} for state in (None, "B", "A", "A")
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    rows_per_address = 1000**4
    assert_rows(
        extracts.churn_metrics(spark, data_dir),
        [
            ("monthly", "2025-03-01", 4 * rows_per_address),
            ("by_state", "A", 2 * rows_per_address),
            ("by_state", "B", rows_per_address),
            ("by_state", None, rows_per_address),
            ("by_age", "25-34", 2 * rows_per_address),
            ("by_age", "35-44", 2 * rows_per_address),
            ("by_tenure", "25+ months", 4 * rows_per_address),
            ("by_premium", "$3,000+", 4 * rows_per_address),
        ],
    )
    expected_row = (1, churn_date, None, "A", None, 30.0, None, None, 1.0, churn_date)
    assert_rows(queries.fact_churn_late_merge(spark, data_dir), [expected_row])
    assert_rows(stream_churn_counts(spark, data_dir), [(date(2025, 3, 1), "A", 1)])


def test_propensity_auc_and_calibration_on_held_out_customers(spark, large_sample_dir):
    scores = queries.churn_propensity(spark, large_sample_dir)
    held_out = scores.where("held_out AND churn IN (0, 1)").toPandas()
    churned_scores, retained_scores = (
        held_out.probability[held_out.churn == c].to_numpy() for c in (1, 0)
    )
    auc = (churned_scores[:, None] > retained_scores).mean()
    assert len(held_out) >= 2000 and auc >= 0.65
    assert held_out.probability.mean() == pytest.approx(held_out.churn.mean(), abs=0.03)
    assert propensity.quality(scores).first().auc == pytest.approx(auc, abs=1e-3)


def test_propensity_scores_edge_case_rows_and_ignores_held_out_labels(spark, odd_dir):
    labelled_df = propensity.prepare_labelled_data(
        read_source(spark, odd_dir, "autoinsurance_churn_staging")
    )
    flipped_df = labelled_df.withColumn(
        "churn", F.expr("if(held_out, 1 - churn, churn)")
    )
    scores, retrained_scores = (
        propensity.score(propensity.train(df), labelled_df)
        for df in (labelled_df, flipped_df)
    )
    assert "acct_suspd_date" not in labelled_df.columns
    assert all(0 <= row.probability <= 1 for row in scores.collect())
    assert_rows(retrained_scores, collect_sorted_rows(scores))


def test_propensity_scores_exactly_the_customers_with_one_distinct_row(spark, odd_dir):
    reference_sql = """
        SELECT individual_id, individual_id % 5 = 0 AS held_out, churn
        FROM (SELECT DISTINCT * FROM autoinsurance_churn_staging) WHERE individual_id IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY individual_id) = 1"""
    scores = queries.churn_propensity(spark, odd_dir)
    assert_matches_sql(scores.drop("probability"), reference_sql, odd_dir)
