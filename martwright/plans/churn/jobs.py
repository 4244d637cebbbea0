"""Jobs that load, build and validate the insurance warehouse."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.ml.regression import GeneralizedLinearRegressionModel
from pyspark.sql import DataFrame

from martwright.operators.checks import NotNull
from martwright.operators.frames import union_by_name, union_with_label
from martwright.operators.merge import has_non_null_key
from martwright.plans.churn import marts, propensity, staging
from martwright.plans.churn.marts import FACT_KEY
from martwright.plans.churn.staging import RAW_FEEDS, Staged
from martwright.plans.feeds.jobs import reload_feed
from martwright.reporting import log_summary
from martwright.session import run_concurrently
from martwright.sinks.audits import run_checks
from martwright.sinks.loads import incremental_load, replace_by_key
from martwright.sinks.table import Table, partition_by_month
from martwright.sinks.warehouse import Warehouse, register_temp_view

FACT_TABLE = "analytics.fact_churn"
PROPENSITY_MODEL = "models.churn_propensity"

DATA_QUALITY_CHECKS = [
    NotNull("stg_customer", "individual_id"),
    NotNull("stg_address", "address_id"),
    NotNull("stg_demographic", "individual_id"),
    NotNull("stg_termination", "individual_id"),
    NotNull("stg_autoinsurance_churn", "individual_id"),
    NotNull("int_customer_enriched", "individual_id"),
    NotNull("dim_customer", "individual_id"),
    NotNull("dim_address", "individual_id"),
    NotNull("fact_churn", "individual_id"),
    NotNull("fact_churn", "churn_date"),
]


def load_raw_tables(warehouse: Warehouse, landing_dir: str) -> DataFrame:
    """Reload the five raw tables concurrently from a landing directory and return load statistics.

    A failed load leaves its table unchanged and raises after the other loads have finished.
    """
    load_tasks = [
        partial(reload_feed, warehouse, landing_dir, feed) for feed in RAW_FEEDS
    ]
    return union_with_label(
        "feed", dict(zip(RAW_FEEDS, run_concurrently(warehouse.spark, *load_tasks)))
    )


def build_from_files(warehouse: Warehouse, landing_dir: str) -> Mapping[str, DataFrame]:
    """Load the CSV files, then build and validate the marts if all five loads succeed."""
    load_raw_tables(warehouse, landing_dir)
    return build_marts(warehouse, Staged(lambda feed: warehouse.read(f"raw.{feed}")))


def build_marts(warehouse: Warehouse, staged: Staged) -> Mapping[str, DataFrame]:
    """Build the star schema, publish the churn map and metrics, and run the data quality checks.

    Returns all models by name. The job is idempotent, including after an interrupted run.
    """
    models = build_star_schema(warehouse, staged)
    points = marts.churn_map(models["fact_churn"], models["dim_address"])
    metrics = marts.churn_metrics(models["fact_churn"])
    models["churn_map"], models["churn_metrics"] = run_concurrently(
        warehouse.spark,
        lambda: warehouse.publish("analytics.churn_map", points),
        lambda: warehouse.publish("analytics.churn_metrics", metrics),
    )
    run_model_checks(warehouse, models)
    return models


def build_star_schema(warehouse: Warehouse, staged: Staged) -> dict[str, DataFrame]:
    """Register the staging and enriched views, overwrite both dimensions and append new facts."""
    views = {
        **staged.by_name(),
        "int_customer_enriched": marts.customer_enriched(staged),
    }
    models = {name: register_temp_view(name, df) for name, df in views.items()}
    models["dim_customer"], models["dim_address"], models["fact_churn"] = (
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.publish(
                "analytics.dim_customer", marts.dim_customer(staged)
            ),
            lambda: warehouse.publish(
                "analytics.dim_address", marts.dim_address(staged)
            ),
            lambda: append_new_facts(warehouse, marts.fact_churn(staged)),
        )
    )
    return models


def run_model_checks(
    warehouse: Warehouse, models: Mapping[str, DataFrame]
) -> DataFrame:
    """Run the not-null checks, store the failing rows and return the failure counts."""
    return run_checks(warehouse, "churn", models, DATA_QUALITY_CHECKS)


def rebuild_fact(warehouse: Warehouse, staged: Staged) -> DataFrame:
    """Run a full refresh of the fact table."""
    facts = marts.fact_churn(staged)
    return _get_or_create_fact_table(warehouse, facts).overwrite(facts).read()


def append_new_facts(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    """Append rows after the ``churn_date`` high-water mark, or all rows on the first run."""
    return incremental_load(
        _get_or_create_fact_table(warehouse, facts), facts, "churn_date"
    ).read()


def merge_late_arrivals(
    warehouse: Warehouse, staged: Staged, batch: DataFrame
) -> DataFrame:
    """Upsert raw terminations into a fact table with one row per customer and churn date.

    ``batch`` must contain complete load dates. Unlike :func:`append_new_facts`, this keeps
    late-arriving rows. Only the affected monthly partitions are rewritten. Terminations with a
    null ID or date are quarantined by load date.
    """
    valid_df = staging.termination(batch, "loaded_on AS last_loaded_on").filter(
        has_non_null_key(FACT_KEY)
    )
    null_key_df = batch.filter(~has_non_null_key(["individual_id", "acct_suspd_date"]))
    facts = marts.build_deduplicated_facts(staged, valid_df)
    table = warehouse.table(f"{FACT_TABLE}_merged").create(
        facts.schema, partition_by_month("churn_date")
    )
    quarantine = warehouse.table("quarantine.unkeyed_terminations").create(batch.schema)

    def upsert_facts() -> None:
        partitions = table.partitions_of(valid_df)
        table.overwrite(
            marts.deduplicate_facts(union_by_name([table.read(partitions), facts])),
            partitions,
        )

    run_concurrently(
        warehouse.spark,
        upsert_facts,
        lambda: replace_by_key(quarantine, null_key_df, ["loaded_on"]),
    )
    return table.read()


def train_propensity_model(warehouse: Warehouse, extract: DataFrame) -> None:
    """Fit the churn model on the wide extract and save it."""
    model = propensity.train(propensity.prepare_labelled_data(extract))
    warehouse.table(PROPENSITY_MODEL).replace_files(model.save)


def score_propensity(warehouse: Warehouse, extract: DataFrame) -> DataFrame:
    """Score customers with the saved model, publish the scores and log holdout metrics."""
    model = GeneralizedLinearRegressionModel.load(
        warehouse.table(PROPENSITY_MODEL).files()
    )
    scores = propensity.score(model, propensity.prepare_labelled_data(extract))
    published_scores = warehouse.publish("analytics.churn_propensity", scores)
    log_summary("churn model quality", propensity.quality(published_scores))
    return published_scores


def _get_or_create_fact_table(warehouse: Warehouse, facts: DataFrame) -> Table:
    return warehouse.table(FACT_TABLE).create(
        facts.schema.toNullable(), partition_by_month("churn_date")
    )
