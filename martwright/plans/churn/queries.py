"""Insurance churn jobs and analyses, run on a directory of raw tables in a temporary warehouse."""

from __future__ import annotations

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.dates import month_start
from martwright.operators.keys import count_keys_by_side
from martwright.plans.churn import analysis, jobs, maps, marts, staging
from martwright.plans.churn.staging import RAW_FEEDS, Staged
from martwright.sinks.warehouse import Warehouse, register_temp_view
from martwright.sources.csv_feeds import parse_feed_records
from martwright.sources.landing import write_landing_files
from martwright.sources.tables import (
    filter_loaded_before,
    filter_loaded_between,
    read_source,
)

# Previous run dates replayed by the incremental queries, and the end of the observation period.
EARLIER_RUNS = [date(2024, 7, 1), date(2025, 1, 1)]
OBSERVED_UNTIL = date(2025, 3, 31)


def stg_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a temp view of customers with a non-null id, excluding the social security number."""
    return register_temp_view(
        "stg_customer", Staged.from_folder(spark, data_dir).customers
    )


def stg_turning_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a temp view of the road intersections in valid traffic count records."""
    traffic_counts = parse_feed_records(
        read_source(spark, data_dir, "csv_lines"), "turning_movement"
    )
    return register_temp_view(
        "stg_turning_movement", staging.turning_movement(traffic_counts)
    )


def customer_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a temp view of all customers, enriched with demographics and location."""
    enriched = marts.customer_enriched(Staged.from_folder(spark, data_dir))
    return register_temp_view("int_customer_enriched", enriched)


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the customer dimension."""
    df = marts.dim_customer(Staged.from_folder(spark, data_dir))
    return Warehouse.temporary(spark).publish("analytics.dim_customer", df)


def dim_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the address dimension."""
    df = marts.dim_address(Staged.from_folder(spark, data_dir))
    return Warehouse.temporary(spark).publish("analytics.dim_address", df)


def fact_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh of the churn fact table."""
    return jobs.rebuild_fact(
        Warehouse.temporary(spark), Staged.from_folder(spark, data_dir)
    )


def churn_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish churn events as map points."""
    staging_models = Staged.from_folder(spark, data_dir)
    df = marts.churn_map(
        marts.fact_churn(staging_models), marts.dim_address(staging_models)
    )
    return Warehouse.temporary(spark).publish("analytics.churn_map", df)


def churn_marts_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test all marts, then return churn by month, state, age, tenure and premium."""
    staging_models = Staged.from_folder(spark, data_dir)
    return jobs.build_marts(Warehouse.temporary(spark), staging_models)["churn_metrics"]


def churn_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models and report failures of the ten not-null checks."""
    warehouse = Warehouse.temporary(spark)
    models = jobs.build_star_schema(warehouse, Staged.from_folder(spark, data_dir))
    return jobs.run_model_checks(warehouse, models).drop("check_name")


def churn_raw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the five raw tables from CSV files and return loaded and rejected record counts."""
    return jobs.load_raw_tables(
        Warehouse.temporary(spark), _write_landing_files(spark, data_dir)
    )


def churn_files_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse from the CSV files alone and return the churn fact table."""
    return jobs.build_from_files(
        Warehouse.temporary(spark), _write_landing_files(spark, data_dir)
    )["fact_churn"]


def fact_churn_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the churn fact in three runs that append only newer dates, missing late arrivals."""
    warehouse = Warehouse.temporary(spark)
    staging_models = Staged.from_folder(spark, data_dir)
    for cutoff in (*EARLIER_RUNS, None):
        terminations = staging.termination(
            filter_loaded_before(staging_models.raw("termination"), cutoff)
        )
        fact = jobs.append_new_facts(
            warehouse, marts.fact_churn(staging_models, terminations)
        )
    return fact


def fact_churn_missed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows missed by incremental loads per month, to show when a full refresh is due."""
    month = month_start("churn_date").alias("month")
    full_refresh = marts.fact_churn(Staged.from_folder(spark, data_dir)).select(month)
    incremental = fact_churn_incremental(spark, data_dir).select(month)
    return count_keys_by_side(full_refresh, incremental, "month").selectExpr(
        "month",
        "n_left AS due_rows",
        "n_right AS stored_rows",
        "n_left - n_right AS missed_rows",
    )


def fact_churn_late_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge three batches, split by load date, into one fact row per customer and churn date."""
    warehouse = Warehouse.temporary(spark)
    staging_models = Staged.from_folder(spark, data_dir)
    for start, end in pairwise([None, *EARLIER_RUNS, None]):
        batch = filter_loaded_between(staging_models.raw("termination"), start, end)
        fact = jobs.merge_late_arrivals(warehouse, staging_models, batch)
    return fact


def churn_extract_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find individuals whose wide extract data differs from the customer and termination tables."""
    return analysis.reconcile_extract(
        _read_churn_extract(spark, data_dir), Staged.from_folder(spark, data_dir)
    )


def churn_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rates and lost premium by state, age, tenure and premium."""
    return analysis.rate_by_segment(_read_churn_extract(spark, data_dir))


def churn_rate_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, new and churned customers per month."""
    return analysis.rate_by_month(
        analysis.build_memberships(Staged.from_folder(spark, data_dir))
    )


def churn_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the survival curve for each annual cohort of new customers."""
    memberships = analysis.build_memberships(Staged.from_folder(spark, data_dir))
    return analysis.survival(memberships, OBSERVED_UNTIL)


def premium_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate premium quantiles per state for churned and retained customers."""
    return analysis.premium_quantiles(_read_churn_extract(spark, data_dir))


def churn_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate churn points into grid cells at three zoom levels."""
    return maps.aggregate_to_grid(_read_churn_points(spark, data_dir))


def churn_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous areas where customers churned."""
    return maps.find_hotspots(_read_churn_points(spark, data_dir))


def churn_nearest_intersection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each churn point to the nearest intersection with a traffic count within 2 km."""
    movements = stg_turning_movement(spark, data_dir)
    return maps.find_nearest_intersections(
        _read_churn_points(spark, data_dir), movements
    )


def churn_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's churn probability with a model trained on an 80% split."""
    warehouse = Warehouse.temporary(spark)
    extract = _read_churn_extract(spark, data_dir)
    jobs.train_propensity_model(warehouse, extract)
    return jobs.score_propensity(warehouse, extract)


def _read_churn_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "autoinsurance_churn_staging")


def _read_churn_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return maps.get_churn_points(Staged.from_folder(spark, data_dir))


def _write_landing_files(spark: SparkSession, data_dir: str) -> str:
    return write_landing_files(read_source(spark, data_dir, "csv_lines"), RAW_FEEDS)
