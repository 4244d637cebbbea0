"""Standalone insurance models, small loads and lookups run against a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import month_start
from martwright.functions.numbers import clamp
from martwright.plans.churn import marts
from martwright.plans.churn.queries import EARLIER_RUNS
from martwright.plans.churn.staging import Staged
from martwright.scratch import create_scratch_dir
from martwright.sinks.csv_files import export_csv, read_csv
from martwright.sinks.warehouse import Warehouse
from martwright.sources.tables import filter_loaded_before, read_source


def stg_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged addresses."""
    return Staged.from_folder(spark, data_dir).addresses


def stg_demographic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged household demographics."""
    return Staged.from_folder(spark, data_dir).demographics


def stg_termination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged terminations."""
    return Staged.from_folder(spark, data_dir).terminations


def stg_autoinsurance_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged churn flags."""
    return Staged.from_folder(spark, data_dir).flags


def churn_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count churn by month, state, age, tenure and premium in one lazy query, writing no tables."""
    return marts.compute_metrics_from_staging(Staged.from_folder(spark, data_dir))


def churn_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count churn events per month."""
    return _get_churn_breakdown(spark, data_dir, "monthly")


def churn_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count churn events per state, including those with a null state."""
    return _get_churn_breakdown(spark, data_dir, "by_state")


def churn_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count churn events per age band."""
    return _get_churn_breakdown(spark, data_dir, "by_age")


def churn_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count churn events per tenure band."""
    return _get_churn_breakdown(spark, data_dir, "by_tenure")


def churn_by_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count churn events per premium band."""
    return _get_churn_breakdown(spark, data_dir, "by_premium")


def leaver_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return terminations of known customers with their postal addresses, for win-back letters."""
    staged = Staged.from_folder(spark, data_dir)
    return (
        staged.terminations.join(staged.customers, "individual_id")
        .join(staged.addresses, "address_id", "left")
        .select(
            *marts.FACT_KEY, "address_id", "street_address", *marts.LOCATION_COLUMNS
        )
    )


def places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct city, state and county combinations, without normalizing spelling."""
    return stg_address(spark, data_dir).select(*marts.LOCATION_COLUMNS).distinct()


def termination_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each termination with its reporting month."""
    return stg_termination(spark, data_dir).withColumn(
        "month", month_start("churn_date")
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's age, tenure and premium bands."""
    return Staged.from_folder(spark, data_dir).customers.select(
        "individual_id",
        marts.AGE_BANDS.label("age_in_years").alias("age_band"),
        marts.TENURE_BANDS.label("days_tenure").alias("tenure_band"),
        marts.PREMIUM_BANDS.label("annual_premium").alias("premium_band"),
    )


def first_renewals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's first renewal date and the due date of its 30-day notice."""
    renewal_date = F.date_add("cust_orig_date", 365)
    return Staged.from_folder(spark, data_dir).customers.select(
        "individual_id",
        renewal_date.alias("renews_on"),
        F.date_sub(renewal_date, 30).alias("notice_on"),
    )


def bounded_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's age, clamped to the accepted range of 0 to 100."""
    age = clamp(F.col("age_in_years"), 0, 100).alias("age")
    return Staged.from_folder(spark, data_dir).customers.select("individual_id", age)


def stored_enriched_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the enriched customers as a table so consumers avoid recomputing the joins."""
    enriched = marts.customer_enriched(Staged.from_folder(spark, data_dir))
    return Warehouse.temporary(spark).publish("analytics.customer_enriched", enriched)


def refreshed_terminations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the termination table as of an earlier run, then fully refresh it with current rows."""
    terminations = read_source(spark, data_dir, "termination_staging")
    table = (
        Warehouse.temporary(spark).table("raw.termination").create(terminations.schema)
    )
    table.overwrite(filter_loaded_before(terminations, EARLIER_RUNS[-1]))
    return table.overwrite(terminations).read()


def ungeocoded_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a geocoding queue with the address schema and append rows missing coordinates."""
    addresses = stg_address(spark, data_dir)
    queue = (
        Warehouse.temporary(spark)
        .table("adhoc.geocoding_queue")
        .create(addresses.schema)
    )
    return queue.append(addresses.filter("lat IS NULL OR lon IS NULL")).read()


def exported_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the staged addresses as CSV with a header and read them back."""
    addresses = stg_address(spark, data_dir)
    path = f"{create_scratch_dir(spark, 'export')}/addresses"
    export_csv(addresses, path)
    return read_csv(spark, path, addresses.schema)


def _get_churn_breakdown(
    spark: SparkSession, data_dir: str, category: str
) -> DataFrame:
    return marts.compute_metrics_from_staging(
        Staged.from_folder(spark, data_dir), [category]
    ).drop("category")
