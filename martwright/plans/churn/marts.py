"""The insurance star schema. In every join, null keys never match and duplicate keys fan out.

No broadcast hints are used because every table grows with the customer base. Addresses are joined
last: a shared agency address is a hot key, and with no downstream join Spark can split the skewed
partition without an extra shuffle.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.bands import Bins
from martwright.functions.dates import month_start
from martwright.operators.frames import explode_breakdowns
from martwright.operators.keys import count_keys_by_side
from martwright.plans.churn.staging import Staged
from martwright.scratch import materialize

# Reporting bands for age in years, tenure in days and annual premium in dollars.
AGE_BANDS = Bins(
    {25: "Under 25", 35: "25-34", 45: "35-44", 55: "45-54", 65: "55-64"}, "65+"
)
TENURE_BANDS = Bins(
    {90: "0-3 months", 180: "4-6 months", 365: "7-12 months", 730: "13-24 months"},
    "25+ months",
    inclusive=True,
)
PREMIUM_BANDS = Bins(
    {1000: "Under $1,000", 2000: "$1,000-$1,999", 3000: "$2,000-$2,999"}, "$3,000+"
)

FACT_KEY = ["individual_id", "churn_date"]
LOCATION_COLUMNS = ["city", "state", "county"]
POLICY_COLUMNS = ["age_in_years", "days_tenure", "annual_premium"]
FACT_VALUE_COLUMNS = [*LOCATION_COLUMNS, *POLICY_COLUMNS, "churn_flag"]


def customer_enriched(staged: Staged) -> DataFrame:
    """Enrich each customer with household attributes and location, where available."""
    policy_cols = [
        "annual_premium",
        "days_tenure",
        "cust_orig_date",
        "age_in_years",
        "date_of_birth",
    ]
    household_cols = ["has_children", "length_of_residence", "marital_status"]
    home_cols = ["home_owner", "home_market_value", *LOCATION_COLUMNS, "lat", "lon"]
    return (
        staged.customers.join(staged.demographics, "individual_id", "left")
        .join(staged.addresses, "address_id", "left")
        .select("individual_id", *policy_cols, *household_cols, *home_cols)
    )


def dim_customer(staged: Staged) -> DataFrame:
    """Build the customer dimension from each customer's distinct personal attributes.

    Both sides are deduplicated before the join so exact duplicates do not fan out.
    """
    attribute_cols = ["marital_status", "has_children", "length_of_residence"]
    ages = staged.customers.selectExpr(
        "individual_id", "age_in_years AS age"
    ).distinct()
    households = staged.demographics.select("individual_id", *attribute_cols).distinct()
    return ages.join(households, "individual_id", "left")


def dim_address(staged: Staged) -> DataFrame:
    """Build the address dimension with one row per customer and location, not per address."""
    locations = staged.addresses.drop("street_address").distinct()
    customer_locations = staged.customers.join(locations, "address_id", "left")
    return customer_locations.select(
        "individual_id", *LOCATION_COLUMNS, "lat", "lon"
    ).distinct()


def fact_churn(staged: Staged, terminations: DataFrame | None = None) -> DataFrame:
    """Return terminations of known customers with location, age, tenure, premium and churn flag.

    ``terminations`` overrides the staged terminations, and its extra columns are passed through.
    Terminations are joined first so only churned customers are enriched. The demographics join
    adds no columns, but its duplicate keys fan out rows just as in :func:`customer_enriched`.
    """
    terminations = staged.terminations if terminations is None else terminations
    passthrough_cols = [name for name in terminations.columns if name not in FACT_KEY]
    return (
        terminations.join(staged.customers, "individual_id")
        .join(staged.demographics, "individual_id", "left")
        .join(staged.flags, "individual_id", "left")
        .join(staged.addresses, "address_id", "left")
        .select(*FACT_KEY, *FACT_VALUE_COLUMNS, *passthrough_cols)
    )


def deduplicate_facts(facts: DataFrame) -> DataFrame:
    """Keep the minimum fact row per key (nulls last), with the key's latest ``last_loaded_on``."""
    return _min_row_per_key(
        facts,
        FACT_KEY,
        FACT_VALUE_COLUMNS,
        F.max("last_loaded_on").alias("last_loaded_on"),
    )


def build_deduplicated_facts(staged: Staged, terminations: DataFrame) -> DataFrame:
    """Build one fact row per customer and churn date, keeping the minimum row (nulls last).

    Each table is reduced to its minimum row per key before joining to avoid fan-out.
    """
    churned_customers = staged.customers.join(
        terminations, "individual_id", "left_semi"
    )
    locations = materialize(
        _min_row_per_key(staged.addresses, ["address_id"], LOCATION_COLUMNS)
    )
    customer_locations = churned_customers.join(locations, "address_id", "left")
    flags = staged.flags.groupBy("individual_id").agg(
        F.min("churn_flag").alias("churn_flag")
    )
    policies = _min_row_per_key(
        customer_locations, ["individual_id"], [*LOCATION_COLUMNS, *POLICY_COLUMNS]
    )
    customer_attrs = policies.join(flags, "individual_id", "left")
    latest_loads = terminations.groupBy(*FACT_KEY).agg(
        F.max("last_loaded_on").alias("last_loaded_on")
    )
    return latest_loads.join(customer_attrs, "individual_id").select(
        *FACT_KEY, *FACT_VALUE_COLUMNS, "last_loaded_on"
    )


def churn_map(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Join each churn event to all of the customer's locations in the address dimension."""
    points = facts.join(locations.drop(*LOCATION_COLUMNS), "individual_id")
    return points.select(*FACT_KEY, "churn_flag", "lon", "lat")


def get_segment_columns(premium_col: str = "annual_premium") -> dict[str, Column]:
    """Return the customer segmentation expressions, keyed by category name."""
    return {
        "by_state": F.col("state"),
        "by_age": AGE_BANDS.label("age_in_years"),
        "by_tenure": TENURE_BANDS.label("days_tenure"),
        "by_premium": PREMIUM_BANDS.label(premium_col),
    }


def churn_metrics(facts: DataFrame) -> DataFrame:
    """Count fact rows per month and per segment, ignoring the flag, in one scan and one shuffle."""
    return _aggregate_churn_counts(
        facts, {"monthly": _churn_month(), **get_segment_columns()}, F.lit(1)
    )


def compute_metrics_from_staging(
    staged: Staged, categories: Collection[str] | None = None
) -> DataFrame:
    """Compute :func:`churn_metrics` for the full fact table without building its rows.

    Each table is pre-aggregated by key and segment, so joins multiply counts instead of fanning
    out rows. Counts are summed per address before the address join to avoid skew from shared
    addresses.
    """
    breakdowns = {"monthly": _churn_month(), **get_segment_columns()}
    selected = list(categories or breakdowns)

    def count_by(
        df: DataFrame, count_col: str, keys: Sequence[str], *breakdown_names: str
    ) -> DataFrame:
        breakdown_cols = [
            breakdowns[name].alias(name) for name in breakdown_names if name in selected
        ]
        return df.groupBy(*keys, *breakdown_cols).agg(F.count("*").alias(count_col))

    customer_key = ["individual_id"]
    bands = ("by_age", "by_tenure", "by_premium")
    customer_counts = (
        count_by(staged.terminations, "events", customer_key, "monthly")
        .join(
            count_by(
                staged.customers, "policies", [*customer_key, "address_id"], *bands
            ),
            customer_key,
        )
        .join(
            count_keys_by_side(staged.demographics, staged.flags, *customer_key),
            customer_key,
            "left",
        )
    )
    n_facts = F.expr("events * policies * greatest(n_left, 1) * greatest(n_right, 1)")
    by_address = customer_counts.groupBy(
        "address_id", *(name for name in selected if name != "by_state")
    )
    address_counts = count_by(staged.addresses, "homes", ["address_id"], "by_state")
    joined = by_address.agg(F.sum(n_facts).alias("facts")).join(
        address_counts, "address_id", "left"
    )
    return _aggregate_churn_counts(
        joined,
        {name: F.col(name) for name in selected},
        F.expr("facts * nvl(homes, 1)"),
    )


def _aggregate_churn_counts(
    df: DataFrame, breakdowns: dict[str, Column], row_weight: Column
) -> DataFrame:
    return (
        explode_breakdowns(df, breakdowns, "category", "period")
        .groupBy("category", "period")
        .agg(F.sum(row_weight).alias("churn_count"))
    )


def _churn_month() -> Column:
    return month_start("churn_date").cast("string")


def _min_row_per_key(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the minimum row per key, ordered by ``value_cols`` nulls last, plus ``extra_aggs``."""
    sort_key = F.struct(
        *(field for name in value_cols for field in (F.isnull(name), name))
    )
    aggregated = df.groupBy(*keys).agg(F.min(sort_key).alias("least"), *extra_aggs)
    extra_cols = aggregated.drop(*keys, "least").columns
    return aggregated.select(
        *keys, *(f"least.{name}" for name in value_cols), *extra_cols
    )
