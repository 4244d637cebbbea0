"""Churn rates and distributions that compare churned customers with the full customer base."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.dates import month_start
from martwright.functions.numbers import finite_or_null, is_finite
from martwright.operators.frames import explode_breakdowns
from martwright.plans.churn.marts import get_segment_columns
from martwright.plans.churn.staging import Staged


def rate_by_segment(extract: DataFrame) -> DataFrame:
    """Compute customer and churn counts, churn rate and lost premium per state and band.

    Exact duplicate rows are counted once.
    """
    customers = extract.filter(
        "individual_id IS NOT NULL AND churn IN (0, 1)"
    ).distinct()
    is_churned = F.col("churn") == 1
    return (
        explode_breakdowns(
            customers, get_segment_columns("curr_ann_amt"), "category", "segment"
        )
        .groupBy("category", "segment")
        .agg(
            F.count("*").alias("customers"),
            F.count_if(is_churned).alias("churned"),
            F.avg("churn").alias("churn_rate"),
            F.zeroifnull(
                F.sum(F.when(is_churned, finite_or_null("curr_ann_amt")))
            ).alias("lost_premium"),
        )
    )


def premium_quantiles(
    extract: DataFrame,
    percentiles: Sequence[int] = (10, 50, 90, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate premium quantiles by state and churn status, within ``1 / accuracy`` rank error."""
    quantiles = F.percentile_approx(
        "curr_ann_amt", [p / 100 for p in percentiles], accuracy
    )
    return (
        extract.filter("churn IN (0, 1)")
        .filter(is_finite("curr_ann_amt"))
        .groupBy("state", F.expr("churn = 1 AS churned"))
        .agg(
            F.count("*").alias("n_rows"),
            *(
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def build_memberships(staged: Staged) -> DataFrame:
    """Return each customer's earliest start date and first termination on or after it, if any.

    Only distinct termination dates are collected, so the array size is bounded by the date range
    regardless of how many rows a customer has.
    """
    grouped_customers = staged.customers.filter("cust_orig_date IS NOT NULL").groupBy(
        "individual_id"
    )
    grouped_terminations = staged.terminations.groupBy("individual_id")
    return (
        grouped_customers.agg(F.min("cust_orig_date").alias("started"))
        .join(
            grouped_terminations.agg(F.collect_set("churn_date").alias("days")),
            "individual_id",
            "left",
        )
        .selectExpr(
            "started", "array_min(filter(days, day -> day >= started)) AS ended"
        )
    )


def rate_by_month(memberships: DataFrame) -> DataFrame:
    """Compute customer counts and churn rate for every month from first to last termination."""
    event_months = {"joined": month_start("started"), "churned": month_start("ended")}
    monthly_counts = (
        explode_breakdowns(memberships, event_months, "move", "busy_month")
        .filter("busy_month IS NOT NULL")
        .groupBy("busy_month")
        .agg(
            *(F.count_if(F.col("move") == event).alias(event) for event in event_months)
        )
    )
    # The windows see one row per month with events. Each row is then expanded to fill the gap
    # until the next such month.
    running_window = Window.orderBy("busy_month")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    churn_month = F.expr("if(churned > 0, busy_month, NULL)")
    fill_until = F.coalesce(
        F.add_months(F.lead("busy_month").over(running_window), -1), "busy_month"
    )
    running_totals = monthly_counts.select(
        "*",
        F.sum(F.expr("joined - churned")).over(running_window).alias("active_at_end"),
        F.months_between(fill_until, "busy_month").cast("int").alias("quiet_months"),
        F.min(churn_month).over(full_window).alias("first_month"),
        F.max(churn_month).over(full_window).alias("last_month"),
    )
    return (
        running_totals.withColumn("later", F.expr("explode(sequence(0, quiet_months))"))
        .withColumn("month", F.add_months("busy_month", "later"))
        .filter("month BETWEEN first_month AND last_month")
        .withColumns(
            {event: F.expr(f"if(later = 0, {event}, 0)") for event in event_months}
        )
        .selectExpr(
            "month",
            "active_at_end - joined + churned AS active_at_start",
            "joined",
            "churned",
            "try_divide(churned, active_at_end + churned) AS churn_rate",
        )
    )


def survival(memberships: DataFrame, observed_until: date) -> DataFrame:
    """Compute the Kaplan-Meier survival curve by tenure for each yearly cohort of new customers."""
    censor_date = F.lit(observed_until)
    tenure_counts = (
        memberships.filter(F.col("started") <= censor_date)
        .groupBy(
            F.year("started").alias("cohort_year"),
            F.datediff(F.least("ended", censor_date), "started").alias("tenure_days"),
        )
        .agg(
            F.count("*").alias("people"),
            F.count_if(F.col("ended") <= censor_date).alias("churned"),
        )
    )
    cohort_window = Window.partitionBy("cohort_year")
    at_risk = F.sum("people").over(cohort_window.orderBy(F.desc("tenure_days")))
    survival_prob = F.product(F.expr("1 - churned / at_risk")).over(
        cohort_window.orderBy("tenure_days")
    )
    return (
        tenure_counts.withColumn("at_risk", at_risk)
        .filter("churned > 0")
        .select(
            "cohort_year",
            "tenure_days",
            "at_risk",
            "churned",
            survival_prob.alias("survival"),
        )
    )


def reconcile_extract(
    extract: DataFrame, staged: Staged, tolerance: float = 0.005
) -> DataFrame:
    """Reconcile the wide extract with the staging models, returning a row per customer and issue."""
    extract_summary = (
        extract.filter("individual_id IS NOT NULL")
        .groupBy("individual_id")
        .agg(
            F.expr("count_if(churn = 0) > 0 AS stayed"),
            F.expr("count_if(churn = 1) > 0 AS flagged"),
            F.max(finite_or_null("curr_ann_amt")).alias("claimed_premium"),
        )
    )
    customers = staged.customers.groupBy("individual_id").agg(
        F.max(finite_or_null("annual_premium")).alias("premium"),
        F.lit(True).alias("known"),
    )
    terminated = staged.terminations.groupBy("individual_id").agg(
        F.lit(True).alias("terminated")
    )
    issue_conditions = {
        "unknown_customer": F.expr("known IS NULL"),
        "conflicting_flags": F.expr("stayed AND flagged"),
        "flag_without_termination": F.expr("flagged AND terminated IS NULL"),
        "termination_without_flag": F.expr("terminated AND NOT flagged"),
        "premium_differs": F.expr("abs(claimed_premium - premium)") > tolerance,
    }
    joined = extract_summary.join(customers, "individual_id", "left").join(
        terminated, "individual_id", "left"
    )
    check_results = explode_breakdowns(joined, issue_conditions, "issue", "applies")
    return check_results.filter("applies").select("individual_id", "issue")
