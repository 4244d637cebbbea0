"""Staging models that rename and cast the raw insurance columns for the marts."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession

from martwright.sources.schemas import DEMOGRAPHIC
from martwright.sources.tables import read_source

RAW_FEEDS = ("customer", "address", "demographic", "termination", "autoinsurance_churn")


def customer(raw: DataFrame) -> DataFrame:
    """Select customers with a non-null id. The social security number is not passed downstream."""
    return raw.filter("individual_id IS NOT NULL").selectExpr(
        "individual_id",
        "address_id",
        "curr_ann_amt AS annual_premium",
        "days_tenure",
        "cust_orig_date",
        "age_in_years",
        "date_of_birth",
    )


def address(raw: DataFrame) -> DataFrame:
    """Select addresses with their coordinates as ``lat`` and ``lon``."""
    return raw.selectExpr(
        "address_id",
        "street_address",
        "city",
        "state",
        "county",
        "double(latitude) AS lat",
        "double(longitude) AS lon",
    )


def demographic(raw: DataFrame) -> DataFrame:
    """Select the household demographic columns."""
    return raw.select(*DEMOGRAPHIC.names)


def termination(raw: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select suspended accounts with their ``churn_date`` and any ``extra_exprs``."""
    return raw.selectExpr(
        "individual_id", "acct_suspd_date AS churn_date", *extra_exprs
    )


def churn_flag(raw: DataFrame) -> DataFrame:
    """Select each customer's churn flag from the wide extract."""
    return raw.selectExpr("individual_id", "churn AS churn_flag")


def turning_movement(raw: DataFrame) -> DataFrame:
    """Select the road intersection and coordinates of each traffic count."""
    return raw.selectExpr(
        "objectid",
        "facilityid",
        "intid",
        "intname",
        "nodeno",
        "longitude AS tm_lon",
        "latitude AS tm_lat",
    )


class Staged:
    """The five staging models. Each is initialized lazily, so unused tables need not exist.

    ``read_table`` returns the raw table for a name in ``RAW_FEEDS``.
    """

    def __init__(self, read_table: Callable[[str], DataFrame]):
        self.raw = cache(read_table)

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> Staged:
        """Create staging models from the ``*_staging`` tables in ``data_dir``."""
        return cls(lambda feed: read_source(spark, data_dir, f"{feed}_staging"))

    @cached_property
    def customers(self) -> DataFrame:
        return customer(self.raw("customer"))

    @cached_property
    def addresses(self) -> DataFrame:
        return address(self.raw("address"))

    @cached_property
    def demographics(self) -> DataFrame:
        return demographic(self.raw("demographic"))

    @cached_property
    def terminations(self) -> DataFrame:
        return termination(self.raw("termination"))

    @cached_property
    def flags(self) -> DataFrame:
        return churn_flag(self.raw("autoinsurance_churn"))

    def by_name(self) -> Mapping[str, DataFrame]:
        """Return the models keyed by the names used in views and checks."""
        return {
            "stg_customer": self.customers,
            "stg_address": self.addresses,
            "stg_demographic": self.demographics,
            "stg_termination": self.terminations,
            "stg_autoinsurance_churn": self.flags,
        }
