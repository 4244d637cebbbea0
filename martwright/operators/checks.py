"""Declarative data quality checks. Each queries for failing rows and passes if there are none."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.frames import single_row_df, union_by_name

CHECK_LABELS = ("model", "check_name", "column_name")


@dataclass(frozen=True)
class Check(ABC):
    """Base class for a data quality check on one column of a named model."""

    model: str
    column: str
    kind: ClassVar[str]

    @abstractmethod
    def failures(self, df: DataFrame) -> DataFrame:
        """Return one row per failure in the model's DataFrame."""

    def labels(self) -> list[Column]:
        """Return the literal columns that identify this check in the results."""
        values = (self.model, f"{self.kind}_{self.column}", self.column)
        return [F.lit(value).alias(label) for label, value in zip(CHECK_LABELS, values)]


@dataclass(frozen=True)
class NotNull(Check):
    """Reports one failure for each row in which the column is null."""

    kind = "not_null"

    def failures(self, df: DataFrame) -> DataFrame:
        return df.filter(F.isnull(self.column))


@dataclass(frozen=True)
class Unique(Check):
    """Reports one failure for each duplicated non-null value."""

    kind = "unique"

    def failures(self, df: DataFrame) -> DataFrame:
        return _value_counts(df.filter(F.isnotnull(self.column)), self.column).filter(
            "n_rows > 1"
        )


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Reports one failure for each distinct non-null value that is not in ``values``.

    Only rows that match ``where`` are checked.
    """

    values: Sequence[Any]
    where: str = "true"
    kind = "accepted_values"

    def failures(self, df: DataFrame) -> DataFrame:
        invalid_df = df.filter(self.where).filter(
            ~F.col(self.column).isin(*self.values)
        )
        return _value_counts(invalid_df, self.column)


def within_range(model: str, column: str, low: float, high: float) -> AcceptedValues:
    """Build a check that values are in ``[low, high]``. Null passes and NaN fails."""
    return AcceptedValues(
        model, column, (low, high), f"`{column}` NOT BETWEEN {low} AND {high}"
    )


def find_failures(
    models: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return the failures of all checks, each serialized as JSON in the ``failure`` column.

    A model's not-null checks share one scan. Every other check reads only its own column.
    """
    failure_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias(
        "failure"
    )
    failure_dfs = []
    not_null_checks = defaultdict(list)
    for check in checks:
        if isinstance(check, NotNull):
            not_null_checks[check.model].append(check)
        else:
            failure_dfs.append(
                check.failures(models[check.model]).select(
                    *check.labels(), failure_json
                )
            )
    for model, model_checks in not_null_checks.items():
        failed_labels = [
            F.when(F.isnull(check.column), F.struct(*check.labels()))
            for check in model_checks
        ]
        invalid_df = models[model].filter(
            reduce(or_, (F.isnull(check.column) for check in model_checks))
        )
        labeled_df = invalid_df.select(
            F.array_compact(F.array(*failed_labels)).alias("failed"), failure_json
        )
        failure_dfs.append(labeled_df.select(F.inline("failed"), "failure"))
    return union_by_name(failure_dfs)


def count_failures(failures_df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Aggregate :func:`find_failures` output to one row per check, including passing checks."""
    labels = F.array(*(F.struct(*check.labels()) for check in checks))
    all_checks_df = single_row_df(failures_df.sparkSession, F.inline(labels))
    return (
        union_by_name([failures_df, all_checks_df])
        .groupBy(*CHECK_LABELS)
        .agg(F.count("failure").alias("failures"))
        .selectExpr("*", "failures > 0 AS should_warn", "failures > 0 AS should_error")
    )


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n_rows"))
