"""Helpers that prevent Spark from re-evaluating expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def eval_once(expr: Column) -> Column:
    """Evaluate an expensive expression once per row. Use only at the top level of a ``select``.

    Predicate pushdown inlines a column's definition into every downstream filter that references
    it, so a parse would run once per reference. The optimizer does not push these filters through
    a generator.
    """
    return F.explode(F.array(expr))
