"""Binning of numeric columns into labelled ranges."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Bins:
    """Bin labels keyed by ascending upper bound.

    ``rest`` is the default label for all other values, including null and NaN.
    """

    upper_bounds: Mapping[float, str]
    rest: str
    inclusive: bool = False

    def label(self, col_name: str) -> Column:
        """Return the label of the first bin that contains the column's value."""
        value = F.col(col_name)
        cases = [
            F.when(value <= bound if self.inclusive else value < bound, label)
            for bound, label in self.upper_bounds.items()
        ]
        return F.coalesce(*cases, F.lit(self.rest))
