"""Short summaries of job results, written to the ``martwright`` logger."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Row

log = logging.getLogger("martwright")


def log_summary(title: str, summary: DataFrame) -> list[Row]:
    """Collect a summary to the driver, log it and return its rows. Its size must be bounded."""
    rows = summary.collect()
    for row in rows:
        log.info("%s: %s", title, row.asDict())
    return rows
