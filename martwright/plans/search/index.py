"""Vector index backed by a warehouse table with one vector and its metadata per id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.vectors import DIMENSION, vector_validation_error
from martwright.operators.merge import drop_stale_rows
from martwright.operators.ordering import top_n_per_key
from martwright.session import run_concurrently
from martwright.sinks.loads import (
    insert_new_rows,
    replace_by_key,
    read_matching_partitions,
)
from martwright.sinks.warehouse import Warehouse

METRIC = "dotproduct"
RECORD_SCHEMA = (
    "id string not null, record_id bigint not null, "
    "vector array<float>, metadata struct<title: string>"
)
_REJECTED_SCHEMA = "id string, record_id bigint, reason string"


class VectorIndex:
    """An index stored in ``search.<name>`` that keeps the highest ``record_id`` for each id."""

    def __init__(self, warehouse: Warehouse, name: str = "articles"):
        self.spark = warehouse.spark
        self.table = warehouse.table(f"search.{name}")
        self.quarantine = warehouse.table(f"quarantine.{name}")
        self._by_id = warehouse.by_id

    def create(self, dimension: int = DIMENSION, reset: bool = False) -> VectorIndex:
        """Create an empty index if none exists. With ``reset``, drop any existing index first."""
        properties = {"dimension": dimension, "metric": METRIC}
        self.table.create(RECORD_SCHEMA, self._by_id("id"), properties, reset)
        self.quarantine.create(_REJECTED_SCHEMA, self._by_id("record_id"), reset=reset)
        return self

    def read(self) -> DataFrame:
        """Return the indexed records."""
        return self.table.read()

    def accepted(self, records: DataFrame) -> DataFrame:
        """Return the records to upsert: the latest valid record per id, excluding stale ones."""
        valid = self._judged(records).filter("reason IS NULL").drop("reason")
        latest = top_n_per_key(valid, ["id"], [F.desc("record_id")])
        return drop_stale_rows(
            latest, read_matching_partitions(self.table, records), ["id"], "record_id"
        )

    def upsert(self, records: DataFrame) -> VectorIndex:
        """Insert or replace whole records by id, atomically and idempotently.

        A record with a malformed vector is quarantined, and any existing record for its id is kept.
        """
        rejected = (
            self._judged(records)
            .filter("reason IS NOT NULL")
            .drop("vector", "metadata")
        )
        run_concurrently(
            self.spark,
            lambda: replace_by_key(self.table, self.accepted(records), ["id"]),
            lambda: insert_new_rows(self.quarantine, rejected, ["record_id"]),
        )
        return self

    def _judged(self, records: DataFrame) -> DataFrame:
        dimension = self.table.properties["dimension"]
        return records.withColumn(
            "reason", vector_validation_error("vector", dimension)
        )
