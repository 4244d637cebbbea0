"""A Parquet table with atomic writes.

Every write goes to a new directory. A small versioned manifest then lists the directories that
make up the table, and readers use the latest version. A failed or interrupted write never commits
a manifest, so the previous version stays readable and the job can simply be rerun. Nothing is
modified in place or deleted. A table supports one writer at a time: if two writes overlap, the
later one to commit hits a version conflict and raises.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.folder import Folder
from martwright.operators.column_rules import enforce_schema

_PARTITION_COLUMN = "_partition"


class MissingTableError(LookupError):
    """The table has not been created yet."""


class Partitioning(NamedTuple):
    """A low-cardinality integer SQL expression used to partition a table.

    With ``gather``, writes are rebalanced to produce few files per partition while splitting large
    partitions across tasks. The shuffle is not worth it if a write touches only a few partitions.
    """

    expression: str
    gather: bool = True


def partition_by_month(column: str) -> Partitioning:
    """Partition by a date's month, so that a load of recent days rewrites only recent months."""
    return Partitioning(f"coalesce(year(`{column}`) * 100 + month(`{column}`), 0)")


def partition_by_quarter(column: str) -> Partitioning:
    """Partition by a date's quarter, for tables whose loads each span several months."""
    return Partitioning(f"coalesce(year(`{column}`) * 10 + quarter(`{column}`), 0)")


def partition_by_hash(column: str, buckets: int) -> Partitioning:
    """Partition by a key's hash, so that a load of a few keys rewrites only their buckets."""
    return Partitioning(f"pmod(xxhash64(`{column}`), {buckets})")


def partition_by_id_range(
    column: str, buckets: int, range_size: int = 1024
) -> Partitioning:
    """Assign ID ranges to buckets round-robin, so that IDs from the same period are co-located.

    Non-integer IDs are hashed.
    """
    range_index = f"coalesce(try_cast(`{column}` AS bigint) DIV {range_size}, xxhash64(`{column}`))"
    return Partitioning(f"pmod({range_index}, {buckets})")


@dataclass(frozen=True)
class _Manifest:
    """Metadata for one table version. ``folders`` maps each data directory to its partition."""

    number: int
    schema: dict[str, Any]
    partition_by: Partitioning | None = None
    properties: dict[str, Any] = field(default_factory=dict)
    folders: dict[str, int] = field(default_factory=dict)
    last_load: str | None = None

    @classmethod
    def from_json(cls, text: str) -> _Manifest:
        data = json.loads(text)
        partition_by = data.pop("partition_by")
        return cls(partition_by=partition_by and Partitioning(*partition_by), **data)

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(self.schema)


class Table:
    """A handle to the table stored at ``path``, which need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._version_number() > 0

    def partitions(self) -> set[int]:
        """Return the partitions that have data files, using only the manifest."""
        return set(self._current().folders.values())

    @property
    def properties(self) -> dict[str, Any]:
        """The table properties set at creation."""
        return self._current().properties

    def create(
        self,
        schema: StructType | str,
        partition_by: Partitioning | None = None,
        properties: Mapping[str, Any] | None = None,
        reset: bool = False,
    ) -> Table:
        """Create an empty table if it does not exist, or unconditionally with ``reset``.

        Subsequent writes must satisfy the schema's column rules.
        """
        version = self._version_number()
        if reset or not version:
            table_schema = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            props = dict(properties or {})
            self._publish(
                _Manifest(version + 1, table_schema.jsonValue(), partition_by, props)
            )
        return self

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read a snapshot of all or the given partitions. Later writes do not affect it."""
        return self._rows(self._current(), partitions)

    def partitions_of(self, df: DataFrame) -> set[int] | None:
        """Return the partitions ``df`` maps to, or None (the whole table) if unpartitioned."""
        partition_by = self._current().partition_by
        if partition_by is None:
            return None
        partitions_df = df.selectExpr(partition_by.expression).distinct()
        return {partition for (partition,) in partitions_df.collect()}

    def replace(
        self, df: DataFrame, audit: Callable[[DataFrame], Any] | None = None
    ) -> Table:
        """Create or replace the table, including its schema, from a DataFrame.

        ``audit`` receives the written rows before they are published and rejects them by raising.
        """
        version = self._version_number() + 1
        schema = df.schema.toNullable().jsonValue()
        manifest = _Manifest(version, schema, folders=self._write(df, None))
        if audit:
            audit(self._rows(manifest))
        self._publish(manifest)
        return self

    def overwrite(
        self, df: DataFrame, partitions: Collection[int] | None = None
    ) -> Table:
        """Truncate the table, or only the given partitions, and insert ``df``."""
        manifest = self._current()
        retained_folders = {
            folder: partition
            for folder, partition in manifest.folders.items()
            if partitions is not None and partition not in partitions
        }
        return self._insert(df, replace(manifest, folders=retained_folders))

    def append(self, df: DataFrame, load_id: str | None = None) -> Table:
        """Append rows. Replaying the latest ``load_id``, as a restarted stream does, is a no-op."""
        manifest = self._current()
        if load_id is not None and load_id == manifest.last_load:
            return self
        return self._insert(
            df, replace(manifest, last_load=load_id or manifest.last_load)
        )

    def replace_files(self, write: Callable[[str], Any]) -> str:
        """Replace the contents with the files ``write`` saves to a new path, and return that path.

        Intended for non-tabular artifacts, such as an MLlib model.
        """
        version = self._version_number() + 1
        name = _generate_data_dir_name()
        write(self.folder / name)
        self._publish(_Manifest(version, StructType().jsonValue(), folders={name: 0}))
        return self.folder / name

    def files(self) -> str:
        """Return the path that :meth:`replace_files` last published."""
        (name,) = self._current().folders
        return self.folder / name

    def unused_folders(self) -> list[str]:
        """List directories of superseded, rejected and incomplete writes, for retention cleanup."""
        used = {folder.partition("/")[0] for folder in self._current().folders}
        return [
            self.folder / name
            for name in self.folder.names("data-*")
            if name not in used
        ]

    def _insert(self, df: DataFrame, manifest: _Manifest) -> Table:
        new_folders = self._write(
            enforce_schema(df, manifest.columns), manifest.partition_by
        )
        folders = manifest.folders | new_folders
        self._publish(replace(manifest, number=manifest.number + 1, folders=folders))
        return self

    def _write(
        self, df: DataFrame, partition_by: Partitioning | None
    ) -> dict[str, int]:
        """Write uncommitted data files and return a mapping of new directories to partitions."""
        name = _generate_data_dir_name()
        if partition_by is None:
            df.write.parquet(self.folder / name)
            return {name: 0}
        partitioned_df = df.withColumn(
            _PARTITION_COLUMN, F.expr(partition_by.expression)
        )
        if partition_by.gather:
            partitioned_df = partitioned_df.hint("rebalance", _PARTITION_COLUMN)
        partitioned_df.write.partitionBy(_PARTITION_COLUMN).parquet(self.folder / name)
        partition_dirs = self.folder.names(f"{name}/{_PARTITION_COLUMN}=*")
        return {
            f"{name}/{subdir}": int(subdir.partition("=")[2])
            for subdir in partition_dirs
        }

    def _rows(
        self, manifest: _Manifest, partitions: Collection[int] | None = None
    ) -> DataFrame:
        paths = [
            self.folder / folder
            for folder, partition in manifest.folders.items()
            if partitions is None or partition in partitions
        ]
        df = self.spark.read.schema(manifest.columns).parquet(*paths)
        return df if paths else df.limit(0)

    def _version_number(self) -> int:
        name = self.folder.last_name("version-*.json")
        return int(name.removeprefix("version-").removesuffix(".json")) if name else 0

    def _current(self) -> _Manifest:
        name = self.folder.last_name("version-*.json")
        if name is None:
            raise MissingTableError(f"No table has been created at {self.folder.path}")
        return _Manifest.from_json(self.folder.read_text(name))

    def _publish(self, manifest: _Manifest) -> None:
        self.folder.write_text(
            f"version-{manifest.number:010d}.json", json.dumps(asdict(manifest))
        )


class IdempotentLoad(Table):
    """A handle for a single write to a table. Replaying the latest ``load_id`` is a no-op."""

    def __init__(self, table: Table, load_id: str):
        super().__init__(table.spark, table.folder.path)
        self._load_id = load_id

    def _insert(self, df: DataFrame, manifest: _Manifest) -> Table:
        if manifest.last_load == self._load_id:
            return self
        return super()._insert(df, replace(manifest, last_load=self._load_id))


def _generate_data_dir_name() -> str:
    return f"data-{uuid4().hex}"
