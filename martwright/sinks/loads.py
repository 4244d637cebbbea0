"""Atomic, idempotent load strategies for stored tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.operators.frames import union_by_name, union_with_label
from martwright.operators.history import (
    HISTORY_COLUMNS,
    detect_changed_keys,
    build_changed_versions,
)
from martwright.operators.merge import (
    has_non_null_key,
    key_list,
    require_unique_keys,
    update_matched_rows,
)
from martwright.operators.ordering import get_latest_records
from martwright.scratch import cached, cached_on_disk, materialize
from martwright.sinks.table import Partitioning, Table, partition_by_month

# SCD Type 2 partition layout: open versions go to partition `month`, deleted versions to
# `-2 - month`, and all superseded versions to -1.
_OPEN_VERSION_PARTITIONS = range(2**31)
_DELETED_VERSION_PARTITIONS = range(-(2**31), -1)


def replace_by_key(
    table: Table, rows: DataFrame, keys: Sequence[str], listed: DataFrame | None = None
) -> Table:
    """Delete existing rows whose key appears in ``rows``, then insert ``rows``.

    With one row per key this is an upsert. ``listed``, a :func:`key_list`, overrides the keys to
    delete and may include keys with no new rows. Only the partitions of those keys are read, so
    the table must be partitioned by its keys or unpartitioned. Partitions with no matching keys
    are appended to, not rewritten.
    """
    if not table.partitions():
        return table.overwrite(rows)
    if listed is None:
        with cached(rows):
            return replace_by_key(table, rows, keys, key_list(rows, keys))
    affected_partitions = table.partitions_of(
        read_matching_partitions(table, listed).join(listed, list(keys), "left_semi")
    )
    unchanged_rows = table.read(affected_partitions).join(
        listed, list(keys), "left_anti"
    )
    return table.overwrite(union_by_name([unchanged_rows, rows]), affected_partitions)


def read_matching_partitions(table: Table, rows: DataFrame) -> DataFrame:
    """Read the table partitions that ``rows`` belong to."""
    return table.read(table.partitions_of(rows) if table.partitions() else None)


def merge_into(table: Table, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert with SQL MERGE semantics: update every column on a key match, and insert otherwise.

    Duplicate target rows are preserved, null keys never match, and duplicate source keys raise an
    error. As in :func:`replace_by_key`, only partitions with a match are rewritten. Returns the
    merged table's rows with an ``action`` column of ``updated``, ``inserted`` or ``kept``.
    """
    target, keys = table.read(), list(keys)
    source = source.select(*target.columns)
    unique_source = require_unique_keys(source.filter(has_non_null_key(keys)), keys)
    validated_source = materialize(
        union_by_name([unique_source, source.filter(~has_non_null_key(keys))])
    )
    keyed_source = validated_source.filter(has_non_null_key(keys))
    null_key_source = validated_source.filter(~has_non_null_key(keys))
    matched_keys = key_list(
        read_matching_partitions(table, keyed_source).join(
            keyed_source, keys, "left_semi"
        ),
        keys,
    )
    affected_partitions = table.partitions_of(matched_keys)
    updated_rows = update_matched_rows(
        table.read(affected_partitions), keyed_source, keys
    )
    unmatched_rows = keyed_source.join(matched_keys, keys, "left_anti")
    table.overwrite(
        union_by_name([updated_rows, unmatched_rows, null_key_source]),
        affected_partitions,
    )

    actions = union_with_label(
        "action", {"updated": matched_keys, "inserted": unmatched_rows.select(keys)}
    )
    keyed_result = (
        table.read().filter(has_non_null_key(keys)).join(actions, keys, "left")
    )
    null_key_result = union_with_label(
        "action",
        {"kept": target.filter(~has_non_null_key(keys)), "inserted": null_key_source},
    )
    return (
        union_by_name([keyed_result, null_key_result])
        .fillna({"action": "kept"})
        .select(*target.columns, "action")
    )


def upsert_newest(
    table: Table, rows: DataFrame, keys: Sequence[str], version_col: str
) -> Table:
    """Upsert ``rows``, keeping the highest version per key across existing and incoming rows.

    The result is unaffected by out-of-order or duplicate delivery.
    """
    affected_partitions = table.partitions_of(rows) if table.partitions() else None
    return table.overwrite(
        get_latest_records(
            union_by_name([table.read(affected_partitions), rows]), keys, version_col
        ),
        affected_partitions,
    )


def insert_new_rows(table: Table, rows: DataFrame, keys: Sequence[str]) -> Table:
    """Insert rows whose key is not already in the table, scanning only their partitions."""
    return table.append(
        rows.join(read_matching_partitions(table, rows), list(keys), "left_anti")
    )


def incremental_load(table: Table, rows: DataFrame, cursor_col: str) -> Table:
    """Append rows above the cursor's high-water mark, or all rows to a missing or empty table.

    Rows above the mark cannot match existing rows on any key that includes the cursor, so an append
    is equivalent to a merge. After the initial load, late rows and null cursors are skipped. The
    mark is read from the last partition only, so the table must be partitioned by the cursor or
    unpartitioned.
    """
    last_partition = sorted(table.create(rows.schema.toNullable()).partitions())[-1:]
    row_count, high_water_mark = (
        table.read(last_partition)
        .agg(F.count("*"), F.max(cursor_col).cast("string"))
        .first()
    )
    if row_count:
        rows = rows.filter(
            F.col(cursor_col)
            > F.lit(high_water_mark).cast(rows.schema[cursor_col].dataType)
        )
    return table.append(rows)


def take_snapshot(
    table: Table,
    source: DataFrame,
    keys: Sequence[str],
    updated_at_col: str,
    deleted_at: date | datetime | None = None,
) -> Table:
    """Update an SCD Type 2 table. With ``deleted_at``, close keys missing from the source.

    The source is compared with open versions only, and a monthly partition is rewritten only if
    one of its versions closes. Closed versions are append-only. Deleted versions are scanned for
    reinserted keys; if ``updated_at_col`` is part of the key, the scan is pruned to their months.
    """
    month_expr = f"greatest({partition_by_month(updated_at_col).expression}, 0)"
    partition_expr = (
        f"if(valid_to IS NULL, {month_expr}, if(is_deleted, -2 - {month_expr}, -1))"
    )
    schema = StructType(
        [*source.schema.toNullable(), *StructType.fromDDL(HISTORY_COLUMNS)]
    )
    existing_partitions = table.create(
        schema, Partitioning(partition_expr, gather=False)
    ).partitions()
    changes = detect_changed_keys(
        table.read(_OPEN_VERSION_PARTITIONS),
        source,
        keys,
        updated_at_col,
        bool(deleted_at),
    )

    partitions_to_scan = _DELETED_VERSION_PARTITIONS
    if existing_partitions:
        changes = materialize(changes)
        if updated_at_col in keys:
            partition_ids = (
                changes.filter("_old IS NULL")
                .selectExpr(f"-2 - {month_expr}")
                .distinct()
            )
            partitions_to_scan = {partition for (partition,) in partition_ids.collect()}
    versions = build_changed_versions(
        changes, table.read(partitions_to_scan), keys, updated_at_col, deleted_at
    )

    # Caching gives the planner the size of the expired keys, so a small set can be broadcast to
    # avoid shuffling the affected partitions.
    required_columns = dict.fromkeys([*keys, updated_at_col, "valid_to", "is_deleted"])
    expired_keys = (
        changes.filter("_old IS NOT NULL").select("_old.*").select(*required_columns)
    )
    with cached_on_disk(expired_keys):
        affected_partitions = (
            table.partitions_of(expired_keys) if existing_partitions else set()
        )
        unchanged_rows = table.read(affected_partitions).join(
            expired_keys, list(keys), "left_anti"
        )
        return table.overwrite(
            union_by_name([unchanged_rows, versions]), affected_partitions
        )
