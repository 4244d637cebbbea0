"""Slowly changing dimension (SCD) Type 2 history: each version of a key and its validity period."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import timestamp_ntz_lit
from martwright.operators.merge import require_unique_keys
from martwright.operators.ordering import with_lag

# Metadata columns that a history table adds to the source columns. ``is_deleted`` marks a version
# that was closed because its key was deleted from the source.
HISTORY_COLUMNS = """
    version int, valid_from timestamp_ntz, valid_to timestamp_ntz, is_deleted boolean"""


def detect_changed_keys(
    current_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    updated_at_col: str,
    track_deletes: bool,
) -> DataFrame:
    """Return keys inserted, updated or (with ``track_deletes``) deleted relative to ``current_df``.

    A source row with an equal or older ``updated_at_col`` counts as unchanged, even if other
    columns differ. A null or duplicate source key fails the query.
    """
    old_df = current_df.select(*keys, F.struct("*").alias("_old"))
    new_df = require_unique_keys(source_df, keys).select(
        *keys, F.struct("*").alias("_new")
    )
    is_newer = F.col("_new")[updated_at_col] > F.col("_old")[updated_at_col]
    is_deleted = F.isnull("_new") & F.lit(track_deletes)
    return old_df.join(new_df, list(keys), "full").filter(
        F.isnull("_old") | is_newer | is_deleted
    )


def build_changed_versions(
    changes_df: DataFrame,
    deleted_df: DataFrame,
    keys: Sequence[str],
    updated_at_col: str,
    deleted_at: date | datetime | None = None,
) -> DataFrame:
    """Build the versions to close and open for the output of :func:`detect_changed_keys`.

    ``deleted_df`` holds the versions closed by earlier deletes.

    - A key with no open version gets one, starting no earlier than its last version ended.
    - A newer ``updated_at_col`` closes the open version and opens the next at the same timestamp.
    - A deleted key is closed at ``deleted_at``.
    - ``valid_to`` is never earlier than ``valid_from``.
    """
    last_deleted_df = deleted_df.groupBy(*keys).agg(
        F.max(F.struct("version", "valid_to")).alias("_last")
    )
    old, new = F.col("_old"), F.col("_new")
    changed_at = new[updated_at_col].cast("timestamp_ntz")
    if deleted_at:
        changed_at = F.when(new.isNull(), timestamp_ntz_lit(deleted_at)).otherwise(
            changed_at
        )
    effective_at = F.greatest(changed_at, old["valid_from"], "_last.valid_to")
    closed_version = old.withField("valid_to", effective_at).withField(
        "is_deleted", new.isNull()
    )
    new_version = (
        new.withField(
            "version", F.coalesce(old["version"], "_last.version", F.lit(0)) + 1
        )
        .withField("valid_from", effective_at)
        .withField("valid_to", F.lit(None).cast("timestamp_ntz"))
        .withField("is_deleted", F.lit(False))
    )
    versions = F.array_compact(F.array(closed_version, new_version))
    return changes_df.join(last_deleted_df, list(keys), "left").select(
        F.inline(versions)
    )


def build_validity_intervals(changes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``valid_to`` (the key's next ``valid_from``) and ``is_current`` to each change.

    Rows must be unique by key and ``valid_from``.
    """
    intervals_df = with_lag(
        changes_df, keys, [F.desc("valid_from")], "valid_from", "valid_to"
    )
    return intervals_df.withColumn("is_current", F.isnull("valid_to"))
