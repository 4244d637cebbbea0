"""Tests for warehouse tables and loads: reruns are idempotent and failures keep existing rows."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from martwright.scratch import IntermediateTables, materialize, create_scratch_dir
from martwright.sinks import loads
from martwright.sinks.audits import CheckError, audit_and_publish
from martwright.sinks.csv_files import export_csv, read_csv
from martwright.sinks.table import MissingTableError, partition_by_month
from martwright.sinks.warehouse import Warehouse
from martwright.sources.schemas import FEEDS
from tests.comparing import assert_rows, out_of_reach

KEY_VALUE_SCHEMA = "k string, v int"
T1, T2, T3, T4 = (datetime(2025, month, 1) for month in range(1, 5))


@pytest.fixture
def table(warehouse):
    return warehouse.table("raw.things")


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(rows, KEY_VALUE_SCHEMA).coalesce(2)


def test_reading_missing_table_raises(table):
    with pytest.raises(MissingTableError):
        table.read()


def test_table_name_with_path_traversal_is_rejected(warehouse):
    with pytest.raises(ValueError):
        warehouse.table("../elsewhere.things")


def test_tables_persist_across_sessions(spark, warehouse, table, pairs):
    table.create(KEY_VALUE_SCHEMA).append(pairs(("a", 1)))
    reopened = Warehouse(spark.newSession(), warehouse.folder.path)
    assert reopened.table_names() == ["raw.things"]
    assert_rows(
        reopened.table("raw.things").create(KEY_VALUE_SCHEMA).read(), [("a", 1)]
    )


@pytest.mark.parametrize(
    "load",
    [
        lambda table, df: table.replace(df),
        lambda table, df: table.overwrite(df),
        lambda table, df: table.append(df),
        lambda table, df: loads.replace_by_key(table, df, ["k"]),
        lambda table, df: loads.upsert_newest(table, df, ["k"], "v"),
    ],
    ids=["replace", "overwrite", "append", "replace_by_key", "upsert_newest"],
)
def test_failed_load_preserves_existing_rows(warehouse, table, pairs, load):
    table.create(KEY_VALUE_SCHEMA, warehouse.by_key("k")).append(pairs(("a", 1)))
    failing_expr = F.expr("if(k = 'b', raise_error('lost'), v)")
    with pytest.raises(PySparkException, match="lost"):
        load(table, pairs(("a", 2), ("b", 3)).withColumn("v", failing_expr))
    assert_rows(table.read(), [("a", 1)])


def test_replace_preserves_reader_snapshot_and_unused_folders(table, pairs):
    snapshot_df = table.replace(pairs(("a", 1))).read()
    table.replace(snapshot_df.withColumn("v", F.lit(2)))
    assert_rows(snapshot_df, [("a", 1)])
    assert_rows(table.read(), [("a", 2)])
    (unused_folder,) = table.unused_folders()
    assert all(unused_folder in file for file in snapshot_df.inputFiles())


def test_conflicting_concurrent_write_is_rejected(table, pairs):
    with pytest.raises(FileExistsError):
        table.replace(
            pairs(("slow", 1)), audit=lambda _: table.replace(pairs(("fast", 1)))
        )
    assert_rows(table.read(), [("fast", 1)])


def test_append_is_idempotent_per_load_id(table, pairs):
    table.create(KEY_VALUE_SCHEMA)
    for load_id in ("first", "first", "second"):
        table.append(pairs(("a", 1)), load_id)
    assert table.read().count() == 2


def test_defaults_fill_only_omitted_columns(spark, table):
    table.create(FEEDS["user_session_channel"])
    table.append(spark.sql("SELECT 1 AS userid"))
    table.append(
        spark.sql("SELECT NULL AS channel, repeat('é', 32) AS sessionid, 2 AS userid")
    )
    assert_rows(table.read(), [(1, None, "direct"), (2, "é" * 32, None)])


@pytest.mark.parametrize(
    ("row", "rule"),
    [
        ("NULL AS userid", "userid_null"),
        ("1 AS userid, space(33) AS channel", "channel_too_long"),
    ],
)
def test_column_constraints_reject_invalid_write(spark, table, row, rule):
    with pytest.raises(PySparkException, match=rule):
        table.create(FEEDS["user_session_channel"]).append(spark.sql(f"SELECT {row}"))
    assert table.read().isEmpty()


def test_replace_by_key_drops_listed_keys_without_new_rows(warehouse, table, pairs):
    table.create(KEY_VALUE_SCHEMA, warehouse.by_key("k")).append(
        pairs(("a", 1), ("a", 2), ("b", 3), ("c", 4))
    )
    loads.replace_by_key(table, pairs(("a", 5)), ["k"])
    assert_rows(table.read(), [("a", 5), ("b", 3), ("c", 4)])
    loads.replace_by_key(
        table, pairs(("a", 5)), ["k"], listed=pairs(("a", 0), ("b", 0))
    )
    assert_rows(table.read(), [("a", 5), ("c", 4)])


def test_upsert_rewrites_only_affected_partitions(spark, table):
    schema = "day date, version int"
    january = date(2025, 1, 9)
    march = date(2025, 3, 9)
    table.create(schema, partition_by_month("day"))
    table.append(spark.createDataFrame([(january, 1), (march, 5)], schema))
    original_files = set(table.read().inputFiles())
    loads.upsert_newest(
        table, spark.createDataFrame([(march, 4)], schema), ["day"], "version"
    )
    assert_rows(table.read(), [(january, 1), (march, 5)])
    assert original_files & set(table.read().inputFiles()) == set(
        table.read({202501}).inputFiles()
    )


@pytest.mark.parametrize("load", [loads.replace_by_key, loads.merge_into])
def test_small_load_rewrites_only_partitions_with_matched_keys(
    spark, warehouse, table, load
):
    df = spark.range(3000).withColumn("v", F.lit(0))
    table.create(df.schema, warehouse.by_id("id")).append(df)
    files_before_append = set(table.read({2}).inputFiles())
    with out_of_reach(table, {0}):
        load(table, spark.createDataFrame([(1500, 1), (3000, 1)], df.schema), ["id"])
    assert files_before_append < set(table.read({2}).inputFiles())
    assert tuple(table.read().selectExpr("count(*)", "sum(v)").first()) == (3001, 2)


def test_incremental_load_reads_cursor_from_latest_partition_only(spark, table):
    source_df = spark.createDataFrame(zip([None, T1, T2, T3]), "at timestamp_ntz")
    table.create(source_df.schema, partition_by_month("at")).append(
        source_df.filter("at IS NULL OR month(at) < 3")
    )
    with out_of_reach(table, {0, 202501}):
        loads.incremental_load(table, source_df, "at")
    assert_rows(table.read(), zip([None, T1, T2, T3]))


def test_snapshot_does_not_rewrite_closed_versions_or_unchanged_partitions(
    spark, table
):
    def run_snapshot(run_at, *rows):
        source_df = spark.createDataFrame(rows, "k string, at timestamp_ntz")
        loads.take_snapshot(table, source_df, ["k"], "at", deleted_at=run_at)

    run_snapshot(T1, ("idle", T1), ("busy", T1), ("early", T4))
    run_snapshot(T2, ("idle", T1), ("busy", T2))
    unchanged_files = set(table.read(table.partitions() - {202502}).inputFiles())
    with out_of_reach(table, {-1}):
        run_snapshot(T3, ("idle", T1), ("busy", T3))
    assert unchanged_files < set(table.read().inputFiles())
    updated_key_versions = [("busy", T1, T2), ("busy", T2, T3), ("busy", T3, None)]
    periods_df = table.read().select("k", "valid_from", "valid_to")
    assert_rows(
        periods_df, [("idle", T1, None), ("early", T4, T4), *updated_key_versions]
    )


def test_incremental_load_appends_only_rows_after_cursor(table, pairs):
    loads.incremental_load(table, pairs(), "v")
    loads.incremental_load(table, pairs(("first", 10), ("first", None)), "v")
    for _ in range(2):
        loads.incremental_load(
            table, pairs(*(("next", v) for v in (9, 10, 11, 11, None))), "v"
        )
    assert_rows(
        table.read(), [("first", 10), ("first", None), ("next", 11), ("next", 11)]
    )


def test_snapshot_tracks_updates_deletes_and_reinserts(spark, table):
    def run_snapshot(run_at, *rows):
        source_df = spark.createDataFrame(rows, "k string, v int, at timestamp_ntz")
        loads.take_snapshot(table, source_df, ["k"], "at", deleted_at=run_at)

    run_snapshot(T1, ("a", 1, T1), ("b", 1, T1), ("c", 1, T1))
    run_snapshot(T3, ("a", 2, T2), ("b", 2, T1), ("d", 2, T2))
    for _ in range(2):
        run_snapshot(T4, ("a", 3, T1), ("b", 3, T1), ("c", 3, T1), ("d", 3, T2))
    with pytest.raises(PySparkException, match="null or repeated"):
        run_snapshot(T4, ("a", 4, T4), (None, 4, T4))
    assert_rows(
        table.read().select("k", "v", "version", "valid_from", "valid_to"),
        [
            ("a", 1, 1, T1, T2),
            ("a", 2, 2, T2, None),
            ("b", 1, 1, T1, None),
            ("c", 1, 1, T1, T3),
            ("c", 3, 2, T3, None),
            ("d", 2, 1, T2, None),
        ],
    )


def test_snapshot_closes_few_versions_without_shuffling_partition(
    spark, table, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    original_overwrite, plans = table.overwrite, []

    def overwrite_spy(df, partitions):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_overwrite(df, partitions)

    monkeypatch.setattr(table, "overwrite", overwrite_spy)
    for day in (1, 2):
        updated_at_expr = f"make_date(2025, 1, if(id = 0, {day}, 1)) AS at"
        loads.take_snapshot(
            table,
            spark.range(3000 * day).selectExpr("id", updated_at_expr),
            ["id"],
            "at",
        )
    assert "LeftAnti" in plans[-1] and "Exchange hashpartitioning" not in plans[-1]
    assert tuple(table.read().selectExpr("count(*)", "count(valid_to)").first()) == (
        6001,
        1,
    )


def test_snapshot_handles_null_timestamps_duplicate_keys_and_empty_source(spark, table):
    def run_snapshot(run_at, *rows):
        source_df = spark.createDataFrame(rows, "k string, at timestamp_ntz")
        loads.take_snapshot(table, source_df, ["k"], "at", deleted_at=run_at)

    run_snapshot(T1, ("dated", T1), ("undated", None))
    with pytest.raises(PySparkException, match="null or repeated"):
        run_snapshot(T2, ("dated", T2), ("dated", T2))
    run_snapshot(T3)
    periods_df = table.read().select("k", "valid_from", "valid_to")
    assert_rows(periods_df, [("dated", T1, T3), ("undated", None, T3)])


def test_audit_and_publish_rejects_duplicates(table, pairs):
    with pytest.raises(CheckError):
        audit_and_publish(table, pairs(("a", 1), ("a", 2)), primary_key="k")
    assert table.read().columns == ["k", "v"] and table.read().isEmpty()
    audit_and_publish(table, pairs(("a", 1), ("a", 2)))
    with pytest.raises(CheckError) as exc_info:
        audit_and_publish(table, pairs(("b", None), ("b", None)))
    assert exc_info.value.findings[0].distinct_rows == 1
    assert_rows(table.read(), [("a", 1), ("a", 2)])


def test_csv_round_trip_preserves_text(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        '"',
        '""a',
        "a,b",
        "\\",
        '\\"',
        "\r",
        "a\r\nb\n",
        "#",
        "\t😀 ",
        "\x00",
    ]
    rows = [(text, (text,)) for text in [*texts, "﻿a", "long " * 100_000]]
    df = spark.createDataFrame(rows, "text string, record struct<title: string>")
    export_csv(df, str(tmp_path / "export"))
    assert_rows(
        read_csv(spark, str(tmp_path / "export"), df.schema).select(
            "text", "record.title"
        ),
        [(text, text) for text, _ in rows],
    )


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    file, *_ = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(file.removeprefix("file:")).is_relative_to(
        checkpoint_dir.removeprefix("file:")
    )


def test_intermediate_table_cleanup_removes_only_owned_tables(spark):
    intermediate_tables = IntermediateTables(spark)
    external_df = materialize(spark.range(3))
    intermediate_df = intermediate_tables.write(external_df)
    files = [Path(file.removeprefix("file:")) for file in intermediate_df.inputFiles()]
    result_df = intermediate_tables.finish(intermediate_df.filter("id > 0"))
    with pytest.raises(KeyError):
        intermediate_tables.discard(external_df)
    assert not any(file.exists() for file in files)
    assert (result_df.count(), external_df.count()) == (2, 3)


def test_cluster_requires_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(
            SimpleNamespace(conf={}, sparkContext=cluster_context), "step"
        )
