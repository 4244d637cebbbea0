"""Tests for parsing quote responses and CSV feeds. The malformed inputs are synthetic."""

from __future__ import annotations

import gzip
from datetime import date

import pytest
from pyspark.errors import AnalysisException

from martwright.plans.churn.jobs import build_from_files, load_raw_tables
from martwright.plans.churn.staging import RAW_FEEDS
from martwright.plans.market.jobs import load_recent_quotes
from martwright.sources import csv_feeds
from martwright.sources.landing import (
    read_file_lines,
    write_landing_files,
    get_table_lines,
)
from martwright.sources.quotes import parse_payloads, explode_bars
from martwright.sources.schemas import FEEDS
from martwright.sources.tables import read_source
from tests.comparing import assert_rows, collect_sorted_rows
from tests.odd_tables import build_quote_body

VALID_BODY = build_quote_body({"2025-03-03": "9"})
INVALID_JSON_BODIES = [
    VALID_BODY + ',"x":1',
    VALID_BODY + ',"whole":true} junk',
    VALID_BODY + "] junk",
    f"{VALID_BODY},{VALID_BODY}",
    '{"Note":"x"},"body":' + VALID_BODY,
]


def test_malformed_bar_invalidates_only_its_own_payload(spark):
    valid_closes = {"2025-03-03": "7.5"}
    status_by_body = {
        build_quote_body(valid_closes): "ok",
        build_quote_body({}): "empty",
        '{"Note": "slow down"}': "empty",
        build_quote_body(valid_closes | {"2025-03-04": "n/a"}): "broken",
        build_quote_body(valid_closes | {"2025-03-04": "NaN"}): "broken",
        build_quote_body(valid_closes | {"2025-03-04": 12}): "broken",
        build_quote_body(valid_closes | {"2025-02-29": "1"}): "broken",
        build_quote_body(valid_closes)[:-1]: "broken",
        build_quote_body(valid_closes) + "}": "broken",
        build_quote_body(valid_closes | {"2025-03-04": "1e999"}): "broken",
        **dict.fromkeys(INVALID_JSON_BODIES, "broken"),
    }
    rows = [(payload_id, "A", body) for payload_id, body in enumerate(status_by_body)]
    parsed_df = parse_payloads(
        spark.createDataFrame(rows, ["payload_id", "symbol", "body"])
    )
    assert_rows(
        parsed_df.select("payload_id", "status"), enumerate(status_by_body.values())
    )
    assert_rows(
        explode_bars(parsed_df), [("A", date(2025, 3, 3), 1.5, 2.0, 1.0, 7.5, 10, 0)]
    )


def test_loads_long_exponents_and_preserves_rows_on_invalid_json(spark, warehouse):
    initial_body = build_quote_body({"2025-03-03": "1e100", "2025-03-04": "1.5E+002"})
    for bodies in ([initial_body], INVALID_JSON_BODIES):
        rows = [(payload_id, "A", body) for payload_id, body in enumerate(bodies)]
        payloads_df = spark.createDataFrame(rows, ["payload_id", "symbol", "body"])
        assert_rows(
            load_recent_quotes(warehouse, payloads_df).select("close"),
            [(1e100,), (150.0,)],
        )


def test_validation_is_unaffected_by_column_pruning(spark, tmp_path):
    lines = [
        "id,day",
        "1,2025-01-01",
        '"2.0",',
        "",
        "3,2025-13-01",
        "4",
        '"5,',
        "id,day",
    ]
    (tmp_path / "feed=termination").mkdir()
    (tmp_path / "feed=termination" / "a 1+1%41.csv").write_text(
        "\r\n".join(lines), newline=""
    )
    parsed_df = csv_feeds.parse_lines(
        read_file_lines(spark, tmp_path, "termination"), FEEDS["termination"]
    )
    assert csv_feeds.get_valid_records(parsed_df).count() == 2
    assert_rows(
        csv_feeds.get_valid_records(parsed_df).select("individual_id"), [(1,), (2,)]
    )
    reasons = ["bad_value", "field_count", "bad_quote", "bad_value"]
    assert_rows(
        csv_feeds.get_rejected_lines(parsed_df),
        zip(["a 1+1%41.csv"] * 4, reasons, lines[4:]),
    )


def test_detects_one_header_per_file_regardless_of_splits(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "200"})
    content = "id,day\n" * 300
    (tmp_path / "feed=termination").mkdir()
    (tmp_path / "feed=termination" / "plain.csv").write_text(content)
    (tmp_path / "feed=termination" / "packed.csv.gz").write_bytes(
        gzip.compress(content.encode())
    )
    counts_df = (
        read_file_lines(spark, tmp_path, "termination").groupBy("is_header").count()
    )
    assert_rows(counts_df, [(True, 2), (False, 598)])


def test_chunked_landing_files_round_trip(spark, odd_dir):
    feed = "user_session_channel"
    lines_df = read_source(spark, odd_dir, "csv_lines")
    landing_dir = write_landing_files(lines_df, [feed], lines_per_piece=3)
    from_files_df, from_table_df = (
        csv_feeds.parse_lines(source_df, FEEDS[feed]).filter("NOT is_header")
        for source_df in (
            read_file_lines(spark, landing_dir, feed),
            get_table_lines(lines_df, feed),
        )
    )
    assert_rows(
        from_files_df, collect_sorted_rows(from_table_df.select(*from_files_df.columns))
    )


def test_failed_feed_preserves_rows_and_blocks_only_downstream_models(
    spark, warehouse, odd_dir
):
    lines_df = read_source(spark, odd_dir, "csv_lines")
    load_raw_tables(warehouse, write_landing_files(lines_df, RAW_FEEDS))
    customers = collect_sorted_rows(warehouse.read("raw.customer"))
    assert customers and not warehouse.read("raw.address").isEmpty()

    dir_without_customers = write_landing_files(
        lines_df.filter("line_no = 1"), RAW_FEEDS[1:]
    )
    with pytest.raises(AnalysisException, match="feed=customer"):
        build_from_files(warehouse, dir_without_customers)
    assert_rows(warehouse.read("raw.customer"), customers)
    assert warehouse.read("raw.address").isEmpty()
    assert not warehouse.table("analytics.fact_churn").exists()
