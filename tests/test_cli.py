"""End-to-end tests for every CLI command, invoked as a scheduler would invoke it."""

from __future__ import annotations

import shlex

import pytest

from martwright import commands
from martwright.catalog import QUERIES, get_public_functions
from martwright.cli import main
from martwright.sources.landing import write_landing_files
from martwright.sources.schemas import FEEDS
from martwright.sources.tables import read_source
from tests.comparing import assert_rows
from tests.odd_tables import generate_edge_case_tables, write_rows

# Each flow's commands in execution order, mapped to a table they must populate (if any).
FLOWS = {
    "prices": {
        "load-quotes --data {data} --keep 5": "raw.stock_data",
        "refresh-quotes --data {data}": "raw.daily_prices",
        "load-prices --data {data} --symbols UP FLAT --as-of 2025-04-01": "raw.stock_price",
        "build-indicators --data {data}": "analytics.stock_trend",
        "snapshot-indicators --data {data} --run-on 2025-04-01": "snapshot.stock_indicators",
        "update-averages --data {data}": "analytics.stock_moving_averages",
        "update-averages --data {data} --since 2025-03-01": "analytics.stock_moving_averages",
    },
    "forecasts": {
        "build-forecast --data {data} --level 0.8": "analytics.market_data",
        "predict-prices --periods 3": "adhoc.market_data_forecast",
        "build-analytics --data {data}": "analytics.stock_analytics",
        "forecast-watchlist --data {data} --symbols Q --as-of 2025-04-01": "analytics.market_data",
        "train-returns --data {data} --before 2025-03-01": None,
        "predict-returns --data {data} --since 2025-03-01": "analytics.return_predictions",
    },
    "sessions": {
        "load-sessions --landing {landing}": "raw.session_timestamp",
        "build-sessions": "analytics.session_summary",
        "snapshot-sessions --data {data} --run-at 2025-05-01T02:00": "snapshot.session_summary",
    },
    "churn": {
        "load-churn --landing {landing}": "analytics.fact_churn",
        "build-churn --data {data} --full-refresh": "analytics.churn_metrics",
        "merge-terminations --data {data} --since 2025-01-01": "analytics.fact_churn_merged",
        "train-churn --data {data}": None,
        "score-churn --data {data}": "analytics.churn_propensity",
    },
    "reports": {
        "audit-sources --data {data}": "audit.repeated_keys",
        "catalog-sources --data {data}": "audit.catalog",
        "relate-articles --data {data}": "search.related_articles",
        "answer-saved-searches --data {data}": "search.saved_query_hits",
        "publish-query --name churn_survival --data {data}": "reports.churn_survival",
    },
    "streams": {
        "stream-feed --landing {landing} --feed address": "raw.address",
        "compact --table raw.address": "raw.address",
        "stream-quotes --inbox {inbox}": "quarantine.quote_payloads",
        "stream-prices --inbox {inbox}": "quarantine.stock_price",
        "stream-sessions --inbox {inbox}": "snapshot.session_times",
        "stream-churn --inbox {inbox} --data {data}": "analytics.churn_counts",
        "stream-articles --inbox {inbox} --data {data}": "search.matches",
    },
}


@pytest.fixture(scope="module")
def inputs(spark, odd_dir, tmp_path_factory):
    inbox = tmp_path_factory.mktemp("inbox")
    for name, rows in generate_edge_case_tables().items():
        write_rows(inbox / name / "all.parquet", name, rows)
    landing = write_landing_files(read_source(spark, odd_dir, "csv_lines"), list(FEEDS))
    return {"data": odd_dir, "landing": landing, "inbox": inbox}


@pytest.fixture
def run(warehouse, inputs):
    warehouse_args = ["--warehouse", warehouse.folder.path]
    return lambda cmd: main([*shlex.split(cmd.format(**inputs)), *warehouse_args])


def test_all_commands_are_covered():
    in_flows = {
        cmd.split()[0].replace("-", "_") for flow in FLOWS.values() for cmd in flow
    }
    tested_separately = {
        "sql",
        "list_unused",
        "build_search",
        "search",
        "export_prices",
    }
    assert in_flows | tested_separately == set(get_public_functions(commands))


@pytest.mark.parametrize("flow", FLOWS)
def test_flow_populates_expected_tables(warehouse, run, flow):
    for cmd, table in FLOWS[flow].items():
        assert run(cmd) == 0
        assert table is None or not warehouse.read(table).isEmpty(), cmd


def test_rejected_publish_fails_command_and_preserves_table(run, capsys):
    publish_cmd = (
        "sql --data {data} --publish-as marts.users --primary-key userid --select"
    )
    assert run(f"{publish_cmd} 'SELECT DISTINCT userid FROM user_session_channel'") == 0
    assert run(f"{publish_cmd} 'SELECT userid FROM user_session_channel'") == 1
    run("sql --select 'SELECT count(*) * 1111 FROM marts_users'")
    run("list-unused")
    output = capsys.readouterr().out
    assert "4444" in output and output.count("marts/users/data-") == 1


def test_built_index_is_searchable(run, tmp_path, capsys):
    export_path = tmp_path / "articles.csv"
    export_path.write_bytes(
        b"record_id,title,subtitle\r\n1,Bread,How to bake\r\n2,Ethics,\r\n"
    )
    run(f"build-search --export {export_path}")
    run("search --text 'what is ethics' --hits 1")
    output = capsys.readouterr().out
    assert "Ethics ..." in output and "Bread" not in output
    assert run("sql --select 'SELECT id FROM search_article_texts'") == 0


def test_csv_files_without_ids_are_indexed_in_file_order(warehouse, run, tmp_path):
    (export_dir := tmp_path / "plain").mkdir()
    (export_dir / "b.csv").write_text("title,subtitle\n007,\n")
    (export_dir / "a.csv").write_text(
        'title,subtitle\nZ,"two\nlines"\n,\ntitle,subtitle\n'
    )
    assert run(f"build-search --export {export_dir}") == 0
    assert_rows(
        warehouse.read("search.article_texts").select("id", "metadata.title"),
        [("0", "Z two\nlines"), ("1", " "), ("2", "title subtitle"), ("3", "007 ")],
    )


def test_timeline_contains_only_requested_symbols(warehouse, run):
    assert run("build-forecast --data {data} --symbols UP Q UNKNOWN") == 0
    timeline_df = warehouse.read("analytics.market_data")
    assert_rows(
        timeline_df.groupBy("symbol").agg({"forecast": "count"}), [("Q", 7), ("UP", 7)]
    )


def test_list_queries_prints_one_line_per_query(capsys):
    assert main(["list-queries"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
