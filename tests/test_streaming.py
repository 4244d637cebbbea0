"""Streams end up with the batch answer, whatever the order of arrival and wherever they stop."""

from __future__ import annotations

import os
import random
from contextlib import contextmanager
from datetime import date, datetime
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from martwright.operators.merge import key_list
from martwright.plans.churn.staging import Staged
from martwright.sinks.table import Table
from martwright.sources.tables import read_source
from martwright.streaming import churn, expected_sql, feeds, market, search, sessions
from martwright.streaming.runner import read_inbox_stream
from tests.comparing import (
    assert_matches_sql,
    assert_rows,
    out_of_reach,
    collect_sorted_rows,
)
from tests.odd_tables import generate_edge_case_tables, write_rows

CHANNELS = "user_session_channel"
TIMES = "session_timestamp"
JAN, FEB, MAR = (datetime(2025, month, 1) for month in (1, 2, 3))

# Each job, the tables that it reads as streams, and what it must end up with.
JOBS = [
    (market.ingest_quotes, ["quote_payloads"], expected_sql.STREAM_QUOTE_INGEST),
    (market.upsert_bars, ["stock_price"], expected_sql.STREAM_BAR_UPSERT),
    (market.track_indicators, ["stock_price"], expected_sql.STREAM_LATEST_INDICATORS),
    (sessions.join_sessions, [CHANNELS, TIMES], expected_sql.STREAM_SESSION_SUMMARY),
    (sessions.count_hourly, [TIMES], expected_sql.STREAM_HOURLY_SESSIONS),
    (sessions.keep_history, [TIMES], expected_sql.STREAM_SESSION_HISTORY),
    (churn.count_churn, ["termination_staging"], expected_sql.STREAM_CHURN_COUNTS),
    (search.match_articles, ["articles"], expected_sql.STREAM_STANDING_SEARCH),
]


@contextmanager
def stopping_after_a_write():
    """Stop a stream at the worst moment: a table has taken the batch, but Spark does not know."""
    publish = Table._publish

    def publish_then_stop(table, version):
        publish(table, version)
        if version.folders:
            raise InterruptedError("stopped")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_publish", publish_then_stop)
        with pytest.raises(StreamingQueryException, match="stopped"):
            yield


@pytest.mark.parametrize(
    ("job", "tables", "sql"), JOBS, ids=[job.__name__ for job, *_ in JOBS]
)
def test_shuffled_waves_and_a_stop_change_nothing(
    warehouse, odd_dir, tmp_path, job, tables, sql
):
    spark = warehouse.spark
    rows = generate_edge_case_tables()
    standing = {
        churn.count_churn: [Staged.from_folder(spark, odd_dir)],
        search.match_articles: [read_source(spark, odd_dir, "search_queries")],
    }

    def deliver(wave):
        for name in tables:
            shuffled = random.Random(1).sample(rows[name], len(rows[name]))
            write_rows(tmp_path / name / f"{wave}.parquet", name, shuffled[wave::2])

    def run():
        streams = [read_inbox_stream(spark, str(tmp_path), name) for name in tables]
        return job(warehouse, *streams, *standing.get(job, []))

    deliver(0)
    run()
    deliver(1)
    with stopping_after_a_write():
        run()
    assert_matches_sql(run(), sql, odd_dir)


@pytest.mark.parametrize(
    ("job", "tables", "stored"),
    [
        (sessions.join_sessions, [CHANNELS, TIMES], "raw.distinct_session_rows"),
        (sessions.keep_history, [TIMES], "snapshot.session_times"),
    ],
)
def test_a_batch_touches_only_the_months_of_its_sessions(
    warehouse, tmp_path, job, tables, stored
):
    def run(wave, **months):
        rows = [
            {
                "sessionid": name,
                "ts": datetime(2025, month, 1),
                "loaded_on": date(2025, month, 2),
            }
            for name, month in months.items()
        ]
        for name in tables:
            write_rows(tmp_path / name / f"{wave}.parquet", name, rows)
        return job(
            warehouse,
            *(
                read_inbox_stream(warehouse.spark, str(tmp_path), name)
                for name in tables
            ),
        )

    run(0, idle=1, resumed=2)
    with out_of_reach(warehouse.table(stored), {202501}):
        result = run(1, resumed=3)
    assert_rows(result.groupBy("sessionid").count(), [("idle", 1), ("resumed", 2)])


@pytest.fixture
def deliver(spark, tmp_path):
    """Adds a file of rows to a raw table's inbox, and returns the stream of that table."""
    numbers = count()

    def add(name, columns, rows):
        rows = [
            {"loaded_on": date(2025, 3, 9)} | dict(zip(columns, row)) for row in rows
        ]
        write_rows(tmp_path / name / f"{next(numbers)}.parquet", name, rows)
        return read_inbox_stream(spark, str(tmp_path), name)

    return add


@pytest.fixture
def history_after(warehouse, deliver):
    return lambda *rows: sessions.keep_history(
        warehouse, deliver(TIMES, ["sessionid", "ts"], rows)
    )


def test_a_new_session_joins_the_history_once_without_reading_its_month(
    warehouse, history_after
):
    history_after(("idle", JAN))
    with out_of_reach(warehouse.table("snapshot.session_times"), {202501}):
        with stopping_after_a_write():
            history_after(("new", JAN))
    assert_rows(history_after(), [("idle", JAN, None, True), ("new", JAN, None, True)])


def test_history_ignores_nulls_and_copies_and_keeps_the_neighbours_of_a_late_row(
    history_after,
):
    nulls = [(None, JAN), (None, JAN), ("late", None)]
    copies = [("copied", JAN)] * 2
    history_after(
        *nulls, *copies, ("resent", JAN), ("late", MAR), ("idle", JAN), ("idle", FEB)
    )
    assert_rows(
        history_after(*nulls, ("resent", JAN), ("late", JAN)),
        [
            ("copied", JAN, None, True),
            ("resent", JAN, None, True),
            ("late", JAN, MAR, False),
            ("late", MAR, None, True),
            ("idle", JAN, FEB, False),
            ("idle", FEB, None, True),
        ],
    )


@pytest.fixture
def summary_after(warehouse, deliver):
    return lambda channels, times: sessions.join_sessions(
        warehouse,
        deliver(CHANNELS, ["userid", "sessionid", "channel"], channels),
        deliver(TIMES, ["sessionid", "ts"], times),
    )


def test_the_summary_looks_up_only_sessions_that_can_have_stored_rows(
    summary_after, monkeypatch
):
    lists = []

    def recorded(rows, keys):
        lists.append(key_list(rows, keys))
        return lists[-1]

    monkeypatch.setattr(sessions, "key_list", recorded)
    summary_after([(1, "waiting", "web"), (2, "whole", "web")], [("whole", JAN)])
    summary = summary_after([(3, "new", "web")], [("waiting", FEB)])
    assert_rows(summary, [(1, "waiting", "web", FEB), (2, "whole", "web", JAN)])
    assert [collect_sorted_rows(keys) for keys in lists] == [[("waiting",)]]


def test_the_summary_ignores_nulls_and_copies_in_any_batch(summary_after):
    channels = [(1, None, "web"), (2, "a", None), (2, "a", None), (3, "untimed", "web")]
    summary_after(channels, [])
    summary = summary_after(
        channels, [(None, JAN), ("untimed", None), ("a", JAN), ("a", JAN)]
    )
    assert_rows(summary, [(2, "a", None, JAN)])


def test_a_new_bar_touches_only_the_bucket_of_its_symbol(warehouse, tmp_path):
    def run(wave, symbols):
        bar = {"bar_id": wave, "date": date(2025, 1, 1), "close": float(wave)}
        rows = [bar | {"symbol": symbol} for symbol in symbols]
        write_rows(tmp_path / "stock_price" / f"{wave}.parquet", "stock_price", rows)
        stream = read_inbox_stream(warehouse.spark, str(tmp_path), "stock_price")
        return market.track_indicators(warehouse, stream)

    table = warehouse.table("analytics.latest_indicators")
    own = table.partitions_of(run(0, "ABCDEFGH").filter("symbol = 'A'"))
    with out_of_reach(table, table.partitions() - own):
        latest = run(1, "A")
    assert_rows(latest.groupBy("close").count(), [(0.0, 7), (1.0, 1)])


def test_an_edited_article_touches_only_its_run_of_ids(spark, warehouse, tmp_path):
    def run(wave, *article_ids):
        vector = [1.0] * 384
        rows = [
            {"article_id": n, "record_id": n + wave, "embedding": vector}
            for n in article_ids
        ]
        write_rows(tmp_path / "articles" / f"{wave}.parquet", "articles", rows)
        saved = spark.createDataFrame(
            [(1, vector)], "query_id bigint, embedding array<float>"
        )
        return search.match_articles(
            warehouse, read_inbox_stream(spark, str(tmp_path), "articles"), saved
        )

    run(0, 10, 2000)
    index, matches = map(warehouse.table, ["search.articles", "search.matches"])
    with out_of_reach(index, {0}), out_of_reach(matches, {0}):
        run(1, 2000)
    assert_rows(
        matches.read().select("article_id", "record_id"), [(10, 10), (2000, 2001)]
    )


@pytest.fixture
def land(tmp_path):
    """Lands a file of session times."""

    def write(name, *lines):
        path = tmp_path / f"feed={TIMES}" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(["sessionid,ts", *lines]))

    return write


def test_each_record_is_appended_or_set_aside_exactly_once(warehouse, tmp_path, land):
    land("first.csv", "a,2025-04-01 10:00:00", "a,2025-04-01 10:00:00", "b,noon")
    with stopping_after_a_write():
        feeds.load_records(warehouse, tmp_path, TIMES)
    land("second.csv", ",", "x" * 33 + ",")
    for _ in range(2):
        stored = feeds.load_records(warehouse, tmp_path, TIMES)
    repeated = [("first.csv", "a", datetime(2025, 4, 1, 10))] * 2
    assert_rows(stored, [*repeated, ("second.csv", None, None)])
    assert_rows(
        warehouse.read(f"quarantine.{TIMES}").drop("line"),
        [("first.csv", "bad_value"), ("second.csv", "sessionid_too_long")],
    )


def test_a_file_with_one_bad_record_is_refused_whole(warehouse, tmp_path, land):
    land("sound.csv", "a,")
    land("faulty.csv", "b,", "c,noon")
    with stopping_after_a_write():
        feeds.load_whole_files(warehouse, tmp_path, TIMES)
    land("corrected.csv", "b,")
    stored = feeds.load_whole_files(warehouse, tmp_path, TIMES)
    assert_rows(stored, [("sound.csv", "a", None), ("corrected.csv", "b", None)])
    assert_rows(
        warehouse.read(f"audit.{TIMES}_refused"), [("faulty.csv", 2, 1, "bad_value")]
    )


def test_a_file_is_loaded_however_long_ago_it_was_written(warehouse, tmp_path, land):
    land("today.csv", "a,")
    feeds.load_records(warehouse, tmp_path, TIMES)
    land("from-the-archive.csv", "b,")
    os.utime(tmp_path / f"feed={TIMES}" / "from-the-archive.csv", (1e9, 1e9))
    assert feeds.load_records(warehouse, tmp_path, TIMES).count() == 2


def test_a_refused_file_does_not_take_its_namesakes_along(warehouse, tmp_path, land):
    land("monday/data.csv", "a,noon")
    land("tuesday/data.csv", "b,")
    stored = feeds.load_whole_files(warehouse, tmp_path, TIMES)
    assert_rows(stored, [("tuesday/data.csv", "b", None)])
