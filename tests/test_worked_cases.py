"""Test each query on a small synthetic dataset against hand-computed expected results."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from math import sqrt

import pytest

from martwright.catalog import QUERIES
from tests.comparing import assert_rows
from tests.odd_tables import INF, NAN, build_quote_body, write_tables

MONDAY = date(2025, 1, 6)


def day(day_offset: int) -> date:
    return MONDAY + timedelta(day_offset)


def at(day_offset: int, seconds: float = 0) -> datetime:
    return datetime(2025, 1, 6) + timedelta(day_offset, seconds)


def table(columns: str, *rows) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def prices(**closes) -> list[dict]:
    """Build one price bar per close, on consecutive days starting at MONDAY for each symbol."""
    bars = [
        (s, day(n), close)
        for s, values in closes.items()
        for n, close in enumerate(values)
    ]
    return table(
        "bar_id symbol date close", *((bar_id, *bar) for bar_id, bar in enumerate(bars))
    )


@pytest.fixture
def answer(spark, tmp_path):
    return lambda name, **tables: QUERIES[name](spark, write_tables(tmp_path, tables))


# User 1 has sessions a and b with the same timestamp, and session c a week later.
# User 2 has session d, which resumes after a week.
SESSION_TABLES = {
    "user_session_channel": table(
        "userid sessionid channel loaded_on",
        (1, "a", "mail", day(1)),
        (1, "a", "mail", day(1)),
        (1, "b", "ads", day(1)),
        (1, "c", None, day(8)),
        (2, "d", "mail", day(7)),
        (2, "d", "ads", day(9)),
        (3, "untimed", "ads", day(1)),
        (4, None, "ads", day(1)),
    ),
    "session_timestamp": table(
        "sessionid ts loaded_on",
        ("a", at(0), day(1)),
        ("b", at(0), day(1)),
        ("c", at(7, 0.5), day(8)),
        ("d", at(7, -1), day(7)),
        ("d", at(14), day(19)),
        ("untimed", None, day(1)),
        (None, None, day(1)),
    ),
}

# Customer 1 has two start dates and a termination that precedes both. Customer 4 has no start date.
CUSTOMER_TABLES = {
    "customer_staging": table(
        "individual_id cust_orig_date",
        (1, date(2024, 12, 31)),
        (1, date(2025, 2, 1)),
        (2, date(2024, 12, 1)),
        (3, date(2025, 3, 1)),
        (4, None),
        (5, date(2024, 6, 1)),
    ),
    "termination_staging": table(
        "individual_id acct_suspd_date",
        (1, date(2024, 1, 1)),
        (1, date(2025, 1, 1)),
        (2, date(2025, 1, 10)),
        (3, date(2025, 3, 1)),
        (4, date(2025, 1, 5)),
        (5, None),
    ),
}


def test_weekly_active_users(answer):
    assert_rows(
        answer("weekly_active_users", **SESSION_TABLES),
        [
            (day(0), "all", None, 2, 3),
            (day(0), "channel", "ads", 2, 2),
            (day(0), "channel", "mail", 2, 2),
            (day(7), "all", None, 1, 1),
            (day(7), "channel", None, 1, 1),
            (day(14), "all", None, 1, 1),
            (day(14), "channel", "ads", 1, 1),
            (day(14), "channel", "mail", 1, 1),
        ],
    )


def test_cohort_retention(answer):
    expected = [(MONDAY, 0, 2, 2, 1.0), (MONDAY, 1, 1, 2, 0.5), (MONDAY, 2, 1, 2, 0.5)]
    assert_rows(answer("user_cohort_retention", **SESSION_TABLES), expected)


def test_attribution_breaks_ties_by_session_and_by_channel(answer):
    assert_rows(
        answer("user_channel_attribution", **SESSION_TABLES),
        [
            (1, 3, at(0), "mail", at(7, 0.5), None, "ads"),
            (2, 1, at(7, -1), "mail", at(7, -1), "mail", "mail"),
        ],
    )


def test_channel_transitions(answer):
    expected = [("mail", "ads", 1, 1, 0.0), ("ads", None, 1, 1, 604_800.5)]
    assert_rows(answer("channel_transitions", **SESSION_TABLES), expected)


def test_join_coverage(answer):
    assert_rows(
        answer("join_coverage", **SESSION_TABLES).drop("right_table"),
        [
            ("user_session_channel", 8, 1, 0, 5, 2, 9),
            ("session_timestamp", 7, 1, 0, 3, 3, 9),
            *[("customer_staging", 0, 0, 0, 0, 0, 0)] * 2,
            *[("termination_staging", 0, 0, 0, 0, 0, 0)] * 2,
        ],
    )


def test_arrival_delays(answer):
    expected = [("session_timestamp", 1, 4, 0.8), ("session_timestamp", 5, 1, 1.0)]
    assert_rows(answer("arrival_delays", **SESSION_TABLES), expected)


def test_validates_every_channel_row_and_preserves_null_channel(answer):
    rows = [
        (1, "s", None),
        (None, "s", "ads"),
        (1, "s" * 33, "ads"),
        (1, "é" * 32, "c" * 33),
    ]
    channels = table("userid sessionid channel", *rows)
    violations = [None, "userid_null", "sessionid_too_long", "channel_too_long"]
    validated_df = answer("judged_channel_rows", user_session_channel=channels)
    assert_rows(validated_df, [(*row, rule) for row, rule in zip(rows, violations)])


def test_monthly_churn_includes_months_without_activity(answer):
    assert_rows(
        answer("churn_rate_monthly", **CUSTOMER_TABLES),
        [
            (date(2025, 1, 1), 3, 0, 2, 2 / 3),
            (date(2025, 2, 1), 1, 0, 0, 0.0),
            (date(2025, 3, 1), 1, 1, 1, 0.5),
        ],
    )


def test_survival(answer):
    expected = [(2024, 1, 3, 1, 2 / 3), (2024, 40, 2, 1, 1 / 3), (2025, 0, 1, 1, 0.0)]
    assert_rows(answer("churn_survival", **CUSTOMER_TABLES), expected)


def test_churn_by_segment_at_bucket_boundaries(answer):
    extract = table(
        "individual_id state age_in_years days_tenure curr_ann_amt churn",
        *[(1, "N", 25.0, 90, 1000.0, 1.0)] * 2,
        (2, "N", 34.9, 0, 1999.0, 0.0),
        (3, None, NAN, None, INF, 1.0),
        (4, "N", 25.0, 90, 1000.0, 0.5),
        (None, "N", 25.0, 90, 1000.0, 1.0),
    )
    segments = {
        "by_state": ("N", None),
        "by_age": ("25-34", "65+"),
        "by_tenure": ("0-3 months", "25+ months"),
        "by_premium": ("$1,000-$1,999", "$3,000+"),
    }
    expected = [
        (name, segment, 2, 1, 0.5, 1000.0) for name, (segment, _) in segments.items()
    ]
    expected += [
        (name, segment, 1, 1, 1.0, 0.0) for name, (_, segment) in segments.items()
    ]
    assert_rows(
        answer("churn_rate_by_segment", autoinsurance_churn_staging=extract), expected
    )


def test_extract_reconciliation(answer):
    flags = [
        (1, 9.0, 0.0),
        (1, 10.004, 1.0),
        (2, 10.01, None),
        (3, NAN, 1.0),
        (None, 1.0, 1.0),
    ]
    issues_df = answer(
        "churn_extract_reconcile",
        autoinsurance_churn_staging=table("individual_id curr_ann_amt churn", *flags),
        customer_staging=table(
            "individual_id curr_ann_amt", (1, 10.0), (1, INF), (2, 10.0)
        ),
        termination_staging=table("individual_id", (1,), (2,)),
    )
    assert_rows(
        issues_df,
        [
            (1, "conflicting_flags"),
            (2, "premium_differs"),
            (2, "termination_without_flag"),
            (3, "flag_without_termination"),
            (3, "unknown_customer"),
        ],
    )


def test_late_and_tied_terminations_are_reported_as_missed(answer):
    june = date(2024, 6, 1)
    october = date(2024, 10, 1)
    terminations = [
        (1, june, june),
        (1, june, october),
        (1, None, october),
        (1, october, october),
    ]
    missed_df = answer(
        "fact_churn_missed",
        customer_staging=table("individual_id", (1,)),
        termination_staging=table(
            "individual_id acct_suspd_date loaded_on", *terminations
        ),
    )
    assert_rows(missed_df, [(june, 2, 1, 1), (None, 1, 0, 1), (october, 1, 1, 0)])


def test_trend_runs(answer):
    # The moving averages are 11 and 10.83 on the sixth day, 11.25 and 10.83 on the seventh,
    # and 9 and 9.43 on the eighth.
    assert_rows(
        answer("trend_runs", stock_price=prices(A=[10, 10, 10, 10, 10, 15, NAN, 1])),
        [
            ("A", day(0), day(4), "sideways", None, 5, 10.0, 10.0),
            ("A", day(5), day(6), "uptrend", "sideways", 2, 15.0, None),
            ("A", day(7), day(7), "downtrend", "uptrend", 1, 1.0, 1.0),
        ],
    )


def test_returns_after_rsi_signals(answer):
    # The EDGE series gains 7 and loses 3, so its RSI is exactly 70.
    boundary_closes = [10, 17, *[14] * 18]
    bars = prices(
        UP=range(6, 26),
        DOWN=range(24, 4, -1),
        EDGE=boundary_closes,
        ZERO=[*[1] * 19, 0],
    )
    assert_rows(
        answer("rsi_signal_returns", stock_price=bars).drop("month"),
        [
            ("overbought", 1, 0.25, 1.0),
            ("oversold", 1, -0.5, 0.0),
            ("neutral", 1, 0.0, 0.0),
        ],
    )


def test_market_breadth(answer):
    bars = prices(B=[1, 2, 1], A=[2, 4, None], C=[4, 4, 3], D=[4, 2, 0], E=[5, 0, 5])
    assert_rows(
        answer("market_breadth", stock_price=bars),
        [(day(1), 2, 1, 1, 0.5, "A", 1.0, 1), (day(2), 0, 2, 1, -0.25, "E", 0.0, -1)],
    )


def test_symbol_risk(answer):
    bars = prices(A=[4, 8, 4], FLAT=[3, 3, 3], LATE=[None, None, 2, 2, 2], SHORT=[1])
    flat = [("FLAT", 2, 0.0, 0.0, 0.0), ("LATE", 2, 0.0, None, 0.0)]
    assert_rows(
        answer("symbol_risk", stock_price=bars),
        [("A", 2, sqrt(9 / 8), 2.0, 0.5), *flat],
    )


def test_non_trading_day_is_not_counted_and_does_not_split_gap(answer):
    bars = [
        bar
        for bar in prices(A=[None, 1, NAN, 1, None, 1, None])
        if bar["date"] != day(3)
    ]
    assert_rows(
        answer("missing_trading_days", stock_price=bars), [("A", day(2), day(4), 2)]
    )


def test_quote_reconciliation(answer):
    def build_body(*closes):
        return build_quote_body(
            {str(day(offset)): close for offset, close in enumerate(closes)}
        )

    bodies = [
        build_body("9", "2.5", "3", "4"),
        build_body("1.000001"),
        build_body("n/a"),
    ]
    payloads = table(
        "payload_id symbol body", *((n, "A", body) for n, body in enumerate(bodies))
    )
    tables = {"quote_payloads": payloads, "stock_price": prices(A=[1, 2, NAN])}
    assert_rows(answer("quote_source_reconcile", **tables), [("A", 4, 1, 1, 1, 1, 0.5)])


def test_trend_forecast_skips_weekends(answer):
    # The linear fit to 1, 4, 1 is constant at 2, with a residual sum of squares of 6.
    margins = [1.959964 * sqrt(6 * (4 / 3 + (1 + h) ** 2 / 2)) for h in range(1, 8)]
    assert_rows(
        answer("forecast_trend", stock_price=prices(A=[1, None, 4, 1], TWO=[1, 2])),
        [
            ("A", day(n), 2.0, 2 - m, 2 + m)
            for n, m in zip([4, 7, 8, 9, 10, 11, 14], margins)
        ],
    )


def test_smoothing_breaks_ties_by_smallest_alpha(answer):
    bars = prices(FLAT=[3, 3, 3], HALF=[0, 4, NAN, 2], TWO=[1, 2])
    expected = [("FLAT", 3, 0.05, 3.0, 0.0), ("HALF", 3, 0.5, 2.0, sqrt(8))]
    assert_rows(answer("forecast_smoothing", stock_price=bars), expected)


def test_backtest(answer):
    # The training data is perfectly linear at both forecast origins, so the prediction intervals
    # have zero width and the jump to 30 gives an error of 8.
    bars = prices(A=[*range(1, 22), None, 30], SHORT=range(20))
    expected = [("A", 1, 2, 4.0, 5.0, 0.5), ("A", 2, 1, 8.0, 10.0, 0.0)]
    assert_rows(answer("forecast_backtest", stock_price=bars), expected)


def test_schema_drift(answer):
    files = {
        "same": ["INDIVIDUAL_ID,acct_suspd_date", "1.0,"],
        "changed": ["person,acct_suspd_date,reason", "1,yesterday,moved"],
    }
    lines = [
        ("termination", file_name, line_no, line)
        for file_name, content in files.items()
        for line_no, line in enumerate(content, start=1)
    ]
    drift_df = answer(
        "csv_schema_drift", csv_lines=table("feed file_name line_no line", *lines)
    )
    assert_rows(
        drift_df.select("file_name", "position", "issue"),
        [
            ("changed", 1, "renamed"),
            ("changed", 2, "retyped"),
            ("changed", 3, "undeclared"),
        ],
    )
