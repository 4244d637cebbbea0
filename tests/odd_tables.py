"""Small raw tables in which nearly every row is an edge case.

All data is synthetic, including the PII and the malformed JSON and CSV.
"""

from __future__ import annotations

import json
import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from martwright.sources.quotes import BAR_FIELDS, SERIES_KEY
from martwright.sources.schemas import FEEDS, RAW_TABLES

NAN, INF = float("nan"), float("inf")

Rows = list[dict]


def write_rows(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write rows of a raw table to a single Parquet file. Missing columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(RAW_TABLES[table])), path
    )


def write_tables(data_dir: Path, tables: Mapping[str, Rows]) -> str:
    """Write all raw tables to a directory and return its path. Omitted tables are written empty."""
    for name in RAW_TABLES:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def generate_edge_case_tables(seed: int = 7) -> dict[str, Rows]:
    """Generate edge-case rows by table name. Output is deterministic for a given seed."""
    rng = random.Random(seed)
    return {
        "stock_price": _generate_price_deliveries(rng),
        "quote_payloads": _generate_payloads(),
        "split_notices": _generate_notices(),
        **_generate_session_tables(rng),
        **_generate_insurance_tables(rng),
        "csv_lines": _generate_csv_lines(rng),
        **_generate_article_tables(rng),
    }


def build_quote_body(bars: Mapping[str, object]) -> str:
    """Build a quote response body. A string sets a bar's close; other values are used as is."""
    keys = [key for key, _ in BAR_FIELDS.values()]
    series = {
        day: (
            dict(zip(keys, ["1.5", "2", "1", bar, "10"]))
            if isinstance(bar, str)
            else bar
        )
        for day, bar in bars.items()
    }
    return json.dumps({"Meta Data": {"note": [1, {"x": None}]}, SERIES_KEY: series})


def _generate_price_deliveries(rng: random.Random) -> Rows:
    calendar = [date(2024, 9, 20) + timedelta(days) for days in range(196)]
    weekdays = [day for day in calendar if day.weekday() < 5]
    closes = [round(50 + rng.uniform(-9, 9), 2) for _ in weekdays]
    closes[30:38] = [None, NAN, INF, None, None, None, -INF, None]
    closes[60], closes[61], closes[90], closes[-3] = 0.0, 0.0, -4.0, 0.0
    series = {
        "UP": zip(weekdays, (10.0 + step for step in range(len(weekdays)))),
        "FLAT": ((day, 0.1) for day in weekdays),
        "WAVE": (bar for bar in zip(weekdays, closes) if rng.random() < 0.9),
        "HALTED": zip(weekdays[-40:], [*closes[:20], *[None] * 20]),
        "DELISTED": zip(weekdays[:45], reversed(closes)),
        '"Q"': zip(weekdays[-12:], closes),
        "up ": zip(weekdays[-10:], closes),
        "": zip(weekdays[-9:], closes),
        "é😀": zip(weekdays[-3:], closes),
        "TWO": zip(weekdays[-2:], closes),
        "WEEKEND": zip(calendar[-12:-2], closes),
        "BLANK": ((day, None) for day in weekdays[:3]),
        "UNDATED": [(None, 3.0), (None, 4.0), (None, 5.0)],
        None: [(date(2025, 1, 4), 1.0), (None, None)],
    }
    bars = [
        (symbol, day, close, 1)
        for symbol, points in series.items()
        for day, close in points
    ]
    # Add restatements. Those with zero delay are fetched before the record they replace.
    for symbol, day, close, _ in rng.sample(bars, 60):
        if symbol not in ("FLAT", "UP"):
            bars.append(
                (symbol, day, rng.choice([close, None, 47.25]), rng.choice([0, 9, 45]))
            )
    rows = [
        {
            "bar_id": bar_id,
            "symbol": symbol,
            "date": day,
            "open": rng.choice([close, close, NAN, None]),
            "high": close,
            "low": rng.choice([close, 99.0]),
            "close": close,
            "volume": rng.choice([100, -1, None]),
            "fetched_at": datetime.combine(
                (day or weekdays[0]) + timedelta(delay),
                rng.choice([time.min, time.max]),
            ),
        }
        for bar_id, (symbol, day, close, delay) in enumerate(bars)
    ]
    return rows + rng.sample(rows, 30)


def _generate_payloads() -> Rows:
    long_series = {
        str(date(2024, 12, 1) + timedelta(days)): f"{60 + days}.0"
        for days in range(120)
    }
    single_bar_body = build_quote_body({"2025-03-03": "7.5"})
    duplicate_key_template = build_quote_body(
        {"2025-03-03": "n/a", "2025-03-04": "2", "again": "3"}
    )
    bodies = [
        ("UP", build_quote_body(long_series)),
        ("UP", single_bar_body[:-9]),
        ("UP", json.dumps({"Note": "Try again later"})),
        (
            "FLAT",
            build_quote_body(
                {"2025-03-03": "0.1", "2025-03-04": "0.100001", "2025-03-08": "1"}
            ),
        ),
        (
            "FLAT",
            build_quote_body({"2025-03-05": {"4. close": None}, "2025-03-03": {}}),
        ),
        ("FLAT", build_quote_body({"2025-02-30": "1"})),
        ("WAVE", duplicate_key_template.replace("again", "2025-03-03")),
        ("WAVE", build_quote_body({"2025-3-4": "1"})),
        ("WAVE", build_quote_body({"2025-03-04": "n/a"})),
        ("WAVE", build_quote_body({"2025-03-04": {"5. volume": "1.5"}})),
        (
            "up ",
            f"\n {build_quote_body({'2025-03-31': None, '2025-03-28': {'4. close': -2.5}})} \n",
        ),
        ("LOST", None),
        ("LOST", ""),
        ("LOST", "null"),
        ("LOST", "<html>503</html>"),
        ("LOST", f"[{single_bar_body}]"),
        ("LOST", f"{single_bar_body} and more"),
        ("LOST", single_bar_body.replace('"', "'")),
        *(
            ("DELISTED", json.dumps({SERIES_KEY: empty}))
            for empty in (None, {}, [], "none")
        ),
    ]
    return [
        {
            "payload_id": index,
            "symbol": symbol,
            "fetched_at": datetime(2025, 4, 1),
            "body": body,
        }
        for index, (symbol, body) in enumerate(bodies)
    ]


def _generate_notices() -> Rows:
    ratios = [None, NAN, INF, 0.0, -2.0, 1.0, 2.0, *[1.1, 0.9] * 6]
    days = [None, *(date(2025, 3, 10) + timedelta(days) for days in range(30))]
    rows = _generate_random_rows(
        random.Random(0), 90, symbol=["WAVE", "", "wave", None], date=days, ratio=ratios
    )
    return [row | {"notice_id": index} for index, row in enumerate(rows)]


def _generate_random_rows(rng: random.Random, n_rows: int, **choices: Iterable) -> Rows:
    """Generate rows by sampling each column's choices, then append some duplicate rows."""
    columns = {name: list(values) for name, values in choices.items()}
    rows = [
        {name: rng.choice(values) for name, values in columns.items()}
        for _ in range(n_rows)
    ]
    return rows + rng.sample(rows, n_rows // 8)


def _generate_session_tables(rng: random.Random) -> dict[str, Rows]:
    ids = [*(f"s{index}" for index in range(45)), "S1", "", "é", None, None]
    load_dates = [
        date(2025, 1, 2) + timedelta(days) for days in (0, 22, 23, 30, 54, 58, 89, 118)
    ]
    timestamps = [
        *(
            datetime(2025, 1, 1) + timedelta(hours=rng.uniform(0, 2100))
            for _ in range(14)
        ),
        datetime(1970, 1, 1),
        datetime(2025, 1, 5, 23, 59, 59, 999999),
        datetime(2025, 1, 6),
        datetime(2025, 1, 21, 12),
        # This local time does not exist in zones that observe US daylight saving time.
        datetime(2025, 3, 9, 2, 30),
        None,
    ]
    channels = ["Ads", "ads", " Ads", "", "Süd", "x" * 33, None]
    return {
        "user_session_channel": _generate_random_rows(
            rng,
            80,
            userid=[1, 1, 2, 3, -4],
            sessionid=ids,
            channel=channels,
            loaded_on=load_dates,
        ),
        "session_timestamp": _generate_random_rows(
            rng, 110, sessionid=ids, ts=timestamps, loaded_on=load_dates
        ),
    }


def _generate_insurance_tables(rng: random.Random) -> dict[str, Rows]:
    individual_ids = [*range(-2, 30), None]
    flags = [0.0, 1.0, 1.0, 0.0, 0.5, NAN, None]
    start_dates = [
        date(2019, 12, 31),
        date(2023, 4, 1),
        date(2024, 2, 29),
        date(2025, 4, 1),
        None,
    ]
    churn_dates = [
        date(2023, 4, 1),
        date(2024, 6, 30),
        date(2024, 12, 1),
        date(2025, 3, 31),
        None,
    ]
    location = {
        "city": ["A", "a ", "", None],
        "state": ["N", "Ö", "n", None],
        "county": ["C", None],
    }
    policy = {
        "individual_id": individual_ids,
        "address_id": [*range(22), None],
        "curr_ann_amt": [
            -5.0,
            999.99,
            1000.0,
            1000.004,
            2000.0,
            3000.0,
            NAN,
            INF,
            None,
        ],
        "days_tenure": [0, 90, 91, 180, 365, 730, 731, None],
        "cust_orig_date": start_dates,
        "age_in_years": [
            -1.0,
            0.0,
            24.9,
            25.0,
            44.0,
            55.0,
            65.0,
            100.0,
            125.0,
            NAN,
            None,
        ],
    }
    demographics = {
        "income": [-1, 0, 50_000, None],
        "length_of_residence": [0, 7, None],
        "marital_status": ["Married", "single", None],
        **dict.fromkeys(
            ["has_children", "home_owner", "college_degree", "good_credit"], flags
        ),
    }
    # Cover a chain of points crossing the equator and a tile boundary, the poles,
    # both sides of the antimeridian, and invalid coordinates.
    coords = [(step / 128 - 0.02, 1.99 + step / 128) for step in range(6)] * 2
    coords += [
        (90.0, 10.0),
        (-90.0, 0.0),
        (5.0, 180.0),
        (5.0, -180.0),
        (0.0, 7.0),
        (-0.001, -0.001),
    ]
    coords += [
        (0.0, 0.0),
        (91.0, 0.0),
        (-100.0, 40.0),
        (NAN, 1.0),
        (None, 1.0),
        (1.0, INF),
    ]
    streets = ['"Old Mill", 2 Way', "back\\slash ", " two\r\nlines", "", "#4", None]
    addresses = _generate_random_rows(
        rng, len(coords), street_address=streets, **location
    )
    for index, (row, (lat, lon)) in enumerate(zip(addresses, coords)):
        row.update(
            address_id=index % 20 if index else None, latitude=lat, longitude=lon
        )
    return {
        "customer_staging": _generate_random_rows(
            rng, 48, social_security_number=["000-00-0000"], **policy
        ),
        "address_staging": addresses,
        "demographic_staging": _generate_random_rows(
            rng, 32, individual_id=individual_ids, **demographics
        ),
        "termination_staging": _generate_random_rows(
            rng,
            48,
            individual_id=[*individual_ids, 99],
            acct_suspd_date=[*churn_dates, date(2025, 4, 2)],
            loaded_on=[
                date(2024, 6, 30),
                date(2024, 7, 1),
                date(2025, 1, 1),
                date(2025, 4, 30),
            ],
        ),
        "autoinsurance_churn_staging": _generate_random_rows(
            rng, 40, churn=flags, **policy, **location, **demographics
        ),
    }


def _generate_csv_lines(rng: random.Random) -> Rows:
    valid = {
        "bigint": ["1", "2", "2.0", '"3"', "-4", "005", ""],
        "double": ["1", "-0.5", '"1000.25"', '""'],
        "date": ["2024-02-29", '"2025-01-01"', ""],
        "timestamp_ntz": ["2025-03-09 02:30:00", "2025-04-01 10:00:00.123456", ""],
        "string": [
            "a",
            " b ",
            '"c, ""d"""',
            'e"f',
            "g\\",
            '""""',
            "😀" * 32,
            "h\ri",
            "",
        ],
    }
    invalid = {
        "bigint": ["1.5", "1.00", "+1", " 1", "1e3", "9223372036854775808", "٣"],
        "double": ["NaN", ".5", "5.", "1e3", "1d", "1 "],
        "date": ["2025-02-29", "2025-1-1", "2025-01-01 ", "2025"],
        "timestamp_ntz": [
            "2025-04-01",
            "2025-04-01 24:00:00",
            "2025-04-01 10:00:00.1234567",
        ],
        "string": ['"open', '"closed"early', '"""', "x" * 33],
    }

    def build_record(types: list[str], invalid_index: int | None = None) -> str:
        choices = [
            (invalid if i == invalid_index else valid)[dtype]
            for i, dtype in enumerate(types)
        ]
        return ",".join(map(rng.choice, choices))

    files = {("other", "empty.csv"): [""], ("other", "open.csv"): ['"a,b', "1,2"]}
    files["other", "kinds.csv"] = [
        'a,,"a",d,e',
        "1,12.0,,2025-01-01,1",
        "-2,3,,,x",
        "1,2",
    ]
    for feed, schema in FEEDS.items():
        types, header = [f.dataType.simpleString() for f in schema], ",".join(
            schema.names
        )
        invalid_records = [
            build_record(types, rng.randrange(len(types))) for _ in range(24)
        ]
        malformed_lines = [
            header,
            "",
            " ",
            build_record(types[:-1]),
            build_record(types) + ",",
        ]
        files[feed, "dirty.csv"] = [
            header,
            *invalid_records,
            *malformed_lines,
            *(build_record(types) for _ in range(9)),
        ]
        files[feed, "only header.csv"] = [header]
        for name in ("a b+c%20.csv", "_é=[1]/*.csv", ".x:y.csv"):
            files[feed, name] = [header, build_record(types), "", build_record(types)]
        files[feed, "no header.csv"] = [build_record(types)] * 3
        files[feed, "blank header.csv"] = ["", build_record(types)]
    files["user_session_channel", "two.csv"] = ['"userid","a,b"', "1,s1", "2,"]
    files["user_session_channel", "two and three.csv"] = [
        "userid,sessionid",
        "1,s1",
        "1,s1,Ads",
    ]
    files["termination", "wider.csv"] = ["INDIVIDUAL_ID,,reason", "1,2025-01-01,moved"]
    intersections = [
        (9, 2.0, 0.0),
        (8, 2.0, 0.0),
        (7, -179.999, 5.0),
        (6, -170, 89.99),
        ("", 7, 0),
    ]
    files["turning_movement", "crossings.csv"] = [
        "header",
        *(f",,,,{intid},,,{lon},{lat}" + "," * 39 for intid, lon, lat in intersections),
    ]
    lines = [
        {"feed": feed, "file_name": name, "line_no": line_no, "line": line}
        for (feed, name), content in files.items()
        for line_no, line in enumerate(content, start=1)
    ]
    return [line | {"line_id": 2 * index} for index, line in enumerate(lines)]


def _generate_article_tables(rng: random.Random) -> dict[str, Rows]:
    valid_vectors = [
        [rng.randint(-6, 6) / 64 for _ in range(384)] for _ in range(9)
    ] + [[0.0] * 384]
    invalid_vectors = [
        None,
        [],
        [1.0] * 383,
        *([value, *valid_vectors[0][1:]] for value in (None, NAN, -INF)),
    ]
    texts = [
        None,
        "",
        " ",
        "nan",
        "007",
        "?!",
        "What is ETHICS in ai",
        "ethics, ethics and AI",
    ]
    texts += ['"Quoted", a\\b\\', "two\nlines\r\nand\rmore\n", "#tag 😀 café Größe ٣x"]
    texts += ["<b>{'title': __import__}</b>", "long text " * 2000]
    rows = _generate_random_rows(
        rng,
        40,
        article_id=[*range(-2, 16), 100],
        title=texts,
        subtitle=texts,
        exported_on=[date(2025, 1, 6)],
        embedding=valid_vectors * 2 + invalid_vectors,
    )
    search_queries = zip(texts, valid_vectors[3:] + invalid_vectors)
    return {
        "articles": [
            row | {"record_id": (index * 37) % 101 - 5}
            for index, row in enumerate(rows)
        ],
        "search_queries": [
            {"query_id": query_id, "query_text": text, "embedding": vector}
            for query_id, (text, vector) in enumerate(search_queries)
        ],
    }
