"""Declared schemas of the raw tables and of the CSV feeds."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from martwright.operators.column_rules import varchar_field

BIGINT = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
VECTOR = ArrayType(FloatType())


def _build_fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


_PERSON_FIELDS = _build_fields(individual_id=BIGINT)
_POLICY_FIELDS = _build_fields(
    address_id=BIGINT,
    curr_ann_amt=DOUBLE,
    days_tenure=BIGINT,
    cust_orig_date=DATE,
    age_in_years=DOUBLE,
    date_of_birth=DATE,
)
_HOUSEHOLD_FIELDS = _build_fields(
    income=BIGINT,
    has_children=DOUBLE,
    length_of_residence=BIGINT,
    marital_status=TEXT,
    home_market_value=TEXT,
    home_owner=DOUBLE,
    college_degree=DOUBLE,
    good_credit=DOUBLE,
)
_COORDINATE_FIELDS = _build_fields(latitude=DOUBLE, longitude=DOUBLE)
_LOCATION_FIELDS = _build_fields(city=TEXT, state=TEXT, county=TEXT)
_SUSPENSION_FIELDS = _build_fields(acct_suspd_date=DATE)
_LOAD_DATE_FIELDS = _build_fields(loaded_on=DATE)

CUSTOMER = StructType(
    _PERSON_FIELDS + _POLICY_FIELDS + _build_fields(social_security_number=TEXT)
)
ADDRESS = StructType(
    _build_fields(address_id=BIGINT)
    + _COORDINATE_FIELDS
    + _build_fields(street_address=TEXT)
    + _LOCATION_FIELDS
)
DEMOGRAPHIC = StructType(_PERSON_FIELDS + _HOUSEHOLD_FIELDS)
CHURN_EXTRACT = StructType(
    _PERSON_FIELDS
    + _POLICY_FIELDS
    + _COORDINATE_FIELDS
    + _LOCATION_FIELDS
    + _HOUSEHOLD_FIELDS
    + _SUSPENSION_FIELDS
    + _build_fields(churn=DOUBLE)
)

# Traffic is counted per road user, direction of approach and movement: left, through and right
# for vehicles, counter-clockwise and clockwise for pedestrians.
_MOVEMENTS = {"auto": ("l", "t", "r"), "bike": ("l", "t", "r"), "ped": ("ccw", "cw")}
_TRAFFIC_COUNT_FIELDS = [
    StructField(f"{road_user}{approach}{movement}", BIGINT)
    for road_user, movements in _MOVEMENTS.items()
    for approach in ("nb", "eb", "sb", "wb")
    for movement in movements
]
TURNING_MOVEMENT = StructType(
    _build_fields(
        x=DOUBLE,
        y=DOUBLE,
        objectid=BIGINT,
        facilityid=BIGINT,
        intid=BIGINT,
        intname=TEXT,
    )
    + _build_fields(
        nodeno=BIGINT,
        longitude=DOUBLE,
        latitude=DOUBLE,
        period=TEXT,
        time=TEXT,
        date=DATE,
    )
    + _TRAFFIC_COUNT_FIELDS
    + _build_fields(day=TEXT, creationdate=DATE, lastupdate=DATE, notes=TEXT)
)

# The schema of each CSV feed. Fields are matched by position.
FEEDS = {
    "customer": CUSTOMER,
    "address": ADDRESS,
    "demographic": DEMOGRAPHIC,
    "termination": StructType(_PERSON_FIELDS + _SUSPENSION_FIELDS),
    "autoinsurance_churn": CHURN_EXTRACT,
    "turning_movement": TURNING_MOVEMENT,
    "user_session_channel": StructType(
        [
            StructField("userid", BIGINT, nullable=False),
            varchar_field("sessionid", 32),
            varchar_field("channel", 32, default="direct"),
        ]
    ),
    "session_timestamp": StructType(
        [varchar_field("sessionid", 32), StructField("ts", TIMESTAMP)]
    ),
}

RAW_TABLES = {
    "quote_payloads": StructType(
        _build_fields(payload_id=BIGINT, symbol=TEXT, fetched_at=TIMESTAMP, body=TEXT)
    ),
    "stock_price": StructType(
        _build_fields(
            bar_id=BIGINT, symbol=TEXT, date=DATE, open=DOUBLE, high=DOUBLE, low=DOUBLE
        )
        + _build_fields(close=DOUBLE, volume=BIGINT, fetched_at=TIMESTAMP)
    ),
    "split_notices": StructType(
        _build_fields(notice_id=BIGINT, symbol=TEXT, date=DATE, ratio=DOUBLE)
    ),
    "user_session_channel": StructType(
        _build_fields(userid=BIGINT, sessionid=TEXT, channel=TEXT) + _LOAD_DATE_FIELDS
    ),
    "session_timestamp": StructType(
        _build_fields(sessionid=TEXT, ts=TIMESTAMP) + _LOAD_DATE_FIELDS
    ),
    "customer_staging": CUSTOMER,
    "address_staging": ADDRESS,
    "demographic_staging": DEMOGRAPHIC,
    "termination_staging": StructType(
        _PERSON_FIELDS + _SUSPENSION_FIELDS + _LOAD_DATE_FIELDS
    ),
    "autoinsurance_churn_staging": CHURN_EXTRACT,
    "csv_lines": StructType(
        _build_fields(
            line_id=BIGINT, feed=TEXT, file_name=TEXT, line_no=IntegerType(), line=TEXT
        )
    ),
    "articles": StructType(
        _build_fields(record_id=BIGINT, article_id=BIGINT, title=TEXT, subtitle=TEXT)
        + _build_fields(publication=TEXT, exported_on=DATE, embedding=VECTOR)
    ),
    "search_queries": StructType(
        _build_fields(query_id=BIGINT, query_text=TEXT, embedding=VECTOR)
    ),
}


def get_raw_feed_schema(feed: str) -> StructType:
    """Return the schema of a feed's raw table, which includes each record's source file name."""
    return StructType([*_build_fields(file_name=TEXT), *FEEDS[feed]])
