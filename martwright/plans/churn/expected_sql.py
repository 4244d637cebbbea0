"""Reference DuckDB SQL for the insurance queries. Each constant is named after its query."""

from martwright.plans.churn.staging import RAW_FEEDS
from martwright.plans.feeds.expected_sql import parsed_records_sql, valid_records_sql
from martwright.sources.schemas import FEEDS

_FACT_VALUE_COLUMNS = (
    "city, state, county, age_in_years, days_tenure, annual_premium, churn_flag"
)
_FACT_COLUMNS = f"individual_id, churn_date, {_FACT_VALUE_COLUMNS}"
_FACT_SUBQUERY = """(
    SELECT t.*, t.acct_suspd_date AS churn_date, a.city, a.state, a.county, c.age_in_years,
           c.days_tenure, c.curr_ann_amt AS annual_premium, x.churn AS churn_flag
    FROM termination_staging t
    JOIN customer_staging c ON c.individual_id = t.individual_id
    LEFT JOIN demographic_staging d ON d.individual_id = t.individual_id
    LEFT JOIN autoinsurance_churn_staging x ON x.individual_id = t.individual_id
    LEFT JOIN address_staging a ON a.address_id = c.address_id)"""


def _bin_sql(column: str, operator: str, bounds: list[int], labels: list[str]) -> str:
    """Build SQL that maps ``column`` to a bin label by upper bound. Nulls get the last label."""
    return f"{labels}[1 + len([b FOR b IN {bounds} IF ({column} {operator} b) IS NOT TRUE])]"


# Upper bounds and labels of the reporting bands.
_AGE_BIN = _bin_sql(
    "age_in_years",
    "<",
    [25, 35, 45, 55, 65],
    ["Under 25", "25-34", "35-44", "45-54", "55-64", "65+"],
)
_TENURE_BIN = _bin_sql(
    "days_tenure",
    "<=",
    [90, 180, 365, 730],
    ["0-3 months", "4-6 months", "7-12 months", "13-24 months", "25+ months"],
)
_PREMIUM_BIN = _bin_sql(
    "annual_premium",
    "<",
    [1000, 2000, 3000],
    ["Under $1,000", "$1,000-$1,999", "$2,000-$2,999", "$3,000+"],
)
_CATEGORIES = "'by_state', 'by_age', 'by_tenure', 'by_premium'"
_SEGMENTS = f"state, {_AGE_BIN}, {_TENURE_BIN}, {_PREMIUM_BIN}"

_MEMBERS_CTE = """
    members AS (
        SELECT started, min(acct_suspd_date) FILTER (acct_suspd_date >= started) AS ended
        FROM (SELECT individual_id, min(cust_orig_date) AS started FROM customer_staging GROUP BY 1)
        LEFT JOIN termination_staging USING (individual_id)
        WHERE individual_id IS NOT NULL AND started IS NOT NULL GROUP BY individual_id, started)"""

_VALID_COORDINATES = """
    latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    AND (latitude <> 0 OR longitude <> 0)"""
_POINTS_CTE = f"""
    points AS (
        SELECT DISTINCT individual_id, latitude AS lat, longitude AS lon
        FROM customer_staging JOIN address_staging USING (address_id)
        WHERE individual_id IN (SELECT individual_id FROM termination_staging) AND {_VALID_COORDINATES})"""

STG_CUSTOMER = """
    SELECT * EXCLUDE (social_security_number) RENAME (curr_ann_amt AS annual_premium)
    FROM customer_staging WHERE individual_id IS NOT NULL"""

STG_ADDRESS = """
    SELECT * EXCLUDE (latitude, longitude), latitude AS lat, longitude AS lon
    FROM address_staging"""

STG_DEMOGRAPHIC = "FROM demographic_staging"

STG_TERMINATION = (
    "SELECT individual_id, acct_suspd_date AS churn_date FROM termination_staging"
)

STG_AUTOINSURANCE_CHURN = """
    SELECT individual_id, churn AS churn_flag FROM autoinsurance_churn_staging"""

STG_TURNING_MOVEMENT = f"""
    SELECT objectid, facilityid, intid, intname, nodeno, longitude AS tm_lon, latitude AS tm_lat
    FROM {valid_records_sql("turning_movement")}"""

CUSTOMER_ENRICHED = f"""
    SELECT c.* EXCLUDE (address_id), has_children, length_of_residence, marital_status, home_owner,
           home_market_value, city, state, county, lat, lon
    FROM ({STG_CUSTOMER}) c LEFT JOIN demographic_staging USING (individual_id)
    LEFT JOIN ({STG_ADDRESS}) USING (address_id)"""

STORED_ENRICHED_CUSTOMERS = CUSTOMER_ENRICHED

DIM_CUSTOMER = f"""
    SELECT individual_id, age_in_years AS age, marital_status, has_children, length_of_residence
    FROM ({CUSTOMER_ENRICHED}) GROUP BY ALL"""

DIM_ADDRESS = f"""
    SELECT individual_id, city, state, county, lat, lon FROM ({CUSTOMER_ENRICHED}) GROUP BY ALL"""

FACT_CHURN = f"SELECT {_FACT_COLUMNS} FROM {_FACT_SUBQUERY}"

CHURN_MAP = f"""
    SELECT individual_id, churn_date, churn_flag, lon, lat
    FROM {_FACT_SUBQUERY} JOIN ({DIM_ADDRESS}) USING (individual_id)"""

CHURN_METRICS = f"""
    SELECT category, period, count(*) AS churn_count FROM (
        SELECT unnest(['monthly', {_CATEGORIES}]) AS category,
               unnest([strftime(churn_date, '%Y-%m-01'), {_SEGMENTS}]) AS period
        FROM {_FACT_SUBQUERY})
    GROUP BY ALL"""

CHURN_MARTS_BUILD = CHURN_METRICS

_BREAKDOWN = f"SELECT period, churn_count FROM ({CHURN_METRICS}) WHERE category ="
CHURN_BY_MONTH = f"{_BREAKDOWN} 'monthly'"
CHURN_BY_STATE = f"{_BREAKDOWN} 'by_state'"
CHURN_BY_AGE = f"{_BREAKDOWN} 'by_age'"
CHURN_BY_TENURE = f"{_BREAKDOWN} 'by_tenure'"
CHURN_BY_PREMIUM = f"{_BREAKDOWN} 'by_premium'"

_NULL_COUNTS = " UNION ALL ".join(
    f"SELECT '{model}', '{column}', count(*) - count({column}) FROM ({model_sql})"
    for model, column, model_sql in [
        ("stg_customer", "individual_id", STG_CUSTOMER),
        ("stg_address", "address_id", STG_ADDRESS),
        ("stg_demographic", "individual_id", STG_DEMOGRAPHIC),
        ("stg_termination", "individual_id", STG_TERMINATION),
        ("stg_autoinsurance_churn", "individual_id", STG_AUTOINSURANCE_CHURN),
        ("int_customer_enriched", "individual_id", CUSTOMER_ENRICHED),
        ("dim_customer", "individual_id", DIM_CUSTOMER),
        ("dim_address", "individual_id", DIM_ADDRESS),
        ("fact_churn", "individual_id", FACT_CHURN),
        ("fact_churn", "churn_date", FACT_CHURN),
    ]
)
CHURN_CHECK_REPORT = f"""
    SELECT *, failures > 0 AS should_warn, failures > 0 AS should_error
    FROM ({_NULL_COUNTS}) t(model, column_name, failures)"""

CHURN_RAW_LOAD = " UNION ALL ".join(
    f"""
    SELECT '{feed}' AS feed, files, records, loaded, records - loaded AS rejected, distinct_ids,
           null_values
    FROM (SELECT count(DISTINCT file_name) AS files,
                 count(*) FILTER (line_no > 1 AND line <> '') AS records
          FROM csv_lines WHERE feed = '{feed}')
    POSITIONAL JOIN (
        SELECT count(*) AS loaded, count(DISTINCT {FEEDS[feed].names[0]}) AS distinct_ids,
               {" + ".join(f"count(*) - count({c})" for c in FEEDS[feed].names)} AS null_values
        FROM {parsed_records_sql(feed)} WHERE status = 'loaded')"""
    for feed in RAW_FEEDS
)

_LOADED_TABLES = ", ".join(
    f"{feed}_staging AS {valid_records_sql(feed)}" for feed in RAW_FEEDS
)
CHURN_FILES_TO_FACT = f"WITH {_LOADED_TABLES} {FACT_CHURN}"

FACT_CHURN_INCREMENTAL = f"""
    WITH fact AS {_FACT_SUBQUERY},
    run_1 AS (FROM fact WHERE loaded_on < DATE '2024-07-01'),
    run_2 AS (
        FROM run_1 UNION ALL FROM fact WHERE loaded_on < DATE '2025-01-01'
        AND (NOT EXISTS (FROM run_1) OR churn_date > (SELECT max(churn_date) FROM run_1))),
    run_3 AS (
        FROM run_2 UNION ALL FROM fact
        WHERE NOT EXISTS (FROM run_2) OR churn_date > (SELECT max(churn_date) FROM run_2))
    SELECT {_FACT_COLUMNS} FROM run_3"""

_MONTHLY_COUNT_SELECT = (
    "SELECT date_trunc('month', churn_date)::DATE AS month, count(*) AS n"
)
FACT_CHURN_MISSED = f"""
    SELECT due.month, due.n AS due_rows, coalesce(kept.n, 0) AS stored_rows,
           due_rows - stored_rows AS missed_rows
    FROM ({_MONTHLY_COUNT_SELECT} FROM {_FACT_SUBQUERY} GROUP BY 1) due
    LEFT JOIN ({_MONTHLY_COUNT_SELECT} FROM ({FACT_CHURN_INCREMENTAL}) GROUP BY 1) kept
        ON due.month IS NOT DISTINCT FROM kept.month"""

FACT_CHURN_LATE_MERGE = f"""
    SELECT {_FACT_COLUMNS}, max(loaded_on) OVER same_key AS last_loaded_on
    FROM {_FACT_SUBQUERY} WHERE churn_date IS NOT NULL
    WINDOW same_key AS (PARTITION BY individual_id, churn_date)
    QUALIFY row_number() OVER (same_key ORDER BY {_FACT_VALUE_COLUMNS}) = 1"""

CHURN_EXTRACT_RECONCILE = """
    WITH known AS (SELECT DISTINCT individual_id FROM autoinsurance_churn_staging),
    flagged AS (SELECT DISTINCT individual_id FROM autoinsurance_churn_staging WHERE churn = 1),
    issues AS (
        SELECT *, 'unknown_customer' AS issue
        FROM known ANTI JOIN customer_staging USING (individual_id)
        UNION ALL SELECT *, 'conflicting_flags' FROM flagged
        SEMI JOIN (FROM autoinsurance_churn_staging WHERE churn = 0) USING (individual_id)
        UNION ALL SELECT *, 'flag_without_termination'
        FROM flagged ANTI JOIN termination_staging USING (individual_id)
        UNION ALL SELECT *, 'termination_without_flag'
        FROM (FROM known EXCEPT FROM flagged) SEMI JOIN termination_staging USING (individual_id)
        UNION ALL SELECT individual_id, 'premium_differs'
        FROM autoinsurance_churn_staging x JOIN customer_staging c USING (individual_id)
        WHERE isfinite(x.curr_ann_amt) AND isfinite(c.curr_ann_amt) GROUP BY individual_id
        HAVING abs(max(x.curr_ann_amt) - max(c.curr_ann_amt)) > 0.005)
    FROM issues WHERE individual_id IS NOT NULL"""

CHURN_RATE_BY_SEGMENT = f"""
    WITH people AS (
        SELECT DISTINCT * RENAME (curr_ann_amt AS annual_premium) FROM autoinsurance_churn_staging
        WHERE individual_id IS NOT NULL AND churn IN (0, 1))
    SELECT category, segment, count(*) AS customers, count(*) FILTER (churn = 1) AS churned,
           churned / customers AS churn_rate,
           sum(if(churn = 1 AND isfinite(annual_premium), annual_premium, 0)) AS lost_premium
    FROM (SELECT *, unnest([{_CATEGORIES}]) AS category, unnest([{_SEGMENTS}]) AS segment
          FROM people)
    GROUP BY category, segment"""

CHURN_RATE_MONTHLY = f"""
    WITH {_MEMBERS_CTE},
    months AS (
        SELECT unnest(generate_series(
            date_trunc('month', min(ended)), max(ended), INTERVAL 1 MONTH))::DATE AS month
        FROM members),
    counted AS (
        SELECT month,
               (SELECT count(*) FROM members
                WHERE started < month AND coalesce(ended >= month, true)) AS active_at_start,
               (SELECT count(*) FROM members WHERE date_trunc('month', started) = month) AS joined,
               (SELECT count(*) FROM members WHERE date_trunc('month', ended) = month) AS churned
        FROM months)
    SELECT *, churned / nullif(active_at_start + joined, 0) AS churn_rate FROM counted"""

CHURN_SURVIVAL = f"""
    WITH {_MEMBERS_CTE},
    people AS (
        SELECT year(started)::INT AS cohort_year, ended <= DATE '2025-03-31' AS gone,
               (if(gone, ended, DATE '2025-03-31') - started)::INT AS tenure_days
        FROM members WHERE started <= DATE '2025-03-31'),
    steps AS (
        SELECT cohort_year, tenure_days,
               (SELECT count(*) FROM people p
                WHERE p.cohort_year = e.cohort_year AND p.tenure_days >= e.tenure_days) AS at_risk,
               count(*) AS churned
        FROM people e WHERE gone GROUP BY cohort_year, tenure_days)
    SELECT *, product(1 - churned / at_risk)
              OVER (PARTITION BY cohort_year ORDER BY tenure_days) AS survival
    FROM steps"""

CHURN_MAP_GRID = f"""
    WITH {_POINTS_CTE}
    SELECT zoom AS cells_per_degree, floor(lat * zoom)::INT AS cell_y,
           floor(lon * zoom)::INT AS cell_x, count(*) AS n_points, avg(lat) AS lat, avg(lon) AS lon
    FROM (SELECT *, unnest([1, 8, 64]) AS zoom FROM points) GROUP BY 1, 2, 3"""

CHURN_HOTSPOTS = f"""
    WITH RECURSIVE {_POINTS_CTE},
    placed AS (SELECT *, floor(lat * 128)::INT AS y, floor(lon * 128)::INT AS x FROM points),
    cells AS (SELECT DISTINCT y, x FROM placed),
    links AS (
        SELECT a.y, a.x, b.y AS to_y, b.x AS to_x FROM cells a
        JOIN cells b ON b.y BETWEEN a.y - 1 AND a.y + 1 AND b.x BETWEEN a.x - 1 AND a.x + 1),
    reached AS (
        SELECT y, x, [y, x] AS origin FROM cells
        UNION SELECT to_y, to_x, origin FROM reached JOIN links USING (y, x)),
    labels AS (SELECT y, x, min(origin) AS origin FROM reached GROUP BY y, x)
    SELECT origin[1] AS cell_y, origin[2] AS cell_x, count(DISTINCT (y, x)) AS n_cells,
           count(*) AS n_points, avg(lat) AS lat, avg(lon) AS lon
    FROM placed JOIN labels USING (y, x) GROUP BY origin"""

CHURN_NEAREST_INTERSECTION = f"""
    WITH {_POINTS_CTE},
    sites AS (FROM {valid_records_sql("turning_movement")} WHERE intid IS NOT NULL AND {_VALID_COORDINATES}),
    near AS (
        SELECT points.*, intid, 2 * 6371000 * asin(sqrt(least(1,
            sin(radians(latitude - lat) / 2) ** 2 + cos(radians(lat)) * cos(radians(latitude))
            * sin(radians(longitude - lon) / 2) ** 2))) AS distance_m
        FROM points JOIN sites ON latitude BETWEEN lat - 0.02 AND lat + 0.02
        WHERE distance_m <= 2000
        QUALIFY row_number() OVER (
            PARTITION BY individual_id, lat, lon ORDER BY distance_m, intid) = 1)
    FROM points LEFT JOIN near USING (individual_id, lat, lon)"""

LEAVER_ADDRESSES = """
    SELECT individual_id, acct_suspd_date AS churn_date, address_id, street_address, city, state,
           county
    FROM termination_staging JOIN customer_staging USING (individual_id)
    LEFT JOIN address_staging USING (address_id)"""

PLACES = "SELECT DISTINCT city, state, county FROM address_staging"

TERMINATION_MONTHS = f"""
    SELECT *, date_trunc('month', churn_date)::DATE AS month FROM ({STG_TERMINATION})"""

CUSTOMER_SEGMENTS = f"""
    SELECT individual_id, {_AGE_BIN} AS age_band, {_TENURE_BIN} AS tenure_band, {_PREMIUM_BIN} AS premium_band
    FROM ({STG_CUSTOMER})"""

FIRST_RENEWALS = f"""
    SELECT individual_id, cust_orig_date + 365 AS renews_on, cust_orig_date + 335 AS notice_on
    FROM ({STG_CUSTOMER})"""

BOUNDED_AGES = f"""
    SELECT individual_id,
           if(age_in_years IS NULL, NULL, least(100, greatest(0, age_in_years))) AS age
    FROM ({STG_CUSTOMER})"""

REFRESHED_TERMINATIONS = "FROM termination_staging"

UNGEOCODED_ADDRESSES = f"FROM ({STG_ADDRESS}) WHERE lat IS NULL OR lon IS NULL"

EXPORTED_ADDRESSES = STG_ADDRESS
