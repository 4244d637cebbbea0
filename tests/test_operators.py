"""Test the generic operators against brute-force results on data spanning many partitions."""

from __future__ import annotations

import math
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from martwright.operators import checks, keys, ordering
from martwright.operators.median import exact_median
from martwright.operators.nearest import find_nearest_site
from martwright.operators.regions import find_connected_regions
from martwright.sinks.loads import merge_into
from tests.comparing import assert_rows
from tests.odd_tables import NAN

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def pick():
    return random.Random(3)


def test_global_row_numbers_are_contiguous_across_partitions(spark, pick):
    values = pick.sample(range(10**6), 500)
    df = spark.createDataFrame(zip(values), "v int")
    numbered_df = ordering.with_global_row_number(
        df, [F.desc("v")], "position", start=1
    )
    assert_rows(numbered_df, zip(sorted(values, reverse=True), range(1, 501)))


def test_lag_crosses_partition_boundaries_of_skewed_key(spark, pick):
    skewed_keys = [*["hot"] * 15, *"abcdwxyz", None, None]
    rows = [
        (pick.choice(skewed_keys), seq, pick.choice([seq, None])) for seq in range(400)
    ]
    last_by_key, expected = {}, []
    for key, seq, value in rows:
        expected.append((key, seq, value, last_by_key.get(key)))
        last_by_key[key] = value
    df = spark.createDataFrame(pick.sample(rows, 400), "key string, n int, value int")
    assert_rows(ordering.with_lag(df, ["key"], ["n"], "value", "previous"), expected)


def test_latest_record_preserves_null_values(spark):
    df = spark.createDataFrame(
        [("a", 1, 5.0), ("a", 2, None)] * 2, "k string, n int, v double"
    )
    assert_rows(ordering.get_latest_records(df, ["k"], "n"), [("a", 2, None)])


@pytest.mark.parametrize("accuracy", [20, 10_000])
def test_median_is_exact_regardless_of_sketch_accuracy(spark, pick, accuracy):
    groups = {
        size: [pick.gauss(0, 1) for _ in range(size)]
        for size in (1, 2, 3, 4, 999, 3000)
    }
    groups[0] = [0.0] * 500 + [1.0] * 500
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = spark.createDataFrame(pick.sample(rows, len(rows)), "key int, v double")
    expected = [(key, statistics.median(values)) for key, values in groups.items()]
    assert_rows(exact_median(df, "key", "v", accuracy), expected)


def test_merge_upserts_and_preserves_unmatched_rows(spark, warehouse):
    target_df = spark.createDataFrame(
        [(1, "a"), (2, "b"), (2, "c"), (None, "d")], "k int, v string"
    )
    source_df = spark.createDataFrame(
        [(2, None), (3, "e"), (None, "f"), (None, "f")], target_df.schema
    )
    table = warehouse.table("raw.things").replace(target_df)
    expected = [(1, "a", "kept"), (None, "d", "kept"), (3, "e", "inserted")]
    expected += [(2, None, "updated"), (None, "f", "inserted")] * 2
    assert_rows(merge_into(table, source_df, ["k"]), expected)
    assert_rows(table.read(), [row[:2] for row in expected])


def test_merge_rejects_duplicate_source_key(spark, warehouse):
    target_df = spark.createDataFrame([(1, "a")], "k int, v string")
    source_df = spark.createDataFrame([(2, "b"), (2, "b")], target_df.schema)
    with pytest.raises(PySparkException, match="null or repeated"):
        merge_into(warehouse.table("raw.things").replace(target_df), source_df, ["k"])


def test_null_keys_pass_unique_check_but_fail_primary_key_check(spark):
    df = spark.createDataFrame([(1, "a"), (None, "b"), (None, "c")], "k int, v string")
    suite = [checks.NotNull("t", "k"), checks.Unique("t", "k")]
    counts_df = checks.count_failures(checks.find_failures({"t": df}, suite), suite)
    assert_rows(
        counts_df.select("check_name", "failures"), [("not_null_k", 2), ("unique_k", 0)]
    )
    assert_rows(keys.profile_duplicates(df, "k"), [(3, 3, "1", 1, 2, False, True)])


def test_most_frequent_key_breaks_ties_by_native_type_order(spark):
    df = spark.createDataFrame(zip([10, 10, 9, 9]), "k int")
    assert_rows(keys.profile_duplicates(df, "k"), [(4, 2, "9", 2, 0, False, False)])
    assert_rows(keys.profile_duplicates(df), [(4, 2, None, 0, 0, True, False)])


def test_range_check_bounds_are_inclusive(spark):
    df = spark.createDataFrame(
        zip([-1.0, 0.0, 50.0, 100.0, 101.0, 101.0, NAN, None]), "v double"
    )
    failures_df = checks.within_range("t", "v", 0, 100).failures(df)
    assert_rows(failures_df, [(-1.0, 1), (101.0, 2), (NAN, 1)])


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    key_sql = "if(id % 3 = 0, -1, if(id % 99 = 1, -2, if(id % 201 = 2, -3, id)))"
    result = keys.find_heavy_hitters(
        spark.range(300_000).selectExpr(f"{key_sql} AS k"), "k"
    ).collect()
    assert {row.total_rows for row in result} == {300_000}
    estimates = {row.key_value: row.estimated_rows for row in result}
    assert estimates == pytest.approx({"-1": 100_000, "-2": 3031}, abs=750)


def flood_fill(cells):
    unvisited = set(cells)
    for start in sorted(cells):
        region = [start] if start in unvisited else []
        unvisited.discard(start)
        for y, x in region:
            neighbours = {
                (y + dy, x + dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)
            } & unvisited
            unvisited -= neighbours
            region.extend(neighbours)
        if region:
            yield (*start, len(region))


def test_connected_regions_match_flood_fill_across_tiles(spark, pick):
    random_cells = {(pick.randint(-40, 0), pick.randint(-40, 40)) for _ in range(1300)}
    horizontal_cells = {(y, x) for y in range(4, 41, 2) for x in range(-40, 41)}
    path_cells = horizontal_cells | {
        (y, 40 if y % 4 == 1 else -40) for y in range(5, 40, 2)
    }
    cells_df = spark.createDataFrame(
        [(*cell, 1) for cell in random_cells | path_cells],
        "cell_y int, cell_x int, n bigint",
    )
    assert_rows(
        find_connected_regions(cells_df, extent=40, tile=4),
        flood_fill(random_cells | path_cells),
    )


def haversine_metres(a, b):
    (lat, lon), (other_lat, other_lon) = map(math.radians, a), map(math.radians, b)
    lon_term = (
        math.cos(lat) * math.cos(other_lat) * math.sin((other_lon - lon) / 2) ** 2
    )
    return (
        2
        * 6_371_000
        * math.asin(math.sqrt(math.sin((other_lat - lat) / 2) ** 2 + lon_term))
    )


def test_nearest_sites_match_brute_force_in_dense_and_sparse_areas(spark, pick):
    def generate_coords(count):
        for _ in range(count):
            jitter = pick.choice([0.001, 0.01, 0.06])
            lat, lon = pick.choice(
                [(40, -100), (0, 180), (89.93, pick.uniform(-180, 180))]
            )
            lat = lat + pick.uniform(-jitter, jitter)
            lon = lon + pick.uniform(-jitter, jitter)
            yield lat, (lon + 180) % 360 - 180

    sites = list(enumerate([*generate_coords(400)] * 2))
    points = list(enumerate([*generate_coords(200), sites[7][1]]))
    expected = []
    for point_id, coords in points:
        distance, site = min(
            (haversine_metres(coords, site_coords), site) for site, site_coords in sites
        )
        expected.append(
            (
                point_id,
                *coords,
                *((site, distance) if distance <= 2000 else (None, None)),
            )
        )
    assert 0 < Counter(row[3] for row in expected)[None] < 100

    def create_df(rows, id_column):
        schema = f"{id_column} int, lat double, lon double"
        return spark.createDataFrame(
            [(row_id, *coords) for row_id, coords in rows], schema
        )

    result_df = find_nearest_site(
        create_df(points, "n"), create_df(sites, "site_id"), 2000, sites_per_cube=4
    )
    assert_rows(result_df, expected)


def test_top_n_per_key(spark, pick):
    rows = [(pick.choice("aaab"), value) for value in pick.sample(range(1000), 200)]
    by_key = defaultdict(list)
    for key, value in sorted(rows, reverse=True):
        by_key[key].append((key, value, len(by_key[key]) + 1))
    df = spark.createDataFrame(rows, "k string, v int")
    top_n_df = ordering.top_n_per_key(df, ["k"], [F.desc("v")], 3, rank="rank")
    assert_rows(top_n_df, [row for ranked in by_key.values() for row in ranked[:3]])
