"""Tests for approximate and randomized trip reports, and for the side outputs that jobs write."""

import math
from collections import defaultdict

import pyarrow.parquet as pq

from kerbline.plans import preparation, quality, rejections, travel
from kerbline.plans.inputs_sql import TRIP_CTES
from kerbline.sources.schemas import TABLES, TRIPS
from tests.records import make_trip
from tests.support import assert_rows_equal, collect_rows, run_sql, write_tables


def query(data_dir, sql):
    return collect_rows(run_sql(data_dir, f"WITH {TRIP_CTES} {sql}"))


def test_inspect_trips_selects_by_position(spark, odd_dir):
    ids = [
        trip_id for (trip_id,) in query(odd_dir, "SELECT trip_id FROM trips ORDER BY 1")
    ]
    positions = {*range(5), 1_815_856 % len(ids), 2_658_036 % len(ids)}
    actual_df = quality.inspect_trips(spark, odd_dir).select("position", "trip_id")
    assert_rows_equal(actual_df, ((position, ids[position]) for position in positions))


def test_inspect_trips_ignores_duplicate_and_out_of_range_positions(spark, tmp_path):
    actual_df = quality.inspect_trips(
        spark, write_tables(tmp_path, trips=[make_trip(90), make_trip(4)])
    )
    assert_rows_equal(actual_df.select("position", "trip_id"), [(0, 4), (1, 90)])


def test_describe_tables_profiles_every_column(spark, odd_dir):
    expected = []
    for name, schema in TABLES.items():
        table = pq.read_table(f"{odd_dir}/{name}.parquet")
        for field in schema:
            missing_count = sum(table[field.name].is_null(nan_is_null=True).to_pylist())
            expected.append(
                (
                    name,
                    field.name,
                    field.dataType.simpleString(),
                    len(table),
                    missing_count,
                )
            )
    assert_rows_equal(quality.describe_tables(spark, odd_dir), expected)


def test_approx_quantiles_are_within_rank_error_bounds(spark, odd_dir):
    values = defaultdict(list)
    for measure in ("distance_mi", "fare_amount", "duration_h"):
        for zone, value in query(
            odd_dir, f"SELECT pickup_zone_id, {measure} FROM raw_trips"
        ):
            if zone is not None and value is not None:
                values[zone, measure].append(value)
    approx_rows = collect_rows(quality.approx_trip_quantiles(spark, odd_dir))
    assert len(approx_rows) == len(values)
    for zone, measure, count, *estimates in approx_rows:
        sorted_values = sorted(values[zone, measure])
        assert count == len(sorted_values) and estimates == sorted(estimates)
        for probability, estimate in zip(
            (0.01, 0.5, 0.95, 0.99), estimates, strict=True
        ):
            min_rank = max(math.floor((probability - 0.005) * count), 1)
            max_rank = min(math.ceil((probability + 0.005) * count) + 1, count)
            assert (
                sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]
            )


def test_approx_distinct_route_counts_are_within_tolerance(spark, odd_dir):
    exact_rows = query(
        odd_dir,
        """SELECT period, count(*), count(DISTINCT (pickup_zone_id, dropoff_zone_id))
           FROM (SELECT *, unnest([strftime(pickup_ts, '%Y-%m-%d'), strftime(pickup_ts, '%Y-%m'),
                                   'all']) AS period
                 FROM trips WHERE COLUMNS('pickup_ts|zone_id') IS NOT NULL)
           GROUP BY period ORDER BY period""",
    )
    approx_rows = sorted(collect_rows(travel.approx_distinct_routes(spark, odd_dir)))
    for actual, (period, trip_count, route_count) in zip(
        approx_rows, exact_rows, strict=True
    ):
        assert actual[:2] == (period, trip_count) and abs(
            actual[2] - route_count
        ) <= max(0.05 * route_count, 2)


def test_frequent_routes_meet_minimum_support(spark, odd_dir):
    expected = query(
        odd_dir,
        """SELECT pickup_zone_id, dropoff_zone_id, trips, sum(trips) OVER ()::BIGINT AS total
           FROM route_counts QUALIFY 1000 * trips >= total""",
    )
    assert_rows_equal(travel.approx_frequent_routes(spark, odd_dir), expected)


def test_shuffle_and_split_preserve_all_trips(spark, odd_dir):
    shuffled_df = preparation.shuffle_trips(spark, odd_dir)
    assert_rows_equal(
        shuffled_df.drop("position"),
        query(odd_dir, "SELECT trip_id, pickup_ts FROM trips"),
    )
    cleaned_rows = query(
        odd_dir, "SELECT trip_id, pickup_borough, duration_h FROM cleaned"
    )
    split_df = preparation.split_train_test(spark, odd_dir)
    assert_rows_equal(split_df.drop("split"), cleaned_rows)
    assert split_df.filter("split = 'train'").count() == len(cleaned_rows) * 4 // 5


def test_numbered_trips_are_written_in_row_id_order(
    spark, data_dir, tmp_path, unmerged_partitions
):
    count = preparation.assign_row_ids(spark, data_dir, str(tmp_path)).count()
    files = sorted((tmp_path / "numbered_trips").glob("*.parquet"))
    row_ids = [
        row_id for file in files for row_id in pq.read_table(file)["row_id"].to_pylist()
    ]
    assert len(files) > 1 and row_ids == list(range(count))


def test_build_features_overwrites_previous_output(spark, data_dir, odd_dir, tmp_path):
    for input_dir in (odd_dir, data_dir):
        preparation.build_features_full(spark, input_dir, str(tmp_path))
    for output_name, stage in (("enriched", "enriched"), ("features_full", "cleaned")):
        ids = pq.read_table(tmp_path / output_name, columns=["trip_id"])
        assert_rows_equal(ids, query(data_dir, f"SELECT trip_id FROM {stage}"))


def test_quarantine_partitions_raw_trips_by_outcome(spark, odd_dir, tmp_path):
    rejected_df = rejections.quarantine_trips(spark, odd_dir, str(tmp_path))
    accepted, quarantined = (
        pq.read_table(tmp_path / f"judged_trips/outcome={outcome}", partitioning=None)
        for outcome in ("accepted", "rejected")
    )
    assert accepted.column_names == quarantined.column_names == [*TRIPS.names, "reason"]
    assert (accepted["reason"].null_count, quarantined["reason"].null_count) == (
        len(accepted),
        0,
    )
    assert_rows_equal(
        accepted.select(["trip_id"]), query(odd_dir, "SELECT trip_id FROM cleaned")
    )
    assert [(len(accepted) + rejected_df.count(),)] == query(
        odd_dir, "SELECT count(*) FROM trips"
    )
