from math import nan

import pytest

from kerbline.operators.cleaning import (
    drop_by_id,
    build_outlier_condition,
    without_hour_wraparound,
)
from kerbline.operators.enrichment import join_zone_places, build_zone_places
from kerbline.operators.features import (
    BASIC_FEATURES,
    FULL_FEATURES,
    LEAKY_FEATURES,
    PRE_TRIP_FEATURES,
    basic_features,
    enrich,
    full_features,
    add_rejection_reason,
)
from kerbline.operators.profiling import column_statistics
from tests.records import make_trip, make_weather_hour, make_zone
from tests.support import assert_rows_equal, make_input_df, collect_rows


@pytest.fixture(scope="module")
def zones(spark):
    records = [
        make_zone(1, "North", "Quay"),
        make_zone(2, "Unknown", "N/A"),
        make_zone(3, "N/A", "Mill"),
    ]
    return make_input_df(spark, "zones", records)


@pytest.fixture(scope="module")
def weather(spark):
    records = [
        make_weather_hour("2025-01-10 10:00"),
        make_weather_hour("2025-01-10 11:00"),
    ]
    return make_input_df(
        spark, "weather", [*records, make_weather_hour("2025-01-10 12:00", rain=nan)]
    )


def collect_trip_ids(df):
    return {trip_id for (trip_id,) in collect_rows(df.select("trip_id"))}


def test_feature_counts_and_no_leakage_in_pre_trip_features():
    assert (len(BASIC_FEATURES), len(FULL_FEATURES)) == (16, 25)
    assert set(PRE_TRIP_FEATURES) <= set(FULL_FEATURES) - set(LEAKY_FEATURES)


def test_trips_are_kept_or_rejected_by_first_failed_rule(spark, zones, weather):
    cases = [
        ({"fare_amount": 0.0, "extra": -1.0, "passenger_count": None}, None),
        ({"distance_mi": -3.0}, None),
        ({"airport_fee": nan, "pickup_zone_id": 3}, "missing_value"),
        ({"seconds": 0, "pickup_zone_id": 3}, "undefined_speed"),
        ({"pickup_zone_id": 3, "pickup": "2025-01-10 13:00"}, "no_borough"),
        ({"dropoff_zone_id": 99}, "no_borough"),
        ({"pickup": "2025-01-10 11:30", "fare_amount": -1.0}, "no_weather"),
        ({"fare_amount": -1.0, "seconds": 500_000}, "negative_fare"),
        ({"seconds": 80_000, "congestion_surcharge": -2.5}, "duration_outlier"),
        ({"seconds": -60, "congestion_surcharge": -2.5}, "negative_duration"),
        ({"congestion_surcharge": -2.5}, "negative_surcharge"),
        # This trip would be an outlier if the bounds were computed after the other filters.
        ({"seconds": 9000}, None),
        *[({}, None)] * 30,
    ]
    trips_df = make_input_df(
        spark,
        "trips",
        (make_trip(n, **overrides) for n, (overrides, _) in enumerate(cases)),
    )
    expected_reasons = {n: reason for n, (_, reason) in enumerate(cases)}
    validated_df = add_rejection_reason(trips_df, zones, weather)
    assert_rows_equal(
        validated_df.select("trip_id", "reason"), expected_reasons.items()
    )
    valid_ids = {n for n, reason in expected_reasons.items() if reason is None}
    assert (
        collect_trip_ids(full_features(enrich(trips_df, zones, weather))) == valid_ids
    )
    assert (
        collect_trip_ids(
            drop_by_id(trips_df, validated_df.filter("reason IS NOT NULL"))
        )
        == valid_ids
    )


def test_basic_features_ignore_fares_and_round_only_pickup_time(spark, zones, weather):
    records = [
        make_trip(1, "2025-01-10 10:40", airport_fee=None),
        make_trip(2, seconds=-3600, congestion_surcharge=-2.5),
        make_trip(3, rate_code=None),
    ]
    features_df = basic_features(make_input_df(spark, "trips", records), zones, weather)
    actual_df = features_df.select(
        "trip_id", "pickup_hour", "dropoff_hour", "avg_speed"
    )
    assert_rows_equal(actual_df, [(1, 11, 10, 12.0), (2, 10, 9, -3.0)])


@pytest.mark.parametrize(
    "values",
    [[], [5.0], [0.1] * 1000, [-3.0, 3.0, *[0.0] * 17]],
    ids=["no rows", "one row", "constant", "on the bound"],
)
def test_edge_case_inputs_have_no_outliers(spark, values):
    df = spark.createDataFrame([(value,) for value in values], "x double").coalesce(1)
    assert df.filter(build_outlier_condition(df, "x")).isEmpty()


def test_wraparound_filter_also_drops_trips_across_midnight(spark):
    records = [
        make_trip(1),
        make_trip(2, "2025-01-10 23:20"),
        make_trip(3, dropoff_ts=None),
    ]
    assert collect_trip_ids(
        without_hour_wraparound(make_input_df(spark, "trips", records))
    ) == {1, 3}


def test_join_fans_out_on_distinct_places_but_not_duplicate_aliases(spark, zones):
    pairs = [("Quay", "A"), ("Quay", "A"), ("Quay", "B"), ("Mill", "C"), ("N/A", "D")]
    aliases_df = make_input_df(
        spark, "zone_aliases", ({"zone_name": n, "place": p} for n, p in pairs)
    )
    trips_df = make_input_df(
        spark,
        "trips",
        [make_trip(1, dropoff_zone_id=3), make_trip(2, pickup_zone_id=3)],
    )
    matched_rows = [(1, "A", "C"), (1, "B", "C")]
    for how, expected in {
        "inner": matched_rows,
        "left": [*matched_rows, (2, "C", None)],
    }.items():
        joined_df = join_zone_places(
            trips_df, build_zone_places(zones, aliases_df), how
        )
        assert_rows_equal(
            joined_df.select("trip_id", "pickup_place", "dropoff_place"), expected
        )


def test_constant_column_has_null_correlation(spark):
    df = spark.range(3).selectExpr(
        "id * 1e0 AS label", "4 - 2 * id AS falls", "0.1e0 AS flat"
    )
    assert_rows_equal(
        column_statistics(df, ["falls", "flat"], "label"),
        [("falls", 2.0, 2.0, 0.0, 4.0, -1.0), ("flat", 0.1, 0.0, 0.1, 0.1, None)],
    )
