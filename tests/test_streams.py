"""Streaming tests. Each stream restarts for every new input, simulating a crash after its last batch."""

from itertools import count
from math import nan

import pyarrow.parquet as pq
import pytest

from kerbline.learning.boosting import BoostingParams, TrainingSet, predict
from kerbline.operators.features import FULL_FEATURES, enrich, add_calendar_features
from kerbline.plans import live
from kerbline.plans.inputs import read_trip_inputs
from kerbline.sources.stored_table import StoredTable
from kerbline.streaming.feeds import TriggerOptions, stream_table
from kerbline.streaming.trips import start_top_routes
from tests.records import (
    make_weather_response,
    parse_datetime,
    make_edge,
    make_lookup_tables,
    make_node,
    make_payload,
    make_place,
    make_request,
    make_trip,
    make_weather_hour,
)
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    assert_tables_equal,
    write_tables,
)


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes records to the inbox as new Parquet files."""
    file_ids = count()

    def write(**tables):
        for name, records in tables.items():
            (table_dir := tmp_path / "inbox" / name).mkdir(parents=True, exist_ok=True)
            pq.write_table(
                make_arrow_table(name, records), table_dir / f"{next(file_ids)}.parquet"
            )

    return write


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job, then deletes its last checkpoint commit to force a replay."""

    def run_and_drop_last_commit(job, **kwargs):
        output_df = job(
            spark, inbox=f"{tmp_path}/inbox", out_dir=f"{tmp_path}/out", **kwargs
        )
        commits_dir = tmp_path / "out" / "checkpoint" / "commits"
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)
        return output_df

    return run_and_drop_last_commit


def test_enriched_trips_are_appended_exactly_once(spark, tmp_path, deliver, run):
    trips = [
        make_trip(1),
        make_trip(2, extra=nan),
        make_trip(3),
        make_trip(4, pickup_zone_id=9),
    ]
    data_dir = write_tables(tmp_path / "data", trips=trips, **make_lookup_tables())
    for batch in (trips[2:], trips[:2]):
        deliver(trips=batch)
        output_df = run(live.stream_enrich_trips, data_dir=data_dir)
    assert output_df.count() == 2
    assert_tables_equal(output_df, enrich(*read_trip_inputs(spark, data_dir)))


def test_file_missing_required_column_is_rejected_until_fixed(tmp_path, deliver, run):
    data_dir = write_tables(tmp_path / "data", **make_lookup_tables())
    deliver(trips=[make_trip(1)])
    late_trips = make_arrow_table("trips", [make_trip(2), make_trip(3)])
    path = tmp_path / "inbox/trips/late.parquet"
    pq.write_table(late_trips.drop_columns("cbd_congestion_fee"), path)
    with pytest.raises(Exception, match="late.parquet: cbd_congestion_fee is missing"):
        run(live.stream_enrich_trips, data_dir=data_dir)
    pq.write_table(late_trips.drop_columns("tip_amount"), path)
    for _ in range(2):
        output_df = run(live.stream_enrich_trips, data_dir=data_dir)
        assert_rows_equal(output_df.select("trip_id"), [(1,), (2,), (3,)])


@pytest.mark.parametrize("name", ["payload_id", "fetched_at", "start_date", "body"])
def test_missing_column_of_any_type_is_detected(tmp_path, run, name):
    (table_dir := tmp_path / "inbox" / "weather_payloads").mkdir(parents=True)
    payloads = make_arrow_table("weather_payloads", [make_payload(1, None)])
    pq.write_table(payloads.drop_columns(name), table_dir / "0.parquet")
    with pytest.raises(Exception, match=f"{name} is missing"):
        run(live.stream_weather_upsert)


def test_streaming_scoring_matches_batch_scoring(spark, tmp_path, deliver, run):
    trips = [
        make_trip(n, seconds=60 * n - 150, distance_mi=n / 4) for n in range(1, 41)
    ]
    data_dir = write_tables(tmp_path / "data", trips=trips, **make_lookup_tables())
    model_dir = f"{tmp_path}/model"
    features_df = add_calendar_features(enrich(*read_trip_inputs(spark, data_dir)))
    model = TrainingSet(features_df, FULL_FEATURES).fit(BoostingParams(2, 0.5, 2))
    model.save(model_dir)
    for batch in (trips[:10], trips[10:]):
        deliver(trips=batch)
        output_df = run(live.stream_score_trips, data_dir=data_dir, model_dir=model_dir)
    columns = ("trip_id", "duration_h", "predicted_h")
    assert_tables_equal(
        output_df.select(*columns), predict(model, features_df).select(*columns)
    )


def test_late_trips_are_counted_in_their_event_time_hour(deliver, run):
    deliver(
        trips=[
            make_trip(1, "2025-03-09 02:59"),
            make_trip(2, "2090-01-01 00:00", seconds=0),
        ]
    )
    run(live.stream_hourly_zone_counts)
    late_trips = [
        make_trip(3, "2025-03-09 02:00", 2700),
        make_trip(4, "2025-03-09 02:10", dropoff_ts=None),
    ]
    deliver(
        trips=[
            *late_trips,
            make_trip(5, pickup_ts=None),
            make_trip(6, pickup_zone_id=None),
        ]
    )
    assert_rows_equal(
        run(live.stream_hourly_zone_counts),
        [
            (1, parse_datetime("2025-03-09 02:00"), 3, 2, 0.5),
            (1, parse_datetime("2090-01-01"), 1, 0, None),
        ],
    )


def test_quality_counters_are_published_after_each_batch(deliver, run):
    deliver(trips=[make_trip(1, seconds=-10, fare_amount=-1.0)])
    assert_rows_equal(
        run(live.stream_quality_counters), [("2025-01", 1, 1, 0, 0, 1, -10.0, None)]
    )
    deliver(
        trips=[
            make_trip(2, seconds=10, extra=nan),
            make_trip(3, seconds=30, extra=-1.0),
        ]
    )
    assert_rows_equal(
        run(live.stream_quality_counters), [("2025-01", 3, 1, 1, 1, 1, 10.0, 20.0)]
    )


def test_route_entering_top_routes_includes_earlier_trips(deliver, run):
    deliver(
        trips=[
            make_trip(0, dropoff_zone_id=zone_id)
            for zone_id in [*range(10), *range(11)]
        ]
    )
    assert run(live.stream_top_routes).filter("dropoff_zone_id = 10").isEmpty()
    deliver(trips=[make_trip(0, dropoff_zone_id=zone_id) for zone_id in (10, 10, None)])
    expected = [(1, "1 - 10", 3), *((n + 2, f"1 - {n}", 2) for n in range(9))]
    assert_rows_equal(
        run(live.stream_top_routes).select("rank", "route", "trips"), expected
    )


def test_processing_time_trigger_keeps_stream_active(spark, tmp_path, deliver):
    deliver(trips=[make_trip(1)])
    trigger = TriggerOptions(every="1 second", files_per_batch=1)
    trips_df = stream_table(spark, f"{tmp_path}/inbox", "trips", trigger)
    stream = start_top_routes(trips_df, f"{tmp_path}/out", trigger)
    try:
        deliver(trips=[make_trip(2)])
        stream.query.processAllAvailable()
        assert stream.query.isActive
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert_rows_equal(stream.output().select("trips"), [(2,)])
    finally:
        stream.query.stop()


def test_trips_join_weather_regardless_of_arrival_order(deliver, run):
    deliver(
        trips=[make_trip(1, "2025-01-31 23:30"), make_trip(2)],
        weather=[make_weather_hour("2025-01-10 10")],
    )
    assert_rows_equal(run(live.stream_trips_with_weather).select("trip_id"), [(2,)])
    deliver(
        trips=[
            make_trip(3),
            make_trip(4, "2025-06-01 00:00"),
            make_trip(5, pickup_ts=None),
        ],
        weather=[make_weather_hour("2025-02-01 00:00", rain=nan)],
    )
    assert_rows_equal(
        run(live.stream_trips_with_weather).select("trip_id", "weather_ts", "rain"),
        [
            (1, parse_datetime("2025-02-01"), None),
            (2, parse_datetime("2025-01-10 10"), 0.0),
            (3, parse_datetime("2025-01-10 10"), 0.0),
        ],
    )


def test_weather_upsert_keeps_latest_reading_and_quarantines_malformed_payloads(
    spark, tmp_path, deliver, run
):
    hour = "2025-01-05T10:00"
    next_hour = "2025-01-05T11:00"
    deliver(
        weather_payloads=[
            make_payload(1, make_weather_response(hour, value=1), "2025-03-01"),
            make_payload(2, "{"),
        ]
    )
    run(live.stream_weather_upsert)
    deliver(
        weather_payloads=[
            make_payload(
                3, make_weather_response(hour, next_hour, value=3), "2025-02-01"
            )
        ]
    )
    assert_rows_equal(
        run(live.stream_weather_upsert).select(
            "weather_ts", "payload_id", "versions", "rain"
        ),
        [(parse_datetime(hour), 1, 2, 1.0), (parse_datetime(next_hour), 3, 1, 3.0)],
    )
    quarantine_df = StoredTable(spark, f"{tmp_path}/out/quarantine").read()
    assert_rows_equal(
        quarantine_df.select("payload_id", "status", "body"), [(2, "unreadable", "{")]
    )


def test_route_requests_are_deduplicated_within_and_across_batches(
    tmp_path, deliver, run
):
    data_dir = write_tables(
        tmp_path / "data",
        road_nodes=[make_node(n, 40.0, n / 100) for n in (1, 2, 3)],
        road_edges=[
            make_edge(1, 2, 10.0),
            make_edge(2, 3, 10.0),
            make_edge(1, 3, 25.0),
        ],
        gazetteer=[make_place(1, "West", 40.0, 0.0), make_place(2, "East", 40.0, 1.0)],
    )
    request = make_request(7, "West", "East")
    deliver(route_requests=[request, request, make_request(8, "East", "West")])
    run(live.stream_route_requests, data_dir=data_dir)
    deliver(
        route_requests=[request, make_request(5, "East", "East", requested_at=None)]
    )
    assert_rows_equal(
        run(live.stream_route_requests, data_dir=data_dir),
        [(7, 1, 20.0, "1-2-3"), (7, 2, 25.0, "1-3"), (5, 1, 0.0, "3")],
    )
