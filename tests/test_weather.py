import logging
from datetime import date
from pathlib import Path

import pytest

from kerbline.operators.weather import (
    explode_hourly_readings,
    newest_readings,
    parse_payloads,
)
from kerbline.plans.loading import ingest_weather_files
from kerbline.plans.weather import (
    export_city_weather,
    flatten_weather_payloads,
    validate_weather_payloads,
)
from kerbline.sources.stored_table import StoredTable
from kerbline.sources.weather_table import upsert_payloads
from tests.records import make_weather_response, parse_datetime, make_payload
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    get_final_plan,
    make_input_df,
    write_tables,
)

HOUR = "2025-01-05T10:00"
NEXT_HOUR = "2025-01-05T11:00"
MONTHLY_TIMESTAMPS = [
    f"{year}-{month:02}-05T10:00" for year in (2024, 2025) for month in range(1, 13)
]

# The malformed response bodies are synthetic test data.
STATUS_BY_BODY = {
    make_weather_response(HOUR, NEXT_HOUR, value=None): "ok",
    make_weather_response("2025-03-09T02:00", value=3): "ok",
    make_weather_response("2024-02-29T23:59", other_field=["x", "y"]): "ok",
    make_weather_response(): "ok",
    f"\r\n {make_weather_response(HOUR)}\t": "ok",
    make_weather_response().replace(
        '"elevation": 12', '"_end": "soon", "corrupt": 1'
    ): "ok",
    make_weather_response().replace("12", '12, "elevation": 13'): "ok",
    make_weather_response(HOUR) + ',{"_end":true}]} junk': "unreadable",
    '{"note": 1, "note": 2}': "no_hourly",
    make_weather_response(HOUR, rain=[]).replace("12", '12, "elevation": 13'): "uneven",
    None: "unreadable",
    "": "unreadable",
    "null": "unreadable",
    "7": "unreadable",
    "<html>Busy</html>": "unreadable",
    make_weather_response(HOUR)[:-1]: "unreadable",
    make_weather_response(HOUR) + "}": "unreadable",
    make_weather_response(HOUR) * 2: "unreadable",
    make_weather_response(HOUR).replace("1.5]", "1.5,]"): "unreadable",
    make_weather_response(HOUR) + '],"more":[1': "unreadable",
    f"{make_weather_response(HOUR)},{make_weather_response(HOUR)}": "unreadable",
    f"[{make_weather_response(HOUR)}]": "unreadable",
    make_weather_response(HOUR).replace('"', "'"): "unreadable",
    make_weather_response(HOUR, value=float("nan")): "unreadable",
    '{"error": true}': "no_hourly",
    '{"hourly": null}': "no_hourly",
    '{"hourly": [1]}': "no_hourly",
    '{"hourly": "{}"}': "no_hourly",
    make_weather_response(HOUR).replace("hourly", "Hourly"): "no_hourly",
    '{"hourly": {}}': "missing_array",
    make_weather_response(HOUR).replace("rain", "Rain"): "missing_array",
    make_weather_response(HOUR, rain=None): "missing_array",
    make_weather_response(HOUR, rain={"0": 1}, showers=[]): "missing_array",
    make_weather_response(HOUR, rain="[1]"): "missing_array",
    make_weather_response(HOUR, rain=[]): "uneven",
    make_weather_response(HOUR, rain=["wet", "wetter"]): "uneven",
    make_weather_response(HOUR, rain=["1.5"]): "bad_value",
    make_weather_response(HOUR, rain=["NaN"]): "bad_value",
    make_weather_response(HOUR, rain=[""]): "bad_value",
    make_weather_response(HOUR, rain=[True]): "bad_value",
    make_weather_response(HOUR, rain=[[1]]): "bad_value",
    make_weather_response(None): "bad_value",
    make_weather_response(1736071200): "bad_value",
    make_weather_response("2025-02-29T00:00"): "bad_value",
    make_weather_response("2025-01-05T24:00"): "bad_value",
    make_weather_response("2025-01-05T10:00:00"): "bad_value",
    make_weather_response("2025-1-5T10:00"): "bad_value",
    make_weather_response(HOUR + "\n"): "bad_value",
}


def test_parse_payloads_assigns_first_matching_status(spark):
    records = (
        make_payload(payload_id, body) for payload_id, body in enumerate(STATUS_BY_BODY)
    )
    parsed_df = parse_payloads(make_input_df(spark, "weather_payloads", records))
    assert_rows_equal(parsed_df.select("body", "status"), STATUS_BY_BODY.items())
    assert_rows_equal(
        explode_hourly_readings(parsed_df).select(
            "payload_id", "position", "weather_ts", "temperature"
        ),
        [
            (0, 0, parse_datetime(HOUR), None),
            (0, 1, parse_datetime(NEXT_HOUR), None),
            (1, 0, parse_datetime("2025-03-09 02:00"), 3.0),
            (2, 0, parse_datetime("2024-02-29 23:59"), 1.5),
            (4, 0, parse_datetime(HOUR), 1.5),
        ],
    )


def test_upsert_keeps_entire_latest_reading_regardless_of_arrival_order(
    spark, tmp_path
):
    newer_batch = [
        make_payload(1, make_weather_response(HOUR, value=1), "2025-02-02"),
        make_payload(
            2, make_weather_response(HOUR, HOUR, value=2, rain=[2, None]), "2025-02-02"
        ),
    ]
    older_batch = [
        make_payload(3, make_weather_response(HOUR, "2025-02-01T00:00", value=3)),
        make_payload(4, "", "2025-03-01"),
    ]
    for batch in (newer_batch, older_batch, newer_batch):
        weather_df = upsert_payloads(
            make_input_df(spark, "weather_payloads", batch), str(tmp_path)
        )
    assert_rows_equal(
        weather_df.select("weather_ts", "payload_id", "temperature", "rain"),
        [
            (parse_datetime(HOUR), 2, 2.0, None),
            (parse_datetime("2025-02-01"), 3, 3.0, 3.0),
        ],
    )


@pytest.fixture
def merge_plans(monkeypatch):
    """Capture the physical plan of every ``StoredTable`` write during the test."""
    plans, original_write = [], StoredTable._write

    def capture_plan_and_write(table, df, *partition_by):
        plans.append(get_final_plan(df))
        return original_write(table, df, *partition_by)

    monkeypatch.setattr(StoredTable, "_write", capture_plan_and_write)
    return plans


def test_multi_month_merge_shuffles_and_sorts_once(spark, tmp_path, merge_plans):
    for payload_id in (1, 2):
        batch_df = make_input_df(
            spark,
            "weather_payloads",
            [make_payload(payload_id, make_weather_response(*MONTHLY_TIMESTAMPS))],
        )
        weather_df = upsert_payloads(batch_df, str(tmp_path))
    assert [
        (plan.count("ShuffleQueryStage"), plan.count("Sort [")) for plan in merge_plans
    ] == [(1, 1)] * 2
    assert len(weather_df.inputFiles()) == len(MONTHLY_TIMESTAMPS)


def test_hour_with_many_versions_is_pre_aggregated_before_shuffle(
    spark, tmp_path, monkeypatch, merge_plans
):
    monkeypatch.setattr("kerbline.sources.weather_table._VERSIONS_PER_TASK", 5)
    batch = [
        make_payload(n, make_weather_response(*MONTHLY_TIMESTAMPS, HOUR, HOUR))
        for n in (1, 2)
    ]
    weather_df = upsert_payloads(
        make_input_df(spark, "weather_payloads", batch), str(tmp_path)
    )
    assert "partial_max" in merge_plans[0].rpartition("Exchange")[2]
    assert_rows_equal(
        weather_df.select("weather_ts", "payload_id"),
        ((parse_datetime(hour), 2) for hour in MONTHLY_TIMESTAMPS),
    )


def test_edge_case_readings_merge_consistently_when_partitions_span_multiple_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("kerbline.sources.stored_table._NEW_ROWS_PER_TASK", 8)
    hours = [
        *MONTHLY_TIMESTAMPS[6:18],
        *(f"2025-01-05T{hour:02}:00" for hour in range(24)),
    ]
    first_batch = [
        *(
            make_payload(1, make_weather_response(*hours, value=value), lat=-0.0)
            for value in (None, 2, 2, 1)
        ),
        make_payload(
            2, make_weather_response(*hours, value=3), lat=None, fetched_at=None
        ),
        make_payload(3, None),
    ]
    second_batch = [
        make_payload(0, make_weather_response(*hours[3:], value=4), lat=0.0),
        make_payload(
            None, make_weather_response(*hours[3:], value=None), lat=float("nan")
        ),
        make_payload(4, make_weather_response()),
    ]
    for batch in (first_batch, [], second_batch):
        upsert_payloads(make_input_df(spark, "weather_payloads", batch), str(tmp_path))
    table = StoredTable(spark, str(tmp_path))
    stored_df = table.read()
    assert len(stored_df.inputFiles()) > len(table.parts())
    parsed_df = parse_payloads(
        make_input_df(spark, "weather_payloads", first_batch + second_batch)
    )
    assert_tables_equal(
        stored_df,
        newest_readings(explode_hourly_readings(parsed_df)).select(stored_df.columns),
    )
    assert_rows_equal(
        stored_df.selectExpr("string(lat)").distinct(), [("0.0",), (None,)]
    )


def test_export_filters_by_location_and_inclusive_date_range(spark, tmp_path):
    timestamps = (
        "2025-05-01T23:00",
        "2025-05-02T23:00",
        "2025-05-02T00:00",
        "2025-05-03T00:00",
    )
    payloads = [
        make_payload(
            1,
            make_weather_response(*timestamps, visibility=[None] * 4),
            lat=1.0,
            lon=2.0,
        ),
        make_payload(2, "{}", lat=1.0, lon=2.0),
        make_payload(3, make_weather_response("2025-05-02T12:00")),
        make_payload(4, None),
    ]
    data_dir = write_tables(tmp_path / "in", weather_payloads=payloads)
    out_dir = str(tmp_path)
    export_city_weather(spark, data_dir, out_dir, 1.0, 2.0, "2025-05-02", "2025-05-02")
    (csv_path,) = Path(out_dir, "weather_csv").glob("*.csv")
    assert csv_path.read_text().splitlines() == [
        "Time,Temperature,Snowfall,Showers,Rain,Visibility,Precipitation,Wind_speed_10m",
        "2025-05-02T00:00,1.5,1.5,1.5,1.5,,1.5,1.5",
        "2025-05-02T23:00,1.5,1.5,1.5,1.5,,1.5,1.5",
    ]
    unusable_df = spark.read.parquet(f"{out_dir}/unusable_city_payloads")
    assert_rows_equal(unusable_df.select("payload_id", "status"), [(2, "no_hourly")])


def test_unusable_payloads_are_quarantined_and_counted(spark, tmp_path, caplog):
    payloads = [
        make_payload(1, make_weather_response(HOUR)),
        make_payload(2, "{}"),
        make_payload(3, make_weather_response()),
    ]
    data_dir = write_tables(tmp_path / "in", weather_payloads=payloads)
    validate_weather_payloads(spark, data_dir, str(tmp_path))
    quarantine_df = spark.read.parquet(f"{tmp_path}/unusable_payloads")
    assert_rows_equal(
        quarantine_df.select("payload_id", "status", "body"), [(2, "no_hourly", "{}")]
    )
    with caplog.at_level(logging.INFO, "kerbline"):
        assert flatten_weather_payloads(spark, data_dir).count() == 1
    assert "1 of 3 weather payloads are unusable" in caplog.text


def test_ingest_reads_whole_files_and_parses_metadata_from_paths(spark, tmp_path):
    valid_body = f"\r\n{make_weather_response(HOUR, town='Éastly')}\n"
    files = {
        "40.7128,-74.006/1_20250309T023000.000250_2025-01-05_2025-01-06.json": valid_body,
        "40.7128,-74.006/2_20250201T000000.000000_2025-01-07_2025-01-07.json": "<p>Büsy",
        "1.0E-4,5.0/3_20250201T000000.000000_2025-01-05_2025-01-06.json": valid_body,
    }
    for name, body in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(body.encode())

    def ingest(**filters):
        return ingest_weather_files(spark, f"{tmp_path}/in", str(tmp_path), **filters)

    date_range = date(2025, 1, 5), date(2025, 1, 6)
    assert_rows_equal(
        ingest(lat=40.7128, lon=-74.006, first_day="2025-01-06", last_day="2025-01-06"),
        [
            (
                1,
                parse_datetime("2025-03-09 02:30:00.000250"),
                40.7128,
                -74.006,
                *date_range,
                valid_body,
                "ok",
                1,
            )
        ],
    )
    assert_rows_equal(ingest().select("body"), ((body,) for body in files.values()))
    expected_statuses = [(1, "ok", 1), (2, "unreadable", None), (3, "ok", 1)]
    assert_rows_equal(
        validate_weather_payloads(spark, str(tmp_path)), expected_statuses
    )
    (tmp_path / "in" / "notes.json").write_text("{}")
    with pytest.raises(Exception, match="notes.json is not named like a saved answer"):
        ingest()
