import math
from math import inf, nan

import pytest
from pyspark.sql.functions import array, col, expr, lit, struct

from kerbline.functions import clock, geo, numbers, text
from tests.records import parse_datetime
from tests.support import collect_rows


def evaluate(spark, expression, schema, *inputs):
    rows = [row if isinstance(row, tuple) else (row,) for row in inputs]
    return [
        value
        for (value,) in collect_rows(
            spark.createDataFrame(rows, schema).select(expression)
        )
    ]


def evaluate_on_timestamps(spark, expression, *timestamps):
    return evaluate(
        spark,
        expression,
        "t timestamp_ntz",
        *(ts and parse_datetime(ts) for ts in timestamps),
    )


def test_round_to_hour_rounds_half_to_even(spark):
    cases = {
        "2025-01-01 00:30": "2025-01-01 00:00",
        "2025-01-01 01:30": "2025-01-01 02:00",
        "2025-01-01 02:30": "2025-01-01 02:00",
        "2025-01-01 02:30:00.000001": "2025-01-01 03:00",
        "2025-01-01 01:29:59.999999": "2025-01-01 01:00",
        "2025-01-31 23:30": "2025-02-01 00:00",
        "1969-12-31 22:30": "1969-12-31 22:00",
    }
    assert evaluate_on_timestamps(spark, clock.round_to_hour("t"), *cases) == list(
        map(parse_datetime, cases.values())
    )


def test_dst_gap_is_treated_as_a_regular_hour(spark):
    results_col = struct(
        clock.round_to_hour("t").alias("nearest"),
        clock.floor_to_hour("t").alias("start"),
        clock.add_hours("t", lit(-1)).alias("earlier"),
        clock.hour_of_day("t").alias("hour"),
        clock.minutes_after_midnight("t").alias("minute"),
        clock.hours_between(expr("timestamp_ntz '2025-03-09 01:10:59'"), "t").alias(
            "elapsed"
        ),
    )
    dst_gap_result, null_result = evaluate_on_timestamps(
        spark, results_col, "2025-03-09 02:10:59", None
    )
    assert dst_gap_result == {
        "nearest": parse_datetime("2025-03-09 02:00"),
        "start": parse_datetime("2025-03-09 02:00"),
        "earlier": parse_datetime("2025-03-09 01:10:59"),
        "hour": 2,
        "minute": 130,
        "elapsed": 1.0,
    }
    assert set(null_result.values()) == {None}


def test_durations_preserve_sign_and_microsecond_precision(spark):
    duration_col = clock.micros_between(
        expr("timestamp_ntz '2025-01-01 00:00:01'"), "t"
    )
    assert evaluate_on_timestamps(
        spark, duration_col, "2025-01-01 00:00:01.000007", "2025-01-01"
    ) == [7, -1_000_000]


def test_timestamp_format_and_parse_round_trip(spark):
    formatted = ["2025-03-09T02:00", "2025-01-01T10:00:30", "2025-01-01T00:00:00.25"]
    assert (
        evaluate_on_timestamps(spark, clock.format_local_timestamp("t"), *formatted)
        == formatted
    )
    assert evaluate(
        spark, clock.parse_local_timestamp("t"), "t string", *formatted
    ) == [*map(parse_datetime, formatted)]


@pytest.mark.parametrize(
    "written", ["2025-02-30T10:00", "2025-01-01T10:00Z", "2025", None]
)
def test_unparseable_timestamp_raises(spark, written):
    with pytest.raises(Exception, match="cannot read the time"):
        evaluate(spark, clock.parse_local_timestamp("t"), "t string", written)


def test_average_speed_rounds_in_double_precision_and_is_null_if_zero_or_undefined(
    spark,
):
    cases = {
        (0.545, 1.0): 0.55,
        (0.575, 1.0): 0.57,
        (1.015, 1.0): 1.01,
        (5.0, -1.0): -5.0,
        (0.0, 1.0): None,
        (1.0, 0.0): None,
        (0.004, 1.0): None,
        (-0.004, 1.0): None,
        (inf, 1.0): None,
        (nan, 1.0): None,
    }
    actual = evaluate(
        spark, numbers.average_speed("d", "h"), "d double, h double", *cases
    )
    assert actual == list(cases.values())


def test_format_amount_uses_two_decimals_and_normalizes_negative_zero(spark):
    formatted = evaluate(
        spark, text.format_amount("x"), "x double", -2.5, -0.0, -0.001, 1234.5
    )
    assert formatted == ["-2.50", "0.00", "0.00", "1234.50"]


def test_normalize_place_name_lowercases_trims_and_strips_suffix_once(spark):
    cases = {
        " ÉLM  Row, Land ": "élm  row",
        "A, land, LAND": "a, land",
        "\tA": "\ta",
        ", Land": "",
    }
    assert evaluate(
        spark, text.normalize_place_name("t", ", Land"), "t string", *cases
    ) == list(cases.values())


def test_great_circle_distances(spark):
    distance_col = geo.haversine_distance_m("a", "b", "c", "d")
    pairs = [
        (40.7, -74.1, 40.7, -74.1),
        (0.0, 179.5, 0.0, -179.5),
        (30.0, 0.0, -30.0, 180.0),
    ]
    metres_per_degree = geo.EARTH_RADIUS_M * math.pi / 180
    actual = evaluate(
        spark, distance_col, "a double, b double, c double, d double", *pairs
    )
    assert actual == [
        0.0,
        pytest.approx(metres_per_degree),
        pytest.approx(180 * metres_per_degree),
    ]


def snyder_transverse_mercator(lat: float, lon_offset: float) -> tuple[float, float]:
    """Project a point with a different series from the library's, as an independent reference.

    See Snyder, Map Projections (1987), equations 8-9 and 8-10.
    """
    radius, e2 = 6_378_137.0, 0.00669437999014
    phi = math.radians(lat)
    midpoints = [phi * (step + 0.5) / 20_000 for step in range(20_000)]
    meridian_arc = (
        radius
        * (1 - e2)
        * phi
        / 20_000
        * sum((1 - e2 * math.sin(x) ** 2) ** -1.5 for x in midpoints)
    )
    n = radius / math.sqrt(1 - e2 * math.sin(phi) ** 2)
    ep2 = e2 / (1 - e2)
    t = math.tan(phi) ** 2
    c = ep2 * math.cos(phi) ** 2
    a = math.radians(lon_offset) * math.cos(phi)
    x = (
        a
        + (1 - t + c) * a**3 / 6
        + (5 - 18 * t + t**2 + 72 * c - 58 * ep2) * a**5 / 120
    )
    y = a**2 / 2 + (5 - t + 9 * c + 4 * c**2) * a**4 / 24
    y += (61 - 58 * t + t**2 + 600 * c - 330 * ep2) * a**6 / 720
    return 0.9996 * n * x, 0.9996 * (meridian_arc + n * math.tan(phi) * y)


def test_utm_coordinates_match_snyder_series_within_one_millimetre(spark):
    points = [(0.0, -75.0), (40.7128, -74.006), (-33.9, 151.2), (69.6, 18.9)]
    zone = geo.utm_zone("lon")
    utm_col = array(zone, *geo.utm_coordinates("lat", "lon", zone, col("lat") < 0))
    actual = evaluate(spark, utm_col, "lat double, lon double", *points)
    assert [zone for zone, _, _ in actual] == [18, 18, 56, 34]
    for (lat, lon), (zone, easting, northing) in zip(points, actual, strict=True):
        x, y = snyder_transverse_mercator(lat, lon - (6 * zone - 183))
        assert easting == pytest.approx(500_000 + x, abs=1e-3)
        assert northing == pytest.approx(y + (10_000_000 if lat < 0 else 0), abs=1e-3)
