"""Synthetic edge-case rows that are appended to the smallest test tables."""

from math import inf, nan

from tests.records import (
    make_weather_response,
    make_edge,
    make_node,
    make_payload,
    make_place,
    make_request,
    make_trace,
    make_trip,
    make_weather_hour,
    make_zone,
)

_HOUR = "2025-01-05T10:00"
_NEXT_HOUR = "2025-01-05T11:00"
# A southern-hemisphere island that straddles the antimeridian.
_NON_ASCII_BOROUGH = "Ōdd Isle"

_TRIPS = [
    make_trip(1, "2025-01-10 00:30"),
    make_trip(2, "2025-01-10 01:30"),
    make_trip(3, "2025-01-31 23:30"),
    make_trip(4, "2025-03-09 01:45", file_month="2025-03"),
    make_trip(5, "2025-03-09 02:30:00.000001", file_month="2025-03"),
    make_trip(6, "1969-12-31 23:30", seconds=0.25),
    make_trip(7, seconds=0),
    make_trip(8, seconds=-60),
    make_trip(9, seconds=90_000),
    make_trip(10, distance_mi=inf),
    make_trip(11, distance_mi=nan),
    make_trip(12, distance_mi=0.001),
    make_trip(13, distance_mi=-0.0),
    make_trip(14, distance_mi=-2.0),
    make_trip(15, congestion_surcharge=-0.0, extra=-0.0),
    make_trip(16, congestion_surcharge=2.501),
    make_trip(17, congestion_surcharge=-0.001),
    make_trip(18, airport_fee=None, extra=nan),
    make_trip(19, pickup_ts=None),
    make_trip(20, dropoff_ts=None, vendor_id=None),
    make_trip(21, pickup_zone_id=None),
    make_trip(22, dropoff_zone_id=-(2**40)),
    make_trip(23, fare_amount=-12.0, payment_type=4),
    make_trip(24, fare_amount=-12.0, vendor_id=None),
    make_trip(25, "2024-06-01 10:00"),
    make_trip(26, "2024-06-01 11:00"),
    make_trip(27, "2024-06-01 12:00"),
    *(make_trip(30 + n, pickup_zone_id=901 + n, dropoff_zone_id=903) for n in range(4)),
    # Duplicates of one trip. Their identical durations must not be flagged as outliers.
    *(
        make_trip(100 + n, seconds=777.7, pickup_zone_id=904, dropoff_zone_id=904)
        for n in range(1500)
    ),
    make_trip(-(2**63)),
    make_trip(2**63 - 1),
]

_RESPONSE_BODIES = [
    make_weather_response(_HOUR, _HOUR, rain=[1, 2]),
    make_weather_response(_HOUR, _NEXT_HOUR, value=None),
    make_weather_response("2025-03-09T02:00", value=1e-7),
    make_weather_response(),
    f"\n {make_weather_response(_NEXT_HOUR)} \n",
    make_weather_response(_HOUR) + " and more",
    f"[{make_weather_response(_HOUR)}]",
    "",
    "null",
    '{"hourly": []}',
    '{"Hourly": {}}',
    make_weather_response(_HOUR, rain=None),
    make_weather_response(_HOUR, rain="[1]"),
    make_weather_response(_HOUR, rain=["wet", "wetter"]),
    make_weather_response(_HOUR, rain=["1.5"]),
    make_weather_response(_HOUR, rain=[True]),
    make_weather_response(_HOUR, rain=[[1]]),
    make_weather_response("2025-02-29T00:00"),
    make_weather_response("2025-01-05T24:00"),
    make_weather_response("2025-01-05 10:00"),
    make_weather_response(None),
]

EDGE_CASE_ROWS = {
    "trips": _TRIPS,
    "zones": [
        make_zone(901, "N/A", "N/A"),
        make_zone(902, None, 'Quay; "Old"'),
        make_zone(903, "Éast ", "Two Places"),
        make_zone(904, "unknown", "Two Places"),
    ],
    "zone_aliases": [
        {"zone_name": zone_name, "place": place}
        for zone_name, place in [
            ("Two Places", "West Pier"),
            ("Two Places", "West Pier"),
            ("Two Places", "ÉAST PIER "),
            ("Two Places", "N/A"),
            ("N/A", "West Pier"),
            (None, "West Pier"),
            ('Quay; "Old"', None),
        ]
    ],
    "weather": [
        make_weather_hour("2024-06-01 10:00", rain=nan),
        make_weather_hour("2024-06-01 12:00"),
    ],
    "weather_payloads": [
        make_payload(n, body, "2030-01-01") for n, body in enumerate(_RESPONSE_BODIES)
    ],
    "road_nodes": [
        make_node(8, -17.0, 179.999, _NON_ASCII_BOROUGH),
        make_node(9, -17.001, 180.0, _NON_ASCII_BOROUGH),
        make_node(10, -16.999, 180.0, _NON_ASCII_BOROUGH),
        make_node(11, -17.0, -179.999, _NON_ASCII_BOROUGH),
        make_node(12, -17.0, -179.999, _NON_ASCII_BOROUGH),
        make_node(13, -17.1, 179.9, _NON_ASCII_BOROUGH),
        make_node(14, -17.2, 179.9, _NON_ASCII_BOROUGH),
        make_node(15, 89.99, 10.0, None),
        make_node(16, 1.0, 1.0, "Walkers Only"),
    ],
    "road_edges": [
        *(
            make_edge(src, dst, 100.0)
            for src, dst in [(8, 9), (8, 10), (9, 11), (10, 11), (10, 11), (11, 12)]
        ),
        make_edge(9, 10, 0.0004),
        make_edge(10, 9, 0.0004),
        make_edge(8, 9, 100.0, edge_key=1, street_name="Twin"),
        make_edge(9, 11, 99.9999, edge_key=2, street_name=None),
        make_edge(11, 11, 5.0),
        make_edge(13, 13, 5.0),
        *(
            make_edge(8, 14, length, edge_key=n)
            for n, length in enumerate([0.0, -1.0, nan, inf])
        ),
        make_edge(8, 15, 50.0),
        make_edge(8, 99, 50.0),
        make_edge(16, 16, 5.0, network_type="walk"),
    ],
    "gazetteer": [
        make_place(1, "West Pier", None, 179.0),
        make_place(2, "west pier  ", -17.0, 179.9989),
        make_place(3, "West Pier", -17.1, 179.9),
        make_place(4, "Éast Pier, Tarnmark, Ovrenia", -17.0, -179.999),
        make_place(5, "Loop", -17.2, 179.9),
        make_place(6, "Pole", 90.0, -170.0),
        make_place(7, "Nowhere", nan, 0.0),
        make_place(8, " ", 0.0, 0.0),
    ],
    "route_requests": [
        *[
            make_request(
                1,
                " WEST PIER, Tarnmark, Ovrenia ",
                "ÉAST PIER",
                area=_NON_ASCII_BOROUGH,
            )
        ]
        * 40,
        make_request(2, "Éast Pier", "West Pier", area=_NON_ASCII_BOROUGH),
        make_request(3, "Loop", "loop", area=_NON_ASCII_BOROUGH, requested_at=None),
        make_request(4, "West Pier", "Pole", area=_NON_ASCII_BOROUGH),
        make_request(5, "West Pier\t", "Loop", area=_NON_ASCII_BOROUGH),
        make_request(6, "West Pier", "", area=_NON_ASCII_BOROUGH),
        make_request(7, None, "Nowhere", area=_NON_ASCII_BOROUGH),
        make_request(8, "West Pier", "Loop", area="Walkers Only"),
        make_request(9, "West Pier", "Loop", area=None),
        *(
            make_request(100 + n, "West Pier", "Éast Pier", area=_NON_ASCII_BOROUGH)
            for n in range(60)
        ),
    ],
    "trip_traces": make_trace(
        -1, "2025-03-09 02:30", (1, 0), (2, 9.5), (1, 9.5), (None, 20), (2, None)
    ),
}
