"""Factories for test input records. All data is synthetic, including the malformed records."""

import json
from datetime import date, datetime, timedelta

_HOURLY_VARIABLES = (
    "temperature_2m",
    "snowfall",
    "showers",
    "rain",
    "visibility",
    "precipitation",
    "wind_speed_10m",
)

parse_datetime = datetime.fromisoformat


def make_trip(
    trip_id: int, pickup: str = "2025-01-10 10:10", seconds: float = 900, **overrides
) -> dict:
    """Build a valid three-mile trip, then apply ``overrides``."""
    return {
        "trip_id": trip_id,
        "vendor_id": 1,
        "pickup_ts": parse_datetime(pickup),
        "dropoff_ts": parse_datetime(pickup) + timedelta(seconds=seconds),
        "passenger_count": 1,
        "distance_mi": 3.0,
        "rate_code": 1,
        "store_and_fwd_flag": "N",
        "pickup_zone_id": 1,
        "dropoff_zone_id": 2,
        "payment_type": 1,
        "fare_amount": 12.0,
        "extra": 1.0,
        "mta_tax": 0.5,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "improvement_surcharge": 0.3,
        "total_amount": 19.05,
        "congestion_surcharge": 2.5,
        "airport_fee": 0.0,
        "cbd_congestion_fee": 0.75,
        "file_month": "2025-01",
    } | overrides


def make_zone(zone_id: int, borough: str | None, zone_name: str | None = None) -> dict:
    return {
        "zone_id": zone_id,
        "borough": borough,
        "zone_name": zone_name,
        "service_zone": "Cab",
    }


def make_weather_hour(hour: str, **overrides) -> dict:
    """Build an hourly reading with zero precipitation and null visibility, then apply ``overrides``."""
    no_precipitation = dict.fromkeys(
        ("snowfall", "showers", "rain", "precipitation"), 0.0
    )
    return {
        "weather_ts": parse_datetime(hour),
        "temperature": 4.0,
        "wind_speed_10m": 9.0,
        **no_precipitation,
    } | overrides


def make_lookup_tables() -> dict[str, list[dict]]:
    """Build the zone and weather records that a default :func:`make_trip` joins to."""
    zones = [make_zone(1, "North"), make_zone(2, "South")]
    return {"zones": zones, "weather": [make_weather_hour("2025-01-10 10:00")]}


def make_weather_response(
    *times: object, value: object = 1.5, **overrides: object
) -> str:
    """Build a weather API response with ``value`` for every variable; ``overrides`` replace hourly arrays."""
    hourly = {
        "time": list(times),
        **{name: [value] * len(times) for name in _HOURLY_VARIABLES},
    } | overrides
    return json.dumps({"elevation": 12, "hourly": hourly})


def make_payload(
    payload_id: int, body: str | None, fetched: str = "2025-02-01", **overrides
) -> dict:
    """Build a stored weather API response for the city's coordinates."""
    return {
        "payload_id": payload_id,
        "fetched_at": parse_datetime(fetched),
        "lat": 40.7128,
        "lon": -74.0060,
        "start_date": date(2025, 1, 1),
        "end_date": date(2025, 1, 1),
        "body": body,
    } | overrides


def make_node(node_id: int, lat: float, lon: float, area: str | None = "Town") -> dict:
    return {"node_id": node_id, "lat": lat, "lon": lon, "area": area}


def make_edge(src: int, dst: int, length_m: float, **overrides) -> dict:
    defaults = {"edge_key": 0, "network_type": "drive", "street_name": f"Road {src}"}
    return {"src": src, "dst": dst, "length_m": length_m} | defaults | overrides


def make_place(place_id: int, name: str, lat: float | None, lon: float | None) -> dict:
    return {"place_id": place_id, "place": name, "lat": lat, "lon": lon}


def make_request(
    request_id: int, origin: str | None, destination: str | None, **overrides
) -> dict:
    defaults = {"requested_at": parse_datetime("2025-01-10 08:15"), "area": "Town"}
    endpoints = {"origin": origin, "destination": destination}
    return {"request_id": request_id} | defaults | endpoints | overrides


def make_trace(
    trace_id: int, start: str, *waypoints: tuple[int | None, float | None]
) -> list[dict]:
    """Build the step records of one trace. Each waypoint is (node id, seconds since ``start``)."""
    return [
        {
            "trace_id": trace_id,
            "step": step,
            "node_id": node_id,
            "passed_at": (
                None
                if seconds is None
                else parse_datetime(start) + timedelta(seconds=seconds)
            ),
        }
        for step, (node_id, seconds) in enumerate(waypoints)
    ]
