"""Distance, map projection and spatial ordering functions for WGS 84 coordinates in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asin,
    asinh,
    atan2,
    atanh,
    conv,
    cos,
    cosh,
    floor,
    hypot,
    lit,
    pmod,
    radians,
    sin,
    sinh,
    sqrt,
    struct,
    to_json,
    when,
)

from kerbline.functions import ColumnOrName, as_column

# Mean Earth radius, used for great-circle distances.
EARTH_RADIUS_M = 6_371_009.0

# WGS 84 ellipsoid and Universal Transverse Mercator (UTM) grid constants.
_SEMI_MAJOR_AXIS_M = 6_378_137.0
_FLATTENING = 1 / 298.257223563
_UTM_SCALE_FACTOR = 0.9996
_FALSE_EASTING_M = 500_000.0
_SOUTHERN_FALSE_NORTHING_M = 10_000_000.0

# Sixth-order Krueger series in the third flattening n. See Karney, "Transverse Mercator with an
# accuracy of a few nanometers" (2011), equations 14 and 35. Row j has the coefficients of n^j..n^6.
_KRUGER_COEFFICIENTS = (
    (1 / 2, -2 / 3, 5 / 16, 41 / 180, -127 / 288, 7891 / 37800),
    (13 / 48, -3 / 5, 557 / 1440, 281 / 630, -1983433 / 1935360),
    (61 / 240, -103 / 140, 15061 / 26880, 167603 / 181440),
    (49561 / 161280, -179 / 168, 6601661 / 7257600),
    (34729 / 80640, -3418889 / 1995840),
    (212378941 / 319334400,),
)
_THIRD_FLATTENING = _FLATTENING / (2 - _FLATTENING)
_ECCENTRICITY = (_FLATTENING * (2 - _FLATTENING)) ** 0.5
_RECTIFYING_RADIUS_M = (
    _SEMI_MAJOR_AXIS_M
    / (1 + _THIRD_FLATTENING)
    * (
        1
        + _THIRD_FLATTENING**2 / 4
        + _THIRD_FLATTENING**4 / 64
        + _THIRD_FLATTENING**6 / 256
    )
)
_KRUGER_WEIGHTS = {
    2
    * order: sum(
        coeff * _THIRD_FLATTENING**power for power, coeff in enumerate(coeffs, order)
    )
    for order, coeffs in enumerate(_KRUGER_COEFFICIENTS, 1)
}

_Z_ORDER_BITS = 26


def haversine_distance_m(
    lat: ColumnOrName,
    lon: ColumnOrName,
    other_lat: ColumnOrName,
    other_lon: ColumnOrName,
) -> Column:
    """Return the haversine distance in metres; exactly zero for identical coordinates."""
    sin_half_dlat = sin(radians(as_column(other_lat) - as_column(lat)) / 2)
    sin_half_dlon = sin(radians(as_column(other_lon) - as_column(lon)) / 2)
    haversine = (
        sin_half_dlat**2
        + cos(radians(lat)) * cos(radians(other_lat)) * sin_half_dlon**2
    )
    clamped = when(haversine > 1, 1.0).when(haversine < 0, 0.0).otherwise(haversine)
    return 2 * EARTH_RADIUS_M * asin(sqrt(clamped))


def utm_zone(lon: ColumnOrName) -> Column:
    """Return the number of the six-degree UTM zone that contains a longitude."""
    return (floor((as_column(lon) + 180) / 6) + 1).cast("int")


def utm_coordinates(
    lat: ColumnOrName, lon: ColumnOrName, zone: ColumnOrName, is_southern: Column
) -> tuple[Column, Column]:
    """Project a point to UTM easting and northing in metres. It may lie outside ``zone``."""
    sin_lat = sin(radians(lat))
    delta_lon = radians(as_column(lon) - (as_column(zone) * 6 - 183))
    conformal_tan = sinh(
        atanh(sin_lat) - _ECCENTRICITY * atanh(_ECCENTRICITY * sin_lat)
    )
    xi = atan2(conformal_tan, cos(delta_lon))
    eta = asinh(sin(delta_lon) / hypot(conformal_tan, cos(delta_lon)))
    terms = _KRUGER_WEIGHTS.items()
    east = sum((weight * cos(k * xi) * sinh(k * eta) for k, weight in terms), eta)
    north = sum((weight * sin(k * xi) * cosh(k * eta) for k, weight in terms), xi)
    false_northing = when(is_southern, _SOUTHERN_FALSE_NORTHING_M).otherwise(0.0)
    radius = _UTM_SCALE_FACTOR * _RECTIFYING_RADIUS_M
    return _FALSE_EASTING_M + radius * east, false_northing + radius * north


def to_geojson_geometry(points: Column) -> Column:
    """Serialize an array of ``[lon, lat]`` pairs as a GeoJSON LineString, or Point for one pair."""

    def serialize_geometry(geometry_type: str, coordinates: Column) -> Column:
        return to_json(
            struct(lit(geometry_type).alias("type"), coordinates.alias("coordinates"))
        )

    line_string = when(array_size(points) > 1, serialize_geometry("LineString", points))
    return line_string.otherwise(serialize_geometry("Point", points[0]))


def z_order_key(lat: ColumnOrName, lon: ColumnOrName) -> Column:
    """Return a Z-order (Morton) sort key that preserves spatial locality."""

    def spread_bits(degrees: ColumnOrName) -> Column:
        cell = floor(
            pmod((as_column(degrees) + 180) / 360, lit(1.0)) * 2**_Z_ORDER_BITS
        )
        # Parsing the binary string as base 4 inserts a zero bit before each bit.
        return conv(F.bin(cell), 4, 10).cast("long")

    return spread_bits(lat) * 2 + spread_bits(lon)
