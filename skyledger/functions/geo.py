"""Geospatial and solar position expressions. Angles are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    conv,
    cos,
    expr,
    floor,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
    when,
)

from skyledger.functions import ColumnLike, Sql, as_column

EARTH_RADIUS_KM = 6371.0
AXIAL_TILT = 23.44


def is_daylight(latitude: Sql, longitude: Sql, utc_clock: Sql) -> Column:
    """Check whether the sun is above the horizon by mean solar time; false for NaN coordinates."""
    return expr(daylight_sql(latitude, longitude, utc_clock))


def daylight_sql(latitude: Sql, longitude: Sql, utc_clock: Sql) -> Sql:
    """Return the SQL expression for ``is_daylight``."""
    lat_rad = f"radians({latitude})"
    declination = f"radians(-{AXIAL_TILT}D * cos(radians(360 * (dayofyear({utc_clock}) + 10) / 365)))"
    hour_angle = f"radians(15 * (hour({utc_clock}) + minute({utc_clock}) / 60 - 12) + {longitude})"
    sin_elevation = f"sin({lat_rad}) * sin({declination}) + cos({lat_rad}) * cos({declination}) * cos({hour_angle})"
    return f"nanvl({sin_elevation}, 0) > 0"


def is_valid_coordinate(latitude: ColumnLike, longitude: ColumnLike) -> Column:
    """Check whether both coordinates are finite and in range."""
    return (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)


def great_circle_km(
    latitude: ColumnLike,
    longitude: ColumnLike,
    other_latitude: ColumnLike,
    other_longitude: ColumnLike,
) -> Column:
    """Return the haversine distance between two points, or null if a coordinate isn't finite."""

    def haversine(start: ColumnLike, end: ColumnLike) -> Column:
        return F.pow(sin(radians((as_column(end) - as_column(start)) % 360) / 2), 2)

    cos_product = cos(radians(latitude)) * cos(radians(other_latitude))
    hav_angle = haversine(latitude, other_latitude) + cos_product * haversine(
        longitude, other_longitude
    )
    clamped = least(greatest(hav_angle, lit(0.0)), lit(1.0))
    return when(F.abs(hav_angle) < 2, 2 * EARTH_RADIUS_KM * asin(sqrt(clamped)))


def cartesian_km(latitude: ColumnLike, longitude: ColumnLike) -> list[Column]:
    """Return Earth-centred x, y and z, which are continuous across the poles and antimeridian."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    unit_vector = (
        cos(lat_rad) * cos(lon_rad),
        cos(lat_rad) * sin(lon_rad),
        sin(lat_rad),
    )
    return [EARTH_RADIUS_KM * component for component in unit_vector]


def z_order(latitude: ColumnLike, longitude: ColumnLike) -> Column:
    """Return a point's Z-order (Morton) code. Points with similar codes are usually nearby."""

    def spread_bits(degrees: ColumnLike) -> Column:
        quantized = floor((as_column(degrees) + 180) / 360 * 2**30)
        # Parsing the binary digits as base 4 inserts a zero between adjacent bits for interleaving.
        return conv(F.bin(quantized), 4, 10).cast("long")

    return 2 * spread_bits(latitude) + spread_bits(longitude)
