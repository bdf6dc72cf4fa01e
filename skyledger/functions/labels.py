"""Display labels for the codes, bearings and counts shown in reports."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    get,
    isnull,
    lit,
    map_from_arrays,
    pmod,
    try_element_at,
    when,
)

from skyledger.functions import ColumnLike, as_column

# Descriptions of the WMO weather codes.
WEATHER_LABELS = {
    0: "clear sky",
    1: "mainly clear",
    2: "partly cloudy",
    3: "overcast",
    45: "fog",
    48: "rime fog",
    51: "light drizzle",
    53: "drizzle",
    55: "dense drizzle",
    56: "freezing drizzle",
    57: "freezing drizzle",
    61: "slight rain",
    63: "rain",
    65: "heavy rain",
    66: "freezing rain",
    67: "freezing rain",
    71: "slight snow",
    73: "snow",
    75: "heavy snow",
    77: "snow grains",
    80: "rain showers",
    81: "rain showers",
    82: "violent rain showers",
    85: "snow showers",
    86: "snow showers",
    95: "thunderstorm",
    96: "thunderstorm with hail",
    99: "thunderstorm with heavy hail",
}

# Display names of the scored variables.
VARIABLE_LABELS = {
    "temperature_c": "temperature",
    "precipitation_mm": "precipitation",
    "wind_speed_kmh": "wind speed",
    "surface_pressure_hpa": "surface pressure",
}

# The 16 compass points, clockwise from north.
COMPASS_POINTS = "N NNE NE ENE E ESE SE SSE S SSW SW WSW W WNW NW NNW".split()


def map_lookup(mapping: Mapping, key: ColumnLike) -> Column:
    """Look up a key in a small constant mapping, returning null if it is missing."""
    map_literal = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    return try_element_at(map_literal, as_column(key))


def coalesce_unknown(label: ColumnLike) -> Column:
    """Replace a null grouping label with 'unknown'."""
    return coalesce(label, lit("unknown"))


def weather_label(code: ColumnLike) -> Column:
    """Return a weather code's description: 'unknown code' if unmapped, an empty string for null."""
    fallback = when(isnull(code), "").otherwise("unknown code")
    return coalesce(map_lookup(WEATHER_LABELS, code), fallback)


def weather_group(code: ColumnLike) -> Column:
    """Map a weather code to the broad category used to choose an icon."""
    code = as_column(code)
    return (
        when(code.isin(0, 1), "sun")
        .when(code == 2, "sun-cloud")
        .when(code == 3, "cloud")
        .when(code.isin(45, 48), "fog")
        .when(code.between(51, 57), "drizzle")
        .when(code.between(61, 67) | code.between(80, 82), "rain")
        .when(code.between(71, 77) | code.isin(85, 86), "snow")
        .when(code >= 95, "storm")
        .otherwise("unknown")
    )


def variable_label(variable: ColumnLike) -> Column:
    """Return a scored variable's display name, falling back to its column name."""
    return coalesce(map_lookup(VARIABLE_LABELS, variable), variable)


def is_weak_detector(variable: ColumnLike) -> Column:
    """Check for precipitation, which is mostly zero, so its z-scores are a weak anomaly signal."""
    return as_column(variable) == "precipitation_mm"


def compass_sector(degrees: ColumnLike) -> Column:
    """Return the ``COMPASS_POINTS`` index of a bearing, wrapping values outside 0 to 360."""
    sector_width = 360 / len(COMPASS_POINTS)
    shifted_bearing = pmod(as_column(degrees) + sector_width / 2, lit(360.0))
    return (shifted_bearing / sector_width).try_cast("int")


def compass_point(degrees: ColumnLike) -> Column:
    """Return the compass point of a bearing, or an empty string for null."""
    return coalesce(get(lit(COMPASS_POINTS), compass_sector(degrees)), lit(""))


def heat_class(flags: ColumnLike) -> Column:
    """Bucket a daily flag count into a calendar heatmap class, keeping null distinct from zero."""
    flags = as_column(flags)
    return (
        when(flags.isNull(), "nodata")
        .when(flags == 0, "c0")
        .when(flags <= 2, "c1")
        .when(flags <= 4, "c2")
        .when(flags <= 6, "c3")
        .otherwise("c4")
    )


def direction(score: ColumnLike) -> Column:
    """Return 'high' for a positive z-score, otherwise 'low'."""
    return when(as_column(score) > 0, "high").otherwise("low")
