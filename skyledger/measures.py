"""Names, units and valid ranges of the ten hourly weather measures."""

from typing import NamedTuple


class Measure(NamedTuple):
    raw_name: str
    name: str
    unit: str


# Each entry gives the archive's field name, the staged column name and the required source unit.
MEASURES = (
    Measure("temperature_2m", "temperature_c", "°C"),
    Measure("relative_humidity_2m", "relative_humidity_pct", "%"),
    Measure("apparent_temperature", "apparent_temperature_c", "°C"),
    Measure("precipitation", "precipitation_mm", "mm"),
    Measure("weather_code", "weather_code", "wmo code"),
    Measure("pressure_msl", "pressure_msl_hpa", "hPa"),
    Measure("surface_pressure", "surface_pressure_hpa", "hPa"),
    Measure("cloud_cover", "cloud_cover_pct", "%"),
    Measure("wind_speed_10m", "wind_speed_kmh", "km/h"),
    Measure("wind_direction_10m", "wind_direction_deg", "°"),
)
RAW_NAMES = tuple(measure.raw_name for measure in MEASURES)
STAGED_NAMES = tuple(measure.name for measure in MEASURES)

# The only categorical measure.
WEATHER_CODE = "weather_code"

# The measures that the anomaly detector scores.
SCORED_VARIABLES = (
    "temperature_c",
    "precipitation_mm",
    "wind_speed_kmh",
    "surface_pressure_hpa",
)

# Inclusive physical bounds; None means unbounded on that side.
VALID_RANGES = {
    "temperature_c": (-60, 60),
    "relative_humidity_pct": (0, 100),
    "precipitation_mm": (0, None),
    "pressure_msl_hpa": (300, 1100),
    "surface_pressure_hpa": (300, 1100),
    "cloud_cover_pct": (0, 100),
    "wind_speed_kmh": (0, 300),
}

# The WMO codes that the archive can return.
VALID_WEATHER_CODES = (
    0,
    1,
    2,
    3,
    45,
    48,
    51,
    53,
    55,
    56,
    57,
    61,
    63,
    65,
    66,
    67,
    71,
    73,
    75,
    77,
    80,
    81,
    82,
    85,
    86,
    95,
    96,
    97,
    98,
    99,
)
