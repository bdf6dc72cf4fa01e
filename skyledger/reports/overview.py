"""Overview report: the latest daily summary for each location."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from skyledger.functions.labels import weather_group, weather_label
from skyledger.operators.ranking import first_per_key

# Summary metrics shown in the overview.
OVERVIEW_METRICS = ("temp_c_min", "temp_c_max", "temp_c_avg", "dominant_weather_code")


def get_location_options(
    locations: DataFrame, location_id: str | None = None
) -> DataFrame:
    """Return the selectable locations sorted by id, optionally filtered to ``location_id``."""
    if location_id is not None:
        locations = locations.filter(col("location_id") == location_id)
    return locations.select("location_id", "city_name", "country", "timezone").sort(
        "location_id"
    )


def get_latest_summaries(summary: DataFrame) -> DataFrame:
    """Return the latest summary row for each location, even if that day is incomplete."""
    return first_per_key(summary, ["location_id"], [desc("date_utc")])


def get_latest_dates(summary: DataFrame) -> DataFrame:
    """Return each location's latest summary date as ``latest_date``, its default report date."""
    return summary.groupBy("location_id").agg(F.max("date_utc").alias("latest_date"))


def overview(summary: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the latest day's temperatures, weather and flag count per summarized location."""
    weather_code = col("dominant_weather_code")
    return (
        get_latest_summaries(summary)
        .join(locations, "location_id")
        .select(
            "location_id",
            "city_name",
            "country",
            "timezone",
            "date_utc",
            "temp_c_min",
            "temp_c_max",
            "temp_c_avg",
            weather_code.alias("weather_code"),
            weather_label(weather_code).alias("weather_label"),
            weather_group(weather_code).alias("weather_group"),
            "anomaly_count",
        )
    )


def count_hours_by_weather(hours: DataFrame) -> DataFrame:
    """Count hours per location and weather code, with each code's label and group."""
    return hours.groupBy("location_id", "weather_code").agg(
        weather_label("weather_code").alias("weather_label"),
        weather_group("weather_code").alias("weather_group"),
        count("*").alias("hours"),
    )
