"""Build the daily summary mart: one row per location and UTC day."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, to_date

from skyledger import schemas
from skyledger.functions.numbers import snap_to_zero
from skyledger.schemas import DAY_KEY

# The most frequent non-null value; ties resolve to the smallest.
_MODE_SQL = "mode({}, true)"


class DailyMetric(NamedTuple):
    """A SQL aggregate template and the hourly measure it applies to."""

    aggregate: str
    measure: str


DAILY_METRICS = {
    "temp_c_min": DailyMetric("min({})", "temperature_c"),
    "temp_c_max": DailyMetric("max({})", "temperature_c"),
    "temp_c_avg": DailyMetric("avg({})", "temperature_c"),
    "apparent_c_avg": DailyMetric("avg({})", "apparent_temperature_c"),
    "precipitation_mm_sum": DailyMetric("sum({})", "precipitation_mm"),
    "wind_kmh_avg": DailyMetric("avg({})", "wind_speed_kmh"),
    "wind_kmh_max": DailyMetric("max({})", "wind_speed_kmh"),
    "dominant_wind_direction_deg": DailyMetric(_MODE_SQL, "wind_direction_deg"),
    "pressure_msl_hpa_min": DailyMetric("min({})", "pressure_msl_hpa"),
    "pressure_msl_hpa_avg": DailyMetric("avg({})", "pressure_msl_hpa"),
    "pressure_msl_hpa_max": DailyMetric("max({})", "pressure_msl_hpa"),
    "humidity_pct_min": DailyMetric("min({})", "relative_humidity_pct"),
    "humidity_pct_avg": DailyMetric("avg({})", "relative_humidity_pct"),
    "humidity_pct_max": DailyMetric("max({})", "relative_humidity_pct"),
    "cloud_cover_pct_avg": DailyMetric("avg({})", "cloud_cover_pct"),
    "dominant_weather_code": DailyMetric(_MODE_SQL, "weather_code"),
}


def figure(name: str) -> Column:
    """Return the aggregate for a ``DAILY_METRICS`` entry; null if the measure has no values."""
    aggregate, measure = DAILY_METRICS[name]
    return snap_to_zero(aggregate.format(measure)).alias(name)


def _aggregate_daily(
    hourly_df: DataFrame,
    locations_df: DataFrame,
    calendar_df: DataFrame,
    *aggregates: Column,
) -> DataFrame:
    daily_df = hourly_df.groupBy(DAY_KEY).agg(
        count("*").alias("hours_observed"), *aggregates
    )
    dates_df = calendar_df.selectExpr("date_day AS date_utc")
    return daily_df.join(dates_df, "date_utc", "left_semi").join(
        locations_df, "location_id", "left_semi"
    )


def count_daily_flags(flags_df: DataFrame) -> DataFrame:
    """Compute ``anomaly_count`` per location and day. Two variables in one hour count twice."""
    by_day = flags_df.groupBy("location_id", to_date("hour_ts_utc").alias("date_utc"))
    return by_day.agg(count("*").alias("anomaly_count"))


def summarize_days(
    hourly_df: DataFrame,
    flags_df: DataFrame,
    locations_df: DataFrame,
    calendar_df: DataFrame,
) -> DataFrame:
    """Summarize stored facts and flags for the locations and dates present in the dimensions."""
    return (
        _aggregate_daily(
            hourly_df, locations_df, calendar_df, *map(figure, DAILY_METRICS)
        )
        .join(count_daily_flags(flags_df), DAY_KEY, "left")
        .fillna(0, ["anomaly_count"])
        .selectExpr(*schemas.SUMMARY.names)
    )


def summarize_counted_hours(
    hourly_df: DataFrame,
    locations_df: DataFrame,
    calendar_df: DataFrame,
    metrics: Sequence[str] = tuple(DAILY_METRICS),
    **extra_aggs: Column,
) -> DataFrame:
    """Build the daily summary in one aggregation from hourly rows that include ``flag_count``.

    ``metrics`` selects the metrics to compute, and ``extra_aggs`` adds further aggregate columns.
    """
    named_aggs = {"anomaly_count": F.sum("flag_count"), **extra_aggs}
    aggregates = [
        *map(figure, metrics),
        *(agg.alias(name) for name, agg in named_aggs.items()),
    ]
    daily_df = _aggregate_daily(hourly_df, locations_df, calendar_df, *aggregates)
    return daily_df.selectExpr(*DAY_KEY, *metrics, "hours_observed", *named_aggs)
