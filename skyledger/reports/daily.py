"""Daily report: summary metrics, chart series, hourly table and flag notes per location-day.

Days are UTC days. Local time is for display only, and is null if the time zone is unknown.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    hour,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    to_date,
    transform,
    when,
)

from skyledger import schemas
from skyledger.functions.clock import (
    format_minute,
    parse_date,
    time_text,
    to_local_time,
    utc_date,
)
from skyledger.functions.labels import (
    compass_point,
    is_weak_detector,
    variable_label,
    weather_label,
)
from skyledger.functions.numbers import format_decimal, signed_text
from skyledger.models.dimensions import with_valid_timezone
from skyledger.models.summary import summarize_counted_hours
from skyledger.operators.skew import SALTED_KEY_COLUMN, salted_lookup
from skyledger.reports.overview import get_latest_dates
from skyledger.schemas import DAY_KEY, HOUR_KEY

# Summary metrics included in each response.
RESPONSE_METRICS = ("temp_c_min", "temp_c_max", "precipitation_mm_sum")

_HEADER_COLUMNS = ("location_id", "city_name", "country", "timezone", "date_utc")
_RESPONSE_COLUMNS = (
    *_HEADER_COLUMNS,
    *RESPONSE_METRICS,
    "hours_observed",
    "anomaly_count",
)


def filter_location_day(df: DataFrame, location_id: str, day: date) -> DataFrame:
    """Filter the fact table, either mart or any daily report table to one location and day."""
    row_date = col("date_utc") if "date_utc" in df.columns else to_date("hour_ts_utc")
    return df.filter((col("location_id") == location_id) & (row_date == day))


def build_daily_report(
    hours: DataFrame, locations: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Build daily summary rows with labels and chart series (one element per observed hour).

    ``hours`` must include a ``flag_count`` column.
    """
    chart_point = struct(
        "hour_ts_utc",
        "temperature_c",
        "apparent_temperature_c",
        when(col("flag_count") > 0, hour("hour_ts_utc")).alias("flag_hour"),
    )
    chart = sort_array(collect_list(chart_point))
    summary = summarize_counted_hours(hours, locations, calendar, chart=chart)
    timestamps = col("chart.hour_ts_utc")
    return summary.join(with_valid_timezone(locations), "location_id").select(
        *schemas.SUMMARY.names,
        "city_name",
        "timezone",
        weather_label("dominant_weather_code").alias("weather_label"),
        compass_point("dominant_wind_direction_deg").alias("dominant_wind"),
        transform(timestamps, time_text).alias("utc_labels"),
        transform(timestamps, lambda ts: time_text(to_local_time(ts, "zone"))).alias(
            "local_labels"
        ),
        col("chart.temperature_c").alias("temperatures"),
        col("chart.apparent_temperature_c").alias("apparent_temperatures"),
        array_distinct(array_compact("chart.flag_hour")).alias("flag_hours"),
    )


def build_hourly_table(hours: DataFrame, locations: DataFrame) -> DataFrame:
    """Format hourly rows for display, with local time, compass point and numbers as strings."""
    return hours.join(with_valid_timezone(locations), "location_id").select(
        *HOUR_KEY,
        time_text(to_local_time("hour_ts_utc", "zone")).alias("local_time"),
        format_decimal("temperature_c").alias("temperature"),
        format_decimal("apparent_temperature_c").alias("apparent"),
        format_decimal("precipitation_mm").alias("precipitation"),
        format_decimal("relative_humidity_pct", 0).alias("humidity"),
        format_decimal("wind_speed_kmh").alias("wind_speed"),
        compass_point("wind_direction_deg").alias("wind_direction"),
        format_decimal("pressure_msl_hpa").alias("pressure"),
        format_decimal("cloud_cover_pct", 0).alias("cloud"),
        "weather_code",
    )


def build_flag_notes(flags: DataFrame, locations: DataFrame) -> DataFrame:
    """Each flagged hour with one note per variable, such as 'temperature z +3.1'."""
    note = concat(variable_label("variable"), lit(" z "), signed_text("z_score"))
    sorted_notes = sort_array(collect_list(struct("variable", note.alias("note"))))
    return (
        flags.groupBy(HOUR_KEY)
        .agg(
            sorted_notes["note"].alias("notes"),
            bool_or(is_weak_detector("variable")).alias("has_weak"),
        )
        .join(with_valid_timezone(locations), "location_id")
        .select(
            *HOUR_KEY,
            format_minute(to_local_time("hour_ts_utc", "zone")).alias("hour_local"),
            "notes",
            size("notes").alias("flag_count"),
            "has_weak",
        )
    )


def build_daily_responses(
    requests: DataFrame, summary: DataFrame, locations: DataFrame
) -> DataFrame:
    """Build a response to each daily report request, with status ``ok``, ``empty`` or ``not_found``.

    The date defaults to the location's latest summary date, then to the date of the request.
    An unknown location or a malformed date returns ``not_found``.
    """
    is_valid_date = isnull("report_date") | parse_date("report_date").isNotNull()
    parsed_requests = requests.filter(col("page") == "daily").select(
        "request_id",
        when(is_valid_date, col("location_id")).alias("location_id"),
        parse_date("report_date").alias("chosen"),
        when(isnull("report_date"), utc_date("requested_at")).alias("today"),
    )
    known_locations = locations.join(get_latest_dates(summary), "location_id", "left")

    def null_unless_found(name: str) -> Column:
        return when(col("found"), col(name)).alias(name)

    def lookup_responses(request_keys: DataFrame) -> DataFrame:
        status = (
            when(isnull("found"), "not_found")
            .when(isnull("hours_observed"), "empty")
            .otherwise("ok")
        )
        return (
            request_keys.join(
                known_locations.withColumn("found", lit(True)), "location_id", "left"
            )
            .withColumn("date_utc", coalesce("chosen", "latest_date", "today"))
            .join(summary, DAY_KEY, "left")
            .withColumn("status", status)
            .select(
                SALTED_KEY_COLUMN, "status", *map(null_unless_found, _RESPONSE_COLUMNS)
            )
        )

    return salted_lookup(
        parsed_requests,
        "request_id",
        ["location_id", "chosen", "today"],
        lookup_responses,
    )
