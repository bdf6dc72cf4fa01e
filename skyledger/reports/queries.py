"""Report queries for all locations or all requests, computed from a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.days import DEFAULT_TODAY
from skyledger.models.derived import Models
from skyledger.reports import daily, explorer, month_grid, overview
from skyledger.session import materialize
from skyledger.sources.dataset import Dataset


def report_overview(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Return each location's latest day with temperatures, weather label and flag count."""
    models = Models.read(spark, data_dir, today)
    return overview.overview(
        models.latest_summary(overview.OVERVIEW_METRICS), models.locations
    )


def weather_code_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hours per location and observed weather code, with each code's label and group."""
    return overview.count_hours_by_weather(Models.read(spark, data_dir).hours)


def report_daily(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Return summary metrics, labels and hourly chart series for each location and day."""
    models = Models.read(spark, data_dir, today)
    return daily.build_daily_report(
        models.counted_hours(), models.locations, models.calendar
    )


def report_daily_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily report's hourly table, formatted for display."""
    models = Models.read(spark, data_dir)
    return daily.build_hourly_table(models.hours, models.locations)


def report_daily_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily report's notes for flagged hours."""
    models = Models.read(spark, data_dir)
    return daily.build_flag_notes(models.flags, models.locations)


def report_explorer(
    spark: SparkSession,
    data_dir: str,
    flag_filter: explorer.FlagFilter = explorer.FlagFilter(),
    limit: int = explorer.PAGE_SIZE,
) -> DataFrame:
    """Return the latest matching flags with local time, labels, total and overall date range."""
    models = Models.read(spark, data_dir)
    return explorer.search_flags(
        materialize(models.flags, "flags"), models.locations, flag_filter, limit
    )


def report_calendar(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Return each location's month grids as full weeks, with flag counts and heat classes."""
    models = Models.read(spark, data_dir, today)
    return month_grid.build_month_grids(models.summary([]), models.locations, today)


def answer_daily_requests(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Return the response to each logged daily report request."""
    models = Models.read(spark, data_dir, today)
    summary = materialize(models.summary(daily.RESPONSE_METRICS), "summary")
    return daily.build_daily_responses(
        Dataset(spark, data_dir).requests.read(), summary, models.locations
    )


def answer_explorer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a page of flags and the total match count for each logged explorer request."""
    flags = materialize(Models.read(spark, data_dir).flags, "flags")
    return explorer.build_explorer_responses(
        Dataset(spark, data_dir).requests.read(), flags
    )


def answer_calendar_requests(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Return the response to each logged calendar request."""
    models = Models.read(spark, data_dir, today)
    anomaly_counts = materialize(models.summary([]), "summary")
    requests = Dataset(spark, data_dir).requests.read()
    return month_grid.build_calendar_responses(
        requests, anomaly_counts, models.locations
    )
