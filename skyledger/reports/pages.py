"""Build individual report pages from the warehouse, with rows in display order.

Nothing is staged, scored or written. A page for a day, month or date range reads only the
partitions for those days.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from skyledger.reports.daily import (
    build_flag_notes,
    build_hourly_table,
    filter_location_day,
)
from skyledger.reports.explorer import FlagFilter, search_flags
from skyledger.reports.month_grid import build_month_grids
from skyledger.reports.overview import get_location_options, overview
from skyledger.schemas import DAY_KEY, HOUR_KEY
from skyledger.sources.warehouse import Warehouse

PAGES = ("overview", "daily", "explorer", "calendar")


def build_overview_page(warehouse: Warehouse) -> DataFrame:
    """Return the latest daily summary for each location, ordered by location id."""
    return overview(warehouse.summary.read(), warehouse.dim_location.read()).orderBy(
        "location_id"
    )


def build_daily_page(
    warehouse: Warehouse, today: date, location_id: str, day: date | None = None
) -> DataFrame:
    """Return a location's hourly rows in time order, with flag notes and the day's ``summary``.

    ``day`` defaults to the location's latest summary date, then to today. An unknown location
    raises ``ValueError``, and a day without a summary returns no rows.
    """
    locations = warehouse.dim_location.read()
    if not _location_exists(locations, location_id):
        raise ValueError(f"there is no location {location_id!r}")
    day = day or _get_latest_day(warehouse, location_id) or today
    hours, flags, summary = (
        filter_location_day(table.read_days([day]), location_id, day)
        for table in (warehouse.fact, warehouse.anomalies, warehouse.summary)
    )
    summary_struct = struct(*summary.drop(*DAY_KEY).columns).alias("summary")
    return (
        build_hourly_table(hours, locations)
        .join(build_flag_notes(flags, locations).drop("hour_local"), HOUR_KEY, "left")
        .fillna({"flag_count": 0, "has_weak": False})
        .join(summary.select("location_id", summary_struct), "location_id")
        .orderBy("hour_ts_utc")
    )


def build_explorer_page(
    warehouse: Warehouse, flag_filter: FlagFilter = FlagFilter()
) -> DataFrame:
    """Return the latest matching flags. The mart's date range comes from its partition names."""
    partition_dates = warehouse.anomalies.days()
    first_day = flag_filter.date_from or date.min
    last_day = flag_filter.date_to or date.max
    flags = warehouse.anomalies.read_days(
        [day for day in partition_dates if first_day <= day <= last_day]
    )
    return (
        search_flags(flags, warehouse.dim_location.read(), flag_filter)
        .withColumn(
            "first_flag_date", lit(min(partition_dates, default=None)).cast("date")
        )
        .withColumn(
            "last_flag_date", lit(max(partition_dates, default=None)).cast("date")
        )
        .orderBy("row_no")
    )


def build_calendar_page(
    warehouse: Warehouse,
    today: date,
    location_id: str | None = None,
    month: date | None = None,
) -> DataFrame:
    """Return a location's month grid, padded to full weeks and ordered by date.

    An unknown location falls back to the first location by id. ``month`` can be any date in the
    month. It defaults to that of the location's latest summary and is capped at the current month.
    """
    locations = warehouse.dim_location.read()
    if not _location_exists(locations, location_id):
        (location_id,) = locations.select(F.min("location_id")).first()
    month = min(
        month or _get_latest_day(warehouse, location_id) or today, today
    ).replace(day=1)
    days = [day for day in warehouse.summary.days() if day.replace(day=1) == month]
    selected_location = locations.filter(col("location_id") == location_id)
    grid = build_month_grids(
        warehouse.summary.read_days(days),
        selected_location,
        today,
        start=month,
        end=month,
    )
    return grid.orderBy("cell_date")


def _location_exists(locations: DataFrame, location_id: str | None) -> bool:
    return (
        location_id is not None
        and not get_location_options(locations, location_id).isEmpty()
    )


def _get_latest_day(warehouse: Warehouse, location_id: str | None) -> date | None:
    location_summary = warehouse.summary.read().filter(
        col("location_id") == location_id
    )
    return location_summary.select(F.max("date_utc")).first()[0]
