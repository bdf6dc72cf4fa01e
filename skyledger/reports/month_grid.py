"""Calendar report: a monthly heatmap of daily flag counts for each location."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    expr,
    last_day,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    trunc,
    try_element_at,
    weekday,
    when,
)

from skyledger.days import HISTORY_START
from skyledger.functions.clock import format_month, utc_date, week_start
from skyledger.functions.labels import heat_class
from skyledger.operators.skew import SALTED_KEY_COLUMN, salted_lookup
from skyledger.reports.overview import get_latest_dates

_MONTH_PATTERN = r"\A\d{4}-(0?[1-9]|1[0-2])\z"


def build_month_grids(
    summary: DataFrame,
    locations: DataFrame,
    today: date,
    start: date = HISTORY_START,
    end: date | None = None,
) -> DataFrame:
    """Build a calendar grid per location and month from ``start`` to ``end`` (default: today).

    Months are padded to full weeks starting on Monday. Padding days, future days and days without
    a summary have a null count rather than 0.
    """
    month = col("month")
    cell_date = col("cell_date")
    first_month, last_month = (
        lit(day.replace(day=1)) for day in (min(start, today), end or today)
    )
    grid_dates = sequence(week_start(month), date_add(week_start(last_day(month)), 6))
    cells = (
        locations.select("location_id")
        .withColumn(
            "month",
            explode(sequence(first_month, last_month, expr("INTERVAL 1 MONTH"))),
        )
        .withColumn("cell_date", explode(grid_dates))
    )
    counts = summary.select(
        "location_id", col("date_utc").alias("cell_date"), "anomaly_count"
    )
    in_month = trunc(cell_date, "month") == month
    display_count = when(in_month & (cell_date <= today), col("anomaly_count"))
    return cells.join(counts, ["location_id", "cell_date"], "left").select(
        "location_id",
        format_month(month).alias("report_month"),
        cell_date,
        (datediff(cell_date, week_start(month)) / 7 + 1).cast("int").alias("week_no"),
        (weekday(cell_date) + 1).alias("day_of_week"),
        in_month.alias("in_month"),
        (cell_date == today).alias("is_today"),
        display_count.alias("anomaly_count"),
        heat_class(display_count).alias("heat_class"),
    )


def build_calendar_responses(
    requests: DataFrame, summary: DataFrame, locations: DataFrame
) -> DataFrame:
    """Build calendar responses with the displayed month, adjacent months and daily flag counts.

    An unknown location falls back to the first location by id. The month defaults to that of the
    location's latest summary and is capped at the request month. A malformed month is rejected.
    """
    is_valid_month = col("report_month").rlike(_MONTH_PATTERN)
    parsed_requests = requests.filter(col("page") == "calendar").select(
        "request_id",
        col("location_id").alias("requested"),
        coalesce(is_valid_month, lit(True)).alias("valid"),
        when(is_valid_month, col("report_month").try_cast("date")).alias("chosen"),
        utc_date("requested_at").alias("today"),
    )
    location_ids = locations.select(col("location_id").alias("listed"))
    counts_by_month = summary.groupBy(
        "location_id", trunc("date_utc", "month").alias("month")
    ).agg(
        map_from_entries(collect_list(struct("date_utc", "anomaly_count"))).alias(
            "counts"
        )
    )

    def lookup_responses(request_keys: DataFrame) -> DataFrame:
        month = col("month")
        today = col("today")
        is_valid = col("valid")
        anchor_date = least(coalesce("chosen", "latest_date", today), today)
        response_columns = {
            "location_id": col("location_id"),
            "shown_month": format_month(month),
            "previous_month": format_month(add_months(month, -1)),
            "next_month": when(
                last_day(month) < today, format_month(add_months(month, 1))
            ),
            "day_counts": transform(
                sequence(month, last_day(month)),
                lambda day: when(day <= today, try_element_at("counts", day)),
            ),
        }
        return (
            request_keys.join(location_ids, col("requested") == col("listed"), "left")
            .withColumn(
                "location_id",
                coalesce("listed", location_ids.select(F.min("listed")).scalar()),
            )
            .join(get_latest_dates(summary), "location_id", "left")
            .withColumn("month", trunc(anchor_date, "month"))
            .join(counts_by_month, ["location_id", "month"], "left")
            .select(
                SALTED_KEY_COLUMN,
                when(is_valid, "ok").otherwise("rejected").alias("status"),
                *(
                    when(is_valid, value).alias(name)
                    for name, value in response_columns.items()
                ),
            )
        )

    return salted_lookup(
        parsed_requests,
        "request_id",
        ["requested", "valid", "chosen", "today"],
        lookup_responses,
    )
