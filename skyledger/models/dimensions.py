"""Build the location and date dimensions."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_format,
    dayofmonth,
    desc,
    isnull,
    month,
    quarter,
    struct,
    weekday,
    weekofyear,
    when,
    year,
)

from skyledger import schemas
from skyledger.days import HISTORY_START
from skyledger.functions.clock import known_zone
from skyledger.operators.ranking import first_per_key, with_row_numbers
from skyledger.operators.reshape import date_spine

# Extend the date dimension past today so that a new day's row exists before its data arrives.
DAYS_AHEAD = 7


def build_location_dimension(cities_df: DataFrame) -> DataFrame:
    """Build the location dimension from the city list, keyed by ``location_id``."""
    return cities_df.withColumnRenamed("city_id", "location_id").select(
        schemas.DIM_LOCATION.names
    )


def with_valid_timezone(locations_df: DataFrame) -> DataFrame:
    """Add ``zone``: the location's time zone if it is valid for conversion, otherwise null."""
    return locations_df.withColumn("zone", known_zone("timezone"))


def get_latest_city_updates(updates_df: DataFrame) -> DataFrame:
    """Return each city's record from the most recently submitted file that contains it."""
    return first_per_key(
        updates_df, ["city_id"], [desc("submitted_at"), desc("file_id")]
    )


def apply_city_updates(seed_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert submitted records into the seed city list, replacing matching rows in full.

    ``list_position`` is zero-based. Seed cities come first in their original order, whether or not
    they were updated, followed by new cities in order of first submission.
    """
    latest_df = get_latest_city_updates(updates_df).select(schemas.CITY.names)
    unchanged_df = seed_df.select(schemas.CITY.names).join(
        latest_df, "city_id", "left_anti"
    )
    seed_position = F.min("list_position").alias("seeded")
    first_record = F.min(struct("submitted_at", "file_id", "record_no")).alias(
        "first_record"
    )
    cities_df = (
        unchanged_df.unionByName(latest_df)
        .join(seed_df.groupBy("city_id").agg(seed_position), "city_id", "left")
        .join(updates_df.groupBy("city_id").agg(first_record), "city_id", "left")
        .withColumn("added", when(isnull("seeded"), col("first_record")))
    )
    ranked_df = with_row_numbers(
        cities_df, ["added", "seeded", "city_id"], "list_position", start=0
    )
    return ranked_df.select(schemas.LISTED_CITY.names)


def build_date_dimension(
    spark: SparkSession, today: date, start: date = HISTORY_START
) -> DataFrame:
    """Build one row per day from ``start`` to six days after ``today``, with or without data.

    Weeks and weekdays follow ISO 8601, with Monday as 1. ``year`` is the calendar year.
    """
    day = col("date_day")
    return date_spine(spark, start, today + timedelta(DAYS_AHEAD), "date_day").select(
        day,
        year(day).alias("year"),
        quarter(day).alias("quarter"),
        month(day).alias("month"),
        date_format(day, "MMMM").alias("month_name"),
        dayofmonth(day).alias("day"),
        (weekday(day) + 1).alias("day_of_week"),
        date_format(day, "EEEE").alias("day_name"),
        weekofyear(day).alias("week_of_year"),
        (weekday(day) >= 5).alias("is_weekend"),
    )
