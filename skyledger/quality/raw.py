"""Checks and profiles for the raw table. Each one aggregates the table before any join."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    struct,
    to_date,
)

from skyledger.days import HISTORY_START, HOURS_PER_DAY
from skyledger.functions.geo import great_circle_km
from skyledger.functions.numbers import finite_or_null
from skyledger.functions.sketches import distinct_sketch, estimate_distinct_count
from skyledger.measures import RAW_NAMES
from skyledger.operators.reshape import date_spine
from skyledger.operators.skew import bloom_prefilter
from skyledger.schemas import RAW_KEY
from skyledger.session import materialize


def hour_span_aggregates() -> list[Column]:
    """Return the ``row_count``, ``first_hour`` and ``last_hour`` aggregate expressions."""
    return [
        count("*").alias("row_count"),
        F.min("hour_ts_utc").alias("first_hour"),
        F.max("hour_ts_utc").alias("last_hour"),
    ]


def day_check_conditions(expected_rows: Column) -> dict[str, Column]:
    """Return the blocking row count and timestamp bounds checks for a fetched day.

    Both are evaluated over ``hour_span_aggregates``. An empty day fails both.
    """
    day = col("partition_date")
    in_bounds = (to_date("first_hour") == day) & (to_date("last_hour") == day)
    return {
        "row_count_ok": col("row_count") == expected_rows,
        "bounds_ok": coalesce(in_bounds, lit(False)),
    }


def expected_rows_per_day(cities: DataFrame) -> Column:
    """Return the row count of a complete day as a scalar subquery."""
    return cities.select(HOURS_PER_DAY * count("*")).scalar()


def run_partition_checks(
    raw: DataFrame, cities: DataFrame, today: date, **extra_aggs: Column
) -> DataFrame:
    """Compute both blocking checks and ``extra_aggs`` for every existing or expected partition."""
    expected_dates = date_spine(
        raw.sparkSession, HISTORY_START, today, "partition_date"
    )
    return (
        raw.groupBy("partition_date")
        .agg(
            *hour_span_aggregates(),
            *(value.alias(name) for name, value in extra_aggs.items()),
        )
        .join(expected_dates, "partition_date", "full")
        .fillna(0, ["row_count"])
        .withColumn("expected_rows", expected_rows_per_day(cities))
        .withColumns(day_check_conditions(col("expected_rows")))
        .select(
            "partition_date",
            "row_count",
            "expected_rows",
            "row_count_ok",
            "first_hour",
            "last_hour",
            "bounds_ok",
            *extra_aggs,
        )
    )


def find_duplicate_keys(raw: DataFrame) -> DataFrame:
    """Return the (city, hour) keys that have more than one row.

    ``versions`` is 1 for plain duplicates and greater than 1 for revised records.
    """
    duplicate_keys = raw.groupBy(RAW_KEY).count().filter("count > 1").select(RAW_KEY)
    # Distinct counts are expensive, so drop most unique keys with a Bloom filter first.
    return (
        bloom_prefilter(raw, materialize(duplicate_keys, "keys"))
        .groupBy(RAW_KEY)
        .agg(
            count("*").alias("row_count"),
            count_distinct("ingested_at_utc").alias("versions"),
            count_distinct("partition_date").alias("partition_days"),
            F.min("ingested_at_utc").alias("first_ingested_at"),
            F.max("ingested_at_utc").alias("last_ingested_at"),
        )
        .filter(col("row_count") > 1)
    )


def find_unknown_keys(
    raw: DataFrame, cities: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return city ids and dates missing from the dimensions. Models silently drop their rows."""

    def find_unmatched(
        dimension: str, key: Column, dimension_keys: DataFrame
    ) -> DataFrame:
        return (
            raw.groupBy(key.alias("value"))
            .agg(*hour_span_aggregates())
            .join(dimension_keys.toDF("value"), "value", "left_anti")
            .select(
                lit(dimension).alias("dimension"),
                col("value").cast("string").alias("missing_value"),
                "row_count",
                "first_hour",
                "last_hour",
            )
        )

    return find_unmatched(
        "dim_location", col("city_id"), cities.select("city_id")
    ).unionByName(
        find_unmatched("dim_date", to_date("hour_ts_utc"), calendar.select("date_day"))
    )


def compute_grid_offsets(raw: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute the distance from each source grid cell to its city.

    A large offset indicates mismatched coordinates.
    """
    grid_cells = raw.groupBy(
        "city_id",
        col("latitude").alias("grid_latitude"),
        col("longitude").alias("grid_longitude"),
    ).agg(
        count("*").alias("row_count"),
        F.min("partition_date").alias("first_day"),
        F.max("partition_date").alias("last_day"),
    )
    offset = great_circle_km("latitude", "longitude", "grid_latitude", "grid_longitude")
    return grid_cells.join(cities, "city_id").select(
        *grid_cells.columns, offset.alias("offset_km")
    )


def profile_approx_counts(raw: DataFrame) -> DataFrame:
    """Count rows and estimate distinct cities, keys and fetches per day, in one cheap pass."""
    row_count = count("*")
    return raw.groupBy("partition_date").agg(
        row_count.alias("row_count"),
        estimate_distinct_count(distinct_sketch("city_id"), row_count).alias(
            "city_estimate"
        ),
        estimate_distinct_count(distinct_sketch(*RAW_KEY), row_count).alias(
            "key_estimate"
        ),
        estimate_distinct_count(distinct_sketch("ingested_at_utc"), row_count).alias(
            "fetch_estimate"
        ),
    )


def profile_missing_values(raw: DataFrame) -> DataFrame:
    """Count null and non-finite (NaN or infinite) raw values per day and measure."""
    counts = {
        name: struct(
            count_if(isnull(name)).alias("null_values"),
            (count(name) - count(finite_or_null(name))).alias("non_finite_values"),
        ).alias(name)
        for name in RAW_NAMES
    }
    daily_counts = raw.groupBy("partition_date").agg(
        count("*").alias("row_count"), *counts.values()
    )
    return daily_counts.unpivot(
        ["partition_date", "row_count"], list(counts), "measure", "found"
    ).select("partition_date", "measure", "row_count", "found.*")
