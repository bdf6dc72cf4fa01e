"""Reconcile row counts across layers, and compare table fingerprints between loads."""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
)

from skyledger.days import HISTORY_START, HOURS_PER_DAY
from skyledger.functions.numbers import finite_or_null
from skyledger.operators.reshape import date_spine
from skyledger.quality.raw import expected_rows_per_day
from skyledger.schemas import SNAPSHOT_KEY
from skyledger.sources.landing import is_committed

# The column summed as a checksum for each table.
FINGERPRINT_COLUMNS = {
    "raw": "temperature_2m",
    "fact": "temperature_c",
    "anomalies": "observed_value",
    "summary": "temp_c_max",
}

# Floating-point sums depend on summation order, which varies between runs.
SUM_TOLERANCE = 1e-6


def compare_layer_counts(
    landed_df: DataFrame,
    raw_df: DataFrame,
    hourly_df: DataFrame,
    cities_df: DataFrame,
    today: date,
) -> DataFrame:
    """Return each expected day's counts per layer, whether it is complete and whether raw is stale.

    ``hourly_df`` holds the staged hourly rows with their ``flag_count``. The dimensions cover every
    staged location and expected day, so each staged location-day counts as one summary row.
    """
    landing_stats_df = (
        landed_df.filter(is_committed())
        .groupBy(SNAPSHOT_KEY)
        .agg(F.max("ingested_at_utc").alias("ingested"))
        .groupBy(col("partition_date").alias("date_utc"))
        .agg(
            count("*").alias("snapshots"),
            max_by("ingested", "snapshot_path").alias("landed"),
        )
    )
    raw_stats_df = raw_df.groupBy(col("partition_date").alias("date_utc")).agg(
        count("*").alias("raw_rows"), F.max("ingested_at_utc").alias("derived")
    )
    model_stats_df = hourly_df.groupBy("date_utc").agg(
        count("*").alias("fact_rows"),
        count_distinct("location_id").alias("summary_rows"),
        F.sum("flag_count").alias("flags"),
    )
    daily_df = date_spine(raw_df.sparkSession, HISTORY_START, today, "date_utc")
    for stats_df in (landing_stats_df, raw_stats_df, model_stats_df):
        daily_df = daily_df.join(stats_df, "date_utc", "left")

    count_cols = ["snapshots", "raw_rows", "fact_rows", "summary_rows", "flags"]
    is_raw_stale = isnotnull("landed") & (
        isnull("derived") | (col("landed") > col("derived"))
    )
    expected_rows = col("expected")
    is_complete = (
        (col("raw_rows") == expected_rows)
        & (col("fact_rows") == expected_rows)
        & (col("summary_rows") * HOURS_PER_DAY == expected_rows)
    )
    return (
        daily_df.fillna(0, count_cols)
        .withColumn("expected", expected_rows_per_day(cities_df))
        .select(
            "date_utc",
            *count_cols,
            is_raw_stale.alias("raw_behind"),
            is_complete.alias("complete")
        )
    )


def fingerprints(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count and the sum of its ``FINGERPRINT_COLUMNS`` column."""

    def compute_fingerprint(table_name: str, df: DataFrame) -> DataFrame:
        incomplete_days = lit(None).cast("long")
        if "hours_observed" in df.columns:
            incomplete_days = count_if(col("hours_observed") != HOURS_PER_DAY)
        return df.select(
            lit(table_name).alias("table_name"),
            count("*").alias("rows"),
            coalesce(
                F.sum(finite_or_null(FINGERPRINT_COLUMNS[table_name])), lit(0.0)
            ).alias("sum"),
            incomplete_days.alias("incomplete_days"),
        )

    return reduce(
        DataFrame.unionByName, (compute_fingerprint(*table) for table in tables.items())
    )


def compare_fingerprints(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Join two sets of fingerprints by table and flag whether each table is ``equivalent``."""
    magnitude = greatest(F.abs("before.sum"), F.abs("after.sum"), lit(1.0))
    sums_match = F.abs(col("before.sum") - col("after.sum")) < SUM_TOLERANCE * magnitude
    return (
        before_df.alias("before")
        .join(after_df.alias("after"), "table_name")
        .select(
            "table_name",
            col("before.rows").alias("rows_before"),
            col("after.rows").alias("rows_after"),
            col("before.sum").alias("sum_before"),
            col("after.sum").alias("sum_after"),
            "after.incomplete_days",
            ((col("before.rows") == col("after.rows")) & sums_match).alias(
                "equivalent"
            ),
        )
    )
