"""Baselines for cases the trailing z-score handles poorly: precipitation and past outliers."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    get,
    hour,
    size,
    sort_array,
    unix_date,
)

from skyledger.functions.numbers import snap_to_zero
from skyledger.models.anomalies import BASELINE_DAYS, MIN_BASELINE_COUNT, MIN_Z_SCORE
from skyledger.operators.kernels import remove_outliers
from skyledger.schemas import DAY_KEY

WET_DAY_PERCENTILE = 95

# Precipitation is excluded because sigma clipping would remove all of its nonzero values.
CLIPPED_VARIABLES = ("temperature_c", "wind_speed_kmh", "surface_pressure_hpa")


def detect_extreme_wet_days(hourly_df: DataFrame) -> DataFrame:
    """Return days with precipitation above the 95th percentile of a location's recent wet days."""
    baseline_window = (
        Window.partitionBy("location_id")
        .orderBy(unix_date("date_utc"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    wet_day_count = size("totals").cast("long")
    rank = ceil(WET_DAY_PERCENTILE * wet_day_count / 100).cast("int")
    return (
        hourly_df.filter(col("precipitation_mm") > 0)
        .groupBy(DAY_KEY)
        .agg(F.round(F.sum("precipitation_mm"), 6).alias("total_mm"))
        .filter(col("total_mm") > 0)
        .withColumn("totals", collect_list("total_mm").over(baseline_window))
        .filter(wet_day_count >= MIN_BASELINE_COUNT)
        .select(
            *DAY_KEY,
            "total_mm",
            wet_day_count.alias("wet_days"),
            get(sort_array("totals"), rank - 1).alias("threshold_mm"),
        )
        .filter(col("total_mm") > col("threshold_mm"))
    )


def compute_sigma_clipped_baselines(hourly_df: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation per hour of day, sigma clipping until convergence.

    Each sample has only one value per day, so it is collected once and clipped in memory to
    avoid a shuffle per iteration.
    """

    @arrow_udf("count long, rounds int, mean double, deviation double")
    def sigma_clip(samples: pa.Array) -> pa.Array:
        return remove_outliers(samples, MIN_Z_SCORE)

    group_cols = ["location_id", "hour_of_day"]
    return (
        hourly_df.withColumn("hour_of_day", hour("hour_ts_utc"))
        .repartition(*group_cols)
        .groupBy(group_cols)
        .agg(
            *(sort_array(collect_list(name)).alias(name) for name in CLIPPED_VARIABLES)
        )
        .unpivot(group_cols, list(CLIPPED_VARIABLES), "variable", "sample")
        .filter(size("sample") >= MIN_BASELINE_COUNT)
        .withColumn("kept", sigma_clip("sample"))
        .select(
            "location_id",
            "variable",
            "hour_of_day",
            size("sample").cast("long").alias("value_count"),
            col("kept.count").alias("kept_count"),
            "kept.rounds",
            snap_to_zero("kept.mean").alias("clipped_mean"),
            col("kept.deviation").alias("clipped_std"),
        )
    )
