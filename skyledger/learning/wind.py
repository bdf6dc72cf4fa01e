"""Weibull-based extreme wind thresholds. Wind speeds are skewed, so z-scores over-flag them."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, size, sort_array, struct

from skyledger.operators import kernels
from skyledger.quality.rules import null_if_out_of_range

MIN_HOURS = 336
MIN_DISTINCT_SPEEDS = 10
EXTREME_PROBABILITY = 0.001


def fit_wind_distributions(hourly_df: DataFrame) -> DataFrame:
    """Fit each location's Weibull shape and scale, and compute its 99.9th percentile wind speed.

    Hours with zero wind speed are excluded. Speeds are pre-aggregated into counts, so the solver
    processes each distinct value once.
    """
    fit_weibull_udf = arrow_udf(kernels.fit_weibull, "shape double, scale double")
    shape = col("fit.shape")
    scale = col("fit.scale")
    return (
        hourly_df.select(
            "location_id", null_if_out_of_range("wind_speed_kmh").alias("speed")
        )
        .filter(col("speed") > 0)
        .repartition("location_id")
        .groupBy("location_id", "speed")
        .count()
        .groupBy("location_id")
        .agg(
            F.sum("count").alias("hours_used"),
            sort_array(collect_list(struct("speed", "count"))).alias("speeds"),
        )
        .filter(
            (col("hours_used") >= MIN_HOURS) & (size("speeds") >= MIN_DISTINCT_SPEEDS)
        )
        .withColumn("fit", fit_weibull_udf("speeds.speed", "speeds.count"))
        .select(
            "location_id",
            "hours_used",
            shape,
            scale.alias("scale_kmh"),
            (scale * F.pow(-math.log(EXTREME_PROBABILITY), 1 / shape)).alias(
                "threshold_kmh"
            ),
        )
    )
