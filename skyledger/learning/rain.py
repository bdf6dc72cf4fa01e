"""An extreme-value model of heavy hourly rain, fitted per climate zone.

The data may be heavily skewed toward one zone, so no step collects a zone's values. The threshold
comes from a distributed running total, and the likelihood is always computed as a sum aggregation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expm1,
    greatest,
    least,
    lit,
    log,
    log1p,
    sequence,
    struct,
    when,
)

from skyledger.analysis.climate import with_climate_zone
from skyledger.operators.ranking import with_running_total
from skyledger.operators.skew import broadcast_if_small
from skyledger.session import materialize

THRESHOLD_PERCENTILE = 90
MIN_EXCESSES = 30
LOWEST_SHAPE, HIGHEST_SHAPE = -0.5, 1.0
EXTREME_PROBABILITY = 0.001

# Each grid search pass splits a zone's interval into this many steps, then narrows it to one step
# on either side of the best point.
_GRID_STEPS = 128
_SEARCH_PASSES = 4


def fit_rain_tails(hourly_df: DataFrame, locations_df: DataFrame) -> DataFrame:
    """Fit a generalized Pareto distribution to each zone's wet hours above their 90th percentile.

    ``extreme_mm`` is the amount exceeded in 0.1% of wet hours.
    """
    amount_counts_df = (
        with_climate_zone(hourly_df.filter(col("precipitation_mm") > 0), locations_df)
        .groupBy("climate_zone", col("precipitation_mm").alias("amount"))
        .agg(count("*").alias("hours"))
    )
    excesses_df = materialize(
        _compute_excesses(materialize(amount_counts_df, "amounts")), "excesses"
    )
    zones_df = (
        excesses_df.groupBy("climate_zone", "wet_hours", "threshold_mm")
        .agg(
            F.sum("hours").alias("excess_count"),
            F.min("excess").alias("least"),
            F.max("excess").alias("greatest"),
        )
        .filter(col("excess_count") >= MIN_EXCESSES)
        # For the allowed shape range, the likelihood maximum is known to lie within these bounds.
        .withColumn("low", -log(2 * col("excess_count")))
        .withColumn("high", log1p(col("greatest") / col("least")))
    )
    for _ in range(_SEARCH_PASSES):
        zones_df = _refine_grid_search(
            broadcast_if_small(zones_df), excesses_df["climate_zone", "excess", "hours"]
        )

    shape, scale = col("shape"), col("scale_mm")
    exceedance_prob = least(
        EXTREME_PROBABILITY * col("wet_hours") / col("excess_count"), lit(1.0)
    )
    extreme_quantile = (
        col("threshold_mm") + scale * expm1(-shape * log(exceedance_prob)) / shape
    )
    return zones_df.select(
        "climate_zone",
        "wet_hours",
        "threshold_mm",
        "excess_count",
        shape,
        scale,
        extreme_quantile.alias("extreme_mm"),
    )


def _compute_excesses(amount_counts_df: DataFrame) -> DataFrame:
    """Return the distinct amounts above their zone's threshold, with their ``excess`` over it."""
    thresholds_df = (
        with_running_total(amount_counts_df, ["climate_zone"], ["amount"], col("hours"))
        .filter(100 * col("running_total") >= THRESHOLD_PERCENTILE * col("group_total"))
        .groupBy("climate_zone", col("group_total").alias("wet_hours"))
        .agg(F.min("amount").alias("threshold_mm"))
    )
    return (
        amount_counts_df.join(broadcast_if_small(thresholds_df), "climate_zone")
        .withColumn("excess", col("amount") - col("threshold_mm"))
        .filter(col("excess") > 0)
    )


def _refine_grid_search(zones_df: DataFrame, excesses_df: DataFrame) -> DataFrame:
    """Run one pass to find each zone's best ``shape`` and ``scale_mm`` and narrow its interval.

    For a fixed shape-to-scale ratio, the maximum-likelihood shape is the mean of
    ``log(1 + ratio * excess)``, clamped to its bounds. The search therefore covers only the ratio,
    parameterized as ``log(1 + ratio * max excess)`` so that every value is feasible.
    """
    zone_cols = [
        "climate_zone",
        "wet_hours",
        "threshold_mm",
        "excess_count",
        "greatest",
    ]
    step_size = (col("high") - col("low")) / _GRID_STEPS
    grid_df = (
        excesses_df.join(zones_df, "climate_zone")
        .withColumn("step", explode(sequence(lit(0), lit(_GRID_STEPS))))
        .withColumns(
            {
                "width": step_size,
                "at": _avoid_zero(col("low") + col("step") * step_size),
            }
        )
        .withColumn("ratio", expm1("at") / col("greatest"))
        .groupBy(*zone_cols, "width", "at", "ratio")
        .agg(F.sum(col("hours") * log1p(col("ratio") * col("excess"))).alias("log_sum"))
    )
    mean_log = col("log_sum") / col("excess_count")
    shape = least(greatest(mean_log, lit(LOWEST_SHAPE)), lit(HIGHEST_SHAPE))
    scale = shape / col("ratio")
    candidate = struct(
        (-log(scale) - mean_log - mean_log / shape).alias("log_likelihood"),
        shape.alias("shape"),
        scale.alias("scale_mm"),
        (col("at") - col("width")).alias("low"),
        (col("at") + col("width")).alias("high"),
    )
    return (
        grid_df.groupBy(zone_cols)
        .agg(F.max(candidate).alias("best"))
        .select(*zone_cols, "best.*")
    )


def _avoid_zero(grid_point: Column) -> Column:
    """Replace 0 with an epsilon, which approximates the exponential limit without 0 / 0."""
    return when(grid_point == 0, 1e-30).otherwise(grid_point)
