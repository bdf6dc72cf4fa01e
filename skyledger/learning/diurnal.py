"""Least-squares fit of each location's diurnal temperature cycle and seasonal trend."""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    col,
    cos,
    count,
    covar_pop,
    expr,
    hour,
    radians,
    sin,
    sqrt,
    try_divide,
)

from skyledger.days import HISTORY_START, HOURS_PER_DAY
from skyledger.functions.clock import EPOCH, SECONDS_PER_DAY, epoch_seconds
from skyledger.functions.numbers import snap_to_zero
from skyledger.quality.rules import null_if_out_of_range
from skyledger.session import materialize

# Two weeks of hourly observations.
MIN_HOURS = 336

_REGRESSION_TERMS = ("time", "cos", "sin")


def fit_diurnal_cycles(hourly_df: DataFrame) -> DataFrame:
    """Fit ``level + trend * days + cos_c * cos(15 hour) + sin_c * sin(15 hour)`` per location.

    Days are counted from ``HISTORY_START``. A location needs ``MIN_HOURS`` in-range temperatures
    that cover every hour of the day. Covariances are computed in a single aggregation, and the
    three normal equations are solved in closed form.
    """
    angle = radians(15 * hour("hour_ts_utc"))
    elapsed_days = (
        epoch_seconds("hour_ts_utc") / SECONDS_PER_DAY - (HISTORY_START - EPOCH).days
    )
    samples_df = hourly_df.select(
        "location_id",
        hour("hour_ts_utc").alias("hour"),
        elapsed_days.alias("time"),
        cos(angle).alias("cos"),
        sin(angle).alias("sin"),
        null_if_out_of_range("temperature_c").alias("y"),
    ).dropna()
    samples_df = materialize(samples_df, "temperatures")

    column_pairs = combinations_with_replacement((*_REGRESSION_TERMS, "y"), 2)
    moments_df = samples_df.groupBy("location_id").agg(
        count("*").alias("hours_used"),
        bit_count(bit_or(expr("shiftleft(1, hour)"))).alias("hours_of_day"),
        *(avg(name).alias(f"mean_{name}") for name in (*_REGRESSION_TERMS, "y")),
        *(
            covar_pop(left, right).alias(_covariance_column_name(left, right))
            for left, right in column_pairs
        ),
    )
    coefficients_df = (
        moments_df.filter(
            (col("hours_used") >= MIN_HOURS) & (col("hours_of_day") == HOURS_PER_DAY)
        )
        .withColumns(
            {f"slope_{term}": _solve_coefficient(term) for term in _REGRESSION_TERMS}
        )
        .withColumn("level", col("mean_y") - _slope_weighted_sum("mean_"))
    )
    # Compute RMSE in a second pass. Deriving it from the moments would suffer catastrophic
    # cancellation when the residuals are small.
    residual = col("y") - col("level") - _slope_weighted_sum("")
    return (
        samples_df.join(coefficients_df, "location_id")
        .groupBy(
            "location_id",
            "hours_used",
            "level",
            *(f"slope_{term}" for term in _REGRESSION_TERMS),
        )
        .agg(sqrt(avg(residual * residual)).alias("rmse"))
        .select(
            "location_id",
            "hours_used",
            snap_to_zero("level").alias("level_c"),
            snap_to_zero("slope_time").alias("trend_c_per_day"),
            snap_to_zero("slope_cos").alias("cos_c"),
            snap_to_zero("slope_sin").alias("sin_c"),
            snap_to_zero("hypot(slope_cos, slope_sin)").alias("amplitude_c"),
            snap_to_zero("rmse").alias("rmse_c"),
        )
    )


def _covariance_column_name(left: str, right: str) -> str:
    return "_".join(("cov", *sorted((left, right))))


def _slope_weighted_sum(prefix: str) -> Column:
    return sum(col(f"slope_{term}") * col(prefix + term) for term in _REGRESSION_TERMS)


def _solve_coefficient(term: str) -> Column:
    """Solve for the coefficient of ``term`` using Cramer's rule."""

    def determinant(columns: tuple[str, ...]) -> Column:
        (a, b, c), (d, e, f), (g, h, i) = (
            [col(_covariance_column_name(row, column)) for column in columns]
            for row in _REGRESSION_TERMS
        )
        return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)

    numerator_columns = tuple(
        "y" if name == term else name for name in _REGRESSION_TERMS
    )
    return try_divide(determinant(numerator_columns), determinant(_REGRESSION_TERMS))
