"""Day-ahead temperature forecast that captures the autocorrelation a 30-day mean misses."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, avg, coalesce, col, isnotnull, lit

from skyledger.functions.clock import SECONDS_PER_HOUR, epoch_seconds
from skyledger.functions.numbers import snap_to_zero
from skyledger.measures import VALID_RANGES
from skyledger.models.anomalies import MIN_BASELINE_COUNT, score_hours
from skyledger.quality.rules import null_if_out_of_range
from skyledger.schemas import HOUR_KEY
from skyledger.session import materialize

# Each feature is the mean departure from normal over a (start, end) window, given in hours before
# the predicted hour.
_LAG_WINDOWS = {"same_hour_yesterday": (24, 24), "day_until_then": (47, 24)}


def predict_temperatures(hourly_df: DataFrame, cutoff: date) -> DataFrame:
    """Train on data before ``cutoff`` and predict the in-range temperatures from ``cutoff`` on.

    An hour's *normal* is the mean of the in-range values in its baseline window. A linear
    regression predicts the departure from normal using the previous day's departures. Missing lag
    features default to 0.
    """
    examples_df = materialize(_build_examples(hourly_df), "examples")
    train_df = examples_df.filter(col("date_utc") < cutoff)
    prediction = col("normal")
    if not train_df.isEmpty():
        features = array_to_vector(array(*_LAG_WINDOWS))
        regression = LinearRegression(
            labelCol="departure", solver="normal", regParam=1e-6
        )
        model = regression.fit(train_df.withColumn("features", features))
        # Round the weights for determinism: their low-order bits depend on task completion order.
        intercept, *weights = (
            round(float(w), 6) for w in (model.intercept, *model.coefficients)
        )
        terms = (
            weight * col(name)
            for weight, name in zip(weights, _LAG_WINDOWS, strict=True)
        )
        prediction += intercept + sum(terms)
    return examples_df.filter(col("date_utc") >= cutoff).select(
        *HOUR_KEY, "temperature_c", "baseline_mean", prediction.alias("predicted_c")
    )


def _build_examples(hourly_df: DataFrame) -> DataFrame:
    location_window = Window.partitionBy("location_id").orderBy("second")

    def lagged_mean_departure(from_hours: int, to_hours: int) -> Column:
        lag_window = location_window.rangeBetween(
            -from_hours * SECONDS_PER_HOUR, -to_hours * SECONDS_PER_HOUR
        )
        return coalesce(avg("departure").over(lag_window), lit(0.0))

    value_cols = ["temperature_c", "usable"]
    readings_df = hourly_df.withColumn("usable", null_if_out_of_range("temperature_c"))
    range_midpoint = lit(sum(VALID_RANGES["temperature_c"]) / 2)
    return (
        score_hours(readings_df, ["date_utc"], value_cols)
        .filter(
            isnotnull("usable") & (col("temperature_c_count") >= MIN_BASELINE_COUNT)
        )
        .withColumn("normal", coalesce("usable_mean", range_midpoint))
        .withColumn("second", epoch_seconds("hour_ts_utc"))
        .withColumn("departure", col("usable") - col("normal"))
        .select(
            *HOUR_KEY,
            "date_utc",
            "temperature_c",
            snap_to_zero("temperature_c_mean").alias("baseline_mean"),
            "normal",
            "departure",
            *(
                lagged_mean_departure(*bounds).alias(name)
                for name, bounds in _LAG_WINDOWS.items()
            ),
        )
    )
