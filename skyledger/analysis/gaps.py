"""Detect missing hours and stuck sensor readings, and interpolate short gaps."""

from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    explode,
    floor,
    isnotnull,
    lit,
    sequence,
    to_date,
    unix_date,
    when,
)

from skyledger.days import HISTORY_START, HOURS_PER_DAY
from skyledger.functions.clock import (
    EPOCH,
    SECONDS_PER_HOUR,
    epoch_hours,
    epoch_seconds,
    from_epoch_hours,
)
from skyledger.functions.numbers import snap_to_zero
from skyledger.measures import VALID_RANGES
from skyledger.models.staging import filter_by_date_range
from skyledger.operators.reshape import names_matching, stack
from skyledger.operators.series import find_gaps, interpolate_linear, with_run_ids
from skyledger.operators.skew import repartition_by_row_count
from skyledger.quality.rules import null_if_out_of_range
from skyledger.schemas import HOUR_KEY
from skyledger.session import materialize

# Measures that never stay constant for long, whereas precipitation and cloud cover can stay at 0.
STUCK_CHECK_MEASURES = ("temperature_c", "surface_pressure_hpa", "wind_speed_kmh")
MIN_STUCK_HOURS = 12

# Measures that change gradually, unlike precipitation, weather code or wind direction.
INTERPOLATED_MEASURES = (
    "temperature_c",
    "relative_humidity_pct",
    "apparent_temperature_c",
    "pressure_msl_hpa",
    "surface_pressure_hpa",
    "cloud_cover_pct",
    "wind_speed_kmh",
)
MAX_FILL_GAP_HOURS = 6

_FULL_DAY_MASK = 2**HOURS_PER_DAY - 1


def missing_hours(
    raw_df: DataFrame, cities_df: DataFrame, today: date, start: date = HISTORY_START
) -> DataFrame:
    """Return each city's maximal ranges of missing hours from ``start`` through yesterday.

    Only row presence matters, so staging is skipped. Each city-day is reduced to a 24-bit mask
    before the shuffle, and only incomplete days are exploded back into hours.
    """
    start_hour, end_hour = (
        HOURS_PER_DAY * (day - EPOCH).days for day in (start, today)
    )
    day_start = HOURS_PER_DAY * unix_date(to_date("hour_ts_utc")).cast("long")
    masks_df = (
        filter_by_date_range(raw_df, start, today - timedelta(1))
        .withColumns({"day_start": day_start, "second": epoch_seconds("hour_ts_utc")})
        .groupBy("city_id", "day_start")
        .agg(bit_or(_hour_bit()).alias("mask"))
        .join(cities_df, "city_id", "left_semi")
    )
    is_complete = col("mask") == _FULL_DAY_MASK
    all_hours = sequence(lit(0), lit(HOURS_PER_DAY - 1))
    present_hours = F.filter(all_hours, lambda hour: bit_get("mask", hour) == 1)
    span_start = col("day_start") + col("hour")
    spans_df = masks_df.withColumn(
        "hour", explode(when(is_complete, lit([0])).otherwise(present_hours))
    )
    spans_df = spans_df.select(
        "city_id",
        span_start.alias("first_step"),
        (span_start + when(is_complete, HOURS_PER_DAY - 1).otherwise(0)).alias(
            "last_step"
        ),
    )
    # A sentinel span just past the range closes each city's trailing gap, even if it has no rows.
    sentinels_df = cities_df.selectExpr(
        "city_id", f"{end_hour} AS first_step", f"{end_hour} AS last_step"
    )
    return find_gaps(
        spans_df.unionByName(sentinels_df), ["city_id"], start_hour
    ).select(
        col("city_id").alias("location_id"),
        from_epoch_hours("first_step").alias("gap_start"),
        from_epoch_hours("last_step").alias("gap_end"),
        (col("last_step") - col("first_step") + 1).alias("missing_hours"),
    )


def _hour_bit() -> Column:
    """Return the bitmask for a row's hour of day, or 0 if ``second`` is not on the hour."""
    hour = col("second") / SECONDS_PER_HOUR - col("day_start")
    return call_function(
        "shiftleft", (hour == floor(hour)).cast("int"), hour.cast("int")
    )


def find_stuck_runs(
    hourly_df: DataFrame, min_hours: int = MIN_STUCK_HOURS
) -> DataFrame:
    """Find runs of consecutive hours where one of ``STUCK_CHECK_MEASURES`` is exactly constant.

    Stuck values pass every range check but distort the baselines for the next 30 days.
    This calls ``count()`` on ``hourly_df``, so materialize it first if it is expensive to compute.
    """
    readings_df = (
        repartition_by_row_count(
            hourly_df, ["location_id"], hourly_df.count() * len(STUCK_CHECK_MEASURES)
        )
        .select(
            *HOUR_KEY,
            stack("variable", {m: {"value": col(m)} for m in STUCK_CHECK_MEASURES}),
        )
        .dropna()
    )
    series_cols = ["location_id", "variable", "value"]
    return (
        with_run_ids(readings_df, series_cols, epoch_hours("hour_ts_utc"), "run")
        .groupBy(*series_cols, "run")
        .agg(
            F.min("hour_ts_utc").alias("first_hour"),
            F.max("hour_ts_utc").alias("last_hour"),
            count("*").alias("stuck_hours"),
        )
        .filter(col("stuck_hours") >= min_hours)
        .select(
            "location_id", "variable", "first_hour", "last_hour", "stuck_hours", "value"
        )
    )


def fill_series_gaps(
    hourly_df: DataFrame,
    locations_df: DataFrame,
    today: date,
    start: date = HISTORY_START,
    max_gap_hours: int = MAX_FILL_GAP_HOURS,
) -> DataFrame:
    """Return ``INTERPOLATED_MEASURES`` for every location and hour from ``start`` through yesterday.

    Out-of-range and stuck values are set to null. Gaps of up to ``max_gap_hours`` between two valid
    values are linearly interpolated and listed in ``filled_columns``; other gaps stay null.
    ``observed`` indicates whether the hour has a staged row.
    """
    hourly_df = materialize(
        hourly_df.select(*HOUR_KEY, *INTERPOLATED_MEASURES), "hours"
    )
    key_cols = ["location_id", "step"]
    stuck_steps = sequence(epoch_hours("first_hour"), epoch_hours("last_hour"))
    stuck_df = find_stuck_runs(hourly_df).select(
        "location_id",
        explode(stuck_steps).alias("step"),
        *(
            (col("variable") == name).alias(f"{name}_stuck")
            for name in STUCK_CHECK_MEASURES
        ),
    )
    hour_aligned_df = hourly_df.filter(
        epoch_seconds("hour_ts_utc") % SECONDS_PER_HOUR == 0
    )
    start_hour, end_hour = (
        HOURS_PER_DAY * (day - EPOCH).days for day in (start, today)
    )
    time_spine = when(
        lit(start_hour < end_hour),
        sequence(lit(start_hour).cast("long"), lit(end_hour - 1)),
    )

    def null_if_invalid(name: str) -> Column:
        value = null_if_out_of_range(name) if name in VALID_RANGES else col(name)
        is_stuck = col(f"{name}_stuck") if name in STUCK_CHECK_MEASURES else lit(False)
        return when(is_stuck, None).otherwise(value)

    fill_exprs = {
        f"{name}_fill": interpolate_linear(name, ["location_id"], "step", max_gap_hours)
        for name in INTERPOLATED_MEASURES
    }
    filled_names = names_matching(
        {name: isnotnull(f"{name}_fill") for name in sorted(INTERPOLATED_MEASURES)}
    )
    location_ids_df = locations_df.select("location_id")
    spine_row_count = location_ids_df.count() * max(end_hour - start_hour, 0)
    input_dfs = [
        repartition_by_row_count(
            location_ids_df, ["location_id"], spine_row_count
        ).select(
            "location_id", explode(time_spine).alias("step"), lit(True).alias("due")
        ),
        hour_aligned_df.withColumn("step", epoch_hours("hour_ts_utc")),
        stuck_df,
    ]
    # Union instead of joining, so the merge and the interpolation share one shuffle by location.
    unioned_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), input_dfs
    )
    value_cols = (name for name in unioned_df.columns if name not in key_cols)
    return (
        repartition_by_row_count(
            unioned_df, ["location_id"], spine_row_count + hourly_df.count()
        )
        .groupBy(key_cols)
        .agg(*(F.max(name).alias(name) for name in value_cols))
        .filter("due")
        .withColumns({name: null_if_invalid(name) for name in INTERPOLATED_MEASURES})
        .withColumns(fill_exprs)
        .select(
            "location_id",
            from_epoch_hours("step").alias("hour_ts_utc"),
            isnotnull("hour_ts_utc").alias("observed"),
            *(
                coalesce(name, snap_to_zero(f"{name}_fill")).alias(name)
                for name in INTERPOLATED_MEASURES
            ),
            filled_names.alias("filled_columns"),
        )
    )
