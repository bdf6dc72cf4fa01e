"""Anomaly flag analyses: episodes, top-N rankings, affected locations and detector coverage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    desc,
    explode,
    hll_union_agg,
    isnotnull,
    isnull,
    lit,
    min_by,
    sequence,
    struct,
    to_date,
    try_divide,
    when,
)

from skyledger.functions.clock import epoch_hours
from skyledger.functions.labels import direction, coalesce_unknown
from skyledger.functions.sketches import distinct_sketch, estimate_distinct_count
from skyledger.measures import SCORED_VARIABLES
from skyledger.models.anomalies import MIN_BASELINE_COUNT, is_flagged
from skyledger.operators.ranking import top_n_per_group
from skyledger.operators.reshape import stack
from skyledger.operators.series import with_run_ids

DAYS_PER_WEEK = 7

_OUTCOME_COLUMNS = (
    "null_hours",
    "thin_hours",
    "constant_hours",
    "high_flags",
    "low_flags",
    "normal_hours",
)


def _flag_magnitude() -> Column:
    """Return the absolute z-score for ranking, rounded so floating-point noise can't break ties."""
    return F.round(F.abs("z_score"), 6)


def group_flags_into_episodes(flags_df: DataFrame) -> DataFrame:
    """Group consecutive hours flagged in one direction into episodes, with duration and peak."""
    series_cols = ["location_id", "variable", "direction"]
    indexed_df = flags_df.withColumns(
        {"direction": direction("z_score"), "step": epoch_hours("hour_ts_utc")}
    )
    peak_struct = struct(
        col("hour_ts_utc").alias("peak_hour"),
        col("observed_value").alias("peak_value"),
        col("z_score").alias("peak_z"),
    )
    return (
        with_run_ids(indexed_df, series_cols, col("step"), "episode")
        .groupBy(*series_cols, "episode")
        .agg(
            F.min("hour_ts_utc").alias("first_hour"),
            F.max("hour_ts_utc").alias("last_hour"),
            count("*").alias("flagged_hours"),
            min_by(peak_struct, struct(-_flag_magnitude(), "step")).alias("peak"),
        )
        .select(
            "location_id",
            "variable",
            "first_hour",
            "last_hour",
            "direction",
            "flagged_hours",
            "peak.*",
        )
    )


def compute_detector_coverage(
    scored_df: DataFrame, locations_df: DataFrame
) -> DataFrame:
    """Count hours by detector outcome, including unscorable hours, per location and variable."""

    def outcome_index(name: str) -> Column:
        return (
            when(isnull(name), _OUTCOME_COLUMNS.index("null_hours"))
            .when(
                col(f"{name}_count") < MIN_BASELINE_COUNT,
                _OUTCOME_COLUMNS.index("thin_hours"),
            )
            .when(col(f"{name}_std") == 0, _OUTCOME_COLUMNS.index("constant_hours"))
            .when(~is_flagged(name), _OUTCOME_COLUMNS.index("normal_hours"))
            .when(col(f"{name}_z") > 0, _OUTCOME_COLUMNS.index("high_flags"))
            .otherwise(_OUTCOME_COLUMNS.index("low_flags"))
        )

    outcomes = stack(
        "variable",
        {name: {"outcome": outcome_index(name)} for name in SCORED_VARIABLES},
    )
    counts_df = (
        scored_df.select("location_id", outcomes)
        .groupBy("location_id", "variable")
        .agg(
            count("*").alias("hours"),
            *(
                count_if(col("outcome") == i).alias(name)
                for i, name in enumerate(_OUTCOME_COLUMNS)
            ),
        )
    )
    flag_count = col("high_flags") + col("low_flags")
    return (
        locations_df.select(
            "location_id", explode(lit(list(SCORED_VARIABLES))).alias("variable")
        )
        .join(counts_df, ["location_id", "variable"], "left")
        .fillna(0)
        .withColumn(
            "flag_rate", try_divide(flag_count, flag_count + col("normal_hours"))
        )
    )


def top_flags_by_country(
    flags_df: DataFrame, locations_df: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top flags by magnitude per country and variable, with each group's flag count."""
    group_cols = ["country", "variable"]
    enriched_df = flags_df.join(
        locations_df.withColumn("country", coalesce_unknown("country")), "location_id"
    )
    group_counts_df = enriched_df.groupBy(group_cols).agg(
        count("*").alias("group_flags")
    )
    order_by = [_flag_magnitude().desc(), desc("hour_ts_utc"), "location_id"]
    return (
        top_n_per_group(enriched_df, group_cols, order_by, limit, "rank_no")
        .join(group_counts_df, group_cols)
        .select(
            *group_cols,
            "rank_no",
            "location_id",
            "city_name",
            "hour_ts_utc",
            "observed_value",
            "z_score",
            "group_flags",
        )
    )


def estimate_flagged_locations(flags_df: DataFrame) -> DataFrame:
    """Estimate distinct flagged locations per variable for each day and its trailing week.

    The flags are scanned once. Weekly estimates come from the union of the daily HLL sketches.
    """
    daily_df = flags_df.groupBy("variable", to_date("hour_ts_utc").alias("day")).agg(
        count("*").alias("day_flags"), distinct_sketch("location_id").alias("sketch")
    )
    is_same_day = col("day") == col("date_utc")
    daily_flag_count = F.max(when(is_same_day, col("day_flags")))
    daily_estimate = F.max(
        when(is_same_day, estimate_distinct_count(col("sketch"), col("day_flags")))
    )
    window_end_dates = sequence("day", date_add("day", DAYS_PER_WEEK - 1))
    return (
        daily_df.withColumn("date_utc", explode(window_end_dates))
        .groupBy("variable", "date_utc")
        .agg(
            daily_flag_count.alias("flags"),
            daily_estimate.alias("locations_day"),
            estimate_distinct_count(hll_union_agg("sketch"), F.sum("day_flags")).alias(
                "locations_week"
            ),
        )
        .filter(isnotnull("flags"))
    )
