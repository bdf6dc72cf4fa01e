"""Weather aggregations at grains other than the UTC day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    get,
    grouping_id,
    isnotnull,
    lit,
    map_from_entries,
    percentile_approx,
    posexplode,
    struct,
    to_date,
    trunc,
    try_element_at,
)

from skyledger.functions.clock import hours_in_local_day, to_local_time, week_start
from skyledger.functions.labels import COMPASS_POINTS, compass_sector, coalesce_unknown
from skyledger.functions.numbers import snap_to_zero
from skyledger.measures import SCORED_VARIABLES
from skyledger.models.dimensions import with_valid_timezone
from skyledger.models.summary import figure
from skyledger.quality.rules import null_if_out_of_range

QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}

# Accuracy for percentile_approx: the rank error is at most the value count divided by this.
QUANTILE_ACCURACY = 4000


def aggregate_by_local_day(
    counted_hours_df: DataFrame, locations_df: DataFrame
) -> DataFrame:
    """Aggregate metrics by location and local date, excluding locations with no valid time zone."""
    timezones_df = (
        with_valid_timezone(locations_df).select("location_id", "zone").dropna()
    )
    return (
        counted_hours_df.join(timezones_df, "location_id")
        .withColumn("local_date", to_date(to_local_time("hour_ts_utc", "zone")))
        .groupBy("location_id", "local_date", "zone")
        .agg(
            *map(
                figure,
                ("temp_c_min", "temp_c_max", "temp_c_avg", "precipitation_mm_sum"),
            ),
            count("*").alias("hours_observed"),
            hours_in_local_day("local_date", "zone").alias("hours_expected"),
            F.sum("flag_count").alias("anomaly_count"),
        )
        .drop("zone")
    )


def build_monthly_rollup(
    counted_hours_df: DataFrame, locations_df: DataFrame, calendar_df: DataFrame
) -> DataFrame:
    """Roll up monthly metrics by climate zone and country, with subtotals per zone and per month.

    Hourly rows are pre-aggregated by location and month, so the grouping sets expand only those
    rows and locations can be counted without a distinct.
    """
    dates_df = calendar_df.select(col("date_day").alias("date_utc"))
    monthly_df = (
        counted_hours_df.join(dates_df, "date_utc", "left_semi")
        .groupBy("location_id", trunc("date_utc", "month").alias("month_start"))
        .agg(
            count("*").alias("hours"),
            F.min("temperature_c").alias("coldest"),
            F.max("temperature_c").alias("warmest"),
            F.sum("temperature_c").alias("degrees"),
            count("temperature_c").alias("temperatures"),
            F.sum("precipitation_mm").alias("rain"),
            F.sum("flag_count").alias("flags"),
        )
    )
    regions_df = locations_df.select(
        "location_id",
        *(coalesce_unknown(name).alias(name) for name in ("climate_zone", "country")),
    )
    group_cols = ["month_start", "climate_zone", "country"]
    rollup_level = get(lit(["country", "zone", "month"]), bit_count(grouping_id()))
    rollup_df = (
        monthly_df.join(regions_df, "location_id")
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(
            count("*").alias("locations"),
            F.sum("hours").alias("hours"),
            snap_to_zero("min(coldest)").alias("temp_c_min"),
            snap_to_zero("try_divide(sum(degrees), sum(temperatures))").alias(
                "temp_c_avg"
            ),
            snap_to_zero("max(warmest)").alias("temp_c_max"),
            snap_to_zero("sum(rain)").alias("precipitation_mm_sum"),
            F.sum("flags").alias("anomaly_count"),
            rollup_level.alias("level"),
        )
        .fillna("all", ["climate_zone", "country"])
    )
    return rollup_df.select("level", *rollup_df.drop("level").columns)


def aggregate_day_night(hourly_df: DataFrame) -> DataFrame:
    """Aggregate day and night hour counts, temperature and precipitation by location and week."""
    day_filter = "FILTER (WHERE is_day)"
    night_filter = "FILTER (WHERE NOT is_day)"
    avg_temp = "avg(temperature_c)"
    total_precip = "sum(precipitation_mm)"
    return hourly_df.groupBy(
        "location_id", week_start("date_utc").alias("week_start")
    ).agg(
        expr(f"count(*) {day_filter}").alias("day_hours"),
        expr(f"count(*) {night_filter}").alias("night_hours"),
        snap_to_zero(f"{avg_temp} {day_filter}").alias("day_temp_c"),
        snap_to_zero(f"{avg_temp} {night_filter}").alias("night_temp_c"),
        snap_to_zero(f"{avg_temp} {day_filter} - {avg_temp} {night_filter}").alias(
            "temp_contrast_c"
        ),
        snap_to_zero(f"{total_precip} {day_filter}").alias("day_precipitation_mm"),
        snap_to_zero(f"{total_precip} {night_filter}").alias("night_precipitation_mm"),
    )


def compute_wind_roses(hourly_df: DataFrame) -> DataFrame:
    """Compute wind frequency and speed per location for each of the 16 compass points."""
    sector_stats = struct(
        count("*").alias("hours"),
        avg("wind_speed_kmh").alias("mean"),
        F.max("wind_speed_kmh").alias("greatest"),
    )
    wind_roses_df = (
        hourly_df.filter(
            isnotnull("wind_direction_deg")
            & null_if_out_of_range("wind_speed_kmh").isNotNull()
        )
        .groupBy("location_id", compass_sector("wind_direction_deg").alias("sector"))
        .agg(sector_stats.alias("petal"))
        .groupBy("location_id")
        .agg(
            map_from_entries(collect_list(struct("sector", "petal"))).alias("petals"),
            F.sum("petal.hours").alias("total"),
        )
    )
    sector_entry = try_element_at("petals", col("sector"))
    sector_hours = coalesce(sector_entry["hours"], lit(0))
    compass_points = posexplode(lit(COMPASS_POINTS)).alias("sector", "compass_point")
    return wind_roses_df.select("*", compass_points).select(
        "location_id",
        "compass_point",
        sector_hours.alias("hours"),
        (sector_hours / col("total")).alias("share"),
        sector_entry["mean"].alias("wind_kmh_avg"),
        sector_entry["greatest"].alias("wind_kmh_max"),
    )


def with_climate_zone(hourly_df: DataFrame, locations_df: DataFrame) -> DataFrame:
    """Add the location's ``climate_zone`` to each hourly row, defaulting to 'unknown'."""
    zones_df = locations_df.select(
        "location_id", coalesce_unknown("climate_zone").alias("climate_zone")
    )
    return hourly_df.join(zones_df, "location_id")


def compute_zone_quantiles(hourly_df: DataFrame, locations_df: DataFrame) -> DataFrame:
    """Compute the exact min/max and approximate quantiles per climate zone and scored variable."""
    approx_quantiles = percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        with_climate_zone(hourly_df, locations_df)
        .unpivot("climate_zone", list(SCORED_VARIABLES), "variable", "value")
        .dropna()
        .groupBy("climate_zone", "variable")
        .agg(
            count("*").alias("value_count"),
            F.min("value").alias("min_value"),
            *(
                approx_quantiles[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ),
            F.max("value").alias("max_value"),
        )
    )
