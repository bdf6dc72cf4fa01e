"""Analysis queries, each computed from a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.analysis import climate, detectors, flags, gaps, spatial
from skyledger.days import DEFAULT_TODAY
from skyledger.measures import SCORED_VARIABLES
from skyledger.models.derived import Models
from skyledger.schemas import HOUR_KEY
from skyledger.session import materialize


def observation_gaps(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Return the ranges of missing hours per location that need to be backfilled."""
    models = Models.read(spark, data_dir)
    return gaps.missing_hours(models.raw, models.cities, today)


def stuck_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of 12 or more hours in which a sensor reports the same value."""
    hourly_df = Models.read(spark, data_dir).hours.select(
        *HOUR_KEY, *gaps.STUCK_CHECK_MEASURES
    )
    return gaps.find_stuck_runs(materialize(hourly_df, "hours"))


def gap_filled_series(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Return a dense hourly series per location with bad readings removed and short gaps filled."""
    models = Models.read(spark, data_dir)
    return gaps.fill_series_gaps(models.hours, models.locations, today)


def local_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weather metrics by city and local date."""
    models = Models.read(spark, data_dir)
    return climate.aggregate_by_local_day(
        models.counted_hours(SCORED_VARIABLES), models.locations
    )


def monthly_climate_rollup(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Roll up weather metrics by month, climate zone and country, with subtotals."""
    models = Models.read(spark, data_dir, today)
    counted_hours_df = models.counted_hours(SCORED_VARIABLES)
    return climate.build_monthly_rollup(
        counted_hours_df, models.locations, models.calendar
    )


def day_night_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daytime and nighttime weather per location and week."""
    return climate.aggregate_day_night(Models.read(spark, data_dir).hours)


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wind frequency and speed per location and compass point."""
    return climate.compute_wind_roses(Models.read(spark, data_dir).hours)


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate p01, p50 and p99 of each scored variable per climate zone."""
    models = Models.read(spark, data_dir)
    return climate.compute_zone_quantiles(models.hours, models.locations)


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive flagged hours into episodes."""
    return flags.group_flags_into_episodes(Models.read(spark, data_dir).flags)


def baseline_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hours by outcome: null, insufficient history, constant baseline, normal or flagged."""
    models = Models.read(spark, data_dir)
    return flags.compute_detector_coverage(models.scored, models.locations)


def strongest_flags_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 flags by absolute z-score per country and variable."""
    models = Models.read(spark, data_dir)
    return flags.top_flags_by_country(
        materialize(models.flags, "flags"), models.locations
    )


def approx_flagged_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct flagged locations per variable and day."""
    return flags.estimate_flagged_locations(Models.read(spark, data_dir).flags)


def wet_day_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days with extreme precipitation relative to the location's recent wet days."""
    return detectors.detect_extreme_wet_days(Models.read(spark, data_dir).hours)


def clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hour-of-day baselines with outliers removed by sigma clipping."""
    return detectors.compute_sigma_clipped_baselines(Models.read(spark, data_dir).hours)


def neighbour_confirmation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each flag's nearest cities were flagged in the same direction."""
    models = Models.read(spark, data_dir)
    return spatial.confirm_by_neighbours(models.scored, models.locations)


def regional_anomaly_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster flags that are adjacent in space and time into events, such as a passing storm."""
    models = Models.read(spark, data_dir)
    return spatial.find_regional_events(models.flags, models.locations)
