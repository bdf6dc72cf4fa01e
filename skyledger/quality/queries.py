"""Run data quality checks on a folder of input tables. Violation queries are empty on success."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.days import DEFAULT_TODAY
from skyledger.models import CORE_MODELS, MARTS, Model
from skyledger.models.anomalies import find_anomalies
from skyledger.models.derived import Models
from skyledger.models.staging import stage_observations
from skyledger.models.summary import summarize_days
from skyledger.quality import raw, rules
from skyledger.quality.freshness import compute_freshness_history
from skyledger.quality.layers import compare_layer_counts
from skyledger.quality.suites import check_models
from skyledger.session import materialize
from skyledger.sources.dataset import Dataset


def check_raw_partitions(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Check that each raw partition has the expected row count and only hours from its own day."""
    dataset = Dataset(spark, data_dir)
    return raw.run_partition_checks(dataset.raw.read(), dataset.cities.read(), today)


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate city-hour keys in raw, whether exact duplicates or conflicting versions."""
    return raw.find_duplicate_keys(Dataset(spark, data_dir).raw.read())


def check_relationships(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Check referential integrity: return raw city ids and dates missing from the dimensions."""
    models = Models.read(spark, data_dir, today)
    return raw.find_unknown_keys(models.raw, models.cities, models.calendar)


def check_freshness(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Return the raw table's hourly freshness history."""
    return compute_freshness_history(Dataset(spark, data_dir).raw.read(), today)


def grid_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance between each returned grid cell and the requested coordinates."""
    dataset = Dataset(spark, data_dir)
    return raw.compute_grid_offsets(dataset.raw.read(), dataset.cities.read())


def approx_raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cities, keys and fetches per raw day to detect duplicate loads cheaply."""
    return raw.profile_approx_counts(Dataset(spark, data_dir).raw.read())


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null and non-finite values per raw day and measure."""
    return raw.profile_missing_values(Dataset(spark, data_dir).raw.read())


def check_measure_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged values outside their physical range or the accepted weather codes."""
    return rules.find_invalid_values(Models.read(spark, data_dir).hours)


def check_null_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return location-days where a measure's null rate exceeds 5%."""
    return rules.sparse_days(Models.read(spark, data_dir).hours)


def _core_model_dfs(models: Models) -> dict[Model, DataFrame]:
    hourly_df = materialize(models.hours, "hours")
    return {
        Model.STAGING: hourly_df,
        Model.FACT: hourly_df,
        Model.DIM_LOCATION: models.locations,
        Model.DIM_DATE: models.calendar,
    }


def check_core_models(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Return the violation count of every check on staging, the fact table and both dimensions."""
    model_dfs = _core_model_dfs(Models.read(spark, data_dir, today))
    return check_models(model_dfs.get, CORE_MODELS).drop("rows_checked")


def check_marts(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Return the violation count of every check on the anomaly and summary marts."""
    models = Models.read(spark, data_dir, today)
    model_dfs = _core_model_dfs(models)
    anomalies_df = materialize(find_anomalies(model_dfs[Model.FACT]), "flags")
    summary_df = summarize_days(
        model_dfs[Model.FACT], anomalies_df, models.locations, models.calendar
    )
    model_dfs |= {
        Model.ANOMALIES: anomalies_df,
        Model.SUMMARY: materialize(summary_df, "summary"),
    }
    return check_models(model_dfs.get, MARTS)


def layer_counts(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Run the daily verification: compare counts from landing to marts and flag stale raw days."""
    models = Models.read(spark, data_dir, today)
    landed_df = Dataset(spark, data_dir).landed.read()
    return compare_layer_counts(
        landed_df, models.raw, models.counted_hours([]), models.cities, today
    )
