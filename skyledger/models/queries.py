"""Build models from a directory of input tables into a scratch warehouse and read them back."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.days import DEFAULT_TODAY
from skyledger.functions.clock import utc_date
from skyledger.models.anomalies import get_scored_readings
from skyledger.models.derived import Models
from skyledger.plans.build import build_dim_date
from skyledger.sources.dataset import Dataset
from skyledger.sources.warehouse import Warehouse


def stg_hourly_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view: the latest row per listed city and hour, with a daylight flag."""
    warehouse = Warehouse.over(Dataset(spark, data_dir))
    return warehouse.publish_view("staging", "stg_hourly_observations")


def dim_date(
    spark: SparkSession, data_dir: str, today: date | None = None
) -> DataFrame:
    """Return the date dimension. ``today`` defaults to the start date of the latest run."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.over(dataset)
    today = (
        today
        or dataset.runs.read().select(utc_date(F.max("run_started_at"))).first()[0]
    )
    if today:
        build_dim_date(warehouse, today)
    return warehouse.dim_date.read_if_present()


def baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings, flagged or not, with trailing baselines and z-scores for auditing."""
    return get_scored_readings(Models.read(spark, data_dir).scored)


def weather_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly mart: outliers relative to the same hour of the previous 30 days."""
    mart = Warehouse.scratch(spark).anomalies
    mart.overwrite(Models.read(spark, data_dir).flags)
    return mart.read()


def daily_weather_summary(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Return the summary mart: daily metrics and anomaly counts per location."""
    mart = Warehouse.scratch(spark).summary
    mart.overwrite(Models.read(spark, data_dir, today).summary())
    return mart.read()
