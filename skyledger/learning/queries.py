"""Entry points that fit each model on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.learning.diurnal import fit_diurnal_cycles
from skyledger.learning.forecast import predict_temperatures
from skyledger.learning.rain import fit_rain_tails
from skyledger.learning.regimes import classify_zones, cluster_locations
from skyledger.learning.wind import fit_wind_distributions
from skyledger.models.derived import Models


def diurnal_cycle_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each location's diurnal temperature cycle and seasonal trend."""
    return fit_diurnal_cycles(Models.read(spark, data_dir).hours)


def wind_distribution_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each location's wind speed distribution and derive its extreme wind threshold."""
    return fit_wind_distributions(Models.read(spark, data_dir).hours)


def precipitation_tail_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an extreme-value model of hourly precipitation for each climate zone."""
    models = Models.read(spark, data_dir)
    return fit_rain_tails(models.hours, models.locations)


def location_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the locations into six climate regimes."""
    return cluster_locations(Models.read(spark, data_dir).hours)


def climate_zone_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled and predicted climate zone of each city with observations."""
    models = Models.read(spark, data_dir)
    return classify_zones(models.hours, models.cities)


def learned_temperature_baseline(
    spark: SparkSession, data_dir: str, cutoff: date = date(2026, 8, 25)
) -> DataFrame:
    """Return day-ahead temperature forecasts from ``cutoff`` on, with the trailing mean baseline."""
    return predict_temperatures(Models.read(spark, data_dir).hours, cutoff)
