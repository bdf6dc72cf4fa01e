"""Warehouse models as DataFrame transformations: staging, dimensions and the two marts."""

from enum import StrEnum


class Model(StrEnum):
    """The six warehouse models, in dependency order."""

    STAGING = "stg_hourly_observations"
    DIM_LOCATION = "dim_location"
    DIM_DATE = "dim_date"
    FACT = "fct_hourly_weather"
    ANOMALIES = "weather_anomalies"
    SUMMARY = "daily_weather_summary"


CORE_MODELS = (Model.STAGING, Model.DIM_LOCATION, Model.DIM_DATE, Model.FACT)
MARTS = (Model.ANOMALIES, Model.SUMMARY)
