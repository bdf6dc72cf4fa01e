"""Expose all models as lazy DataFrames over a raw table, for querying without a warehouse."""

from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, datediff

from skyledger.days import DEFAULT_TODAY, expand_days
from skyledger.measures import STAGED_NAMES
from skyledger.models.anomalies import (
    BASELINE_DAYS,
    get_flagged_readings,
    score_hours,
    with_flag_counts,
)
from skyledger.models.dimensions import build_date_dimension, build_location_dimension
from skyledger.models.staging import filter_by_dates, stage_observations
from skyledger.models.summary import DAILY_METRICS, summarize_counted_hours
from skyledger.session import materialize
from skyledger.sources.dataset import Dataset


class Models:
    def __init__(self, raw: DataFrame, cities: DataFrame, today: date = DEFAULT_TODAY):
        self.raw = raw
        self.cities = cities
        self.today = today

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
    ) -> "Models":
        dataset = Dataset(spark, data_dir)
        return cls(dataset.raw.read(), dataset.cities.read(), today)

    @cached_property
    def locations(self) -> DataFrame:
        return build_location_dimension(self.cities)

    @cached_property
    def calendar(self) -> DataFrame:
        return build_date_dimension(self.raw.sparkSession, self.today)

    @cached_property
    def hours(self) -> DataFrame:
        return stage_observations(self.raw, self.cities)

    @cached_property
    def scored(self) -> DataFrame:
        return score_hours(self.hours)

    @cached_property
    def flags(self) -> DataFrame:
        return get_flagged_readings(self.scored)

    def counted_hours(self, measures: Sequence[str] = STAGED_NAMES) -> DataFrame:
        """Return hourly rows with the selected ``measures`` and ``flag_count``."""
        return with_flag_counts(self.hours, measures)

    def summary(self, metrics: Sequence[str] = tuple(DAILY_METRICS)) -> DataFrame:
        """Return the daily summary's keys, counts and selected ``metrics`` (all by default)."""
        hourly_df = self.counted_hours(
            [DAILY_METRICS[name].measure for name in metrics]
        )
        return summarize_counted_hours(
            hourly_df, self.locations, self.calendar, metrics
        )

    def latest_summary(
        self, metrics: Sequence[str] = tuple(DAILY_METRICS)
    ) -> DataFrame:
        """Return each location's latest ``summary`` row, scoring only that day and its baseline."""
        latest_df = (
            self.raw.selectExpr(
                "city_id AS location_id", "to_date(hour_ts_utc) AS date_day"
            )
            .join(broadcast(self.calendar), "date_day", "left_semi")
            .groupBy("location_id")
            .agg(F.max("date_day").alias("latest_date"))
            .join(self.locations, "location_id", "left_semi")
        )
        latest_df = materialize(latest_df, "latest")
        end_dates = [
            day for (day,) in latest_df.select("latest_date").distinct().collect()
        ]
        recent_df = (
            stage_observations(
                filter_by_dates(self.raw, expand_days(end_dates, BASELINE_DAYS)),
                self.cities,
            )
            .join(latest_df, "location_id")
            .filter(datediff("latest_date", "date_utc").between(0, BASELINE_DAYS))
        )
        hourly_df = with_flag_counts(
            recent_df, ["latest_date", *(DAILY_METRICS[m].measure for m in metrics)]
        )
        hourly_df = hourly_df.filter("date_utc = latest_date")
        return summarize_counted_hours(
            hourly_df, self.locations, self.calendar, metrics
        )
