"""Streaming jobs that maintain the fact table, daily aggregates and anomaly flags from raw rows."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    struct,
    to_date,
    when,
)

from skyledger import schemas
from skyledger.functions.clock import is_in_days
from skyledger.models.anomalies import find_anomalies
from skyledger.models.staging import hour_dates, filter_by_dates, stage_observations
from skyledger.models.summary import figure
from skyledger.operators.ranking import first_per_key
from skyledger.operators.skew import broadcast_if_small
from skyledger.plans.marts import get_affected_scope
from skyledger.schemas import DAY_KEY, FLAG_KEY, HOUR_KEY
from skyledger.session import materialized
from skyledger.sources.folders import small_tasks
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.feeds import run_available_now

_DAILY_METRICS = (
    "temp_c_min",
    "temp_c_max",
    "temp_c_avg",
    "precipitation_mm_sum",
    "wind_kmh_max",
)


class FactStream:
    """Upserts raw rows into the fact table, ignoring duplicates and older versions."""

    name = "fact"

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def run(self, raw_stream: DataFrame) -> None:
        # A streaming query splits input files using the settings in effect when it starts.
        with small_tasks(raw_stream.sparkSession):
            run_available_now(
                raw_stream, self.handle, self.warehouse.checkpoint(self.name)
            )

    def handle(self, batch_df: DataFrame, batch_no: int) -> None:
        staged_df = stage_observations(batch_df, self.warehouse.cities(), in_place=True)
        with materialized(staged_df, "zstd") as hourly_df:
            dates = hour_dates(hourly_df)
            self.warehouse.fact.upsert(
                hourly_df, HOUR_KEY, dates, "ingested_at_utc", by_day=True
            )
            self.follow(hourly_df, dates, batch_no)

    def follow(self, updates_df: DataFrame, dates: set[date], batch_no: int) -> None:
        """Hook for subclasses to update downstream tables for the fact table's changed dates."""


class DailyRollupStream(FactStream):
    """Maintains daily aggregates in addition to the fact table.

    Each affected day is recomputed from its hourly rows, because a running minimum or maximum
    can't retract a value that was revised.
    """

    name = "daily_rollup"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        columns = [*DAY_KEY, "hours_observed", *_DAILY_METRICS]
        rollup_schema = schemas.schema(
            **{name: schemas.SUMMARY[name].dataType for name in columns}
        )
        self.days = warehouse.day_table("marts/daily_rollup", rollup_schema, "date_utc")

    def follow(self, updates_df: DataFrame, dates: set[date], batch_no: int) -> None:
        hourly_df = self.warehouse.fact.read_days(dates)
        aggregates = [count("*").alias("hours_observed"), *map(figure, _DAILY_METRICS)]
        self.days.replace_days(hourly_df.groupBy(DAY_KEY).agg(*aggregates), dates)


class AnomalyStream(FactStream):
    """Maintains the fact table and a changelog of ``raised``, ``rescored`` and ``withdrawn`` flags.

    The changelog is the single source of truth, so the active flags are always consistent with it.
    """

    name = "anomaly_flags"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        changelog_schema = schemas.schema(
            schemas.ANOMALY, change=schemas.STRING, date_utc=schemas.DATE
        )
        self.log = warehouse.batch_log(
            "marts/flag_changes", changelog_schema, "date_utc"
        )

    def standing_flags(self) -> DataFrame:
        return replay_changes(self.log.read_before(None))

    def follow(self, updates_df: DataFrame, dates: set[date], batch_no: int) -> None:
        affected_locations_df = broadcast_if_small(
            updates_df.select("location_id").distinct()
        )
        affected_dates, history_df = get_affected_scope(self.warehouse.fact, dates)
        changelog_df = self.log.read_before(batch_no).filter(
            is_in_days("date_utc", affected_dates)
        )
        changes_df = diff_flags(
            replay_changes(changelog_df).join(
                affected_locations_df, "location_id", "left_semi"
            ),
            filter_by_dates(
                find_anomalies(history_df.join(affected_locations_df, "location_id")),
                affected_dates,
            ),
        )
        self.log.write(
            changes_df.withColumn("date_utc", to_date("hour_ts_utc")), batch_no
        )


def diff_flags(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the flags that differ between ``old_df`` and ``new_df``, with their ``change`` type."""
    score = struct(*(name for name in schemas.ANOMALY.names if name not in FLAG_KEY))
    change_type = (
        when(isnull("old"), "raised")
        .when(isnull("new"), "withdrawn")
        .when(col("old") != col("new"), "rescored")
    )
    return (
        old_df.select(*FLAG_KEY, score.alias("old"))
        .join(new_df.select(*FLAG_KEY, score.alias("new")), FLAG_KEY, "full")
        .select(
            *FLAG_KEY,
            coalesce("new", "old").alias("score"),
            change_type.alias("change")
        )
        .filter(isnotnull("change"))
        .select(*FLAG_KEY, "score.*", "change")
    )


def replay_changes(changelog_df: DataFrame) -> DataFrame:
    """Return the active flags: the latest changelog entry per key, unless it is a withdrawal."""
    latest_df = first_per_key(changelog_df, FLAG_KEY, [desc("batch_no")])
    return latest_df.filter(col("change") != "withdrawn").selectExpr(
        *schemas.ANOMALY.names
    )
