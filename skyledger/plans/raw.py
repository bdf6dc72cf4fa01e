"""Build the raw table from landing zone snapshots, without refetching."""

from collections.abc import Collection, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from skyledger import schemas
from skyledger.functions.clock import is_in_days
from skyledger.functions.numbers import finite_or_null
from skyledger.ingest.runs import RunStatus
from skyledger.quality.layers import SUM_TOLERANCE
from skyledger.quality.raw import (
    day_check_conditions,
    hour_span_aggregates,
    expected_rows_per_day,
)
from skyledger.schemas import DATE, LONG, SNAPSHOT_KEY, STRING
from skyledger.session import create_local_df
from skyledger.sources.landing import LandingZone, Snapshot
from skyledger.sources.warehouse import Warehouse

_DAY_CHECKS = ("row_count", "day_bounds")
_OUTCOME_SCHEMA = schemas.schema(
    partition_date=DATE, outcome=STRING, snapshot_path=STRING, refused=LONG
)


class RawRebuild(NamedTuple):
    rows_per_day: dict[date, int]
    days_without_snapshot: list[date]


class DayOutcome(NamedTuple):
    """Result of a validated partition overwrite, with the number of rejected snapshots.

    ``outcome`` is ``replaced`` (latest snapshot loaded), ``fell_back`` (older snapshot loaded),
    ``rolled_back`` (no snapshot passed) or ``untouched`` (no snapshot exists).
    """

    day: date
    outcome: str
    snapshot_path: str | None
    refused: int


def replace_raw_days(
    landing: LandingZone, warehouse: Warehouse, days: Collection[date]
) -> dict[date, int]:
    """Overwrite raw partitions with their latest snapshots and return the new row counts.

    Snapshots are not validated. If any of the days has no snapshot, nothing is overwritten.
    """
    latest_snapshots = landing.latest(days)
    if missing_days := sorted(set(days) - latest_snapshots.keys()):
        raise FileNotFoundError(
            f"no snapshot has landed for {', '.join(map(str, missing_days))}"
        )
    warehouse.raw.create()
    warehouse.raw.replace_days(
        landing.read(latest_snapshots.values()), days, by_day=True
    )
    return warehouse.raw.row_counts(days)


def rebuild_raw(landing: LandingZone, warehouse: Warehouse) -> RawRebuild:
    """Rebuild raw for every landed day, keeping partitions that are not in the landing zone."""
    days_with_snapshot = landing.latest().keys()
    days_without_snapshot = sorted(set(landing.days()) - days_with_snapshot)
    return RawRebuild(
        replace_raw_days(landing, warehouse, days_with_snapshot), days_without_snapshot
    )


def replace_raw_days_checked(
    landing: LandingZone, warehouse: Warehouse, days: Collection[date]
) -> list[DayOutcome]:
    """Overwrite each day with its latest snapshot that passes the row count and day bounds checks.

    Snapshots are validated in the landing zone, so a day without a valid one is never rewritten.
    Rejected snapshots stay there and are recorded in ``ops/refused_snapshots`` with their failed
    checks.
    """
    failures = _find_failed_checks(landing, warehouse, landing.snapshots(days))
    rejections = [
        (*snapshot, check)
        for snapshot, failed_checks in failures.items()
        for check in failed_checks
    ]
    rejections = create_local_df(warehouse.spark, rejections, schemas.REJECTED_SNAPSHOT)
    warehouse.refused_snapshots.replace_days(
        rejections, {snapshot.day for snapshot in failures}
    )
    latest_valid = {
        snapshot.day: snapshot
        for snapshot, failed_checks in failures.items()
        if not failed_checks
    }
    warehouse.raw.create()
    warehouse.raw.replace_days(
        landing.read(latest_valid.values()), latest_valid, by_day=True
    )

    def get_outcome(day: date) -> DayOutcome:
        rejected_flags = [
            bool(failed_checks)
            for snapshot, failed_checks in failures.items()
            if snapshot.day == day
        ]
        if day not in latest_valid:
            return DayOutcome(
                day,
                "rolled_back" if rejected_flags else "untouched",
                None,
                len(rejected_flags),
            )
        outcome = "fell_back" if rejected_flags[-1] else "replaced"
        return DayOutcome(day, outcome, latest_valid[day].path, sum(rejected_flags))

    return [get_outcome(day) for day in sorted(set(days))]


def _find_failed_checks(
    landing: LandingZone, warehouse: Warehouse, snapshots: Sequence[Snapshot]
) -> dict[Snapshot, list[str]]:
    """Return the failed day checks for each snapshot. An empty snapshot fails both."""
    stats_df = (
        landing.read_with_paths(snapshots)
        .groupBy(SNAPSHOT_KEY)
        .agg(*hour_span_aggregates())
    )
    checks_df = stats_df.select(
        *SNAPSHOT_KEY,
        *day_check_conditions(expected_rows_per_day(warehouse.cities())).values(),
    )
    failures = dict.fromkeys(snapshots, list(_DAY_CHECKS))
    for day, path, *passed in checks_df.collect():
        results = zip(_DAY_CHECKS, passed, strict=True)
        failures[Snapshot(day, path)] = [check for check, ok in results if not ok]
    return {snapshot: failures[snapshot] for snapshot in snapshots}


def get_latest_valid_snapshots(
    landing: LandingZone, warehouse: Warehouse, days: Collection[date]
) -> dict[date, Snapshot]:
    """Return each day's latest snapshot, excluding those rejected by a recorded check."""
    reports_df = warehouse.run_reports.read_days(days)
    published_df = reports_df.filter(col("status") == RunStatus.PUBLISHED.value)
    blocked_df = reports_df.select(SNAPSHOT_KEY).subtract(
        published_df.select(SNAPSHOT_KEY)
    )
    rejected_df = warehouse.refused_snapshots.read_days(days).select(SNAPSHOT_KEY)
    excluded = {Snapshot(*row) for row in blocked_df.union(rejected_df).collect()}
    return {
        snapshot.day: snapshot
        for snapshot in landing.snapshots(days)
        if snapshot not in excluded
    }


def describe_outcomes(raw_df: DataFrame, outcomes: Sequence[DayOutcome]) -> DataFrame:
    """Join each day's outcome to its raw row count, last ingestion time and temperature sum."""
    temperature_sum = F.sum(finite_or_null("temperature_2m"))
    stats_df = raw_df.groupBy("partition_date").agg(
        count("*").alias("row_count"),
        F.max("ingested_at_utc").alias("last_ingested_at"),
        when(F.abs(temperature_sum) > SUM_TOLERANCE, temperature_sum).alias(
            "temperature_sum"
        ),
    )
    outcomes_df = create_local_df(raw_df.sparkSession, outcomes, _OUTCOME_SCHEMA)
    return outcomes_df.join(stats_df, "partition_date", "left").fillna(
        0, ["row_count", "temperature_sum"]
    )


def summarize_city_days(
    raw_df: DataFrame, replaced_days: Collection[date]
) -> DataFrame:
    """Aggregate raw by day and city, flagging the days that were just replaced."""
    return raw_df.groupBy("partition_date", "city_id").agg(
        *hour_span_aggregates(),
        F.max("ingested_at_utc").alias("last_ingested_at"),
        is_in_days("partition_date", replaced_days).alias("replaced"),
    )
