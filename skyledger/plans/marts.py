"""Full and incremental refreshes of the anomaly and summary marts from the fact table."""

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from skyledger.days import expand_days
from skyledger.functions.clock import is_in_days
from skyledger.models.anomalies import BASELINE_DAYS, find_anomalies
from skyledger.models.staging import hour_dates, stage_observations
from skyledger.models.summary import summarize_days
from skyledger.operators.skew import broadcast_if_small
from skyledger.plans.raw import get_latest_valid_snapshots
from skyledger.sources.landing import LandingZone
from skyledger.sources.tables import DayPartitionedTable
from skyledger.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def build_anomalies(warehouse: Warehouse) -> None:
    warehouse.anomalies.overwrite(find_anomalies(warehouse.fact.read(), by_day=True))


def build_summary(warehouse: Warehouse) -> None:
    summary_df = _summarize(
        warehouse, warehouse.fact.read(), warehouse.anomalies.read()
    )
    warehouse.summary.overwrite(summary_df)


def build_marts(warehouse: Warehouse) -> None:
    """Rebuild both marts from the full fact table."""
    build_anomalies(warehouse)
    build_summary(warehouse)


def get_affected_scope(
    fact: DayPartitionedTable, changed_days: Collection[date]
) -> tuple[set[date], DataFrame]:
    """Return the dates whose anomaly flags may change, and the fact rows needed to rescore them.

    A changed hour is part of the baseline for the next 30 days, and scoring those days needs a
    30-day lookback. No other partitions are read.
    """
    affected_days = expand_days(changed_days, after=BASELINE_DAYS) & {
        *fact.days(),
        *changed_days,
    }
    return affected_days, fact.read_days(
        expand_days(affected_days, before=BASELINE_DAYS)
    )


def refresh_marts(warehouse: Warehouse, changed_days: Collection[date]) -> None:
    """Incrementally refresh the marts for changed fact dates. The result matches ``build_marts``."""
    affected_days, history_df = get_affected_scope(warehouse.fact, changed_days)
    warehouse.anomalies.replace_days(
        find_anomalies(history_df, by_day=True), affected_days
    )
    hourly_df = warehouse.fact.read_days(affected_days)
    anomalies_df = warehouse.anomalies.read_days(affected_days)
    warehouse.summary.replace_days(
        _summarize(warehouse, hourly_df, anomalies_df), affected_days
    )


def restate_days(
    landing: LandingZone, warehouse: Warehouse, days: Collection[date]
) -> None:
    """Propagate the given days' latest snapshots to raw, the fact table and both marts.

    The fact table mirrors staging, so hours missing from the new snapshot are deleted. Snapshots
    already rejected by a check stay excluded, and days with no other snapshot are skipped.

    Raw is overwritten last. An hour may be stored in another day's partition, so the old raw rows
    determine the affected dates and must still be readable when an interrupted run is retried.
    """
    latest_snapshots = get_latest_valid_snapshots(landing, warehouse, days)
    if not latest_snapshots:
        return
    incoming_df = landing.read(latest_snapshots.values())
    changed_days = warehouse.raw.hour_dates(latest_snapshots) | hour_dates(incoming_df)
    existing_df = warehouse.raw.read_hours(changed_days)
    retained_df = existing_df.filter(~is_in_days("partition_date", latest_snapshots))
    staged_df = stage_observations(
        retained_df.unionByName(incoming_df), warehouse.cities(), in_place=True
    )
    warehouse.fact.replace_days(staged_df, changed_days, by_day=True)
    refresh_marts(warehouse, changed_days)
    warehouse.raw.replace_days(incoming_df, latest_snapshots, by_day=True)
    logger.info("restated %s", ", ".join(map(str, latest_snapshots)))


def _summarize(
    warehouse: Warehouse, hourly_df: DataFrame, anomalies_df: DataFrame
) -> DataFrame:
    locations_df = broadcast_if_small(
        warehouse.dim_location.read().select("location_id")
    )
    return summarize_days(
        hourly_df, anomalies_df, locations_df, warehouse.dim_date.read()
    )
