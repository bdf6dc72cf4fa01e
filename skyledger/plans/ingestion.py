"""Ingestion: validate stored responses by run, land them as snapshots and publish them to raw."""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from skyledger import schemas
from skyledger.functions.clock import is_in_days
from skyledger.ingest.payloads import explode_hourly_rows
from skyledger.ingest.runs import RunStatus, resolve_request_responses, build_run_report
from skyledger.operators.skew import broadcast_if_small
from skyledger.session import run_concurrently, create_local_df, materialize
from skyledger.sources.folders import small_tasks
from skyledger.sources.landing import LandingZone, Snapshot
from skyledger.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


class RunReport(NamedTuple):
    run_id: str
    partition_date: date
    status: str
    requests: int
    rows_landed: int
    null_counts: list[int] | None
    snapshot_path: str | None

    @property
    def published(self) -> bool:
        return self.status == RunStatus.PUBLISHED

    @property
    def snapshot(self) -> Snapshot:
        return Snapshot(self.partition_date, self.snapshot_path)


@dataclass(frozen=True)
class AssessedRuns:
    """Run reports and their decoded requests, after validation but before anything is stored."""

    reports: list[RunReport]
    requests: DataFrame

    def of_days(self, days: Collection[date]) -> "AssessedRuns":
        reports = [report for report in self.reports if report.partition_date in days]
        return AssessedRuns(
            reports, self.requests.filter(is_in_days("partition_date", days))
        )


def get_published_days(reports: list[RunReport]) -> set[date]:
    return {report.partition_date for report in reports if report.published}


def ingest(
    landing: LandingZone,
    warehouse: Warehouse,
    responses_df: DataFrame,
    runs_df: DataFrame,
    days: Collection[date] | None = None,
) -> list[RunReport]:
    """Ingest the runs for the given days (default: all) and return a report for each run.

    A failed run does not affect the others, and a day without a published run keeps its raw rows.
    """
    reports = land(landing, warehouse, assess(warehouse, responses_df, runs_df, days))
    publish_days(landing, warehouse, get_published_days(reports))
    return reports


def assess(
    warehouse: Warehouse,
    responses_df: DataFrame,
    runs_df: DataFrame,
    days: Collection[date] | None = None,
) -> AssessedRuns:
    """Validate, decode and check all runs in one pass, parsing each response body once."""
    city_count = warehouse.cities().count()
    if not city_count:
        raise ValueError("the city list is empty, so no run could be complete")
    if days is not None:
        runs_df = runs_df.filter(is_in_days("partition_date", days))
    with small_tasks(warehouse.spark):
        requests_df = materialize(
            resolve_request_responses(responses_df, runs_df), "requests", "zstd"
        )
    reports = [
        RunReport(*row)
        for row in build_run_report(requests_df, runs_df, city_count).collect()
    ]
    return AssessedRuns(
        sorted(reports, key=lambda run: (run.partition_date, run.run_id)), requests_df
    )


def land(
    landing: LandingZone, warehouse: Warehouse, assessed: AssessedRuns
) -> list[RunReport]:
    """Land snapshots, including blocked ones, and upsert the run reports and rejected responses."""
    spark = warehouse.spark
    # If several runs share a snapshot path, keep only one, preferring a published run.
    by_precedence = sorted(
        assessed.reports, key=lambda run: (run.published, run.run_id)
    )
    run_by_snapshot = {run.snapshot: run for run in by_precedence if run.snapshot_path}
    paths_df = create_local_df(spark, run_by_snapshot.values(), schemas.RUN_REPORT)[
        "run_id", "snapshot_path"
    ]
    hourly_df = explode_hourly_rows(
        assessed.requests.join(broadcast_if_small(paths_df), "run_id"), "snapshot_path"
    )
    row_counts = {
        snapshot: run.rows_landed for snapshot, run in run_by_snapshot.items()
    }
    rejected_df = assessed.requests.filter("reason IS NOT NULL").select(
        schemas.REJECTED_RESPONSE.names
    )
    landing_results, _ = run_concurrently(
        spark,
        lambda: landing.land(hourly_df, row_counts),
        lambda: warehouse.rejected_responses.upsert(rejected_df, ["response_id"]),
    )

    refused_snapshots = {
        result.snapshot for result in landing_results if result.outcome == "refused"
    }
    reports = [
        (
            run._replace(status=RunStatus.REFUSED.value)
            if run.snapshot in refused_snapshots
            else run
        )
        for run in assessed.reports
    ]
    for run in reports:
        level = logging.INFO if run.published else logging.WARNING
        logger.log(
            level, "run %s for %s: %s", run.run_id, run.partition_date, run.status
        )
    days = {run.partition_date for run in reports}
    warehouse.run_reports.upsert(
        create_local_df(spark, reports, schemas.RUN_REPORT), ["run_id"], days
    )
    return reports


def publish_days(
    landing: LandingZone, warehouse: Warehouse, days: Collection[date]
) -> None:
    """Overwrite each day's raw partition with its latest snapshot that passed the checks.

    All stored run reports are considered, so an older run that is processed late does not
    overwrite a newer one.
    """
    latest_paths_df = (
        warehouse.run_reports.read_days(days)
        .filter(col("status") == RunStatus.PUBLISHED.value)
        .groupBy("partition_date")
        .agg(F.max("snapshot_path"))
    )
    snapshots = {day: Snapshot(day, path) for day, path in latest_paths_df.collect()}
    warehouse.raw.create()
    warehouse.raw.replace_days(landing.read(snapshots.values()), snapshots, by_day=True)
