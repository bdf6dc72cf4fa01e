"""Backfill job that loads or repairs a date range, then builds the models once."""

from collections.abc import Sequence
from datetime import date
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame

from skyledger import schemas
from skyledger.days import HISTORY_START, day_range, trailing_days
from skyledger.plans.build import (
    FailedCheck,
    build_models,
    check_warehouse,
    record_checks_as_not_run,
    compute_staging_stats,
)
from skyledger.plans.ingestion import assess, land, publish_days, get_published_days
from skyledger.session import create_local_df
from skyledger.sources.landing import LandingZone
from skyledger.sources.warehouse import Warehouse

_PROGRESS_SCHEMA = schemas.schema(
    launch=schemas.INT, partition_date=schemas.DATE, status=schemas.STRING
)
_COMPLETE_STATUSES = ("ok", "kept")


class Backfill(NamedTuple):
    """Result of a backfill.

    Each day's status is ``ok``, ``kept`` (completed by an earlier launch), ``failed``, or
    ``not_run`` (skipped after a failure).
    """

    statuses: dict[date, str]
    models_built: bool
    failed_checks: Sequence[FailedCheck] = ()

    @property
    def ok(self) -> bool:
        return "failed" not in self.statuses.values() and not self.failed_checks


def select_backfill_days(
    today: date,
    first: date | None = None,
    last: date | None = None,
    count: int | None = None,
) -> list[date]:
    """Return the days of history from ``first`` to ``last``, or the ``count`` days before today."""
    if count is not None and first is None and last is None:
        return trailing_days(today, count)
    if count is not None or first is None or last is None:
        raise ValueError("give either the first and the last day, or a number of days")
    if last < first:
        raise ValueError(f"the range ends on {last}, before its start on {first}")
    return day_range(max(first, HISTORY_START), last)


def backfill(
    landing: LandingZone,
    warehouse: Warehouse,
    responses: DataFrame,
    runs: DataFrame,
    days: Sequence[date],
    today: date,
    resume: bool = False,
    checked: bool = True,
) -> Backfill:
    """Ingest days in date order, stopping at the first failure; build the models if all succeed.

    All days are validated in one Spark job; their order only determines how many are then written.
    Progress is logged per date range. With ``resume``, days completed by the previous launch over
    the same range are skipped.

    With ``checked``, all model checks run after the build, and failures do not roll back the load.
    If a failed day prevents the build, the checks are recorded without results.
    """
    days = sorted(days)
    if not days:
        return Backfill({}, models_built=False)
    progress_table = warehouse.table(
        f"ops/backfills/{days[0]}_{days[-1]}", _PROGRESS_SCHEMA
    )
    progress_log = progress_table.read_if_present().collect()
    last_launch = max((entry.launch for entry in progress_log), default=0)
    completed_days = {
        day
        for launch, day, status in progress_log
        if launch == last_launch and status in _COMPLETE_STATUSES
    }
    skipped_days = completed_days.intersection(days) if resume else set()
    pending_days = [day for day in days if day not in skipped_days]

    assessment = assess(warehouse, responses, runs, pending_days)
    attempted_days = pending_days[
        : len(_take_leading_days(pending_days, get_published_days(assessment.reports)))
        + 1
    ]
    reports = land(landing, warehouse, assessment.of_days(attempted_days))
    loaded_days = _take_leading_days(pending_days, get_published_days(reports))
    publish_days(landing, warehouse, loaded_days)
    failed_days = pending_days[len(loaded_days) :][:1]

    statuses = dict.fromkeys(days, "not_run")
    for status, status_days in (
        ("kept", skipped_days),
        ("ok", loaded_days),
        ("failed", failed_days),
    ):
        statuses |= dict.fromkeys(status_days, status)
    entries = [(last_launch + 1, day, status) for day, status in statuses.items()]
    progress_table.append(
        create_local_df(warehouse.spark, entries, _PROGRESS_SCHEMA).coalesce(1)
    )
    if failed_days:
        if checked:
            record_checks_as_not_run(warehouse)
        return Backfill(statuses, models_built=False)
    staged_days = compute_staging_stats(warehouse) if checked else None
    build_models(warehouse, today, staged_days)
    failed_checks = (
        check_warehouse(warehouse, staged_days=staged_days) if checked else []
    )
    return Backfill(statuses, True, failed_checks)


def _take_leading_days(days: list[date], published_days: set[date]) -> list[date]:
    return list(takewhile(lambda day: day in published_days, days))
