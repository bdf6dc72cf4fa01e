"""Daily reconciliation. Recent values are provisional, so a trailing window is refetched daily."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from skyledger.days import RECONCILIATION_DAYS, trailing_days
from skyledger.plans.build import FailedCheck, build_dimensions, check_warehouse
from skyledger.plans.fact import merge_dates
from skyledger.plans.ingestion import ingest, get_published_days
from skyledger.plans.marts import build_marts, refresh_marts
from skyledger.session import run_concurrently
from skyledger.sources.landing import LandingZone
from skyledger.sources.warehouse import Warehouse


class Reconciliation(NamedTuple):
    restated_days: list[date]
    failed_days: list[date]
    failed_checks: list[FailedCheck]

    @property
    def ok(self) -> bool:
        return not self.failed_days and not self.failed_checks


def reconcile(
    landing: LandingZone,
    warehouse: Warehouse,
    responses: DataFrame,
    runs: DataFrame,
    today: date,
    window_days: int = RECONCILIATION_DAYS,
    incremental: bool = False,
    checked: bool = True,
) -> Reconciliation:
    """Reingest the window ending yesterday, merge it into the fact table and rebuild both marts.

    A day without a published run is left unchanged and does not block the others. If the marts
    were already up to date, ``incremental`` gives the same result while reading only the last few
    weeks of the fact table.

    If ``checked``, all model checks run at the end and their results are recorded. A failed check
    does not roll back the load.
    """
    window = trailing_days(today, window_days)
    restated_days = get_published_days(
        ingest(landing, warehouse, responses, runs, window)
    )
    run_concurrently(
        warehouse.spark,
        lambda: merge_dates(warehouse, restated_days),
        lambda: build_dimensions(warehouse, today),
    )
    if incremental:
        refresh_marts(warehouse, restated_days)
    else:
        build_marts(warehouse)
    failed_checks = check_warehouse(warehouse) if checked else []
    return Reconciliation(
        sorted(restated_days), sorted(set(window) - restated_days), failed_checks
    )
