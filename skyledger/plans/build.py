"""Jobs that build the six models in dependency order, with optional data quality checks."""

import logging
from collections.abc import Iterable
from datetime import date
from functools import partial
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from skyledger import schemas
from skyledger.days import HISTORY_START
from skyledger.models import Model
from skyledger.models.dimensions import build_date_dimension, build_location_dimension
from skyledger.plans.fact import checksum, merge_changes
from skyledger.plans.marts import build_anomalies, build_marts, build_summary
from skyledger.quality.suites import (
    HOURLY_MODELS,
    check_models,
    get_model_checks,
    compute_daily_check_stats,
)
from skyledger.session import (
    run_concurrently,
    create_local_df,
    materialize,
    materialized,
)
from skyledger.sources.folders import small_tasks
from skyledger.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

SEVERITIES = ("error", "warn")

# Each stage maps models to their upstream dependencies. Models within a stage are independent.
_BUILD_STAGES = (
    {Model.STAGING: (), Model.DIM_LOCATION: (), Model.DIM_DATE: ()},
    {Model.FACT: (Model.STAGING,)},
    {Model.ANOMALIES: (Model.FACT,)},
    {Model.SUMMARY: (Model.FACT, Model.ANOMALIES, Model.DIM_LOCATION, Model.DIM_DATE)},
)


class ModelResult(NamedTuple):
    """Result of a model build, with status ``passed``, ``warned``, ``failed`` or ``skipped``."""

    model: str
    status: str
    row_count: int | None = None
    failed_checks: int | None = None

    @property
    def blocks(self) -> bool:
        return self.status in ("failed", "skipped")


class FailedCheck(NamedTuple):
    model: str
    check_name: str
    violations: int


def build_dim_location(warehouse: Warehouse) -> None:
    warehouse.dim_location.overwrite(build_location_dimension(warehouse.cities()))


def build_dim_date(
    warehouse: Warehouse, today: date, start: date = HISTORY_START
) -> None:
    warehouse.dim_date.overwrite(build_date_dimension(warehouse.spark, today, start))


def build_dimensions(warehouse: Warehouse, today: date) -> None:
    run_concurrently(
        warehouse.spark,
        lambda: build_dim_location(warehouse),
        lambda: build_dim_date(warehouse, today),
    )


def compute_staging_stats(warehouse: Warehouse) -> DataFrame:
    """Materialize daily staging statistics and checksums, to be passed as ``staged_days``.

    This lets a build and its checks share one evaluation of staging. The result is valid until
    the raw table or the city list changes.
    """
    with small_tasks(warehouse.spark):
        return materialize(
            compute_daily_check_stats(Model.STAGING, warehouse.model, checksum()),
            "days",
            "zstd",
        )


def build_models(
    warehouse: Warehouse, today: date, staged_days: DataFrame | None = None
) -> None:
    """Merge staging into the fact table and rebuild the dimensions and marts, without checks."""
    run_concurrently(
        warehouse.spark,
        lambda: merge_changes(warehouse, staged_days),
        lambda: build_dimensions(warehouse, today),
    )
    build_marts(warehouse)


def evaluate_checks(
    warehouse: Warehouse,
    models: Iterable[Model] = Model,
    staged_days: DataFrame | None = None,
) -> DataFrame:
    """Run all checks on the given models as currently stored, and return the results.

    An hourly model's checks share a single scan, which aggregates by location and day. The scan
    of staging is skipped if ``staged_days`` is provided.
    """
    read_model = {model: warehouse.model(model) for model in Model}.get

    def run_checks(model: Model) -> list[Row]:
        if model not in HOURLY_MODELS:
            return check_models(read_model, [model]).collect()
        if model == Model.STAGING and staged_days is not None:
            return check_models(read_model, [model], {model: staged_days}).collect()
        with materialized(
            compute_daily_check_stats(model, read_model), "zstd"
        ) as daily_stats:
            return check_models(read_model, [model], {model: daily_stats}).collect()

    with small_tasks(warehouse.spark):
        results = run_concurrently(
            warehouse.spark, *(partial(run_checks, model) for model in models)
        )
    return create_local_df(
        warehouse.spark, chain.from_iterable(results), schemas.CHECK_RESULT
    )


def check_warehouse(
    warehouse: Warehouse,
    models: Iterable[Model] = Model,
    staged_days: DataFrame | None = None,
) -> list[FailedCheck]:
    """Check the stored models, write all results to ``ops/check_results``, and return failures."""
    results = evaluate_checks(warehouse, models, staged_days)
    warehouse.check_results.overwrite(results.coalesce(1))
    failed_df = results.filter("NOT passed").select(*FailedCheck._fields)
    return sorted(FailedCheck(*row) for row in failed_df.collect())


def record_checks_as_not_run(warehouse: Warehouse) -> None:
    """Record a null result for every check, so stale results aren't mistaken for current ones."""
    check_names = (
        (model, check.name)
        for model in Model
        for check in get_model_checks(model, warehouse.model)
    )
    null_results = (
        (model.value, name, None, None, None) for model, name in check_names
    )
    warehouse.check_results.overwrite(
        create_local_df(warehouse.spark, null_results, schemas.CHECK_RESULT)
    )


def build_and_check(
    warehouse: Warehouse, today: date, severity: str = "error"
) -> list[ModelResult]:
    """Build each model and run its checks before building its downstream models.

    With severity ``error``, a model with violations fails, and its downstream models are skipped
    and left unchanged. With ``warn``, every model is built. All check results are written to
    ``ops/check_results``.
    """
    if severity not in SEVERITIES:
        raise ValueError(f"the severity must be one of {SEVERITIES}: {severity!r}")
    # Materialize the view so that the fact table gets exactly the rows that were checked.
    with small_tasks(warehouse.spark):
        staged_df = materialize(warehouse.staging(), "hours", "zstd")
    builders = {
        Model.STAGING: lambda: warehouse.publish_view("staging", Model.STAGING),
        Model.DIM_LOCATION: lambda: build_dim_location(warehouse),
        Model.DIM_DATE: lambda: build_dim_date(warehouse, today),
        Model.FACT: lambda: warehouse.fact.upsert(
            staged_df, schemas.HOUR_KEY, by_day=True
        ),
        Model.ANOMALIES: lambda: build_anomalies(warehouse),
        Model.SUMMARY: lambda: build_summary(warehouse),
    }
    results: dict[Model, ModelResult] = {}
    all_check_results: list[Row] = []

    def read_model(model: Model) -> DataFrame:
        return staged_df if model == Model.STAGING else warehouse.model(model)

    def build_model(
        model: Model, dependencies: tuple[Model, ...]
    ) -> tuple[ModelResult, list[Row]]:
        if any(results[upstream].blocks for upstream in dependencies):
            return ModelResult(model.value, "skipped"), []
        with small_tasks(warehouse.spark):
            builders[model]()
            check_results = check_models(read_model, [model]).collect()
        failed_checks = [check for check in check_results if not check.passed]
        for check in failed_checks:
            logger.warning(
                "%s fails %s: %d violations", model, check.check_name, check.violations
            )
        status = (
            "passed"
            if not failed_checks
            else "failed" if severity == "error" else "warned"
        )
        return (
            ModelResult(
                model.value, status, check_results[0].rows_checked, len(failed_checks)
            ),
            check_results,
        )

    for stage in _BUILD_STAGES:
        stage_results = run_concurrently(
            warehouse.spark, *(partial(build_model, *entry) for entry in stage.items())
        )
        for model, (result, check_results) in zip(stage, stage_results, strict=True):
            results[model] = result
            all_check_results += check_results
    warehouse.check_results.overwrite(
        create_local_df(warehouse.spark, all_check_results, schemas.CHECK_RESULT)
    )
    return list(results.values())
