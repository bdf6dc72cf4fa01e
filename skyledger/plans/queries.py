"""Entry points that run each job in a sandbox on a folder of input tables and return its output."""

from datetime import UTC, date, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, desc, lit

from skyledger.days import DEFAULT_TODAY
from skyledger.operators.ranking import first_per_key
from skyledger.plans import health, ingestion
from skyledger.plans.backfill import backfill, select_backfill_days
from skyledger.plans.bootstrap import apply_city_files, bootstrap, get_location_status
from skyledger.plans.build import SEVERITIES, build_and_check, build_dimensions
from skyledger.plans.fact import load_with_quality_gate, merge_window
from skyledger.plans.marts import build_marts, restate_days
from skyledger.plans.raw import (
    summarize_city_days,
    replace_raw_days_checked,
    replace_raw_days,
    describe_outcomes,
    rebuild_raw,
)
from skyledger.plans.reconcile import reconcile
from skyledger.plans.recovery import recover_warehouse, verify_rerun
from skyledger.plans.refetch import plan_refetch
from skyledger.plans.sandbox import Sandbox, build_extended_warehouse
from skyledger.reports.serving import serve
from skyledger.schemas import BOOLEAN, DATE, INT, LONG, STRING, schema
from skyledger.session import run_concurrently, create_local_df, create_scratch_folder
from skyledger.sources.city_list import write_city_list
from skyledger.sources.dataset import Dataset
from skyledger.sources.sql_access import describe_columns
from skyledger.sources.warehouse import Warehouse

# Default date range for backfills.
REPAIR_FIRST = date(2026, 8, 8)
REPAIR_LAST = date(2026, 8, 12)

# Default window of landed hours to merge into the fact table.
MERGE_FIRST = date(2026, 8, 20)
MERGE_LAST = date(2026, 9, 10)

_BACKFILL_DAY_SCHEMA = schema(
    launch=INT, partition_date=DATE, status=STRING, raw_rows=LONG, models_built=BOOLEAN
)
_MODEL_BUILD_SCHEMA = schema(
    severity=STRING, model=STRING, status=STRING, row_count=LONG, failed_checks=INT
)


def bootstrap_warehouse(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Bootstrap twice from the city list CSV to exercise idempotency; return ``dim_location``."""
    folder = create_scratch_folder(spark, "bootstrap")
    write_city_list(Dataset(spark, data_dir).cities.read(), f"{folder}/cities.csv")
    run_bootstrap = partial(
        bootstrap, spark, f"{folder}/cities.csv", f"{folder}/warehouse", today
    )
    run_bootstrap()
    return run_bootstrap().dim_location.read()


def add_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the submitted city files and return ``dim_location``, flagging locations to backfill."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.over(dataset)
    apply_city_files(warehouse, dataset.city_files.read())
    return get_location_status(warehouse)


def plan_new_city_backfill(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Plan rate-limited backfill requests for the extended city list, starting next midnight."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(
        spark, build_extended_warehouse(dataset, today).folder, raw=dataset.raw
    )
    return plan_refetch(
        warehouse, today, datetime.combine(today + timedelta(1), time(), UTC)
    )


def ingest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every run into an empty warehouse and return the raw table."""
    dataset = Dataset(spark, data_dir)
    sandbox = Sandbox(dataset)
    ingestion.ingest(
        sandbox.landing,
        sandbox.warehouse,
        dataset.responses.read(),
        dataset.runs.read(),
    )
    return sandbox.warehouse.raw.read()


def ingest_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and land every run, and return the stored run reports."""
    dataset = Dataset(spark, data_dir)
    sandbox = Sandbox(dataset)
    assessed = ingestion.assess(
        sandbox.warehouse, dataset.responses.read(), dataset.runs.read()
    )
    ingestion.land(sandbox.landing, sandbox.warehouse, assessed)
    return sandbox.warehouse.run_reports.read()


def raw_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table rebuilt from the landing zone alone."""
    sandbox = Sandbox(Dataset(spark, data_dir))
    sandbox.load_landing()
    rebuild_raw(sandbox.landing, sandbox.warehouse)
    return sandbox.warehouse.raw.read()


def raw_partition_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each landed day with its latest snapshot and summarize raw by day and city."""
    sandbox = Sandbox(Dataset(spark, data_dir))
    run_concurrently(spark, sandbox.load_raw, sandbox.load_landing)
    replaced_days = replace_raw_days(
        sandbox.landing, sandbox.warehouse, sandbox.landing.latest()
    )
    return summarize_city_days(sandbox.warehouse.raw.read(), replaced_days)


def raw_replace_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only snapshots that pass both day checks and return each raw partition's outcome."""
    sandbox = Sandbox(Dataset(spark, data_dir))
    run_concurrently(spark, sandbox.load_raw, sandbox.load_landing)
    days = {*sandbox.warehouse.raw.days(), *sandbox.landing.days()}
    outcomes = replace_raw_days_checked(sandbox.landing, sandbox.warehouse, days)
    return describe_outcomes(sandbox.warehouse.raw.read(), outcomes)


def gated_fact_load(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Load an empty fact table and report which days passed the quality gate and why others failed."""
    return load_with_quality_gate(Warehouse.over(Dataset(spark, data_dir)), today)


def warehouse_build(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Return each model's build result when failed checks block, and when they only warn."""
    dataset = Dataset(spark, data_dir)

    def run_build(severity: str) -> list[tuple]:
        results = build_and_check(Warehouse.over(dataset), today, severity)
        return [(severity, *result) for result in results]

    build_results = run_concurrently(
        spark, *(partial(run_build, severity) for severity in SEVERITIES)
    )
    return create_local_df(
        spark, (row for rows in build_results for row in rows), _MODEL_BUILD_SCHEMA
    )


def daily_reconciliation(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Reconcile the trailing eight days and return the summary mart."""
    dataset = Dataset(spark, data_dir)
    sandbox = Sandbox(dataset)
    run_concurrently(spark, sandbox.load_raw, sandbox.load_fact)
    reconcile(*sandbox.job_inputs(), today, checked=False)
    return sandbox.warehouse.summary.read()


def backfill_range(
    spark: SparkSession,
    data_dir: str,
    first: date = REPAIR_FIRST,
    last: date = REPAIR_LAST,
    today: date = DEFAULT_TODAY,
) -> DataFrame:
    """Backfill a date range and return the fact table."""
    dataset = Dataset(spark, data_dir)
    days = select_backfill_days(today, first, last)
    sandbox = Sandbox(dataset)
    run_concurrently(spark, sandbox.load_raw, sandbox.load_fact)
    backfill(*sandbox.job_inputs(), days, today, checked=False)
    return sandbox.warehouse.fact.read()


def backfill_resume(
    spark: SparkSession,
    data_dir: str,
    first: date = REPAIR_FIRST,
    last: date = REPAIR_LAST,
    today: date = DEFAULT_TODAY,
) -> DataFrame:
    """Backfill from each day's earliest run, resume with its latest, and return both statuses."""
    dataset = Dataset(spark, data_dir)
    days = select_backfill_days(today, first, last)
    sandbox = Sandbox(dataset)
    sandbox.load_raw()
    rows = []
    for attempt, sort_order in enumerate((asc, desc), start=1):
        runs_df = first_per_key(
            dataset.runs.read(),
            ["partition_date"],
            [sort_order("run_started_at"), sort_order("run_id")],
        )
        inputs = (sandbox.landing, sandbox.warehouse, dataset.responses.read(), runs_df)
        result = backfill(*inputs, days, today, resume=attempt > 1, checked=False)
        row_counts = sandbox.warehouse.raw.row_counts(days)
        rows += [
            (attempt, day, status, row_counts[day], result.models_built)
            for day, status in result.statuses.items()
        ]
    return create_local_df(spark, rows, _BACKFILL_DAY_SCHEMA)


def checked_loads(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Return the check results and job status of a daily reconciliation and a backfill."""
    dataset = Dataset(spark, data_dir)
    jobs = {
        "daily_reconciliation": reconcile,
        "backfill_range": partial(
            backfill, days=select_backfill_days(today, REPAIR_FIRST, REPAIR_LAST)
        ),
    }

    def run_job(name: str) -> DataFrame:
        sandbox = Sandbox(dataset)
        run_concurrently(spark, sandbox.load_raw, sandbox.load_fact)
        job_ok = jobs[name](*sandbox.job_inputs(), today=today).ok
        results_df = sandbox.warehouse.check_results.read().drop("rows_checked")
        return results_df.select(
            lit(name).alias("job"), "*", lit(job_ok).alias("job_ok")
        )

    return DataFrame.unionByName(
        *run_concurrently(spark, *(partial(run_job, name) for name in jobs))
    )


def warehouse_health(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Run health checks on a built warehouse at 05:00 UTC, and at 12:00 after reconciliation."""
    sandbox = Sandbox(Dataset(spark, data_dir))
    run_concurrently(spark, sandbox.load_raw, partial(sandbox.load_models, today))
    before_df = health.run_health_checks(
        sandbox.warehouse, datetime.combine(today, time(5), UTC)
    )
    reconcile(*sandbox.job_inputs(), today, checked=False)
    return before_df.unionByName(
        health.run_health_checks(
            sandbox.warehouse, datetime.combine(today, time(12), UTC)
        )
    )


def warehouse_catalog(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """List every column exposed to SQL after building a warehouse and refreshing its raw table."""
    sandbox = Sandbox(Dataset(spark, data_dir))
    sandbox.load_everything(today)
    rebuild_raw(sandbox.landing, sandbox.warehouse)
    return describe_columns(sandbox.warehouse)


def incremental_mart_refresh(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Refresh only the dates affected by the landed days and return the anomaly mart."""
    sandbox = Sandbox(Dataset(spark, data_dir))
    sandbox.load_everything(today)
    restate_days(sandbox.landing, sandbox.warehouse, sandbox.landing.days())
    return sandbox.warehouse.anomalies.read()


def _build_recovered_sandbox(
    spark: SparkSession, data_dir: str, today: date
) -> Sandbox:
    dataset = Dataset(spark, data_dir)
    sandbox = Sandbox(dataset, blank=True)
    sandbox.load_landing()
    recover_warehouse(sandbox.landing, sandbox.warehouse, dataset.cities.read(), today)
    return sandbox


def warehouse_recovery(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Restore a warehouse from only the snapshots and city list, and return the summary mart."""
    return _build_recovered_sandbox(spark, data_dir, today).warehouse.summary.read()


def rerun_equivalence(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Compare each table's fingerprint before and after reloading a recovered warehouse."""
    sandbox = _build_recovered_sandbox(spark, data_dir, today)
    return verify_rerun(sandbox.landing, sandbox.warehouse)
