"""Entry points that run each streaming job on stored input in micro-batches and return its output."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.days import DEFAULT_TODAY
from skyledger.plans.sandbox import Sandbox
from skyledger.sources.dataset import Dataset
from skyledger.sources.files import FileStore
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.feeds import BYTES_PER_BATCH, replay
from skyledger.streaming.hours import AnomalyStream, DailyRollupStream, FactStream
from skyledger.streaming.monitors import monitor_freshness, monitor_snapshots
from skyledger.streaming.refresh import refresh_from_landing_zone
from skyledger.streaming.responses import CallBudget, ResponseRouter


def refresh_on_arrival(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Refresh the warehouse from the landed snapshots and return the summary mart."""
    sandbox = Sandbox(Dataset(spark, data_dir))
    sandbox.load_everything(today)
    landed_bytes = FileStore(spark, sandbox.landing.folder).size(sandbox.landing.folder)
    refresh_from_landing_zone(
        sandbox.landing, sandbox.warehouse, min(BYTES_PER_BATCH, landed_bytes // 3 + 1)
    )
    return sandbox.warehouse.summary.read()


def stream_ingest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's routing outcome: decoded, queued for retry or quarantined."""
    dataset = Dataset(spark, data_dir)
    router = ResponseRouter(Warehouse.over(dataset), dataset.runs.read())
    router.run(replay(dataset.responses))
    return router.report()


def stream_call_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return call counts per minute, hour and day against the archive API's rate limits."""
    dataset = Dataset(spark, data_dir)
    budget = CallBudget(Warehouse.over(dataset))
    budget.run(replay(dataset.responses))
    return budget.report()


def stream_snapshot_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's row count, day bounds and null counts, aggregated from the stream."""
    dataset = Dataset(spark, data_dir)
    return monitor_snapshots(Warehouse.over(dataset), replay(dataset.landed)).read()


def stream_location_freshness(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2026, 9, 10, tzinfo=UTC),
) -> DataFrame:
    """Return each location's last load time and whether it is stale or silent."""
    dataset = Dataset(spark, data_dir)
    raw_stream = replay(dataset.raw)
    return monitor_freshness(Warehouse.over(dataset), raw_stream, as_of).read()


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw stream into the hourly fact table and return the table."""
    dataset = Dataset(spark, data_dir)
    job = FactStream(Warehouse.over(dataset))
    job.run(replay(dataset.raw))
    return job.warehouse.fact.read_if_present()


def stream_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily aggregates maintained from the raw stream, with revisions applied."""
    dataset = Dataset(spark, data_dir)
    job = DailyRollupStream(Warehouse.over(dataset))
    job.run(replay(dataset.raw))
    return job.days.read_if_present()


def stream_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly flags that are still active after processing the raw stream."""
    dataset = Dataset(spark, data_dir)
    job = AnomalyStream(Warehouse.over(dataset))
    job.run(replay(dataset.raw))
    return job.standing_flags()
