"""Named queries on snapshots and revisions, run against a folder of input tables."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.days import DEFAULT_TODAY
from skyledger.history import revisions
from skyledger.session import materialize
from skyledger.sources.dataset import Dataset
from skyledger.sources.folders import small_tasks
from skyledger.sources.warehouse import Warehouse


def snapshot_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that each re-fetch added, removed or revised."""
    changes_df = revisions.diff_snapshots(Dataset(spark, data_dir).landed.read())
    with small_tasks(spark):
        return materialize(changes_df, "revisions", "zstd")


def convergence_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revision statistics for each measure by data age in days."""
    stats_df = revisions.convergence(Dataset(spark, data_dir).landed.read())
    with small_tasks(spark):
        return materialize(stats_df, "convergence")


def snapshot_retention(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Write the snapshot retention plan to a scratch table and return it."""
    plan_df = revisions.retention_plan(Dataset(spark, data_dir).landed.read(), today)
    table = Warehouse.scratch(spark).table("ops/retention_plan", plan_df.schema)
    with small_tasks(spark):
        table.overwrite(plan_df)
    return table.read()
