"""Partitioned Parquet writes with bounded memory use per task."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, zeroifnull

# Maximum concurrent file writers per task before Spark falls back to sorting by partition column.
OPEN_FILES = 100

# Weather rows are 15-70x larger in memory than on disk, so with Spark's default partition sizes
# any sort or aggregation before the write would spill.
TASK_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": str(OPEN_FILES),
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
}

_lock = Lock()
_session_ref_counts: Counter[SparkSession] = Counter()
_overridden_settings: dict[SparkSession, list[str]] = {}


def repartition_for_write(
    df: DataFrame, partition_col: str, grouped: bool = False, folders: int | None = None
) -> DataFrame:
    """Rebalance so that small output partitions get one file and large ones span several tasks.

    If ``grouped`` is set, the input is treated as already clustered by ``partition_col`` and is
    only shuffled if a task would write more than ``OPEN_FILES`` partitions. That check is skipped
    when ``folders``, the total number of output partitions, is within the limit.
    """
    if grouped and (folders is None or folders > OPEN_FILES):
        task_partitions = df.select(
            spark_partition_id().alias("_task"), partition_col
        ).distinct()
        with small_tasks(df.sparkSession):
            (folders,) = (
                task_partitions.groupBy("_task")
                .count()
                .select(zeroifnull(F.max("count")))
                .first()
            )
    return (
        df if grouped and folders <= OPEN_FILES else df.hint("rebalance", partition_col)
    )


def write_partitioned(df: DataFrame, partition_col: str, path: str) -> None:
    """Write ``df`` as Parquet partitioned by ``partition_col``, without shuffling or sorting it."""
    with small_tasks(df.sparkSession):
        df.write.partitionBy(partition_col).option("compression", "zstd").parquet(path)


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the ``TASK_SETTINGS`` that are not already set on the session.

    The settings stay in effect until the last nested or concurrent block exits.
    """
    with _lock:
        if not _session_ref_counts[spark]:
            _overridden_settings[spark] = [
                key for key in TASK_SETTINGS if spark.conf.get(key, None) is None
            ]
            for key in _overridden_settings[spark]:
                spark.conf.set(key, TASK_SETTINGS[key])
        _session_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _session_ref_counts[spark] -= 1
            if not _session_ref_counts[spark]:
                del _session_ref_counts[spark]
                for key in _overridden_settings.pop(spark):
                    spark.conf.unset(key)
