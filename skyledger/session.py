"""Helpers for session configuration, shared scratch storage and concurrent Spark actions."""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.sources.files import FileStore

DEFAULT_SETTINGS = {
    # Weather data is highly compressible, so even 1 MB of shuffle data takes seconds to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    # Use a shuffled hash join when the city list is too large to broadcast, to avoid sorting
    # the hourly rows.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Optimize skewed joins even when that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Listing a year of daily partitions is faster on the driver than in a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "400",
}


def apply_default_settings(spark: SparkSession) -> SparkSession:
    """Apply ``DEFAULT_SETTINGS`` without overriding values already set on the session."""
    for key, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _get_scratch_root(spark: SparkSession) -> str:
    """``spark.checkpoint.dir``, which only a local session may leave unset.

    A machine's temporary folder is neither shared nor safe from the loss of an executor.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return root or f"file://{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder shared by all executors that is deleted when the application exits."""
    root = _get_scratch_root(spark)
    return FileStore(spark, root).session_folder(root, f"skyledger-{label}-")


def materialize(
    rows: DataFrame, label: str, compression: str | None = None
) -> DataFrame:
    """Write ``rows`` to scratch storage as Parquet and read them back.

    Unlike a cache, the result survives executor loss and gives the optimizer accurate size
    statistics, so downstream joins only broadcast it if it is small.
    """
    return _write_and_read_back(
        rows, create_scratch_folder(rows.sparkSession, label), compression
    )


@contextmanager
def materialized(
    rows: DataFrame, compression: str | None = None
) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files after the block, for streaming micro-batches."""
    root = _get_scratch_root(rows.sparkSession)
    with FileStore(rows.sparkSession, root).work_folder(root) as folder:
        yield _write_and_read_back(rows, folder, compression)


def _write_and_read_back(
    rows: DataFrame, folder: str, compression: str | None = None
) -> DataFrame:
    rows.write.parquet(f"{folder}/rows", compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from driver-side job metadata, such as one row per day or run."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results once all have finished."""
    with_thread_context = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(with_thread_context(action)) for action in actions]
    return [future.result() for future in futures]
