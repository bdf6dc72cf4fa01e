"""Helpers to stream Parquet files and run a query until all available data is processed."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame

from skyledger.session import create_scratch_folder
from skyledger.sources.files import FileStore
from skyledger.sources.tables import ParquetSource

BatchHandler = Callable[[DataFrame, int], None]

# Maximum input size per micro-batch; a larger backlog is split into more batches. A single file
# over the limit gets its own batch.
BYTES_PER_BATCH = 64 * 2**30

# Limits for replaying a table: minimum file count, maximum rows per file, and maximum fraction of
# the table per micro-batch.
_FEED_FILES = 12
_FEED_FILE_ROWS = 2_000_000
_FEED_SHARE = 0.4


def watch(
    source: ParquetSource, bytes_per_batch: int = BYTES_PER_BATCH, nested: bool = False
) -> DataFrame:
    """Stream existing and new files from a directory or glob, using the declared schema.

    Partition columns are populated from directory names, unless ``nested`` is set, which uses
    recursive file lookup instead of partition discovery.
    """
    reader = source.spark.readStream.schema(source.schema)
    reader = reader.options(
        maxBytesPerTrigger=bytes_per_batch, recursiveFileLookup=nested
    )
    return reader.parquet(source.path)


def replay(source: ParquetSource, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    """Replay a table with any file layout as several micro-batches, for testing a streaming job.

    A file stream can't split a file, so the rows are first copied to a temporary directory, without
    a shuffle. To stream a directory in place, use ``watch``.
    """
    spark, df = source.spark, source.read()
    replay_source = ParquetSource(
        spark, f"{create_scratch_folder(spark, 'feed')}/rows", source.schema
    )
    rows_per_file = min(_FEED_FILE_ROWS, math.ceil(df.count() / _FEED_FILES))
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(
        replay_source.path, compression="zstd"
    )
    max_batch_bytes = math.ceil(
        FileStore(spark, replay_source.path).size(replay_source.path) * _FEED_SHARE
    )
    return watch(replay_source, min(bytes_per_batch, max_batch_bytes))


def run_available_now(
    stream_df: DataFrame,
    batch_handler: BatchHandler,
    checkpoint_dir: str,
    output_mode: str = "append",
) -> None:
    """Process all data that arrived since the last checkpoint in micro-batches, then stop."""
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_dir
    )
    writer.foreachBatch(batch_handler).trigger(
        availableNow=True
    ).start().awaitTermination()
