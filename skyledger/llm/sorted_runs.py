"""An incremental keyed table stored as LSM-style levels of sorted, bucketed Parquet runs.

Each batch adds a run at level 0, and every ``fan_in`` runs at one level are compacted into one run
at the next. Both write amplification and the number of live runs are therefore logarithmic. All
runs use the same bucketing, so a batch can be joined against them without shuffling the runs.

A run is committed with a single rename, and its name records which batches it contains. No other
state is stored.
"""

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from skyledger.session import get_shuffle_partitions
from skyledger.sources.files import FileStore

FAN_IN = 4


class SortedRun(NamedTuple):
    level: int
    first_batch: int
    last_batch: int
    buckets: int

    @property
    def name(self) -> str:
        return "level{}-batches{:06d}-{:06d}-buckets{}".format(*self)


class SortedRunStore:
    """Manages the runs in ``folder``. ``merge`` reduces rows of ``schema`` to one per ``key``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: str,
        merge: Callable[[DataFrame], DataFrame],
        fan_in: int = FAN_IN,
    ):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self._spark = spark
        self._files = FileStore(spark, folder)
        self._folder = self._files.qualified(folder)
        self._schema = schema
        self._key = key
        self._merge = merge
        self._fan_in = fan_in

    def live(self) -> list[SortedRun]:
        """Return the live runs, oldest first, excluding runs superseded by compaction."""
        names = (
            name for name in self._files.names(self._folder) if name.startswith("level")
        )
        runs = [SortedRun(*map(int, re.findall(r"\d+", name))) for name in names]
        live_runs: list[SortedRun] = []
        for run in sorted(runs, key=lambda run: (run.first_batch, -run.level)):
            if not live_runs or run.first_batch > live_runs[-1].last_batch:
                live_runs.append(run)
        return live_runs

    def batch_count(self) -> int:
        return max((run.last_batch + 1 for run in self.live()), default=0)

    def read(self, run: SortedRun) -> DataFrame:
        """Read a run as a bucketed table."""
        with self._table_name() as table:
            self._spark.sql(
                f"CREATE TABLE {table} ({self._schema}) USING parquet "
                f"CLUSTERED BY ({self._key}) SORTED BY ({self._key}) INTO {run.buckets} BUCKETS "
                "LOCATION {path}",
                path=f"{self._folder}/{run.name}",
            )
            return self._spark.table(table)

    def merged(self, runs: list[SortedRun] | None = None) -> DataFrame:
        """Merge ``runs`` (all live runs by default) into one row per key."""
        folders = [f"{self._folder}/{run.name}" for run in runs or self.live()]
        # Read as plain Parquet: in Spark 4.1, a union of bucketed scans reports an incorrect output
        # partitioning, so a downstream aggregation fails to combine rows with the same key.
        rows = self._spark.read.schema(self._schema).parquet(*folders)
        return self._merge(rows) if len(folders) > 1 else rows

    def append(self, rows: DataFrame) -> None:
        """Append a batch with one row per key, then compact any full levels."""
        runs, batch_id = self.live(), self.batch_count()
        n_buckets = runs[0].buckets if runs else get_shuffle_partitions(self._spark)
        self._write(rows, SortedRun(0, batch_id, batch_id, n_buckets))
        while to_compact := self._full_level():
            compacted = SortedRun(
                to_compact[0].level + 1,
                to_compact[0].first_batch,
                to_compact[-1].last_batch,
                n_buckets,
            )
            self._write(self.merged(to_compact), compacted)
            for run in to_compact:
                self._files.remove_if_own(f"{self._folder}/{run.name}")

    def _full_level(self) -> list[SortedRun]:
        runs = self.live()
        level_runs = [run for run in runs if run.level == runs[-1].level]
        return level_runs if len(level_runs) >= self._fan_in else []

    def _write(self, rows: DataFrame, run: SortedRun) -> None:
        staging_folder = self._files.new_folder(self._folder, "unfinished-")
        writer = rows.repartition(run.buckets, self._key).write.bucketBy(
            run.buckets, self._key
        )
        with self._table_name() as table:
            writer.sortBy(self._key).saveAsTable(
                table, format="parquet", path=staging_folder
            )
        self._files.move(staging_folder, f"{self._folder}/{run.name}")

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a name for a short-lived external table, as bucketing requires a catalog entry."""
        table = f"sorted_run_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")
