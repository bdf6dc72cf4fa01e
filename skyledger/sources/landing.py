"""The landing zone, which permanently stores each fetch of each day as an immutable snapshot.

A snapshot is a single Parquet file or a folder of them, stored at
``year=YYYY/month=MM/day=DD/ingested_at=<run start>_run=<run tag>.parquet``. It is written to a
staging folder and committed with an atomic rename, so readers never see a partial snapshot. Within
a day, snapshot paths sort chronologically.

Snapshots are listed on the driver, since their number scales with runs rather than rows.
"""

import re
from collections.abc import Collection, Iterable, Mapping
from datetime import date
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_format,
    format_string,
    lit,
    regexp_extract,
    substr,
    substring,
    substring_index,
    timestamp_add,
    translate,
    unix_seconds,
    url_decode,
    when,
)

from skyledger import schemas
from skyledger.functions.clock import EPOCH, midnight
from skyledger.operators.skew import broadcast_if_small
from skyledger.schemas import SNAPSHOT_KEY
from skyledger.session import create_local_df
from skyledger.sources.files import FileStore
from skyledger.sources.folders import repartition_for_write, write_partitioned

# Any entry in a day partition without this suffix is an incomplete write.
COMMITTED_SUFFIX = ".parquet"

# A path that isn't a safe name directly under its own day partition is percent-encoded and stored
# there with this prefix. This prevents path traversal through values in the data.
_ESCAPE_PREFIX = "path="
_SAFE_NAME_PATTERN = re.compile(rf"(?!{_ESCAPE_PREFIX})[A-Za-z0-9][A-Za-z0-9=._-]*")

_SLOT_SCHEMA = schemas.schema(
    partition_date=schemas.DATE, snapshot_path=schemas.STRING, slot=schemas.INT
)


class Snapshot(NamedTuple):
    day: date
    path: str

    @property
    def committed(self) -> bool:
        return self.path.endswith(COMMITTED_SUFFIX)


class SnapshotWriteResult(NamedTuple):
    """The outcome of a snapshot write: ``written``, ``reused`` or ``refused``."""

    snapshot: Snapshot
    outcome: str
    rows_offered: int


def is_committed() -> Column:
    """Return whether a row's ``snapshot_path`` refers to a committed snapshot."""
    return col("snapshot_path").endswith(COMMITTED_SUFFIX)


def run_snapshot_path() -> Column:
    """Build a run's snapshot path, which is the same for every retry of the run."""
    started_at = timestamp_add(
        "SECOND", unix_seconds("run_started_at"), midnight(EPOCH)
    )
    return format_string(
        f"%s/ingested_at=%sZ_run=%s{COMMITTED_SUFFIX}",
        date_format("partition_date", "'year='yyyy'/month='MM'/day='dd"),
        translate(started_at.cast("string"), " :", "T-"),
        substring("run_id", 1, 8),
    )


def scanned_snapshot_path() -> Column:
    """Derive ``snapshot_path`` from the file metadata of a row read from the landing zone."""
    relative_path = regexp_extract(
        "_metadata.file_path", r"/(year=\d+/month=\d+/day=\d+/[^/]+)(?:/[^/]+)?\z", 1
    )
    name = substring_index(relative_path, "/", -1)
    # Decode twice, because the file URI percent-encodes the already encoded name.
    unescaped = url_decode(url_decode(substr(name, lit(len(_ESCAPE_PREFIX) + 1))))
    return (
        when(name.startswith(_ESCAPE_PREFIX), unescaped)
        .otherwise(relative_path)
        .alias("snapshot_path")
    )


def count_rows_by_snapshot(df: DataFrame) -> dict[Snapshot, int]:
    """Return the row count for each ``partition_date`` and ``snapshot_path``."""
    row_counts = df.groupBy(SNAPSHOT_KEY).count().collect()
    return {Snapshot(day, path): count for day, path, count in row_counts}


def _day_partition_path(day: date) -> str:
    return f"year={day.year:04}/month={day.month:02}/day={day.day:02}"


class LandingZone:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._files = FileStore(spark, folder)

    @property
    def pattern(self) -> str:
        """The glob that matches every committed snapshot."""
        return f"{self.folder}/year=*/month=*/day=*/*{COMMITTED_SUFFIX}"

    def days(self) -> list[date]:
        """List the days that have a partition folder, including those with no committed snapshot."""

        def list_partitions(folder: str, key: str) -> list[tuple[str, int]]:
            matches = (
                re.fullmatch(rf"{key}=(\d+)", name)
                for name in self._files.names(folder)
            )
            return [
                (f"{folder}/{match[0]}", int(match[1])) for match in matches if match
            ]

        return [
            date(year, month, day)
            for year_folder, year in list_partitions(self.folder, "year")
            for month_folder, month in list_partitions(year_folder, "month")
            for _, day in list_partitions(month_folder, "day")
        ]

    def snapshots(self, days: Iterable[date] | None = None) -> list[Snapshot]:
        """List the committed snapshots for ``days`` (default: all), oldest first within each day."""
        candidates = (
            self._snapshot_named(day, name)
            for day in (self.days() if days is None else set(days))
            for name in self._files.names(f"{self.folder}/{_day_partition_path(day)}")
        )
        return sorted(snapshot for snapshot in candidates if snapshot.committed)

    def latest(self, days: Iterable[date] | None = None) -> dict[date, Snapshot]:
        """Return the latest snapshot for each day, determined by path rather than contents."""
        return {snapshot.day: snapshot for snapshot in self.snapshots(days)}

    def read(self, snapshots: Collection[Snapshot]) -> DataFrame:
        """Read the raw rows of the given snapshots without opening any other files."""
        if not snapshots:
            return create_local_df(self.spark, [], schemas.RAW)
        reader = self.spark.read.schema(schemas.RAW).option("recursiveFileLookup", True)
        return reader.parquet(*map(self._location, snapshots))

    def read_with_paths(self, snapshots: Collection[Snapshot]) -> DataFrame:
        """Like ``read``, with ``snapshot_path`` as the first column."""
        if not snapshots:
            return create_local_df(self.spark, [], schemas.LANDED)
        return self.read(snapshots).select(scanned_snapshot_path(), "*")

    def land(
        self, df: DataFrame, row_counts: Mapping[Snapshot, int] | None = None
    ) -> list[SnapshotWriteResult]:
        """Write raw rows to their ``snapshot_path`` without modifying existing snapshots.

        A write to an existing snapshot is treated as a retry: it is reused if the row counts match
        and refused otherwise, independently of the other snapshots. ``row_counts`` maps each
        snapshot to write to its row count, and is computed from ``df`` by default.
        """
        row_counts = count_rows_by_snapshot(df) if row_counts is None else row_counts
        existing = {
            snapshot
            for snapshot in row_counts
            if self._files.exists(self._location(snapshot))
        }
        existing_counts = (
            count_rows_by_snapshot(self.read_with_paths(existing)) if existing else {}
        )
        if new_snapshots := sorted(row_counts.keys() - existing):
            self._write(df, new_snapshots)

        def get_outcome(snapshot: Snapshot) -> str:
            if snapshot not in existing:
                return "written"
            return (
                "reused"
                if existing_counts.get(snapshot, 0) == row_counts[snapshot]
                else "refused"
            )

        return [
            SnapshotWriteResult(snapshot, get_outcome(snapshot), count)
            for snapshot, count in sorted(row_counts.items())
        ]

    def _write(self, df: DataFrame, snapshots: list[Snapshot]) -> None:
        """Stage all snapshots in one job, then move each to its final location."""
        slots_df = create_local_df(
            self.spark,
            [(*snapshot, slot) for slot, snapshot in enumerate(snapshots)],
            _SLOT_SCHEMA,
        )
        output_df = df.join(broadcast_if_small(slots_df), SNAPSHOT_KEY)
        output_df = output_df.selectExpr("slot", *schemas.RAW.names)
        output_df = repartition_for_write(
            output_df, "slot", grouped=True, folders=len(snapshots)
        )
        with self._files.work_folder(f"{self.folder}/_incoming") as staging_folder:
            write_partitioned(output_df, "slot", f"{staging_folder}/rows")
            for slot, snapshot in enumerate(snapshots):
                staged_path = f"{staging_folder}/rows/slot={slot}"
                if not self._files.exists(staged_path):
                    self._files.make_folder(staged_path)
                self._files.move(staged_path, self._location(snapshot))

    def _location(self, snapshot: Snapshot) -> str:
        day_folder = _day_partition_path(snapshot.day)
        parent, _, name = snapshot.path.rpartition("/")
        if parent != day_folder or not _SAFE_NAME_PATTERN.fullmatch(name):
            name = _ESCAPE_PREFIX + quote(snapshot.path, safe="=")
        return f"{self.folder}/{day_folder}/{name}"

    @staticmethod
    def _snapshot_named(day: date, name: str) -> Snapshot:
        if name.startswith(_ESCAPE_PREFIX):
            return Snapshot(day, unquote(name.removeprefix(_ESCAPE_PREFIX)))
        return Snapshot(day, f"{_day_partition_path(day)}/{name}")
