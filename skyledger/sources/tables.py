"""Parquet tables with declared schemas. Each table supports a single writer at a time."""

from collections.abc import Collection, Sequence
from datetime import date
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, col, desc, isnull, lit, pmod, to_date, xxhash64
from pyspark.sql.types import StructType

from skyledger import schemas
from skyledger.functions.clock import is_in_days
from skyledger.models.staging import hour_dates, filter_by_dates
from skyledger.operators.ranking import first_per_key
from skyledger.operators.repeats import deduplicate_hours, split_merge_candidates
from skyledger.session import create_local_df, get_shuffle_partitions
from skyledger.sources.files import FileStore
from skyledger.sources.folders import (
    repartition_for_write,
    small_tasks,
    write_partitioned,
)
from skyledger.sources.swaps import PartitionSwapper

# Partition subdirectory with one empty marker file per UTC date of the partition's hourly rows.
_HOUR_DATES = "_hour_dates"

# In-place merges add files. Above this average per partition, use a full shuffle to compact them.
FILES_PER_DAY = 64


class SchemaDifference(NamedTuple):
    """A column that was ``added``, ``removed`` or ``retyped`` in a batch."""

    column: str
    kind: str


class SchemaDriftError(ValueError):
    """Raised when a batch's schema doesn't match the table's schema."""

    def __init__(self, path: str, differences: list[SchemaDifference]):
        changes = ", ".join(f"{column} {kind}" for column, kind in differences)
        super().__init__(f"the batch doesn't fit {path}: {changes}")
        self.differences = differences


def diff_schemas(
    table_schema: StructType, batch_schema: StructType
) -> list[SchemaDifference]:
    """Compare a batch schema with a table schema, ignoring column order and nullability."""
    expected, actual = (
        {f.name: f.dataType.simpleString() for f in schema}
        for schema in (table_schema, batch_schema)
    )
    common_columns = expected.keys() & actual.keys()
    return sorted(
        [SchemaDifference(name, "added") for name in actual.keys() - common_columns]
        + [
            SchemaDifference(name, "removed")
            for name in expected.keys() - common_columns
        ]
        + [
            SchemaDifference(name, "retyped")
            for name in common_columns
            if expected[name] != actual[name]
        ]
    )


class ParquetSource:
    """A read-only Parquet file or directory."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    @cached_property
    def _files(self) -> FileStore:
        return FileStore(self.spark, self.path)

    def exists(self) -> bool:
        return self._files.exists(self.path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def is_mid_swap(self) -> bool:
        """Return whether an interrupted swap has left some of the data outside ``path``."""
        return False

    def hour_dates(self) -> set[date]:
        """Return the distinct UTC dates of the table's hourly timestamps."""
        return hour_dates(self.read())

    def read_hours(self, dates: Collection[date]) -> DataFrame:
        """Read the rows whose hourly timestamp falls on one of ``dates``, from any partition."""
        return filter_by_dates(self.read(), dates)

    def read_if_present(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it doesn't exist."""
        return self.read() if self.exists() else self._no_rows()

    def _project(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*self.schema.names)

    def _conform(self, df: DataFrame, schema: StructType | None = None) -> DataFrame:
        if differences := diff_schemas(schema or self.schema, df.schema):
            raise SchemaDriftError(self.path, differences)
        return self._project(df)

    def _no_rows(self) -> DataFrame:
        return create_local_df(self.spark, [], self.schema)


class _SwappableTable(ParquetSource):
    """A table whose directories are replaced by ``PartitionSwapper`` via a sibling ``_swaps``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        super().__init__(spark, path, schema)
        self._parent, _, self._name = path.rpartition("/")

    def _swaps_of(self, target_dir: str) -> PartitionSwapper:
        return PartitionSwapper(
            self._files, target_dir, f"{self._parent}/_swaps/{self._name}"
        )


class UnpartitionedTable(_SwappableTable):
    """An unpartitioned table."""

    @cached_property
    def _swaps(self) -> PartitionSwapper:
        return self._swaps_of(self._parent)

    def is_mid_swap(self) -> bool:
        return bool(self._swaps.stranded())

    def exists(self) -> bool:
        return super().exists() or self.is_mid_swap()

    def read(self) -> DataFrame:
        data_dir = (
            f"{self._swaps.pending}/{self._name}" if self.is_mid_swap() else self.path
        )
        return self.spark.read.schema(self.schema).parquet(data_dir)

    def overwrite(self, df: DataFrame) -> None:
        """Replace all rows atomically: a failure or interruption leaves all old or all new rows."""
        df = self._conform(df)
        with self._swaps.replacing() as staging_dir:
            df.write.parquet(f"{staging_dir}/{self._name}")

    def append(self, df: DataFrame) -> None:
        self._swaps.finish()
        self._conform(df).write.mode("append").parquet(self.path)

    def append_new(self, df: DataFrame, keys: list[str]) -> None:
        """Append only rows whose key isn't in the table yet, so that retries are idempotent."""
        self._swaps.finish()
        self.append(df.join(self.read_if_present(), keys, "left_anti"))


class DayPartitionedTable(_SwappableTable):
    """A table partitioned by day, with per-partition overwrite and upsert.

    Writes are atomic per partition: after a failure, each has all its old or all its new rows.

    ``day`` names the partition column. Hourly tables without ``date_utc`` store it as an extra
    column, hidden from ``read``, because Spark can skip row groups by date but not by timestamp
    without time zone. If such a table is partitioned by another date column, each partition also
    records its ``date_utc`` values in marker files.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, day: str):
        super().__init__(spark, path, schema)
        self.day = day
        self._adds_date = (
            "hour_ts_utc" in schema.names and "date_utc" not in schema.names
        )
        self._layout = (
            schemas.schema(schema, date_utc=schemas.DATE) if self._adds_date else schema
        )

    @cached_property
    def _swaps(self) -> PartitionSwapper:
        return self._swaps_of(self.path)

    def is_mid_swap(self) -> bool:
        return bool(self._swaps.stranded())

    def create(self) -> None:
        """Create the table if it doesn't exist and complete any interrupted swap."""
        self._files.make_folder(self.path)
        self._swaps.finish()

    def days(self) -> list[date]:
        """Return the partition dates in ascending order."""
        return sorted(self._parents())

    def read(self) -> DataFrame:
        if self.is_mid_swap():
            return self.read_days(self.days())
        return self._project(self.spark.read.schema(self._layout).parquet(self.path))

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the partitions for ``days`` without listing the files of other partitions."""
        return self._project(self._scan(days))

    def hour_dates(self, days: Collection[date] | None = None) -> set[date]:
        """Return the UTC dates of the hourly rows in the ``days`` partitions (default: all).

        Only partitions without date markers are scanned.
        """
        dates_by_partition = self._recorded_dates()
        if days is not None:
            dates_by_partition = {
                day: dates for day, dates in dates_by_partition.items() if day in days
            }
        unmarked_days = [day for day, dates in dates_by_partition.items() if not dates]
        scanned_dates = (
            hour_dates(self.read_days(unmarked_days)) if unmarked_days else set()
        )
        return scanned_dates.union(*dates_by_partition.values())

    def read_hours(self, dates: Collection[date]) -> DataFrame:
        """Read the hourly rows on ``dates``, scanning only partitions with matching or no markers."""
        dates_by_partition = self._recorded_dates()
        df = self._scan(
            [
                day
                for day, markers in dates_by_partition.items()
                if not markers or markers & set(dates)
            ]
        )
        prefiltered_df = df.filter(is_in_days("date_utc", dates) | isnull("date_utc"))
        return filter_by_dates(self._project(prefiltered_df), dates)

    def row_counts(self, days: Collection[date]) -> dict[date, int]:
        """Return the row count for each of ``days``, or 0 for a missing partition."""
        counts_df = self._scan(days).groupBy(self.day).count()
        return dict.fromkeys(sorted(days), 0) | dict(counts_df.collect())

    def stored_schema(self) -> StructType:
        """Return the schema of the latest non-empty partition, or else the declared schema."""
        for day, base_path in sorted(self._parents().items(), reverse=True):
            if file_name := self._files.any_name(self._folder(base_path, day)):
                file_schema = self.spark.read.parquet(
                    f"{self._folder(base_path, day)}/{file_name}"
                ).schema
                fields = schemas.schema(file_schema, **{self.day: schemas.DATE})
                hidden_column = "date_utc" if self._adds_date else None
                return StructType(
                    [field for field in fields if field.name != hidden_column]
                )
        return self.schema

    def overwrite(self, df: DataFrame, by_day: bool = False) -> None:
        """Overwrite the whole table. See ``replace_days`` for ``by_day``."""
        self._swap_in(
            repartition_for_write(self._dated(df, self.schema), self.day, by_day),
            self.days(),
        )

    def replace_days(
        self, df: DataFrame, days: Collection[date], by_day: bool = False
    ) -> None:
        """Overwrite the ``days`` partitions with their rows in ``df``, emptying those with none.

        Other partitions are unchanged. Set ``by_day`` to skip the shuffle when ``df`` is read from
        files that are already partitioned by day.
        """
        if days:
            df = self._dated(df, self.schema).filter(is_in_days(self.day, days))
            self._swap_in(repartition_for_write(df, self.day, by_day, len(days)), days)

    def upsert(
        self,
        batch_df: DataFrame,
        keys: Sequence[str],
        days: Collection[date] | None = None,
        version: str | None = None,
        by_day: bool = False,
    ) -> None:
        """Upsert a batch with one row per key, replacing matched rows whole and keeping the rest.

        A key must always map to the same partition. Only batch rows on ``days`` are merged
        (default: all). With a ``version`` column, a row is replaced only by a later version.

        For an hourly batch read from files partitioned by day (``by_day``), only rows whose key
        already exists are shuffled. Without ``version``, the shuffle is limited to series and days
        whose existing hours the batch doesn't fully replace.
        """
        batch_df = self._dated(batch_df, self.stored_schema())
        self.create()
        if days is None:
            with small_tasks(batch_df.sparkSession):
                days = [
                    day for (day,) in batch_df.select(self.day).distinct().collect()
                ]
        if not days:
            return
        batch_df = batch_df.filter(is_in_days(self.day, days))
        if self._parents().keys().isdisjoint(days):
            self._swap_in(
                repartition_for_write(batch_df, self.day, by_day, len(days)), []
            )
            return

        existing_df = self._dated(self.read_days(days), self.schema).withColumn(
            "_new", lit(False)
        )
        combined_df = existing_df.unionByName(batch_df.withColumn("_new", lit(True)))
        precedence = [desc(version), asc("_new")] if version else [desc("_new")]
        in_place = by_day and "hour_ts_utc" in keys

        def shuffle_and_deduplicate(df: DataFrame) -> DataFrame:
            # Repartition by day and key bucket so one shuffle serves both the merge and the write.
            buckets_per_day = -(-get_shuffle_partitions(self.spark) // len(days))
            df = df.withColumn("_share", pmod(xxhash64(*keys), lit(buckets_per_day)))
            df = df.repartition(self.day, "_share")
            return first_per_key(df, [self.day, "_share", *keys], precedence).drop(
                "_share"
            )

        if in_place and not version:
            to_merge_df, passthrough_df = split_merge_candidates(
                combined_df, keys, col("_new")
            )
            merged_df = repartition_for_write(
                passthrough_df.unionByName(shuffle_and_deduplicate(to_merge_df)),
                self.day,
                by_day,
                len(days),
            )
        elif in_place and len(existing_df.inputFiles()) <= FILES_PER_DAY * len(days):
            merged_df = repartition_for_write(
                deduplicate_hours(combined_df, keys, precedence),
                self.day,
                by_day,
                len(days),
            )
        else:
            merged_df = shuffle_and_deduplicate(combined_df)
        self._swap_in(merged_df.drop("_new"), [])

    def _swap_in(self, df: DataFrame, days_to_clear: Collection[date]) -> None:
        """Write ``df`` once, swap in its partitions and empty any others in ``days_to_clear``."""
        self.create()
        with self._swaps.replacing() as staging_dir:
            write_partitioned(df, self.day, staging_dir)
            if self._adds_date and self.day != "date_utc":
                self._record_dates(staging_dir)
            for day in self._parents().keys() & days_to_clear:
                self._files.make_folder(self._folder(staging_dir, day))

    def _record_dates(self, base_path: str) -> None:
        written_df = self.spark.read.schema(self._layout).parquet(base_path)
        for day, hour_date in (
            written_df.select(self.day, "date_utc").dropna().distinct().collect()
        ):
            self._files.touch(
                f"{self._folder(base_path, day)}/{_HOUR_DATES}/{hour_date}"
            )

    def _recorded_dates(self) -> dict[date, set[date]]:
        def read_date_markers(partition_dir: str) -> set[date]:
            return set(
                map(
                    date.fromisoformat,
                    self._files.names(f"{partition_dir}/{_HOUR_DATES}"),
                )
            )

        return {
            day: read_date_markers(self._folder(base_path, day))
            for day, base_path in self._parents().items()
        }

    def _parents(self) -> dict[date, str]:
        """Map each partition to its base path: the table, or pending after an interrupted swap."""
        names_by_base_path = {
            self.path: self._files.names(self.path),
            self._swaps.pending: self._swaps.stranded(),
        }
        return {
            date.fromisoformat(name.partition("=")[2]): base_path
            for base_path, names in names_by_base_path.items()
            for name in names
            if name.startswith(f"{self.day}=")
        }

    def _scan(self, days: Collection[date]) -> DataFrame:
        dirs_by_base_path: dict[str, list[str]] = {}
        base_paths = self._parents()
        for day in sorted(base_paths.keys() & days):
            dirs_by_base_path.setdefault(base_paths[day], []).append(
                self._folder(base_paths[day], day)
            )
        scans = [
            self.spark.read.schema(self._layout)
            .option("basePath", base_path)
            .parquet(*partition_dirs)
            for base_path, partition_dirs in dirs_by_base_path.items()
        ]
        return reduce(
            DataFrame.unionByName,
            scans or [create_local_df(self.spark, [], self._layout)],
        )

    def _dated(self, df: DataFrame, schema: StructType) -> DataFrame:
        df = self._conform(df, schema)
        return (
            df.withColumn("date_utc", to_date("hour_ts_utc")) if self._adds_date else df
        )

    def _folder(self, base_path: str, day: date) -> str:
        return f"{base_path}/{self.day}={day.isoformat()}"


class BatchLog(ParquetSource):
    """A log of streaming output, partitioned by ``batch_no`` and optionally by ``day``.

    Writes are idempotent: a replayed micro-batch overwrites its own partitions.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, day: str | None = None
    ):
        super().__init__(spark, path, schema)
        self._folders = [day, "batch_no"] if day else ["batch_no"]
        self._layout = schemas.schema(schema, batch_no=schemas.LONG)

    def read(self) -> DataFrame:
        return self._project(self.read_before(None))

    def read_before(self, batch_no: int | None) -> DataFrame:
        """Read the batches before ``batch_no`` (all if None), including the ``batch_no`` column."""
        if not self.exists():
            return create_local_df(self.spark, [], self._layout)
        df = self.spark.read.schema(self._layout).parquet(self.path)
        return df if batch_no is None else df.filter(col("batch_no") < batch_no)

    def write(self, df: DataFrame, batch_no: int) -> None:
        batch_df = self._conform(df).withColumn("batch_no", lit(batch_no))
        writer = batch_df.hint("rebalance", *self._folders).write.partitionBy(
            self._folders
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, "overwrite"
        )
