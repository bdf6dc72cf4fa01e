"""Change detection between consecutive snapshots of the same day."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    when,
)

from skyledger.days import RECONCILIATION_DAYS
from skyledger.functions.clock import utc_date
from skyledger.functions.numbers import finite_or_null
from skyledger.history.snapshots import with_versions
from skyledger.measures import RAW_NAMES, WEATHER_CODE
from skyledger.operators.reshape import names_matching
from skyledger.operators.skew import broadcast_if_small, repartition_by_row_count
from skyledger.schemas import RAW_KEY, SNAPSHOT_KEY

_VERSION_KEYS = ["partition_date", "version_no"]


def _list_file_versions(landed_df: DataFrame) -> DataFrame:
    """List each file with its ``row_count``, version and, for snapshots, ``previous_path``."""
    files_df = with_versions(
        landed_df.groupBy(SNAPSHOT_KEY).agg(count("*").alias("row_count"))
    )
    version_window = Window.partitionBy("partition_date").orderBy("version_no")
    previous_path = when(
        col("version_no") > 1, lag("snapshot_path").over(version_window)
    )
    return broadcast_if_small(files_df.withColumn("previous_path", previous_path))


def _pair_consecutive_versions(landed_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return ``_before`` and ``_after`` measures per city-hour for each version after the first.

    Each row is compared with both the previous and the next version. Grouping the two sides
    emulates a full outer join with a single shuffle, which moves each row once.

    A map task writing to over 200 shuffle partitions buffers all of its input, so run this under
    ``small_tasks``.
    """
    version = col("version_no")
    comparison_versions = array(
        when(version > 1, version), when(~col("is_latest"), version + 1)
    )
    is_newer = col("compared") == version
    versioned_df = landed_df.join(files_df, SNAPSHOT_KEY).filter(
        (version > 1) | ~col("is_latest")
    )
    return (
        repartition_by_row_count(
            versioned_df, ["partition_date", *RAW_KEY], landed_df.count()
        )
        .withColumn("compared", explode(comparison_versions))
        .filter(isnotnull("compared"))
        .groupBy("partition_date", "compared", *RAW_KEY)
        .agg(
            bool_or(~is_newer).alias("in_older"),
            bool_or(is_newer).alias("in_newer"),
            F.max(when(is_newer, col("ingested_at_utc"))).alias("ingested_at_utc"),
            *(
                F.max(when(~is_newer, col(name))).alias(f"{name}_before")
                for name in RAW_NAMES
            ),
            *(
                F.max(when(is_newer, col(name))).alias(f"{name}_after")
                for name in RAW_NAMES
            ),
        )
        .withColumnRenamed("compared", "version_no")
    )


def _measure_changed(name: str) -> Column:
    return ~col(f"{name}_before").eqNullSafe(col(f"{name}_after"))


def _change_type() -> Column:
    """Classify a row pair as ``added``, ``removed`` or ``revised``; null if it is unchanged."""
    return (
        when(~col("in_older"), "added")
        .when(~col("in_newer"), "removed")
        .when(greatest(*map(_measure_changed, RAW_NAMES)), "revised")
    )


def diff_snapshots(landed_df: DataFrame) -> DataFrame:
    """Return the city-hours each re-fetch added, removed or revised, comparing only measures."""
    files_df = _list_file_versions(landed_df)
    is_revised = col("change_type") == "revised"
    return (
        _pair_consecutive_versions(landed_df, files_df)
        .withColumn("change_type", _change_type())
        .filter(isnotnull("change_type"))
        .join(files_df, _VERSION_KEYS)
        .select(
            *SNAPSHOT_KEY,
            *RAW_KEY,
            "previous_path",
            "change_type",
            names_matching(
                {name: is_revised & _measure_changed(name) for name in RAW_NAMES}
            ).alias("changed_columns"),
            col("temperature_2m_before").alias("temperature_before"),
            col("temperature_2m_after").alias("temperature_after"),
        )
    )


def convergence(landed_df: DataFrame) -> DataFrame:
    """Compute the frequency and magnitude of revisions per measure, by data age at re-fetch."""

    def revision_stats(name: str) -> Column:
        abs_change = F.abs(
            finite_or_null(f"{name}_after").cast("double")
            - finite_or_null(f"{name}_before")
        )
        magnitude = lit(None).cast("double") if name == WEATHER_CODE else abs_change
        return struct(
            count(abs_change).alias("pairs"),
            count_if(abs_change > 0).alias("changed"),
            avg(magnitude).alias("mean_abs_change"),
            F.max(magnitude).alias("max_abs_change"),
        ).alias(name)

    return (
        _pair_consecutive_versions(landed_df, _list_file_versions(landed_df))
        .filter(col("in_older") & col("in_newer"))
        .groupBy(
            datediff(utc_date("ingested_at_utc"), "partition_date").alias("age_days")
        )
        .agg(*map(revision_stats, RAW_NAMES))
        .unpivot("age_days", list(RAW_NAMES), "measure", "movement")
        .select("age_days", "measure", "movement.*")
    )


def retention_plan(landed_df: DataFrame, today: date) -> DataFrame:
    """Decide which files to retain and flag unchanged re-fetches, without deleting anything.

    Each day's first and latest snapshots are retained, as are all snapshots of days still in the
    reconciliation window. Other files are marked ``prune``, or ``stray`` if they are incomplete.
    """
    files_df = _list_file_versions(landed_df)
    comparison_df = (
        _pair_consecutive_versions(landed_df, files_df)
        .groupBy(_VERSION_KEYS)
        .agg(bool_and(_change_type().isNull()).alias("same_as_previous"))
    )
    decision = (
        when(isnull("version_no"), "stray")
        .when(col("is_latest"), "keep_latest")
        .when(col("version_no") == 1, "keep_first")
        .when(
            col("partition_date") >= today - timedelta(RECONCILIATION_DAYS), "keep_open"
        )
        .otherwise("prune")
    )
    return comparison_df.join(files_df, _VERSION_KEYS, "right").select(
        *SNAPSHOT_KEY, "row_count", decision.alias("decision"), "same_as_previous"
    )
