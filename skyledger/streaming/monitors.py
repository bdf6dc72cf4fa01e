"""Data quality checks as streaming aggregations, with one state row per snapshot or city."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from skyledger.functions.clock import timestamp_literal
from skyledger.measures import RAW_NAMES
from skyledger.operators.reshape import null_counts
from skyledger.quality.freshness import with_freshness
from skyledger.quality.raw import (
    day_check_conditions,
    hour_span_aggregates,
    expected_rows_per_day,
)
from skyledger.schemas import SNAPSHOT_KEY
from skyledger.session import create_local_df, materialized
from skyledger.sources.landing import is_committed
from skyledger.sources.tables import DayPartitionedTable, UnpartitionedTable
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.feeds import run_available_now


def monitor_snapshots(
    warehouse: Warehouse, landed_stream: DataFrame
) -> DayPartitionedTable:
    """Maintain each snapshot's row count, hour span, null counts and both day-level check results.

    A micro-batch rewrites only the partitions it has rows for, so a snapshot's results reflect the
    city list at the time its last rows arrived.
    """
    snapshot_stats_df = (
        landed_stream.filter(is_committed())
        .groupBy(SNAPSHOT_KEY)
        .agg(*hour_span_aggregates(), null_counts(RAW_NAMES).alias("null_counts"))
    )

    def with_check_results(stats_df: DataFrame) -> DataFrame:
        return stats_df.withColumns(
            day_check_conditions(expected_rows_per_day(warehouse.cities()))
        )

    def upsert_batch(batch_df: DataFrame, batch_no: int) -> None:
        with materialized(with_check_results(batch_df)) as results_df:
            table.upsert(results_df, ["snapshot_path"])

    output_schema = with_check_results(
        create_local_df(warehouse.spark, [], snapshot_stats_df.schema)
    ).schema
    table = warehouse.day_table("ops/snapshot_checks", output_schema, "partition_date")
    table.create()
    run_available_now(
        snapshot_stats_df,
        upsert_batch,
        warehouse.checkpoint("snapshot_checks"),
        "update",
    )
    return table


def monitor_freshness(
    warehouse: Warehouse, raw_stream: DataFrame, as_of: datetime
) -> UnpartitionedTable:
    """Maintain each listed city's last load time, last hour and freshness status at ``as_of``.

    Rows ingested later are ignored, so each ``as_of`` has its own table and checkpoint. A fetch
    covers all cities, so every micro-batch overwrites the whole table, which has one row per city.
    """
    as_of_ts = timestamp_literal(as_of)
    name = f"freshness_at_{int(as_of.timestamp())}"
    latest_loads_df = (
        raw_stream.filter(col("ingested_at_utc") <= as_of_ts)
        .groupBy("city_id")
        .agg(
            F.max("ingested_at_utc").alias("last_load"),
            F.max("hour_ts_utc").alias("last_hour"),
        )
    )

    def compute_freshness(loads_df: DataFrame) -> DataFrame:
        city_loads_df = (
            warehouse.cities().select("city_id").join(loads_df, "city_id", "left")
        )
        return with_freshness(
            city_loads_df.withColumnRenamed("city_id", "location_id"), as_of_ts
        )

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        table.overwrite(compute_freshness(batch_df))

    initial_df = compute_freshness(
        create_local_df(warehouse.spark, [], latest_loads_df.schema)
    )
    table = warehouse.table(f"ops/{name}", initial_df.schema)
    run_available_now(
        latest_loads_df, write_batch, warehouse.checkpoint(name), "complete"
    )
    if not table.exists():
        table.overwrite(initial_df)
    return table
