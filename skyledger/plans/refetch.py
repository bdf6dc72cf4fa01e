"""Plan the requests that backfill gaps in a warehouse's history, e.g. after adding cities."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    floor,
    row_number,
    size,
    zeroifnull,
)

from skyledger.days import HISTORY_START
from skyledger.ingest.manifest import CITIES_PER_REQUEST, plan_requests
from skyledger.ingest.pacing import earliest_send_time
from skyledger.operators.ranking import with_row_numbers
from skyledger.operators.reshape import date_spine
from skyledger.session import materialize
from skyledger.sources.warehouse import Warehouse


def plan_refetch(
    warehouse: Warehouse, today: date, first_request_at: datetime
) -> DataFrame:
    """Plan one request per batch of stored cities for each day up to yesterday that lacks a city.

    A snapshot overwrites its whole partition, so an incomplete day is requested in full.
    ``missing_cities`` counts the batch's cities missing from that day, and ``send_at`` schedules
    requests by day and batch within the archive's rate limits. No requests are sent.
    """
    cities_df = warehouse.current_list().read()
    indexed_cities_df = with_row_numbers(
        cities_df, ["list_position", "city_id"], "place", start=0
    )
    city_count = indexed_cities_df.count()
    batch_counts_df = (
        warehouse.raw.read_if_present()
        .select("partition_date", "city_id")
        .distinct()
        .join(indexed_cities_df, "city_id")
        .groupBy(
            "partition_date", floor(col("place") / CITIES_PER_REQUEST).alias("batch_no")
        )
        .agg(count("*").alias("present"))
    )
    batch_counts_df = materialize(batch_counts_df, "present")
    daily_counts_df = batch_counts_df.groupBy("partition_date").agg(
        F.sum("present").alias("cities")
    )
    # An unpartitioned window is safe here because there is only one row per day.
    incomplete_days_df = (
        date_spine(warehouse.spark, HISTORY_START, today, "partition_date")
        .join(daily_counts_df, "partition_date", "left")
        .filter(zeroifnull("cities") < city_count)
        .withColumn(
            "earlier_days", row_number().over(Window.orderBy("partition_date")) - 1
        )
    )
    batches_per_day = -(-city_count // CITIES_PER_REQUEST)
    request_index = col("earlier_days").cast("long") * batches_per_day + col("batch_no")
    requests_df = plan_requests(cities_df, HISTORY_START, today - timedelta(1))
    return (
        requests_df.join(broadcast(incomplete_days_df), "partition_date")
        .join(batch_counts_df, ["partition_date", "batch_no"], "left")
        .select(
            *requests_df.columns,
            (size("city_ids") - zeroifnull("present"))
            .cast("int")
            .alias("missing_cities"),
            earliest_send_time(request_index, first_request_at).alias("send_at"),
        )
    )
