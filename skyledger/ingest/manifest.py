"""Archive request planning. Responses are matched to cities by position, so city order is fixed."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    explode,
    floor,
    format_string,
    lit,
    sort_array,
    struct,
)

from skyledger.functions.numbers import shortest_text
from skyledger.measures import RAW_NAMES
from skyledger.operators.ranking import with_running_total
from skyledger.operators.reshape import dates_between

ARCHIVE_URL = "https://history.skydata.example/v1/archive"
CITIES_PER_REQUEST = 8

_ENCODED_COMMA = "%2C"


def plan_requests(
    cities_df: DataFrame,
    start_date: date,
    end_date: date,
    batch_size: int = CITIES_PER_REQUEST,
    base_url: str = ARCHIVE_URL,
) -> DataFrame:
    """Build one request, with its URL, per day and batch of consecutive cities in list order."""
    coordinates_df = cities_df.select(
        "list_position", "city_id", "latitude", "longitude"
    )
    numbered_df = with_running_total(
        coordinates_df, [], ["list_position", "city_id"], lit(1)
    )
    city_struct = struct(
        "running_total",
        "city_id",
        shortest_text("latitude").alias("latitude"),
        shortest_text("longitude").alias("longitude"),
    )
    url_prefix = format_string(
        "%s?latitude=%s&longitude=%s&hourly=%s",
        lit(base_url),
        array_join("members.latitude", _ENCODED_COMMA),
        array_join("members.longitude", _ENCODED_COMMA),
        lit(_ENCODED_COMMA.join(RAW_NAMES)),
    )
    date_str = col("partition_date").cast("string")
    return (
        numbered_df.groupBy(
            floor((col("running_total") - 1) / batch_size).alias("batch_no")
        )
        .agg(sort_array(collect_list(city_struct)).alias("members"))
        .select(
            "batch_no",
            col("members.city_id").alias("city_ids"),
            url_prefix.alias("places"),
        )
        .withColumn(
            "partition_date", explode(dates_between(lit(start_date), lit(end_date)))
        )
        .select(
            "partition_date",
            "batch_no",
            "city_ids",
            concat(
                "places",
                lit("&start_date="),
                date_str,
                lit("&end_date="),
                date_str,
                lit("&timezone=UTC"),
            ).alias("source_url"),
        )
    )
