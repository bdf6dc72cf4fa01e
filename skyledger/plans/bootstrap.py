"""Warehouse initialization and city list maintenance."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull, lit, posexplode

from skyledger import schemas
from skyledger.ingest.city_files import validate_city_files
from skyledger.models import Model
from skyledger.models.dimensions import apply_city_updates, get_latest_city_updates
from skyledger.operators.ranking import with_row_numbers
from skyledger.plans.build import build_dim_location, build_dimensions
from skyledger.session import run_concurrently, materialize
from skyledger.sources.city_list import read_city_list
from skyledger.sources.warehouse import Warehouse


def bootstrap(
    spark: SparkSession, city_csv: str, folder: str, today: date
) -> Warehouse:
    """Create the city list, an empty raw table, the staging view and both dimensions.

    Rerunning reloads the city list and preserves existing raw data. A malformed or empty list is
    rejected before anything is written.
    """
    warehouse = Warehouse(spark, folder)
    store_seed(warehouse, read_city_list(spark, city_csv))
    warehouse.raw.create()
    build_dimensions(warehouse, today)
    warehouse.publish_view("staging", Model.STAGING)
    return warehouse


def store_seed(warehouse: Warehouse, cities: DataFrame) -> None:
    """Overwrite the seed with ``cities``, ordered by ``list_position``, and reapply any updates."""
    if cities.isEmpty():
        raise ValueError("the city list has no records")
    warehouse.seed.overwrite(cities.select(schemas.LISTED_CITY.names))
    if warehouse.city_updates.exists():
        _store_city_list(warehouse)


def _store_city_list(warehouse: Warehouse) -> None:
    updated_df = apply_city_updates(
        warehouse.seed.read(), warehouse.city_updates.read()
    )
    warehouse.city_list.overwrite(updated_df)


def apply_city_files(warehouse: Warehouse, files: DataFrame) -> None:
    """Merge submitted city files into the city list and ``dim_location``.

    Each file is accepted or rejected as a whole. Accepted records are logged, and the most recently
    submitted file takes precedence for each city, so calls are idempotent and order-independent.
    """
    validated_df = materialize(validate_city_files(files), "city-files")
    accepted_df = (
        validated_df.filter(isnull("reason"))
        .select(
            "file_id", "submitted_at", posexplode("records").alias("record_no", "city")
        )
        .select("city.*", "file_id", "submitted_at", "record_no")
    )
    rejected_df = validated_df.filter(isnotnull("reason")).drop("records")
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.city_updates.append_new(accepted_df, ["file_id", "city_id"]),
        lambda: warehouse.refused_city_files.append_new(rejected_df, ["file_id"]),
    )
    _store_city_list(warehouse)
    build_dim_location(warehouse)


def list_locations(warehouse: Warehouse) -> DataFrame:
    """Return the stored city list sorted by location id, with a 1-based ``row_no``."""
    locations = (
        warehouse.current_list().read().withColumnRenamed("city_id", "location_id")
    )
    key, *attributes = schemas.DIM_LOCATION.names
    numbered = with_row_numbers(locations, [key], "row_no")
    return numbered.select(key, "row_no", "list_position", *attributes).orderBy(
        "row_no"
    )


def get_location_status(warehouse: Warehouse) -> DataFrame:
    """Return each location with the file that last updated it and whether it needs a backfill."""

    def rename_join_key(df: DataFrame) -> DataFrame:
        return df.withColumnRenamed("city_id", "location_id")

    latest_updates = get_latest_city_updates(warehouse.city_updates.read_if_present())
    observed_cities = (
        warehouse.raw.read().select("city_id", lit(True).alias("observed")).distinct()
    )
    return (
        warehouse.dim_location.read()
        .join(
            rename_join_key(latest_updates.select("city_id", "file_id")),
            "location_id",
            "left",
        )
        .join(rename_join_key(observed_cities), "location_id", "left")
        .select(
            *schemas.DIM_LOCATION.names,
            "file_id",
            isnull("observed").alias("needs_backfill")
        )
    )
