"""Opening a warehouse to SQL under its own names, such as ``marts.weather_anomalies``."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, lit
from pyspark.sql.types import StructField, StructType

from skyledger import schemas
from skyledger.models import Model
from skyledger.models.staging import build_staging_sql
from skyledger.operators.reshape import stack
from skyledger.operators.skew import MAX_BROADCAST_ROWS
from skyledger.session import materialize
from skyledger.sources.files import FileStore
from skyledger.sources.folders import small_tasks
from skyledger.sources.tables import DayPartitionedTable, ParquetSource
from skyledger.sources.warehouse import Warehouse

CITIES = "cities"
RAW = "raw.weather_observations"
STAGING = f"staging.{Model.STAGING}"


@contextmanager
def open_catalog(warehouse: Warehouse) -> Iterator[list[str]]:
    """Temporarily register the existing tables and the staging view, and yield their names.

    The tables are external, so dropping them on exit leaves their files intact. Queries must finish
    executing inside the block. Raises ``ValueError`` if a name is already in use in the catalog.
    """
    spark = warehouse.spark
    tables = {
        CITIES: ParquetSource(spark, warehouse.current_list().path, schemas.CITY),
        RAW: warehouse.raw,
        f"core.{Model.DIM_LOCATION}": warehouse.dim_location,
        f"core.{Model.DIM_DATE}": warehouse.dim_date,
        f"core.{Model.FACT}": warehouse.fact,
        f"marts.{Model.ANOMALIES}": warehouse.anomalies,
        f"marts.{Model.SUMMARY}": warehouse.summary,
    }
    names = [name for name, table in tables.items() if table.exists()]
    with ExitStack() as cleanup:
        for name in names:
            qualified_name = _qualified_name(spark, name)
            _require_name_available(spark, qualified_name)
            _create_table(spark, tables[name], qualified_name)
            cleanup.callback(spark.sql, f"DROP TABLE {qualified_name}")
            if isinstance(tables[name], DayPartitionedTable):
                spark.sql(f"REPAIR TABLE {qualified_name}")
        if CITIES in names and RAW in names:
            _require_name_available(spark, STAGING)
            broadcast_cities = warehouse.cities().count() <= MAX_BROADCAST_ROWS
            staging_sql = build_staging_sql(
                RAW, _qualified_name(spark, CITIES), broadcast_cities
            )
            spark.sql(f"CREATE VIEW {STAGING} AS {staging_sql}")
            cleanup.callback(spark.sql, f"DROP VIEW {STAGING}")
            names.append(STAGING)
        yield names


def describe_columns(warehouse: Warehouse) -> DataFrame:
    """Profile each catalog column, reporting its type and its count of nulls and empty strings."""
    spark = warehouse.spark

    def count_missing(field: StructField) -> Column:
        value = col(field.name)
        return count_if(
            value.isNull() | (field.dataType == schemas.STRING and value == "")
        )

    def describe_table(name: str) -> DataFrame:
        qualified_name = _qualified_name(spark, name)
        df = spark.table(qualified_name)
        # In the anomaly mart, date_utc is only a partition column, not part of the model.
        df = df.drop("date_utc") if name.endswith(Model.ANOMALIES) else df
        table_type = (
            "view"
            if spark.catalog.getTable(qualified_name).tableType == "VIEW"
            else "table"
        )
        column_stats = {
            field.name: {
                "kind": lit(table_type),
                "data_type": lit(field.dataType.simpleString()),
                "row_count": col("rows"),
                "missing_count": col("missing")[index],
            }
            for index, field in enumerate(df.schema)
        }
        missing_counts = array(*map(count_missing, df.schema)).alias("missing")
        counts_df = df.select(count("*").alias("rows"), missing_counts)
        return counts_df.select(
            lit(name).alias("relation"), stack("column_name", column_stats)
        )

    with open_catalog(warehouse) as names, small_tasks(spark):
        return materialize(
            reduce(DataFrame.unionByName, map(describe_table, names)), "catalog"
        )


def _qualified_name(spark: SparkSession, name: str) -> str:
    """Qualify the name with its database so that a temporary view cannot shadow it."""
    return name if "." in name else f"{spark.catalog.currentDatabase()}.{name}"


def _require_name_available(spark: SparkSession, name: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.partition('.')[0]}")
    if spark.catalog.tableExists(name):
        raise ValueError(
            f"{name} already stands for something else in this session's catalog"
        )


def _create_table(spark: SparkSession, table: ParquetSource, name: str) -> None:
    if table.is_mid_swap():
        raise ValueError(
            f"a job was stopped while it replaced {name}; run it again first"
        )
    partition_col = table.day if isinstance(table, DayPartitionedTable) else None
    columns_ddl = StructType(
        [field for field in table.schema if field.name != partition_col]
    ).toDDL()
    partition_clause = f"PARTITIONED BY ({partition_col} date)" if partition_col else ""
    spark.sql(
        f"CREATE TABLE {name} ({columns_ddl}) USING parquet {partition_clause} LOCATION :location",
        {"location": FileStore(spark, table.path).qualified(table.path)},
    )
