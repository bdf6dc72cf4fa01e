"""A folder of input tables, each a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from skyledger import schemas
from skyledger.sources.tables import ParquetSource


class Dataset:
    """The input tables read by the queries."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

        def make_source(name: str, schema: StructType) -> ParquetSource:
            return ParquetSource(spark, f"{folder}/{name}.parquet", schema)

        self.cities = make_source("cities", schemas.LISTED_CITY)
        self.city_files = make_source("city_files", schemas.CITY_FILE)
        self.runs = make_source("ingest_runs", schemas.INGEST_RUN)
        self.responses = make_source("archive_responses", schemas.RESPONSE)
        self.landed = make_source("landed_rows", schemas.LANDED)
        self.raw = make_source("weather_observations", schemas.RAW)
        self.requests = make_source("report_requests", schemas.REPORT_REQUEST)
