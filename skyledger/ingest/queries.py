"""Entry points that run each ingestion step independently on a directory of input tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from skyledger.days import DEFAULT_TODAY, HISTORY_START
from skyledger.ingest.city_files import scan_city_files
from skyledger.ingest.manifest import plan_requests
from skyledger.ingest.payloads import decode_payloads, validate_payloads
from skyledger.ingest.triage import triage_responses
from skyledger.ingest.units import detect_unit_drift
from skyledger.sources.dataset import Dataset


def city_list_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse submitted city files into typed records, with one error row per invalid file."""
    return scan_city_files(Dataset(spark, data_dir).city_files.read())


def request_manifest(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Plan the archive API requests that cover every city and date through yesterday."""
    cities_df = Dataset(spark, data_dir).cities.read()
    return plan_requests(cities_df, HISTORY_START, today - timedelta(1))


def response_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each stored response as retryable, permanently failed or ready to validate."""
    return triage_responses(Dataset(spark, data_dir).responses.read())


def payload_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each JSON response, reporting the first failed rule if it is rejected."""
    dataset = Dataset(spark, data_dir)
    return validate_payloads(dataset.responses.read(), dataset.runs.read())


def payload_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every accepted response into one typed row per city and hour."""
    dataset = Dataset(spark, data_dir)
    return decode_payloads(dataset.responses.read(), dataset.runs.read())


def source_unit_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the variables and units received in each run with the expected ones."""
    return detect_unit_drift(Dataset(spark, data_dir).responses.read())
