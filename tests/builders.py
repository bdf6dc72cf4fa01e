"""Test data builders. All cities, readings and responses here are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger import schemas
from skyledger.measures import MEASURES, RAW_NAMES
from skyledger.models.staging import stage_observations
from skyledger.session import create_local_df
from skyledger.sources.warehouse import Warehouse

_DEFAULT_VALUES = (12.5, 70.0, 11.0, 0.0, 2, 1012.0, 1003.0, 40.0, 9.0, 180.0)
DEFAULT_MEASUREMENTS = dict(zip(RAW_NAMES, _DEFAULT_VALUES, strict=True))

# Fifteen values with a mean of 10 and a sample standard deviation of exactly 1.
BASELINE_TEMPERATURES = [9.0, 11.0] * 7 + [10.0]


def table(schema: StructType, records: Iterable[dict]) -> DataFrame:
    """Build a DataFrame from records, filling missing columns with null."""
    rows = ([record.get(name) for name in schema.names] for record in records)
    return create_local_df(SparkSession.active(), rows, schema)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = map(tuple, df.select(*columns or ["*"]).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def list_part_files(directory: str) -> set[Path]:
    return set(Path(directory).rglob("part-*"))


def day(day_offset: int) -> date:
    """Return the date ``day_offset`` days after the start of the test history."""
    return date(2026, 7, 1) + timedelta(day_offset)


def at(day_offset: int, hour: int = 0) -> datetime:
    return datetime.combine(day(day_offset), time()) + timedelta(hours=hour)


def utc_timestamp(day_offset: int, hour: float = 6) -> datetime:
    return datetime.combine(day(day_offset), time(), UTC) + timedelta(hours=hour)


def city(
    city_id: str, latitude: float = 50.0, longitude: float = 10.0, **overrides
) -> dict:
    defaults = {
        "city_name": city_id.title(),
        "timezone": "Europe/Berlin",
        "list_position": 1,
    }
    return {
        "city_id": city_id,
        "latitude": latitude,
        "longitude": longitude,
        **defaults,
        **overrides,
    }


def cities(*entries: str | dict) -> DataFrame:
    return table(
        schemas.LISTED_CITY, (city(c) if isinstance(c, str) else c for c in entries)
    )


def seed_cities(warehouse: Warehouse, *entries: str | dict) -> None:
    warehouse.seed.overwrite(cities(*entries))


def make_reading(city_id: str, hour: datetime, **overrides) -> dict:
    return {
        "partition_date": hour.date(),
        "city_id": city_id,
        "hour_ts_utc": hour,
        **DEFAULT_MEASUREMENTS,
        "latitude": 50.0,
        "longitude": 10.0,
        "ingested_at_utc": utc_timestamp(100),
        "source_url": "https://archive.invalid/",
        **overrides,
    }


def raw(records: Iterable[dict]) -> DataFrame:
    return table(schemas.RAW, records)


def stage_records(records: Iterable[dict]) -> DataFrame:
    """Stage raw records against a city list that contains all of their city IDs."""
    records = list(records)
    return stage_observations(
        raw(records), cities(*{record["city_id"] for record in records})
    )


def make_noon_series(
    city_id: str, temperatures: Iterable[float | None], **overrides
) -> list[dict]:
    """Build one noon reading per day, starting on the first day of the test history."""
    indexed = enumerate(temperatures)
    return [
        make_reading(city_id, at(i, 12), temperature_2m=value, **overrides)
        for i, value in indexed
    ]


def make_flag(
    location_id: str,
    hour: datetime,
    z_score: float = 4.0,
    variable: str = "temperature_c",
) -> dict:
    return {
        "location_id": location_id,
        "hour_ts_utc": hour,
        "variable": variable,
        "observed_value": 10 + z_score,
        "baseline_mean": 10.0,
        "baseline_std": 1.0,
        "comparable_obs_count": 30,
        "z_score": z_score,
    }


def flags(records: Iterable[dict]) -> DataFrame:
    return table(schemas.ANOMALY, records)


def snapshot_path(
    day_offset: int, version: int = 1, tag: str = "00000001", suffix: str = ""
) -> str:
    partition_dir = f"{day(day_offset):year=%Y/month=%m/day=%d}"
    return f"{partition_dir}/ingested_at=2026-10-{version:02}T06-00-00Z_run={tag}.parquet{suffix}"


def landed(rows_by_path: dict[str, list[dict]]) -> DataFrame:
    records = (
        {"snapshot_path": path, **row}
        for path, rows in rows_by_path.items()
        for row in rows
    )
    return table(schemas.LANDED, records)


def make_city_payload(partition_date: date, **hourly_overrides) -> dict:
    """Build the payload for one city in a valid API response."""
    hourly = {name: [value] * 24 for name, value in DEFAULT_MEASUREMENTS.items()}
    return {
        "latitude": 50.1,
        "longitude": 10.1,
        "hourly_units": {measure.raw_name: measure.unit for measure in MEASURES},
        "hourly": {
            "time": [f"{partition_date}T{hour:02}:00" for hour in range(24)],
            **hourly,
            **hourly_overrides,
        },
    }


class ResponseLogBuilder:
    """Builds a log of ingest runs and their API responses."""

    def __init__(self):
        self.run_records, self.response_records = [], []

    def run(
        self,
        run_id: str,
        partition_date: date,
        started_at: datetime = utc_timestamp(100),
    ) -> None:
        self.run_records.append(
            {
                "run_id": run_id,
                "partition_date": partition_date,
                "run_started_at": started_at,
            }
        )

    def respond(
        self, run_id: str, city_ids: list[str], body: object, **overrides
    ) -> int:
        """Log a response and return its ID. The body is JSON-encoded unless it is a str or None."""
        response_id = len(self.response_records)
        self.response_records.append(
            {
                "response_id": response_id,
                "run_id": run_id,
                "batch_id": 0,
                "attempt": 1,
                "city_ids": city_ids,
                "source_url": f"https://archive.invalid/{run_id}",
                "received_at": utc_timestamp(100),
                "status_code": 200,
                "body": (
                    body if body is None or isinstance(body, str) else json.dumps(body)
                ),
                **overrides,
            }
        )
        return response_id

    def good_run(
        self,
        run_id: str,
        partition_date: date,
        city_ids: list[str],
        started_at=utc_timestamp(100),
        **hourly_overrides,
    ) -> None:
        self.run(run_id, partition_date, started_at)
        self.respond(
            run_id,
            city_ids,
            [make_city_payload(partition_date, **hourly_overrides) for _ in city_ids],
        )

    @property
    def runs(self) -> DataFrame:
        return table(schemas.INGEST_RUN, self.run_records)

    @property
    def responses(self) -> DataFrame:
        return table(schemas.RESPONSE, self.response_records)
