"""Schema definitions for the input and warehouse tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from skyledger.measures import RAW_NAMES, STAGED_NAMES, WEATHER_CODE

BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()
TIMESTAMP_NTZ = TimestampNTZType()


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by nullable ``columns``."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def _measure_fields(names: tuple[str, ...]) -> dict[str, DataType]:
    return {name: INT if name == WEATHER_CODE else DOUBLE for name in names}


_CITY_ATTRIBUTES = schema(
    city_name=STRING,
    country=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    timezone=STRING,
    climate_zone=STRING,
)
CITY = schema(schema(city_id=STRING), _CITY_ATTRIBUTES)
LISTED_CITY = schema(CITY, list_position=LONG)
CITY_FILE = schema(file_id=LONG, submitted_at=TIMESTAMP, content=STRING)
CITY_UPDATE = schema(CITY, file_id=LONG, submitted_at=TIMESTAMP, record_no=INT)

INGEST_RUN = schema(
    run_id=STRING, partition_date=DATE, run_started_at=TIMESTAMP, launched_by=STRING
)
RESPONSE = schema(
    response_id=LONG,
    run_id=STRING,
    batch_id=LONG,
    attempt=INT,
    city_ids=ArrayType(STRING),
    source_url=STRING,
    received_at=TIMESTAMP,
    status_code=INT,
    body=STRING,
)

RAW = schema(
    partition_date=DATE,
    city_id=STRING,
    hour_ts_utc=TIMESTAMP_NTZ,
    **_measure_fields(RAW_NAMES),
    latitude=DOUBLE,
    longitude=DOUBLE,
    ingested_at_utc=TIMESTAMP,
    source_url=STRING,
)
LANDED = schema(schema(snapshot_path=STRING), RAW)

REPORT_REQUEST = schema(
    request_id=LONG,
    requested_at=TIMESTAMP,
    page=STRING,
    location_id=STRING,
    report_date=STRING,
    variable=STRING,
    date_from=STRING,
    date_to=STRING,
    z_sign=STRING,
    report_month=STRING,
)

DIM_LOCATION = schema(schema(location_id=STRING), _CITY_ATTRIBUTES)
DIM_DATE = schema(
    date_day=DATE,
    year=INT,
    quarter=INT,
    month=INT,
    month_name=STRING,
    day=INT,
    day_of_week=INT,
    day_name=STRING,
    week_of_year=INT,
    is_weekend=BOOLEAN,
)
FACT = schema(
    location_id=STRING,
    hour_ts_utc=TIMESTAMP_NTZ,
    date_utc=DATE,
    is_day=BOOLEAN,
    **_measure_fields(STAGED_NAMES),
    ingested_at_utc=TIMESTAMP,
)
ANOMALY = schema(
    location_id=STRING,
    hour_ts_utc=TIMESTAMP_NTZ,
    variable=STRING,
    observed_value=DOUBLE,
    baseline_mean=DOUBLE,
    baseline_std=DOUBLE,
    comparable_obs_count=LONG,
    z_score=DOUBLE,
)
SUMMARY = schema(
    location_id=STRING,
    date_utc=DATE,
    temp_c_min=DOUBLE,
    temp_c_max=DOUBLE,
    temp_c_avg=DOUBLE,
    apparent_c_avg=DOUBLE,
    precipitation_mm_sum=DOUBLE,
    wind_kmh_avg=DOUBLE,
    wind_kmh_max=DOUBLE,
    dominant_wind_direction_deg=DOUBLE,
    pressure_msl_hpa_min=DOUBLE,
    pressure_msl_hpa_avg=DOUBLE,
    pressure_msl_hpa_max=DOUBLE,
    humidity_pct_min=DOUBLE,
    humidity_pct_avg=DOUBLE,
    humidity_pct_max=DOUBLE,
    cloud_cover_pct_avg=DOUBLE,
    dominant_weather_code=INT,
    hours_observed=LONG,
    anomaly_count=LONG,
)

REJECTED_CITY_FILE = schema(file_id=LONG, submitted_at=TIMESTAMP, reason=STRING)
RUN_REPORT = schema(
    run_id=STRING,
    partition_date=DATE,
    status=STRING,
    requests=LONG,
    rows_landed=LONG,
    null_counts=ArrayType(LONG),
    snapshot_path=STRING,
)
REJECTED_RESPONSE = schema(
    response_id=LONG, run_id=STRING, partition_date=DATE, reason=STRING, body=STRING
)
REJECTED_SNAPSHOT = schema(partition_date=DATE, snapshot_path=STRING, check_name=STRING)
CHECK_RESULT = schema(
    model=STRING, check_name=STRING, rows_checked=LONG, violations=LONG, passed=BOOLEAN
)
GATE_VIOLATION = schema(
    date_utc=DATE,
    check_name=STRING,
    location_id=STRING,
    hour_ts_utc=TIMESTAMP_NTZ,
    detail=STRING,
)

RAW_KEY = ["city_id", "hour_ts_utc"]
SNAPSHOT_KEY = ["partition_date", "snapshot_path"]
HOUR_KEY = ["location_id", "hour_ts_utc"]
FLAG_KEY = ["location_id", "hour_ts_utc", "variable"]
DAY_KEY = ["location_id", "date_utc"]
