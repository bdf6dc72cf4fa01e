"""Clean and deduplicate raw observations into one typed row per location and hour."""

from collections.abc import Collection, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, to_date

from skyledger.functions.clock import is_in_days, midnight
from skyledger.functions.geo import daylight_sql
from skyledger.functions.numbers import finite_or_null_sql
from skyledger.measures import MEASURES
from skyledger.operators.ranking import first_per_key
from skyledger.operators.repeats import deduplicate_hours
from skyledger.operators.skew import broadcast_if_small
from skyledger.schemas import FACT, RAW_KEY

# Deduplication sorts by these raw columns, descending, to pick the latest version of each hour.
_RECENCY_COLUMNS = ("ingested_at_utc", "partition_date")

# Compute daylight from the requested city coordinates. A raw row's own coordinates only identify
# the grid cell that supplied the data.
_CITY_COLUMNS = ("city_id", "latitude AS city_latitude", "longitude AS city_longitude")
_DERIVED_COLUMNS = {
    "location_id": "city_id",
    "date_utc": "to_date(hour_ts_utc)",
    "is_day": daylight_sql("city_latitude", "city_longitude", "hour_ts_utc"),
    **{measure.name: finite_or_null_sql(measure.raw_name) for measure in MEASURES},
}
_STAGED_COLUMNS = [
    f"{_DERIVED_COLUMNS.get(name, name)} AS {name}" for name in FACT.names
]


def stage_observations(
    raw_df: DataFrame,
    cities_df: DataFrame,
    extra_cols: Sequence[str] = (),
    in_place: bool = False,
) -> DataFrame:
    """Return the latest raw row per listed city and hour, with staged column names and ``is_day``.

    The latest row is kept in full, so its nulls are never filled from older versions. NaN and
    infinite values become null; out-of-range values are left for the data quality checks.
    ``extra_cols`` lists additional raw columns to pass through.

    Deduplication runs before the join, so a frequently polled city does not skew the join or any
    downstream stage.

    ``in_place`` returns the same rows but shuffles only the hours with duplicates, at the cost of
    scanning ``raw_df`` three times. Other rows keep their order, which suits writes partitioned
    by day.
    """
    order_by = [desc(name) for name in _RECENCY_COLUMNS]
    coords_df = cities_df.selectExpr(*_CITY_COLUMNS)
    if in_place:
        latest_df = deduplicate_hours(raw_df, RAW_KEY, order_by)
        coords_df = broadcast_if_small(coords_df)
    else:
        latest_df = first_per_key(raw_df, RAW_KEY, order_by)
    return latest_df.join(coords_df, "city_id").selectExpr(
        *_STAGED_COLUMNS, *extra_cols
    )


def build_staging_sql(
    raw_table: str, cities_table: str, broadcast_cities: bool = False
) -> str:
    """Build the SQL equivalent of ``stage_observations``, for use as a Spark catalog view."""
    hint = "/*+ BROADCAST(places) */" if broadcast_cities else ""
    order_by = ", ".join(f"{name} DESC" for name in _RECENCY_COLUMNS)
    rank_sql = (
        f"row_number() OVER (PARTITION BY {', '.join(RAW_KEY)} ORDER BY {order_by})"
    )
    return f"""
        SELECT {hint} {", ".join(_STAGED_COLUMNS)}
        FROM (SELECT *, {rank_sql} AS recency FROM {raw_table}) AS versions
        JOIN (SELECT {", ".join(_CITY_COLUMNS)} FROM {cities_table}) AS places USING (city_id)
        WHERE recency = 1"""


def filter_by_date_range(
    raw_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Filter raw rows to an inclusive date range by event time, regardless of partition date.

    All versions of an hour are kept or dropped together, so this is safe to apply before staging.
    """
    hour_ts = col("hour_ts_utc")
    return raw_df.filter(
        (hour_ts >= midnight(start_date))
        & (hour_ts < midnight(end_date + timedelta(1)))
    )


def filter_by_dates(raw_df: DataFrame, dates: Collection[date]) -> DataFrame:
    """Like ``filter_by_date_range``, but for an arbitrary set of dates."""
    return raw_df.filter(is_in_days("date(hour_ts_utc)", dates))


def hour_dates(raw_df: DataFrame) -> set[date]:
    """Collect the distinct dates of ``hour_ts_utc``."""
    return {
        day for (day,) in raw_df.select(to_date("hour_ts_utc")).distinct().collect()
    }
