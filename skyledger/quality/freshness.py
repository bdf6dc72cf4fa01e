"""Data freshness checks. Loads are expected daily, so 36 hours without one triggers a warning."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    pmod,
    timestamp_seconds,
    unix_micros,
    when,
)

from skyledger.days import HISTORY_START, HOURS_PER_DAY
from skyledger.functions.clock import (
    EPOCH,
    MICROS_PER_HOUR,
    SECONDS_PER_HOUR,
    hours_between,
)

WARN_AFTER_HOURS = 36
FAIL_AFTER_HOURS = 48


def with_freshness(loads_df: DataFrame, as_of: Column) -> DataFrame:
    """Add ``age_hours`` and ``status`` columns based on ``last_load``. A null ``last_load`` fails."""
    age_hours = hours_between("last_load", as_of)
    status = when(age_hours < WARN_AFTER_HOURS, "pass").when(
        age_hours < FAIL_AFTER_HOURS, "warn"
    )
    return loads_df.withColumns(
        {"age_hours": age_hours, "status": status.otherwise("fail")}
    )


def compute_freshness_history(
    raw_df: DataFrame, today: date, start: date = HISTORY_START
) -> DataFrame:
    """Return the raw table's freshness at each whole UTC hour, up to 00:00 on ``today``."""
    first_hour, last_hour = (
        HOURS_PER_DAY * (day - EPOCH).days for day in (start, today)
    )
    # Round each load up to the hour it first becomes visible, so only one row per hour is shuffled.
    ingested_micros = unix_micros("ingested_at_utc")
    next_hour = (
        ingested_micros + pmod(-ingested_micros, lit(MICROS_PER_HOUR))
    ) / MICROS_PER_HOUR
    loads_df = raw_df.groupBy(
        greatest(next_hour.cast("long"), lit(first_hour)).alias("hour")
    ).agg(F.max("ingested_at_utc").alias("load"))
    hour_spine_df = raw_df.sparkSession.range(
        first_hour, last_hour + 1, numPartitions=1
    ).toDF("hour")
    # An unpartitioned window is safe here because there is only one row per hour in the range.
    history_df = hour_spine_df.join(loads_df, "hour", "left").select(
        timestamp_seconds(col("hour") * SECONDS_PER_HOUR).alias("as_of"),
        F.max("load").over(Window.orderBy("hour")).alias("last_load"),
    )
    return with_freshness(history_df, col("as_of"))
