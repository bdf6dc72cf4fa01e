"""Date and time expressions that are independent of the session time zone.

Observation times are UTC wall-clock timestamps (``timestamp_ntz``); ingestion times are instants
(``timestamp``).
"""

import zoneinfo
from collections.abc import Iterable
from datetime import date, datetime
from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    ceil,
    coalesce,
    convert_timezone,
    date_add,
    date_from_unix_date,
    date_sub,
    expr,
    floor,
    lit,
    pmod,
    split,
    substring,
    timestamp_add,
    timestamp_seconds,
    unix_micros,
    weekday,
    when,
)

from skyledger.functions import ColumnLike, as_column
from skyledger.functions.labels import map_lookup

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
MICROS_PER_HOUR = SECONDS_PER_HOUR * 10**6
EPOCH = date(1970, 1, 1)

# IANA time zone names that Java omits, mapped to their canonical zones.
_TIMEZONE_ALIASES = {
    "EST": "America/Panama",
    "GMT+0": "Etc/GMT",
    "GMT-0": "Etc/GMT",
    "HST": "Pacific/Honolulu",
    "MST": "America/Phoenix",
    "ROC": "Asia/Taipei",
}


def midnight(day: Column | date) -> Column:
    """Return the start of a day as a ``timestamp_ntz``."""
    return lit(day).cast("timestamp_ntz")


def epoch_seconds(wall_clock: ColumnLike) -> Column:
    """Convert a ``timestamp_ntz`` to seconds since the Unix epoch."""
    return (as_column(wall_clock) - midnight(EPOCH)).cast("long")


def epoch_hours(wall_clock: ColumnLike) -> Column:
    """Convert a ``timestamp_ntz`` to whole hours since the Unix epoch."""
    return floor(epoch_seconds(wall_clock) / SECONDS_PER_HOUR)


def from_epoch_hours(hours: ColumnLike) -> Column:
    """Convert hours since the Unix epoch to a ``timestamp_ntz``."""
    return timestamp_add("HOUR", hours, midnight(EPOCH))


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal. Rejects naive datetimes, which would use the system time zone."""
    if timestamp.tzinfo is None:
        raise ValueError(f"the moment {timestamp} needs a time zone")
    return lit(timestamp)


def utc_date(instant: ColumnLike) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def floor_timestamp(instant: ColumnLike, window_seconds: Column | int) -> Column:
    """Round a timestamp down to the start of its UTC-aligned window of ``window_seconds``."""
    unix_seconds = F.unix_seconds(instant)
    return timestamp_seconds(unix_seconds - pmod(unix_seconds, lit(window_seconds)))


def hours_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the fractional number of hours between two timestamps."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_HOUR


def is_in_days(day: str, days: Iterable[date]) -> Column:
    """Check whether a date column or SQL date expression is in ``days``."""
    date_literals = ", ".join(f"DATE '{d.isoformat()}'" for d in sorted(days))
    return expr(f"{day} IN ({date_literals})" if date_literals else "FALSE")


def week_start(day: ColumnLike) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(day, weekday(day))


def parse_date(text: ColumnLike) -> Column:
    """Parse a strict YYYY-MM-DD date, returning null for malformed or invalid input."""
    text = as_column(text)
    return when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def parse_minute_timestamp(text: ColumnLike) -> Column:
    """Parse a strict YYYY-MM-DDTHH:MM string as a ``timestamp_ntz``, returning null if invalid."""
    text = as_column(text)
    is_well_formed = text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d\z")
    return when(is_well_formed, text.try_cast("timestamp_ntz"))


@cache
def _zone_names() -> str:
    """Return the comma-separated IANA zone names supported by the JVM, which runs conversions."""
    java = SparkSession.active()._jvm.java
    jvm_zones = java.lang.String.join(
        ",", java.time.ZoneId.getAvailableZoneIds()
    ).split(",")
    return ",".join(sorted(zoneinfo.available_timezones().intersection(jvm_zones)))


def known_zone(zone: ColumnLike) -> Column:
    """Resolve an exact IANA zone name to a JVM-supported zone, or null if it is not recognized.

    This scans the list of zones, so apply it to locations before joining them to hourly rows.
    """
    zone = coalesce(map_lookup(_TIMEZONE_ALIASES, zone), zone)
    return when(array_contains(split(lit(_zone_names()), ","), zone), zone)


def to_local_time(utc_timestamp: ColumnLike, zone: ColumnLike) -> Column:
    """Convert a UTC ``timestamp_ntz`` to local time in a ``known_zone``; null for a null zone."""
    return convert_timezone(lit("UTC"), as_column(zone), utc_timestamp)


def hours_in_local_day(day: ColumnLike, zone: ColumnLike) -> Column:
    """Count the whole UTC hours on a local date: 24, except on offset changes such as DST."""

    def first_epoch_hour(local_day: Column) -> Column:
        start_utc = convert_timezone(as_column(zone), lit("UTC"), midnight(local_day))
        return ceil(epoch_seconds(start_utc) / SECONDS_PER_HOUR)

    return (first_epoch_hour(date_add(day, 1)) - first_epoch_hour(as_column(day))).cast(
        "int"
    )


def format_minute(wall_clock: ColumnLike) -> Column:
    """Format a ``timestamp_ntz`` as 'YYYY-MM-DD HH:MM'."""
    return substring(as_column(wall_clock).cast("string"), 1, 16)


def time_text(wall_clock: ColumnLike) -> Column:
    """Format a ``timestamp_ntz`` as 'HH:MM'."""
    return substring(as_column(wall_clock).cast("string"), 12, 5)


def format_month(day: ColumnLike) -> Column:
    """Format a date as 'YYYY-MM'."""
    return substring(as_column(day).cast("string"), 1, 7)
