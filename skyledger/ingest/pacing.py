"""Archive API rate limits and request scheduling within those limits."""

import math
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, timestamp_seconds, when

from skyledger.functions.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR


class CallLimit(NamedTuple):
    seconds: int
    calls: int


# The archive's rate limits per fixed, UTC-aligned window, shortest window first.
CALL_LIMITS = {
    "minute": CallLimit(60, 600),
    "hour": CallLimit(SECONDS_PER_HOUR, 5000),
    "day": CallLimit(SECONDS_PER_DAY, 10000),
}


def earliest_send_time(call_index: Column, start_time: datetime) -> Column:
    """Return the earliest whole minute to send a call, counting calls from 0 at ``start_time``."""
    if start_time.tzinfo is None:
        raise ValueError(f"the moment {start_time} needs a time zone")
    limits = list(CALL_LIMITS.values())
    cursor = math.ceil(start_time.timestamp() / 60) * 60
    send_time = lit(cursor)
    calls_sent = 0
    inner_limit = limits[0]
    for depth, limit in enumerate(limits, start=1):
        # Fill the remainder of this limit's first window, then overflow into full windows.
        window_end = (
            cursor - (depth > 1)
        ) // limit.seconds * limit.seconds + limit.seconds
        calls_sent = min(
            limit.calls,
            calls_sent
            + (window_end - cursor) // inner_limit.seconds * inner_limit.calls,
        )
        overflow_time = window_end + _call_offset_seconds(
            call_index - calls_sent, limits[:depth]
        )
        send_time = when(call_index >= calls_sent, overflow_time).otherwise(send_time)
        cursor = window_end
        inner_limit = limit
    return timestamp_seconds(send_time)


def _call_offset_seconds(call_index: Column, limits: list[CallLimit]) -> Column:
    offset = lit(0)
    for window_seconds, max_calls in reversed(limits):
        offset = offset + floor(call_index / max_calls) * window_seconds
        call_index = call_index % max_calls
    return offset
