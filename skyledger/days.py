"""Date range helpers. Data is fetched, partitioned and reprocessed by UTC day."""

from collections.abc import Iterable
from datetime import date, timedelta

HOURS_PER_DAY = 24

# The first day that the warehouse covers.
HISTORY_START = date(2026, 7, 1)

# The archive revises a day's data for about a week, so each day is fetched by this many daily runs.
RECONCILIATION_DAYS = 8

# Jobs take the run date as a parameter so they are reproducible. Named queries default to this one.
DEFAULT_TODAY = date(2026, 9, 14)


def day_range(start_date: date, end_date: date) -> list[date]:
    """Return every day from ``start_date`` to ``end_date`` inclusive, or none if reversed."""
    return [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def history_days(today: date) -> list[date]:
    """Return every day that should have been loaded by ``today``."""
    return day_range(HISTORY_START, today - timedelta(1))


def trailing_days(today: date, num_days: int) -> list[date]:
    """Return the ``num_days`` days ending yesterday, excluding any before ``HISTORY_START``."""
    if num_days < 1:
        raise ValueError(f"the number of days must be at least 1, got {num_days}")
    return day_range(
        max(HISTORY_START, today - timedelta(num_days)), today - timedelta(1)
    )


def expand_days(days: Iterable[date], before: int = 0, after: int = 0) -> set[date]:
    """Return the given days plus those up to ``before`` days earlier and ``after`` days later."""
    return {
        day + timedelta(offset) for day in days for offset in range(-before, after + 1)
    }
