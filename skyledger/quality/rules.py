"""Weather-specific data quality rules that report violations with actionable detail."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, greatest, isnotnull, lit, when

from skyledger.functions.numbers import TOLERANCE
from skyledger.measures import (
    STAGED_NAMES,
    VALID_RANGES,
    VALID_WEATHER_CODES,
    WEATHER_CODE,
)
from skyledger.operators.checks import ROW_COUNT_COLUMN, accepted, in_range
from skyledger.operators.reshape import names_matching, stack
from skyledger.schemas import DAY_KEY, HOUR_KEY

# Allows one null in a 24-hour day, but not two.
MAX_NULL_RATE = 0.05
_NULL_RATE_MEASURES = sorted(set(STAGED_NAMES) - {WEATHER_CODE})

# Pairs of summary columns where the first must not exceed the second.
ORDERING_RULES = {
    "temperature": ("temp_c_min", "temp_c_max"),
    "pressure": ("pressure_msl_hpa_min", "pressure_msl_hpa_max"),
    "humidity": ("humidity_pct_min", "humidity_pct_max"),
    "wind": ("wind_kmh_avg", "wind_kmh_max"),
}


def null_if_out_of_range(measure: str) -> Column:
    """Replace values outside a staged measure's physical range with null."""
    return when(~in_range(measure, *VALID_RANGES[measure]).broken, col(measure))


def find_invalid_values(hours: DataFrame) -> DataFrame:
    """Return one row per invalid staged value: ``too_low``, ``too_high`` or ``not_accepted``."""
    problems = {
        name: when(col(name) < low, "too_low").when(col(name) > lit(high), "too_high")
        for name, (low, high) in VALID_RANGES.items()
    }
    is_unknown_code = accepted(WEATHER_CODE, VALID_WEATHER_CODES).broken
    problems[WEATHER_CODE] = when(is_unknown_code, "not_accepted")
    violation_columns = {
        name: {"observed_value": col(name).cast("double"), "problem": problem}
        for name, problem in problems.items()
    }
    return (
        hours.filter(coalesce(*problems.values()).isNotNull())
        .select(*HOUR_KEY, stack("column_name", violation_columns))
        .filter(isnotnull("problem"))
    )


def non_null_counts() -> list[Column]:
    """Return the non-null count aggregates for ``sparse_days``, aliased by measure name."""
    return [count(name).alias(name) for name in _NULL_RATE_MEASURES]


def sparse_days(
    hours: DataFrame, max_rate: float = MAX_NULL_RATE, tallies: DataFrame | None = None
) -> DataFrame:
    """Return location-days where a measure's null rate exceeds ``max_rate``.

    The weather code is excluded. If ``tallies`` provides precomputed row counts and
    ``non_null_counts`` per location-day, ``hours`` is not read.
    """
    if tallies is None:
        tallies = hours.groupBy(DAY_KEY).agg(
            count("*").alias(ROW_COUNT_COLUMN), *non_null_counts()
        )
    row_count = col(ROW_COUNT_COLUMN)
    null_rates = {
        name: (row_count - col(name)) / row_count for name in _NULL_RATE_MEASURES
    }
    failing_columns = names_matching(
        {name: rate > max_rate for name, rate in null_rates.items()}
    )
    return tallies.select(
        *DAY_KEY,
        row_count.alias("hours_observed"),
        failing_columns.alias("failing_columns"),
        greatest(*null_rates.values()).alias("worst_null_rate"),
    ).filter(col("worst_null_rate") > max_rate)


def exceeds_with_tolerance(first: str, second: str) -> Column:
    """Check whether ``first`` exceeds ``second`` by more than the floating-point tolerance.

    Rounding error can put the mean of equal values slightly above their maximum.
    """
    return col(first) - col(second) > TOLERANCE


def find_ordering_violations(summary: DataFrame) -> DataFrame:
    """Return one row per summary row and violated ``ORDERING_RULES`` entry, with both values."""
    pairs = {
        rule: {"first_value": col(first), "second_value": col(second)}
        for rule, (first, second) in ORDERING_RULES.items()
    }
    stacked = summary.select(*DAY_KEY, stack("rule_name", pairs))
    return stacked.filter(exceeds_with_tolerance("first_value", "second_value"))


def find_orphan_flags(flags: DataFrame, hours: DataFrame) -> DataFrame:
    """Return anomaly flags with no matching hour in the fact table."""
    return flags.join(hours, HOUR_KEY, "left_anti").select(
        *HOUR_KEY, "variable", "z_score"
    )
