"""Validate archive API JSON payloads and explode their parallel arrays into raw rows.

A valid body is an array with one object per requested city, in request order. Validation failures
are recorded as data instead of raised, so one bad response never fails a job and its failure
reason is preserved.
"""

from enum import IntEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    concat,
    expr,
    forall,
    format_string,
    get,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    lower,
    schema_of_variant,
    size,
    split,
    transform,
    try_variant_get,
    when,
)

from skyledger import schemas
from skyledger.days import HOURS_PER_DAY
from skyledger.functions.clock import parse_minute_timestamp
from skyledger.functions.numbers import PLAIN_DECIMAL_PATTERN
from skyledger.ingest.triage import (
    deduplicate_responses,
    json_string_or_null,
    with_outcome,
)
from skyledger.measures import MEASURES, RAW_NAMES, WEATHER_CODE
from skyledger.operators.reshape import with_computed_once


class PayloadRule(IntEnum):
    """Payload validation rules, in evaluation order. Rules 3 and up apply to each element."""

    IS_ARRAY = 1
    ONE_ELEMENT_PER_CITY = 2
    ELEMENT_IS_OBJECT = 3
    HAS_SECTIONS = 4
    UNITS_MATCH = 5
    HAS_24_TIMES = 6
    TIMES_COVER_THE_DAY = 7
    HAS_24_VALUES = 8
    COORDINATES_ARE_NUMERIC = 9
    VALUES_ARE_NUMERIC = 10


def _struct_fields_ddl(data_type: str) -> str:
    return ", ".join(f"{name} {data_type}" for name in RAW_NAMES)


# Casting to this schema yields null wherever the JSON structure doesn't match.
_ELEMENTS_SCHEMA = f"""array<struct<
    latitude variant,
    longitude variant,
    hourly_units struct<{_struct_fields_ddl("string")}>,
    hourly struct<time array<string>, {_struct_fields_ddl("variant")}>
>>"""

# Variant type names for JSON numbers and JSON null.
_NUMBER_TYPE = "BIGINT|DECIMAL|DOUBLE"
_NULL_TYPE = "VOID"


def _is_numeric(value: Column) -> Column:
    """Check whether a variant is a JSON number or a plain decimal string."""
    is_number = schema_of_variant(value).rlike(f"^(?:{_NUMBER_TYPE})")
    return is_number | json_string_or_null(value).rlike(rf"\A{PLAIN_DECIMAL_PATTERN}\z")


def _all_numeric_or_null(values: Column) -> Column:
    """Check that every element of a variant array is numeric or null.

    The array's schema covers the common case. Only mixed-type arrays need a per-element check.
    """
    has_numeric_schema = schema_of_variant(values).rlike(
        f"^ARRAY<(?:{_NUMBER_TYPE}|{_NULL_TYPE})"
    )
    return has_numeric_schema | forall(
        values.try_cast("array<variant>"),
        lambda value: value.isNull() | is_variant_null(value) | _is_numeric(value),
    )


def _has_one_value_per_hour(values: Column) -> Column:
    last_value, extra_value = (
        try_variant_get(values, f"$[{index}]", "variant")
        for index in (HOURS_PER_DAY - 1, HOURS_PER_DAY)
    )
    return last_value.isNotNull() & extra_value.isNull()


def _first_failed_rule(rules: dict[PayloadRule, Column]) -> Column:
    """Return the first rule whose condition is false or null, short-circuiting the rest."""
    return coalesce(
        *(when(~passed.eqNullSafe(True), rule.value) for rule, passed in rules.items())
    )


def _validate_element(element: Column, expected_times: Column) -> Column:
    hourly = element["hourly"]
    units = element["hourly_units"]
    times = hourly["time"]
    series = array(*(hourly[name] for name in RAW_NAMES))
    received_units = array(*(lower(units[name]) for name in RAW_NAMES))
    all_times_valid = forall(
        times, lambda time: parse_minute_timestamp(time).isNotNull()
    )
    return _first_failed_rule(
        {
            PayloadRule.ELEMENT_IS_OBJECT: element.isNotNull(),
            PayloadRule.HAS_SECTIONS: hourly.isNotNull() & units.isNotNull(),
            PayloadRule.UNITS_MATCH: received_units
            == lit([m.unit.lower() for m in MEASURES]),
            # Fast path: skip timestamp parsing when the times match the expected list.
            PayloadRule.HAS_24_TIMES: (times == expected_times)
            | ((size(times) == HOURS_PER_DAY) & all_times_valid),
            PayloadRule.TIMES_COVER_THE_DAY: times == expected_times,
            PayloadRule.HAS_24_VALUES: forall(series, _has_one_value_per_hour),
            PayloadRule.COORDINATES_ARE_NUMERIC: _is_numeric(element["latitude"])
            & _is_numeric(element["longitude"]),
            PayloadRule.VALUES_ARE_NUMERIC: forall(series, _all_numeric_or_null),
        }
    )


def with_validation_result(responses_df: DataFrame) -> DataFrame:
    """Classify and validate responses, which must include their run's ``partition_date``.

    Adds ``outcome`` and ``accepted``. For JSON bodies, also adds the parsed ``elements``, the first
    ``failed_rule`` and the ``failed_position`` of the failing element. Requires no shuffle.
    """
    is_json = col("outcome") == "json"
    elements = when(is_json, col("document").try_cast(_ELEMENTS_SCHEMA))
    parsed_df = with_computed_once(
        with_outcome(responses_df), "elements", elements
    ).drop("document")

    date_str = col("partition_date").cast("string")
    times_format = ",".join(f"%1$sT{hour:02}:00" for hour in range(HOURS_PER_DAY))
    parsed_df = with_computed_once(
        parsed_df, "_day_hours", split(format_string(times_format, date_str), ",")
    )

    body_failure = _first_failed_rule(
        {
            PayloadRule.IS_ARRAY: isnotnull("elements"),
            PayloadRule.ONE_ELEMENT_PER_CITY: size("elements") == size("city_ids"),
        }
    )
    element_failures = transform(
        "elements", lambda element: _validate_element(element, col("_day_hours"))
    )
    first_element_failure = get(array_compact("_faults"), 0)
    return (
        with_computed_once(
            parsed_df, "_faults", when(body_failure.isNull(), element_failures)
        )
        .withColumns(
            {
                "failed_rule": when(
                    is_json, coalesce(body_failure, first_element_failure)
                ),
                "failed_position": (
                    array_position("_faults", first_element_failure) - 1
                ).cast("int"),
            }
        )
        .withColumn("accepted", is_json & isnull("failed_rule"))
        .drop("_day_hours", "_faults")
    )


def rejection_reason() -> Column:
    """Return why a validated response was rejected: its outcome, or 'rule_N'."""
    rule_label = concat(lit("rule_"), col("failed_rule").cast("string"))
    return when(~col("accepted"), coalesce(rule_label, "outcome"))


def validate_payloads(responses_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Validate each JSON response of a known run, reporting the city whose element failed."""
    return (
        with_validation_result(responses_df.join(runs_df, "run_id"))
        .filter(col("outcome") == "json")
        .select(
            "response_id",
            "accepted",
            "failed_rule",
            "failed_position",
            get("city_ids", col("failed_position")).alias("failed_city_id"),
        )
        .distinct()
    )


def with_city_days(validated_df: DataFrame) -> DataFrame:
    """Replace ``elements`` with ``city_days``: one typed struct per city, or null if rejected.

    Elements are matched to the requested cities by position. The response coordinates refer to a
    grid cell, so they are never used to identify the city.
    """
    series_exprs = (
        f"try_cast(element.hourly.{name} AS array<double>) AS {name}"
        for name in RAW_NAMES
    )
    city_days = expr(
        f"""CASE WHEN accepted THEN zip_with(city_ids, elements, (city, element) -> struct(
            city AS city_id,
            try_cast(element.latitude AS double) AS latitude,
            try_cast(element.longitude AS double) AS longitude,
            {", ".join(series_exprs)}
        )) END"""
    )
    return with_computed_once(validated_df, "city_days", city_days).drop("elements")


def explode_hourly_rows(decoded_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``city_days`` into one raw row per city and hour, passing ``keep_cols`` through."""
    column_exprs = {
        "hour_ts_utc": "timestampadd(HOUR, hour, cast(partition_date AS timestamp_ntz))",
        "ingested_at_utc": "run_started_at",
        **{name: f"{name}[hour]" for name in RAW_NAMES},
        WEATHER_CODE: f"try_cast({WEATHER_CODE}[hour] AS int)",
    }
    return (
        decoded_df.selectExpr("*", "inline(city_days)")
        .selectExpr("*", f"explode(sequence(0, {HOURS_PER_DAY - 1})) AS hour")
        .selectExpr(
            *keep_cols,
            *(
                f"{column_exprs.get(name, name)} AS {name}"
                for name in schemas.RAW.names
            ),
        )
    )


def decode_payloads(responses_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Decode each accepted response of a known run into raw rows with its ``response_id``."""
    validated_df = with_validation_result(
        deduplicate_responses(responses_df).join(runs_df, "run_id")
    )
    return explode_hourly_rows(with_city_days(validated_df), "response_id")
