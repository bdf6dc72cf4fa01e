"""Classify stored HTTP responses as transient failures, permanent failures or JSON to validate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    get,
    lit,
    schema_of_variant,
    size,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from skyledger.operators.reshape import with_computed_once

# A request is sent once and retried up to three times.
MAX_ATTEMPTS = 4

HTTP_OK = 200
HTTP_THROTTLED = 429


def deduplicate_responses(responses_df: DataFrame) -> DataFrame:
    """Deduplicate the response log by ``response_id``."""
    return responses_df.dropDuplicates(["response_id"])


def is_transient_failure() -> Column:
    """Check for a retryable failure: no response, throttling or a server error."""
    status = col("status_code")
    return status.isNull() | (status == HTTP_THROTTLED) | (status >= 500)


def json_string_or_null(value: Column) -> Column:
    """Return the value if it is a JSON string, or null for any other JSON type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def with_outcome(responses_df: DataFrame) -> DataFrame:
    """Add the body parsed as a variant ``document``, and the response's ``outcome``.

    The outcome is ``retryable``, ``http_error``, ``not_json`` or ``json``.

    JSON objects may have duplicate keys, in which case the last value is used. Spark supports this
    only through a session config, which this function enables as a side effect.
    """
    responses_df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser ignores trailing content after the first value. Wrap the body in an array with its
    # own hash as a final sentinel to detect anything other than exactly one complete JSON value.
    sentinel = xxhash64("body").cast("string")
    wrapped_body = concat(lit("["), "body", lit(',"'), sentinel, lit('"]'))
    parts = when(
        ~is_transient_failure(), try_parse_json(wrapped_body).try_cast("array<variant>")
    )
    is_json = (size("_parts") == 2) & (get("_parts", 1).try_cast("string") == sentinel)
    outcome = (
        when(is_transient_failure(), "retryable")
        .when(col("status_code") != HTTP_OK, "http_error")
        .when(is_json, "json")
        .otherwise("not_json")
    )
    return (
        with_computed_once(responses_df, "_parts", parts)
        .withColumns({"document": when(is_json, get("_parts", 0)), "outcome": outcome})
        .drop("_parts")
    )


def triage_responses(responses_df: DataFrame) -> DataFrame:
    """Return each response's outcome, the API's error reason and whether a retry is allowed."""
    reason = json_string_or_null(try_variant_get("document", "$.reason", "variant"))
    # Deduplicate last to avoid shuffling response bodies.
    return (
        with_outcome(responses_df)
        .select(
            "response_id",
            "run_id",
            "status_code",
            "outcome",
            when(col("outcome") == "http_error", reason).alias("reason"),
            (is_transient_failure() & (col("attempt") < MAX_ATTEMPTS)).alias(
                "retry_allowed"
            ),
        )
        .distinct()
    )
