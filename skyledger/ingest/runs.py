"""Determine ingestion run status. A run fetches one day in several requests, all-or-nothing."""

from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    bool_and,
    coalesce,
    col,
    count,
    desc,
    lit,
    when,
)

from skyledger.days import HOURS_PER_DAY
from skyledger.ingest.payloads import (
    explode_hourly_rows,
    rejection_reason,
    with_city_days,
    with_validation_result,
)
from skyledger.ingest.triage import MAX_ATTEMPTS, is_transient_failure
from skyledger.measures import RAW_NAMES
from skyledger.operators.ranking import first_per_key
from skyledger.operators.reshape import null_counts
from skyledger.quality.raw import day_check_conditions, hour_span_aggregates
from skyledger.sources.landing import run_snapshot_path


class RunStatus(StrEnum):
    NO_RESPONSE = "no_response"
    INVALID = "invalid"
    EXHAUSTED = "exhausted"
    BLOCKED = "blocked"
    PUBLISHED = "published"
    # The run was already written to the landing zone with a different row count.
    REFUSED = "refused"


def resolve_request_responses(responses_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return one row per request of the given runs, with its final response validated and decoded.

    The final response is the first one within the retry limit that isn't a transient failure.
    Accepted responses populate ``city_days``; rejected ones populate ``reason`` and ``body``.
    ``answered`` is false for requests with no final response.
    """
    is_answered = ~is_transient_failure() & (col("attempt") <= MAX_ATTEMPTS)
    candidates_df = responses_df.join(runs_df, "run_id").withColumns(
        {"answered": is_answered, "body": when(is_answered, col("body"))}
    )
    order_by = [desc("answered"), "attempt", "response_id"]
    validated_df = with_validation_result(
        first_per_key(candidates_df, ["run_id", "batch_id"], order_by)
    )
    is_rejected = col("answered") & ~col("accepted")
    return with_city_days(validated_df).select(
        "run_id",
        "partition_date",
        "run_started_at",
        "response_id",
        "source_url",
        "answered",
        "city_days",
        when(is_rejected, rejection_reason()).alias("reason"),
        when(is_rejected, col("body")).alias("body"),
    )


def build_run_report(
    requests_df: DataFrame, runs_df: DataFrame, city_count: int
) -> DataFrame:
    """Report each run's status, plus the row count, null counts and snapshot path of landed runs.

    A run is invalid if any response was rejected, or exhausted if any request went unanswered. Any
    other run that sent requests is written to the landing zone, but is blocked from the raw table
    unless its day passes the completeness checks.
    """
    request_stats_df = requests_df.groupBy("run_id").agg(
        count("*").alias("requests"),
        count("reason").alias("rejected"),
        bool_and("answered").alias("all_answered"),
    )
    row_stats_df = (
        explode_hourly_rows(requests_df, "run_id")
        .groupBy("run_id")
        .agg(*hour_span_aggregates(), null_counts(RAW_NAMES).alias("null_counts"))
    )
    checks = day_check_conditions(lit(HOURS_PER_DAY * city_count))
    status = (
        when(col("requests") == 0, RunStatus.NO_RESPONSE.value)
        .when(col("rejected") > 0, RunStatus.INVALID.value)
        .when(~col("all_answered"), RunStatus.EXHAUSTED.value)
        .when(checks["row_count_ok"] & checks["bounds_ok"], RunStatus.PUBLISHED.value)
        .otherwise(RunStatus.BLOCKED.value)
    )
    is_landed = col("status").isin(RunStatus.BLOCKED.value, RunStatus.PUBLISHED.value)
    zero_null_counts = array_repeat(lit(0).cast("long"), len(RAW_NAMES))
    return (
        runs_df.join(request_stats_df, "run_id", "left")
        .join(row_stats_df, "run_id", "left")
        .fillna(0, ["requests", "row_count"])
        .withColumn("status", status)
        .select(
            "run_id",
            "partition_date",
            "status",
            "requests",
            when(is_landed, col("row_count")).otherwise(0).alias("rows_landed"),
            when(is_landed, coalesce("null_counts", zero_null_counts)).alias(
                "null_counts"
            ),
            when(is_landed, run_snapshot_path()).alias("snapshot_path"),
        )
    )
