"""Streaming jobs that route archive API responses and track rate limit usage."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit, when

from skyledger import schemas
from skyledger.functions.clock import floor_timestamp, is_in_days, utc_date
from skyledger.ingest.pacing import CALL_LIMITS
from skyledger.ingest.payloads import (
    explode_hourly_rows,
    rejection_reason,
    with_city_days,
    with_validation_result,
)
from skyledger.ingest.triage import (
    HTTP_THROTTLED,
    MAX_ATTEMPTS,
    deduplicate_responses,
    is_transient_failure,
)
from skyledger.operators.reshape import stack
from skyledger.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    TIMESTAMP,
    INT,
    LONG,
    STRING,
    schema,
)
from skyledger.session import run_concurrently, materialized
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.feeds import run_available_now

_ROUTE_SCHEMA = schema(
    response_id=LONG, received_on=DATE, destination=STRING, reason=STRING
)
_DECODED_SCHEMA = schema(schema(response_id=LONG), schemas.RAW)
_QUARANTINE_SCHEMA = schema(schemas.RESPONSE, reason=STRING)
_CALL_SCHEMA = schema(
    response_id=LONG, received_on=DATE, received_at=TIMESTAMP, status_code=INT
)
_WINDOW_SCHEMA = schema(
    received_on=DATE,
    period=STRING,
    window_start=TIMESTAMP,
    calls=LONG,
    throttled=LONG,
    transient_failures=LONG,
    budget_used=DOUBLE,
    over_limit=BOOLEAN,
)


def _received_days(responses_df: DataFrame) -> list[date]:
    return [
        day
        for (day,) in responses_df.select(utc_date("received_at")).distinct().collect()
    ]


class ResponseRouter:
    """Routes each response exactly once to ``decoded``, the ``retry`` queue or ``quarantine``.

    Each response is validated independently of its run's outcome. Duplicates have the same
    ``received_at``, so a micro-batch is deduplicated only against the routes for its own days.
    """

    def __init__(self, warehouse: Warehouse, runs_df: DataFrame):
        self.warehouse = warehouse
        self.runs = runs_df
        self.routes = warehouse.batch_log(
            "ops/response_routes", _ROUTE_SCHEMA, "received_on"
        )
        self.decoded = warehouse.batch_log(
            "raw/decoded_responses", _DECODED_SCHEMA, "partition_date"
        )
        self.retry_queue = warehouse.batch_log("ops/retry_queue", schemas.RESPONSE)
        self.quarantine = warehouse.batch_log("ops/quarantine", _QUARANTINE_SCHEMA)

    def run(self, response_stream: DataFrame) -> None:
        run_available_now(
            response_stream, self.handle, self.warehouse.checkpoint("responses")
        )

    def handle(self, batch_df: DataFrame, batch_no: int) -> None:
        routes_df = self.routes.read_before(batch_no)
        processed_df = routes_df.filter(
            is_in_days("received_on", _received_days(batch_df))
        )
        new_df = deduplicate_responses(batch_df).join(
            processed_df, "response_id", "left_anti"
        )
        with materialized(self._route(new_df)) as routed_df:
            self._store(routed_df, batch_no)

    def report(self) -> DataFrame:
        """Return each response's destination, reason and number of decoded rows written."""
        row_counts_df = (
            self.decoded.read()
            .groupBy("response_id")
            .agg(count("*").alias("rows_written"))
        )
        routes_df = self.routes.read().select("response_id", "destination", "reason")
        return routes_df.join(row_counts_df, "response_id", "left").fillna(
            0, ["rows_written"]
        )

    def _store(self, routed_df: DataFrame, batch_no: int) -> None:
        def filter_by_destination(destination: str) -> DataFrame:
            return routed_df.filter(col("destination") == destination)

        outputs = {
            self.routes: routed_df,
            self.decoded: explode_hourly_rows(
                filter_by_destination("decoded"), "response_id"
            ),
            self.retry_queue: filter_by_destination("retry"),
            self.quarantine: filter_by_destination("quarantine"),
        }
        run_concurrently(
            routed_df.sparkSession,
            *(
                partial(sink.write, df.select(sink.schema.names), batch_no)
                for sink, df in outputs.items()
            ),
        )

    def _route(self, responses_df: DataFrame) -> DataFrame:
        validated_df = with_city_days(
            with_validation_result(responses_df.join(self.runs, "run_id", "left"))
        )
        exhausted_reason = when(col("attempt") >= MAX_ATTEMPTS, "exhausted")
        reason = (
            when(isnull("partition_date"), "unknown_run")
            .when(is_transient_failure(), exhausted_reason)
            .otherwise(rejection_reason())
        )
        destination = (
            when(isnotnull("reason"), "quarantine")
            .when(is_transient_failure(), "retry")
            .otherwise("decoded")
        )
        return validated_df.withColumn("reason", reason).withColumns(
            {
                "destination": destination,
                "received_on": utc_date("received_at"),
                "body": when(destination != "decoded", col("body")),
            }
        )


class CallBudget:
    """Counts calls per minute, hour and day against the archive API's rate limits.

    Calls are upserted by response ID, so a duplicate is counted once however late it arrives. No
    window spans more than one day, so only the days in a micro-batch are recomputed.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.calls = warehouse.day_table("ops/calls", _CALL_SCHEMA, "received_on")
        self.windows = warehouse.day_table(
            "ops/call_windows", _WINDOW_SCHEMA, "received_on"
        )

    def run(self, response_stream: DataFrame) -> None:
        calls_df = response_stream.withColumn("received_on", utc_date("received_at"))
        run_available_now(
            calls_df.select(_CALL_SCHEMA.names),
            self.handle,
            self.warehouse.checkpoint("call_budget"),
        )

    def handle(self, batch_df: DataFrame, batch_no: int) -> None:
        days = _received_days(batch_df)
        self.calls.upsert(deduplicate_responses(batch_df), ["response_id"], days)
        self.windows.replace_days(count_calls(self.calls.read_days(days)), days)

    def report(self) -> DataFrame:
        return self.windows.read_if_present().drop("received_on")


def count_calls(calls_df: DataFrame) -> DataFrame:
    """Return call counts and rate limit utilization per period and non-empty tumbling window."""
    windows = {
        period: {
            "window_start": floor_timestamp("received_at", seconds),
            "limit": lit(limit),
        }
        for period, (seconds, limit) in CALL_LIMITS.items()
    }
    call_count = count("*")
    return (
        calls_df.select("received_on", "status_code", stack("period", windows))
        .groupBy("received_on", "period", "window_start", "limit")
        .agg(
            call_count.alias("calls"),
            count_if(col("status_code") == HTTP_THROTTLED).alias("throttled"),
            count_if(is_transient_failure()).alias("transient_failures"),
            (call_count / col("limit")).alias("budget_used"),
            (call_count > col("limit")).alias("over_limit"),
        )
        .drop("limit")
    )
