"""Serve a log of page requests in batch from the warehouse, with one row per report line."""

from datetime import UTC, date, datetime, time
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    lit,
    posexplode_outer,
    row_number,
    to_date,
    when,
    zeroifnull,
)

from skyledger.functions.clock import timestamp_literal
from skyledger.models.anomalies import with_stored_flag_counts
from skyledger.operators.ranking import with_row_numbers
from skyledger.operators.skew import bloom_prefilter, salted_lookup
from skyledger.reports.daily import build_daily_responses
from skyledger.reports.explorer import build_explorer_responses
from skyledger.reports.month_grid import build_calendar_responses
from skyledger.reports.overview import get_latest_summaries
from skyledger.schemas import DAY_KEY, REPORT_REQUEST
from skyledger.session import run_concurrently, materialize, get_shuffle_partitions
from skyledger.sources.warehouse import Warehouse

_REQUEST_PARAM_COLUMNS = [
    name for name in REPORT_REQUEST.names if name not in ("request_id", "requested_at")
]
_LINE_COLUMNS = [
    "location_id",
    "date_utc",
    "hour_ts_utc",
    "temperature_c",
    "variable",
    "z_score",
    "flags",
]


def serve(warehouse: Warehouse, requests: DataFrame, today: date) -> DataFrame:
    """Return one row per response line, numbered in display order.

    A response with no lines gets a single row with ``row_no`` 0. All requests are treated as made
    ``today`` and deduplicated by their parameters, keeping the smallest id. Requests for an unknown
    page are dropped.
    """
    unique_requests = requests.groupBy(_REQUEST_PARAM_COLUMNS).agg(
        F.min("request_id").alias("request_id")
    )
    unique_requests = materialize(unique_requests, "requests")
    unique_requests = unique_requests.withColumn(
        "requested_at", timestamp_literal(datetime.combine(today, time(), UTC))
    )
    handlers = {
        "overview": _serve_overview,
        "daily": _serve_daily,
        "explorer": _serve_explorer,
        "calendar": _serve_calendar,
    }
    responses = run_concurrently(
        warehouse.spark,
        *(partial(f, warehouse, unique_requests) for f in handlers.values()),
    )
    page_responses = (
        df.withColumn("page", lit(page))
        for page, df in zip(handlers, responses, strict=True)
    )
    is_line = col("row_no") > 0
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), page_responses
    ).select(
        "request_id",
        zeroifnull("row_no").cast("int").alias("row_no"),
        "page",
        "status",
        *(when(is_line, col(name)).alias(name) for name in _LINE_COLUMNS),
    )


def _serve_overview(warehouse: Warehouse, asked: DataFrame) -> DataFrame:
    """Return every overview line for each overview request.

    This is effectively a cross join, so lines are split into buckets and each request is
    replicated per bucket to spread the work across partitions.
    """
    num_buckets = get_shuffle_partitions(warehouse.spark)
    latest_summaries = get_latest_summaries(warehouse.summary.read()).selectExpr(
        *DAY_KEY, "temp_c_avg AS temperature_c", "anomaly_count AS flags"
    )
    lines = with_row_numbers(latest_summaries, ["location_id"], "row_no")
    return (
        asked.filter(col("page") == "overview")
        .selectExpr(
            "request_id",
            "'ok' AS status",
            f"explode(sequence(0, {num_buckets - 1})) AS share",
        )
        .join(
            lines.withColumn("share", (col("row_no") - 1) % num_buckets),
            "share",
            "left",
        )
        .filter("row_no IS NOT NULL OR share = 0")
    )


def _serve_daily(warehouse: Warehouse, asked: DataFrame) -> DataFrame:
    responses = build_daily_responses(
        asked, warehouse.summary.read(), warehouse.dim_location.read()
    )
    responses = materialize(
        responses.select("request_id", "status", *DAY_KEY), "answers"
    )
    ok_responses = responses.filter("status = 'ok'")
    hours = bloom_prefilter(warehouse.fact.read(), ok_responses.select(DAY_KEY))
    lines = with_stored_flag_counts(hours, warehouse.anomalies.read()).select(
        *DAY_KEY,
        "hour_ts_utc",
        "temperature_c",
        col("flag_count").alias("flags"),
        row_number()
        .over(Window.partitionBy(DAY_KEY).orderBy("hour_ts_utc"))
        .alias("row_no"),
    )
    response_lines = salted_lookup(
        ok_responses,
        "request_id",
        DAY_KEY,
        lambda day_keys: day_keys.join(lines, DAY_KEY, "left"),
    )
    return response_lines.unionByName(
        responses.filter("status != 'ok'"), allowMissingColumns=True
    )


def _serve_explorer(warehouse: Warehouse, asked: DataFrame) -> DataFrame:
    responses = build_explorer_responses(asked, warehouse.anomalies.read(), skim=True)
    lines = responses.withColumnRenamed("total", "flags")
    return lines.withColumn("date_utc", to_date("hour_ts_utc"))


def _serve_calendar(warehouse: Warehouse, asked: DataFrame) -> DataFrame:
    responses = build_calendar_responses(
        asked, warehouse.summary.read(), warehouse.dim_location.read()
    )
    return responses.select(
        "*", posexplode_outer("day_counts").alias("index", "flags")
    ).select(
        "request_id",
        "status",
        "location_id",
        "flags",
        (col("index") + 1).alias("row_no"),
        date_add(col("shown_month").cast("date"), "index").alias("date_utc"),
    )
