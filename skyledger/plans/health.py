"""Read-only health checks for a live warehouse."""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count_if,
    lit,
    to_date,
    when,
    zeroifnull,
)

from skyledger.functions.clock import timestamp_literal
from skyledger.plans.build import evaluate_checks
from skyledger.quality.freshness import with_freshness
from skyledger.quality.raw import run_partition_checks
from skyledger.session import run_concurrently, materialize
from skyledger.sources.warehouse import Warehouse


def run_health_checks(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Return the ``observed`` value and ``status`` for each ``check_name`` and ``subject``.

    ``freshness`` reports the hours since the last raw load. Every due or stored partition has a
    ``row_count`` check and a ``day_bounds`` check, which counts rows timestamped outside the
    partition date. ``model_checks`` counts each model's failed checks. All checks run regardless
    of failures, and the warehouse is ``healthy`` if none fails.
    """
    raw_df = warehouse.raw.read_if_present()
    as_of_ts = timestamp_literal(as_of)
    ingested_at = col("ingested_at_utc")
    partition_checks = run_partition_checks(
        raw_df,
        warehouse.cities(),
        as_of.astimezone(UTC).date(),
        strays=count_if(to_date("hour_ts_utc") != col("partition_date")),
        last_load=F.max(when(ingested_at <= as_of_ts, ingested_at)),
    )
    partition_checks, model_checks = run_concurrently(
        warehouse.spark,
        lambda: materialize(partition_checks, "days"),
        lambda: evaluate_checks(warehouse),
    )

    freshness = with_freshness(
        partition_checks.select(F.max("last_load").alias("last_load")), as_of_ts
    )
    model_failures = model_checks.groupBy("model").agg(
        count_if(~col("passed")).alias("failed")
    )
    partition_date = col("partition_date")
    failed_count = col("failed")
    row_count_status, bounds_status = (
        _pass_if(col(flag)) for flag in ("row_count_ok", "bounds_ok")
    )
    results = [
        freshness.select(
            _check_result_columns(
                "freshness", lit("raw"), col("age_hours"), col("status")
            )
        ),
        partition_checks.select(
            _check_result_columns(
                "row_count", partition_date, col("row_count"), row_count_status
            )
        ),
        partition_checks.select(
            _check_result_columns(
                "day_bounds", partition_date, zeroifnull("strays"), bounds_status
            )
        ),
        model_failures.select(
            _check_result_columns(
                "model_checks", col("model"), failed_count, _pass_if(failed_count == 0)
            )
        ),
    ]
    # An unpartitioned window is safe here: it has only two rows per day, plus seven more.
    is_healthy = bool_and(col("status") != "fail").over(Window.partitionBy())
    return reduce(DataFrame.unionByName, results).select(
        as_of_ts.alias("as_of"), "*", is_healthy.alias("healthy")
    )


def _check_result_columns(
    check_name: str, subject: Column, observed: Column, status: Column
) -> list[Column]:
    return [
        lit(check_name).alias("check_name"),
        subject.cast("string").alias("subject"),
        observed.cast("double").alias("observed"),
        status.alias("status"),
    ]


def _pass_if(condition: Column) -> Column:
    return when(condition, "pass").otherwise("fail")
