"""Jobs that load the hourly fact table, by upserting a date range or via a daily quality gate."""

from collections.abc import Collection
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    to_date,
    to_json,
    xxhash64,
)

from skyledger.days import history_days
from skyledger.functions.clock import is_in_days
from skyledger.models.staging import (
    hour_dates,
    filter_by_date_range,
    filter_by_dates,
    stage_observations,
)
from skyledger.quality.raw import run_partition_checks
from skyledger.quality.rules import find_invalid_values, sparse_days
from skyledger.schemas import FACT, HOUR_KEY
from skyledger.session import run_concurrently, create_local_df, materialize
from skyledger.sources.folders import small_tasks
from skyledger.sources.warehouse import Warehouse

EARLIEST_DATE = date(1970, 1, 1)
LATEST_DATE = date(2999, 12, 31)


def merge_window(
    warehouse: Warehouse,
    start: date = EARLIEST_DATE,
    end: date = LATEST_DATE,
    raw_df: DataFrame | None = None,
) -> None:
    """Stage the rows from ``start`` to ``end`` inclusive and upsert them into the fact table.

    Rows are read from the raw table unless ``raw_df`` is provided. A staged row fully replaces the
    existing row with the same key; existing rows without a match are preserved.
    """
    if raw_df is None:
        merge_dates(
            warehouse,
            [day for day in warehouse.raw.hour_dates() if start <= day <= end],
        )
        return
    raw_df = filter_by_date_range(raw_df, start, end)
    _merge(warehouse, raw_df, hour_dates(raw_df))


def merge_dates(warehouse: Warehouse, dates: Collection[date]) -> None:
    """Stage and upsert an arbitrary set of dates, as ``merge_window`` does for a range."""
    _merge(warehouse, warehouse.raw.read_hours(dates), dates)


def _merge(warehouse: Warehouse, raw_df: DataFrame, dates: Collection[date]) -> None:
    staged_df = stage_observations(raw_df, warehouse.cities(), in_place=True)
    warehouse.fact.upsert(staged_df, HOUR_KEY, dates, by_day=True)


def merge_changes(warehouse: Warehouse, staged_days: DataFrame | None = None) -> None:
    """Merge all of staging into the fact table, rewriting only the dates whose checksums differ.

    If ``staged_days`` provides staging statistics with a ``checksum`` column, only the changed
    dates are staged.
    """
    if not warehouse.fact.days():
        merge_window(warehouse)
        return
    with small_tasks(warehouse.spark):
        staged_checksums, fact_checksums = run_concurrently(
            warehouse.spark,
            lambda: _checksums_by_date(
                warehouse.staging() if staged_days is None else staged_days
            ),
            lambda: _checksums_by_date(warehouse.fact.read()),
        )
    merge_dates(
        warehouse,
        [
            day
            for day in staged_checksums
            if staged_checksums[day] != fact_checksums.get(day)
        ],
    )


def checksum() -> Column:
    """Return an aggregate expression for an order-independent checksum of hourly rows."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*FACT.names, *map(isnull, FACT.names))
    return bit_xor(row_hash).alias("checksum")


def _checksums_by_date(df: DataFrame) -> dict[date, int]:
    """Return each date's ``checksum``, from hourly rows or from pre-aggregated checksums."""
    checksum_expr = bit_xor("checksum") if "checksum" in df.columns else checksum()
    return dict(df.groupBy("date_utc").agg(checksum_expr).collect())


def load_with_quality_gate(warehouse: Warehouse, today: date) -> DataFrame:
    """Upsert the due days that pass every check into the fact table, and report on all due days.

    A violation at one location blocks that entire day, but no other day. Violations are written
    to ``ops/gate_violations``.
    """
    spark = warehouse.spark
    due_days = history_days(today)
    raw_df = warehouse.raw.read()
    cities = warehouse.cities()
    partition_checks = run_partition_checks(raw_df, cities, today).withColumnRenamed(
        "partition_date", "date_utc"
    )
    staged_df, partition_checks = run_concurrently(
        spark,
        lambda: materialize(
            stage_observations(filter_by_dates(raw_df, due_days), cities), "hours"
        ),
        lambda: materialize(
            partition_checks.filter(is_in_days("date_utc", due_days)), "days"
        ),
    )
    warehouse.gate_violations.overwrite(
        _collect_gate_violations(staged_df, partition_checks)
    )

    violation_counts = (
        warehouse.gate_violations.read()
        .groupBy("date_utc")
        .agg(
            count_if(col("check_name") == "measure_value").alias("bad_values"),
            count_if(col("check_name") == "null_rate").alias("null_rate_failures"),
        )
    )
    gate_results = (
        partition_checks.select("date_utc", "row_count_ok", "bounds_ok")
        .join(violation_counts, "date_utc", "left")
        .withColumn("published", isnull("bad_values"))
        .fillna(0)
    )
    result_rows = gate_results.collect()
    passed_days = [row.date_utc for row in result_rows if row.published]
    warehouse.fact.upsert(staged_df, HOUR_KEY, passed_days)

    def count_rows_by_date(df: DataFrame, output_column: str) -> DataFrame:
        return df.groupBy("date_utc").agg(count("*").alias(output_column))

    blocked_df = staged_df.filter(~is_in_days("date_utc", passed_days))
    return (
        create_local_df(spark, result_rows, gate_results.schema)
        .join(
            count_rows_by_date(warehouse.fact.read_days(passed_days), "rows_published"),
            "date_utc",
            "left",
        )
        .join(count_rows_by_date(blocked_df, "rows_held"), "date_utc", "left")
        .fillna(0)
    )


def _collect_gate_violations(
    staged_df: DataFrame, partition_checks: DataFrame
) -> DataFrame:
    """Union the violations of all four checks into a common schema, with details as JSON."""

    def format_violations(
        df: DataFrame, check_name: str, keys: list[str], *detail_columns: str
    ) -> DataFrame:
        detail = to_json(struct(*detail_columns)).alias("detail")
        return df.select("date_utc", lit(check_name).alias("check_name"), *keys, detail)

    invalid_values = find_invalid_values(staged_df).withColumn(
        "date_utc", to_date("hour_ts_utc")
    )
    violations = [
        format_violations(
            invalid_values,
            "measure_value",
            HOUR_KEY,
            "column_name",
            "observed_value",
            "problem",
        ),
        format_violations(
            sparse_days(staged_df), "null_rate", ["location_id"], "failing_columns"
        ),
        format_violations(
            partition_checks.filter("NOT row_count_ok"),
            "row_count",
            [],
            "row_count",
            "expected_rows",
        ),
        format_violations(
            partition_checks.filter("NOT bounds_ok"),
            "day_bounds",
            [],
            "first_hour",
            "last_hour",
        ),
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), violations)
