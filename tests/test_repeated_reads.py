"""Tests that jobs avoid redundant table scans without changing their results."""

import pytest
from pyspark.sql import DataFrameWriter

from skyledger import schemas
from skyledger.models import Model
from skyledger.plans.backfill import backfill
from skyledger.plans.build import build_dimensions, build_models, evaluate_checks
from skyledger.quality.suites import HOURLY_MODELS, check_models
from skyledger.streaming.refresh import refresh_from_landing_zone
from tests import builders
from tests.builders import (
    at,
    day,
    seed_cities,
    raw,
    make_reading,
    collect_sorted,
    stage_records,
    table,
)


@pytest.fixture
def scans_of(spark, monkeypatch, capsys, settings):
    """Return a function that runs a job and lists the file scans in its collect and write plans."""
    settings("spark.sql.maxMetadataStringLength", "2000")

    def capture_scans(job) -> list[str]:
        def with_explain(action):
            def wrapper(target, *args, **kwargs):
                (
                    target._df if isinstance(target, DataFrameWriter) else target
                ).explain()
                return action(target, *args, **kwargs)

            return wrapper

        capsys.readouterr()
        with monkeypatch.context() as patch:
            for cls, method_name in (
                (type(spark.range(0)), "collect"),
                (DataFrameWriter, "parquet"),
            ):
                patch.setattr(cls, method_name, with_explain(getattr(cls, method_name)))
            job()
        return [
            line for line in capsys.readouterr().out.splitlines() if "FileScan" in line
        ]

    return capture_scans


def filter_scans_by_path(path: str, scans: list[str]) -> list[str]:
    return [scan for scan in scans if path in scan]


def test_checks_evaluate_each_hourly_model_in_single_pass(warehouse, scans_of):
    seed_cities(warehouse, "ash")
    readings = [make_reading("ash", at(0, hour)) for hour in range(24)]
    warehouse.raw.overwrite(raw(readings))
    warehouse.fact.overwrite(stage_records(readings))
    staging_scans = filter_scans_by_path(
        warehouse.raw.path, scans_of(lambda: warehouse.staging().collect())
    )
    scans = scans_of(lambda: evaluate_checks(warehouse, HOURLY_MODELS))
    assert len(filter_scans_by_path(warehouse.fact.path, scans)) == 1
    assert len(filter_scans_by_path(warehouse.raw.path, scans)) == len(staging_scans)
    assert (
        sum("hour_ts_utc:timestamp" in scan for scan in scans) == len(staging_scans) + 1
    )


def test_aggregated_checks_count_null_duplicate_and_orphaned_rows(warehouse):
    # Synthetic rows that deliberately violate the checks.
    seed_cities(warehouse, "ash", "elm", "elm")
    build_dimensions(warehouse, day(2))
    readings = [
        make_reading("ash", at(0), temperature_2m=99.0, weather_code=4),
        make_reading("ash", at(0, 0.5), precipitation=None),
        make_reading("elm", at(1)),
        make_reading("elm", at(1)),
        make_reading("ash", at(1), hour_ts_utc=None),
        make_reading(None, at(1)),
    ]
    warehouse.raw.overwrite(raw(readings))
    keys = [
        *[("ash", at(0), day(0))] * 3,
        ("ash", at(0, 0.5), day(0)),
        *[(None, at(1), day(1))] * 2,
        *[("elm", None, None)] * 2,
        *[("oak", at(50, hour), day(50)) for hour in range(3)],
    ]
    fact_df = table(schemas.FACT, (dict(zip(schemas.FACT.names, key)) for key in keys))
    fact_df.write.partitionBy("date_utc").parquet(warehouse.fact.path)

    results_df = evaluate_checks(warehouse, HOURLY_MODELS)
    assert collect_sorted(results_df) == collect_sorted(
        check_models(warehouse.model, HOURLY_MODELS)
    )
    assert collect_sorted(
        results_df.filter("NOT passed"), "model", "check_name", "violations"
    ) == [
        (Model.FACT, "not_null:date_utc", 2),
        (Model.FACT, "not_null:hour_ts_utc", 2),
        (Model.FACT, "not_null:location_id", 2),
        (Model.FACT, "relationship:date_utc", 3),
        (Model.FACT, "relationship:location_id", 3),
        (Model.FACT, "unique", 3),
        (Model.STAGING, "accepted:weather_code", 1),
        (Model.STAGING, "not_null:date_utc", 1),
        (Model.STAGING, "not_null:hour_ts_utc", 1),
        (Model.STAGING, "null_rate", 1),
        (Model.STAGING, "range:temperature_c", 1),
        (Model.STAGING, "unique", 1),
    ]


def test_unique_check_detects_duplicates_across_date_partitions(warehouse):
    seed_cities(warehouse, "ash")
    duplicates = (
        {"location_id": "ash", "hour_ts_utc": at(0), "date_utc": day(offset)}
        for offset in (0, 1)
    )
    warehouse.fact.overwrite(table(schemas.FACT, duplicates))
    results_df = evaluate_checks(warehouse, [Model.FACT])
    assert collect_sorted(results_df.filter("check_name = 'unique'"), "violations") == [
        (1,)
    ]


def test_empty_warehouse_passes_all_checks(warehouse):
    seed_cities(warehouse, "ash")
    results = collect_sorted(
        evaluate_checks(warehouse), "rows_checked", "violations", "passed"
    )
    assert results == [(0, 0, True)] * 52


def test_backfill_stages_history_once_for_merge_and_checks(
    landing, warehouse, scans_of
):
    seed_cities(warehouse, "ash")
    unchanged_rows = [make_reading("ash", at(0), precipitation=None)] * 2
    revised_rows = [
        make_reading("ash", at(1), temperature_2m=None),
        make_reading(None, at(1)),
    ]
    warehouse.fact.overwrite(
        stage_records(
            [*unchanged_rows, make_reading("ash", at(1)), make_reading("gone", at(1))]
        )
    )
    warehouse.raw.overwrite(raw(unchanged_rows + revised_rows))
    unchanged_files = builders.list_part_files(
        f"{warehouse.fact.path}/date_utc={day(0)}"
    )
    response_log = builders.ResponseLogBuilder()
    response_log.good_run("run", day(2), ["ash"])
    backfill_args = (
        landing,
        warehouse,
        response_log.responses,
        response_log.runs,
        [day(2)],
        day(3),
    )

    full_scan_marker = f"{warehouse.raw.path}]"
    scans = filter_scans_by_path(
        full_scan_marker, scans_of(lambda: backfill(*backfill_args))
    )
    staging_scans = filter_scans_by_path(
        full_scan_marker, scans_of(lambda: warehouse.staging().collect())
    )
    assert len(scans) == len(staging_scans) > 0

    assert unchanged_files < builders.list_part_files(warehouse.fact.path)
    merged_rows = collect_sorted(
        warehouse.fact.read_days([day(1)]), "location_id", "temperature_c"
    )
    assert merged_rows == [("ash", None), ("gone", 12.5)]
    stored_results = collect_sorted(
        warehouse.check_results.read().filter(f"model = '{Model.STAGING}'")
    )
    assert stored_results == collect_sorted(evaluate_checks(warehouse, [Model.STAGING]))
    assert (Model.STAGING, "null_rate", 26, 2, False) in stored_results


def test_multi_file_snapshot_overwrites_partition_once_without_reading_old_rows(
    landing, warehouse, settings, monkeypatch
):
    seed_cities(warehouse, "ash")
    warehouse.raw.overwrite(
        raw(make_reading("ash", at(offset), partition_date=day(0)) for offset in (0, 3))
    )
    build_models(warehouse, day(5))
    # Deliberately corrupt the existing files so that any job that reads the old rows fails.
    for file in builders.list_part_files(warehouse.raw.path):
        file.write_bytes(b"not Parquet")
    revised_rows = [make_reading("ash", at(0), temperature_2m=None)] * 2 + [
        make_reading(None, at(0))
    ]
    settings("spark.sql.files.maxRecordsPerFile", "1")
    landing.land(builders.landed({builders.snapshot_path(0): revised_rows}))
    assert len(builders.list_part_files(landing.folder)) == len(revised_rows)

    replaced_days = []
    original_replace_days = warehouse.raw.replace_days

    def spy_replace_days(df, days, **kwargs):
        replaced_days.extend(days)
        original_replace_days(df, days, **kwargs)

    monkeypatch.setattr(warehouse.raw, "replace_days", spy_replace_days)
    refresh_from_landing_zone(landing, warehouse, bytes_per_batch=1)
    assert replaced_days == [day(0)]
    assert collect_sorted(warehouse.raw.read()) == collect_sorted(raw(revised_rows))
    summary_rows = collect_sorted(
        warehouse.summary.read(), "date_utc", "temp_c_max", "hours_observed"
    )
    assert summary_rows == [(day(0), None, 1)]
