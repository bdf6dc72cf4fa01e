"""Test warehouse maintenance: city list updates, validated partition overwrites, recovery and health checks."""

from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col, unix_seconds

from skyledger import schemas
from skyledger.ingest.pacing import CALL_LIMITS, earliest_send_time
from skyledger.models import Model
from skyledger.plans.bootstrap import apply_city_files, bootstrap, list_locations
from skyledger.plans.build import build_models
from skyledger.plans.fact import merge_window
from skyledger.plans.health import run_health_checks
from skyledger.plans.marts import restate_days
from skyledger.plans.raw import (
    replace_raw_days_checked,
    describe_outcomes,
    get_latest_valid_snapshots,
)
from skyledger.plans.reconcile import reconcile
from skyledger.plans.recovery import recover_warehouse, verify_rerun
from skyledger.plans.refetch import plan_refetch
from skyledger.sources.sql_access import STAGING, describe_columns, open_catalog
from tests.builders import (
    ResponseLogBuilder,
    at,
    cities,
    city,
    day,
    list_part_files,
    utc_timestamp,
    landed,
    seed_cities,
    raw,
    make_reading,
    collect_sorted,
    snapshot_path,
    stage_records,
    table,
)


def city_csv(*city_ids: str, name: str = "Seeded") -> str:
    return "\n".join(
        [
            ",".join(schemas.CITY.names),
            *(f"{city_id},{name},,50,10,," for city_id in city_ids),
        ]
    )


def make_full_day_readings(city_id: str, day_offset: int, **overrides) -> list[dict]:
    return [
        make_reading(city_id, at(day_offset, hour), **overrides) for hour in range(24)
    ]


def test_city_list_preserves_order_after_additions_and_rejected_empty_seed(
    spark, tmp_path
):
    csv_path = tmp_path / "cities.csv"
    warehouse_dir = f"{tmp_path}/warehouse"
    csv_path.write_text(city_csv("yew", "ash"))
    warehouse = bootstrap(spark, str(csv_path), warehouse_dir, day(9))
    submissions = [
        (9, ("elm", "oak", "yew")),
        (1, ("oak", "Fir")),
        (2, ("twice", "twice")),
    ]
    for file_id, (submitted_day, city_ids) in enumerate(submissions):
        content = city_csv(*city_ids, name=f"File {file_id}")
        city_file = {
            "file_id": file_id,
            "submitted_at": utc_timestamp(submitted_day),
            "content": content,
        }
        apply_city_files(warehouse, table(schemas.CITY_FILE, [city_file]))

    files_before = list_part_files(warehouse_dir)
    csv_path.write_text(city_csv())
    with pytest.raises(ValueError, match="no records"):
        bootstrap(spark, str(csv_path), warehouse_dir, day(9))
    assert list_part_files(warehouse_dir) == files_before
    assert [row[:4] for row in list_locations(warehouse).collect()] == [
        ("Fir", 1, 3, "File 1"),
        ("ash", 2, 1, "Seeded"),
        ("elm", 3, 4, "File 0"),
        ("oak", 4, 2, "File 0"),
        ("yew", 5, 0, "File 0"),
    ]


def test_refetch_requests_all_cities_for_incomplete_days(warehouse):
    city_ids = "jihgfedcba"
    seed_cities(
        warehouse,
        *(
            city(city_id, list_position=position)
            for position, city_id in enumerate(city_ids)
        ),
    )
    cities_by_day = {0: city_ids, 1: [*city_ids[:-1], "A", "j"], 3: city_ids}
    warehouse.raw.overwrite(
        raw(
            make_reading(city_id, at(offset))
            for offset, ids in cities_by_day.items()
            for city_id in ids
        )
    )
    plan_df = plan_refetch(warehouse, day(4), utc_timestamp(5))
    assert collect_sorted(
        plan_df, "partition_date", "batch_no", "city_ids", "missing_cities"
    ) == [
        (day(1), 0, [*city_ids[:8]], 0),
        (day(1), 1, ["b", "a"], 1),
        (day(2), 0, [*city_ids[:8]], 8),
        (day(2), 1, ["b", "a"], 2),
    ]


@pytest.mark.parametrize(
    "minutes", [0, 0.5, 56, 59, 22 * 60 + 58, 23 * 60, 23 * 60 + 59]
)
def test_calls_are_scheduled_as_early_as_rate_limits_allow(spark, minutes):
    start = utc_timestamp(0, 0) + timedelta(minutes=minutes)
    epoch_seconds, calls_by_window, expected = (
        -(-int(start.timestamp()) // 60) * 60,
        Counter(),
        [],
    )
    while len(expected) < 32_000:
        windows = [
            (limit, epoch_seconds // limit.seconds) for limit in CALL_LIMITS.values()
        ]
        remaining_quota = min(
            window[0].calls - calls_by_window[window] for window in windows
        )
        calls_by_window.update(dict.fromkeys(windows, remaining_quota))
        expected += [epoch_seconds] * remaining_quota
        epoch_seconds += 60
    send_times_df = spark.range(len(expected)).select(
        unix_seconds(earliest_send_time(col("id"), start))
    )
    assert send_times_df.toArrow()[0].to_pylist() == expected


def test_raw_partition_uses_latest_valid_snapshot_or_keeps_existing_rows(
    landing, warehouse
):
    seed_cities(warehouse, "ash")
    warehouse.raw.overwrite(raw(make_reading("old", at(offset)) for offset in range(4)))
    out_of_bounds_snapshot = [
        *make_full_day_readings("ash", 1)[1:],
        make_reading("ash", at(2), partition_date=day(1)),
    ]
    files = {
        snapshot_path(0, 1): make_full_day_readings("ash", 0)[1:],
        snapshot_path(0, 2): make_full_day_readings("ash", 0, temperature_2m=1.0),
        snapshot_path(1, 1): make_full_day_readings("ash", 1, temperature_2m=None),
        snapshot_path(1, 2): out_of_bounds_snapshot,
        snapshot_path(2, 1): make_full_day_readings("ash", 2) * 2,
        snapshot_path(3, suffix=".tmp"): make_full_day_readings("ash", 3),
    }
    landing.land(landed(files))
    days = [day(offset) for offset in range(4)]
    untouched_files = set(warehouse.raw.read_days(days[2:]).inputFiles())
    for _ in range(2):
        outcomes = replace_raw_days_checked(landing, warehouse, days)
        assert collect_sorted(
            describe_outcomes(warehouse.raw.read(), outcomes).drop("last_ingested_at")
        ) == [
            (day(0), "replaced", snapshot_path(0, 2), 1, 24, 24.0),
            (day(1), "fell_back", snapshot_path(1, 1), 1, 24, 0.0),
            (day(2), "rolled_back", None, 1, 1, 12.5),
            (day(3), "untouched", None, 0, 1, 12.5),
        ]
    assert untouched_files < set(warehouse.raw.read().inputFiles())
    rejections = collect_sorted(
        warehouse.refused_snapshots.read(), "partition_date", "check_name"
    )
    assert rejections == [
        (day(0), "row_count"),
        (day(1), "day_bounds"),
        (day(2), "row_count"),
    ]
    assert len(landing.snapshots()) == 5
    valid_snapshots = get_latest_valid_snapshots(landing, warehouse, days).values()
    assert [snapshot.path for snapshot in valid_snapshots] == [
        snapshot_path(0, 2),
        snapshot_path(1, 1),
    ]


def test_daily_jobs_read_only_raw_partitions_containing_target_dates(
    landing, warehouse
):
    seed_cities(warehouse, "ash")
    mispartitioned = {
        "partition_date": day(2),
        "temperature_2m": 30.0,
        "ingested_at_utc": utc_timestamp(200),
    }
    warehouse.raw.overwrite(
        raw(
            [
                make_reading("ash", at(1)),
                make_reading("ash", at(40, 3), **mispartitioned),
            ]
        )
    )
    build_models(warehouse, day(41))
    # Corrupt this partition so that any job that reads it fails.
    for file in list_part_files(f"{warehouse.raw.path}/partition_date={day(1)}"):
        file.write_bytes(b"not Parquet")

    response_log = ResponseLogBuilder()
    response_log.good_run("run", day(40), ["ash"])
    reconcile(
        landing,
        warehouse,
        response_log.responses,
        response_log.runs,
        day(41),
        1,
        True,
        checked=False,
    )
    expected = [(day(1), 1, 12.5), (day(40), 24, 30.0)]
    assert (
        collect_sorted(
            warehouse.summary.read(), "date_utc", "hours_observed", "temp_c_max"
        )
        == expected
    )
    restate_days(landing, warehouse, [day(40)])
    assert (
        collect_sorted(
            warehouse.summary.read(), "date_utc", "hours_observed", "temp_c_max"
        )
        == expected
    )


def test_merge_window_filters_by_event_date_and_preserves_unmatched_keys(warehouse):
    seed_cities(warehouse, "ash")
    warehouse.fact.overwrite(
        stage_records(
            make_reading(c, at(1), temperature_2m=0.0) for c in ("ash", "gone")
        )
    )
    hours = [at(0, 23), at(1), at(2, 23), at(3)]
    warehouse.raw.overwrite(
        raw(make_reading("ash", hour, partition_date=day(9)) for hour in hours)
    )
    merge_window(warehouse, day(1), day(2))
    actual = collect_sorted(warehouse.fact.read(), *schemas.HOUR_KEY, "temperature_c")
    assert actual == [
        ("ash", at(1), 12.5),
        ("ash", at(2, 23), 12.5),
        ("gone", at(1), 0.0),
    ]


def test_recovery_restores_every_layer_and_rerun_reports_changes(landing, warehouse):
    def land_snapshot(version: int, temperature: float) -> None:
        landing.land(
            landed(
                {
                    snapshot_path(0, version): make_full_day_readings(
                        "ash", 0, temperature_2m=temperature
                    )
                }
            )
        )

    land_snapshot(2, 2.0)
    land_snapshot(1, 1.0)
    with pytest.raises(ValueError, match="no records"):
        recover_warehouse(landing, warehouse, cities(), day(1))
    assert not Path(warehouse.folder).exists()
    assert {
        result.status
        for result in recover_warehouse(landing, warehouse, cities("ash"), day(1))
    } == {"passed"}
    assert collect_sorted(verify_rerun(landing, warehouse)) == [
        ("anomalies", 0, 0, 0.0, 0.0, None, True),
        ("fact", 24, 24, 48.0, 48.0, None, True),
        ("raw", 24, 24, 48.0, 48.0, None, True),
        ("summary", 1, 1, 2.0, 2.0, 0, True),
    ]
    land_snapshot(3, 3.0)
    changed_df = verify_rerun(landing, warehouse).filter("NOT equivalent")
    assert collect_sorted(changed_df, "table_name", "sum_after") == [
        ("fact", 72),
        ("raw", 72),
        ("summary", 3),
    ]


def test_health_checks_all_run_and_are_read_only(warehouse):
    seed_cities(warehouse, "ash")
    mispartitioned_rows = [
        make_reading(
            "ash", at(1), partition_date=day(-1), ingested_at_utc=utc_timestamp(9)
        )
    ] * 2
    warehouse.raw.overwrite(
        raw(
            make_full_day_readings("ash", 0, ingested_at_utc=utc_timestamp(1, 0))
            + mispartitioned_rows
        )
    )
    build_models(warehouse, day(1))
    files_before = list_part_files(warehouse.folder)
    checks_df = run_health_checks(warehouse, utc_timestamp(1, 1.5))
    assert collect_sorted(
        checks_df.filter("observed > 0"), "check_name", "subject", "observed", "status"
    ) == [
        ("day_bounds", "2026-06-30", 2, "fail"),
        ("freshness", "raw", 1.5, "pass"),
        ("model_checks", Model.SUMMARY, 1, "fail"),
        ("row_count", "2026-06-30", 2, "fail"),
        ("row_count", "2026-07-01", 24, "pass"),
    ]
    assert collect_sorted(checks_df, "healthy") == [(False,)] * 11
    assert list_part_files(warehouse.folder) == files_before


def test_catalog_exposes_all_relations_and_staging_view_reflects_raw(spark, warehouse):
    seed_cities(warehouse, city("ash", country=""))
    warehouse.raw.overwrite(raw([make_reading("ash", at(0))]))
    build_models(warehouse, day(1))
    versions = [
        make_reading("ash", at(1), ingested_at_utc=utc_timestamp(i), cloud_cover=i)
        for i in (2, 3)
    ]
    warehouse.raw.replace_days(
        raw([*versions, make_reading("unlisted", at(1))]), [day(1)]
    )
    files_before = list_part_files(warehouse.folder)

    with open_catalog(warehouse) as relation_names:
        assert len(relation_names) == 8
        assert collect_sorted(spark.table(STAGING)) == collect_sorted(
            warehouse.staging()
        )
        with pytest.raises(ValueError, match="already stands"), open_catalog(warehouse):
            pass
    columns = {row[:2]: row[2:] for row in describe_columns(warehouse).collect()}
    assert len(columns) == 7 + 17 + 15 + 7 + 10 + 15 + 8 + 20
    assert columns["cities", "country"] == ("table", "string", 1, 1)
    assert columns[STAGING, "hour_ts_utc"] == ("view", "timestamp_ntz", 2, 0)
    assert columns["core.fct_hourly_weather", "date_utc"] == ("table", "date", 1, 0)
    assert columns["marts.weather_anomalies", "comparable_obs_count"] == (
        "table",
        "bigint",
        0,
        0,
    )
    assert list_part_files(warehouse.folder) == files_before
    assert not spark.catalog.tableExists(STAGING)
