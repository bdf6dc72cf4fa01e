from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from skyledger import schemas
from skyledger.days import trailing_days
from skyledger.models import Model
from skyledger.plans import ingestion
from skyledger.plans.backfill import backfill, select_backfill_days
from skyledger.plans.bootstrap import apply_city_files, bootstrap, get_location_status
from skyledger.plans.build import build_and_check, build_models
from skyledger.plans.fact import load_with_quality_gate, merge_changes
from skyledger.plans.marts import build_marts, restate_days
from skyledger.plans.raw import replace_raw_days, rebuild_raw
from skyledger.plans.reconcile import reconcile
from tests.builders import (
    BASELINE_TEMPERATURES,
    ResponseLogBuilder,
    at,
    city,
    day,
    make_city_payload,
    list_part_files,
    utc_timestamp,
    landed,
    seed_cities,
    make_noon_series,
    raw,
    make_reading,
    collect_sorted,
    snapshot_path,
    table,
)

HEADER = ",".join(schemas.CITY.names)
TODAY = day(90)


def ingest(
    landing, warehouse, archive: ResponseLogBuilder, runs_df=None
) -> dict[str, str]:
    runs_df = archive.runs if runs_df is None else runs_df
    reports = ingestion.ingest(landing, warehouse, archive.responses, runs_df)
    return {report.run_id: report.status for report in reports}


def raw_temperature_counts(warehouse) -> list[tuple]:
    return collect_sorted(
        warehouse.raw.read().groupBy("partition_date", "temperature_2m").count()
    )


def test_date_range_selection():
    assert trailing_days(date(2026, 8, 20), 8) == [
        date(2026, 8, day_of_month) for day_of_month in range(12, 20)
    ]
    assert (
        select_backfill_days(day(2), count=8)
        == select_backfill_days(TODAY, day(-5), day(1))
        == [day(0), day(1)]
    )
    for invalid_args in (
        (day(1), day(0)),
        (day(1),),
        (day(0), day(1), 2),
        (None, None, 0),
    ):
        with pytest.raises(ValueError):
            select_backfill_days(TODAY, *invalid_args)


def test_bootstrap_rerun_preserves_raw_and_keeps_seed_on_invalid_csv(spark, tmp_path):
    csv_path = tmp_path / "cities.csv"
    csv_path.write_text(f"{HEADER}\nash,Ash,,50,10,,\n")
    args = (spark, str(csv_path), str(tmp_path / "warehouse"), TODAY)
    warehouse = bootstrap(*args)
    assert warehouse.read("raw", "weather_observations").isEmpty()
    warehouse.raw.overwrite(raw([make_reading("ash", at(0))]))
    bootstrap(*args)
    assert spark.table("staging__stg_hourly_observations").count() == 1

    csv_path.write_text(f"{HEADER}\nelm,Elm,,north,10,,\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        bootstrap(*args)
    assert collect_sorted(warehouse.read("seeds", "cities"), "city_id") == [("ash",)]


def test_city_files_apply_in_submission_order_regardless_of_arrival(warehouse):
    seed_cities(warehouse, "ash", "elm")
    warehouse.raw.overwrite(raw([make_reading("ash", at(0))]))

    def make_city_file(file_id: int, submitted_day: int, *records: str) -> dict:
        content = "\n".join([HEADER, *records])
        return {
            "file_id": file_id,
            "submitted_at": utc_timestamp(submitted_day),
            "content": content,
        }

    newer_file = make_city_file(1, 9, "ash,Late,,1,2,,")
    older_file = make_city_file(2, 1, "ash,Early,X,1,2,,", "oak,Oak,,3,4,,")
    for files in (
        [newer_file],
        [older_file, newer_file, make_city_file(3, 20, "elm,Lost,,99,0,,")],
    ):
        apply_city_files(warehouse, table(schemas.CITY_FILE, files))
    columns = ("location_id", "city_name", "country", "file_id", "needs_backfill")
    assert collect_sorted(get_location_status(warehouse), *columns) == [
        ("ash", "Late", None, 1, False),
        ("elm", "Elm", None, None, True),
        ("oak", "Oak", None, 2, True),
    ]
    assert warehouse.city_updates.read().count() == 3
    assert collect_sorted(warehouse.refused_city_files.read(), "reason") == [
        ("coordinate_out_of_range",)
    ]


def test_ingest_reports_run_statuses_and_loads_only_published_runs(landing, warehouse):
    seed_cities(warehouse, "ash", "elm")
    archive = ResponseLogBuilder()
    valid_body = [make_city_payload(day(0))]
    statuses = ["published", "blocked", "invalid", "exhausted", "no_response"]
    for hour, status in enumerate(statuses):
        archive.run(status, day(0), utc_timestamp(1, hour))
    for status in statuses[:4]:
        archive.respond(status, ["ash"], valid_body)
    archive.respond("published", ["elm"], None, batch_id=1, status_code=None)
    archive.respond("published", ["elm"], "not the answer", batch_id=1, attempt=3)
    archive.respond("published", ["elm"], valid_body, batch_id=1, attempt=2)
    archive.respond("invalid", ["elm"], [], batch_id=1)
    archive.respond("exhausted", ["elm"], valid_body, batch_id=1, attempt=5)
    archive.response_records *= 2

    assert ingest(landing, warehouse, archive) == {
        status: status for status in statuses
    }
    snapshot_files = list_part_files(landing.folder)
    assert ingest(landing, warehouse, archive) == {
        status: status for status in statuses
    }
    assert list_part_files(landing.folder) == snapshot_files
    assert [snapshot.path.split("/")[-1] for snapshot in landing.snapshots()] == [
        "ingested_at=2026-07-02T00-00-00Z_run=publishe.parquet",
        "ingested_at=2026-07-02T01-00-00Z_run=blocked.parquet",
    ]
    assert raw_temperature_counts(warehouse) == [(day(0), 12.5, 48)]
    assert collect_sorted(warehouse.rejected_responses.read(), "reason", "body") == [
        ("rule_2", "[]")
    ]
    assert warehouse.run_reports.read().count() == 5


def test_late_arriving_run_does_not_overwrite_newer_run(landing, warehouse):
    seed_cities(warehouse, "ash")
    archive = ResponseLogBuilder()
    archive.good_run("old", day(0), ["ash"], utc_timestamp(1))
    archive.good_run("new", day(0), ["ash"], utc_timestamp(2), temperature_2m=[20] * 24)
    for run_id in ("new", "old"):
        ingest(landing, warehouse, archive, archive.runs.filter(f"run_id = '{run_id}'"))
    assert raw_temperature_counts(warehouse) == [(day(0), 20.0, 24)]


def test_incomplete_landed_run_is_refused_when_more_responses_arrive(
    landing, warehouse
):
    seed_cities(warehouse, "ash", "elm")
    archive = ResponseLogBuilder()
    archive.good_run("run", day(0), ["ash"])
    assert ingest(landing, warehouse, archive) == {"run": "blocked"}
    archive.respond("run", ["elm"], [make_city_payload(day(0))], batch_id=1)
    assert ingest(landing, warehouse, archive) == {"run": "refused"}
    assert raw_temperature_counts(warehouse) == []


def test_ingest_raises_on_empty_city_list(landing, warehouse):
    seed_cities(warehouse)
    with pytest.raises(ValueError, match="city list is empty"):
        ingest(landing, warehouse, ResponseLogBuilder())


def test_rebuild_raw_loads_latest_snapshots_and_preserves_other_partitions(
    landing, warehouse
):
    assert rebuild_raw(landing, warehouse) == ({}, [])
    warehouse.raw.overwrite(
        raw(make_reading("oak", at(day_offset)) for day_offset in range(3))
    )
    revised = make_reading("ash", at(0), temperature_2m=20.0)
    files = {
        snapshot_path(0, 1): [make_reading("ash", at(0)), make_reading("elm", at(0))],
        snapshot_path(0, 2): [revised, revised],
        snapshot_path(1, suffix=".tmp"): [
            make_reading("ash", at(1), temperature_2m=0.0)
        ],
    }
    landing.land(landed(files))
    with pytest.raises(FileNotFoundError, match=str(day(1))):
        replace_raw_days(landing, warehouse, [day(0), day(1)])
    assert rebuild_raw(landing, warehouse) == ({day(0): 2}, [day(1)])
    assert raw_temperature_counts(warehouse) == [
        (day(0), 20.0, 2),
        (day(1), 12.5, 1),
        (day(2), 12.5, 1),
    ]


def test_backfill_stops_and_resumes_at_failed_day(landing, warehouse):
    seed_cities(warehouse, "ash")
    archive = ResponseLogBuilder()
    days = [day(0), day(1), day(2)]
    archive.good_run("zero", day(0), ["ash"])
    archive.good_run("two", day(2), ["ash"])

    def run_backfill(resume: bool) -> tuple[list[str], bool]:
        result = backfill(
            landing, warehouse, archive.responses, archive.runs, days, TODAY, resume
        )
        return list(result.statuses.values()), result.models_built

    assert run_backfill(resume=False) == (["ok", "failed", "not_run"], False)
    assert landing.days() == warehouse.raw.days() == [day(0)]
    assert not warehouse.fact.exists()
    assert (
        collect_sorted(warehouse.check_results.read(), "violations", "passed")
        == [(None, None)] * 52
    )

    files_before_resume = list_part_files(warehouse.raw.path)
    archive.good_run("one", day(1), ["ash"])
    assert run_backfill(resume=True) == (["kept", "ok", "ok"], True)
    assert files_before_resume < list_part_files(warehouse.raw.path)
    assert collect_sorted(warehouse.summary.read(), "hours_observed") == [(24,)] * 3


def test_backfill_flags_outlier_and_reconcile_clears_it_after_revision(
    landing, warehouse
):
    city_ids = ["ash", "elm"]
    seed_cities(warehouse, *city_ids)
    archive = ResponseLogBuilder()
    days = [day(i) for i in range(20)]
    today = day(20)
    for i, partition_date in enumerate(days):
        temperatures = [
            55 if (i, hour) == (19, 14) else hour + i % 3 for hour in range(24)
        ]
        archive.good_run(
            f"run{i}",
            partition_date,
            city_ids,
            utc_timestamp(20),
            temperature_2m=temperatures,
        )
    assert backfill(landing, warehouse, archive.responses, archive.runs, days, today).ok
    anomaly_keys = collect_sorted(warehouse.anomalies.read(), *schemas.HOUR_KEY)
    assert anomaly_keys == [(city_id, at(19, 14)) for city_id in city_ids]
    assert collect_sorted(warehouse.check_results.read(), "passed") == [(True,)] * 52

    revised_archive = ResponseLogBuilder()
    revised_archive.good_run(
        "revised", day(19), city_ids, utc_timestamp(21), temperature_2m=list(range(24))
    )
    result = reconcile(
        landing,
        warehouse,
        revised_archive.responses,
        revised_archive.runs,
        today,
        2,
        True,
    )
    assert result == ([day(19)], [day(18)], []) and not result.ok
    assert warehouse.anomalies.read().isEmpty()
    assert (
        collect_sorted(warehouse.summary.read(), "hours_observed", "anomaly_count")
        == [(24, 0)] * 40
    )


def test_merge_changes_rewrites_only_changed_partitions(warehouse):
    seed_cities(warehouse, "ash")
    warehouse.raw.overwrite(
        raw(make_noon_series("ash", [1.0, None], relative_humidity_2m=5.0))
    )
    merge_changes(warehouse)
    unchanged_files = list_part_files(f"{warehouse.fact.path}/date_utc={day(0)}")
    swapped_null_record = make_reading(
        "ash", at(1, 12), temperature_2m=5.0, relative_humidity_2m=None
    )
    warehouse.raw.replace_days(raw([swapped_null_record]), [day(1)])
    merge_changes(warehouse)
    assert collect_sorted(warehouse.fact.read(), "temperature_c") == [(1.0,), (5.0,)]
    assert unchanged_files < list_part_files(warehouse.fact.path)


def test_quality_gate_blocks_only_failing_days(warehouse):
    seed_cities(warehouse, "ash")
    bad_temperatures = {(1, 0): -999.0, (2, 0): None, (2, 1): None, (0, 0): None}
    day_hours = [(day_offset, hour) for day_offset in range(3) for hour in range(24)]
    warehouse.raw.overwrite(
        raw(
            make_reading(
                "ash", at(*day_hour), temperature_2m=bad_temperatures.get(day_hour, 5.0)
            )
            for day_hour in day_hours
        )
    )
    assert collect_sorted(load_with_quality_gate(warehouse, day(4))) == [
        (day(0), True, True, 0, 0, True, 24, 0),
        (day(1), True, True, 1, 0, False, 0, 24),
        (day(2), True, True, 0, 1, False, 0, 24),
        (day(3), False, False, 0, 0, False, 0, 0),
    ]
    assert warehouse.fact.days() == [day(0)]
    assert warehouse.gate_violations.read().count() == 4


def test_failed_check_skips_only_downstream_models(warehouse):
    seed_cities(warehouse, "ash", city("nowhere", latitude=91.0))
    warehouse.raw.overwrite(raw([make_reading("ash", at(0))]))
    statuses = {
        result.model: result.status for result in build_and_check(warehouse, TODAY)
    }
    expected = {Model.DIM_LOCATION: "failed", Model.SUMMARY: "skipped"}
    assert statuses == dict.fromkeys(Model, "passed") | expected
    assert not warehouse.summary.exists()
    failed_df = warehouse.check_results.read().filter("NOT passed")
    assert collect_sorted(failed_df, "check_name") == [("range:latitude",)]
    with pytest.raises(ValueError, match="severity"):
        build_and_check(warehouse, TODAY, "ignore")


def test_restate_days_refreshes_next_thirty_days_and_recovers_from_interruption(
    landing, warehouse, monkeypatch
):
    seed_cities(warehouse, "ash")
    records = make_noon_series(
        "ash", [*BASELINE_TEMPERATURES[:14], *[None] * 16, 50.0, *[None] * 3]
    )
    # Store the oldest baseline reading for the day 30 anomaly in the next day's partition.
    records[0]["partition_date"] = day(1)
    warehouse.raw.overwrite(raw(records))
    build_models(warehouse, TODAY)
    assert warehouse.anomalies.read().count() == 1
    files_outside_window = list_part_files(
        f"{warehouse.summary.path}/date_utc={day(32)}"
    )

    def raise_interrupted(*args):
        raise InterruptedError

    landing.land(landed({snapshot_path(1): [records[1]]}))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse.summary, "replace_days", raise_interrupted)
        restate_days(landing, warehouse, [day(1)])
    restate_days(landing, warehouse, [day(1)])

    assert warehouse.anomalies.read().isEmpty()
    assert files_outside_window < list_part_files(warehouse.summary.path)
    assert collect_sorted(warehouse.fact.read()) == collect_sorted(warehouse.staging())
    refreshed_rows = collect_sorted(warehouse.summary.read())
    build_marts(warehouse)
    assert refreshed_rows == collect_sorted(warehouse.summary.read())
