"""Test streaming jobs across restarts between input files and micro-batch replays after a crash."""

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from skyledger import schemas
from skyledger.plans.build import build_models
from skyledger.plans.ingestion import ingest
from skyledger.sources.tables import ParquetSource, UnpartitionedTable
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.feeds import run_available_now, replay, watch
from skyledger.streaming.hours import AnomalyStream, DailyRollupStream
from skyledger.streaming.monitors import monitor_freshness, monitor_snapshots
from skyledger.streaming.refresh import refresh_from_landing_zone
from skyledger.streaming.responses import CallBudget, ResponseRouter
from tests.builders import (
    BASELINE_TEMPERATURES,
    ResponseLogBuilder,
    at,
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
)


@pytest.fixture
def deliver(spark, tmp_path: Path):
    """Return a function that appends one file to a source table and returns the table as a stream."""

    def append_and_stream(df):
        source = UnpartitionedTable(spark, str(tmp_path / "feed"), df.schema)
        source.append(df.coalesce(1))
        return watch(source, bytes_per_batch=1)

    return append_and_stream


def crash_and_restart(job, stream_df) -> None:
    """Fail a job after it writes a micro-batch but before the checkpoint commit, then restart it."""

    def handle_and_crash(batch_df, batch_id):
        type(job).handle(job, batch_df, batch_id)
        raise InterruptedError("the batch was stored")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(job, "handle", handle_and_crash)
        with pytest.raises(StreamingQueryException, match="the batch was stored"):
            job.run(stream_df)
    job.run(stream_df)


def test_rollup_retracts_revised_max_and_ignores_stale_versions(warehouse, deliver):
    seed_cities(warehouse, "ash")
    job = DailyRollupStream(warehouse)

    def make_version(ingested_day: int, temperature: float | None) -> dict:
        return make_reading(
            "ash",
            at(1),
            ingested_at_utc=utc_timestamp(ingested_day),
            temperature_2m=temperature,
        )

    other_rows = [
        make_reading("ash", at(0)),
        make_reading("ash", at(1, 5)),
        make_reading("unlisted", at(1)),
    ]
    job.run(deliver(raw([make_version(3, 40.0), *other_rows])))
    untouched_files = list_part_files(f"{warehouse.fact.path}/date_utc={day(0)}")
    crash_and_restart(job, deliver(raw([make_version(4, None)])))
    job.run(deliver(raw([make_version(2, 99.0), make_version(3, 40.0)])))
    actual = collect_sorted(job.days.read(), "date_utc", "hours_observed", "temp_c_max")
    assert actual == [(day(0), 1, 12.5), (day(1), 2, 12.5)]
    assert untouched_files < list_part_files(warehouse.fact.path)


def test_late_rows_raise_rescore_and_withdraw_a_flag(warehouse, deliver):
    seed_cities(warehouse, "ash")
    job = AnomalyStream(warehouse)

    def make_baseline_revision(ingested_day: int, temperature: float):
        return raw(
            make_noon_series(
                "ash", [temperature], ingested_at_utc=utc_timestamp(ingested_day)
            )
        )

    job.run(deliver(raw(make_noon_series("ash", [*BASELINE_TEMPERATURES, 20.0]))))
    crash_and_restart(job, deliver(make_baseline_revision(101, 10.0)))
    job.run(deliver(make_baseline_revision(101, 10.0)))
    assert job.standing_flags().count() == 1
    job.run(deliver(make_baseline_revision(102, 40.0)))
    changelog = collect_sorted(job.log.read_before(None), "batch_no", "change")
    assert changelog == [(0, "raised"), (1, "rescored"), (3, "withdrawn")]
    assert job.standing_flags().isEmpty()


def test_each_response_is_routed_exactly_once(warehouse, deliver):
    response_log = ResponseLogBuilder()
    response_log.good_run("run", day(0), ["ash"])
    response_log.respond("run", ["ash"], None, status_code=429)
    router = ResponseRouter(warehouse, response_log.runs)
    crash_and_restart(router, deliver(response_log.responses))
    response_log.respond("run", ["ash"], None, status_code=None, attempt=4)
    response_log.respond("run", ["ash"], None, status_code=404)
    response_log.respond("run", ["ash"], [make_city_payload(day(1))])
    response_log.respond("other", ["ash"], [make_city_payload(day(0))])
    router.run(deliver(response_log.responses))
    assert collect_sorted(router.report()) == [
        (0, "decoded", None, 24),
        (1, "retry", None, 0),
        (2, "quarantine", "exhausted", 0),
        (3, "quarantine", "http_error", 0),
        (4, "quarantine", "rule_7", 0),
        (5, "quarantine", "unknown_run", 0),
    ]
    assert (router.retry_queue.read().count(), router.quarantine.read().count()) == (
        1,
        4,
    )
    with_body_df = router.quarantine.read().filter("body IS NOT NULL")
    assert collect_sorted(with_body_df, "reason") == [("rule_7",), ("unknown_run",)]


def test_call_budget_ignores_late_duplicates(warehouse, deliver):
    response_log = ResponseLogBuilder()
    budget = CallBudget(warehouse)
    for _ in range(600):
        response_log.respond("run", [], None)
    crash_and_restart(budget, deliver(response_log.responses))
    assert collect_sorted(budget.report(), "calls", "over_limit") == [(600, False)] * 3
    response_log.respond("run", [], None, status_code=429)
    budget.run(deliver(response_log.responses))
    assert collect_sorted(
        budget.report(), "period", "calls", "throttled", "over_limit"
    ) == [
        ("day", 601, 1, False),
        ("hour", 601, 1, False),
        ("minute", 601, 1, True),
    ]


def test_snapshot_checks_accumulate_across_batches(warehouse, deliver):
    seed_cities(warehouse, "ash")
    rows = [make_reading("ash", at(0, hour), temperature_2m=None) for hour in range(24)]
    for batch_rows, expected in ((rows[:10], (10, False)), (rows[10:], (24, True))):
        files = {
            snapshot_path(0): batch_rows,
            snapshot_path(0, suffix=".tmp"): batch_rows,
        }
        (result,) = (
            monitor_snapshots(warehouse, deliver(landed(files))).read().collect()
        )
        assert (result.null_counts[0], result.row_count_ok) == expected


def test_snapshot_monitor_rewrites_only_affected_partitions(warehouse, deliver):
    def check_snapshot(day_offset: int, version: int):
        snapshot_df = landed(
            {snapshot_path(day_offset, version): [make_reading("ash", at(day_offset))]}
        )
        return monitor_snapshots(warehouse, deliver(snapshot_df))

    seed_cities(warehouse, "ash")
    initial_files = check_snapshot(0, 1).read().inputFiles()
    check_snapshot(1, 1)
    checks_table = check_snapshot(1, 2)
    assert checks_table.read_days([day(0)]).inputFiles() == initial_files
    assert checks_table.row_counts(checks_table.days()) == {day(0): 1, day(1): 2}


def test_freshness_tracks_latest_load_and_includes_cities_without_data(
    warehouse, deliver
):
    age_hours = {"fresh": 35.5, "late": 36, "stale": 48, "future": -1}
    seed_cities(warehouse, "silent", *age_hours)
    rows = [
        make_reading(name, at(0), ingested_at_utc=utc_timestamp(10, -age))
        for name, age in age_hours.items()
    ]
    monitor_freshness(warehouse, deliver(raw(rows)), utc_timestamp(10, 0))
    older_df = raw([make_reading("fresh", at(0), ingested_at_utc=utc_timestamp(1))])
    freshness_df = monitor_freshness(
        warehouse, deliver(older_df), utc_timestamp(10, 0)
    ).read()
    assert dict(collect_sorted(freshness_df, "location_id", "status")) == {
        "fresh": "pass",
        "late": "warn",
        "stale": "fail",
        "future": "fail",
        "silent": "fail",
    }


def test_refresh_ignores_late_arriving_older_snapshot(landing, warehouse):
    seed_cities(warehouse, "ash")
    warehouse.raw.overwrite(
        raw([make_reading("ash", at(0)), make_reading("ash", at(0, 1))])
    )
    build_models(warehouse, day(5))
    for version in (2, 1):
        revised_row = make_reading("ash", at(0), temperature_2m=float(version))
        landing.land(landed({snapshot_path(0, version): [revised_row]}))
        refresh_from_landing_zone(landing, warehouse)
        assert collect_sorted(
            warehouse.summary.read(), "temp_c_max", "hours_observed"
        ) == [(2.0, 1)]
    assert warehouse.raw.read().columns == schemas.RAW.names


def test_refresh_skips_snapshot_blocked_by_ingestion(landing, warehouse):
    seed_cities(warehouse, "ash", "elm")
    response_log = ResponseLogBuilder()
    response_log.good_run("complete", day(0), ["ash", "elm"], utc_timestamp(1))
    response_log.good_run("partial", day(0), ["ash"], utc_timestamp(2))
    warehouse.raw.create()
    build_models(warehouse, day(5))
    ingest(landing, warehouse, response_log.responses, response_log.runs)
    assert len(landing.snapshots()) == 2
    refresh_from_landing_zone(landing, warehouse)
    assert warehouse.raw.read().count() == warehouse.fact.read().count() == 48


LAYOUTS = {
    "one file": lambda df, path: pq.write_table(df.toArrow(), path),
    "many files": lambda df, path: df.repartition(7).write.parquet(path),
    "day folders": lambda df, path: df.write.partitionBy("partition_date").parquet(
        path
    ),
}


@pytest.mark.parametrize(
    ("layout", "open_stream"),
    [
        *((layout, replay) for layout in LAYOUTS),
        ("day folders", partial(watch, bytes_per_batch=1)),
    ],
)
def test_table_streams_all_rows_in_multiple_batches_for_any_layout(
    spark, tmp_path, layout, open_stream
):
    files = {
        snapshot_path(offset): [
            make_reading("ash", at(offset, hour)) for hour in range(24)
        ]
        for offset in range(4)
    }
    df = landed(files).coalesce(1)
    source = ParquetSource(spark, f"{tmp_path}/table", schemas.LANDED)
    LAYOUTS[layout](df, source.path)

    batches = []
    run_available_now(
        open_stream(source),
        lambda batch_df, _: batches.append(collect_sorted(batch_df, *df.columns)),
        f"{tmp_path}/seen",
    )
    assert len(batches) >= 3
    assert sorted(row for batch in batches for row in batch) == collect_sorted(df)

    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    seed_cities(warehouse, "ash")
    checks_df = monitor_snapshots(warehouse, open_stream(source)).read()
    assert collect_sorted(checks_df, "partition_date", "bounds_ok") == [
        (day(offset), True) for offset in range(4)
    ]
