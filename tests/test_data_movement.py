"""Tests that jobs avoid unnecessary shuffles and limit the size of input splits."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from skyledger import schemas
from skyledger.history import queries as history
from skyledger.models.staging import stage_observations
from skyledger.operators.checks import exists_in, unique_hours
from skyledger.operators.repeats import (
    split_duplicate_candidates,
    split_merge_candidates,
)
from skyledger.plans.build import build_and_check, build_dimensions
from skyledger.plans.fact import merge_changes, merge_window
from skyledger.plans.marts import build_anomalies, refresh_marts, restate_days
from skyledger.plans.reconcile import reconcile
from skyledger.reports.explorer import build_explorer_responses
from skyledger.schemas import HOUR_KEY, RAW_KEY
from skyledger.sources import folders
from skyledger.sources.sql_access import STAGING, open_catalog
from skyledger.sources.tables import ParquetSource
from skyledger.streaming.feeds import run_available_now, replay, watch
from skyledger.streaming.hours import DailyRollupStream
from tests import builders
from tests.builders import (
    BASELINE_TEMPERATURES,
    at,
    cities,
    utc_timestamp,
    make_noon_series,
    raw,
    make_reading,
    collect_sorted,
    stage_records,
)


@pytest.fixture
def plan_of(capsys, settings):
    """Disable automatic broadcast joins and return a function that gets a DataFrame's physical plan."""
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def written(monkeypatch, plan_of):
    """Return a function that gets the plan of the last write to a path containing the given name."""
    dfs_by_path = {}
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, path, *args, **kwargs):
        dfs_by_path[path] = writer._df
        original_parquet(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return lambda name: plan_of(
        [dfs_by_path[path] for path in dfs_by_path if name in path][-1]
    )


@pytest.fixture
def splits_at(monkeypatch):
    """Return a function that patches a Spark action to record maxPartitionBytes on each call."""

    def spy_on(cls: type, method_name: str) -> list[str]:
        split_sizes = []
        original_action = getattr(cls, method_name)

        def record_split_size(instance, *args, **kwargs):
            session = (
                instance._df if cls is DataFrameWriter else instance
            ).sparkSession
            split_sizes.append(session.conf.get("spark.sql.files.maxPartitionBytes"))
            return original_action(instance, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, record_split_size)
        return split_sizes

    return spy_on


@pytest.fixture
def refetched(tmp_path) -> str:
    """Return an input directory with two snapshots of one hour, the second revising its temperature."""
    files = {
        f"{i}.parquet": [make_reading("ash", at(0), temperature_2m=float(i))]
        for i in (1, 2)
    }
    builders.landed(files).write.parquet(f"{tmp_path}/landed_rows.parquet")
    return str(tmp_path)


@pytest.fixture
def exported(spark, tmp_path) -> ParquetSource:
    """Return a Parquet source for a single-row raw table."""
    raw([make_reading("ash", at(0), temperature_2m=3.0)]).write.parquet(
        f"{tmp_path}/raw"
    )
    return ParquetSource(spark, f"{tmp_path}/raw", schemas.RAW)


def versions() -> list[dict]:
    """Return readings with zero to four versions per hour.

    Also includes an exact duplicate, a half-hour timestamp and a row in the wrong date partition.
    """
    rng = random.Random(0)
    records = [
        make_reading(
            city_id,
            at(day_offset, hour),
            ingested_at_utc=utc_timestamp(9 + version),
            temperature_2m=float(version),
        )
        for city_id, version_counts in {
            "ash": [1],
            "elm": [0, 1, 1, 2],
            "oak": [0, 1, 3, 4],
        }.items()
        for day_offset in range(3)
        for hour in range(24)
        for version in range(rng.choice(version_counts))
    ]
    wrong_partition_record = make_reading(
        "ash", at(1, 5), partition_date=builders.day(0)
    )
    return [
        *records,
        records[0],
        make_reading("ash", at(2, 3.5)),
        wrong_partition_record,
    ]


@pytest.mark.parametrize("words", [1, 2**20])
def test_duplicate_keys_are_never_classified_as_unique(words):
    records = [*versions(), *[make_reading(None, at(0), hour_ts_utc=None)] * 2]
    key_counts = Counter(
        (record["city_id"], record["hour_ts_utc"]) for record in records
    )
    split_dfs = split_duplicate_candidates(raw(records), RAW_KEY, words)
    candidate_keys, unique_keys = (collect_sorted(df, *RAW_KEY) for df in split_dfs)
    assert Counter(candidate_keys + unique_keys) == key_counts
    assert all(key_counts[key] == 1 for key in unique_keys)
    assert words == 1 or sum(city_id == "ash" for city_id, _ in candidate_keys) == 6


def test_duplicated_days_cause_few_false_positive_candidates():
    def make_hourly_readings(city_id: str, num_days: int) -> list[dict]:
        return [
            make_reading(city_id, at(day_offset, hour))
            for day_offset in range(num_days)
            for hour in range(24)
        ]

    duplicate_records = make_hourly_readings("ash", 32) * 2
    unique_records = make_hourly_readings("elm", 200)
    candidates_df, _ = split_duplicate_candidates(
        raw(duplicate_records + unique_records), RAW_KEY, words=64
    )
    candidate_counts = Counter(
        city_id for (city_id,) in collect_sorted(candidates_df, "city_id")
    )
    assert candidate_counts["ash"] == len(duplicate_records)
    assert candidate_counts["elm"] <= len(unique_records) // 100


def test_in_place_staging_matches_default_staging():
    inputs = raw(versions()), cities("ash", "elm", "oak")
    in_place_df = stage_observations(*inputs, in_place=True)
    assert collect_sorted(in_place_df) == collect_sorted(stage_observations(*inputs))


def test_prefiltered_checks_find_all_violations():
    hours_df = stage_records(
        make_reading("ash", at(0, hour)) for hour in (0, 0.5, 1, 2)
    )
    later_df = stage_records(
        [make_reading("ash", at(0, 2)), make_reading("ash", at(0, 3))]
    )
    assert collect_sorted(
        unique_hours(HOUR_KEY).violations(hours_df.union(later_df))
    ) == [("ash", at(0, 2), 2)]
    check = exists_in(HOUR_KEY, hours_df.select(HOUR_KEY), sparse=True)
    assert collect_sorted(check.violations(later_df)) == [("ash", at(0, 3), 1)]


def test_write_by_day_shuffles_only_above_open_file_limit(
    warehouse, written, monkeypatch
):
    raw_df = raw(versions()).coalesce(1)
    for max_open_files, expect_shuffle in ((3, False), (2, True)):
        monkeypatch.setattr(folders, "OPEN_FILES", max_open_files)
        warehouse.raw.overwrite(raw_df, by_day=True)
        assert ("Exchange" in written("weather_observations")) == expect_shuffle
        assert collect_sorted(warehouse.raw.read()) == collect_sorted(raw_df)


def test_snapshots_land_without_a_shuffle(landing, written):
    records = [
        make_reading("ash", at(day_offset), snapshot_path="one.parquet")
        for day_offset in range(2)
    ]
    landing.land(builders.table(schemas.LANDED, records))
    assert "hashpartitioning" not in written("_incoming")
    assert landing.read(landing.snapshots()).count() == 2


def test_small_tasks_keeps_user_config_and_restores_defaults(spark):
    session, (unset_key, user_set_key, *_) = spark.newSession(), folders.TASK_SETTINGS
    session.conf.set(user_set_key, "1g")
    with folders.small_tasks(session):
        with folders.small_tasks(session):
            assert session.conf.get(user_set_key) == "1g"
        assert session.conf.get(unset_key) == folders.TASK_SETTINGS[unset_key]
    assert (session.conf.get(unset_key, None), session.conf.get(user_set_key)) == (
        None,
        "1g",
    )


def test_restate_days_writes_fact_without_extra_shuffle(warehouse, landing, written):
    builders.seed_cities(warehouse, "ash")
    warehouse.raw.overwrite(raw([make_reading("ash", at(0))]))
    build_and_check(warehouse, builders.day(1), "warn")
    revised = make_reading(
        "ash", at(0), snapshot_path="one.parquet", temperature_2m=3.0
    )
    landing.land(builders.table(schemas.LANDED, [revised]))
    restate_days(landing, warehouse, landing.days())
    assert "Exchange" not in written("fct_hourly_weather").partition("Union")[0]
    assert collect_sorted(warehouse.summary.read(), "temp_c_max") == [(3.0,)]


def test_staging_view_broadcasts_small_city_table(spark, warehouse, plan_of):
    builders.seed_cities(warehouse, "ash")
    warehouse.raw.overwrite(raw([make_reading("ash", at(0))]))
    with open_catalog(warehouse):
        assert plan_of(spark.table(STAGING)).count("hashpartitioning") == 1


@pytest.mark.parametrize(("files", "in_place"), [(64, True), (0, False)])
def test_upsert_shuffles_only_conflicting_keys_below_file_limit(
    warehouse, written, monkeypatch, files, in_place
):
    def make_batch(version: int, *hours: int):
        overrides = {
            "ingested_at_utc": utc_timestamp(version),
            "temperature_2m": float(version),
        }
        return stage_records(
            make_reading("ash", at(0, hour), **overrides) for hour in hours
        )

    monkeypatch.setattr("skyledger.sources.tables.FILES_PER_DAY", files)
    for batch_df in (
        make_batch(5, 0, 1, 2),
        make_batch(4, 1, 3).union(make_batch(6, 2)),
    ):
        warehouse.fact.upsert(
            batch_df, HOUR_KEY, version="ingested_at_utc", by_day=True
        )
    assert (
        "Exchange" not in written("fct_hourly_weather").partition("Union")[0]
    ) == in_place
    stored_rows = collect_sorted(warehouse.fact.read(), "hour_ts_utc", "temperature_c")
    assert [temperature for _, temperature in stored_rows] == [5.0, 5.0, 6.0, 4.0]


def test_build_anomalies_packs_rows_before_shuffle(warehouse, written):
    warehouse.fact.overwrite(
        stage_records(make_noon_series("ash", [*BASELINE_TEMPERATURES, 20.0]))
    )
    build_anomalies(warehouse)
    assert re.search(
        r"Exchange hash.*\n.*Project.*\n.*MapInArrow", written("weather_anomalies")
    )
    assert collect_sorted(warehouse.anomalies.read(), "z_score") == [
        (pytest.approx(10.0),)
    ]


def test_refresh_marts_packs_history_before_shuffle(warehouse, written):
    builders.seed_cities(warehouse, "ash")
    build_dimensions(warehouse, builders.day(20))
    warehouse.fact.overwrite(
        stage_records(make_noon_series("ash", [*BASELINE_TEMPERATURES, 20.0]))
    )
    refresh_marts(warehouse, [builders.day(15)])
    assert re.search(
        r"Exchange hash.*\n.*Project.*\n.*MapInArrow", written("weather_anomalies")
    )
    assert collect_sorted(warehouse.summary.read(), "date_utc", "anomaly_count") == [
        (builders.day(15), 1)
    ]


def test_snapshot_retention_uses_small_input_splits(spark, refetched, splits_at):
    split_sizes = splits_at(DataFrameWriter, "parquet")
    retention_df = history.snapshot_retention(spark, refetched)
    assert split_sizes == ["16m"]
    assert collect_sorted(retention_df, "same_as_previous") == [(None,), (False,)]


def test_revision_queries_use_small_input_splits(spark, refetched, splits_at):
    split_sizes = splits_at(DataFrameWriter, "parquet")
    revisions_df = history.snapshot_revisions(spark, refetched)
    convergence_df = history.convergence_by_age(spark, refetched)
    assert split_sizes == ["16m", "16m"]
    assert collect_sorted(revisions_df, "change_type", "changed_columns") == [
        ("revised", ["temperature_2m"])
    ]
    assert collect_sorted(convergence_df.filter("changed > 0"), "measure") == [
        ("temperature_2m",)
    ]


def test_merge_candidates_exclude_fully_replaced_days():
    old_and_new_hours = {
        "same": ([0, 23], [0, 23]),
        "longer": ([1], [1, 2]),
        "added": ([], [5]),
        "shorter": ([1, 2], [1]),
        "untouched": ([3], []),
        "doubled": ([1], [1, 1]),
        "shifted": ([1.5], [1]),
        None: ([1, None], [1]),
    }

    def make_merge_input(is_new: bool):
        records = (
            make_reading(
                city_id, at(0), hour_ts_utc=None if hour is None else at(0, hour)
            )
            for city_id, hours in old_and_new_hours.items()
            for hour in hours[is_new]
        )
        return raw(records).selectExpr("*", f"{is_new} AS new")

    combined_df = make_merge_input(False).union(make_merge_input(True))
    split_dfs = split_merge_candidates(combined_df, RAW_KEY, combined_df.new)
    candidate_counts, replacement_counts = (
        Counter(city_id for (city_id,) in collect_sorted(df, "city_id"))
        for df in split_dfs
    )
    assert candidate_counts == {
        "shorter": 3,
        "untouched": 1,
        "doubled": 3,
        "shifted": 1,
        None: 1,
    }
    assert replacement_counts == {
        "same": 2,
        "longer": 2,
        "added": 1,
        "shifted": 1,
        None: 1,
    }


def test_merge_changes_avoids_full_shuffle_and_keeps_unmatched_rows(warehouse, written):
    builders.seed_cities(warehouse, "ash", "elm")
    existing_keys = [("ash", at(0, 0)), ("elm", at(0, 0)), ("elm", at(0, 1))]
    warehouse.fact.overwrite(
        stage_records(make_reading(*key, temperature_2m=1.0) for key in existing_keys)
    )
    warehouse.raw.overwrite(
        raw(make_reading(*key, temperature_2m=2.0) for key in existing_keys[:2])
    )
    merge_changes(warehouse)
    assert "Exchange" not in written("fct_hourly_weather").partition("Union")[0]
    merged_rows = collect_sorted(warehouse.fact.read(), "location_id", "temperature_c")
    assert merged_rows == [("ash", 2.0), ("elm", 1.0), ("elm", 2.0)]


def test_reconcile_uses_small_input_splits_and_avoids_full_shuffle(
    warehouse, landing, written, splits_at
):
    builders.seed_cities(warehouse, "ash")
    warehouse.fact.overwrite(stage_records([make_reading("ash", at(0))]))
    archive = builders.ResponseLogBuilder()
    archive.good_run("morning", builders.day(0), ["ash"], temperature_2m=[3.0] * 24)
    split_sizes = splits_at(DataFrameWriter, "parquet")
    reconcile(
        landing,
        warehouse,
        archive.responses,
        archive.runs,
        builders.day(1),
        checked=False,
    )
    assert split_sizes[0] == "16m"
    assert "Exchange" not in written("fct_hourly_weather").partition("Union")[0]
    assert collect_sorted(warehouse.fact.read(), "temperature_c") == [(3.0,)] * 24


def test_explorer_semi_join_prefilter_preserves_results(plan_of):
    flags_df = builders.flags(
        builders.make_flag(city_id, at(day_offset), z)
        for city_id in ("ash", "elm")
        for day_offset, z in ((0, 4.0), (1, -4.0))
    )
    filters = [
        {},
        {"location_id": "elm", "variable": "temperature_c"},
        {"z_sign": "sideways"},
    ]
    request_records = (
        {"request_id": i, "page": "explorer", **params}
        for i, params in enumerate(filters)
    )
    requests_df = builders.table(schemas.REPORT_REQUEST, request_records)
    prefiltered_df = build_explorer_responses(requests_df, flags_df, skim=True)
    assert re.search("BroadcastHashJoin.*LeftSemi", plan_of(prefiltered_df))
    rows = collect_sorted(prefiltered_df)
    assert len(rows) == 7
    assert rows == collect_sorted(build_explorer_responses(requests_df, flags_df))


def test_build_checks_use_small_input_splits(warehouse, written, splits_at):
    builders.seed_cities(warehouse, "ash")
    raw_df = raw(make_reading("ash", at(0, hour)) for hour in range(24))
    warehouse.raw.overwrite(raw_df)
    split_sizes = splits_at(type(raw_df), "collect")
    results = build_and_check(warehouse, builders.day(1))
    assert set(split_sizes) == {"16m"}
    assert "MapInArrow" in written("weather_anomalies")
    assert [result.status for result in results] == ["passed"] * 6


def test_merge_window_is_idempotent_and_avoids_full_shuffle(warehouse, written):
    builders.seed_cities(warehouse, "ash", "elm", "oak")
    warehouse.raw.overwrite(raw(versions()))
    warehouse.fact.overwrite(stage_records(versions()))
    rows_before = collect_sorted(warehouse.fact.read())
    merge_window(warehouse)
    assert "Exchange" not in written("fct_hourly_weather").partition("Union")[0]
    assert collect_sorted(warehouse.fact.read()) == rows_before


def test_initial_fact_load_avoids_full_shuffle(warehouse, written):
    builders.seed_cities(warehouse, "ash", "elm", "oak")
    warehouse.raw.overwrite(raw(versions()))
    merge_changes(warehouse)
    assert "Exchange" not in written("fct_hourly_weather").partition("Union")[0]
    assert collect_sorted(warehouse.fact.read()) == collect_sorted(
        stage_records(versions())
    )


def test_replay_copies_table_with_zstd_compression(exported, tmp_path):
    file_names = []
    stream_df = replay(exported).select("_metadata.file_name")
    run_available_now(
        stream_df,
        lambda batch_df, _: file_names.extend(collect_sorted(batch_df)),
        f"{tmp_path}/progress",
    )
    assert [name.endswith(".zstd.parquet") for (name,) in file_names] == [True]


def test_micro_batch_staging_uses_small_input_splits(warehouse, exported, splits_at):
    builders.seed_cities(warehouse, "ash")
    stream = DailyRollupStream(warehouse)
    split_sizes = splits_at(DataFrameWriter, "parquet")
    stream.run(watch(exported))
    assert set(split_sizes) == {"16m"}
    assert collect_sorted(stream.days.read(), "hours_observed", "temp_c_max") == [
        (1, 3.0)
    ]


def test_collecting_batch_dates_uses_small_input_splits(warehouse, splits_at):
    first_df, second_df = (
        stage_records([make_reading("ash", at(day_offset))]) for day_offset in range(2)
    )
    split_sizes = splits_at(type(first_df), "collect")
    warehouse.fact.overwrite(first_df, by_day=True)
    warehouse.fact.upsert(second_df, HOUR_KEY)
    assert split_sizes == ["16m", "16m"]
    assert collect_sorted(warehouse.fact.read(), "hour_ts_utc") == [(at(0),), (at(1),)]
