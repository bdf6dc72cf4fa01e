import math
from collections.abc import Iterator
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit, raise_error

from skyledger import schemas
from skyledger.schemas import HOUR_KEY
from skyledger.session import create_scratch_folder
from skyledger.sources.city_list import read_city_list, write_city_list
from skyledger.sources.dataset import Dataset
from skyledger.sources.files import FileStore
from skyledger.sources.landing import Snapshot
from skyledger.sources.tables import DayPartitionedTable, SchemaDriftError
from tests.builders import (
    at,
    cities,
    city,
    day,
    list_part_files,
    make_flag,
    flags,
    utc_timestamp,
    landed,
    raw,
    make_reading,
    collect_sorted,
    snapshot_path,
    stage_records,
)


def temperatures(table: DayPartitionedTable) -> list[tuple]:
    return collect_sorted(table.read(), "location_id", "hour_ts_utc", "temperature_c")


def test_upsert_updates_inserts_and_preserves_unmatched_rows(warehouse):
    fact = warehouse.fact
    fact.upsert(
        stage_records(
            make_reading(c, at(offset)) for c in ("ash", "elm") for offset in (0, 1)
        ),
        HOUR_KEY,
    )
    untouched_files = list_part_files(f"{fact.path}/date_utc={day(0)}")
    older_values = {"temperature_2m": None, "ingested_at_utc": utc_timestamp(2)}
    batch_df = stage_records(
        [make_reading("ash", at(1), **older_values), make_reading("ash", at(2))]
    )
    for _ in range(2):
        fact.upsert(batch_df, HOUR_KEY)
    fact.upsert(batch_df.limit(0), HOUR_KEY)
    assert temperatures(fact) == [
        ("ash", at(0), 12.5),
        ("ash", at(1), None),
        ("ash", at(2), 12.5),
        ("elm", at(0), 12.5),
        ("elm", at(1), 12.5),
    ]
    assert untouched_files <= list_part_files(fact.path)


def crash_at_each_rename(monkeypatch, create_table, write) -> Iterator:
    """Simulate a crash before each rename of a write, yielding a separate table for each crash."""
    original_move = FileStore.move
    for fail_at in count():
        target, move_counter = create_table(f"core/stop{fail_at}"), count()

        def move_or_fail(*args, fail_at=fail_at, move_counter=move_counter):
            if next(move_counter) == fail_at:
                raise InterruptedError
            original_move(*args)

        try:
            with monkeypatch.context() as patch:
                patch.setattr(FileStore, "move", move_or_fail)
                write(target)
        except InterruptedError:
            yield target
        else:
            assert fail_at >= 3
            return


def test_upsert_interrupted_at_any_rename_loses_no_rows(warehouse, monkeypatch):
    existing_df = stage_records(
        make_reading(c, at(offset)) for c in ("ash", "elm") for offset in (0, 1)
    ).cache()
    batch_df = stage_records(
        make_reading("ash", at(offset), temperature_2m=1.0) for offset in (0, 1)
    ).cache()

    def create_table(name: str) -> DayPartitionedTable:
        fact = warehouse.day_table(name, schemas.FACT, "date_utc")
        fact.overwrite(existing_df)
        return fact

    observed_states = set()
    for fact in crash_at_each_rename(
        monkeypatch, create_table, lambda t: t.upsert(batch_df, HOUR_KEY)
    ):
        observed_states.add(tuple(row[2] for row in temperatures(fact)))
        assert fact.row_counts(fact.days()) == {day(0): 2, day(1): 2}
        fact.upsert(batch_df, HOUR_KEY)
        assert [row[2] for row in temperatures(fact)] == [1.0, 1.0, 12.5, 12.5]
        assert not fact.is_mid_swap()
    assert observed_states == {
        (*ash_temps, 12.5, 12.5)
        for ash_temps in ((12.5, 12.5), (1.0, 12.5), (1.0, 1.0))
    }


def test_overwrite_is_atomic_on_interruption_or_failure(warehouse, monkeypatch):
    def create_table(name: str):
        city_table = warehouse.table(name, schemas.LISTED_CITY)
        city_table.overwrite(cities("old"))
        return city_table

    for city_table in crash_at_each_rename(
        monkeypatch, create_table, lambda t: t.overwrite(cities("new"))
    ):
        assert collect_sorted(city_table.read_if_present(), "city_id") in (
            [("old",)],
            [("new",)],
        )

    warehouse.raw.overwrite(raw([make_reading("old", at(0))]))
    for target in (create_table("core/failing"), warehouse.raw):
        with pytest.raises(PySparkException):
            target.overwrite(
                target.read().withColumn("city_id", raise_error("x").cast("string"))
            )
        assert collect_sorted(target.read(), "city_id") == [("old",)]


def test_upsert_writes_once_and_retains_replaced_files(warehouse, monkeypatch):
    warehouse.fact.overwrite(stage_records([make_reading("ash", at(0))]))
    old_file_names = {file.name for file in list_part_files(warehouse.fact.path)}
    writes = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter, "parquet", lambda *args: writes.append(original_write(*args))
    )
    warehouse.fact.upsert(stage_records([make_reading("elm", at(0))]), HOUR_KEY)
    assert len(writes) == 1
    assert {
        file.name for file in list_part_files(f"{warehouse.folder}/core/_swaps")
    } == old_file_names


def test_upsert_rejects_schema_drift_and_reports_differences(warehouse):
    hourly_df = stage_records([make_reading("ash", at(0))])
    warehouse.fact.upsert(hourly_df, HOUR_KEY)
    files_before = list_part_files(warehouse.fact.path)
    drifted_df = hourly_df.drop("is_day").withColumns(
        {"snow": lit(1), "weather_code": lit("2")}
    )
    with pytest.raises(SchemaDriftError) as exc_info:
        warehouse.fact.upsert(drifted_df, HOUR_KEY)
    expected = [("is_day", "removed"), ("snow", "added"), ("weather_code", "retyped")]
    assert exc_info.value.differences == expected
    assert list_part_files(warehouse.fact.path) == files_before


def test_drift_check_uses_stored_schema_not_declared_schema(warehouse):
    hourly_df = stage_records([make_reading("ash", at(0))])
    hourly_df.drop("is_day").write.partitionBy("date_utc").parquet(warehouse.fact.path)
    with pytest.raises(SchemaDriftError, match="is_day added"):
        warehouse.fact.upsert(hourly_df, HOUR_KEY)


def test_replace_days_clears_partitions_without_new_rows(warehouse):
    mart = warehouse.anomalies
    mart.overwrite(flags(make_flag("ash", at(offset)) for offset in range(3)))
    mart.replace_days(
        flags([make_flag("elm", at(1)), make_flag("elm", at(2))]),
        [day(0), day(1), day(9)],
    )
    assert collect_sorted(mart.read(), *HOUR_KEY) == [("ash", at(2)), ("elm", at(1))]
    assert mart.row_counts([day(0), day(1), day(9)]) == {
        day(0): 0,
        day(1): 1,
        day(9): 0,
    }


def test_failed_replace_days_leaves_partition_unchanged(warehouse):
    warehouse.raw.overwrite(raw([make_reading("ash", at(0))]))
    failing_df = warehouse.raw.read().withColumn(
        "city_id", raise_error("lost").cast("string")
    )
    with pytest.raises(PySparkException):
        warehouse.raw.replace_days(failing_df, [day(0)])
    assert collect_sorted(warehouse.raw.read(), "city_id") == [("ash",)]


def test_read_hours_finds_mispartitioned_and_externally_written_rows(warehouse):
    mispartitioned_row = make_reading("elm", at(0), partition_date=day(9))
    warehouse.raw.overwrite(raw([mispartitioned_row, make_reading("oak", at(9))]))
    external_writer = raw(
        [make_reading("ash", at(0)), make_reading("yew", at(1))]
    ).write.mode("append")
    external_writer.partitionBy("partition_date").parquet(warehouse.raw.path)
    actual_df = warehouse.raw.read_hours([day(0)])
    assert actual_df.columns == schemas.RAW.names
    assert collect_sorted(actual_df, "city_id") == [("ash",), ("elm",)]
    assert warehouse.raw.hour_dates() == {day(0), day(1), day(9)}


def test_snapshots_are_write_once(landing):
    path_v1, path_v2, path_v3 = (snapshot_path(0, version) for version in (1, 2, 3))
    row = make_reading("ash", at(0))
    changed_row = make_reading("ash", at(0), temperature_2m=0.0)
    assert [
        r.outcome for r in landing.land(landed({path_v1: [row], path_v2: [row]}))
    ] == ["written"] * 2
    files_before = list_part_files(landing.folder)
    retry_results = landing.land(
        landed({path_v1: [changed_row], path_v2: [row, row], path_v3: [changed_row]})
    )
    assert [result.outcome for result in retry_results] == [
        "reused",
        "refused",
        "written",
    ]
    assert files_before < list_part_files(landing.folder)
    assert Path(landing.folder, path_v1).is_dir()
    actual = collect_sorted(
        landing.read_with_paths(landing.snapshots()), "snapshot_path", "temperature_2m"
    )
    assert actual == [(path_v1, 12.5), (path_v2, 12.5), (path_v3, 0.0)]


def test_uncommitted_snapshot_is_not_listed_and_retry_succeeds(landing, monkeypatch):
    snapshot_df = landed({snapshot_path(0): [make_reading("ash", at(0))]})

    def failing_move(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileStore, "move", failing_move)
        landing.land(snapshot_df)
    assert landing.snapshots() == []
    assert [result.outcome for result in landing.land(snapshot_df)] == ["written"]
    assert landing.read(landing.snapshots()).count() == 1


def test_latest_snapshot_is_selected_by_file_name(landing):
    latest_path = snapshot_path(0, 2, tag="bbbb0000")
    files = {
        snapshot_path(0, 1): [
            make_reading("ash", at(0), ingested_at_utc=utc_timestamp(500))
        ],
        snapshot_path(0, 2, tag="aaaa0000"): [make_reading("ash", at(0))],
        latest_path: [make_reading("ash", at(0))],
        snapshot_path(0, 3, suffix=".tmp"): [make_reading("ash", at(0))],
        snapshot_path(1, suffix=".tmp"): [make_reading("ash", at(1))],
    }
    landing.land(landed(files))
    assert landing.days() == [day(0), day(1)]
    assert landing.latest() == {day(0): Snapshot(day(0), latest_path)}


def test_unsafe_snapshot_paths_stay_inside_partition_directory(landing):
    paths = [
        "../../up.parquet",
        "a b+c%20:*{é}.parquet",
        "_hidden.parquet",
        snapshot_path(5),
    ]
    snapshots_df = landed({path: [make_reading("ash", at(0))] for path in paths})
    landing.land(snapshots_df)
    assert list_part_files(landing.folder) == list_part_files(
        f"{landing.folder}/year=2026/month=07/day=01"
    )
    assert landing.snapshots() == [Snapshot(day(0), path) for path in sorted(paths)]
    assert {result.outcome for result in landing.land(snapshots_df)} == {"reused"}


def test_reads_single_file_snapshot(landing):
    file = Path(landing.folder, snapshot_path(0))
    file.parent.mkdir(parents=True)
    pq.write_table(raw([make_reading("ash", at(0))]).toArrow(), file)
    actual_df = landing.read_with_paths(landing.snapshots())
    assert collect_sorted(actual_df, "snapshot_path", "city_id") == [
        (snapshot_path(0), "ash")
    ]


def test_city_list_csv_round_trip(spark, tmp_path):
    names = [
        ' a, "b" ',
        "two\nlines",
        "cr\r\nlf",
        "lone\rcr",
        "back\\slash\\",
        "#セソ",
        '""',
        "null",
    ]
    cities_df = cities(
        *(city(name, 0.1 + 0.2, -1e-7, city_name=name) for name in names),
        city("far", math.inf, -180.0, city_name=None),
    )
    write_city_list(
        cities_df.union(cities(city("blank", city_name=""))), str(tmp_path / "list")
    )
    expected_df = cities_df.union(cities(city("blank", city_name=None)))
    actual_df = read_city_list(spark, str(tmp_path / "list"))
    assert collect_sorted(actual_df, *schemas.CITY.names) == collect_sorted(
        expected_df, *schemas.CITY.names
    )


def test_opening_dataset_does_not_change_session_config(spark):
    new_session = spark.newSession()
    conf_before = new_session.conf.getAll
    Dataset(new_session, "unused")
    assert new_session.conf.getAll == conf_before


def test_scratch_folder_is_created_under_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert Path(create_scratch_folder(spark, "test")).parent == checkpoint_dir


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *args: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(spark, "test")
