"""Snapshot comparisons keep partition sizes bounded, regardless of file layout or shuffle settings."""

import re

import pytest

from skyledger import schemas
from skyledger.history import revisions
from skyledger.operators import skew
from tests import builders
from tests.builders import make_reading, collect_sorted, table


@pytest.fixture
def landed(monkeypatch):
    monkeypatch.setattr(skew, "TASK_ROWS", 1)
    records = (
        make_reading(
            "ash", builders.at(0, hour), snapshot_path=path, temperature_2m=value
        )
        for path, value in (("1.parquet", 1.0), ("2.parquet", 2.0))
        for hour in range(12)
    )
    return table(schemas.LANDED, records)


@pytest.fixture
def tasks_of(capsys):
    def get_shuffle_partition_count(df) -> int:
        df.explain()
        plan = capsys.readouterr().out
        return int(re.search(r"hashpartitioning.*hour_ts_utc#\d+, (\d+)", plan)[1])

    return get_shuffle_partition_count


def test_convergence_scales_partitions_with_row_count(landed, tasks_of):
    convergence_df = revisions.convergence(landed)
    assert tasks_of(convergence_df) >= 24
    assert collect_sorted(
        convergence_df.filter("changed > 0"), "measure", "changed"
    ) == [("temperature_2m", 12)]


def test_retention_plan_scales_partitions_with_row_count(landed, tasks_of):
    retention_df = revisions.retention_plan(landed, builders.day(30))
    assert tasks_of(retention_df) >= 24
    assert collect_sorted(retention_df, "same_as_previous") == [(None,), (False,)]


def test_diff_snapshots_scales_partitions_with_row_count(landed, tasks_of):
    diff_df = revisions.diff_snapshots(landed)
    assert tasks_of(diff_df) >= 24
    assert collect_sorted(diff_df, "changed_columns") == [(["temperature_2m"],)] * 12
