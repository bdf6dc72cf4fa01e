"""Sorts and aggregations scale their partition count with input size to keep task sizes bounded."""

import pytest
from pyspark.sql.functions import spark_partition_id

from skyledger.analysis.gaps import fill_series_gaps, find_stuck_runs
from skyledger.operators import skew
from tests.builders import at, day, make_reading, collect_sorted, stage_records


@pytest.fixture
def hours(monkeypatch):
    monkeypatch.setattr(skew, "TASK_ROWS", 72)
    return stage_records(
        make_reading(f"town-{i}", at(0, hour)) for i in range(40) for hour in range(24)
    )


def count_nonempty_partitions(df) -> int:
    return len(set(collect_sorted(df.select(spark_partition_id()))))


def test_find_stuck_runs_scales_partitions_with_row_count(hours):
    runs_df = find_stuck_runs(hours)
    assert collect_sorted(runs_df, "stuck_hours") == [(24,)] * 120
    assert count_nonempty_partitions(runs_df) > 16


def test_fill_series_gaps_scales_partitions_with_row_count(hours):
    filled_df = fill_series_gaps(hours, hours.select("location_id").distinct(), day(1))
    assert (
        collect_sorted(filled_df, "temperature_c", "cloud_cover_pct")
        == [(None, 40.0)] * 960
    )
    assert count_nonempty_partitions(filled_df) > 16
