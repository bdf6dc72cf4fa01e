import math

import pytest
from skyledger.history.revisions import retention_plan, diff_snapshots
from skyledger.schemas import FLAG_KEY
from tests.builders import (
    at,
    cities,
    day,
    utc_timestamp,
    landed,
    raw,
    make_reading,
    collect_sorted,
    snapshot_path,
)


def test_revisions_use_null_safe_measure_comparison():
    def make_snapshot(ingested_day: int, **temperatures) -> list[dict]:
        return 2 * [
            make_reading(
                city_id,
                at(0),
                temperature_2m=temperature,
                ingested_at_utc=utc_timestamp(ingested_day),
            )
            for city_id, temperature in temperatures.items()
        ]

    files = {
        snapshot_path(0, 1): make_snapshot(
            1, nan=math.nan, null=None, filled=None, gone=1.0
        ),
        snapshot_path(0, 2): make_snapshot(
            2, nan=math.nan, null=None, filled=2.0, new=3.0
        ),
        snapshot_path(0, 3): make_snapshot(
            3, nan=math.nan, null=None, filled=2.0, new=3.0
        ),
        snapshot_path(0, 2, suffix=".tmp"): make_snapshot(2, stray=9.0),
    }
    assert collect_sorted(
        diff_snapshots(landed(files)), "city_id", "change_type", "changed_columns"
    ) == [
        ("filled", "revised", ["temperature_2m"]),
        ("gone", "removed", []),
        ("new", "added", []),
    ]
    for today, middle_snapshot_action in ((day(8), "keep_open"), (day(9), "prune")):
        plan_rows = collect_sorted(retention_plan(landed(files), today))
        assert [row[-2:] for row in plan_rows] == [
            ("keep_first", None),
            (middle_snapshot_action, False),
            ("stray", None),
            ("keep_latest", True),
        ]
