"""End-to-end query tests on small synthetic inputs with hand-computed expected results."""

import math
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from skyledger.catalog import discover_queries
from tests.builders import (
    BASELINE_TEMPERATURES,
    at,
    cities,
    city,
    day,
    utc_timestamp,
    landed,
    make_noon_series,
    raw,
    make_reading,
    collect_sorted,
    snapshot_path,
)

SPIKE_HOUR = at(15, 12)


@pytest.fixture
def query(spark, tmp_path):
    """Return a function that runs a named query on the given raw rows, cities and snapshots."""

    def run_query(
        name: str,
        rows: list[dict],
        city_specs=("ash",),
        files: dict | None = None,
        **options,
    ):
        tables = {
            "weather_observations": raw(rows),
            "cities": cities(*city_specs),
            "landed_rows": landed(files or {}),
        }
        for table_name, df in tables.items():
            pq.write_table(df.toArrow(), tmp_path / f"{table_name}.parquet")
        return discover_queries()[name](spark, str(tmp_path), **options)

    return run_query


def make_spike_series(city_id: str, z: float | None, **overrides) -> list[dict]:
    """Return 15 baseline noon readings followed by one with z-score ``z`` at ``SPIKE_HOUR``."""
    return make_noon_series(
        city_id, [*BASELINE_TEMPERATURES, None if z is None else 10 + z], **overrides
    )


def test_local_day_summary_respects_timezone_and_dst(query):
    temperatures = {
        datetime(2026, 10, 24, 21): 1.0,
        datetime(2026, 10, 24, 22): 2.0,
        datetime(2026, 10, 25, 22): 6.0,
    }
    rows = [
        make_reading(city_id, hour, temperature_2m=temperature, precipitation=None)
        for city_id in ("ash", "elm")
        for hour, temperature in temperatures.items()
    ]
    assert collect_sorted(
        query("local_day_summary", rows, ["ash", city("elm", timezone="europe/berlin")])
    ) == [
        ("ash", date(2026, 10, 24), 1, 1, 1, None, 1, 24, 0),
        ("ash", date(2026, 10, 25), 2, 6, 4, None, 2, 25, 0),
    ]


def test_monthly_rollup_weights_hours_equally(query):
    readings = [
        ("ash", 0, 0.0),
        ("ash", 1, 3.0),
        ("ash", 2, None),
        ("elm", 0, 9.0),
        ("elm", -1, 50.0),
    ]
    rows = [
        make_reading(city_id, at(day_offset), temperature_2m=t, precipitation=0.5)
        for city_id, day_offset, t in readings
    ]
    assert collect_sorted(
        query("monthly_climate_rollup", rows, [city("ash", country="A"), "elm"])
    ) == [
        ("country", day(0), "unknown", "A", 1, 3, 0, 1.5, 3, 1.5, 0),
        ("country", day(0), "unknown", "unknown", 1, 1, 9, 9, 9, 0.5, 0),
        ("month", day(0), "all", "all", 2, 4, 0, 4, 9, 2, 0),
        ("zone", day(0), "unknown", "all", 2, 4, 0, 4, 9, 2, 0),
    ]


def test_day_night_contrast_is_null_during_polar_day(query):
    rows = [
        make_reading(city_id, at(4, hour), temperature_2m=float(hour))
        for city_id in ("ash", "pole")
        for hour in (1, 12)
    ]
    assert collect_sorted(
        query("day_night_contrast", rows, ["ash", city("pole", 80.0)])
    ) == [
        ("ash", date(2026, 6, 29), 1, 1, 12, 1, 11, 0, 0),
        ("pole", date(2026, 6, 29), 2, 0, 6.5, None, None, 0, None),
    ]


def test_wind_rose_wraps_directions_and_excludes_out_of_range_speeds(query):
    winds = [
        (360.0, 0.0),
        (-11.25, 300.0),
        (5.0, 30.0),
        (11.25, 8.0),
        (90.0, 301.0),
        (None, 5.0),
    ]
    rows = [
        make_reading(
            "ash", at(0, hour), wind_direction_10m=direction, wind_speed_10m=speed
        )
        for hour, (direction, speed) in enumerate(winds)
    ]
    sectors = {row[1]: row[2:] for row in collect_sorted(query("wind_rose", rows))}
    assert (sectors.pop("N"), sectors.pop("NNE")) == (
        (3, 0.75, 110, 300),
        (1, 0.25, 8, 8),
    )
    assert list(sectors.values()) == [(0, 0, None, None)] * 14


def test_baseline_coverage_counts_each_hour_in_one_category(query):
    rows = make_noon_series("ash", [*BASELINE_TEMPERATURES, 7.0, None])
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted(query("baseline_coverage", rows, ["ash", "elm"]))
    }
    assert actual["ash", "temperature_c"] == (17, 1, 14, 0, 0, 1, 1, 0.5)
    assert actual["ash", "wind_speed_kmh"] == (17, 0, 14, 3, 0, 0, 0, None)
    assert actual["elm", "precipitation_mm"] == (0, 0, 0, 0, 0, 0, 0, None)


def test_top_ten_flags_are_ranked_by_magnitude_then_location_id(query):
    z_scores = dict.fromkeys("abcdefghij", 4.0) | {"j": 4.0000001, "z": -5.0}
    rows = [
        row for city_id, z in z_scores.items() for row in make_spike_series(city_id, z)
    ]
    actual = collect_sorted(
        query("strongest_flags_by_country", rows, z_scores),
        "country",
        "rank_no",
        "location_id",
        "group_flags",
    )
    assert actual == [
        ("unknown", rank, city_id, 11) for rank, city_id in enumerate("zabcdefghi", 1)
    ]


def test_neighbour_confirmation_crosses_antimeridian_and_requires_same_sign(query):
    locations = {
        "east": (179.5, 4.0),
        "west": (-179.5, 5.0),
        "cold": (179.0, -4.0),
        "far": (0.0, 4.0),
        "mute": (1.0, None),
    }
    rows = [
        row
        for city_id, (_, z) in locations.items()
        for row in make_spike_series(city_id, z)
    ]
    city_specs = [
        city(city_id, 0.0, longitude) for city_id, (longitude, _) in locations.items()
    ]
    assert collect_sorted(
        query("neighbour_confirmation", rows, city_specs).drop(
            "hour_ts_utc", "variable"
        )
    ) == [
        ("cold", 2, 2, 0, "isolated"),
        ("east", 2, 2, 1, "confirmed"),
        ("far", 1, 0, 0, "unchecked"),
        ("west", 2, 2, 1, "confirmed"),
    ]


def test_convergence_compares_consecutive_snapshots(query):
    def make_snapshot_rows(age: int, *temperatures: float) -> list[dict]:
        return [
            make_reading(
                "ash", at(0, hour), temperature_2m=t, ingested_at_utc=utc_timestamp(age)
            )
            for hour, t in enumerate(temperatures)
        ]

    files = {
        snapshot_path(0, 1): make_snapshot_rows(1, 1.0, 5.0, math.nan),
        snapshot_path(0, 2): make_snapshot_rows(3, 4.0, 5.0, 7.0, 8.0) * 2,
        snapshot_path(0, 3, suffix=".tmp"): make_snapshot_rows(4, 0.0),
    }
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted(query("convergence_by_age", [], files=files))
    }
    assert len(actual) == 10
    assert (actual[3, "temperature_2m"], actual[3, "weather_code"]) == (
        (2, 1, 1.5, 3),
        (3, 0, None, None),
    )


def test_unique_key_check_distinguishes_exact_duplicates_from_revisions(query):
    revision = make_reading(
        "ash", at(1), ingested_at_utc=utc_timestamp(101), partition_date=day(2)
    )
    rows = [
        *[make_reading("Ash", at(0))] * 3,
        make_reading("ash", at(0)),
        make_reading("ash", at(1)),
        revision,
    ]
    actual = [row[:5] for row in collect_sorted(query("check_unique_keys", rows))]
    assert actual == [("Ash", at(0), 3, 1, 1), ("ash", at(1), 2, 2, 2)]


def test_row_can_violate_both_foreign_keys(query):
    rows = [
        make_reading("ash ", at(-1, 23)),
        make_reading("ash ", at(0)),
        make_reading("ash", at(81, 23)),
        make_reading("ash", at(82)),
    ]
    assert collect_sorted(query("check_relationships", rows)) == [
        ("dim_date", "2026-06-30", 1, at(-1, 23), at(-1, 23)),
        ("dim_date", "2026-09-21", 1, at(82), at(82)),
        ("dim_location", "ash ", 2, at(-1, 23), at(0)),
    ]


def test_grid_offset_uses_shortest_distance_across_antimeridian(query):
    cells = [
        ("ash", 0, 179.5),
        ("ash", 1, -179.5),
        ("ash", 3, -179.5),
        ("unlisted", 0, 0.0),
    ]
    rows = [
        make_reading(city_id, at(day_offset), latitude=0.0, longitude=lon)
        for city_id, day_offset, lon in cells
    ]
    assert collect_sorted(
        query("grid_offset_audit", rows, [city("ash", 0.0, 179.5)])
    ) == [
        ("ash", 0, -179.5, 2, day(1), day(3), pytest.approx(6371 * math.pi / 180)),
        ("ash", 0, 179.5, 1, day(0), day(0), 0),
    ]


def test_null_profile_distinguishes_null_from_non_finite_values(query):
    rows = [
        make_reading("any", at(0), cloud_cover=value)
        for value in (None, math.nan, -math.inf, 1.0)
    ]
    actual = {row[1]: row[2:] for row in collect_sorted(query("null_profile", rows))}
    assert actual.pop("cloud_cover") == (4, 1, 2)
    assert list(actual.values()) == [(4, 0, 0)] * 9


def test_layer_counts_flag_stale_raw_partitions(query):
    rows = [
        *make_spike_series("ash", 4.0),
        *(make_reading("ash", at(15, hour)) for hour in range(24) if hour != 12),
    ]
    rows += [make_reading("unlisted", at(14)), rows[14]]
    files = {
        snapshot_path(14): [
            make_reading("ash", at(14), ingested_at_utc=utc_timestamp(101))
        ],
        snapshot_path(15, 1): [
            make_reading("ash", at(15), ingested_at_utc=utc_timestamp(101))
        ],
        snapshot_path(15, 2): [make_reading("ash", at(15))],
        snapshot_path(16): [make_reading("ash", at(16))],
    }
    assert collect_sorted(query("layer_counts", rows, files=files, today=day(18)))[
        14:
    ] == [
        (day(14), 1, 3, 1, 1, 0, True, False),
        (day(15), 2, 24, 24, 1, 1, False, True),
        (day(16), 1, 0, 0, 0, 0, True, False),
        (day(17), 0, 0, 0, 0, 0, False, False),
    ]


def test_hourly_report_formats_floats_from_exact_binary_values(query):
    edge_case_values = {
        "temperature_2m": -0.04,
        "apparent_temperature": 0.25,
        "precipitation": 0.35,
        "cloud_cover": math.nan,
    }
    row = make_reading(
        "ash",
        at(0, 23),
        relative_humidity_2m=70.5,
        pressure_msl=1e23,
        wind_direction_10m=None,
        **edge_case_values,
    )
    expected_cells = (
        "01:00",
        "-0.0",
        "0.2",
        "0.3",
        "70",
        "9.0",
        "",
        "99999999999999991611392.0",
        "n/a",
    )
    assert collect_sorted(query("report_daily_hours", [row])) == [
        ("ash", at(0, 23), *expected_cells, 2)
    ]


def test_interpolates_gaps_up_to_six_hours_after_removing_invalid_values(query):
    temperatures = {1: 0.0, 3: -999.0, 8: 14.0, 16: 1.0}
    rows = [
        make_reading(
            "ash",
            at(0, hour),
            temperature_2m=temperatures.get(hour),
            wind_speed_10m=min(hour, 5.0),
        )
        for hour in (1, *range(3, 17))
    ]
    series_df = query("gap_filled_series", rows, ["ash", "elm"], today=day(1))
    ash_rows = series_df.filter("location_id = 'ash'").sort("hour_ts_utc").collect()
    assert [row.temperature_c for row in ash_rows] == [
        None,
        *range(0, 15, 2),
        *[None] * 7,
        1,
        *[None] * 7,
    ]
    assert [row.wind_speed_kmh for row in ash_rows] == [None, 1, 2, 3, 4, *[None] * 19]
    assert [(row.observed, len(row.filled_columns)) for row in ash_rows[:3]] == [
        (False, 0),
        (True, 0),
        (False, 6),
    ]
    assert (ash_rows[3].filled_columns, series_df.count()) == (["temperature_c"], 48)
