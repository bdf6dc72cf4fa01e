import math
import random
from datetime import timedelta
from itertools import combinations

import pytest
from skyledger.analysis.detectors import (
    detect_extreme_wet_days,
    compute_sigma_clipped_baselines,
)
from skyledger.analysis.flags import (
    group_flags_into_episodes,
    estimate_flagged_locations,
)
from skyledger.analysis.gaps import missing_hours, find_stuck_runs
from skyledger.analysis.spatial import find_regional_events
from skyledger.models.dimensions import build_location_dimension
from tests.brute_force import sigma_clip, components_of
from tests.builders import (
    BASELINE_TEMPERATURES,
    at,
    cities,
    city,
    day,
    make_flag,
    flags,
    make_noon_series,
    raw,
    make_reading,
    collect_sorted,
    stage_records,
)


def test_gaps_span_midnight_and_extend_to_range_boundaries():
    observed_hours = [at(0, hour) for hour in (-3, *range(2, 22), *range(26, 72), 99)]
    rows = [
        make_reading("ash", hour)
        for hour in [*observed_hours, at(0) + timedelta(minutes=30)]
    ]
    rows += [make_reading("oak", at(0, hour)) for hour in range(96)] + [
        make_reading("Elm", at(1))
    ]
    assert collect_sorted(
        missing_hours(raw(rows * 2), cities("ash", "elm", "oak"), today=day(4))
    ) == [
        ("ash", at(0, 0), at(0, 1), 2),
        ("ash", at(0, 22), at(1, 1), 4),
        ("ash", at(3), at(3, 23), 24),
        ("elm", at(0), at(3, 23), 96),
    ]


def test_missing_hour_ends_stuck_run():
    rows = [
        make_reading(
            "ash", at(0, hour), temperature_2m=float(hour), surface_pressure=None
        )
        for hour in range(20, 44)
        if hour != 32
    ]
    runs = collect_sorted(find_stuck_runs(stage_records(rows)))
    assert runs == [("ash", "wind_speed_kmh", at(0, 20), at(1, 7), 12, 9.0)]


def test_episodes_split_on_gap_or_sign_change_but_not_at_midnight():
    z_scores = {22: 3.5, 23: 5.0, 24: 5.0 + 1e-9, 25: -4.0, 27: -4.0}
    episodes_df = group_flags_into_episodes(
        flags(make_flag("ash", at(0, hour), z) for hour, z in z_scores.items())
    )
    assert collect_sorted(
        episodes_df, "first_hour", "flagged_hours", "direction", "peak_hour"
    ) == [
        (at(0, 22), 3, "high", at(0, 23)),
        (at(1, 1), 1, "low", at(1, 1)),
        (at(1, 3), 1, "low", at(1, 3)),
    ]


def test_extreme_wet_day_requires_enough_history_and_strictly_exceeds_threshold():
    daily_totals = {
        "above": [*range(1, 15), 15],
        "equal": [*range(1, 15), 14],
        "dry": [*range(14), 99],
    }
    rows = [
        make_reading(city_id, at(day_offset), precipitation=float(total))
        for city_id in daily_totals
        for day_offset, total in enumerate(daily_totals[city_id])
    ]
    assert collect_sorted(detect_extreme_wet_days(stage_records(rows))) == [
        ("above", day(14), 15.0, 14, 14.0)
    ]


def test_sigma_clipping_matches_reference_implementation():
    rng = random.Random(6)
    samples = {
        "clean": BASELINE_TEMPERATURES,
        "constant": [0.1] * 20,
        "constant in the end": [0.1] * 20 + [5.0],
        "many passes": BASELINE_TEMPERATURES * 2
        + [10.0**power for power in range(2, 14)],
    } | {f"heavy {i}": [rng.paretovariate(1) for _ in range(60)] for i in range(10)}
    rows = [
        row
        for name, values in samples.items()
        for row in make_noon_series(name, [None, *values])
    ]
    baselines_df = compute_sigma_clipped_baselines(
        stage_records(rows + make_noon_series("short", BASELINE_TEMPERATURES[:13]))
    )
    actual = {
        row[0]: row[3:]
        for row in baselines_df.filter("variable = 'temperature_c'").collect()
    }
    assert actual == {
        name: pytest.approx((len(values), *sigma_clip(values)), rel=1e-12, abs=0)
        for name, values in samples.items()
    }


def test_regional_events_match_brute_force_connected_components():
    rng = random.Random(7)
    coordinates = {
        f"c{i:02}": (rng.uniform(82, 90), rng.choice([-1, 1]) * rng.uniform(174, 180))
        for i in range(20)
    } | {"pole": (90.0, 180.0), "south": (-90.0, 179.0)}
    keys = {
        (city_id, rng.randrange(150))
        for city_id in rng.choices(sorted(coordinates), k=900)
    }
    z_scores = {key: rng.choice([-4.0, 4.0, 5.0]) for key in sorted(keys)}
    z_scores |= {("south", hour): 4.0 for hour in range(150)}

    def are_linked(left, right) -> bool:
        row_offset, column_offset = (
            math.floor(a / 2) - math.floor(b / 2)
            for a, b in zip(coordinates[left[0]], coordinates[right[0]], strict=True)
        )
        is_adjacent = (
            abs(left[1] - right[1]) <= 1
            and abs(row_offset) <= 1
            and column_offset % 180 in (0, 1, 179)
        )
        return is_adjacent and z_scores[left] * z_scores[right] > 0

    expected = [
        (
            *min((at(0, hour), city_id) for city_id, hour in event),
            at(0, max(hour for _, hour in event)),
            len(event),
            len({city_id for city_id, _ in event}),
            max(abs(z_scores[key]) for key in event),
        )
        for event in components_of(
            z_scores, (pair for pair in combinations(z_scores, 2) if are_linked(*pair))
        )
    ]
    cities_df = cities(
        *(city(city_id, *lat_lon) for city_id, lat_lon in coordinates.items()),
        city("lost", math.nan),
    )
    flag_rows = [
        make_flag(city_id, at(0, hour), z) for (city_id, hour), z in z_scores.items()
    ] + [make_flag("lost", at(0))]
    events_df = find_regional_events(
        flags(flag_rows), build_location_dimension(cities_df)
    )
    assert collect_sorted(events_df.drop("variable", "direction")) == sorted(expected)


def test_flagged_location_estimate_counts_each_location_once_per_week():
    flagged_days = [("ash", 0), ("ash", 0), ("elm", 1), ("ash", 6), ("oak", 8)]
    estimates_df = estimate_flagged_locations(
        flags(
            make_flag(city_id, at(day_offset, hour))
            for hour, (city_id, day_offset) in enumerate(flagged_days)
        )
    )
    assert collect_sorted(estimates_df.drop("variable")) == [
        (day(0), 2, 1, 1),
        (day(1), 1, 1, 2),
        (day(6), 1, 1, 2),
        (day(8), 1, 1, 2),
    ]
