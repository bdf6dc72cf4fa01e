import math
from datetime import date

import pytest

from skyledger import schemas
from skyledger.models.anomalies import find_anomalies, score_hours, get_scored_readings
from skyledger.models.derived import Models
from skyledger.models.dimensions import build_date_dimension
from skyledger.models.staging import stage_observations
from skyledger.models.summary import summarize_days
from tests.builders import (
    BASELINE_TEMPERATURES,
    at,
    cities,
    city,
    day,
    utc_timestamp,
    make_noon_series,
    raw,
    make_reading,
    collect_sorted,
    stage_records,
)


def test_deduplication_keeps_latest_record_without_merging_columns():
    versions = [
        make_reading(
            "ash",
            at(0),
            ingested_at_utc=utc_timestamp(2),
            temperature_2m=None,
            cloud_cover=5.0,
        ),
        make_reading(
            "ash", at(0), ingested_at_utc=utc_timestamp(1), temperature_2m=1.0
        ),
        make_reading("ash", at(0, 23), temperature_2m=2.0),
        make_reading("ash", at(0, 23), temperature_2m=3.0, partition_date=day(1)),
    ]
    actual = collect_sorted(
        stage_records(versions * 2), "date_utc", "temperature_c", "cloud_cover_pct"
    )
    assert actual == [(day(0), None, 5.0), (day(0), 3.0, 40.0)]


def test_staging_drops_unknown_ids_and_nulls_only_non_finite_values():
    invalid_values = {
        "temperature_2m": math.nan,
        "precipitation": -math.inf,
        "wind_speed_10m": -999.0,
    }
    raw_df = raw(
        make_reading(name, at(0), **invalid_values) for name in ("ash", "Ash", "ash ")
    )
    hourly_df = stage_observations(raw_df, cities("ash"))
    assert hourly_df.columns == schemas.FACT.names
    actual = collect_sorted(
        hourly_df, "location_id", "temperature_c", "precipitation_mm", "wind_speed_kmh"
    )
    assert actual == [("ash", None, None, -999.0)]


def test_is_day_uses_city_list_coordinates():
    hourly_df = stage_observations(
        raw([make_reading("ash", at(0, 12))]), cities(city("ash", 0.0, 180.0))
    )
    assert collect_sorted(hourly_df, "is_day") == [(False,)]


def test_anomaly_detection_boundary_conditions():
    series = {
        "exactly high": [*BASELINE_TEMPERATURES, 13.0],
        "exactly low": [*BASELINE_TEMPERATURES, 7.0],
        "just inside": [*BASELINE_TEMPERATURES, 12.999],
        "14 comparables": [*BASELINE_TEMPERATURES[:14], 50.0],
        "13 comparables": [*BASELINE_TEMPERATURES[:13], None, 50.0],
        "constant": [0.1] * 20 + [50.0],
        "oldest is 30 days back": [*BASELINE_TEMPERATURES[:14], *[None] * 16, 50.0],
        "oldest is 31 days back": [*BASELINE_TEMPERATURES[:14], *[None] * 17, 50.0],
        "not a number": [*BASELINE_TEMPERATURES, math.nan],
    }
    hourly_df = stage_records(
        row for name, values in series.items() for row in make_noon_series(name, values)
    )
    flagged = dict(
        collect_sorted(find_anomalies(hourly_df), "location_id", "comparable_obs_count")
    )
    assert flagged == {
        "exactly high": 15,
        "exactly low": 15,
        "14 comparables": 14,
        "oldest is 30 days back": 14,
    }


def test_baseline_includes_prior_outliers_and_excludes_other_hours():
    other_hour = make_reading("ash", at(16, 13), temperature_2m=99.0)
    rows = [*make_noon_series("ash", [*BASELINE_TEMPERATURES, 50.0, 14.0]), other_hour]
    assert collect_sorted(
        find_anomalies(stage_records(rows)), "hour_ts_utc", "z_score"
    ) == [(at(15, 12), 40.0)]


def test_baseline_stats_are_null_with_insufficient_history():
    scores_df = get_scored_readings(
        score_hours(stage_records(make_noon_series("ash", [4.0, 4.0, 6.0, 0.0])))
    )
    actual = collect_sorted(
        scores_df.filter("variable = 'temperature_c'"),
        "comparable_obs_count",
        "baseline_mean",
        "baseline_std",
        "z_score",
    )
    assert actual[:3] == [
        (0, None, None, None),
        (1, 4.0, None, None),
        (2, 4.0, 0.0, None),
    ]
    assert actual[3] == pytest.approx(
        (3, 14 / 3, math.sqrt(4 / 3), -14 / 3 / math.sqrt(4 / 3))
    )


def test_summary_handles_mode_ties_nulls_and_dates_outside_calendar():
    directions = [360.0, 360.0, 0.0, 0.0, None, None, None]
    rows = [
        make_reading(
            "ash",
            at(0, hour),
            wind_direction_10m=value,
            weather_code=None,
            precipitation=None,
        )
        for hour, value in enumerate(directions)
    ]
    out_of_range_rows = [make_reading("ash", at(-1, 23)), make_reading("ash", at(8))]
    summary_df = Models(
        raw(rows + out_of_range_rows), cities("ash"), today=day(1)
    ).summary()
    assert summary_df.columns == schemas.SUMMARY.names
    (row,) = summary_df.collect()
    assert (row.dominant_wind_direction_deg, row.dominant_weather_code) == (0.0, None)
    assert (row.precipitation_mm_sum, row.hours_observed, row.anomaly_count) == (
        None,
        7,
        0,
    )


def test_both_summary_implementations_count_each_flagged_variable():
    rows = [
        make_reading("ash", at(offset, 12), temperature_2m=value, wind_speed_10m=value)
        for offset, value in enumerate([*BASELINE_TEMPERATURES, 50.0])
    ]
    models = Models(raw(rows), cities("ash"))
    summary_df = summarize_days(
        models.hours, models.flags, models.locations, models.calendar
    )
    assert collect_sorted(summary_df) == collect_sorted(models.summary())
    assert collect_sorted(summary_df.filter("anomaly_count > 0"), "anomaly_count") == [
        (2,)
    ]


def test_date_dimension_attributes_and_range(spark):
    actual = collect_sorted(
        build_date_dimension(spark, today=date(2026, 12, 29), start=date(2027, 1, 3))
    )
    assert actual == [
        (date(2027, 1, 3), 2027, 1, 1, "January", 3, 7, "Sunday", 53, True),
        (date(2027, 1, 4), 2027, 1, 1, "January", 4, 1, "Monday", 1, False),
    ]
    assert build_date_dimension(spark, today=date(2026, 1, 1)).isEmpty()
