import pytest
from pyspark.sql.functions import expr, lit

from skyledger import schemas
from skyledger.models import MARTS, Model
from skyledger.models.derived import Models
from skyledger.quality import queries
from skyledger.quality.freshness import compute_freshness_history
from skyledger.quality.layers import compare_fingerprints, fingerprints
from skyledger.quality.raw import profile_approx_counts, run_partition_checks
from skyledger.quality.rules import (
    find_ordering_violations,
    find_invalid_values,
    sparse_days,
)
from skyledger.quality.suites import check_models
from tests.builders import (
    at,
    cities,
    day,
    make_flag,
    flags,
    utc_timestamp,
    make_noon_series,
    raw,
    make_reading,
    collect_sorted,
    stage_records,
    table,
)


def test_range_bounds_are_inclusive_and_nulls_pass():
    rows = make_noon_series("ash", [-60.0, 60.0, None, -60.1, 60.1])
    rows += [
        make_reading("elm", at(0), weather_code=4),
        make_reading("oak", at(0), precipitation=1e6),
    ]
    assert collect_sorted(
        find_invalid_values(stage_records(rows)), "observed_value", "problem"
    ) == [
        (-60.1, "too_low"),
        (4.0, "not_accepted"),
        (60.1, "too_high"),
    ]


def test_null_rate_check_fails_only_above_five_percent():
    rows = [
        make_reading(
            f"{null_count} of {row_count}",
            at(0, hour),
            cloud_cover=None if hour < null_count else 1.0,
        )
        for null_count, row_count in ((1, 24), (2, 24), (1, 20), (1, 19))
        for hour in range(row_count)
    ]
    hourly_df = stage_records(
        [*rows, make_reading("no code", at(0), weather_code=None)]
    )
    actual = collect_sorted(sparse_days(hourly_df), "location_id", "failing_columns")
    assert actual == [
        ("1 of 19", ["cloud_cover_pct"]),
        ("2 of 24", ["cloud_cover_pct"]),
    ]


def test_ordering_check_tolerates_rounding_error_for_constant_wind():
    raw_df = raw(
        make_reading("ash", at(0, hour), wind_speed_10m=0.1) for hour in range(24)
    )
    summary_df = Models(raw_df, cities("ash")).summary()
    assert summary_df.filter("wind_kmh_avg > wind_kmh_max").count() == 1
    assert find_ordering_violations(summary_df).isEmpty()
    invalid_df = summary_df.withColumn("temp_c_min", lit(13.0))
    assert collect_sorted(find_ordering_violations(invalid_df)) == [
        ("ash", day(0), "temperature", 13.0, 12.5)
    ]


def test_missing_incomplete_and_out_of_bounds_partitions_fail_checks():
    rows = [
        make_reading("ash", at(0, hour + 1), partition_date=day(0))
        for hour in range(24)
    ]
    results_df = run_partition_checks(
        raw([*rows, make_reading("ash", at(9))]), cities("ash"), today=day(2)
    )
    assert collect_sorted(
        results_df, "partition_date", "row_count_ok", "bounds_ok"
    ) == [
        (day(0), True, False),
        (day(1), False, False),
        (day(9), False, True),
    ]


def test_freshness_warns_at_36_hours_and_fails_at_48():
    raw_df = raw(
        make_reading("ash", at(0), ingested_at_utc=utc_timestamp(0, hour))
        for hour in (1, 50.5)
    )
    statuses = [
        row.status
        for row in compute_freshness_history(raw_df, day(3)).sort("as_of").collect()
    ]
    assert (
        statuses
        == ["fail"] + ["pass"] * 36 + ["warn"] * 12 + ["fail"] * 2 + ["pass"] * 22
    )


def test_mart_checks_detect_injected_violations():
    models = Models(raw([make_reading("ash", at(0))]), cities("ash"))
    invalid_flag = make_flag("ash", at(1), 2.0, "humidity") | {
        "comparable_obs_count": 13
    }
    invalid_summary = {"location_id": "elm", "date_utc": day(-1), "hours_observed": 23}
    invalid_summary |= {"anomaly_count": -1, "temp_c_min": 2.0, "temp_c_max": 1.0}
    dfs_by_model = {
        Model.FACT: models.hours,
        Model.DIM_LOCATION: models.locations,
        Model.DIM_DATE: models.calendar,
        Model.ANOMALIES: flags([invalid_flag, invalid_flag, {}]),
        Model.SUMMARY: table(schemas.SUMMARY, [invalid_summary, invalid_summary, {}]),
    }
    assert (
        collect_sorted(check_models(dfs_by_model.get, MARTS), "passed")
        == [(False,)] * 21
    )


@pytest.mark.parametrize(
    ("after", "equivalent"),
    [([1.0, 2.0 + 1e-9], True), ([1.0, 2.1], False), ([3.0], False)],
)
def test_fingerprint_comparison_tolerates_only_rounding_error(after, equivalent):
    fingerprint_dfs = (
        fingerprints({"raw": raw(make_noon_series("ash", values))})
        for values in ([1.0, 2.0], after)
    )
    assert collect_sorted(compare_fingerprints(*fingerprint_dfs), "equivalent") == [
        (equivalent,)
    ]


def test_approx_counts_stay_accurate_beyond_exact_sketch_range(spark):
    raw_df = raw([make_reading("ash", at(0))]).selectExpr(
        "*", "explode(sequence(1, 400000)) AS no"
    )
    (profile,) = profile_approx_counts(
        raw_df.withColumn("city_id", expr("string(no div 2)"))
    ).collect()
    assert profile[1:] == pytest.approx((400_000, 200_000, 200_000, 1), rel=0.05)


@pytest.mark.sample_data
def test_raw_profile_is_within_five_percent_of_exact_counts(spark, data_dir, duck):
    exact_counts = duck.sql(
        """SELECT count(*), count(DISTINCT city_id), count(DISTINCT (city_id, hour_ts_utc)),
            count(DISTINCT ingested_at_utc)
        FROM weather_observations GROUP BY partition_date ORDER BY partition_date"""
    ).fetchall()
    actual = [
        row[1:] for row in collect_sorted(queries.approx_raw_profile(spark, data_dir))
    ]
    assert actual == [pytest.approx(counts, rel=0.05) for counts in exact_counts]
