"""Tests for physical plan properties that matter at scale but aren't observable on small data."""

import re

import pytest

from skyledger.models import derived
from skyledger.models.anomalies import with_flag_counts, with_stored_flag_counts
from skyledger.models.derived import Models
from skyledger.plans.build import build_models
from skyledger.quality.queries import layer_counts
from skyledger.reports.daily import build_daily_report, filter_location_day
from skyledger.reports.explorer import build_explorer_responses
from skyledger.reports.overview import get_latest_summaries
from skyledger.sources.dataset import Dataset
from tests.builders import (
    BASELINE_TEMPERATURES,
    at,
    cities,
    day,
    seed_cities,
    make_noon_series,
    raw,
    make_reading,
    collect_sorted,
)


@pytest.fixture
def plan_of(capsys, settings):
    """Return a function that captures a DataFrame's physical plan with auto-broadcast disabled."""
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.maxMetadataStringLength", "1000")

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_flags_plan_shuffles_hourly_rows_twice_after_partial_deduplication(
    spark, data_dir, plan_of
):
    plan = plan_of(Models.read(spark, data_dir).flags)
    assert re.search(
        r"hashpartitioning\(city_id#\d+, hour.*\n.*WindowGroupLimit.*Partial", plan
    )
    # The third exchange shuffles the city list.
    assert plan.count("Exchange") == 3
    assert plan.count("weather_observations.parquet") == 1
    assert "source_url" not in plan and "cloud_cover" not in plan


def test_explorer_responses_use_equi_joins(spark, data_dir, plan_of):
    requests_df = Dataset(spark, data_dir).requests.read()
    plan = plan_of(
        build_explorer_responses(requests_df, Models.read(spark, data_dir).flags)
    )
    assert not re.search("Cartesian|Broadcast|SinglePartition", plan)
    assert re.search(r"WindowGroupLimit.*500, Partial", plan)


def test_date_filter_is_pushed_down_to_raw_scan(warehouse, plan_of):
    warehouse.raw.overwrite(raw([make_reading("ash", at(0))]))
    plan = plan_of(warehouse.raw.read_hours([day(0), day(1)]))
    assert re.search(r"PushedFilters: [^]]*In\(date_utc", plan)


def test_daily_report_scans_single_fact_partition(warehouse, plan_of):
    seed_cities(warehouse, "ash")
    warehouse.raw.overwrite(
        raw(make_noon_series("ash", [*BASELINE_TEMPERATURES, 20.0]))
    )
    build_models(warehouse, day(20))
    hourly_df = with_stored_flag_counts(
        warehouse.fact.read(), warehouse.anomalies.read()
    )
    report_df = build_daily_report(
        hourly_df, warehouse.dim_location.read(), warehouse.dim_date.read()
    )
    page_df = filter_location_day(report_df, "ash", day(15))
    assert collect_sorted(page_df, "local_labels", "flag_hours") == [(["14:00"], [12])]
    assert re.search(
        r"fct_hourly_weather.*PartitionFilters: [^]]*= 2026-07-16", plan_of(page_df)
    )


def test_layer_counts_stage_and_score_hourly_rows_once(spark, data_dir, plan_of):
    plan = plan_of(layer_counts(spark, data_dir))
    assert (
        plan.count("weather_observations.parquet"),
        plan.count("FlatMapGroupsInArrow"),
    ) == (2, 1)


def test_latest_summary_scores_at_most_31_days_per_city(monkeypatch):
    records = make_noon_series(
        "ash", [*BASELINE_TEMPERATURES * 4, 20.0]
    ) + make_noon_series("elm", [*BASELINE_TEMPERATURES, 30.0])
    out_of_range_record = make_reading("elm", at(200))
    models = Models(raw([*records, out_of_range_record]), cities("ash", "elm"), day(70))
    scored_counts = []
    expected = collect_sorted(get_latest_summaries(models.summary()))

    def spy_with_flag_counts(hourly_df, keep):
        scored_counts.extend(collect_sorted(hourly_df.groupBy("location_id").count()))
        return with_flag_counts(hourly_df, keep)

    monkeypatch.setattr(derived, "with_flag_counts", spy_with_flag_counts)
    assert collect_sorted(models.latest_summary()) == expected
    assert [(row[1], row[-1]) for row in expected] == [(day(60), 1), (day(15), 1)]
    assert scored_counts == [("ash", 31), ("elm", 16)]
