"""Tests for report pages served from a small, manually populated warehouse."""

from datetime import date

import pytest

from skyledger import schemas
from skyledger.plans.build import build_dimensions
from skyledger.plans.marts import build_summary
from skyledger.reports import pages
from skyledger.reports.explorer import FlagFilter
from skyledger.reports.serving import serve
from skyledger.sources.warehouse import Warehouse
from tests.builders import (
    at,
    day,
    list_part_files,
    make_flag,
    flags,
    seed_cities,
    make_reading,
    collect_sorted,
    stage_records,
    table,
)

TODAY = date(2026, 8, 3)


@pytest.fixture(scope="module")
def stored(spark) -> Warehouse:
    """Warehouse with flags that can't be derived from its few readings, so pages must read the marts."""
    warehouse = Warehouse.scratch(spark)
    seed_cities(warehouse, "elm", "ash", "silent")
    readings = [
        ("ash", at(0, 5), 1.0),
        ("ash", at(31, 9), 4.0),
        ("ash", at(31, 2), 2.0),
        ("elm", at(0), 7.0),
    ]
    warehouse.fact.overwrite(
        stage_records(
            make_reading(city_id, hour, temperature_2m=value)
            for city_id, hour, value in readings
        )
    )
    wind_flag = make_flag("ash", at(31, 9), 5.0, "wind_speed_kmh")
    warehouse.anomalies.overwrite(
        flags([wind_flag, make_flag("ash", at(31, 9)), make_flag("elm", at(0), -3.5)])
    )
    build_dimensions(warehouse, TODAY)
    build_summary(warehouse)
    return warehouse


def lines(page_df, *columns: str) -> list[tuple]:
    return [tuple(row[name] for name in columns) for row in page_df.collect()]


def scanned_days(page_df) -> set[str]:
    return {
        file.split("date_utc=")[1][:10]
        for file in page_df.inputFiles()
        if "date_utc=" in file
    }


def test_overview_page_is_sorted_by_location_id(stored):
    actual = lines(
        pages.build_overview_page(stored), "location_id", "date_utc", "anomaly_count"
    )
    assert actual == [("ash", day(31), 2), ("elm", day(0), 1)]


def test_daily_page_defaults_to_latest_day_and_prunes_partitions(stored):
    page_df = pages.build_daily_page(stored, TODAY, "ash")
    assert lines(page_df, "local_time", "temperature", "flag_count") == [
        ("04:00", "2.0", 0),
        ("11:00", "4.0", 2),
    ]
    assert page_df.first().summary.temp_c_avg == 3
    assert scanned_days(page_df) == {"2026-08-01"}
    assert pages.build_daily_page(stored, TODAY, "silent").isEmpty()
    with pytest.raises(ValueError, match="no location"):
        pages.build_daily_page(stored, TODAY, "Ash")


def test_explorer_page_prunes_partitions_but_reports_full_date_range(stored):
    page_df = pages.build_explorer_page(stored, FlagFilter(date_from=day(1)))
    actual = lines(page_df, "z_score", "total", "first_flag_date", "last_flag_date")
    assert actual == [(z, 2, day(0), day(31)) for z in (4, 5)]
    assert scanned_days(page_df) == {"2026-08-01"}


def test_calendar_page_falls_back_to_first_location_and_clamps_to_current_month(stored):
    page_df = pages.build_calendar_page(stored, TODAY, "unknown", date(2030, 1, 1))
    populated_cells_df = page_df.filter("anomaly_count IS NOT NULL")
    assert lines(populated_cells_df, "location_id", "cell_date", "anomaly_count") == [
        ("ash", day(31), 2)
    ]
    assert lines(page_df, "cell_date") == [(day(offset),) for offset in range(26, 68)]
    assert scanned_days(page_df) == {"2026-08-01"}
    assert (
        pages.build_calendar_page(stored, TODAY, "elm").first().report_month
        == "2026-07"
    )


def test_serve_returns_response_lines_for_request_log(stored):
    request_params = [
        {"page": "overview"},
        {"page": "daily", "location_id": "ash"},
        {"page": "daily", "location_id": "silent"},
        {"page": "daily", "location_id": "ash", "report_date": "soon"},
        {"page": "explorer", "z_sign": "low"},
        {"page": "explorer", "location_id": "silent"},
        {"page": "calendar", "report_month": "2026-13"},
        {"page": "calendar", "location_id": "elm"},
        {"page": "overview"},
        {"page": "Overview"},
    ]
    requests_df = table(
        schemas.REPORT_REQUEST,
        ({"request_id": i, **params} for i, params in enumerate(request_params)),
    )
    files_before = list_part_files(stored.folder)
    nulls = (None,) * 7
    assert collect_sorted(serve(stored, requests_df, TODAY).drop("page")) == [
        (0, 1, "ok", "ash", day(31), None, 3.0, None, None, 2),
        (0, 2, "ok", "elm", day(0), None, 7.0, None, None, 1),
        (1, 1, "ok", "ash", day(31), at(31, 2), 2.0, None, None, 0),
        (1, 2, "ok", "ash", day(31), at(31, 9), 4.0, None, None, 2),
        (2, 0, "empty", *nulls),
        (3, 0, "not_found", *nulls),
        (4, 1, "ok", "elm", day(0), at(0), None, "temperature_c", -3.5, 1),
        (5, 0, "ok", *nulls),
        (6, 0, "rejected", *nulls),
        *(
            (7, i + 1, "ok", "elm", day(i), *nulls[:4], None if i else 1)
            for i in range(31)
        ),
    ]
    assert list_part_files(stored.folder) == files_before
