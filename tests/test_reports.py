import random
from datetime import date

import pytest

from skyledger import schemas
from skyledger.measures import SCORED_VARIABLES
from skyledger.models.dimensions import build_location_dimension
from skyledger.reports.daily import (
    build_daily_responses,
    build_flag_notes,
    filter_location_day,
)
from skyledger.reports.explorer import (
    FlagFilter,
    build_explorer_responses,
    search_flags,
)
from skyledger.reports.month_grid import build_calendar_responses, build_month_grids
from skyledger.reports.overview import get_location_options, overview
from tests.builders import (
    at,
    cities,
    city,
    day,
    make_flag,
    flags,
    utc_timestamp,
    collect_sorted,
    table,
)


@pytest.fixture(scope="module")
def locations():
    timezones = {"ash": "Asia/Tokyo", "elm": "America/New_York", "oak": "Nowhere/Town"}
    return build_location_dimension(
        cities(*(city(name, timezone=tz) for name, tz in timezones.items()))
    )


@pytest.fixture(scope="module")
def summary():
    daily_counts = [("ash", 47, 0), ("ash", 48, 1), ("elm", 10, 7)]
    return table(
        schemas.SUMMARY,
        (
            {
                "location_id": name,
                "date_utc": day(offset),
                "hours_observed": 24,
                "anomaly_count": count,
            }
            for name, offset, count in daily_counts
        ),
    )


@pytest.fixture(scope="module")
def some_flags():
    return flags(
        [
            make_flag("ash", at(48, 14), 3.13),
            make_flag("ash", at(48, 14), 12.0, "precipitation_mm"),
            make_flag("elm", at(48, 3), -3.4),
            make_flag("oak", at(40), 5.0),
        ]
    )


def requests(page: str, *request_params: dict):
    defaults = {"page": page, "requested_at": utc_timestamp(70, 1)}
    records = (
        {"request_id": i, **defaults, **params}
        for i, params in enumerate(request_params)
    )
    return table(schemas.REPORT_REQUEST, records)


def test_overview_shows_latest_day_per_location(summary, locations):
    actual = collect_sorted(
        overview(summary, locations), "location_id", "date_utc", "weather_label"
    )
    assert actual == [("ash", day(48), ""), ("elm", day(10), "")]


def test_lookup_by_location_and_day(locations, summary, some_flags):
    assert [row.location_id for row in get_location_options(locations).collect()] == [
        "ash",
        "elm",
        "oak",
    ]
    assert get_location_options(locations, "Ash").isEmpty()
    assert filter_location_day(summary, "ash", day(48)).count() == 1
    assert filter_location_day(some_flags, "ash", day(48)).count() == 2


def test_flag_notes_are_sorted_by_variable_and_use_local_time(some_flags, locations):
    assert collect_sorted(
        build_flag_notes(some_flags, locations), "hour_local", "notes", "has_weak"
    ) == [
        (None, ["temperature z +5.0"], False),
        ("2026-08-17 23:00", ["temperature z -3.4"], False),
        ("2026-08-18 23:00", ["precipitation z +12.0", "temperature z +3.1"], True),
    ]


@pytest.mark.parametrize(
    ("wanted", "scores", "total"),
    [
        (FlagFilter(), [12.0, 3.13], 4),
        (FlagFilter(sign="low"), [-3.4], 1),
        (FlagFilter("ash", "temperature_c"), [3.13], 1),
        (FlagFilter(date_from=day(40), date_to=day(40)), [5.0], 1),
        (FlagFilter(date_from=day(49)), [], 0),
    ],
)
def test_explorer_total_includes_matches_beyond_page_limit(
    some_flags, locations, wanted, scores, total
):
    page_df = search_flags(some_flags, locations, wanted, limit=2)
    actual = collect_sorted(
        page_df, "row_no", "z_score", "total", "first_flag_date", "last_flag_date"
    )
    assert actual == [
        (row_no, z, total, day(40), day(48)) for row_no, z in enumerate(scores, start=1)
    ]


@pytest.mark.parametrize("unknown", [{"variable": "cloud_cover_pct"}, {"sign": "HIGH"}])
def test_explorer_rejects_unknown_filter_values(unknown):
    with pytest.raises(ValueError):
        FlagFilter(**unknown)


def test_explorer_responses_match_reference_implementation():
    rng = random.Random(5)
    keys = {
        (
            rng.choice("abc"),
            at(0, rng.randrange(0, 192, 8)),
            rng.choice(SCORED_VARIABLES),
        )
        for _ in range(200)
    }
    flag_rows = [
        make_flag(name, hour, rng.choice([-4.0, 4.0]), variable)
        for name, hour, variable in keys
    ]
    flag_rows.sort(
        key=lambda f: (at(0) - f["hour_ts_utc"], f["location_id"], f["variable"])
    )
    dates = [None, *(str(day(offset)) for offset in range(-1, 10, 2))]
    choices = {
        "location_id": [None, None, "a", "b", "unknown"],
        "variable": [None, None, *SCORED_VARIABLES[:2]],
        "z_sign": [None, "any", "high", "low"],
        "date_from": dates,
        "date_to": dates,
    }
    request_params = [
        {name: rng.choice(options) for name, options in choices.items()}
        for _ in range(300)
    ]

    def matches(request: dict, flag: dict) -> bool:
        flag_date = str(flag["hour_ts_utc"].date())
        return (
            all(
                request[name] in (None, flag[name])
                for name in ("location_id", "variable")
            )
            and request["z_sign"] != ("low" if flag["z_score"] > 0 else "high")
            and (request["date_from"] or flag_date)
            <= flag_date
            <= (request["date_to"] or flag_date)
        )

    expected = []
    for request_id, request in enumerate(request_params):
        matched_keys = [
            [flag[name] for name in schemas.FLAG_KEY]
            for flag in flag_rows
            if matches(request, flag)
        ]
        page = list(enumerate(matched_keys[:5], start=1)) or [(0, [None] * 3)]
        expected += [
            (request_id, row_no, "ok", len(matched_keys), *key) for row_no, key in page
        ]
    for invalid_params in (
        {"variable": ""},
        {"z_sign": "HIGH"},
        {"date_to": "2026-02-30"},
    ):
        expected.append((len(request_params), 0, "rejected", *[None] * 4))
        request_params.append(invalid_params)
    responses_df = build_explorer_responses(
        requests("explorer", *request_params), flags(flag_rows), limit=5
    )
    assert collect_sorted(responses_df.drop("z_score")) == expected


def test_daily_requests_use_default_date_when_omitted(summary, locations):
    requests_df = requests(
        "daily",
        {"location_id": "ash"},
        {"location_id": "ash", "report_date": "2026-08-30"},
        {"location_id": "oak"},
        {"location_id": "ash", "report_date": ""},
        {"location_id": "ASH"},
        {},
    )
    actual = collect_sorted(
        build_daily_responses(requests_df, summary, locations),
        "request_id",
        "status",
        "date_utc",
    )
    assert actual[:3] == [
        (0, "ok", day(48)),
        (1, "empty", day(60)),
        (2, "empty", day(70)),
    ]
    assert actual[3:] == [(request_id, "not_found", None) for request_id in (3, 4, 5)]


def test_month_grid_spans_full_weeks_and_omits_future_counts(summary, locations):
    grids_df = build_month_grids(summary, locations, today=day(47))
    august_df = grids_df.filter("location_id = 'ash' AND report_month = '2026-08'")
    cells = collect_sorted(august_df, "cell_date", "week_no", "day_of_week", "in_month")
    assert cells[0] == (date(2026, 7, 27), 1, 1, False)
    assert cells[-1] == (date(2026, 9, 6), 6, 7, False)
    populated_df = august_df.filter("heat_class != 'nodata'")
    assert collect_sorted(populated_df, "cell_date", "is_today", "heat_class") == [
        (day(47), True, "c0")
    ]


def test_calendar_requests_resolve_location_and_month(summary, locations):
    requests_df = requests(
        "calendar",
        {"location_id": "unknown"},
        {"location_id": "oak"},
        {"location_id": "elm", "report_month": "2026-7"},
        {"report_month": "2030-01", "requested_at": utc_timestamp(47)},
        {"report_month": "2026-13"},
    )
    responses = sorted(
        build_calendar_responses(requests_df, summary, locations).collect()
    )
    assert [response[1:6] for response in responses] == [
        ("ok", "ash", "2026-08", "2026-07", "2026-09"),
        ("ok", "oak", "2026-09", "2026-08", None),
        ("ok", "elm", "2026-07", "2026-06", "2026-08"),
        ("ok", "ash", "2026-08", "2026-07", None),
        ("rejected", None, None, None, None),
    ]
    assert (responses[0].day_counts[15:18], responses[3].day_counts[15:18]) == (
        [None, 0, 1],
        [None, 0, None],
    )
