import math
import random
from collections import Counter
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from zoneinfo import ZoneInfo, available_timezones

import pytest
from pyspark.sql.functions import lit

from skyledger.functions import clock, geo, labels, numbers
from skyledger.schemas import (
    DATE,
    DOUBLE,
    TIMESTAMP,
    INT,
    STRING,
    TIMESTAMP_NTZ,
    schema,
)
from skyledger.session import create_local_df


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies a column function to each input value or tuple of arguments."""

    def apply(func, data_types, inputs):
        data_types, inputs = (
            (data_types, inputs)
            if isinstance(data_types, list)
            else ([data_types], zip(inputs))
        )
        input_schema = schema(
            **{f"c{i}": data_type for i, data_type in enumerate(data_types)}
        )
        result_df = create_local_df(spark, inputs, input_schema).select(
            func(*input_schema.names)
        )
        return [value for (value,) in result_df.collect()]

    return apply


@pytest.fixture
def check(evaluate):
    def assert_cases(func, data_types, cases: dict):
        assert dict(zip(cases, evaluate(func, data_types, cases), strict=True)) == cases

    return assert_cases


def test_is_daylight_depends_on_latitude_longitude_and_season(check):
    cases = {
        (64.1, -21.9, datetime(2026, 6, 21, 23, 30)): True,
        (78.2, 15.6, datetime(2026, 12, 21, 12)): False,
        (78.2, 15.6, datetime(2026, 6, 21, 0)): True,
        (0.0, -78.5, datetime(2026, 3, 20, 17)): True,
        (0.0, -78.5, datetime(2026, 3, 20, 5)): False,
        (51.5, -0.1, datetime(2026, 3, 20, 7)): True,
        (51.5, -0.1, datetime(2026, 3, 20, 4, 30)): False,
        (-33.9, 151.2, datetime(2026, 8, 17, 3)): True,
        (-33.9, 151.2, datetime(2026, 8, 17, 18)): False,
        (math.nan, 0.0, datetime(2026, 6, 21, 12)): False,
        (0.0, math.inf, datetime(2026, 6, 21, 12)): False,
    }
    check(geo.is_daylight, [DOUBLE, DOUBLE, TIMESTAMP_NTZ], cases)


def test_great_circle_km_handles_antimeridian_poles_and_nan(evaluate):
    points = [(5, 7, 5, 7), (0, 179.5, 0, -179.5), (90, 0, -90, 0), (math.nan, 0, 0, 0)]
    km_per_degree = math.radians(geo.EARTH_RADIUS_KM)
    actual = evaluate(geo.great_circle_km, [DOUBLE] * 4, points)
    assert actual == [
        0,
        pytest.approx(km_per_degree),
        pytest.approx(180 * km_per_degree),
        None,
    ]


@pytest.mark.parametrize("decimals", [0, 1])
def test_format_decimal_matches_python_float_rounding(evaluate, decimals):
    values = [step / 100 for step in range(-300, 300)] + [
        1e-9,
        -1e-9,
        -0.0,
        1013.25,
        1e15 + 0.5,
    ]
    actual = evaluate(
        lambda value: numbers.format_decimal(value, decimals), DOUBLE, [*values, None]
    )
    assert actual == [*(f"{value:.{decimals}f}" for value in values), "n/a"]


def test_signed_text_ignores_float_error_and_rounds_half_to_even(check):
    cases = {
        3.13: "+3.1",
        -3.4: "-3.4",
        3.25 + 1e-12: "+3.2",
        3.35 - 1e-12: "+3.4",
        4e3: "+4000.0",
    }
    check(numbers.signed_text, DOUBLE, cases)


def test_shortest_text_round_trips_without_scientific_notation(evaluate):
    rng = random.Random(1)
    values = [0.0, 180.0, 1e-4, -2e-7, 0.002, 0.1 + 0.2, 12345678.0]
    values += [round(rng.uniform(-180, 180), rng.randrange(17)) for _ in range(2000)]
    expected = [format(Decimal(repr(value)), "f") for value in values]
    assert evaluate(numbers.shortest_text, DOUBLE, values) == expected


def test_parse_decimal_accepts_only_plain_decimals(check):
    valid_cases = {" 1.5 ": 1.5, "-3": -3.0, "+.5": 0.5}
    invalid_cases = dict.fromkeys(["", "1,5", "1e3", "NaN", "1d", "0x10", "1\n", None])
    check(numbers.parse_decimal, STRING, valid_cases | invalid_cases)


def test_z_score_is_null_for_zero_or_nan_stddev(check):
    cases = {
        (16.0, 10.0, 2.0): 3.0,
        (16.0, 10.0, 0.0): None,
        (16.0, 10.0, math.nan): None,
    }
    check(numbers.z_score, [DOUBLE] * 3, cases)


def test_parse_date_accepts_only_valid_iso_dates(check):
    invalid_dates = [
        "2026-02-30",
        "2026-8-1",
        "2026-08-01 ",
        "2026-08-01\n",
        "0000-01-01",
        "2026-08",
        "",
    ]
    check(
        clock.parse_date,
        STRING,
        {"2028-02-29": date(2028, 2, 29)} | dict.fromkeys(invalid_dates),
    )


def test_local_time_requires_exact_timezone_name(check):
    hour = datetime(2026, 3, 8, 2)
    cases = {
        (hour, "UTC"): "2026-03-08 02:00",
        (hour, "Asia/Kolkata"): "2026-03-08 07:30",
        (hour, "America/New_York"): "2026-03-07 21:00",
        (hour + timedelta(days=1), "America/New_York"): "2026-03-08 22:00",
    } | {
        (hour, zone): None
        for zone in ("asia/kolkata", "+05:30", "PST", "Mars/Base", "", None)
    }

    def format_local_time(hour, zone):
        return clock.format_minute(clock.to_local_time(hour, clock.known_zone(zone)))

    check(format_local_time, [TIMESTAMP_NTZ, STRING], cases)


def test_to_local_time_supports_all_known_timezones(evaluate):
    def convert_to_zone(zone):
        return clock.to_local_time(
            clock.midnight(date(2026, 1, 1)), clock.known_zone(zone)
        )

    assert len(evaluate(convert_to_zone, STRING, available_timezones())) > 400


@pytest.mark.parametrize(
    "zone", ["Europe/Oslo", "America/Santiago", "America/Havana", "Australia/Lord_Howe"]
)
def test_hours_in_local_day_handles_dst_transitions(evaluate, zone):
    start = datetime(2025, 12, 30, tzinfo=UTC)
    local_hours = (
        (start + timedelta(hours=i)).astimezone(ZoneInfo(zone)) for i in range(370 * 24)
    )
    hours_per_day = Counter(hour.date() for hour in local_hours if hour.year == 2026)
    actual = evaluate(
        lambda day: clock.hours_in_local_day(day, lit(zone)), DATE, hours_per_day
    )
    assert actual == list(hours_per_day.values())


def test_timestamp_arithmetic_ignores_session_timezone(check):
    # This hour falls in a DST gap in the test session's time zone.
    hour = datetime(2026, 3, 8, 2)
    check(
        lambda ts: clock.from_epoch_hours(clock.epoch_hours(ts)),
        TIMESTAMP_NTZ,
        {hour: hour},
    )
    check(clock.utc_date, TIMESTAMP, {hour.replace(tzinfo=UTC): hour.date()})


def test_compass_point_handles_wraparound_and_sector_boundaries(check):
    cases = {
        0: "N",
        11.24: "N",
        11.25: "NNE",
        225: "SW",
        348.75: "N",
        360: "N",
        -90: "W",
        None: "",
    }
    check(labels.compass_point, DOUBLE, cases)


def test_weather_codes_map_to_labels_and_groups(check):
    check(
        labels.weather_label,
        INT,
        {0: "clear sky", 63: "rain", 97: "unknown code", None: ""},
    )
    groups = {
        1: "sun",
        2: "sun-cloud",
        48: "fog",
        86: "snow",
        97: "storm",
        4: "unknown",
    }
    check(labels.weather_group, INT, groups | {None: "unknown"})


def test_heat_class_distinguishes_null_from_zero(check):
    cases = {None: "nodata", 0: "c0", 1: "c1", 2: "c1", 3: "c2", 6: "c3", 7: "c4"}
    check(labels.heat_class, INT, cases)


@pytest.mark.parametrize("decimals", [0, 1])
def test_format_decimal_keeps_all_digits_of_large_values(evaluate, decimals):
    rng = random.Random(3)
    values = [
        9.969209968386869e36,
        2.0**53 - 1,
        2.0**53,
        2.0**58,
        -(2.0**59),
        1e17,
        1.7976931348623157e308,
    ]
    values += [rng.uniform(-1, 1) * 10.0**exponent for exponent in range(14, 308, 3)]
    actual = evaluate(
        lambda value: numbers.format_decimal(value, decimals), DOUBLE, values
    )
    assert actual == [f"{value:.{decimals}f}" for value in values]


def test_known_zone_requires_both_tzdata_and_jvm_support(evaluate, monkeypatch):
    monkeypatch.setattr(
        clock.zoneinfo, "available_timezones", lambda: {"Asia/Taipei", "Mars/Base"}
    )
    monkeypatch.setattr(clock, "_zone_names", clock._zone_names.__wrapped__)
    actual = evaluate(clock.known_zone, STRING, ["ROC", "Mars/Base", "SystemV/EST5"])
    assert actual == ["Asia/Taipei", None, None]
