"""Ingestion tests using synthetic response bodies and city files, most deliberately malformed."""

import json
from datetime import date

import pytest

from skyledger import schemas
from skyledger.ingest.city_files import scan_city_files, validate_city_files
from skyledger.ingest.manifest import plan_requests
from skyledger.ingest.payloads import decode_payloads, validate_payloads
from skyledger.ingest.triage import triage_responses
from skyledger.ingest.units import detect_unit_drift
from tests.builders import (
    ResponseLogBuilder,
    at,
    cities,
    city,
    day,
    make_city_payload,
    collect_sorted,
    table,
)

DAY = day(0)
TIMES = make_city_payload(DAY)["hourly"]["time"]
HEADER = ",".join(schemas.CITY.names)


def payload_with_overrides(**overrides) -> dict:
    return make_city_payload(DAY) | overrides


def payload_with_units(**units) -> dict:
    return payload_with_overrides(
        hourly_units=make_city_payload(DAY)["hourly_units"] | units
    )


@pytest.fixture
def archive() -> ResponseLogBuilder:
    builder = ResponseLogBuilder()
    builder.run("run", DAY)
    return builder


def test_triage_classifies_responses(archive):
    cases = [
        (None, None, 1, ("retryable", None, True)),
        (429, '{"reason": "slow down"}', 3, ("retryable", None, True)),
        (503, "[]", 4, ("retryable", None, False)),
        (400, r'{"reason": "no \"däy\""}', 1, ("http_error", 'no "däy"', False)),
        (400, '{"reason": 7}', 1, ("http_error", None, False)),
        (400, '{"reason": "cut"} off', 1, ("http_error", None, False)),
        (204, None, 1, ("http_error", None, False)),
    ]
    invalid_json = [
        None,
        "",
        " ",
        "[1",
        "[1] 2",
        "[1][2]",
        "1,2",
        '1,"2"]',
        "NaN",
        "{'a': 1}",
        "<p>",
    ]
    valid_json = [" [1]\n", "null", "7", '"text"', "{}", '{"a": 1, "a": 2}']
    cases += [(200, body, 1, ("not_json", None, False)) for body in invalid_json]
    cases += [(200, body, 1, ("json", None, False)) for body in valid_json]
    for status, body, attempt, _ in cases:
        archive.respond("run", [], body, status_code=status, attempt=attempt)
    triaged_df = triage_responses(archive.responses.union(archive.responses))
    actual = collect_sorted(
        triaged_df, "response_id", "outcome", "reason", "retry_allowed"
    )
    assert actual == [(i, *case[-1]) for i, case in enumerate(cases)]


def test_validation_reports_failed_rule_and_city(archive):
    cases = [
        (None, make_city_payload(DAY)),
        (None, payload_with_units(pressure_msl="HPA", snow="cm")),
        (None, payload_with_overrides(latitude="-3.5", location_id=9)),
        (None, make_city_payload(DAY, cloud_cover=["1.5", None, 1e-7, -3] * 6)),
        (3, None),
        (3, [make_city_payload(DAY)]),
        (3, json.dumps(make_city_payload(DAY))),
        (4, payload_with_overrides(hourly=None)),
        (4, payload_with_overrides(hourly_units=["mm"])),
        (5, payload_with_units(wind_speed_10m="m/s")),
        (5, payload_with_units(precipitation="mm ")),
        (5, payload_with_units(cloud_cover=None)),
        (6, make_city_payload(DAY, time=TIMES[:23])),
        (6, make_city_payload(DAY, time=None)),
        (6, make_city_payload(DAY, time=[None, *TIMES[1:]])),
        (6, make_city_payload(DAY, time=[f"{time}:00" for time in TIMES])),
        (6, make_city_payload(DAY, time=[*TIMES[:23], f"{DAY}T24:00"])),
        (7, make_city_payload(DAY, time=[TIMES[0], *TIMES[:23]])),
        (7, make_city_payload(day(1))),
        (8, make_city_payload(DAY, precipitation=[0] * 20)),
        (8, make_city_payload(DAY, precipitation=None)),
        (8, make_city_payload(DAY, precipitation=json.dumps([0] * 24))),
        (9, payload_with_overrides(latitude=None)),
        (9, payload_with_overrides(longitude="east")),
        (9, payload_with_overrides(longitude=True)),
    ]
    invalid_values = ["missing", "", "1e3", "NaN", "null", " 1", "1,2", True, [1], {}]
    cases += [
        (10, make_city_payload(DAY, cloud_cover=[0] * 23 + [value]))
        for value in invalid_values
    ]
    for _, second_payload in cases:
        archive.respond("run", ["ash", "elm"], [make_city_payload(DAY), second_payload])
    assert collect_sorted(validate_payloads(archive.responses, archive.runs)) == [
        (i, False, rule, 1, "elm") if rule else (i, True, None, None, None)
        for i, (rule, _) in enumerate(cases)
    ]


def test_body_level_rules_and_earlier_elements_take_precedence(archive):
    archive.respond("run", ["ash"], make_city_payload(DAY))
    archive.respond("run", ["ash"], "null")
    archive.respond("run", ["ash"], [None, None])
    archive.respond("run", ["ash", "elm"], [payload_with_overrides(latitude="x"), None])
    archive.respond("run", [], [])
    archive.respond("unknown run", ["ash"], [make_city_payload(DAY)])
    archive.respond("run", ["ash"], "[")
    assert collect_sorted(validate_payloads(archive.responses, archive.runs)) == [
        (0, False, 1, None, None),
        (1, False, 1, None, None),
        (2, False, 2, None, None),
        (3, False, 9, 0, "ash"),
        (4, True, None, None, None),
    ]


def test_decode_matches_cities_by_position_and_preserves_nulls(archive):
    temperatures = [None, "2.5", *range(22)]
    codes = [3.9, -3.9, 1e12, *[0] * 21]
    first_payload = make_city_payload(
        DAY, temperature_2m=temperatures, weather_code=codes
    ) | {"location_id": 1}
    archive.respond(
        "run",
        ["elm", "ash"],
        json.dumps([first_payload, make_city_payload(DAY)], indent=2),
    )
    decoded_df = decode_payloads(
        archive.responses.union(archive.responses), archive.runs
    )
    assert decoded_df.count() == 48
    actual = collect_sorted(
        decoded_df.filter("city_id = 'elm'"),
        "hour_ts_utc",
        "temperature_2m",
        "weather_code",
    )
    assert actual[:3] == [
        (at(0, 0), None, 3),
        (at(0, 1), 2.5, -3),
        (at(0, 2), 0.0, None),
    ]


def test_unit_drift_includes_rejected_payloads(archive):
    units = {
        "time": "iso",
        "precipitation": "inch",
        "pressure_msl": "HPA",
        "snow": "cm",
        "x": 1,
    }
    archive.respond("run", [], [{"hourly_units": units}, {"hourly_units": units}, 7])
    assert collect_sorted(
        detect_unit_drift(archive.responses.union(archive.responses))
    ) == [
        ("run", "precipitation", "inch", "changed", 2, 1),
        ("run", "pressure_msl", "HPA", "expected", 2, 1),
        ("run", "snow", "cm", "unrequested", 2, 1),
    ]


def city_files(*contents: str | None):
    return table(
        schemas.CITY_FILE,
        ({"file_id": i, "content": content} for i, content in enumerate(contents)),
    )


def test_city_file_columns_are_resolved_by_header():
    content = (
        "\nlongitude,note,city_id,city_name,country,latitude,timezone,climate_zone\r\n"
        '2,x,ash,"Ash, ""Old"" Town", Å , 1.5 ,"",arid\r\n\r\n'
        "-999,,ash,,,0"
    )
    assert collect_sorted(scan_city_files(city_files(content))) == [
        (0, 1, "ash", 'Ash, "Old" Town', " Å ", 1.5, 2.0, None, "arid", None),
        (0, 2, "ash", None, None, 0.0, -999.0, None, None, None),
    ]


def test_long_quoted_field_is_not_truncated():
    name = 'a,"b" ' * 20_000
    content = f'{HEADER}\nash,"{name.replace(chr(34), chr(34) * 2)}",,1,2,,'
    assert collect_sorted(scan_city_files(city_files(content)), "city_name") == [
        (name,)
    ]


def test_parse_or_validation_error_rejects_entire_city_file():
    expected_reasons = {
        None: "empty",
        "": "empty",
        "city_id\n\n": "empty",
        "city_id\nash": "missing_column",
        f"{HEADER}\nash,,,1,2,,\nelm,,,1": "bad_coordinate",
        f'{HEADER}\nash,,,"1,5",2,,': "bad_coordinate",
        f"{HEADER}\n,,,1,2,,": "missing_id",
        f"{HEADER}\nash,,,1,2,,\nash,,,1,2,,": "repeated_id",
        f"{HEADER}\nash,,,90.1,2,,": "coordinate_out_of_range",
        f"{HEADER}\nash,,,90,-180,,\nAsh,,,1,2,,": None,
    }
    files_df = city_files(*expected_reasons)
    assert collect_sorted(validate_city_files(files_df), "file_id", "reason") == [
        *enumerate(expected_reasons.values())
    ]
    failed_df = scan_city_files(files_df).filter("error IS NOT NULL")
    assert collect_sorted(failed_df, "file_id", "record_no", "city_id") == [
        (i, 0, None) for i in range(6)
    ]


def test_requests_are_batched_in_city_list_order():
    cities_df = cities(
        city("oak", 0.0001, -3.0, list_position=7),
        city("elm", 1.5, 180.0, list_position=-2),
        city("ash", 1.5, 180.0, list_position=7),
    )
    first, *others = collect_sorted(
        plan_requests(cities_df, DAY, day(1), 2, "https://archive.invalid")
    )
    assert first[:3] == (DAY, 0, ["elm", "ash"])
    assert first[3].startswith("https://archive.invalid?latitude=1.5%2C1.5&")
    assert "&longitude=180.0%2C180.0&" in first[3]
    assert first[3].endswith(
        "_10m&start_date=2026-07-01&end_date=2026-07-01&timezone=UTC"
    )
    assert [request[2] for request in others] == [["oak"], ["elm", "ash"], ["oak"]]
    assert "latitude=0.0001&" in others[0][3]
    assert plan_requests(cities_df, DAY, date(2026, 1, 1)).isEmpty()


def test_validation_accepts_overflowing_json_numbers_and_rejects_non_numeric_values(
    archive,
):
    body = json.dumps(
        [
            make_city_payload(
                DAY,
                cloud_cover=["value", None, "2.5", 1] * 6,
                precipitation=["value"] * 24,
            )
        ]
    )
    expected_rules = {
        "1e400": None,
        "-1E+400": None,
        '"Infinity"': 10,
        "true": 10,
        "[1]": 10,
        '"1e3"': 10,
    }
    for value in expected_rules:
        archive.respond("run", ["ash"], body.replace('"value"', value))
    actual = collect_sorted(
        validate_payloads(archive.responses, archive.runs), "response_id", "failed_rule"
    )
    assert actual == list(enumerate(expected_rules.values()))


def test_triage_accepts_duplicate_json_keys_in_new_session(spark, archive):
    archive.respond("run", ["ash"], '{"a": 1, "a": 2}')
    responses_df = spark.newSession().createDataFrame(archive.responses.toArrow())
    assert collect_sorted(triage_responses(responses_df), "outcome") == [("json",)]
