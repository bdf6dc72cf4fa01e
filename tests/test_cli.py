from datetime import date

import pytest

from skyledger import schemas
from skyledger.cli import main
from tests.builders import ResponseLogBuilder, day, utc_timestamp, collect_sorted


@pytest.fixture
def run(tmp_path):
    """Seed ``tmp_path`` with one city and two daily ingest runs, and return a CLI job runner."""
    (tmp_path / "cities").write_text(
        ",".join(schemas.CITY.names) + "\nash,Ash,,50,10,,\n"
    )
    response_log = ResponseLogBuilder()
    response_log.good_run("good", day(0), ["ash"], utc_timestamp(1))
    response_log.good_run(
        "implausible", day(1), ["ash"], utc_timestamp(2), cloud_cover=[101] * 24
    )
    response_log.runs.write.parquet(f"{tmp_path}/data/ingest_runs.parquet")
    response_log.responses.write.parquet(f"{tmp_path}/data/archive_responses.parquet")

    def run_job(job: str, path_options: str, *options: str) -> int:
        return main(
            [
                job,
                *(f"--{name}={tmp_path / name}" for name in path_options.split()),
                *options,
            ]
        )

    return run_job


def test_warehouse_commands_end_to_end(spark, tmp_path, capsys, run):
    assert run("bootstrap", "warehouse cities", "--today=2026-07-03") == 0
    assert run("reconcile", "warehouse landing data", "--today=2026-07-02") == 0
    assert capsys.readouterr().out == "restated\t2026-07-01\nfailed\n"

    assert run("check", "warehouse", "--as-of=2026-07-02T12:00") == 0
    assert run("check", "warehouse", "--as-of=2026-07-03T18:00") == 1
    assert capsys.readouterr().out.splitlines() == [
        "day_bounds\t2026-07-02\t0.0\tfail",
        "freshness\traw\t36.0\twarn",
        "row_count\t2026-07-02\t0.0\tfail",
    ]

    statement = """
        SELECT hours_observed, (SELECT count(*) FROM staging.stg_hourly_observations) AS size
        FROM marts.daily_weather_summary JOIN cities ON city_id = location_id
        WHERE date_utc = '2026-07-01'"""
    assert run("sql", "warehouse output", f"--statement={statement}") == 0
    assert collect_sorted(spark.read.parquet(str(tmp_path / "output"))) == [(24, 24)]

    expected_outputs = {
        "report --page=overview": "|Ash ",
        "report --page=daily --location=ash": "2026-07-01 23:00:00",
        "report --page=calendar --month=2026-07": "|c0 ",
        "report --page=explorer --sign=low": "|row_no|",
        "locations": "|ash ",
        "catalog": "|view ",
        "plan --today=2026-07-03 --first-call=2026-07-03T08:00": "start_date=2026-07-02",
    }
    for command, expected_text in expected_outputs.items():
        job, *options = command.split()
        assert run(job, "warehouse", *options) == 0
        assert expected_text in capsys.readouterr().out


@pytest.mark.parametrize("job", ["reconcile", "backfill"])
def test_failed_quality_check_exits_nonzero_but_keeps_loaded_data(
    warehouse, capsys, run, job
):
    run("bootstrap", "warehouse cities")
    assert run(job, "warehouse landing data", "--today=2026-07-03", "--count=2") == 1
    assert capsys.readouterr().out.endswith(
        "stg_hourly_observations\trange:cloud_cover_pct\t24\n"
    )
    assert collect_sorted(warehouse.check_results.read().groupBy("passed").count()) == [
        (False, 1),
        (True, 51),
    ]
    assert warehouse.fact.read().count() == 48


def test_query_command_accepts_today_override(spark, tmp_path, capsys, run):
    assert run("query", "data output", "--name=dim_date", "--today=2027-01-01") == 0
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/output"), "date_day")[-1] == (
        date(2027, 1, 7),
    )
    assert run("query", "data", "--name=response_triage", "--today=2027-01-01") == 0
    assert "|json " in capsys.readouterr().out


@pytest.mark.parametrize(
    "command",
    [
        "",
        "build",
        "query --name=nonsense --data=.",
        "backfill --warehouse=. --landing=. --data=. --first=2026-08-02 --last=2026-08-01",
    ],
)
def test_rejects_invalid_arguments(command):
    with pytest.raises(SystemExit, match="2"):
        main(command.split())
