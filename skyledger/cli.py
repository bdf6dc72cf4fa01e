"""Command-line entry point: run ``python -m skyledger <job> ...`` or ``spark-submit`` this file.

Each job prints its report and exits with code 1 if a day, model or check failed, so that the
scheduler can raise an alert. Invalid arguments or inputs exit with code 2.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.catalog import discover_queries
from skyledger.days import RECONCILIATION_DAYS
from skyledger.measures import SCORED_VARIABLES
from skyledger.plans import (
    backfill,
    bootstrap,
    build,
    fact,
    health,
    ingestion,
    raw,
    reconcile,
    recovery,
    refetch,
)
from skyledger.reports import pages
from skyledger.reports.explorer import SIGNS, FlagFilter
from skyledger.session import apply_default_settings
from skyledger.sources.city_list import read_city_list
from skyledger.sources.dataset import Dataset
from skyledger.sources.landing import LandingZone
from skyledger.sources.sql_access import describe_columns, open_catalog
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.feeds import BYTES_PER_BATCH
from skyledger.streaming.refresh import refresh_from_landing_zone

# Maximum number of result rows to print. Fits a full page of any report except the overview.
_MAX_DISPLAY_ROWS = 500


def _parse_month(text: str) -> date:
    return datetime.strptime(text, "%Y-%m").date()


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


# The argparse settings for each job parameter. Parameters without a default are required.
_OPTIONS = {
    "warehouse": {"help": "the warehouse's folder"},
    "landing": {"help": "the landing zone's folder"},
    "data": {"help": "the folder of input tables"},
    "cities": {"help": "the city list as CSV"},
    "today": {
        "type": date.fromisoformat,
        "help": "YYYY-MM-DD; by default the current UTC day",
    },
    "days": {"type": date.fromisoformat, "nargs": "+", "help": "the days to work on"},
    "first": {"type": date.fromisoformat, "help": "the first day"},
    "last": {"type": date.fromisoformat, "help": "the last day, inclusive"},
    "count": {"type": int, "help": "the number of days ending yesterday"},
    "resume": {
        "action": "store_true",
        "help": "keep the days that the last launch completed",
    },
    "incremental": {
        "action": "store_true",
        "help": "update only the mart days that can change",
    },
    "severity": {
        "choices": build.SEVERITIES,
        "help": "whether failed checks block or warn",
    },
    "checked": {
        "action": "store_true",
        "help": "take only snapshots that pass both day checks",
    },
    "unchecked": {
        "action": "store_true",
        "help": "skip the model checks, which read all history",
    },
    "as_of": {
        "type": _parse_timestamp,
        "help": "a time, in UTC unless it names an offset; by default now",
    },
    "first_call": {
        "type": _parse_timestamp,
        "help": "when the first request may go out; by default now",
    },
    "batch_bytes": {
        "type": int,
        "help": "how many bytes of waiting files one batch takes",
    },
    "page": {"choices": pages.PAGES, "help": "the report to show"},
    "location": {"help": "a location's id"},
    "day": {"type": date.fromisoformat, "help": "by default the location's latest"},
    "month": {
        "type": _parse_month,
        "help": "YYYY-MM; by default that of the location's latest day",
    },
    "variable": {
        "choices": SCORED_VARIABLES,
        "help": "show only this variable's flags",
    },
    "sign": {"choices": SIGNS, "help": "show only flags in this direction"},
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "statement": {"help": "a SELECT over tables such as marts.daily_weather_summary"},
    "output": {
        "help": "a new folder for the result as Parquet; by default its head is shown"
    },
}
_FOLDER_OPTION_TYPES = {"warehouse": Warehouse, "landing": LandingZone, "data": Dataset}


def _print_report(rows: Iterable[Iterable], ok: bool = True) -> bool:
    for row in rows:
        print(*row, sep="\t")
    return ok


class Jobs:
    """CLI jobs. Each public method is a subcommand and returns True on success."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def bootstrap(self, warehouse: Warehouse, cities: str, today: date) -> bool:
        """Initialize a warehouse from the city list."""
        bootstrap.bootstrap(self.spark, cities, warehouse.folder, today)
        return True

    def add_locations(self, warehouse: Warehouse, data: Dataset) -> bool:
        """Merge the submitted city files into the city list."""
        bootstrap.apply_city_files(warehouse, data.city_files.read())
        return _print_report(
            warehouse.refused_city_files.read().groupBy("reason").count().collect()
        )

    def locations(self, warehouse: Warehouse, output: str | None = None) -> bool:
        """List the locations by id, with their positions in the city list."""
        return _output_result(bootstrap.list_locations(warehouse), output)

    def plan(
        self,
        warehouse: Warehouse,
        today: date,
        first_call: datetime | None = None,
        output: str | None = None,
    ) -> bool:
        """Schedule rate-limited requests for every day with missing data for a listed city."""
        requests_df = refetch.plan_refetch(
            warehouse, today, first_call or datetime.now(UTC)
        )
        return _output_result(requests_df, output)

    def ingest(
        self,
        warehouse: Warehouse,
        landing: LandingZone,
        data: Dataset,
        days: list[date] | None = None,
    ) -> bool:
        """Validate, land and publish stored responses."""
        runs = ingestion.ingest(
            landing, warehouse, data.responses.read(), data.runs.read(), days
        )
        expected_days = set(days or (run.partition_date for run in runs))
        return _print_report(
            runs, ok=expected_days <= ingestion.get_published_days(runs)
        )

    def reconcile(
        self,
        warehouse: Warehouse,
        landing: LandingZone,
        data: Dataset,
        today: date,
        count: int = RECONCILIATION_DAYS,
        incremental: bool = False,
        unchecked: bool = False,
    ) -> bool:
        """Restate recent days, then update and validate the fact table and marts."""
        inputs = (landing, warehouse, data.responses.read(), data.runs.read())
        result = reconcile.reconcile(
            *inputs, today, count, incremental, checked=not unchecked
        )
        summary_rows = [
            ("restated", *result.restated_days),
            ("failed", *result.failed_days),
        ]
        return _print_report([*summary_rows, *result.failed_checks], result.ok)

    def backfill(
        self,
        warehouse: Warehouse,
        landing: LandingZone,
        data: Dataset,
        today: date,
        first: date | None = None,
        last: date | None = None,
        count: int | None = None,
        resume: bool = False,
    ) -> bool:
        """Backfill a date range, then build and validate the models once."""
        days = backfill.select_backfill_days(today, first, last, count)
        result = backfill.backfill(
            landing,
            warehouse,
            data.responses.read(),
            data.runs.read(),
            days,
            today,
            resume,
        )
        return _print_report(
            [*result.statuses.items(), *result.failed_checks], result.ok
        )

    def derive_raw(
        self,
        warehouse: Warehouse,
        landing: LandingZone,
        days: list[date] | None = None,
        checked: bool = False,
    ) -> bool:
        """Overwrite raw partitions with their latest snapshots, by default for all landed days."""
        if checked:
            results = raw.replace_raw_days_checked(
                landing, warehouse, days or landing.days()
            )
            return _print_report(
                results, ok=all(result.outcome != "rolled_back" for result in results)
            )
        if days:
            return _print_report(raw.replace_raw_days(landing, warehouse, days).items())
        row_counts, skipped_days = raw.rebuild_raw(landing, warehouse)
        return _print_report(
            [
                *row_counts.items(),
                *((day, "no finished snapshot") for day in skipped_days),
            ]
        )

    def merge_fact(
        self,
        warehouse: Warehouse,
        first: date = fact.EARLIEST_DATE,
        last: date = fact.LATEST_DATE,
    ) -> bool:
        """Merge the staged hourly rows in a date range into the fact table."""
        fact.merge_window(warehouse, first, last)
        return True

    def gate_fact(self, warehouse: Warehouse, today: date) -> bool:
        """Merge only the days that pass every quality check into the fact table."""
        blocked_days = (
            fact.load_with_quality_gate(warehouse, today)
            .filter("NOT published")
            .collect()
        )
        return _print_report(
            [(day,) for day in sorted(blocked_days)], ok=not blocked_days
        )

    def build(self, warehouse: Warehouse, today: date, severity: str = "error") -> bool:
        """Build all models and run their checks."""
        results = build.build_and_check(warehouse, today, severity)
        return _print_report(results, ok=not any(result.blocks for result in results))

    def check(self, warehouse: Warehouse, as_of: datetime | None = None) -> bool:
        """Run read-only health checks on freshness, every raw partition and all models."""
        findings_df = health.run_health_checks(
            warehouse, as_of or datetime.now(UTC)
        ).filter("status != 'pass'")
        findings = sorted(
            findings_df.select("check_name", "subject", "observed", "status").collect()
        )
        return _print_report(
            findings, ok=all(finding.status != "fail" for finding in findings)
        )

    def check_models(self, warehouse: Warehouse) -> bool:
        """Run all checks on the stored models and record the results."""
        failed_checks = build.check_warehouse(warehouse)
        return _print_report(failed_checks, ok=not failed_checks)

    def refresh(
        self,
        warehouse: Warehouse,
        landing: LandingZone,
        today: date,
        batch_bytes: int = BYTES_PER_BATCH,
    ) -> bool:
        """Incrementally update the warehouse from snapshots landed since the last refresh."""
        build.build_dimensions(warehouse, today)
        refresh_from_landing_zone(landing, warehouse, batch_bytes)
        return True

    def recover(
        self, warehouse: Warehouse, landing: LandingZone, cities: str, today: date
    ) -> bool:
        """Restore a warehouse from the landing zone and the city list."""
        cities_df = read_city_list(self.spark, cities)
        return _print_report(
            recovery.recover_warehouse(landing, warehouse, cities_df, today)
        )

    def verify(self, warehouse: Warehouse, landing: LandingZone) -> bool:
        """Verify idempotency by reloading every landed day and checking that no table changes."""
        results = recovery.verify_rerun(landing, warehouse).collect()
        return _print_report(
            sorted(results), ok=all(result.equivalent for result in results)
        )

    def report(
        self,
        warehouse: Warehouse,
        page: str,
        today: date,
        location: str | None = None,
        day: date | None = None,
        month: date | None = None,
        variable: str | None = None,
        first: date | None = None,
        last: date | None = None,
        sign: str = "any",
        output: str | None = None,
    ) -> bool:
        """Show one report page, built from the stored fact table and marts."""
        match page:
            case "daily":
                page_df = pages.build_daily_page(warehouse, today, location, day)
            case "explorer":
                flag_filter = FlagFilter(location, variable, first, last, sign)
                page_df = pages.build_explorer_page(warehouse, flag_filter)
            case "calendar":
                page_df = pages.build_calendar_page(warehouse, today, location, month)
            case _:
                page_df = pages.build_overview_page(warehouse)
        return _output_result(page_df, output)

    def sql(
        self, warehouse: Warehouse, statement: str, output: str | None = None
    ) -> bool:
        """Run SQL against the warehouse tables and the staging view."""
        with open_catalog(warehouse):
            return _output_result(self.spark.sql(statement), output)

    def catalog(self, warehouse: Warehouse, output: str | None = None) -> bool:
        """List the columns in the SQL catalog, with their types and counts."""
        return _output_result(
            describe_columns(warehouse).orderBy("relation", "column_name"), output
        )

    def query(
        self,
        name: str,
        data: Dataset,
        today: date | None = None,
        output: str | None = None,
    ) -> bool:
        """Run a named query on a folder of input tables, optionally overriding its run date."""
        query_fn = discover_queries()[name]
        kwargs = (
            {"today": today}
            if today and "today" in inspect.signature(query_fn).parameters
            else {}
        )
        return _output_result(query_fn(self.spark, data.folder, **kwargs), output)


def _output_result(df: DataFrame, output: str | None) -> bool:
    if output:
        df.write.parquet(output)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)
    return True


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        default = parameter.default
        if name == "today" and default is parameter.empty:
            default = datetime.now(UTC).date()
        kwargs = (
            {"required": True} if default is parameter.empty else {"default": default}
        )
        parser.add_argument(f"--{name.replace('_', '-')}", **_OPTIONS[name], **kwargs)


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(
        prog="skyledger", description="Hourly weather on Spark."
    )
    parser.add_argument(
        "--ui", action="store_true", help="serve Spark's web page while running"
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in vars(Jobs).items():
        if not name.startswith("_"):
            subparser = subparsers.add_parser(name.replace("_", "-"), help=job.__doc__)
            subparser.set_defaults(job=job)
            _add_options(subparser, job)
    options = vars(parser.parse_args(argv))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    builder = SparkSession.builder.appName("skyledger")
    spark = builder.config("spark.ui.enabled", options.pop("ui")).getOrCreate()
    apply_default_settings(spark)
    for name in options.keys() & _FOLDER_OPTION_TYPES.keys():
        options[name] = _FOLDER_OPTION_TYPES[name](spark, options[name])
    try:
        return 0 if options.pop("job")(Jobs(spark), **options) else 1
    except (ValueError, FileNotFoundError) as error:
        parser.exit(2, f"skyledger: {error}\n")


if __name__ == "__main__":
    sys.exit(main())
