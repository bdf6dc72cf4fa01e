"""Data quality check suites for the six models."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from skyledger import schemas
from skyledger.days import HOURS_PER_DAY
from skyledger.measures import (
    SCORED_VARIABLES,
    VALID_RANGES,
    VALID_WEATHER_CODES,
    WEATHER_CODE,
)
from skyledger.models import Model
from skyledger.models.anomalies import MIN_BASELINE_COUNT, MIN_Z_SCORE
from skyledger.operators.checks import (
    Check,
    RowCheck,
    TableCheck,
    accepted,
    exists_in,
    holds,
    in_range,
    not_null,
    run_checks,
    compute_check_stats,
    unique,
    unique_hours,
)
from skyledger.quality.rules import (
    ORDERING_RULES,
    exceeds_with_tolerance,
    sparse_days,
    non_null_counts,
)
from skyledger.schemas import DAY_KEY, FLAG_KEY, HOUR_KEY

ModelReader = Callable[[Model], DataFrame]

HOURLY_MODELS = (Model.STAGING, Model.FACT)

# Staging runs every range check; the fact table repeats all except these.
_STAGING_ONLY_RANGES = ("cloud_cover_pct", "surface_pressure_hpa")


def _key(columns: list[str]) -> list[Check]:
    unique_check = unique_hours(columns) if columns == HOUR_KEY else unique(columns)
    return [unique_check, *map(not_null, columns)]


def _range_checks(skip: Iterable[str] = ()) -> list[Check]:
    return [
        in_range(name, *bounds)
        for name, bounds in VALID_RANGES.items()
        if name not in skip
    ]


def _foreign_key_checks(read_model: ModelReader) -> list[Check]:
    return [
        exists_in(
            ["location_id"], read_model(Model.DIM_LOCATION).select("location_id")
        ),
        exists_in(["date_utc"], read_model(Model.DIM_DATE).select("date_day")),
    ]


def get_model_checks(model: Model, read_model: ModelReader) -> list[Check]:
    """Return the checks for a model. ``read_model`` loads any other models they reference."""
    match model:
        case Model.STAGING:
            return [
                *_key(HOUR_KEY),
                not_null("date_utc"),
                *_range_checks(),
                accepted(WEATHER_CODE, VALID_WEATHER_CODES),
                TableCheck("null_rate", sparse_days, needs=non_null_counts()),
            ]
        case Model.DIM_LOCATION:
            return [
                *_key(["location_id"]),
                in_range("latitude", -90, 90),
                in_range("longitude", -180, 180),
            ]
        case Model.DIM_DATE:
            return [*_key(["date_day"]), accepted("is_weekend", [True, False])]
        case Model.FACT:
            return [
                *_key(HOUR_KEY),
                not_null("date_utc"),
                *_range_checks(skip=_STAGING_ONLY_RANGES),
                *_foreign_key_checks(read_model),
            ]
        case Model.ANOMALIES:
            fact_keys = read_model(Model.FACT).select(HOUR_KEY)
            return [
                unique(FLAG_KEY),
                *map(not_null, schemas.ANOMALY.names),
                accepted("variable", SCORED_VARIABLES),
                in_range("comparable_obs_count", MIN_BASELINE_COUNT),
                holds("z_score", F.abs("z_score") >= MIN_Z_SCORE),
                exists_in(HOUR_KEY, fact_keys, "hours_in_fact", sparse=True),
            ]
        case Model.SUMMARY:
            return [
                *_key(DAY_KEY),
                *_foreign_key_checks(read_model),
                holds("hours_observed", col("hours_observed") == HOURS_PER_DAY),
                in_range("anomaly_count", 0),
                RowCheck(
                    "orderings",
                    reduce(
                        or_,
                        (
                            exceeds_with_tolerance(*pair)
                            for pair in ORDERING_RULES.values()
                        ),
                    ),
                ),
            ]


def compute_daily_check_stats(
    model: Model, read_model: ModelReader, *extra_aggs: Column
) -> DataFrame:
    """Compute an hourly model's check statistics and ``extra_aggs`` per location and day."""
    return compute_check_stats(
        read_model(model), DAY_KEY, get_model_checks(model, read_model), *extra_aggs
    )


def check_models(
    read_model: ModelReader,
    models: Iterable[Model] = Model,
    daily_stats: Mapping[Model, DataFrame] | None = None,
) -> DataFrame:
    """Run all checks for the given models without stopping on failure.

    Returns one row per ``model`` and ``check_name``. ``daily_stats`` can provide the stored output
    of ``compute_daily_check_stats`` for any of the hourly models.
    """
    daily_stats = daily_stats or {}
    results = (
        run_checks(
            read_model(model),
            get_model_checks(model, read_model),
            daily_stats.get(model),
        ).select(lit(model.value).alias("model"), "*")
        for model in models
    )
    return reduce(DataFrame.unionByName, results)
