"""Detect anomalies by scoring each reading against the same hour of the previous 30 days.

Comparing the same hour of day removes the diurnal cycle from the baseline. Scores use only past
data, so backfills and live runs produce the same flags.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count, expr, inline

from skyledger.functions.numbers import TOLERANCE, snap_to_zero, z_score
from skyledger.measures import SCORED_VARIABLES, STAGED_NAMES
from skyledger.operators.baselines import with_baselines
from skyledger.schemas import HOUR_KEY

BASELINE_DAYS = 30
MIN_BASELINE_COUNT = 14
Z_THRESHOLD = 3.0

# Allow for floating-point error so that a z-score exactly at the threshold is always flagged.
MIN_Z_SCORE = Z_THRESHOLD - TOLERANCE


def score_hours(
    hourly_df: DataFrame,
    extra_cols: Sequence[str] = (),
    variables: Sequence[str] = SCORED_VARIABLES,
    packed: bool = False,
) -> DataFrame:
    """Return each variable with its baseline ``_count``, ``_mean``, ``_std`` and ``_z`` columns.

    ``hourly_df`` must have one row per location and hour. ``extra_cols`` are passed through. All
    variables share one shuffle, regardless of ``packed``; any unpivoting happens afterwards.
    """
    input_df = hourly_df.selectExpr(
        *dict.fromkeys([*HOUR_KEY, *variables, *extra_cols])
    )
    baselines_df = with_baselines(
        input_df,
        ["location_id"],
        "hour_ts_utc",
        variables,
        BASELINE_DAYS,
        packed=packed,
    )
    return baselines_df.withColumns(
        {
            f"{name}_z": z_score(name, f"{name}_mean", f"{name}_std")
            for name in variables
        }
    )


def _flag_condition_sql(count_col: str, z_col: str) -> str:
    return f"({count_col} >= {MIN_BASELINE_COUNT} AND abs({z_col}) >= {MIN_Z_SCORE}D) IS TRUE"


def is_flagged(variable: str) -> Column:
    """Return a non-null boolean column indicating whether ``variable`` is flagged as anomalous."""
    return expr(_flag_condition_sql(f"{variable}_count", f"{variable}_z"))


def _flag_count() -> Column:
    """Return the number of flagged variables in each scored row."""
    conditions = (
        _flag_condition_sql(f"{name}_count", f"{name}_z") for name in SCORED_VARIABLES
    )
    return expr(" + ".join(f"int({condition})" for condition in conditions))


def get_scored_readings(
    scored_df: DataFrame, **col_builders: Callable[[str], Column]
) -> DataFrame:
    """Unpivot to one row per non-null reading, flagged or not, with its baseline and z-score.

    Each entry in ``col_builders`` adds a column, built by calling it with the variable name.
    """

    def build_reading_struct(name: str) -> Column:
        reading_struct = expr(f"""struct(
                '{name}' AS variable,
                {name} AS observed_value,
                {name}_mean AS baseline_mean,
                {name}_std AS baseline_std,
                {name}_count AS comparable_obs_count,
                {name}_z AS z_score
            )""")
        for col_name, build_col in col_builders.items():
            reading_struct = reading_struct.withField(col_name, build_col(name))
        return reading_struct

    return (
        scored_df.select(
            *HOUR_KEY, inline(array(*map(build_reading_struct, SCORED_VARIABLES)))
        )
        .filter("observed_value IS NOT NULL")
        .withColumns(
            {name: snap_to_zero(name) for name in ("baseline_mean", "z_score")}
        )
    )


def get_flagged_readings(
    scored_df: DataFrame, **col_builders: Callable[[str], Column]
) -> DataFrame:
    """The anomaly mart: readings three deviations or more from at least 14 comparables.

    A constant baseline has no deviation and so never flags, however large the jump.
    """
    readings_df = get_scored_readings(
        scored_df.filter(_flag_count() > 0), **col_builders
    )
    return readings_df.filter(_flag_condition_sql("comparable_obs_count", "z_score"))


def find_anomalies(hourly_df: DataFrame, by_day: bool = False) -> DataFrame:
    """Build the anomaly mart from hourly facts.

    Set ``by_day`` if the input files are partitioned by day, to pack rows before the shuffle.
    """
    return get_flagged_readings(score_hours(hourly_df, packed=by_day))


def with_flag_counts(
    hourly_df: DataFrame, extra_cols: Sequence[str] = STAGED_NAMES
) -> DataFrame:
    """Score hourly rows and return their key, date, ``extra_cols`` and ``flag_count``."""
    columns = [*HOUR_KEY, "date_utc", *dict.fromkeys(extra_cols)]
    scored_df = score_hours(hourly_df, columns).withColumn("flag_count", _flag_count())
    return scored_df.selectExpr(*columns, "flag_count")


def with_stored_flag_counts(hourly_df: DataFrame, flags_df: DataFrame) -> DataFrame:
    """Add ``flag_count`` from the anomaly mart. Unlike ``with_flag_counts``, needs no history."""
    counts_df = flags_df.groupBy(HOUR_KEY).agg(count("*").alias("flag_count"))
    return hourly_df.join(counts_df, HOUR_KEY, "left").fillna(0, ["flag_count"])
