"""Detect drift in the variables and units returned by the archive API."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    inline,
    isnotnull,
    lower,
    when,
)

from skyledger.functions.labels import map_lookup
from skyledger.ingest.triage import (
    deduplicate_responses,
    json_string_or_null,
    with_outcome,
)
from skyledger.measures import MEASURES


def detect_unit_drift(responses_df: DataFrame) -> DataFrame:
    """Classify each run's variables and units as ``expected``, ``changed`` or ``unrequested``.

    Rejected payloads are included, since a changed unit is often why they were rejected.
    """
    elements = col("document").try_cast(
        "array<struct<hourly_units map<string, variant>>>"
    )
    reported_units_df = (
        with_outcome(deduplicate_responses(responses_df))
        .filter(col("outcome") == "json")
        .select("run_id", "response_id", inline(elements))
        .select(
            "run_id", "response_id", explode("hourly_units").alias("variable", "unit")
        )
        .withColumn("unit", json_string_or_null(col("unit")))
        .filter((col("variable") != "time") & isnotnull("unit"))
    )
    expected_unit = map_lookup(
        {m.raw_name: m.unit.lower() for m in MEASURES}, "variable"
    )
    drift_status = (
        when(expected_unit.isNull(), "unrequested")
        .when(lower("unit") == expected_unit, "expected")
        .otherwise("changed")
    )
    return reported_units_df.groupBy("run_id", "variable", "unit").agg(
        drift_status.alias("verdict"),
        count("*").alias("elements"),
        count_distinct("response_id").alias("responses"),
    )
