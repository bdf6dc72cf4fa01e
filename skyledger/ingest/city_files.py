"""Parsing and validation of user-submitted CSV files that extend or correct the city list.

Each file has its own header and column order, so Spark's CSV reader, which applies one schema per
scan, cannot be used. Files are parsed map-side, without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    exists,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    transform,
    when,
)

from skyledger import schemas
from skyledger.functions.geo import is_valid_coordinate
from skyledger.functions.numbers import parse_decimal
from skyledger.operators.reshape import with_computed_once

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"({_QUOTED_FIELD_PATTERN}|[^,]*+),"


def _fields(line: Column) -> Column:
    def unquote(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z"), unescaped).otherwise(
            field
        )

    return transform(
        regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN)), unquote
    )


def _build_city_record(fields: Column) -> Column:
    def parse_field(name: str) -> Column:
        text = get(fields, (array_position("header", name) - 1).cast("int"))
        is_coordinate = schemas.CITY[name].dataType == schemas.DOUBLE
        return parse_decimal(text) if is_coordinate else when(text != "", text)

    return struct(*(parse_field(name).alias(name) for name in schemas.CITY.names))


def parse_city_files(files_df: DataFrame) -> DataFrame:
    """Parse each file into ordered, typed ``records``, with a file-level ``error`` if invalid."""
    lines = array_remove(split(coalesce("content", lit("")), r"\r?\n"), "")
    lines_df = with_computed_once(files_df, "lines", transform(lines, _fields))
    lines_df = lines_df.withColumn("header", get("lines", 0))
    records = transform(F.slice("lines", 2, size("lines")), _build_city_record)
    missing_columns = array_except(lit(schemas.CITY.names), "header")
    has_null_coordinate = exists(
        "records", lambda city: isnull(city["latitude"] + city["longitude"])
    )
    error = (
        when(size("records") == 0, "empty")
        .when(size(missing_columns) > 0, "missing_column")
        .when(has_null_coordinate, "bad_coordinate")
    )
    parsed_df = with_computed_once(lines_df, "records", records)
    return parsed_df.select("file_id", "submitted_at", "records", error.alias("error"))


def scan_city_files(files_df: DataFrame) -> DataFrame:
    """Return one row per record, numbered from 1. An invalid file yields row 0 with its error."""
    valid_records = when(isnull("error"), col("records"))
    return (
        parse_city_files(files_df)
        .select(
            "file_id", "error", posexplode_outer(valid_records).alias("index", "city")
        )
        .select(
            "file_id",
            coalesce(col("index") + 1, lit(0)).alias("record_no"),
            "city.*",
            "error",
        )
    )


def validate_city_files(files_df: DataFrame) -> DataFrame:
    """Return each file's ``records`` and the ``reason`` for rejecting the whole file, if any."""
    city_ids = col("records.city_id")
    reason = (
        when(isnotnull("error"), col("error"))
        .when(exists(city_ids, isnull), "missing_id")
        .when(size(array_distinct(city_ids)) < size(city_ids), "repeated_id")
        .when(
            exists(
                "records",
                lambda city: ~is_valid_coordinate(city["latitude"], city["longitude"]),
            ),
            "coordinate_out_of_range",
        )
    )
    return parse_city_files(files_df).withColumn("reason", reason).drop("error")
