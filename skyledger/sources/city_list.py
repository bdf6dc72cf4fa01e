"""Read and write the city list: a UTF-8 CSV with a header and the seven city columns in order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, nullif

from skyledger import schemas
from skyledger.operators.ranking import with_row_numbers

# Use standard CSV quoting and preserve whitespace and line breaks inside values.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_city_list(spark: SparkSession, path: str) -> DataFrame:
    """Read cities from a CSV file or folder and add a zero-based ``list_position``.

    Files in a folder are ordered by name, and empty strings become null. The list is parsed
    eagerly, so a malformed line raises an error here.
    """
    reader = spark.read.schema(schemas.CITY).options(**_CSV_OPTIONS)
    cities = reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")
    # Multiline CSV files are not splittable, so these IDs follow row order within each file.
    sort_keys = {
        "_file": col("_metadata.file_path"),
        "_line": monotonically_increasing_id(),
    }
    numbered_df = with_row_numbers(
        cities.withColumns(sort_keys), list(sort_keys), "list_position", start=0
    )
    string_cols = [
        field.name for field in schemas.CITY if field.dataType == schemas.STRING
    ]
    return numbered_df.drop(*sort_keys).withColumns(
        {name: nullif(name, lit("")) for name in string_cols}
    )


def write_city_list(cities: DataFrame, path: str) -> None:
    """Write cities in list order to a new folder that round-trips through ``read_city_list``."""
    sorted_df = cities.orderBy("list_position", "city_id").select(schemas.CITY.names)
    sorted_df.write.options(**_CSV_OPTIONS).csv(path, quoteAll=True)
