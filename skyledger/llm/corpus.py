"""Corpus table schemas, and helpers for passing a document's columns through an operator."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    when,
    xxhash64,
)

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table defined in ``SCHEMAS`` from the file or folder ``<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def sanitize_utf8(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD so Python can decode it."""
    return make_valid_utf8(coalesce(column, lit(""))).alias("text")


def doc_key() -> Column:
    """Return a document join key that works even if ids are null or shared by different texts."""
    return struct(doc_id(), xxhash64(text_or_empty()).alias("text_hash")).alias(
        "doc_key"
    )


def wrap_rows(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` and nest the input columns in a ``row`` struct to avoid name clashes."""
    return docs.select(struct("*").alias("row"), *columns)


def unwrap_rows(wrapped: DataFrame, text: Column | None = None) -> DataFrame:
    """Flatten ``row``, optionally replacing the text. Recompute ``n_chars`` if the text changes."""
    if text is None:
        return wrapped.select("row.*")
    wrapped = wrapped.select("row", text.alias("text"))
    row_schema = wrapped.schema["row"].dataType
    row = col("row").withField("text", col("text"))
    if "n_chars" in row_schema.names:
        unchanged = col("text").eqNullSafe(col("row.text"))
        length = F.length("text").cast(row_schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(unchanged, col("row.n_chars")).otherwise(length)
        )
    return wrapped.select(row.alias("row")).select("row.*")
