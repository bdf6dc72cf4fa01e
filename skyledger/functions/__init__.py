"""Column expressions composed of built-in Spark functions, so they all run in the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnLike = Column | str

# A column name or SQL expression. Helpers that nearly every plan calls once per measure take this
# type, because Spark parses one string much faster than it builds a Column from chained calls.
Sql = str


def as_column(column: ColumnLike) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column
