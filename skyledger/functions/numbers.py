"""Expressions for cleaning, parsing and formatting floating-point numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    call_function,
    coalesce,
    concat,
    expr,
    lit,
    try_divide,
    when,
)

from skyledger.functions import ColumnLike, Sql, as_column

# Differences this small are treated as floating-point error.
TOLERANCE = 1e-9

# A decimal number with no exponent, thousands separators or surrounding whitespace.
PLAIN_DECIMAL_PATTERN = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)"

# Has enough optional decimal places to format the smallest double.
_FULL_PRECISION_FORMAT = "0.0" + "#" * 340


def finite_or_null(value: Sql) -> Column:
    """Replace NaN and infinite values with null."""
    return expr(finite_or_null_sql(value))


def finite_or_null_sql(value: Sql) -> Sql:
    """Return the SQL expression for ``finite_or_null``."""
    return f"if(abs(double({value})) < double('inf'), {value}, NULL)"


def snap_to_zero(value: Sql) -> Column:
    """Replace values within ``TOLERANCE`` of zero with 0 to remove cancellation error."""
    return expr(f"if(abs(double({value})) <= {TOLERANCE}D, 0, {value})")


def z_score(value: Sql, mean: Sql, deviation: Sql) -> Column:
    """Return the z-score of a value, or null if the deviation is null, zero or not finite."""
    return try_divide(expr(f"({value}) - ({mean})"), finite_or_null(deviation))


def parse_decimal(text: ColumnLike) -> Column:
    """Parse a plain decimal number, allowing surrounding spaces; return null for other input."""
    text = as_column(text)
    return when(
        text.rlike(rf"\A *{PLAIN_DECIMAL_PATTERN} *\z"), text.try_cast("double")
    )


def _format_with_pattern(value: ColumnLike, pattern: str) -> Column:
    return call_function("format_number", as_column(value), lit(pattern))


def format_decimal(value: Sql, decimals: int = 1) -> Column:
    """Format the exact binary value to fixed decimals, rounding half to even; 'n/a' for null."""
    fraction = "." + "0" * decimals if decimals else ""
    # Java prints only the digits that uniquely identify a double and zero-pads larger numbers.
    large_text = when(
        F.abs(finite_or_null(value)) >= 2**53,
        concat(_format_large_double(value), lit(fraction)),
    )
    return coalesce(
        large_text, _format_with_pattern(expr(value), f"0{fraction}"), lit("n/a")
    )


def _format_large_double(value: Sql) -> Column:
    """Format a large double exactly by repeatedly doubling its significand in 18-digit limbs."""
    exponent = f"int(greatest(0, ceil(log2(abs({value}))) - 58))"
    limbs = (
        f"array_append(array_repeat(0L, 17), bigint(abs({value}) / pow(2, {exponent})))"
    )
    carry = f"if(get(groups, at + 1) >= {10**18 // 2}, 1, 0)"
    doubled = f"transform(groups, (digits, at) -> 2 * digits % {10**18} + {carry})"
    product = (
        f"aggregate(array_repeat(0, {exponent}), {limbs}, (groups, step) -> {doubled})"
    )
    padded_digits = (
        f"array_join(transform({product}, digits -> lpad(string(digits), 18, '0')), '')"
    )
    return expr(
        f"concat(if({value} < 0, '-', ''), trim(LEADING '0' FROM {padded_digits}))"
    )


def signed_text(score: ColumnLike) -> Column:
    """Format a computed score with its sign and one decimal place, such as '+3.1'.

    Rounds to nine decimal places first so that floating-point error cannot break a rounding tie.
    """
    return _format_with_pattern(bround(F.round(score, 9), 1), "+0.0;-0.0")


def shortest_text(value: ColumnLike) -> Column:
    """Format as the shortest plain decimal that round-trips, with at least one decimal place."""
    return _format_with_pattern(value, _FULL_PRECISION_FORMAT)
