"""Per-row column expressions for words and arrays, all subquadratic in the input length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    get,
    greatest,
    inline,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
)

# In Java regexes, whitespace is the space character and ASCII codes 9 to 13.
WORD_PATTERN = r"\S+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if lambdas in ``body`` reuse it."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def evaluate_once(**columns: Column) -> Column:
    """Select ``columns`` through a generator, so that a downstream filter doesn't recompute them."""
    return inline(
        array(struct(*(column.alias(name) for name, column in columns.items())))
    )


def find_matches(text: Column, pattern: str) -> Column:
    """Return all non-overlapping matches of ``pattern``, from left to right."""
    return regexp_extract_all(text, lit(pattern), 0)


def windows(
    items: Column, width: int, combine: Callable[[Column, list[Column]], Column]
) -> Column:
    """Apply ``combine(start_index, elements)`` to each sliding window of ``width`` items.

    An array shorter than ``width`` yields a single window, padded with nulls.
    """
    start_indices = sequence(lit(0), greatest(size(items) - width, lit(0)))
    return transform(
        start_indices,
        lambda start: combine(
            start, [get(items, start + offset) for offset in range(width)]
        ),
    )


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the items less than ``value`` in an ascending array by binary search; 0 for null."""

    def search_step(count: Column, exponent: Column) -> Column:
        candidate = count + call_function("shiftleft", lit(1), exponent)
        return when(get(sorted_array, candidate - 1) < value, candidate).otherwise(
            count
        )

    max_exponent = log2(size(sorted_array) + 1).cast("int")
    return aggregate(sequence(max_exponent, lit(0), lit(-1)), lit(0), search_step)
