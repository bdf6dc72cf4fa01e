"""Document-level text counts and ratios, computed with built-in Spark SQL functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from skyledger.llm.arrays import WORD_PATTERN, let, find_matches, evaluate_once, windows
from skyledger.llm.corpus import text_or_empty

REPEAT_WINDOW = 5

# Each ratio's numerator and denominator. A ratio is 0 when its denominator is 0.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


def with_text_statistics(df: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Return ``keep_cols``, the following counts over ``text`` (0 if null), and the ``RATIOS``.

    - ``n_words``, and ``word_chars``, their total length in code points
    - ``n_symbols`` (``#*$%&|<>``), ``n_stops`` (``.!?``), ``n_capitals`` and ``n_digits``
    - ``n_lines``, lines containing a word, and ``n_dup_lines``, those duplicating an earlier line
    - ``n_repeat_words``, words covered by a 5-gram that occurs more than once
    """
    text = text_or_empty()
    counts = let(
        find_matches(text, WORD_PATTERN), lambda words: _text_counts(text, words)
    )
    counts_df = df.select(*keep_cols, evaluate_once(counts=counts))
    counts_df = counts_df.select(*counts_df.columns[:-1], "counts.*")
    return counts_df.withColumns(
        {
            name: coalesce(try_divide(*operands), lit(0.0))
            for name, operands in RATIOS.items()
        }
    )


def _text_counts(text: Column, words: Column) -> Column:
    def build_counts(lines: Column, stripped: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(stripped, lit("[#*$%&|<>]")),
            "n_stops": regexp_count(stripped, lit("[.!?]")),
            "n_capitals": regexp_count(stripped, lit(r"\p{Lu}")),
            "n_digits": regexp_count(stripped, lit("[0-9]")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": let(_word_ngrams(words), _count_words_in_repeated_ngrams),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    # Text is mostly spaces and lowercase letters. Strip them once so the four regexes scan less.
    stripped = regexp_replace(text, "[a-z ]+", "")
    return let(
        lines,
        lambda lines: let(stripped, lambda stripped: build_counts(lines, stripped)),
    )


def _word_ngrams(words: Column) -> Column:
    return windows(
        words, REPEAT_WINDOW, lambda _, ngram_words: concat_ws(" ", *ngram_words)
    )


def _count_words_in_repeated_ngrams(phrases: Column) -> Column:
    """Sort the n-grams to find duplicates, and count the words those duplicates cover."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            before, after = (
                get(sorted_ngrams, index + step)["phrase"] for step in (-1, 1)
            )
            return (ngram["phrase"] == before) | (ngram["phrase"] == after)

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["at"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda pos, index: least(pos - get(starts, index - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    indexed = transform(
        phrases, lambda text, i: struct(text.alias("phrase"), i.alias("at"))
    )
    all_distinct = size(array_distinct(phrases)) == size(phrases)
    return when(all_distinct, 0).otherwise(
        let(let(sort_array(indexed), find_duplicate_starts), count_covered_words)
    )
