"""Declarative data quality checks. Each can list its violations, and a suite shares table scans."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count_if,
    expr,
    isnull,
    lit,
    zeroifnull,
)

from skyledger.operators.repeats import split_duplicate_candidates
from skyledger.operators.reshape import stack
from skyledger.operators.skew import bloom_prefilter
from skyledger.session import create_local_df

# The column in the output of ``compute_check_stats`` that holds each group's row count.
ROW_COUNT_COLUMN = "_rows"


@dataclass(frozen=True)
class RowCheck:
    """A row-level check. A row fails if ``broken`` is true and passes if it is false or null."""

    name: str
    broken: Column

    def violations(self, df: DataFrame) -> DataFrame:
        return df.filter(self.broken)


@dataclass(frozen=True)
class TableCheck:
    """A check that requires an aggregation or another table.

    ``weight`` optionally names a column holding the number of rows each violation represents.

    Stats from ``compute_check_stats`` can avoid a scan in two ways. If ``needs`` lists the required
    aggregates, ``violations`` receives the stats as its ``tallies`` keyword argument. If
    ``suspects`` is an aggregate that counts candidate violations, the table is scanned only when
    that count is nonzero.
    """

    name: str
    violations: Callable[..., DataFrame]
    weight: str | None = None
    needs: Sequence[Column] | None = None
    suspects: Column | None = None

    def count(self, df: DataFrame, stats_df: DataFrame | None = None) -> Column:
        total = coalesce(F.sum(self.weight or lit(1)), lit(0))
        kwargs = {} if self.needs is None else {"tallies": stats_df}
        return self.violations(df, **kwargs).select(total).scalar()


Check = RowCheck | TableCheck


def not_null(column: str) -> RowCheck:
    return RowCheck(f"not_null:{column}", isnull(column))


def in_range(column: str, low: float, high: float | None = None) -> RowCheck:
    """Check that a column is within inclusive bounds. Omit ``high`` for no upper bound."""
    value = col(column)
    return RowCheck(
        f"range:{column}", value < low if high is None else ~value.between(low, high)
    )


def accepted(column: str, values: Collection) -> RowCheck:
    return RowCheck(f"accepted:{column}", ~col(column).isin(*values))


def holds(column: str, condition: Column) -> RowCheck:
    return RowCheck(f"expression:{column}", ~condition)


def unique(keys: Sequence[str]) -> TableCheck:
    """Check that ``keys`` are unique. Each duplicated key counts as one violation."""
    return TableCheck(
        "unique", lambda df: df.groupBy(*keys).count().filter("count > 1")
    )


def unique_hours(keys: Sequence[str]) -> TableCheck:
    """Check key uniqueness in an hourly series, shuffling only candidate duplicates.

    Stats grouped by series and ``date_utc`` report no candidates if every row falls on a distinct
    hour of that date.
    """
    find_duplicates = unique(keys).violations
    hour_bit = expr(
        "if(date(hour_ts_utc) = date_utc, shiftleft(1, hour(hour_ts_utc)), 0)"
    )
    return TableCheck(
        "unique",
        lambda df: find_duplicates(split_duplicate_candidates(df, keys)[0]),
        suspects=F.count("*") - bit_count(bit_or(hour_bit)),
    )


def exists_in(
    keys: Sequence[str],
    parent_df: DataFrame,
    name: str | None = None,
    sparse: bool = False,
) -> TableCheck:
    """Check referential integrity: every non-null key must exist in ``parent_df``.

    The parent's columns match ``keys`` by position. Rows are counted per key before the join, so a
    hot key cannot cause skew. Set ``sparse`` when the keys match a small part of a large parent
    with the same column types; a Bloom filter then drops most other parent rows before the shuffle.
    Precomputed stats must include ``keys`` among their grouping keys.
    """

    def find_orphans(df: DataFrame, tallies: DataFrame | None = None) -> DataFrame:
        df, row_count = (
            (df, F.count("*"))
            if tallies is None
            else (tallies, F.sum(ROW_COUNT_COLUMN))
        )
        counts_df = (
            df.dropna(subset=list(keys)).groupBy(*keys).agg(row_count.alias("count"))
        )
        parent_keys_df = (
            bloom_prefilter(parent_df.toDF(*keys), df.select(*keys))
            if sparse
            else parent_df.toDF(*keys)
        )
        return counts_df.join(parent_keys_df, list(keys), "left_anti")

    return TableCheck(
        name or f"relationship:{','.join(keys)}", find_orphans, weight="count", needs=()
    )


def compute_check_stats(
    df: DataFrame, keys: Sequence[str], checks: Sequence[Check], *extra_aggs: Column
) -> DataFrame:
    """Compute ``ROW_COUNT_COLUMN`` and the aggregates ``checks`` need per key, in a single scan.

    Row check violations and table check candidates are counted in a column named after the check.
    ``extra_aggs`` are additional aggregates to compute in the same scan.
    """
    aggregates = [F.count("*").alias(ROW_COUNT_COLUMN)]
    for check in checks:
        if isinstance(check, RowCheck):
            aggregates.append(count_if(check.broken).alias(check.name))
        elif check.suspects is not None:
            aggregates.append(check.suspects.alias(check.name))
        elif check.needs:
            aggregates += check.needs
    return df.groupBy(*keys).agg(*aggregates, *extra_aggs)


def run_checks(
    df: DataFrame, checks: Sequence[Check], stats_df: DataFrame | None = None
) -> DataFrame:
    """Return one row per check: ``check_name``, ``rows_checked``, ``violations`` and ``passed``.

    All row checks share one scan. Each table check runs its own scan of the columns it needs, so
    ``df`` should be materialized rather than expensive to recompute. If a stored ``stats_df`` is
    provided, only the checks it cannot resolve read ``df``.
    """
    table_checks = [check for check in checks if isinstance(check, TableCheck)]
    if stats_df is None:
        totals_df = compute_check_stats(
            df, [], [check for check in checks if isinstance(check, RowCheck)]
        )
    else:
        count_cols = [
            ROW_COUNT_COLUMN,
            *(check.name for check in checks if check.name in stats_df.columns),
        ]
        sums_df = stats_df.select(
            *(zeroifnull(F.sum(name)).alias(name) for name in count_cols)
        )
        (totals_row,) = sums_df.collect()
        totals_df = create_local_df(df.sparkSession, [totals_row], sums_df.schema)
        table_checks = [
            check
            for check in table_checks
            if check.suspects is None or totals_row[check.name]
        ]
    counts = {check.name: col(check.name) for check in checks}
    counts |= {check.name: check.count(df, stats_df) for check in table_checks}
    results = {
        name: {"rows_checked": col(ROW_COUNT_COLUMN), "violations": count}
        for name, count in counts.items()
    }
    passed = col("violations") == 0
    return totals_df.select(stack("check_name", results)).withColumn("passed", passed)
