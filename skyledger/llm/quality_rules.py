"""Filter low-quality documents with two fixed thresholds and a decision list fitted on labels."""

from dataclasses import astuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64
from pyspark.sql.types import StructType

from skyledger.llm.corpus import doc_id, unwrap_rows, wrap_rows
from skyledger.llm.decision_lists import (
    DecisionList,
    Rule,
    Threshold,
    learn_decision_list,
)
from skyledger.llm.text_statistics import RATIOS, with_text_statistics
from skyledger.session import create_local_df

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_EXAMPLES = 20_000

FEATURES = (*RATIOS, "n_words")

_RULE_SCHEMA = (
    "place int, tests array<struct<feature string, above boolean, value double>>, "
    "covered long, correct long"
)


def learn_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DecisionList:
    """Learn rules that reject documents whose ``quality`` in ``labels`` is 0 rather than 1.

    The rules are fitted on the statistics of at most ``max_examples`` labelled documents, sampled
    by a hash of the id. This also bounds the data that is broadcast and collected. Null and
    conflicting labels are ignored, as are documents that fail the fixed thresholds. The list is
    empty unless both classes are present.
    """
    sort_keys = (xxhash64("doc_id"), "doc_id")
    sample = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("low"), F.max("quality").alias("high"))
        .filter(col("low") == col("high"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(*sort_keys)
        .limit(max_examples)
        .select("doc_id", (col("low") == 0).alias("poor"))
    )
    labelled = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    rows = (
        with_text_statistics(labelled, "doc_id", "poor")
        .filter(~_fails_base_checks())
        .orderBy(*sort_keys, *FEATURES)
        .limit(max_examples)
        .select("poor", *FEATURES)
        .collect()
    )
    is_poor, *columns = np.array(rows, float).reshape(-1, len(FEATURES) + 1).T
    return learn_decision_list(
        dict(zip(FEATURES, columns, strict=True)), is_poor.astype(bool)
    )


def write_rules(spark: SparkSession, rules: DecisionList, folder: str) -> None:
    """Write rules to a new folder as JSON Lines, for review and for reuse on later batches."""
    rows = ((position, *astuple(rule)) for position, rule in enumerate(rules.rules))
    create_local_df(spark, rows, StructType.fromDDL(_RULE_SCHEMA)).coalesce(
        1
    ).write.json(folder)


def read_rules(spark: SparkSession, folder: str) -> DecisionList:
    """Read the rules written by ``write_rules``, ordered by ``place``."""
    rows = (
        spark.read.json(folder, _RULE_SCHEMA, mode="FAILFAST")
        .orderBy("place")
        .collect()
    )
    rules = (
        Rule(
            tuple(Threshold(*condition) for condition in row.tests),
            row.covered,
            row.correct,
        )
        for row in rows
    )
    return DecisionList(tuple(rules))


def evaluate_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return ``doc_id``, text statistics, ``base_failed``, ``rule`` and ``kept`` for each row.

    ``base_failed`` is true if the text has fewer than ``MIN_WORDS`` words (including null and empty
    texts) or more than ``MAX_REPEAT_PERCENT`` of its words are in repeated phrases. All other rows
    are kept unless they match a rule; ``rule`` is the first one that matches.
    """
    return _with_rule_results(with_text_statistics(docs, doc_id()), rules)


def filter_by_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, unchanged and without a shuffle."""
    return unwrap_rows(
        _with_rule_results(
            with_text_statistics(wrap_rows(docs, "text"), "row"), rules
        ).filter("kept")
    )


def _fails_base_checks() -> Column:
    n_words = col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def _with_rule_results(statistics: DataFrame, rules: DecisionList) -> DataFrame:
    evaluated = statistics.withColumns(
        {"base_failed": _fails_base_checks(), "rule": rules.first_match()}
    )
    return evaluated.withColumn("kept", ~col("base_failed") & col("rule").isNull())
