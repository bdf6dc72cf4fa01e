import random
import re
from collections import Counter

import numpy as np
import pytest

from skyledger.llm.decision_lists import (
    DecisionList,
    Rule,
    Threshold,
    learn_decision_list,
)
from skyledger.llm.quality_rules import (
    evaluate_quality,
    filter_by_quality,
    learn_rules,
    read_rules,
    write_rules,
)
from skyledger.schemas import DOUBLE, INT, LONG, schema
from skyledger.session import create_local_df
from tests.llm.texts import sort_rows, documents, make_edge_case_rows, random_text

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LABEL_SCHEMA = schema(doc_id=LONG, quality=INT)


def reference_counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            pos + n
            for pos, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(5)
        }
    )
    n_symbols, base_failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 10 or 5 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def make_corrupted_text(seed: int) -> str:
    """Generate text that is deliberately corrupted in one of three ways."""
    text = random_text(seed, 30 + seed)
    return (text.upper(), text.replace(" ", " | "), text.replace(" ", "### "))[seed % 3]


def test_statistics_match_reference_counts():
    rng = random.Random(0)
    noise = (
        "".join(rng.choices(["a ", "b ", "a\n", "<", "\n", "\t"], k=n))
        for n in range(150)
    )
    at_repeat_threshold = f"a b c d e {random_text(0, 40)} a b c d e"
    rows = [*make_edge_case_rows(), *enumerate(noise, 100), (99, at_repeat_threshold)]
    actual = (
        evaluate_quality(documents(rows), DecisionList())
        .select("doc_id", *COUNT_COLUMNS, "kept")
        .collect()
    )
    expected = ((doc_id, *reference_counts(text or "")) for doc_id, text in rows)
    assert sort_rows(actual) == sort_rows((*row, not row[-1]) for row in expected)


def test_learns_pruned_conjunctions_from_noisy_labels(spark):
    rng = np.random.default_rng(0)
    x, y, z, unrelated = rng.random((4, 6000))
    true_labels = ((x > 0.6) & (y <= 0.4)) | (z > 0.9)
    features = {"x": x, "y": y, "z": z, "unrelated": unrelated}
    noisy_labels = true_labels ^ (rng.random(6000) < 0.03)
    rules = learn_decision_list(
        {name: column[:4000] for name, column in features.items()}, noisy_labels[:4000]
    )

    holdout_rows = zip(
        *(column[4000:].tolist() for column in features.values()), strict=True
    )
    holdout_df = create_local_df(
        spark, holdout_rows, schema(**dict.fromkeys(features, DOUBLE))
    )
    predictions = [
        rule is not None for (rule,) in holdout_df.select(rules.first_match()).collect()
    ]
    assert np.mean(predictions == true_labels[4000:]) > 0.99
    assert sum(len(rule.tests) for rule in rules.rules) <= 6


def test_reports_first_matching_rule(spark):
    narrow = Threshold("id", False, 0.5)
    wide = Threshold("id", False, 1.0)
    matched_rule = DecisionList(
        (Rule((narrow, wide), 1, 1), Rule((wide,), 1, 1))
    ).first_match()
    actual = [rule for (rule,) in spark.range(3).select(matched_rule).collect()]
    assert actual == ["id <= 0.5 AND id <= 1.0", "id <= 1.0", None]


@pytest.mark.parametrize("count", [0, 3])
def test_rules_round_trip_preserves_values_and_order(spark, tmp_path, count):
    thresholds = [
        Threshold("digit_share", i % 2 == 0, 1 / (i + 3)) for i in range(count)
    ]
    rules = DecisionList(tuple(Rule(tuple(thresholds[i:]), 9, i) for i in range(count)))
    write_rules(spark, rules, f"{tmp_path}/rules")
    assert read_rules(spark, f"{tmp_path}/rules") == rules


def test_learned_rules_drop_unlabelled_corrupted_rows_and_preserve_clean_rows(spark):
    clean_rows = [(i, random_text(i, 30 + i)) for i in range(100)] + [
        (None, random_text(1)),
        (1, random_text(1, 31)),
    ]
    docs = documents(
        [
            *clean_rows,
            *((i, make_corrupted_text(i)) for i in range(100, 160)),
            (160, None),
        ]
    )
    labels = [(i, int(i < 100)) for i in range(0, 200, 2)] + [
        (1, None),
        (None, 0),
        (3, 0),
        (3, 1),
    ]
    rules = learn_rules(
        docs, create_local_df(spark, labels, LABEL_SCHEMA), max_examples=70
    )
    assert sum(rule.covered for rule in rules.rules) <= 30
    assert sort_rows(filter_by_quality(docs, rules).collect()) == sort_rows(
        documents(clean_rows).collect()
    )


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0), (2, 0)]])
def test_learns_no_rules_without_both_label_classes(spark, labels):
    docs = documents([(1, random_text(1)), (2, make_corrupted_text(2))])
    assert (
        learn_rules(docs, create_local_df(spark, labels, LABEL_SCHEMA))
        == DecisionList()
    )


def test_empty_input_returns_no_rows(spark):
    docs = documents([])
    assert (
        evaluate_quality(
            docs, learn_rules(docs, create_local_df(spark, [(1, 0)], LABEL_SCHEMA))
        ).collect()
        == []
    )
