"""Decision lists of threshold conjunctions, learned by sequential covering.

Following Cohen's "Fast Effective Rule Induction" (1995), each rule is grown by information gain on
two thirds of the uncovered examples and pruned on the remaining third. The examples it covers are
then removed, and the next rule is learned from the rest.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

Examples = dict[str, np.ndarray]


@dataclass(frozen=True)
class Threshold:
    """The predicate ``feature > value`` if ``above`` is true, otherwise ``feature <= value``."""

    feature: str
    above: bool
    value: float

    def holds(self, values: np.ndarray | Column) -> np.ndarray | Column:
        return values > self.value if self.above else values <= self.value

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.value!r}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of predicates, with its counts of covered examples and true positives."""

    tests: tuple[Threshold, ...]
    covered: int
    correct: int

    def condition(self) -> Column:
        return reduce(
            operator.and_, (pred.holds(col(pred.feature)) for pred in self.tests)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.tests))


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rules. A row that matches no rule is classified as negative."""

    rules: tuple[Rule, ...] = ()

    def first_match(self) -> Column:
        """Build a ``CASE`` expression that returns the first matching rule as text, or null."""
        case_expr = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(rule.condition(), str(rule))
        return case_expr


def learn_decision_list(
    examples: Examples,
    labels: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 2,
    seed: int = 0,
) -> DecisionList:
    """Learn rules for the positive class until one has insufficient precision or support."""
    rules: list[Rule] = []
    uncovered = np.random.default_rng(seed).permutation(len(labels))
    while labels[uncovered].sum() >= min_support:
        # Stratified split: hold out every third row per class, so even a few positives are split.
        by_class = uncovered[np.argsort(~labels[uncovered], kind="stable")]
        holdout = by_class[2::3]
        train = np.delete(by_class, np.s_[2::3])
        predicates = _prune_rule(
            _grow_rule(examples, labels, train), examples, labels, holdout
        )

        covered = _filter_covered_rows(predicates, examples, uncovered)
        correct = int(labels[covered].sum())
        holdout_labels = labels[_filter_covered_rows(predicates, examples, holdout)]
        fails_holdout = 2 * holdout_labels.sum() < len(holdout_labels)
        if (
            not predicates
            or fails_holdout
            or correct < max(min_support, min_precision * len(covered))
        ):
            break
        rules.append(Rule(tuple(predicates), len(covered), correct))
        uncovered = uncovered[~np.isin(uncovered, covered)]
    return DecisionList(tuple(rules))


def _filter_covered_rows(
    predicates: Sequence[Threshold], examples: Examples, rows: np.ndarray
) -> np.ndarray:
    for predicate in predicates:
        rows = rows[predicate.holds(examples[predicate.feature][rows])]
    return rows


def _grow_rule(
    examples: Examples, labels: np.ndarray, rows: np.ndarray
) -> list[Threshold]:
    """Greedily add predicates until only positives are covered or there is no information gain."""
    predicates = []
    while not labels[rows].all():
        splits = (
            _find_best_split(name, column[rows], labels[rows])
            for name, column in examples.items()
        )
        gain, _, predicate = max(splits, key=lambda split: split[:2])
        if gain <= 0:
            break
        predicates.append(predicate)
        rows = _filter_covered_rows([predicate], examples, rows)
    return predicates


def _find_best_split(
    feature: str, values: np.ndarray, labels: np.ndarray
) -> tuple[float, float, Threshold | None]:
    """Return the best split's gain, margin (a tie-breaker in standard deviations) and predicate."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    cum_positives = np.cumsum(labels[order])
    splits = np.flatnonzero(np.diff(values))
    if not len(splits):
        return 0.0, 0.0, None
    correct = np.stack(
        [cum_positives[splits], cum_positives[-1] - cum_positives[splits]]
    )
    covered = np.stack([splits + 1, len(values) - splits - 1])
    gains = correct * np.log2(
        np.maximum(correct, 1) * len(values) / (covered * cum_positives[-1])
    )
    above, best = np.unravel_index(gains.argmax(), gains.shape)
    low, high = values[splits[best] : splits[best] + 2].tolist()
    predicate = Threshold(feature, bool(above), _round_split_threshold(low, high))
    return gains[above, best], (high - low) / values.std(), predicate


def _round_split_threshold(low: float, high: float) -> float:
    """Return the value with the fewest significant digits in the middle half of the interval."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (x for x in candidates if abs(x - midpoint) <= (high - low) / 4 and x < high),
        low,
    )


def _prune_rule(
    predicates: list[Threshold],
    examples: Examples,
    labels: np.ndarray,
    rows: np.ndarray,
) -> list[Threshold]:
    """Return the shortest prefix of the rule that minimizes errors on the holdout rows."""

    def score_prefix(length: int) -> int:
        covered_labels = labels[
            _filter_covered_rows(predicates[:length], examples, rows)
        ]
        return 2 * covered_labels.sum() - len(covered_labels)

    return predicates[: max(range(1, len(predicates) + 1), key=score_prefix, default=0)]
