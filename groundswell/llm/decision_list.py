"""Ordered threshold rules that reject rows, learned by sequential covering (Fürnkranz and Widmer; Cohen)."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when


@dataclass(frozen=True)
class Condition:
    """A threshold test on one feature: ``>`` if ``above`` is true, otherwise ``<=``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on a mapping of feature names to arrays or Spark columns."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions. A row is rejected if it meets all of them."""

    conditions: tuple[Condition, ...]

    def holds(self, features):
        """Evaluate the rule on a mapping of feature names to arrays or Spark columns."""
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a ``CASE WHEN`` that returns the text of the first matching rule, or null if none matches."""
    empty_case = when(lit(False), lit(""))
    return reduce(
        lambda acc, rule: acc.when(rule.holds(features), str(rule)), rules, empty_case
    )


def learn_rules(
    features: Mapping[str, np.ndarray],
    is_bad: np.ndarray,
    min_precision: float = 0.8,
    min_support: float = 0.002,
    max_conditions: int = 4,
    patience: int = 3,
) -> list[Rule]:
    """Learn rules that cover the bad examples, fitting each to the examples that earlier rules left uncovered.

    A rule is grown on a stratified random two thirds of those examples and pruned on the rest. It is
    accepted if it reaches ``min_precision`` on both sets, and the bad examples it covers number at least
    three and at least ``min_support`` of all examples. Learning stops after ``patience`` consecutive
    failed attempts. No rules are returned unless there are both good and bad examples.
    """
    rng = np.random.default_rng(0)
    rules = []
    failures = 0
    uncovered = np.arange(len(is_bad))
    min_covered = max(3, min_support * len(is_bad))

    def select_examples(
        indices: np.ndarray,
    ) -> tuple[dict[str, np.ndarray], np.ndarray]:
        return {name: values[indices] for name, values in features.items()}, is_bad[
            indices
        ]

    while failures < patience and is_bad[uncovered].sum() >= min_covered:
        shuffled = rng.permutation(uncovered)
        by_class = shuffled[np.argsort(is_bad[shuffled], kind="stable")]
        grow_set, prune_set = select_examples(
            np.delete(by_class, np.s_[::3])
        ), select_examples(by_class[::3])
        failures += 1
        if not (conditions := _grow_rule(*grow_set, max_conditions)):
            continue
        rule = _prune_rule(conditions, *prune_set)
        covered_labels = [
            labels[rule.holds(values)] for values, labels in (grow_set, prune_set)
        ]
        is_precise = all(
            len(labels) and labels.mean() >= min_precision for labels in covered_labels
        )
        if is_precise and sum(labels.sum() for labels in covered_labels) >= min_covered:
            rules.append(rule)
            uncovered = uncovered[~rule.holds(select_examples(uncovered)[0])]
            failures = 0
    return rules


def _grow_rule(
    features: Mapping[str, np.ndarray], is_bad: np.ndarray, max_conditions: int
) -> list[Condition]:
    """Greedily add the condition with the highest information gain until only bad examples are covered."""
    conditions = []
    while len(conditions) < max_conditions and is_bad.any() and not is_bad.all():
        splits = [
            split
            for name, values in features.items()
            for split in _best_splits(name, values, is_bad)
        ]
        gain, _, condition = max(
            splits, key=lambda split: split[:2], default=(0, 0, None)
        )
        if gain <= 0:
            break
        conditions.append(condition)
        covered = condition.holds(features)
        features, is_bad = {
            name: values[covered] for name, values in features.items()
        }, is_bad[covered]
    return conditions


def _best_splits(
    feature: str, values: np.ndarray, is_bad: np.ndarray
) -> list[tuple[float, float, Condition]]:
    """Return the best split in each direction as (gain, relative gap around the threshold, condition)."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return []
    rows_below = np.cumsum(np.bincount(inverse))[:-1]
    bad_below = np.cumsum(np.bincount(inverse, is_bad))[:-1]
    splits = []
    for above, num_rows, num_bad in (False, rows_below, bad_below), (
        True,
        len(is_bad) - rows_below,
        is_bad.sum() - bad_below,
    ):
        gains = num_bad * (
            np.log2(np.maximum(num_bad, 1) / num_rows) - np.log2(is_bad.mean())
        )
        low, high = unique_values[(best_idx := gains.argmax()) : best_idx + 2]
        condition = Condition(feature, above, float((low + high) / 2))
        splits.append(
            (
                gains[best_idx],
                (high - low) / (unique_values[-1] - unique_values[0]),
                condition,
            )
        )
    return splits


def _prune_rule(
    conditions: list[Condition], features: Mapping[str, np.ndarray], is_bad: np.ndarray
) -> Rule:
    """Keep the shortest prefix of the conditions that minimizes errors on the held-out examples."""
    rules = (
        Rule(tuple(conditions[:length])) for length in range(1, len(conditions) + 1)
    )
    return min(rules, key=lambda rule: (rule.holds(features) != is_bad).sum())
