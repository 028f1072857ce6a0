"""Decision lists of threshold conjunctions, learned by sequential covering.

Implements incremental reduced-error pruning (Fuernkranz and Widmer, 1994): grow a rule on two
thirds of the examples, prune it on the remaining third, remove the examples it covers, and repeat.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Statistics = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics):
        """Evaluate to a mask for a mapping of arrays, or a boolean column for a struct column."""
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.6g}"


@dataclass(frozen=True)
class Rule:
    conditions: tuple[Condition, ...]

    def covers(self, statistics):
        return reduce(
            operator.and_,
            (condition.holds(statistics) for condition in self.conditions),
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def first_matching_rule(rules: Sequence[Rule], statistics: Column) -> Column:
    """Return the text of the first rule matching the `statistics` struct, or null if none does."""
    case_expr = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.covers(statistics), str(rule))
    return case_expr


def learn_rules(
    statistics: Statistics,
    labels: np.ndarray,
    min_support: int = 2,
    min_precision: float = 0.8,
) -> list[Rule]:
    """Learn an ordered list of rules for the positive class. Examples must already be shuffled.

    Stops at the first rule that covers fewer than `min_support` new positives, or whose precision
    is below `min_precision` on either the growing set or the pruning set.
    """
    rules, remaining = [], np.ones(len(labels), bool)
    while (remaining & labels).any() and (remaining & ~labels).any():
        prune_mask = np.zeros(len(labels), bool)
        for class_mask in (labels, ~labels):
            prune_mask[np.flatnonzero(remaining & class_mask)[2::3]] = True
        conditions = _grow(statistics, labels, remaining & ~prune_mask)
        if not conditions:
            break
        rule = _prune_rule(conditions, statistics, labels, prune_mask)
        covered = rule.covers(statistics) & remaining
        label_subsets = (labels[covered & prune_mask], labels[covered & ~prune_mask])
        if labels[covered].sum() < min_support:
            break
        if any(subset.sum() < min_precision * len(subset) for subset in label_subsets):
            break
        rules.append(rule)
        remaining &= ~covered
    return rules


def _grow(
    statistics: Statistics, labels: np.ndarray, covered: np.ndarray
) -> list[Condition]:
    """Greedily add conditions by information gain until only positive examples are covered."""
    conditions = []
    while not labels[covered].all():
        candidates = [
            _find_best_split(name, above, values[covered], labels[covered])
            for name, values in statistics.items()
            if np.ptp(values[covered]) > 0
            for above in (True, False)
        ]
        (gain, _), condition = max(
            candidates, key=operator.itemgetter(0), default=((0, 0), None)
        )
        if gain <= 0:
            break
        conditions.append(condition)
        covered = covered & condition.holds(statistics)
    return conditions


def _find_best_split(
    name: str, above: bool, values: np.ndarray, labels: np.ndarray
) -> tuple[tuple[float, float], Condition]:
    """Find the best midpoint threshold and return ((gain, relative gap width), condition)."""
    order = np.argsort(-values if above else values)
    values = values[order]
    positives = np.cumsum(labels[order])
    splits = np.flatnonzero(np.diff(values))
    lift = np.maximum(positives[splits], 1) / (splits + 1) / labels.mean()
    gains = positives[splits] * np.log2(lift)
    last_covered, first_uncovered = values[splits[gains.argmax()] :][:2]
    score = round(gains.max(), 9), abs(last_covered - first_uncovered) / (
        abs(last_covered) + abs(first_uncovered)
    )
    return score, Condition(name, above, float(last_covered + first_uncovered) / 2)


def _prune_rule(
    conditions: list[Condition],
    statistics: Statistics,
    labels: np.ndarray,
    prune_mask: np.ndarray,
) -> Rule:
    """Return the shortest rule prefix with the highest smoothed precision on the pruning set."""

    def smoothed_precision(rule: Rule) -> float:
        covered_labels = labels[rule.covers(statistics) & prune_mask]
        return (covered_labels.sum() + 1) / (len(covered_labels) + 2)

    return max(
        (Rule(tuple(conditions[: n + 1])) for n in range(len(conditions))),
        key=smoothed_precision,
    )
