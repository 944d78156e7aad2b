"""A sparse ensemble of readable rules: paths of boosted trees, weighted by lasso regression."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

N_TREES = 60
TREE_DEPTH = 3
LEARNING_RATE = 0.5
MIN_LEAF_ROWS = 2
LASSO_STEPS = 1500


class Condition(NamedTuple):
    """A comparison of one feature with a threshold."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features):
        """Test a struct column of features, or a mapping of their names to arrays."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """Conditions that must all hold, and what that adds to the log-odds."""

    conditions: tuple[Condition, ...]
    weight: float = 0.0

    def holds(self, features):
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return f"{self.weight:+.2f} if {' and '.join(map(str, self.conditions))}"


@dataclass(frozen=True)
class RuleEnsemble:
    """Log-odds to start from, and the rules that change them, weightiest first."""

    intercept: float
    rules: tuple[Rule, ...]

    def probability(self, features: Column) -> Column:
        """The ensemble as one built-in expression over a struct of features."""
        terms = (
            F.when(rule.holds(features), rule.weight).otherwise(0.0)
            for rule in self.rules
        )
        return 1 / (1 + F.exp(-_balanced_sum([F.lit(self.intercept), *terms])))


def fit_rule_ensemble(
    features: dict[str, np.ndarray], labels: np.ndarray, penalty: float, seed: int
) -> RuleEnsemble:
    """Fit rules to 0/1 labels. A higher ``penalty`` keeps fewer of them.

    With one class or no rows there are no rules, and the smoothed share of ones is predicted.
    """
    base = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    candidates = (
        _extract_tree_rules(features, labels, base, seed)
        if 0 < labels.sum() < len(labels)
        else []
    )
    if not candidates:
        return RuleEnsemble(base, ())
    design = np.column_stack([rule.holds(features) for rule in candidates])
    intercept, *weights = _lasso_logistic(design, labels, penalty).tolist()
    rules = [
        Rule(rule.conditions, weight)
        for rule, weight in zip(candidates, weights)
        if weight
    ]
    return RuleEnsemble(
        intercept, tuple(sorted(rules, key=lambda rule: -abs(rule.weight)))
    )


def _extract_tree_rules(
    features: dict[str, np.ndarray], labels: np.ndarray, base: float, seed: int
) -> list[Rule]:
    """The paths to all nodes of boosted trees; of paths that choose the same rows, the shortest."""
    random = np.random.default_rng(seed)
    log_odds = np.full(len(labels), base)
    rules = []
    for _ in range(N_TREES):
        names = random.choice(
            list(features), math.ceil(len(features) / 3), replace=False
        )
        some_features = {name: features[name] for name in names.tolist()}
        predicted = _sigmoid(log_odds)
        errors = labels - predicted
        curvature = predicted * (1 - predicted)
        for path, rows in _grow_tree(some_features, errors, np.arange(len(labels)), ()):
            log_odds[rows] += (
                LEARNING_RATE * errors[rows].sum() / (curvature[rows].sum() + 1)
            )
            rules += [Rule(path[:depth]) for depth in range(1, len(path) + 1)]
    by_rows = {}
    for rule in sorted(rules, key=lambda rule: len(rule.conditions)):
        by_rows.setdefault(np.packbits(rule.holds(features)).tobytes(), rule)
    return list(by_rows.values())


def _grow_tree(
    features: dict[str, np.ndarray], errors: np.ndarray, rows: np.ndarray, path: tuple
) -> Iterator[tuple[tuple[Condition, ...], np.ndarray]]:
    """Grow a regression tree on some rows, and yield the path and the rows of each leaf."""
    split = _find_best_split(features, errors, rows) if len(path) < TREE_DEPTH else None
    if split is None:
        yield path, rows
        return
    for above in (False, True):
        condition = Condition(split[0], above, split[1])
        chosen = rows[condition.holds(features)[rows]]
        yield from _grow_tree(features, errors, chosen, (*path, condition))


def _find_best_split(
    features: dict[str, np.ndarray], errors: np.ndarray, rows: np.ndarray
) -> tuple[str, float] | None:
    n_left = np.arange(1, len(rows))
    n_right = len(rows) - n_left
    centred = errors[rows] - errors[rows].mean()
    best, best_gain = None, 1e-12
    for name, column in features.items():
        order = np.argsort(column[rows])
        values = column[rows[order]]
        allowed = (values[:-1] < values[1:]) & (
            np.minimum(n_left, n_right) >= MIN_LEAF_ROWS
        )
        gains = (
            allowed * np.cumsum(centred[order])[:-1] ** 2 * (1 / n_left + 1 / n_right)
        )
        if gains.max(initial=0) > best_gain:
            place = gains.argmax()
            best = (name, float(values[place : place + 2].mean()))
            best_gain = gains[place]
    return best


def _lasso_logistic(
    design: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """The intercept and the weights, by accelerated proximal gradient steps on distinct rows."""
    patterns = np.packbits(np.column_stack([design, labels > 0]), axis=1)
    _, rows, counts = np.unique(patterns, axis=0, return_index=True, return_counts=True)
    shares = counts / len(labels)
    means = design.mean(axis=0)
    inputs = np.column_stack([np.ones(len(rows)), design[rows] - means])
    step = 4 / np.linalg.eigvalsh(inputs.T * shares @ inputs)[-1]
    shrinkage = step * penalty * (np.arange(inputs.shape[1]) > 0)
    weights = ahead = np.zeros(inputs.shape[1])
    for done in range(LASSO_STEPS):
        moved = (
            ahead - step * (shares * (_sigmoid(inputs @ ahead) - labels[rows])) @ inputs
        )
        shrunk = np.sign(moved) * np.maximum(np.abs(moved) - shrinkage, 0)
        weights, ahead = shrunk, shrunk + done / (done + 3) * (shrunk - weights)
    return np.concatenate([[weights[0] - weights[1:] @ means], weights[1:]])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _balanced_sum(terms: Sequence[Column]) -> Column:
    """A sum whose expression tree stays shallow for any number of terms."""
    middle = len(terms) // 2
    return (
        _balanced_sum(terms[:middle]) + _balanced_sum(terms[middle:])
        if middle
        else terms[0]
    )
