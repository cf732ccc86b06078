"""Decision lists over numeric statistics, learned by sequential covering.

Rules are grown by information gain and pruned on held-out rows, as in W. Cohen, "Fast Effective
Rule Induction" (1995).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

# Every third example of each class is held out for pruning.
_PRUNING_STRIDE = 3


@dataclass(frozen=True)
class Threshold:
    """A rule condition: `statistic > value` if `above`, else `statistic <= value`."""

    statistic: str
    above: bool
    value: float

    def holds(self, values: Column | np.ndarray) -> Column | np.ndarray:
        return values > self.value if self.above else values <= self.value

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.value}"


Rule = tuple[Threshold, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rejection rules, each a conjunction of thresholds. Rows that match no rule are accepted."""

    rules: tuple[Rule, ...] = ()

    def first_match(self) -> Column:
        """Build a single CASE expression that returns the text of the first matching rule, or null."""
        case_expr = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            predicate = reduce(
                and_, (condition.holds(col(condition.statistic)) for condition in rule)
            )
            case_expr = case_expr.when(predicate, " AND ".join(map(str, rule)))
        return case_expr


def learn_decision_list(
    rows: Sequence[Sequence[float]],
    feature_names: Sequence[str],
    is_bad: Sequence[bool],
    least_support: int,
    least_precision: float,
) -> DecisionList:
    """Learn one rule at a time from the uncovered rows, stopping when support or precision is too low.

    A rule must cover at least `least_support` bad rows, and their fraction of all the rows it covers must be at least
    `least_precision`.
    """
    examples = np.array(
        [tuple(row) for row in rows], [(name, float) for name in feature_names]
    )
    is_bad, rules = np.array(is_bad, bool), []
    while is_bad.any():
        rank_in_class = np.where(is_bad, np.cumsum(is_bad), np.cumsum(~is_bad))
        holdout = rank_in_class % _PRUNING_STRIDE == 0
        rule = _prune_rule(
            _grow_rule(examples[~holdout], is_bad[~holdout]),
            examples[holdout],
            is_bad[holdout],
        )
        covered = _compute_coverage_mask(rule, examples)
        if not rule or is_bad[covered].sum() < max(
            least_support, least_precision * covered.sum()
        ):
            break
        rules.append(rule)
        examples = examples[~covered]
        is_bad = is_bad[~covered]
    return DecisionList(tuple(rules))


def _compute_coverage_mask(rule: Rule, examples: np.ndarray) -> np.ndarray:
    return reduce(
        and_,
        (cond.holds(examples[cond.statistic]) for cond in rule),
        np.ones(len(examples), bool),
    )


def _grow_rule(examples: np.ndarray, is_bad: np.ndarray) -> Rule:
    """Greedily add the highest-gain threshold until no good row is covered or no threshold has positive gain."""
    rule = []
    while is_bad.any() and not is_bad.all():
        candidates = [
            _find_best_threshold(examples, is_bad, name, above)
            for name in examples.dtype.names
            for above in (True, False)
        ]
        (gain, _), condition = max(candidates, key=lambda candidate: candidate[0])
        if gain <= 0:
            break
        rule.append(condition)
        covered = condition.holds(examples[condition.statistic])
        examples, is_bad = examples[covered], is_bad[covered]
    return tuple(rule)


def _find_best_threshold(
    examples: np.ndarray, is_bad: np.ndarray, feature: str, above: bool
) -> tuple[tuple[float, float], Threshold | None]:
    """Return ((gain, relative gap width), threshold) for the best split on a feature. The gap width breaks ties."""
    order = np.argsort(
        -examples[feature] if above else examples[feature], kind="stable"
    )
    values = examples[feature][order]
    bad_counts = np.cumsum(is_bad[order])
    splits = np.flatnonzero((values[:-1] != values[1:]) & (bad_counts[:-1] > 0))
    if not len(splits):
        return (0.0, 0.0), None
    gains = bad_counts[splits] * np.log2(
        bad_counts[splits] / (splits + 1) / is_bad.mean()
    )
    best_split = splits[gains.argmax()]
    low, high = sorted(values[best_split : best_split + 2])
    return (gains.max(), (high - low) / values.std()), Threshold(
        feature, above, _round_midpoint(low, high)
    )


def _round_midpoint(low: float, high: float) -> float:
    """Return a value near the midpoint of `low` and `high` with as few significant digits as possible."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 16))
    return next(
        (
            value
            for value in rounded
            if abs(value - midpoint) < (high - low) / 4 and value < high
        ),
        float(low),
    )


def _prune_rule(rule: Rule, examples: np.ndarray, is_bad: np.ndarray) -> Rule:
    """Return the shortest prefix of `rule` that maximises accuracy on the pruning set."""

    def score_prefix(length: int) -> int:
        covered = _compute_coverage_mask(rule[:length], examples)
        return 2 * is_bad[covered].sum() - covered.sum()

    return rule[: max(range(1, len(rule) + 1), key=score_prefix, default=0)]
