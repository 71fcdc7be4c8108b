"""Ordered threshold rules, learned by sequential covering with reduced-error pruning.

Implements IREP* from Cohen, "Fast Effective Rule Induction" (1995).
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from math import log2
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Every Nth example is held out of the growing set and used for pruning.
PRUNE_SPLIT_MODULUS = 3


class LabelledExample(NamedTuple):
    statistics: Mapping[str, float]
    bad: bool


class Condition(NamedTuple):
    statistic: str
    above: bool
    threshold: float

    def holds(self, example: LabelledExample) -> bool:
        return (example.statistics[self.statistic] > self.threshold) == self.above

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold!r}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions. Its string form is both a description and a SQL predicate."""

    conditions: tuple[Condition, ...]

    def covers(self, example: LabelledExample) -> bool:
        return all(condition.holds(example) for condition in self.conditions)

    def tally(self, examples: Sequence[LabelledExample]) -> tuple[int, int]:
        """Return the number of bad examples covered and the total number covered."""
        covered_labels = [example.bad for example in examples if self.covers(example)]
        return sum(covered_labels), len(covered_labels)

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Rejection rules, evaluated in order. Examples that match no rule are accepted."""

    rules: tuple[Rule, ...] = ()

    def first_match(self) -> Column:
        """Build a ``CASE`` over the statistic columns giving the first matching rule, or null."""
        branches = " ".join(f"WHEN {rule} THEN '{rule}'" for rule in self.rules)
        return expr(f"CASE {branches} END" if self.rules else "CAST(NULL AS STRING)")


def learn_decision_list(
    examples: Sequence[LabelledExample], min_precision: float, min_support: int
) -> DecisionList:
    """Repeatedly grow a rule, prune it, and remove the examples it covers.

    Stops at the first rule that covers fewer than ``min_support`` of the remaining bad examples,
    or whose precision is below ``min_precision``.
    """
    rules, remaining = [], sorted(examples, key=lambda example: example.bad)
    while True:
        grow_set = list(remaining)
        del grow_set[PRUNE_SPLIT_MODULUS - 1 :: PRUNE_SPLIT_MODULUS]
        rule = prune_rule(
            grow_rule(grow_set),
            remaining[PRUNE_SPLIT_MODULUS - 1 :: PRUNE_SPLIT_MODULUS],
        )
        n_bad, n_covered = rule.tally(remaining)
        if not rule.conditions or n_bad < max(min_support, min_precision * n_covered):
            return DecisionList(tuple(rules))
        rules.append(rule)
        remaining = [example for example in remaining if not rule.covers(example)]


def grow_rule(examples: Sequence[LabelledExample]) -> Rule:
    """Greedily add the condition with the highest information gain until no gain is positive."""
    conditions = []
    while best := max(_candidate_conditions(examples), default=None):
        conditions.append(best[-1])
        examples = list(filter(conditions[-1].holds, examples))
    return Rule(tuple(conditions))


def prune_rule(rule: Rule, prune_set: Sequence[LabelledExample]) -> Rule:
    """Return the shortest rule prefix with the best smoothed precision on held-out examples."""

    def smoothed_precision(prefix: Rule) -> float:
        n_bad, n_covered = prefix.tally(prune_set)
        return (n_bad + 1) / (n_covered + 2)

    prefixes = [Rule(rule.conditions[: i + 1]) for i in range(len(rule.conditions))]
    return max(prefixes, key=smoothed_precision, default=rule)


def _candidate_conditions(
    examples: Sequence[LabelledExample],
) -> Iterator[tuple[float, float, Condition]]:
    """Yield (gain, relative margin, condition) for each split that improves precision."""
    total = len(examples)
    total_bad = sum(example.bad for example in examples)
    if total_bad in (0, total):
        return
    for name in examples[0].statistics:
        sorted_values = sorted(
            (example.statistics[name], example.bad) for example in examples
        )
        n_bad_below = 0
        for n_below, ((low, is_bad), (high, _)) in enumerate(
            pairwise(sorted_values), start=1
        ):
            n_bad_below += is_bad
            if low == high or n_bad_below * total == total_bad * n_below:
                continue
            above = n_bad_below * total < total_bad * n_below
            n_bad, n_covered = (
                (total_bad - n_bad_below, total - n_below)
                if above
                else (n_bad_below, n_below)
            )
            gain = n_bad * log2(n_bad * total / (n_covered * total_bad))
            margin = (high - low) / (sorted_values[-1][0] - sorted_values[0][0])
            yield gain, margin, Condition(name, above, (low + high) / 2)
