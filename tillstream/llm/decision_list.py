"""Decision lists of ordered threshold rules, learned by sequential covering.

Each rule is grown on two thirds of the examples not covered by earlier rules, by greedily adding
the threshold with the highest FOIL gain. It is then pruned on the remaining third (Fürnkranz and
Widmer, "Incremental Reduced Error Pruning", 1994; Cohen, "Fast Effective Rule Induction", 1995).
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Condition:
    """The predicate ``feature > threshold`` if ``above``, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(
        self, features: Mapping[str, Column] | pd.DataFrame
    ) -> Column | pd.Series:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions with its training coverage.

    ``covered`` counts the examples matched by this rule and no earlier one, and ``positive`` counts
    the positives among them.
    """

    conditions: tuple[Condition, ...]
    covered: int
    positive: int

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_match(rules: Sequence[Rule], features: Mapping[str, Column]) -> Column:
    """Build a ``CASE`` expression returning the first matching rule's text, or null if none match."""
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(
            _all_conditions_hold(rule.conditions, features), str(rule)
        )
    return case_expr


def learn_rules(
    examples: pd.DataFrame,
    target: str,
    min_precision: float = 0.75,
    min_covered: int = 3,
) -> list[Rule]:
    """Learn rules that predict a true value in the boolean ``target`` column from the other columns.

    Training stops at the first rule that covers fewer than ``min_covered`` examples, has a smoothed
    precision below ``min_precision``, or shows no gain on the held-out pruning set.
    Examples should be in random order. Ties are broken in favour of the earlier column.
    """
    rules = []
    while examples[target].any():
        is_holdout = examples.groupby(target).cumcount() % 3 == 2
        unpruned_conditions = _grow_rule(examples[~is_holdout], target)
        conditions = _prune_rule(unpruned_conditions, examples[is_holdout], target)
        if not conditions:
            break
        is_covered = _all_conditions_hold(conditions, examples)
        num_covered = int(is_covered.sum())
        num_positive = int(examples[target][is_covered].sum())
        if (
            num_covered < min_covered
            or (num_positive + 1) / (num_covered + 2) < min_precision
        ):
            break
        rules.append(Rule(tuple(conditions), num_covered, num_positive))
        examples = examples[~is_covered]
    return rules


def _all_conditions_hold(
    conditions: Sequence[Condition], features: Mapping[str, Column] | pd.DataFrame
) -> Column | pd.Series:
    return reduce(
        operator.and_, (condition.holds(features) for condition in conditions)
    )


def _grow_rule(examples: pd.DataFrame, target: str) -> list[Condition]:
    """Greedily add the best condition until precision stops improving."""
    conditions = []
    while condition := _best_condition(examples, target):
        conditions.append(condition)
        examples = examples[condition.holds(examples)]
    return conditions


def _best_condition(examples: pd.DataFrame, target: str) -> Condition | None:
    """Return the split with the highest FOIL gain among midpoints of adjacent feature values."""
    is_positive = examples[target].to_numpy()
    if not is_positive.any():
        return None
    best_condition, best_gain = None, 1e-9
    for feature in examples.columns.drop(target):
        values, value_indices = np.unique(
            examples[feature].to_numpy(), return_inverse=True
        )
        cum_counts = np.cumsum(
            [np.bincount(value_indices, is_positive), np.bincount(value_indices)],
            axis=1,
        )
        for above in (True, False):
            num_positive, num_covered = (
                cum_counts[:, -1:] - cum_counts if above else cum_counts
            )[:, :-1]
            gains = num_positive * np.log2(
                np.maximum(num_positive, 1) / num_covered / is_positive.mean()
            )
            if gains.max(initial=0) > best_gain:
                split_index = gains.argmax()
                best_condition = Condition(
                    feature, above, float(values[split_index : split_index + 2].mean())
                )
                best_gain = gains[split_index]
    return best_condition


def _prune_rule(
    conditions: list[Condition], examples: pd.DataFrame, target: str
) -> list[Condition]:
    """Return the shortest prefix with the best holdout accuracy, or an empty list if none helps."""
    signed_labels = np.where(examples[target], 1, -1)
    prefixes = [conditions[:length] for length in range(1, len(conditions) + 1)]
    gains = [
        0,
        *(
            signed_labels[_all_conditions_hold(prefix, examples)].sum()
            for prefix in prefixes
        ),
    ]
    return conditions[: int(np.argmax(gains))]
