"""Weak supervision: how far to trust rules that vote yes (1), no (-1) or abstain (0).

A vote is right with the rule's accuracy, independently of the other rules. Expectation-
maximisation estimates the accuracies and the share of true cases from the votes alone.
It works on the number of times each combination of votes occurs, so its input is small
however many rows were voted on.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class VoteModel:
    """Share of true cases, and each rule's accuracy where it votes."""

    share: float
    accuracies: list[float]

    def log_odds(self, votes: tuple[int, ...]) -> float:
        return math.log(self.share / (1 - self.share)) + sum(
            v * math.log(a / (1 - a)) for v, a in zip(votes, self.accuracies))

    def chance(self, votes: tuple[int, ...]) -> float:
        return 1 / (1 + math.exp(-max(-700.0, min(700.0, self.log_odds(votes)))))

    def posterior(self, votes: list[Column]) -> Column:
        """The chance that a row is a true case, as a column expression."""
        odds = F.lit(math.log(self.share / (1 - self.share)))
        for vote, a in zip(votes, self.accuracies):
            odds = odds + vote * F.lit(math.log(a / (1 - a)))
        return 1 / (1 + F.exp(-odds))


def combinations(votes: DataFrame, rules: list[str]) -> dict[tuple[int, ...], int]:
    """How often each combination of votes occurs: at most 3 ** len(rules) of them."""
    return {tuple(r[:-1]): r[-1] for r in votes.groupBy(*rules).agg(F.count(F.lit(1))).collect()}


def fit(counts: dict[tuple[int, ...], int], rules: int, rounds: int = 50,
        accuracy: float = 0.8, share: float = 0.5) -> VoteModel:
    """Estimate a model, starting from equally good rules.

    Accuracies stay between 0.55 and 0.99 and the share between 0.02 and 0.98: a rule is
    never read against its meaning, and no vote decides alone. A rule that never votes
    keeps its first accuracy, and so does everything when there are no votes at all.
    """
    model = VoteModel(share, [accuracy] * rules)
    total = sum(counts.values())
    for _ in range(rounds if total else 0):
        true, right, cast = 0.0, [1.0 * accuracy] * rules, [1.0] * rules
        for votes, n in counts.items():
            chance = model.chance(votes)
            true += n * chance
            for i, vote in enumerate(votes):
                if vote:
                    cast[i] += n
                    right[i] += n * (chance if vote > 0 else 1 - chance)
        model = VoteModel(min(0.98, max(0.02, true / total)),
                          [min(0.99, max(0.55, r / c)) for r, c in zip(right, cast)])
    return model
