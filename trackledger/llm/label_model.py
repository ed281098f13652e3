"""Estimate each rule's accuracy from agreement between rules, without ground truth (Dawid and Skene, 1979).

Each document is either good or bad, and votes are conditionally independent given that class. Each rule has a
separate accuracy per class, because a rule that detects one kind of low-quality text passes the other kinds.
Abstentions carry no information. Fitting requires only the document count for each vote pattern.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

GOOD, ABSTAIN, BAD = 1, 0, -1


class RuleAccuracy(NamedTuple):
    """Per-class accuracy of a rule, excluding abstentions."""

    on_good: float
    on_bad: float

    def evidence(self, vote: int) -> float:
        """Return the vote's log-likelihood ratio of good to bad, or 0 if the rule abstains or does not beat chance."""
        if vote == ABSTAIN or self.on_good + self.on_bad <= 1:
            return 0.0
        return math.log(
            self.on_good / (1 - self.on_bad)
            if vote == GOOD
            else (1 - self.on_good) / self.on_bad
        )


class LabelModel(NamedTuple):
    good_share: float
    accuracies: tuple[RuleAccuracy, ...]

    @property
    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def probability(self, votes: Sequence[int]) -> float:
        """Return the posterior probability that a document with these votes is good."""
        log_odds = self.prior_log_odds + sum(
            rule.evidence(vote) for rule, vote in zip(self.accuracies, votes)
        )
        return (1 + math.tanh(log_odds / 2)) / 2


# Priors and their weight as a document pseudo-count. They make the two classes identifiable and prevent outliers
# in a clean corpus from being labelled bad.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ACCURACY = RuleAccuracy(on_good=0.98, on_bad=0.4)
_PRIOR_DOCUMENTS = 20
_MAX_ITERATIONS = 200
_CONVERGENCE_TOLERANCE = 1e-9


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], num_rules: int
) -> LabelModel:
    """Fit the model by expectation-maximisation. ``pattern_counts`` maps each vote tuple to its document count."""
    sorted_patterns = sorted(pattern_counts.items())
    model = LabelModel(_PRIOR_GOOD_SHARE, (_PRIOR_ACCURACY,) * num_rules)
    posteriors = [model.probability(votes) for votes, _ in sorted_patterns]
    for _ in range(_MAX_ITERATIONS):
        model = _run_m_step(sorted_patterns, posteriors, num_rules)
        prev_posteriors, posteriors = posteriors, [
            model.probability(votes) for votes, _ in sorted_patterns
        ]
        if all(
            abs(old - new) < _CONVERGENCE_TOLERANCE
            for old, new in zip(prev_posteriors, posteriors)
        ):
            break
    return model


def _run_m_step(
    pattern_counts: Sequence[tuple[tuple[int, ...], int]],
    posteriors: Sequence[float],
    num_rules: int,
) -> LabelModel:
    """Re-estimate the model parameters, weighting each vote pattern's count by its posterior class probabilities."""
    good_counts = [
        count * posterior for (_, count), posterior in zip(pattern_counts, posteriors)
    ]
    bad_counts = [
        count * (1 - posterior)
        for (_, count), posterior in zip(pattern_counts, posteriors)
    ]

    def count_votes(
        expected_counts: Sequence[float], rule_idx: int, vote: int
    ) -> float:
        return sum(
            count
            for (votes, _), count in zip(pattern_counts, expected_counts)
            if votes[rule_idx] == vote
        )

    accuracies = (
        RuleAccuracy(
            _smoothed_rate(
                count_votes(good_counts, rule_idx, GOOD),
                count_votes(good_counts, rule_idx, BAD),
                _PRIOR_ACCURACY.on_good,
            ),
            _smoothed_rate(
                count_votes(bad_counts, rule_idx, BAD),
                count_votes(bad_counts, rule_idx, GOOD),
                _PRIOR_ACCURACY.on_bad,
            ),
        )
        for rule_idx in range(num_rules)
    )
    return LabelModel(
        _smoothed_rate(sum(good_counts), sum(bad_counts), _PRIOR_GOOD_SHARE),
        tuple(accuracies),
    )


def _smoothed_rate(successes: float, failures: float, prior: float) -> float:
    return (successes + prior * _PRIOR_DOCUMENTS) / (
        successes + failures + _PRIOR_DOCUMENTS
    )
