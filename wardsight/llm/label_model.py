"""Weak-supervision label model that estimates rule accuracies without ground truth (Dawid and Skene, 1979)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit

BAD, ABSTAIN, GOOD = -1, 0, 1

PRIOR_ACCURACY = 0.8
PRIOR_GOOD_SHARE = 0.8
"""Prior probabilities that a vote is correct and that a document is good."""

PRIOR_WEIGHT = 0.02
"""Strength of the prior as a fraction of the corpus size, on top of a fixed pseudo-count of 20 documents. This keeps
a single-class corpus from being split on noise."""


@dataclass(frozen=True)
class LabelModel:
    """Models rule votes as conditionally independent given the true class: bad (index 0) or good (index 1)."""

    class_shares: np.ndarray
    vote_chances: np.ndarray
    """Probabilities of voting bad, abstaining and voting good, indexed by class and rule."""

    @property
    def accuracies(self) -> np.ndarray:
        """Estimated accuracy of each rule, excluding abstentions."""
        joint = self.class_shares[:, None, None] * self.vote_chances
        return (joint[0, :, 0] + joint[1, :, 2]) / joint[:, :, ::2].sum(axis=(0, 2))

    def probability_good(self, votes: Column) -> Column:
        """Build a SQL expression for the posterior probability of good, given an array of one vote per rule."""
        log_odds = lit(float(np.log(self.class_shares[1] / self.class_shares[0])))
        for rule_index, log_ratios in enumerate(
            np.log(self.vote_chances[1] / self.vote_chances[0]).tolist()
        ):
            log_odds += lit(log_ratios)[votes[rule_index] - BAD]
        return 1 / (1 + exp(-log_odds))


def fit_label_model(
    pattern_counts: Mapping[Sequence[int], int], n_rules: int, max_iterations: int = 500
) -> LabelModel:
    """Fit the model by expectation-maximisation on the document count of each vote pattern.

    The counts are sufficient statistics, so this is equivalent to iterating over the full corpus.
    """
    votes = np.array(list(pattern_counts), np.int64).reshape(-1, n_rules)
    counts = np.array(list(pattern_counts.values()), np.float64)
    one_hot_votes = (votes[:, :, None] == np.array([BAD, ABSTAIN, GOOD])).astype(
        np.float64
    )
    prior_counts = (20 + PRIOR_WEIGHT * counts.sum()) * np.array(
        [1 - PRIOR_GOOD_SHARE, PRIOR_GOOD_SHARE]
    )
    vote_prior = (
        np.array(
            [
                [PRIOR_ACCURACY, 1, 1 - PRIOR_ACCURACY],
                [1 - PRIOR_ACCURACY, 1, PRIOR_ACCURACY],
            ]
        )
        / 2
    )
    # Initialise patterns with no bad vote as good, which fixes the class order and avoids label switching.
    p_good = (votes != BAD).all(axis=1).astype(np.float64)
    for _ in range(max_iterations):
        soft_counts = counts * np.stack([1 - p_good, p_good])
        class_counts = soft_counts.sum(axis=1) + prior_counts
        vote_counts = (
            np.einsum("cp,prv->crv", soft_counts, one_hot_votes)
            + (prior_counts[:, None] * vote_prior)[:, None, :]
        )
        model = LabelModel(
            class_counts / class_counts.sum(), vote_counts / class_counts[:, None, None]
        )
        log_ratios = np.einsum(
            "prv,rv->p",
            one_hot_votes,
            np.log(model.vote_chances[1] / model.vote_chances[0]),
        )
        p_good, prev_p_good = (
            1 / (1 + np.exp(-log_ratios) * class_counts[0] / class_counts[1]),
            p_good,
        )
        if np.abs(p_good - prev_p_good).max(initial=0) < 1e-9:
            break
    return model
