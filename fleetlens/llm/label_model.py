"""Generative label model that combines labeling function votes into the probability of a latent binary label.

As in data programming (Ratner et al., 2016), votes are conditioned on the label, and voters (labeling functions) may
also depend on each other. Dependencies are modeled as a tree (Chow and Liu, 1968), so correlated voters are not
double-counted. Both the tree and the vote rates are fitted by expectation maximisation (EM). Ground-truth labels guide
the fit but are optional.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

ITERATIONS = 200
# Early iterations allow only the strongest dependencies; otherwise the tree would absorb agreement due to the label.
# The edge threshold, a fraction of the largest edge weight, decays by this factor on each iteration.
EDGE_THRESHOLD_DECAY = 0.92
# Initial probability of label 1 for a text on which all voters abstain.
ABSTAIN_PROBABILITY = 0.01


def build_vote_matrix(patterns: np.ndarray, n_voters: int) -> np.ndarray:
    """Unpack vote bitmasks into a binary matrix with one row per pattern and one column per voter."""
    return (patterns[:, None] >> np.arange(n_voters) & 1).astype(np.int8)


@dataclass(frozen=True)
class LabelModel:
    """Fitted parameters of the label model.

    Args:
        prior: The fraction of texts with each label.
        parents: Each voter's parent in the dependency tree, or -1 for a root.
        rates: The probability of a vote, indexed by label, voter and the parent's vote.
        accuracies: The fraction of each voter's votes cast on texts with label 1.
        correlations: Pairwise voter correlations, conditioned on the label.
    """

    prior: np.ndarray
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each vote pattern."""
        votes = build_vote_matrix(patterns, len(self.parents))
        likelihood = np.repeat(self.prior[:, None], len(patterns), axis=1)
        for voter, parent in enumerate(self.parents):
            rates = self.rates[:, voter, votes[:, parent] * (parent >= 0)]
            likelihood *= np.where(votes[:, voter], rates, 1 - rates)
        return likelihood[1] / likelihood.sum(axis=0)


def _build_dependency_tree(edge_weights: np.ndarray, min_weight: float) -> np.ndarray:
    """Return the parent array of the maximum spanning forest over edges above ``min_weight`` (Prim's algorithm)."""
    parents = np.full(len(edge_weights), -1)
    best_weights = np.full(len(edge_weights), min_weight)
    unvisited = np.ones(len(edge_weights), bool)
    while unvisited.any():
        voter = np.argmax(np.where(unvisited, best_weights, -np.inf))
        unvisited[voter] = False
        improved = unvisited & (edge_weights[voter] > best_weights)
        parents[improved], best_weights[improved] = voter, edge_weights[voter, improved]
    return parents


def _m_step(
    votes: np.ndarray, weights: np.ndarray, prior_accuracies: np.ndarray, bar: float
) -> LabelModel:
    """Estimate the model from the expected number of texts per label and vote pattern.

    ``bar`` is the edge threshold, as a fraction of the largest edge weight.
    """
    label_totals = weights.sum(axis=1)
    prior = (label_totals + [1 - ABSTAIN_PROBABILITY, ABSTAIN_PROBABILITY]) / (
        label_totals.sum() + 1
    )
    pair_counts = np.stack(
        [(votes.T * pattern_weights) @ votes for pattern_weights in weights]
    )
    vote_counts = np.diagonal(pair_counts, axis1=1, axis2=2)
    count_i = vote_counts[:, :, None]
    count_j = vote_counts[:, None, :]
    total = label_totals[:, None, None]
    # Contingency tables, indexed by [vote of i, vote of j, label, voter i, voter j].
    joint = (
        np.array(
            [
                [total - count_i - count_j + pair_counts, count_j - pair_counts],
                [count_i - pair_counts, pair_counts],
            ]
        ).clip(0)
        + 1e-9
    )
    independent = (
        joint.sum(axis=0, keepdims=True)
        * joint.sum(axis=1, keepdims=True)
        / joint.sum(axis=(0, 1))
    )
    mutual_info = (joint * np.log(joint / independent)).sum(axis=(0, 1, 2))
    # Each edge adds two parameters, so its likelihood gain must exceed the Bayesian information criterion penalty.
    parents = _build_dependency_tree(
        mutual_info,
        max(
            np.log(label_totals.sum() + 2), bar * np.triu(mutual_info, 1).max(initial=0)
        ),
    )

    # Smooth with one pseudo-vote (split by prior accuracy) and one abstention to avoid extreme rates for rare voters.
    pseudo_counts = np.stack([1 - prior_accuracies, prior_accuracies])
    marginal_rates = (vote_counts + pseudo_counts) / (
        label_totals[:, None] + pseudo_counts + prior[:, None]
    )
    parent_joint = joint[:, :, :, np.arange(len(parents)), parents]
    conditional_rates = np.moveaxis(
        (parent_joint[1] + marginal_rates) / (parent_joint.sum(axis=0) + 1), 0, -1
    )
    rates = np.where(
        parents[:, None] >= 0, conditional_rates, marginal_rates[:, :, None]
    )

    covariance = (joint - independent)[1, 1].sum(axis=0)
    std = np.sqrt(np.diag(covariance).clip(1e-6))
    accuracies = (vote_counts[1] + prior_accuracies) / (vote_counts.sum(axis=0) + 1)
    return LabelModel(
        prior, parents, rates, accuracies, covariance / np.outer(std, std)
    )


def fit_label_model(
    patterns: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    prior_accuracies: Sequence[float],
) -> LabelModel:
    """Fit the model by EM to the ``counts`` of texts per vote pattern and label. Unknown labels are NaN."""
    prior_accuracies = np.array(prior_accuracies)
    votes = build_vote_matrix(patterns, len(prior_accuracies))
    posteriors = (votes * prior_accuracies).max(axis=1, initial=ABSTAIN_PROBABILITY)
    for iteration in range(ITERATIONS):
        soft_labels = np.where(np.isnan(labels), posteriors, labels)
        model = _m_step(
            votes,
            np.stack([1 - soft_labels, soft_labels]) * counts,
            prior_accuracies,
            bar=0.5 * EDGE_THRESHOLD_DECAY**iteration,
        )
        posteriors = model.posterior(patterns)
    return model
