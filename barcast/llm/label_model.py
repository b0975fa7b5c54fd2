"""Generative label model for noisy, correlated labeling functions (LFs) and a latent binary label.

Conditioned on the label, the votes form a dependency tree that maximises mutual information
(Chow and Liu, 1968), which avoids double-counting correlated LFs. Expectation maximisation (EM)
fits the tree and its probabilities to the counts of each vote pattern, so its cost does not depend
on the number of documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MAX_STEPS = 1000
TOLERANCE = 1e-5

# Pseudocounts indexed by [label, vote], encoding the prior that LFs do better than chance.
_PRIOR_COUNTS = np.array([[0.99, 0.01], [0.7, 0.3]])


@dataclass(frozen=True)
class LabelModel:
    """Fitted model where ``joint[y, i, j, u, v]`` is P(label = y, vote_i = u, vote_j = v)."""

    joint: np.ndarray
    parents: np.ndarray

    @property
    def prior(self) -> np.ndarray:
        """Prior probabilities of labels 0 and 1."""
        return self.joint[:, 0, 0].sum(axis=(1, 2))

    @property
    def accuracies(self) -> np.ndarray:
        """Precision of each LF: P(label = 1 | vote = 1)."""
        vote_probs = np.einsum("yii->yi", self.joint[..., 1, 1])
        return vote_probs[1] / vote_probs.sum(axis=0)

    @property
    def correlations(self) -> np.ndarray:
        """Pairwise correlations between LFs after controlling for the label."""
        pair_probs = self.joint[..., 1, 1]
        vote_probs = np.einsum("yii->yi", pair_probs)
        covariance = pair_probs.sum(axis=0) - np.einsum(
            "yi,yj,y->ij", vote_probs, vote_probs, 1 / self.prior
        )
        std = np.sqrt(covariance.diagonal())
        return covariance / np.outer(std, std)

    def posterior(self, vote_masks: np.ndarray) -> np.ndarray:
        """Return P(label = 1 | votes) for each bitmask, where bit ``i`` is the vote of LF ``i``."""
        votes = _unpack_votes(vote_masks, len(self.parents))
        log_joint = np.log(self.joint[:, 0, 0, votes[:, 0], votes[:, 0]])
        for child, parent in enumerate(self.parents[1:], 1):
            pair_probs = self.joint[:, parent, child]
            conditional_probs = pair_probs / pair_probs.sum(axis=2, keepdims=True)
            log_joint += np.log(conditional_probs[:, votes[:, parent], votes[:, child]])
        return np.exp(log_joint[1] - np.logaddexp(*log_joint))


def fit_label_model(
    vote_masks: np.ndarray, counts: np.ndarray, labels: np.ndarray, n_lfs: int
) -> LabelModel:
    """Fit the model to vote bitmasks with their ``counts`` and ``labels`` (0, 1 or NaN if unknown).

    Labelled examples keep the latent label from drifting to another property of the texts. To make
    this hold at any corpus size, the total unlabelled weight is capped at the labelled weight.
    """
    is_labelled = ~np.isnan(labels)
    weights = counts.astype(np.float64)
    if 0 < weights[is_labelled].sum() < weights[~is_labelled].sum():
        weights[~is_labelled] *= (
            weights[is_labelled].sum() / weights[~is_labelled].sum()
        )

    votes = _unpack_votes(vote_masks, n_lfs)
    # Initialise with soft labels so that two correlated LFs cannot dominate the fit.
    posteriors = np.where(is_labelled, labels, 1 - 0.7 ** votes.sum(axis=1))
    for _ in range(MAX_STEPS):
        joint = _estimate_joint_probabilities(
            votes, np.stack([1 - posteriors, posteriors]) * weights
        )
        model = LabelModel(joint, _build_chow_liu_tree(joint))
        previous = posteriors
        posteriors = np.where(is_labelled, labels, model.posterior(vote_masks))
        if np.allclose(posteriors, previous, atol=TOLERANCE):
            break
    return model


def _unpack_votes(vote_masks: np.ndarray, n_lfs: int) -> np.ndarray:
    return vote_masks[:, None] >> np.arange(n_lfs) & 1


def _estimate_joint_probabilities(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    n_lfs = votes.shape[1]
    one_hot = (
        np.stack([1 - votes, votes], axis=2)
        .reshape(len(votes), 2 * n_lfs)
        .astype(np.float64)
    )
    counts = np.stack(
        [(one_hot.T * label_weights) @ one_hot for label_weights in weights]
    )
    counts = counts.reshape(2, n_lfs, 2, n_lfs, 2).transpose(0, 1, 3, 2, 4)
    pair_prior = np.einsum(
        "yu,yv,ij->yijuv", _PRIOR_COUNTS, _PRIOR_COUNTS, 1 - np.eye(n_lfs)
    )
    diagonal_prior = np.einsum(
        "yu,uv,ij->yijuv", _PRIOR_COUNTS, np.eye(2), np.eye(n_lfs)
    )
    return (counts + pair_prior + diagonal_prior) / (
        weights.sum() + _PRIOR_COUNTS.sum()
    )


def _build_chow_liu_tree(joint: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the maximum conditional mutual information tree rooted at LF 0."""
    marginal_i = joint.sum(axis=4, keepdims=True)
    marginal_j = joint.sum(axis=3, keepdims=True)
    independent = marginal_i * marginal_j / marginal_i.sum(axis=3, keepdims=True)
    mutual_info = (joint * np.log(np.maximum(joint / independent, 1e-300))).sum(
        axis=(0, 3, 4)
    )

    parents = np.zeros(len(mutual_info), np.int64)
    in_tree = np.arange(len(mutual_info)) == 0
    while not in_tree.all():
        edge_weights = np.where(np.outer(in_tree, ~in_tree), mutual_info, -np.inf)
        parent, child = np.unravel_index(edge_weights.argmax(), edge_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
