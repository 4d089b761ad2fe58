"""A generative label model for noisy labelling functions (LFs), conditioned on the latent class and a parent LF.

Assuming conditional independence would double-count LFs that are correlated for reasons other than the class.
Instead, the LFs form a Chow-Liu tree whose edges are the strongest within-class dependencies. The tree and the
probabilities are fitted by expectation-maximisation (EM) on the number of texts with each vote pattern.
"""

from dataclasses import dataclass

import numpy as np

MAX_STEPS = 100
_TOLERANCE = 1e-6

# Pseudocount added to each vote combination of each LF pair to avoid zero probabilities. It is split between the
# classes by their priors, so an LF that never fires favours neither.
_SMOOTHING = 0.5


@dataclass(frozen=True)
class LabelModel:
    """``joint[c, i, a, j, b]`` is P(class = ``c``, LF ``i`` votes ``a``, LF ``j`` votes ``b``).

    ``parents`` holds each LF's parent in the dependency tree. The first LF is the root.
    """

    joint: np.ndarray
    parents: np.ndarray

    @property
    def prior(self) -> float:
        """The prior probability of class 1."""
        return float(self.joint[1, 0, :, 0].sum())

    @property
    def accuracies(self) -> np.ndarray:
        """The precision of each LF: the probability of class 1 given that it fires."""
        fire_probs = _marginals(self.joint)[:, :, 1]
        return fire_probs[1] / fire_probs.sum(axis=0)

    @property
    def recalls(self) -> np.ndarray:
        """The recall of each LF: the probability that it fires given class 1."""
        return _marginals(self.joint)[1, :, 1] / self.prior

    @property
    def correlations(self) -> np.ndarray:
        """The pairwise correlations between LFs after controlling for the class."""
        covariance = (self.joint - _independent_joint(self.joint))[:, :, 1, :, 1].sum(
            axis=0
        )
        variance = np.diagonal(
            _independent_joint(self.joint)[:, :, 1, :, 0].sum(axis=0)
        )
        correlations = covariance / np.sqrt(np.outer(variance, variance))
        np.fill_diagonal(correlations, 1)
        return correlations

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each row of votes (1 if the LF fires, otherwise 0)."""
        marginals = _marginals(self.joint)
        lfs = np.arange(1, votes.shape[1])
        parents = self.parents[1:]
        parent_votes = votes[:, parents]
        conditionals = (
            self.joint[:, lfs, votes[:, 1:], parents, parent_votes]
            / marginals[:, parents, parent_votes]
        )
        likelihood = marginals[:, 0, votes[:, 0]] * conditionals.prod(axis=2)
        return likelihood[1] / likelihood.sum(axis=0)


def _marginals(joint: np.ndarray) -> np.ndarray:
    """Return P(class, vote), indexed by class, LF and vote."""
    return joint[:, :, :, 0].sum(axis=3)


def _independent_joint(joint: np.ndarray) -> np.ndarray:
    """Return the joint distribution assuming the LFs are conditionally independent given the class."""
    marginals = _marginals(joint)
    return np.einsum(
        "cia,cjb,c->ciajb", marginals, marginals, 1 / marginals[:, 0].sum(axis=1)
    )


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree, using Prim's algorithm from node 0."""
    parents = np.zeros(len(weights), int)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents


def _maximization_step(
    votes: np.ndarray, counts: np.ndarray, posteriors: np.ndarray
) -> LabelModel:
    n_lfs = votes.shape[1]
    indicators = np.eye(2)[votes].reshape(len(votes), 2 * n_lfs)
    pair_counts = np.stack(
        [
            (indicators.T * counts * weight) @ indicators
            for weight in (1 - posteriors, posteriors)
        ]
    )
    prior = (counts @ posteriors + 0.5) / (counts.sum() + 1)
    pair_counts += _SMOOTHING * np.array([1 - prior, prior])[:, None, None]
    joint = pair_counts.reshape(2, n_lfs, 2, n_lfs, 2) / (counts.sum() + 4 * _SMOOTHING)
    mutual_information = (joint * np.log(joint / _independent_joint(joint))).sum(
        axis=(0, 2, 4)
    )
    return LabelModel(joint, _maximum_spanning_tree(mutual_information))


def fit_label_model(
    votes: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> LabelModel:
    """Fit the model with EM, weighting each row of ``votes`` by its number of texts in ``counts``.

    A row's label fixes its class; NaN means unlabelled. Unlabelled rows with at least two positive votes are
    initialised as likely class 1.
    """
    unlabelled = np.isnan(labels)
    posteriors = np.where(
        unlabelled, np.where(votes.sum(axis=1) >= 2, 0.95, 0.02), labels
    )
    for _ in range(MAX_STEPS):
        model = _maximization_step(votes, counts, posteriors)
        previous = posteriors
        posteriors = np.where(unlabelled, model.posterior(votes), labels)
        if np.abs(posteriors - previous).max(initial=0) < _TOLERANCE:
            break
    return model
