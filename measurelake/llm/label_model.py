"""A generative label model for noisy, correlated voters.

Given the latent label, each vote depends on one other vote. The dependency tree maximizes
conditional mutual information (Chow and Liu, 1968), so correlated voters are not double-counted.
The tree and probabilities are fitted by expectation maximization (EM) on vote pattern counts
rather than individual rows (after Ratner et al., "Data Programming", 2016).
"""

from dataclasses import dataclass

import numpy as np

_SMOOTHING = 0.5
# Prior strength: a vote is assumed independent of its parent until about this many rows disagree.
_ROWS_FOR_INDEPENDENCE = 20


@dataclass(frozen=True)
class LabelModel:
    """A tree-structured model of binary votes, conditioned on the label.

    ``joint[label, a, b, i, j]`` is the probability that voter i votes a and voter j votes b.
    ``given_parent[label, a, b, i]`` is the probability that voter i votes a given that its parent
    votes b.
    """

    prior: np.ndarray
    joint: np.ndarray
    parents: np.ndarray
    given_parent: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        unlabeled_counts: np.ndarray,
        labeled_counts: np.ndarray,
        num_iterations: int = 100,
    ) -> "LabelModel":
        """Fit the model to distinct patterns of 0/1 ``votes``.

        Each pattern occurs ``unlabeled_counts`` times without a label and ``labeled_counts[label]``
        times with one. Labeled rows keep the latent class from drifting to another signal that the
        voters agree on, so if there are any, the total unlabeled weight is capped at the total
        labeled weight. Otherwise, EM is initialized from each voter in turn, and the model with the
        highest likelihood is returned.
        """
        if labeled_counts.any():
            unlabeled_counts = unlabeled_counts * min(
                1, labeled_counts.sum() / max(unlabeled_counts.sum(), 1)
            )
            initial_probs = [
                (labeled_counts[1] + (votes.sum(axis=1) > 1))
                / (labeled_counts.sum(axis=0) + 1)
            ]
        else:
            initial_probs = votes.T

        def run_em(probs: np.ndarray) -> "LabelModel":
            for _ in range(num_iterations):
                model = cls._most_likely(
                    votes,
                    labeled_counts + unlabeled_counts * np.stack([1 - probs, probs]),
                )
                probs = model.posterior(votes)
            return model

        def log_likelihood(model: "LabelModel") -> float:
            return unlabeled_counts @ np.logaddexp(*model._log_chances(votes))

        return max(map(run_em, initial_probs), key=log_likelihood)

    @property
    def accuracies(self) -> np.ndarray:
        """Each voter's precision, P(label = 1 | vote = 1)."""
        positive_vote_probs = self.prior[:, None] * np.einsum(
            "lii->li", self.joint[:, 1, 1]
        )
        return positive_vote_probs[1] / positive_vote_probs.sum(axis=0)

    @property
    def correlations(self) -> np.ndarray:
        """Pairwise voter correlations after controlling for the label."""
        means = np.einsum("lii->li", self.joint[:, 1, 1])
        class_covariances = self.joint[:, 1, 1] - means[:, :, None] * means[:, None, :]
        covariance = np.tensordot(self.prior, class_covariances, 1)
        stddev = np.sqrt(np.diag(covariance))
        return covariance / np.outer(stddev, stddev)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return P(label = 1 | votes) for each row of votes."""
        log_probs = self._log_chances(votes)
        return np.exp(log_probs[1] - np.logaddexp(*log_probs))

    def _log_chances(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint log probability of each label and row of votes."""
        voter_idx = np.arange(len(self.parents))
        log_probs = np.log(self.given_parent)[
            :, votes, votes[:, self.parents], voter_idx
        ].sum(axis=2)
        return log_probs + np.log(self.prior)[:, None]

    @classmethod
    def _most_likely(cls, votes: np.ndarray, weights: np.ndarray) -> "LabelModel":
        one_hot = np.stack([1 - votes, votes]).astype(float)
        counts = np.array(
            [
                [[(a.T * row_weights) @ b for b in one_hot] for a in one_hot]
                for row_weights in weights
            ]
        )
        totals = weights.sum(axis=1) + 4 * _SMOOTHING
        prior = totals / totals.sum()
        joint = (counts + _SMOOTHING) / totals.reshape(2, 1, 1, 1, 1)
        marginals = joint.sum(axis=2, keepdims=True)
        marginal_products = joint.sum(axis=1, keepdims=True) * marginals
        mutual_info = (joint * np.log(joint / marginal_products)).sum(axis=(1, 2))
        parents = _maximum_spanning_tree(np.tensordot(prior, mutual_info, 1))

        edge_counts = counts[..., np.arange(len(parents)), parents]
        edge_counts[..., 0] = 0
        edge_counts += _ROWS_FOR_INDEPENDENCE * marginals[..., 0]
        return cls(
            prior, joint, parents, edge_counts / edge_counts.sum(axis=1, keepdims=True)
        )


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree; root node 0 is its own parent."""
    parents = np.zeros(len(weights), int)
    visited = np.arange(len(weights)) == 0
    while not visited.all():
        cut_weights = np.where(np.outer(visited, ~visited), weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], visited[child] = parent, True
    return parents
