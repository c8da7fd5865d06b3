"""Generative label model for weak supervision: estimates latent label probabilities from noisy votes.

Each labelling function (LF) has its own class-conditional firing rate, which gives its accuracy. It may also depend
on one other LF: the dependencies form the tree that captures most of their correlation (Chow and Liu, 1968), so
correlated LFs are not double-counted. Expectation maximisation (EM) fits the rates and the tree from the votes alone;
known labels are held fixed.
"""

from dataclasses import dataclass

import numpy as np

from cropstar.llm.training import sigmoid

# Relearn the tree for this many initial EM iterations, then freeze it to guarantee convergence.
_TREE_ROUNDS = 20
_TOLERANCE = 1e-5


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree. Node 0 is the root and its own parent."""
    parents = np.zeros(len(weights), int)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents


@dataclass(frozen=True)
class LabelModel:
    """Tree-structured label model. ``joint[label, i, a, j, b]`` is P(label, LF i votes a, LF j votes b)."""

    joint: np.ndarray
    parents: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> "LabelModel":
        """Fit the model to boolean vote patterns, their counts and their labels (0 to 1, or NaN if unknown)."""
        is_labelled = ~np.isnan(labels)
        parents = None
        iteration = 0
        posterior = np.where(is_labelled, labels, 1 - 0.99 * 0.4 ** votes.sum(axis=1))
        while True:
            model = cls._maximise(
                votes, np.array([1 - posterior, posterior]) * counts, parents
            )
            previous = posterior
            posterior = np.where(is_labelled, labels, model.posterior(votes))
            iteration = iteration + 1
            if counts @ np.abs(posterior - previous) <= _TOLERANCE * (
                1 + counts @ posterior
            ):
                return model
            parents = model.parents if iteration >= _TREE_ROUNDS else None

    @classmethod
    def _maximise(
        cls, votes: np.ndarray, weights: np.ndarray, parents: np.ndarray | None
    ) -> "LabelModel":
        num_lfs = votes.shape[1]
        one_hot = (
            np.stack([~votes, votes], axis=2)
            .reshape(len(votes), 2 * num_lfs)
            .astype(float)
        )
        # Smooth with one pseudo-observation per label, in which all LFs vote independently at their marginal rates.
        marginals = (weights.sum(axis=0) @ one_hot + 0.001) / (weights.sum() + 0.002)
        joint = np.array(
            [
                (one_hot.T * weight) @ one_hot + np.outer(marginals, marginals)
                for weight in weights
            ]
        )
        model = cls(
            joint.reshape(2, num_lfs, 2, num_lfs, 2) / (weights.sum() + 2), parents
        )
        return (
            model
            if parents is not None
            else cls(model.joint, _maximum_spanning_tree(model._information()))
        )

    @property
    def prior(self) -> np.ndarray:
        """Prior probabilities of labels 0 and 1."""
        return self.joint[:, 0, :, 0].sum(axis=(1, 2))

    @property
    def rates(self) -> np.ndarray:
        """``rates[label, i, a]`` is P(LF i votes a | label), which is the LF's accuracy when a equals the label."""
        return self.joint[:, :, :, 0].sum(axis=3) / self.prior[:, None, None]

    @property
    def correlations(self) -> np.ndarray:
        """Pairwise residual correlations between LFs after conditioning on the label."""
        covariance = (self.joint - self._if_independent())[:, :, 1, :, 1].sum(axis=0)
        std_devs = np.sqrt(self.prior @ self.rates.prod(axis=2))
        return covariance / np.outer(std_devs, std_devs)

    def _if_independent(self) -> np.ndarray:
        return np.einsum("c,cia,cjb->ciajb", self.prior, self.rates, self.rates)

    def _information(self) -> np.ndarray:
        return (self.joint * np.log(self.joint / self._if_independent())).sum(
            axis=(0, 2, 4)
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each vote pattern."""
        votes = votes.astype(int)
        children = np.arange(1, len(self.parents))
        parents = self.parents[1:]
        log_conditional = np.log(self.joint / self.joint.sum(axis=2, keepdims=True))
        log_joint = np.log(self.prior[:, None] * self.rates[:, 0, votes[:, 0]])
        log_joint += log_conditional[
            :, children, votes[:, children], parents, votes[:, parents]
        ].sum(axis=2)
        return sigmoid(log_joint[1] - log_joint[0])
