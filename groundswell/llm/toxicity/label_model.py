"""A generative model of the votes, conditioned on whether a text is toxic.

Within each class the votes follow a Chow-Liu tree, so correlated voters are not counted as
independent evidence. Expectation maximisation learns the tree and its probabilities from the
counts of the distinct vote patterns.
"""

from dataclasses import dataclass

import numpy as np

# Weaker or negative correlations are ignored, since the clean class could use them to explain away
# agreement between voters.
_MIN_CORRELATION = 0.3

_SMOOTHING = 0.05
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class LabelModel:
    """Class prior, pairwise vote probabilities and dependency tree of the voters.

    `joint[y, a, b, i, j]` is the probability that voters `i` and `j` vote `a` and `b` given class
    `y`. Each voter depends on the class and on its entry in `parents`. A root is its own parent.
    """

    toxic_share: float
    joint: np.ndarray
    parents: np.ndarray

    @property
    def firing(self) -> np.ndarray:
        """Each voter's positive rate on clean texts (row 0) and on toxic texts (row 1)."""
        return np.diagonal(self.joint[:, 1].sum(axis=1), axis1=1, axis2=2)

    @property
    def accuracies(self) -> np.ndarray:
        """Each voter's precision: the probability that a text it flags is toxic."""
        clean, toxic = self.firing * [[1 - self.toxic_share], [self.toxic_share]]
        return toxic / (clean + toxic)

    @property
    def correlations(self) -> np.ndarray:
        """Pairwise correlations between voters, conditioned on the class."""
        class_covariance = (
            self.joint[:, 1, 1] - self.firing[:, :, None] * self.firing[:, None, :]
        )
        covariance = (1 - self.toxic_share) * class_covariance[
            0
        ] + self.toxic_share * class_covariance[1]
        variance = [1 - self.toxic_share, self.toxic_share] @ (
            self.firing * (1 - self.firing)
        )
        return covariance / np.sqrt(np.outer(variance, variance))

    def log_joint(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint log probability of each row of `votes` and each class (clean, toxic)."""
        log_probs = np.log([[1 - self.toxic_share], [self.toxic_share]]) + np.zeros(
            len(votes)
        )
        for voter, parent in enumerate(self.parents):
            pair_probs = self.joint[:, :, :, voter, parent]
            if parent == voter:
                log_probs += np.log(pair_probs.sum(axis=2))[:, votes[:, voter]]
            else:
                conditional_probs = pair_probs / pair_probs.sum(axis=1, keepdims=True)
                log_probs += np.log(conditional_probs)[
                    :, votes[:, voter], votes[:, parent]
                ]
        return log_probs

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of toxicity for each row of `votes`."""
        log_clean, log_toxic = self.log_joint(votes)
        return np.exp(log_toxic - np.logaddexp(log_clean, log_toxic))


def fit_label_model(
    votes: np.ndarray, text_counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit a label model to rows of binary `votes`, weighted by `text_counts`.

    Alternates between running EM to convergence and relearning the dependency tree, until a tree
    repeats. `labels` are NaN where unknown. Labelled rows anchor the meaning of the classes, so they
    are upweighted to have at least as much total weight as the unlabelled rows.
    """
    is_labelled = ~np.isnan(labels)
    labelled_weight = max(
        text_counts[~is_labelled].sum() / max(text_counts[is_labelled].sum(), 1), 1
    )
    weights = np.where(is_labelled, labelled_weight, 1) * text_counts
    toxic_probs = np.where(is_labelled, labels, np.minimum(votes.sum(axis=1) / 2, 1))

    def run_m_step(parents: np.ndarray) -> LabelModel:
        return _fit_maximum_likelihood(
            votes, np.stack([1 - toxic_probs, toxic_probs]) * weights, parents
        )

    model = run_m_step(np.arange(votes.shape[1]))
    seen_trees = set()
    while (
        tuple(parents := _learn_dependency_tree(model, text_counts.sum()))
        not in seen_trees
    ):
        seen_trees.add(tuple(parents))
        log_likelihood, improvement = -np.inf, np.inf
        while improvement > _TOLERANCE * weights.sum():
            model = run_m_step(parents)
            log_clean, log_toxic = model.log_joint(votes)
            log_labelled = (1 - toxic_probs) * log_clean + toxic_probs * log_toxic
            prev_log_likelihood = log_likelihood
            log_likelihood = weights @ np.where(
                is_labelled, log_labelled, np.logaddexp(log_clean, log_toxic)
            )
            improvement, toxic_probs = log_likelihood - prev_log_likelihood, np.where(
                is_labelled, labels, model.posterior(votes)
            )
    return model


def _fit_maximum_likelihood(
    votes: np.ndarray, weights: np.ndarray, parents: np.ndarray
) -> LabelModel:
    """Return the smoothed maximum-likelihood model for vote patterns with per-class `weights`."""
    one_hot = np.stack([1 - votes, votes]).astype(float)
    counts = (
        np.array([[[(a.T * w) @ b for b in one_hot] for a in one_hot] for w in weights])
        + _SMOOTHING
    )
    joint = counts / counts.sum(axis=(1, 2), keepdims=True)
    return LabelModel((weights[1].sum() + 1) / (weights.sum() + 2), joint, parents)


def _learn_dependency_tree(model: LabelModel, num_texts: int) -> np.ndarray:
    """Return the tree that maximises the voters' mutual information, conditioned on the class."""
    marginal_product = model.joint.sum(axis=2, keepdims=True) * model.joint.sum(
        axis=1, keepdims=True
    )
    clean_mi, toxic_mi = (model.joint * np.log(model.joint / marginal_product)).sum(
        axis=(1, 2)
    )
    total_mi = num_texts * (
        (1 - model.toxic_share) * clean_mi + model.toxic_share * toxic_mi
    )
    # Apply the Bayesian information criterion penalty for the two parameters each edge adds.
    gain = total_mi - np.log(num_texts + 2)
    return _maximum_spanning_forest(gain * (model.correlations >= _MIN_CORRELATION))


def _maximum_spanning_forest(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning forest of the positive-weight edges."""
    parents = np.arange(len(edge_weights))
    best_weights = np.zeros(len(edge_weights))
    unvisited = np.ones(len(edge_weights), bool)
    while unvisited.any():
        node = np.where(unvisited, best_weights, -np.inf).argmax()
        unvisited[node] = False
        improved = unvisited & (edge_weights[node] > best_weights)
        parents[improved], best_weights[improved] = node, edge_weights[node, improved]
    return parents
