"""A generative label model, fitted by expectation maximisation (EM) to the counts of each vote combination.

Each document has a latent class, toxic or clean. Given the class, each voter's probability of voting may depend on one
other voter, so correlated voters are not double-counted. The dependencies form a Chow-Liu tree (Chow and Liu, 1968).
"""

from dataclasses import dataclass

import numpy as np

MAX_ITERATIONS = 100
# Weaker dependencies are pruned, because they would absorb agreement that the class should explain.
MIN_CORRELATION = 0.01

_TOLERANCE = 1e-4
_PSEUDO_COUNT = 0.25


@dataclass(frozen=True)
class LabelModel:
    """Fitted label model parameters. Votes are passed as a binary matrix with one column per voter."""

    toxic_share: float
    # Probability that each voter is correct when it does not abstain.
    accuracies: np.ndarray
    # Mutual information of each pair of voters, conditional on the class, in nats.
    correlations: np.ndarray
    # Index of each voter's parent in the dependency tree, or its own index if it has none.
    parents: np.ndarray
    # Conditional log probabilities, indexed by (class, parent state, voter state, voter).
    log_chances: np.ndarray

    def posterior(self, vote_matrix: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the toxic class for each row of votes."""
        log_clean, log_toxic = self.log_joint(vote_matrix)
        return np.exp(log_toxic - np.logaddexp(log_clean, log_toxic))

    def log_joint(self, vote_matrix: np.ndarray) -> np.ndarray:
        """Return log P(votes, clean) and log P(votes, toxic) for each row of votes."""
        log_conditional = self.log_chances[
            :, vote_matrix[:, self.parents], vote_matrix, np.arange(len(self.parents))
        ].sum(axis=2)
        return log_conditional + np.log([[1 - self.toxic_share], [self.toxic_share]])


def fit_label_model(
    vote_matrix: np.ndarray,
    votes_toxic: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
) -> LabelModel:
    """Fit the model to vote rows weighted by document `counts`. `labels` holds each row's label, or NaN if unlabelled.

    Correlated voters can lead EM to a poor local optimum, so it is initialised with several thresholds on the margin of
    toxic over clean votes. The fit with the highest likelihood is returned.
    """

    def run_em(initial_labels: np.ndarray) -> LabelModel:
        p_toxic = np.where(np.isnan(labels), initial_labels, labels)
        for _ in range(MAX_ITERATIONS):
            model = _maximize_likelihood(
                vote_matrix,
                votes_toxic,
                np.stack([counts * (1 - p_toxic), counts * p_toxic]),
            )
            previous = p_toxic
            p_toxic = np.where(np.isnan(labels), model.posterior(vote_matrix), labels)
            if np.allclose(previous, p_toxic, atol=_TOLERANCE):
                break
        return model

    def log_likelihood(model: LabelModel) -> float:
        log_clean, log_toxic = model.log_joint(vote_matrix)
        return np.sum(
            counts
            * np.select(
                [labels == 0, labels == 1],
                [log_clean, log_toxic],
                np.logaddexp(log_clean, log_toxic),
            )
        )

    margin = vote_matrix[:, votes_toxic].sum(axis=1) - vote_matrix[:, ~votes_toxic].sum(
        axis=1
    )
    return max(
        (run_em(margin >= min_margin) for min_margin in (1, 2, 3)), key=log_likelihood
    )


def _maximize_likelihood(
    vote_matrix: np.ndarray, votes_toxic: np.ndarray, weights: np.ndarray
) -> LabelModel:
    """Run the M-step. `weights` holds the expected number of clean and toxic documents for each row."""
    states = np.stack([1 - vote_matrix, vote_matrix])
    voters = np.arange(vote_matrix.shape[1])
    # Axes: (class, state of voter i, state of voter j, voter i, voter j).
    joint = (
        np.einsum("cr,ari,brj->cabij", weights, states, states, optimize=True)
        + _PSEUDO_COUNT
    )
    conditional = joint / joint.sum(axis=2, keepdims=True)
    marginal = joint.sum(axis=1, keepdims=True) / joint.sum(axis=(1, 2), keepdims=True)
    mutual_info = (joint * np.log(conditional / marginal)).sum(
        axis=(0, 1, 2)
    ) / joint.sum(axis=(0, 1, 2))

    parents = _maximum_spanning_tree(mutual_info)
    parents = np.where(mutual_info[parents, voters] >= MIN_CORRELATION, parents, voters)
    probs = np.where(
        parents == voters,
        marginal[..., voters, voters],
        conditional[..., parents, voters],
    )
    votes_by_class = weights @ vote_matrix + _PSEUDO_COUNT
    class_sizes = weights.sum(axis=1) + _PSEUDO_COUNT
    accuracies = votes_by_class[votes_toxic.astype(int), voters] / votes_by_class.sum(
        axis=0
    )
    return LabelModel(
        class_sizes[1] / class_sizes.sum(),
        accuracies,
        mutual_info,
        parents,
        np.log(probs),
    )


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree rooted at node 0, using Prim's algorithm."""
    parents = np.zeros(len(weights), int)
    visited = np.arange(len(weights)) == 0
    while not visited.all():
        parent, child = divmod(
            np.where(visited[:, None] & ~visited, weights, -np.inf).argmax(),
            len(weights),
        )
        parents[child], visited[child] = parent, True
    return parents
