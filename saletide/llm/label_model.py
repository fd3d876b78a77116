"""A generative weak-supervision model of labelling function votes on toxic and clean texts, fitted without labels."""

from dataclasses import dataclass

import numpy as np

_EM_ITERATIONS = 30
# Pseudo-counts of (abstains, fires) for (clean, toxic) texts. Labelling functions are designed to abstain on clean
# texts, so that prior is strong enough that a small unlabelled corpus can't override it.
_PRIOR_COUNTS = np.array([[1000, 0.001], [0.8, 0.2]])


def _count_vote_pairs(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return weighted co-occurrence counts indexed by (class, function i, vote i, function j, vote j)."""
    n_functions = votes.shape[1]
    one_hot = (
        np.stack((~votes, votes), axis=2)
        .reshape(len(votes), 2 * n_functions)
        .astype(float)
    )
    return np.stack([(one_hot.T * weight) @ one_hot for weight in weights]).reshape(
        2, n_functions, 2, n_functions, 2
    )


def _build_chow_liu_tree(pair_counts: np.ndarray) -> np.ndarray:
    """Return each function's parent in the tree maximising class-conditional mutual information (Chow and Liu, 1968)."""
    pair_counts = pair_counts + 1e-9
    expected_counts = (
        pair_counts.sum(axis=4, keepdims=True)
        * pair_counts.sum(axis=2, keepdims=True)
        / pair_counts.sum(axis=(2, 4), keepdims=True)
    )
    mutual_info = (pair_counts * np.log(pair_counts / expected_counts)).sum(
        axis=(0, 2, 4)
    )
    parents = np.full(len(mutual_info), -1)
    in_tree = np.arange(len(mutual_info)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, mutual_info, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents


def _estimate_common_odds_ratios(tables: np.ndarray) -> np.ndarray:
    """Estimate Mantel-Haenszel odds ratios, smoothed towards 1, from a 2x2 contingency table per class and function."""
    totals = tables.sum(axis=(2, 3)) + 1
    concordant, discordant = (
        (tables[:, :, 0, vote] * tables[:, :, 1, 1 - vote] / totals).sum(axis=0)
        for vote in (0, 1)
    )
    return (concordant + 0.01) / (discordant + 0.01)


def _conditional_vote_probabilities(
    child_rate: np.ndarray, parent_rate: np.ndarray, odds_ratios: np.ndarray
) -> np.ndarray:
    """Compute P(vote | parent's vote) from the two marginal firing rates and their odds ratio."""
    excess_odds = odds_ratios - 1
    sqrt_discriminant = np.sqrt(
        1
        + 2 * excess_odds * (child_rate + parent_rate - 2 * child_rate * parent_rate)
        + (excess_odds * (child_rate - parent_rate)) ** 2
    )
    joint_rate = (
        2
        * odds_ratios
        * child_rate
        * parent_rate
        / (1 + (child_rate + parent_rate) * excess_odds + sqrt_discriminant)
    )
    fire_probs = np.stack(
        ((child_rate - joint_rate) / (1 - parent_rate), joint_rate / parent_rate),
        axis=-1,
    ).clip(1e-12, 1 - 1e-12)
    return np.stack((1 - fire_probs, fire_probs), axis=-1)


@dataclass(frozen=True)
class LabelModel:
    """A tree-augmented naive Bayes model over labelling function votes.

    Given the class, each function depends on one parent, so correlated functions aren't double-counted. Each
    dependency has the same odds ratio in both classes. Otherwise the fit could explain away agreement caused by
    toxicity as correlation between functions on clean texts.

    ``log_chances`` holds log probabilities indexed by class, function, parent's vote and own vote; the root's parent
    is -1 and always abstains. ``precision`` and ``recall`` are per-function estimates.
    """

    log_prior_odds: float
    parents: np.ndarray
    log_chances: np.ndarray
    precision: np.ndarray
    recall: np.ndarray

    @classmethod
    def _maximise(
        cls, votes: np.ndarray, counts: np.ndarray, toxic_probs: np.ndarray
    ) -> "LabelModel":
        weights = np.stack((1 - toxic_probs, toxic_probs)) * counts
        function_indices = np.arange(votes.shape[1])
        pair_counts = _count_vote_pairs(votes, weights)
        parents = _build_chow_liu_tree(pair_counts)
        marginal_counts = pair_counts[:, :, :, 0].sum(axis=3)
        rates = (marginal_counts + _PRIOR_COUNTS[:, None]) / (
            marginal_counts + _PRIOR_COUNTS[:, None]
        ).sum(axis=2, keepdims=True)
        odds_ratios = np.where(
            parents < 0,
            1,
            _estimate_common_odds_ratios(
                pair_counts.transpose(0, 1, 3, 2, 4)[:, parents, function_indices]
            ),
        )
        vote_probs = _conditional_vote_probabilities(
            rates[:, :, 1], rates[:, parents, 1], odds_ratios
        )
        n_clean, n_toxic = weights.sum(axis=1) + (0.9, 0.1)
        fire_counts = marginal_counts[:, :, 1] + _PRIOR_COUNTS[:, 1:]
        return cls(
            np.log(n_toxic / n_clean),
            parents,
            np.log(vote_probs),
            fire_counts[1] / fire_counts.sum(axis=0),
            rates[1, :, 1],
        )

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> "LabelModel":
        """Fit the model by expectation-maximisation over distinct vote rows and their counts.

        ``labels`` holds each row's true class, or NaN if unlabelled. Labelled rows anchor the fit but are optional.
        """
        toxic_probs = 1 - 0.99 * 0.5 ** votes.sum(axis=1)
        for _ in range(_EM_ITERATIONS):
            model = cls._maximise(
                votes, counts, np.where(np.isnan(labels), toxic_probs, labels)
            )
            toxic_probs = model.posterior(votes)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of toxicity for each row of votes."""
        parent_votes = (votes[:, self.parents] & (self.parents >= 0)).astype(int)
        clean_loglik, toxic_loglik = self.log_chances[
            :, np.arange(votes.shape[1]), parent_votes, votes.astype(int)
        ].sum(axis=2)
        return sigmoid(self.log_prior_odds + toxic_loglik - clean_loglik)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))
