"""Weak supervision: train a classifier from noisy labeler votes, without ground-truth labels.

Each labeler either abstains or votes with a fixed polarity, positive or negative. Expectation-maximization
estimates its vote rate on positive and negative candidates (Dawid and Skene; Ratner et al., "Data programming").
The resulting soft labels are used to train a logistic regression, which also uses non-voting features.
Both models are fit on counts of distinct patterns, so their input size is independent of the corpus size.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np

# Priors: a labeler's vote rate when its vote would be correct and when it would be incorrect, and the
# strength of the prior as a pseudocount of candidates.
_PRIOR_CORRECT_VOTE_RATE = 0.5
_PRIOR_INCORRECT_VOTE_RATE = 0.05
_PRIOR_PSEUDOCOUNT = 10

_MAX_ITERATIONS = 500
_TOLERANCE = 1e-7
_L2_PENALTY = 0.1


@dataclass(frozen=True)
class LabelModel:
    """Generative model of the class balance and each labeler's vote rate on positive and negative candidates.

    A candidate with no positive vote is treated as negative, which prevents label switching.
    """

    votes_for: np.ndarray
    true_share: float
    rate_if_true: np.ndarray
    rate_if_false: np.ndarray

    @classmethod
    def prior(cls, polarities: np.ndarray) -> "LabelModel":
        """Build the prior model for labelers with the given polarities (true for positive)."""
        rates = np.where(
            polarities, _PRIOR_CORRECT_VOTE_RATE, _PRIOR_INCORRECT_VOTE_RATE
        ), np.where(polarities, _PRIOR_INCORRECT_VOTE_RATE, _PRIOR_CORRECT_VOTE_RATE)
        return cls(polarities, 0.5, *rates)

    @property
    def support(self) -> float:
        """The probability that a positive candidate gets at least one positive vote, assuming independent labelers."""
        return 1 - (1 - self.rate_if_true[self.votes_for]).prod()

    @property
    def reliability(self) -> np.ndarray:
        """Each labeler's precision: the probability that a vote it casts is correct."""
        joint_positive = self.true_share * self.rate_if_true
        joint_negative = (1 - self.true_share) * self.rate_if_false
        return np.where(self.votes_for, joint_positive, joint_negative) / (
            joint_positive + joint_negative
        )

    def joint(self, votes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return P(pattern, positive) and P(pattern, negative) for each vote pattern."""
        positive_likelihood = (
            np.where(votes, self.rate_if_true, 1 - self.rate_if_true).prod(axis=1)
            / self.support
        )
        negative_likelihood = np.where(
            votes, self.rate_if_false, 1 - self.rate_if_false
        ).prod(axis=1)
        return (
            self.true_share
            * positive_likelihood
            * (votes & self.votes_for).any(axis=1),
            (1 - self.true_share) * negative_likelihood,
        )

    def belief(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive class for each vote pattern."""
        joint_positive, joint_negative = self.joint(votes)
        return joint_positive / (joint_positive + joint_negative)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, polarities: np.ndarray
) -> LabelModel:
    """Fit the label model by EM to a pattern-by-labeler vote matrix, with rows weighted by ``counts``."""
    model = prior = LabelModel.prior(polarities)

    def smooth_rate(observed, total: float, prior_rate):
        return (observed + _PRIOR_PSEUDOCOUNT * prior_rate) / (
            total + _PRIOR_PSEUDOCOUNT
        )

    posterior = model.belief(votes)
    for _ in range(_MAX_ITERATIONS):
        positive_counts = counts * posterior
        negative_counts = counts * (1 - posterior)
        # Correct for selection bias: positives are only observed if they get a positive vote, which inflates those rates.
        effective_totals = positive_counts.sum() / np.where(
            polarities, model.support, 1
        )
        model = LabelModel(
            polarities,
            smooth_rate(positive_counts.sum(), counts.sum(), prior.true_share),
            smooth_rate(positive_counts @ votes, effective_totals, prior.rate_if_true),
            smooth_rate(
                negative_counts @ votes, negative_counts.sum(), prior.rate_if_false
            ),
        )
        previous_posterior = posterior
        posterior = model.belief(votes)
        if np.allclose(previous_posterior, posterior, rtol=0, atol=_TOLERANCE):
            break
    return model


def fit_classifier(
    features: np.ndarray, counts: np.ndarray, model: LabelModel
) -> np.ndarray:
    """Fit a logistic regression to the model's soft labels. Return the intercept, then one weight per feature.

    The leading columns of ``features`` are the labeler votes. Pseudo-observations from the prior are added
    so that votes never seen in the corpus still get a weight that matches their polarity.
    """
    num_labelers = len(model.votes_for)
    all_patterns = np.array(list(product([False, True], repeat=num_labelers)))
    prior_features = np.pad(
        all_patterns, [(0, 0), (0, features.shape[1] - num_labelers)]
    )
    features = np.concatenate([features, prior_features])
    counts = np.concatenate(
        [
            counts,
            _PRIOR_PSEUDOCOUNT
            * sum(LabelModel.prior(model.votes_for).joint(all_patterns)),
        ]
    )
    soft_labels = model.belief(features[:, :num_labelers])
    design_matrix = np.column_stack([np.ones(len(features)), features])

    def compute_loss(weights: np.ndarray) -> float:
        logits = design_matrix @ weights
        return (
            counts @ (np.logaddexp(0, logits) - soft_labels * logits)
            + _L2_PENALTY * weights @ weights / 2
        )

    weights = np.zeros(design_matrix.shape[1])
    for _ in range(_MAX_ITERATIONS):
        predicted = (1 + np.tanh(design_matrix @ weights / 2)) / 2
        gradient = (
            design_matrix.T @ (counts * (predicted - soft_labels))
            + _L2_PENALTY * weights
        )
        hessian = design_matrix.T * (
            counts * predicted * (1 - predicted)
        ) @ design_matrix + _L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        while np.abs(step).max() > _TOLERANCE and compute_loss(
            weights - step
        ) > compute_loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() <= _TOLERANCE:
            break
    return weights
