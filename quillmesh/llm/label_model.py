"""A generative model that combines noisy labeling function (LF) votes into a label probability.

Given the true label, each LF fires with its own probability, which may also depend on one other LF
(a Chow-Liu forest), so LFs with correlated errors are not counted as independent evidence.
Expectation maximisation learns the accuracies and the forest without ground truth (in the spirit of
Ratner et al., "Data programming", 2016). It needs only the count of each vote pattern.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Vote patterns are collected to the driver, at most 2 ** MAX_LABELING_FUNCTIONS rows.
MAX_LABELING_FUNCTIONS = 20

_ITERATIONS = 100
_PSEUDO_COUNT = 0.5

# Minimum correlations for a dependency between LFs. Each threshold gives one candidate forest.
_THRESHOLDS = (1.0, 0.7, 0.5, 0.3)


@dataclass(frozen=True)
class LabelModel:
    """Fitted parameters of the label model.

    ``firing[v, y, p]`` is the probability that LF v fires given label y and parent vote p. An LF
    without a parent has -1 in ``parents``, and p is then 0. ``correlations`` holds the pairwise LF
    correlations given the label, and ``accuracies`` each LF's precision when it fires.
    """

    prior: float
    parents: np.ndarray
    firing: np.ndarray
    correlations: np.ndarray
    accuracies: np.ndarray

    def posterior(self, votes: Column) -> Column:
        """Return the probability of a positive label given a bitmask of votes."""
        log_odds = F.lit(float(np.log(self.prior / (1 - self.prior))))
        negative, positive = _log_likelihoods(self.firing)
        for lf, (parent, log_ratios) in enumerate(
            zip(self.parents.tolist(), positive - negative)
        ):
            parent_vote = F.getbit(votes, F.lit(parent)) if parent >= 0 else F.lit(0)
            cell = (2 * parent_vote + F.getbit(votes, F.lit(lf))).cast("int")
            log_odds += F.lit(log_ratios.ravel().tolist())[cell]
        return 1 / (1 + F.exp(-log_odds))


def _log_likelihoods(firing: np.ndarray) -> np.ndarray:
    """Return log-likelihoods indexed by label, LF, parent vote and the LF's own vote."""
    return np.log(np.stack([1 - firing, firing], axis=-1)).swapaxes(0, 1)


class _FitResult(NamedTuple):
    merit: float
    prior: float
    parents: np.ndarray
    firing: np.ndarray
    posterior: np.ndarray


def _fit_em(
    votes: np.ndarray,
    counts: np.ndarray,
    known_negatives: np.ndarray,
    parents: np.ndarray,
) -> _FitResult:
    """Run EM for one forest. ``merit`` is its Bayesian information criterion (higher is better)."""
    n_lfs = votes.shape[1]
    n_rows = counts.sum()
    posterior = 1 - 0.5 ** votes.sum(axis=1)
    cells = 4 * np.arange(n_lfs) + 2 * (votes[:, parents] * (parents >= 0)) + votes
    # Smooth towards each LF's marginal rate, so an LF that never fires contributes no evidence.
    marginal_rates = (counts @ votes + _PSEUDO_COUNT) / (n_rows + 2 * _PSEUDO_COUNT)
    for _ in range(_ITERATIONS):
        negatives = (
            known_negatives if known_negatives.any() else counts * (1 - posterior)
        )
        class_counts = negatives, counts * posterior
        cell_counts = [
            np.bincount(cells.ravel(), c.repeat(n_lfs), 4 * n_lfs) for c in class_counts
        ]
        cell_counts = np.stack(
            [table.reshape(n_lfs, 2, 2) for table in cell_counts], axis=1
        )
        firing = (cell_counts[..., 1] + marginal_rates[:, None, None]) / (
            cell_counts.sum(axis=-1) + 1
        )
        prior = (class_counts[1].sum() + _PSEUDO_COUNT) / (n_rows + 2)
        negative, positive = (
            table.ravel()[cells].sum(axis=1) for table in _log_likelihoods(firing)
        )
        log_evidence = np.logaddexp(
            np.log(1 - prior) + negative, np.log(prior) + positive
        )
        # Texts on which no LF fires anchor the negative class.
        posterior = votes.any(axis=1) * np.exp(np.log(prior) + positive - log_evidence)
    bic_score = counts @ log_evidence - (parents >= 0).sum() * np.log1p(n_rows)
    return _FitResult(bic_score, prior, parents, firing, posterior)


def _covariance(votes: np.ndarray, *class_counts: np.ndarray) -> np.ndarray:
    """Return the within-class scatter matrix from per-class pattern counts; never singular."""
    covariance = np.eye(votes.shape[1])
    for counts in class_counts:
        centred = votes - counts @ votes / max(counts.sum(), 1e-12)
        covariance += centred.T @ (centred * counts[:, None])
    return covariance


def _covariance_to_correlation(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.sqrt(np.outer(np.diag(matrix), np.diag(matrix)))


def _maximum_spanning_forest(weights: np.ndarray, threshold: float) -> np.ndarray:
    """Return each LF's parent in the maximum spanning forest of the edges above ``threshold``."""
    parents = np.full(len(weights), -1)
    best_weights = np.full(len(weights), threshold)
    unvisited = np.ones(len(weights), bool)
    while unvisited.any():
        node = np.where(unvisited, best_weights, -1).argmax()
        unvisited[node] = False
        improved = unvisited & (weights[node] > best_weights)
        parents[improved], best_weights[improved] = node, weights[node, improved]
    return parents


def fit_label_model(
    votes_df: DataFrame, n_lfs: int, negatives: DataFrame | None = None
) -> LabelModel:
    """Fit the model to all rows of a DataFrame whose ``votes`` has a bit for each of ``n_lfs`` LFs.

    ``negatives`` optionally holds the votes on known negative rows. They fix the false positive
    rates; without them, an LF that is the only one to detect some positives would look noisy.
    """
    if not 0 < n_lfs <= MAX_LABELING_FUNCTIONS:
        raise ValueError(f"there must be between 1 and {MAX_LABELING_FUNCTIONS} voters")
    df = votes_df.select("votes", F.lit(False).alias("known"))
    if negatives is not None:
        df = df.union(negatives.select("votes", F.lit(True)))
    patterns = (
        df.groupBy("votes")
        .agg(F.count_if(~F.col("known")), F.count_if("known"))
        .toArrow()
    )
    masks, counts, known_negatives = (
        column.to_numpy() for column in patterns.sort_by("votes").columns
    )
    votes = masks[:, None] >> np.arange(n_lfs) & 1

    # Infer dependencies from partial correlations: the other LFs are a proxy for the unknown label.
    partial_corr = np.abs(
        _covariance_to_correlation(np.linalg.inv(_covariance(votes, counts)))
    )
    fits = (
        _fit_em(
            votes, counts, known_negatives, _maximum_spanning_forest(partial_corr, t)
        )
        for t in _THRESHOLDS
    )
    best = max(fits, key=lambda fit: fit.merit)
    positives = counts * best.posterior
    correlations = _covariance_to_correlation(
        _covariance(votes, counts - positives, positives)
    )
    accuracies = positives @ votes / np.maximum(counts @ votes, 1)
    return LabelModel(best.prior, best.parents, best.firing, correlations, accuracies)
