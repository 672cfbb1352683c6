"""Multinomial logistic regression cross-validation, batching all folds and penalties in each pass.

Coefficients for all fits are stored in one array indexed by (fit, feature, class). The last feature
is the intercept.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Generator, Sequence
from functools import partial

import numpy as np

from quillmesh.learning.passes import Block, BlockDataset

_LBFGS_HISTORY_SIZE = 10
_STEP_LENGTHS = 0.5 ** np.arange(20)
_SUFFICIENT_DECREASE = 1e-4
_TOLERANCE = 1e-7

_LossAndGradient = tuple[float, np.ndarray]


def _compute_lbfgs_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the L-BFGS search direction from recent steps and gradient differences."""
    if not history:
        return -gradient / np.linalg.norm(gradient)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(np.vdot(step, direction) / np.vdot(step, grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction = direction * np.vdot(step, grad_diff) / np.vdot(grad_diff, grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction = direction + step * (
            alpha - np.vdot(grad_diff, direction) / np.vdot(step, grad_diff)
        )
    return direction


def _minimize_lbfgs(
    params: np.ndarray, iterations: int
) -> Generator[np.ndarray, _LossAndGradient, np.ndarray]:
    """Run L-BFGS: yield each candidate, receive its loss and gradient, and return the best one."""
    loss, gradient = yield params
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(iterations):
        if np.linalg.norm(gradient) < _TOLERANCE:
            break
        direction = _compute_lbfgs_direction(gradient, history)
        for step_length in _STEP_LENGTHS:
            step = step_length * direction
            new_loss, new_gradient = yield params + step
            if new_loss <= loss + _SUFFICIENT_DECREASE * np.vdot(step, gradient):
                break
        else:
            break
        if np.vdot(step, new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        params = params + step
        loss = new_loss
        gradient = new_gradient
    return params


def _minimize_lbfgs_batched(
    evaluate: Callable[[list[int], np.ndarray], tuple[np.ndarray, np.ndarray]],
    initial_params: np.ndarray,
    iterations: int,
) -> np.ndarray:
    """Run L-BFGS from each starting point, batching all active fits into each ``evaluate`` call."""
    solvers = {
        fit: _minimize_lbfgs(start, iterations)
        for fit, start in enumerate(initial_params)
    }
    params = np.array([next(solver) for solver in solvers.values()])
    while active_fits := list(solvers):
        for fit, loss, gradient in zip(
            active_fits, *evaluate(active_fits, params[active_fits])
        ):
            try:
                params[fit] = solvers[fit].send((loss, gradient))
            except StopIteration as exc:
                params[fit] = exc.value
                del solvers[fit]
    return params


def _margins(coefficients: np.ndarray, block: Block) -> np.ndarray:
    """Compute margins (logits), indexed by (fit, class, row)."""
    by_class = coefficients.transpose(0, 2, 1)
    return block.x.dot_rows(by_class[..., :-1]) + by_class[..., -1:]


def _one_hot_labels(classes: int, block: Block) -> np.ndarray:
    return np.arange(classes)[:, None] == block.y


def _compute_moments(classes: int, held_out: np.ndarray, block: Block) -> np.ndarray:
    """Return the concatenated class counts, feature sums and sums of squares for each fit."""
    weights = block.weights(held_out).T
    sums = [x.dot_columns(weights) for x in (block.x, block.x.squared())]
    return np.hstack([weights @ _one_hot_labels(classes, block).T, *sums])


def _sum_gradient_and_loss(
    held_out: np.ndarray, coefficients: np.ndarray, block: Block
) -> np.ndarray:
    """Return the flattened gradient of the summed log loss, followed by that loss, for each fit."""
    weights = block.weights(held_out).T[:, None]
    labels = _one_hot_labels(coefficients.shape[-1], block)
    margins = _margins(coefficients, block)
    margins -= margins.max(axis=1, keepdims=True)
    log_probs = margins - np.log(np.exp(margins).sum(axis=1, keepdims=True))
    errors = weights * (np.exp(log_probs) - labels)
    gradient = np.concatenate(
        [block.x.dot_columns(errors), errors.sum(-1, keepdims=True)], -1
    )
    loss = -(weights * labels * log_probs).sum(axis=(1, 2))
    return np.column_stack([gradient.transpose(0, 2, 1).reshape(len(loss), -1), loss])


def fit_multinomial(
    data: BlockDataset,
    classes: int,
    held_out: Sequence[int],
    regularisation: Sequence[float],
    iterations: int,
) -> np.ndarray:
    """Fit coefficients on sparse rows for each pair of held-out fold and regularisation strength.

    The objective matches Spark ML: mean log loss plus ``regularisation / 2`` times the squared L2
    norm of the standardised feature coefficients. As in Spark ML, intercepts are initialised from
    the smoothed class priors. Every fit must have at least one training row.
    """
    held_out = np.asarray(held_out)
    moments = data.total(partial(_compute_moments, classes, held_out))
    class_counts, (sums, sum_squares) = moments[:, :classes], np.hsplit(
        moments[:, classes:, None], 2
    )
    row_counts = class_counts.sum(axis=1).reshape(-1, 1, 1)
    sum_sq_deviations = sum_squares - sums**2 / row_counts
    has_variance = sum_sq_deviations > 1e-10 * sum_squares
    inv_std = has_variance * np.sqrt(
        (row_counts - 1) / np.where(has_variance, sum_sq_deviations, 1)
    )
    mean = sums / row_counts
    penalty = np.reshape(regularisation, (-1, 1, 1))

    def to_original_scale(fits: list[int] | slice, params: np.ndarray) -> np.ndarray:
        weights = params[:, :-1] * inv_std[fits]
        return np.hstack(
            [weights, params[:, -1:] - (weights * mean[fits]).sum(1, keepdims=True)]
        )

    def evaluate(fits: list[int], params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        coefficients = to_original_scale(fits, params)
        grad_and_loss = (
            data.total(partial(_sum_gradient_and_loss, held_out[fits], coefficients))
            / row_counts[fits, 0]
        )
        grad = grad_and_loss[:, :-1].reshape(params.shape)
        l2_grad = penalty[fits] * params[:, :-1]
        standardised_grad = (grad[:, :-1] - mean[fits] * grad[:, -1:]) * inv_std[fits]
        loss = grad_and_loss[:, -1] + (l2_grad * params[:, :-1]).sum(axis=(1, 2)) / 2
        return loss, np.hstack([standardised_grad + l2_grad, grad[:, -1:]])

    initial_params = np.zeros((len(held_out), sums.shape[1] + 1, classes))
    initial_params[:, -1] = np.log1p(class_counts) - np.log1p(class_counts).mean(
        axis=1, keepdims=True
    )
    return to_original_scale(
        slice(None), _minimize_lbfgs_batched(evaluate, initial_params, iterations)
    )


def held_out_confusion_matrices(
    data: BlockDataset, held_out: Sequence[int], coefficients: np.ndarray
) -> np.ndarray:
    """Compute held-out confusion matrices, indexed by (fit, true label, predicted class)."""
    classes = coefficients.shape[-1]

    def count_predictions(block: Block) -> np.ndarray:
        fit, row = np.nonzero(block.weights(held_out).T == 0)
        predicted = _margins(coefficients, block).argmax(axis=1)
        matrices = np.zeros((len(held_out), classes, classes), np.int64)
        np.add.at(
            matrices, (fit, block.y[row].astype(np.int64), predicted[fit, row]), 1
        )
        return matrices

    return data.total(count_predictions)
