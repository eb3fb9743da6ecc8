"""L1-regularized logistic regression with no limit on the number of non-zero weights.

MLlib's solver for this objective scales each feature by its standard deviation, and stalls before
converging when a few messages are very long. This module uses the same method, orthant-wise L-BFGS
(OWL-QN), but scales by the Hessian diagonal instead. Each pass aggregates two values per feature.
"""

from collections import deque
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hamsift.operators.newton import sum_arrays

_MAX_PASSES = 2_000
_LBFGS_HISTORY_SIZE = 12
_MAX_STEP = 2.0
_GRADIENT_TOLERANCE = 5e-6
_ROUNDING_TOLERANCE = 1e-13


def fit_lasso(
    points: DataFrame, n_features: int, penalty: float, prior: float
) -> np.ndarray:
    """Minimize mean log loss + ``penalty`` * L1 norm, with ``prior`` as the initial intercept.

    See ``newton`` for the format of ``points`` and of the returned coefficients.
    """
    penalties = np.append(0, np.full(n_features, penalty))
    weights = np.append(prior, np.zeros(n_features))
    objective, gradient, hessian_diag = _mean_derivatives(points, weights)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    step = None
    for _ in range(_MAX_PASSES):
        # A weight cannot flip sign within a step, and stays 0 unless |gradient| > penalty.
        signs = np.sign(
            np.where(weights != 0, weights, -gradient * (abs(gradient) > penalties))
        )
        pseudo_gradient = (gradient + penalties * signs) * abs(signs)
        if abs(pseudo_gradient).max() <= min(_GRADIENT_TOLERANCE, penalty / 20):
            return weights
        if step is None:
            step = _lbfgs_direction(pseudo_gradient, hessian_diag, history, signs != 0)

        trial = weights + step
        trial[(trial * signs < 0) & (penalties > 0)] = 0
        loss, trial_gradient, trial_hessian_diag = _mean_derivatives(points, trial)
        if (
            trial_objective := loss + penalties @ abs(trial)
        ) > objective + _ROUNDING_TOLERANCE:
            step /= 3
            continue
        history.append((trial - weights, trial_gradient - gradient))
        weights = trial
        objective = trial_objective
        step = None
        gradient = trial_gradient
        hessian_diag = trial_hessian_diag
    raise ArithmeticError(f"The fit did not converge in {_MAX_PASSES} passes.")


def _lbfgs_direction(
    pseudo_gradient: np.ndarray,
    hessian_diag: np.ndarray,
    history: Iterable[tuple[np.ndarray, np.ndarray]],
    is_free: np.ndarray,
) -> np.ndarray:
    """Compute the L-BFGS step for the free weights from past weight (s) and gradient (y) deltas."""
    pairs = [(s[is_free], y[is_free]) for s, y in history]
    pairs = [(s, y) for s, y in pairs if s @ y > 0]
    direction = -pseudo_gradient[is_free]
    scale = 1 / (hessian_diag[is_free] + _ROUNDING_TOLERANCE)
    alphas = []
    for s, y in reversed(pairs):
        alphas.append(s @ direction / (s @ y))
        direction -= alphas[-1] * y
    for s, y in pairs[-1:]:
        scale *= s @ y / (y @ (scale * y))
    direction *= scale
    for s, y in pairs:
        direction += (alphas.pop() - y @ direction / (s @ y)) * s

    step = np.zeros_like(pseudo_gradient)
    step[is_free] = direction / max(1, abs(direction).max() / _MAX_STEP)
    return step


def _mean_derivatives(
    points: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the mean log loss, its gradient and its Hessian diagonal."""
    n_coefs = len(weights)

    def add_batch(sums: np.ndarray, batch: pa.RecordBatch) -> None:
        targets = batch["target"].to_numpy()
        n = batch["n"].to_numpy()
        # Treat the intercept as an extra feature of every row, with index 0 and value 1.
        row_indices = np.append(
            batch["indices"].value_parent_indices(), np.arange(len(n))
        )
        feature_indices = np.append(
            batch["indices"].flatten().to_numpy() + 1, np.zeros(len(n), int)
        )
        values = np.append(batch["values"].flatten(), np.ones(len(n)))

        margin = np.bincount(row_indices, values * weights[feature_indices])
        ham_loss = np.logaddexp(0, margin)
        spam_loss = np.logaddexp(0, -margin)
        residuals = np.exp(-spam_loss) - targets
        variances = np.exp(-ham_loss - spam_loss)
        sums[0, :2] += n.sum(), n @ np.where(targets == 1, spam_loss, ham_loss)
        sums[1] += np.bincount(
            feature_indices, (n * residuals)[row_indices] * values, n_coefs
        )
        sums[2] += np.bincount(
            feature_indices, (n * variances)[row_indices] * values**2, n_coefs
        )

    sums = sum_arrays(
        points.select("indices", "values", "target", "n"), (3, n_coefs), add_batch
    )
    means = sums / sums[0, 0]
    return means[0, 1], means[1], means[2]
