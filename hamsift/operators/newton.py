"""Newton's method for logistic regressions with standard errors.

Each pass sums the loss, gradient and Hessian per partition and then merges them with a Spark
aggregation, so only one small matrix per model is collected to the driver. Convergence takes
about a dozen passes.

*Points* are rows with a ``target``, a frequency weight ``n``, and sparse features in two arrays,
``indices`` and ``values``. They are read once per pass, so they should be checkpointed.
Coefficient arrays start with the intercept.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hamsift.errors import TooLargeError

MAX_HESSIAN_ENTRIES = 5_000_000

_MAX_PASSES = 200
_OBJECTIVE_TOLERANCE = 1e-12
# Maximum distance of a fitted coefficient from the optimum, in units of its standard error.
_MAX_STD_ERRORS = 0.01


@dataclass(frozen=True)
class NewtonFit:
    """Fit result for one group."""

    coefficients: np.ndarray
    std_errors: np.ndarray
    objective: float
    n_rows: int


class _LossDerivatives(NamedTuple):
    n_rows: np.ndarray
    loss: np.ndarray
    gradient: np.ndarray
    hessian: np.ndarray


def fit_with_errors(
    points: DataFrame,
    n_features: int,
    penalty: float,
    n_groups: int = 1,
    max_hessian_entries: int = MAX_HESSIAN_ENTRIES,
) -> list[NewtonFit]:
    """Minimize total log loss + ``penalty`` * squared L2 norm, including the intercept.

    ``points`` also needs a zero-based ``group`` column; all groups are fitted in the same passes.
    MLlib can neither penalize the intercept nor report standard errors for this objective.
    """
    n_coefs = n_features + 1
    if n_groups * n_coefs**2 > max_hessian_entries:
        raise TooLargeError(
            f"{n_coefs:,} standard errors need a higher max_hessian_entries."
        )
    trial = accepted = np.zeros((n_groups, n_coefs))
    accepted_objective = np.full(n_groups, np.inf)
    for _ in range(_MAX_PASSES):
        sums = _sum_derivatives(points, trial)
        objective = sums.loss + penalty * (trial**2).sum(axis=1)
        gradient = sums.gradient + 2 * penalty * trial
        # Avoid ``inv``: OpenBLAS's threaded LU can deadlock in a process that has forked a JVM.
        covariance = np.linalg.pinv(
            sums.hessian + 2 * penalty * np.eye(n_coefs), 0, hermitian=True
        )
        step = np.einsum("gij,gj->gi", covariance, gradient)

        tolerance = _OBJECTIVE_TOLERANCE * (1 + objective)
        if (
            (gradient * step).sum(axis=1) <= np.minimum(tolerance, _MAX_STD_ERRORS**2)
        ).all():
            std_errors = np.sqrt(np.einsum("gii->gi", covariance))
            return [
                NewtonFit(
                    trial[g], std_errors[g], float(objective[g]), round(sums.n_rows[g])
                )
                for g in range(n_groups)
            ]

        # Backtrack by halving the step for any group whose objective increased.
        improved = objective <= accepted_objective + tolerance
        accepted_objective = np.where(improved, objective, accepted_objective)
        accepted = np.where(improved[:, None], trial, accepted)
        trial = np.where(improved[:, None], trial - step, (accepted + trial) / 2)
    raise ArithmeticError(f"The fit did not converge in {_MAX_PASSES} passes.")


def _sum_derivatives(points: DataFrame, coefficients: np.ndarray) -> _LossDerivatives:
    """Compute each group's log loss, gradient and Hessian at its row of ``coefficients``."""
    n_groups, n_coefs = coefficients.shape

    def add_batch(sums: np.ndarray, batch: pa.RecordBatch) -> None:
        groups = batch["group"].to_numpy()
        for group in np.unique(groups):
            group_batch = batch.filter(groups == group)
            targets = group_batch["target"].to_numpy()
            n = group_batch["n"].to_numpy()
            row_indices = group_batch["indices"].value_parent_indices().to_numpy()
            design = np.zeros((len(group_batch), n_coefs))
            design[:, 0] = 1
            design[row_indices, group_batch["indices"].flatten().to_numpy() + 1] = (
                group_batch["values"].flatten()
            )

            margin = design @ coefficients[group]
            ham_loss = np.logaddexp(0, margin)
            spam_loss = np.logaddexp(0, -margin)
            loss = (n * np.where(targets == 1, spam_loss, ham_loss)).sum()
            gradient = (n * (np.exp(-spam_loss) - targets)) @ design
            design *= np.sqrt(n * np.exp(-ham_loss - spam_loss))[:, None]
            sums[group] += np.hstack(
                [n.sum(), loss, gradient, (design.T @ design).ravel()]
            )

    input_df = points.select("group", "indices", "values", "target", "n")
    sums = sum_arrays(input_df, (n_groups, 2 + n_coefs + n_coefs**2), add_batch)
    hessians = sums[:, 2 + n_coefs :].reshape(n_groups, n_coefs, n_coefs)
    return _LossDerivatives(sums[:, 0], sums[:, 1], sums[:, 2 : 2 + n_coefs], hessians)


def sum_arrays(
    df: DataFrame,
    shape: tuple[int, ...],
    add_batch: Callable[[np.ndarray, pa.RecordBatch], None],
) -> np.ndarray:
    """Accumulate each partition's batches into an array, then sum the arrays in Spark."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            add_batch(sums, batch)
        nonzero_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {"slot": nonzero_indices, "value": sums.ravel()[nonzero_indices]}
        )

    partial_sums = df.mapInArrow(sum_partition, "slot bigint, value double")
    merged_sums = (
        partial_sums.groupBy("slot").agg(F.sum("value").alias("value")).toArrow()
    )
    totals = np.zeros(shape)
    totals.flat[merged_sums["slot"].to_numpy()] = merged_sums["value"].to_numpy()
    if not np.isfinite(totals).all():
        raise ArithmeticError("The features hold numbers too large to fit.")
    return totals
