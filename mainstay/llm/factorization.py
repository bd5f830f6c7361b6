"""A second-order factorization machine (Rendle, 2010) for sparse input.

Per-row scoring and training time is linear in the number of features present in the row, regardless of the model's
total feature count.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import cycle
from typing import NamedTuple

import numpy as np

from mainstay.llm.arrays import lengths_to_offsets, concat_ranges

_BATCH_SIZE = 128
_NUM_STEPS = 500
_LEARNING_RATE = 0.05
_RMSPROP_DECAY = 0.01
_SMOOTHING = 0.1
_INIT_SCALE = 0.01
# Interactions grow quadratically with a row's feature count. Above this count, factor updates are damped to match.
_DENSE_ROW_THRESHOLD = 200


class SparseRows(NamedTuple):
    """A CSR matrix. Row i has its `values` and distinct `columns` in the slice `offsets[i]:offsets[i + 1]`."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of_ones(cls, offsets: np.ndarray, columns: np.ndarray) -> "SparseRows":
        return cls(offsets, columns, np.ones(len(columns), np.uint8))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        sizes = self.sizes[row_indices]
        entries = concat_ranges(self.offsets[row_indices], sizes)
        return SparseRows(
            lengths_to_offsets(sizes), self.columns[entries], self.values[entries]
        )

    def only(self, mask: np.ndarray) -> "SparseRows":
        """Select the columns where `mask` is true and reindex them from zero."""
        entries = np.flatnonzero(mask[self.columns])
        new_indices = np.cumsum(mask, dtype=np.int32) - 1
        return SparseRows(
            np.searchsorted(entries, self.offsets),
            new_indices[self.columns[entries]],
            self.values[entries],
        )

    def sums(self, per_entry: np.ndarray) -> np.ndarray:
        """Sum per-entry values by row along the last axis."""
        nonempty_rows = np.flatnonzero(self.sizes)
        sums = np.zeros((*per_entry.shape[:-1], len(self.offsets) - 1), per_entry.dtype)
        sums[..., nonempty_rows] = np.add.reduceat(
            per_entry, self.offsets[nonempty_rows], axis=-1
        )
        return sums


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


@dataclass(frozen=True)
class FactorizationMachine:
    """A model whose log-odds are the sum of a bias, linear terms and pairwise dot products of latent factors.

    `parameters` has one column per feature, with the linear weight in row 0 and the factors in the remaining rows.
    """

    bias: float
    parameters: np.ndarray

    @property
    def weights(self) -> np.ndarray:
        return self.parameters[0]

    @property
    def factors(self) -> np.ndarray:
        return self.parameters[1:].T

    def only(self, mask: np.ndarray) -> "FactorizationMachine":
        return FactorizationMachine(self.bias, self.parameters.compress(mask, axis=1))

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-odds and factor sums for each row.

        Pairwise interactions are computed from the factors in linear time as (square of sum - sum of squares) / 2.
        """
        terms = self.parameters.take(rows.columns, axis=1)
        terms *= rows.values
        terms[0] -= np.einsum("ke,ke->e", terms[1:], terms[1:]) / 2
        sums = rows.sums(terms)
        return self.bias + sums[0] + (sums[1:] ** 2).sum(axis=0) / 2, sums[1:]

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return _sigmoid(self._forward(rows)[0])

    def contributions(self, rows: SparseRows) -> np.ndarray:
        """Return each entry's Shapley value: its linear term plus half of each of its pairwise interactions.

        A row's contributions and the bias sum to its log-odds.
        """
        terms = self.parameters.take(rows.columns, axis=1) * rows.values
        other_factor_sums = (
            np.repeat(rows.sums(terms[1:]), rows.sizes, axis=1) - terms[1:]
        )
        return terms[0] + np.einsum("ke,ke->e", terms[1:], other_factor_sums) / 2

    def gradients(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the gradients of the summed log loss with respect to the bias and the parameters."""
        log_odds, factor_sums = self._forward(rows)
        errors = _sigmoid(log_odds) - labels
        sizes = rows.sizes
        columns = rows.columns.astype(np.intp)
        values = rows.values.astype(np.float64)
        num_features = self.parameters.shape[1]

        def sum_by_column(per_row: np.ndarray, per_entry: np.ndarray) -> np.ndarray:
            return np.bincount(
                columns,
                np.repeat(per_row.astype(np.float64), sizes) * per_entry,
                num_features,
            )

        gradient = np.array(
            [
                sum_by_column(coeffs, values)
                for coeffs in (errors, *(errors * factor_sums))
            ],
            np.float64,
        )
        gradient[1:] -= self.parameters[1:] * sum_by_column(errors, values * values)
        return float(errors.sum()), gradient.astype(self.parameters.dtype)


class _MiniBatch(NamedTuple):
    """A batch of training rows whose columns index into `features`, the feature IDs present in the batch."""

    features: np.ndarray
    rows: SparseRows
    labels: np.ndarray
    damping: np.ndarray


def _make_batches(
    rows: SparseRows, labels: np.ndarray, rng: np.random.Generator
) -> list[_MiniBatch]:
    batches = []
    for row_indices in np.array_split(
        rng.permutation(len(labels)), -(-len(labels) // _BATCH_SIZE)
    ):
        batch_rows = rows.take(row_indices)
        features, local_indices = np.unique(batch_rows.columns, return_inverse=True)
        mean_row_sizes = np.bincount(
            local_indices, np.repeat(batch_rows.sizes, batch_rows.sizes)
        ) / np.bincount(local_indices)
        damping = (
            np.minimum(1, _DENSE_ROW_THRESHOLD / mean_row_sizes).astype(np.float32) ** 2
        )
        reindexed_rows = batch_rows._replace(
            columns=local_indices.astype(np.min_scalar_type(len(features)))
        )
        batches.append(
            _MiniBatch(features, reindexed_rows, labels[row_indices], damping)
        )
    return batches


def _run_rmsprop(
    model: FactorizationMachine,
    batches: list[_MiniBatch],
    penalties: np.ndarray,
    prior_weights: np.ndarray,
    schedule: Iterable[tuple[float, float]],
) -> FactorizationMachine:
    """Run proximal RMSProp in place, taking one step per (learning rate, penalty scale) pair in `schedule`.

    A step updates only the features in its batch, so each feature's penalty is divided among the batches containing it.
    """
    bias = model.bias
    parameters = model.parameters
    bias_sq_avg = 0.0
    sq_avg = np.zeros_like(model.parameters)
    batch_counts, update_counts = np.zeros((2, len(prior_weights)), np.float32)
    for batch in batches:
        batch_counts[batch.features] += 1
    for step, ((lr, penalty_scale), (features, rows, labels, damping)) in enumerate(
        zip(schedule, cycle(batches)), 1
    ):
        batch_params = parameters.take(features, axis=1)
        batch_sq_avg = sq_avg.take(features, axis=1)
        bias_gradient, gradient = FactorizationMachine(bias, batch_params).gradients(
            rows, labels
        )
        bias_sq_avg += max(_RMSPROP_DECAY, 1 / step) * (bias_gradient**2 - bias_sq_avg)
        bias -= lr * bias_gradient / (bias_sq_avg**0.5 + _SMOOTHING)
        update_counts[features] += 1
        batch_sq_avg += np.maximum(_RMSPROP_DECAY, 1 / update_counts[features]) * (
            gradient**2 - batch_sq_avg
        )
        step_size = lr / (np.sqrt(batch_sq_avg) + _SMOOTHING)
        step_size[1:] *= damping
        batch_params -= step_size * gradient
        step_size *= penalty_scale * penalties[features] / batch_counts[features]
        batch_params[0] -= prior_weights[features]
        batch_params -= np.clip(batch_params, -step_size, step_size)
        batch_params[0] += prior_weights[features]
        for i in range(len(batch_params)):
            parameters[i][features], sq_avg[i][features] = (
                batch_params[i],
                batch_sq_avg[i],
            )
    return FactorizationMachine(bias, parameters)


def fit_factorization_machine(
    rows: SparseRows,
    labels: np.ndarray,
    penalties: np.ndarray,
    rank: int,
    seed: int,
    prior_weights: np.ndarray | float = 0.0,
) -> FactorizationMachine:
    """Minimise the summed log loss plus a per-feature L1 penalty that shrinks each weight towards its prior.

    Training runs in two phases of equal, fixed length. The first uses all features and warms up the penalty gradually,
    because factors at zero have no gradient and would stay there. The second fine-tunes the remaining nonzero features.
    Unless both classes are present, the model predicts only the smoothed base rate, which is low for empty input.
    """
    rng = np.random.default_rng(seed)
    class_counts = np.bincount(labels, minlength=2)
    parameters = np.zeros((1 + rank, len(penalties)), np.float32)
    model = FactorizationMachine(
        float(np.log((class_counts[1] + 0.1) / (class_counts[0] + 0.9))), parameters
    )
    if not class_counts.all():
        return model
    parameters[0] = prior_weights
    parameters[1:] = _INIT_SCALE * rng.standard_normal(
        (rank, len(penalties)), np.float32
    )
    prior_weights = parameters[0].copy()
    penalties = penalties.astype(np.float32)
    progress = [step / _NUM_STEPS for step in range(1, _NUM_STEPS + 1)]

    warmup_schedule = (
        (_LEARNING_RATE, min(1, 2 * completed)) for completed in progress
    )
    model = _run_rmsprop(
        model,
        _make_batches(rows, labels, rng),
        penalties,
        prior_weights,
        warmup_schedule,
    )
    is_active = parameters.any(axis=0)
    decay_schedule = (
        (_LEARNING_RATE * remaining, 1) for remaining in reversed(progress)
    )
    batches = _make_batches(rows.only(is_active), labels, rng)
    fine_tuned = _run_rmsprop(
        model.only(is_active),
        batches,
        penalties[is_active],
        prior_weights[is_active],
        decay_schedule,
    )
    parameters[:, is_active] = fine_tuned.parameters
    return FactorizationMachine(fine_tuned.bias, parameters)
