"""Design matrix and Hessian for logistic regression, using memory linear in the number of categories.

The intercept, numeric features and each input's most frequent categories form a small dense core. All other categories
are indices into a sparse tail, and each adds one diagonal entry plus one entry per core feature to the Hessian.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mainstay.models.encoding import INTERCEPT, FittedEncoding, group_by_input
from mainstay.schemas import TARGET

CORE_CATEGORIES = 24
MAX_REFINEMENTS = 50


class DesignLayout:
    """Orders an encoding's `features` into a dense core and a sparse tail, and converts record batches to arrays."""

    def __init__(self, encoding: FittedEncoding):
        common_names = {
            f"{name}={value}"
            for name, counts in encoding.categories.items()
            for value in sorted(counts, key=lambda value: (-counts[value], value))[
                :CORE_CATEGORIES
            ]
        }
        categorical = [
            feature
            for feature in encoding.features
            if feature.feature_kind == "category"
        ]
        self._scaled = [
            feature
            for feature in encoding.features
            if feature.feature_kind != "category"
        ]
        self._common = [
            feature for feature in categorical if feature.feature_name in common_names
        ]
        self._rare = group_by_input(
            feature
            for feature in categorical
            if feature.feature_name not in common_names
        )
        self.core_size = 1 + len(self._scaled) + len(self._common)
        tail_features = [
            feature
            for rare_features in self._rare.values()
            for feature in rare_features
        ]
        self.features = [INTERCEPT, *self._scaled, *self._common, *tail_features]
        self.tail_size = len(tail_features)

    def arrays(self, batch: pa.RecordBatch) -> list[np.ndarray]:
        """Return the scaled features, uint8 indicators for common categories, each input's tail slot, and the labels.

        Slots are 1-based indices into the tail; 0 is reserved for rows whose category is in the core.
        """
        scaled, one_hot = (
            np.array(
                [feature.encode(batch[feature.source_feature]) for feature in features]
            ).reshape(-1, len(batch))
            for features in (self._scaled, self._common)
        )
        slots = np.zeros((len(self._rare), len(batch)), np.int32)
        offset = 1
        for index, (name, rare) in enumerate(self._rare.items()):
            levels = pa.array([feature.category for feature in rare], batch[name].type)
            slots[index] = pc.add(
                pc.index_in(batch[name].fill_null(rare[0].fill_text), levels), offset
            ).fill_null(0)
            offset += len(rare)
        return [
            scaled,
            one_hot.astype(np.uint8),
            slots,
            batch[TARGET].to_numpy().astype(np.uint8),
        ]


@dataclass(frozen=True)
class LossSums:
    """Computes a block's loss, gradient and Hessian sums on the executors, at the given coefficients."""

    coefficients: np.ndarray
    core_size: int
    class_weights: np.ndarray

    def _rows(
        self,
        scaled: np.ndarray,
        one_hot: np.ndarray,
        slots: np.ndarray,
        label: np.ndarray,
    ) -> tuple:
        core = np.vstack([np.ones(len(label)), scaled, one_hot])
        core_coefs, tail_coefs = np.split(self.coefficients, [self.core_size])
        log_odds = core_coefs @ core + np.append(0, tail_coefs)[slots].sum(axis=0)
        weight = self.class_weights[label]
        softplus = np.logaddexp(0, log_odds)
        prob = np.exp(log_odds - softplus)
        return (
            core,
            weight @ (softplus - label * log_odds),
            weight * (prob - label),
            weight * prob * (1 - prob),
        )

    def _per_slot(self, slots: np.ndarray, values: np.ndarray) -> np.ndarray:
        num_slots = len(self.coefficients) - self.core_size + 1
        return np.bincount(
            slots.ravel(), np.broadcast_to(values, slots.shape).ravel(), num_slots
        )[1:]

    def __call__(self, *block: np.ndarray) -> np.ndarray:
        """Return the weighted log loss, count of rows with multiple tail slots, gradient and `BlockHessian` parts."""
        (core, loss, residual, curvature), slots = self._rows(*block), block[2]
        weighted = core * curvature
        tail_counts = (slots > 0).sum(axis=0)
        gradient = [core @ residual, self._per_slot(slots, residual)]
        slot_sums = [
            self._per_slot(slots, values)
            for values in (curvature * tail_counts, *weighted)
        ]
        return np.concatenate(
            [
                [loss, (tail_counts > 1).sum()],
                *gradient,
                (weighted @ core.T).ravel(),
                *slot_sums,
            ]
        )

    def excess(self, direction: np.ndarray, *block: np.ndarray) -> np.ndarray:
        """Return the difference between the diagonal bound and the exact tail Hessian, multiplied by `direction`."""
        curvature, slots = self._rows(*block)[3], block[2]
        components = np.append(0, direction)[slots]
        return self._per_slot(
            slots,
            curvature * ((slots > 0).sum(axis=0) * components - components.sum(axis=0)),
        )


@dataclass(frozen=True)
class BlockHessian:
    """A Hessian with a diagonal tail block. It is exact unless a row has rare categories in multiple inputs.

    In that case the diagonal is an upper bound, and `excess` scans the data to compute the error along a direction.
    """

    core: np.ndarray
    cross: np.ndarray
    diagonal: np.ndarray
    excess: Callable[[np.ndarray], np.ndarray] | None

    def _divide(self, rhs: np.ndarray) -> np.ndarray:
        """Solve the block system using the Schur complement of the diagonal tail."""
        (core_rhs, tail_rhs), scaled_cross = (
            np.split(rhs, [len(self.core)]),
            self.cross / self.diagonal,
        )
        core_solution = np.linalg.solve(
            self.core - scaled_cross @ self.cross.T, core_rhs - scaled_cross @ tail_rhs
        )
        return np.append(
            core_solution, (tail_rhs - core_solution @ self.cross) / self.diagonal
        )

    def _times(self, vector: np.ndarray) -> np.ndarray:
        core_vector, tail_vector = np.split(vector, [len(self.core)])
        tail_product = (
            core_vector @ self.cross
            + self.diagonal * tail_vector
            - self.excess(tail_vector)
        )
        return np.append(
            self.core @ core_vector + self.cross @ tail_vector, tail_product
        )

    def solve(self, gradient: np.ndarray) -> np.ndarray:
        """Solve for the Newton step: directly if exact, otherwise by conjugate gradient preconditioned by the bound."""
        direction = self._divide(gradient)
        if self.excess is None:
            return direction
        step = np.zeros_like(gradient)
        residual = gradient
        norm_sq = gradient @ direction
        tolerance = 1e-6 * norm_sq
        for _ in range(MAX_REFINEMENTS):
            if norm_sq <= tolerance:
                break
            hessian_product = self._times(direction)
            step_size = norm_sq / (direction @ hessian_product)
            step = step + step_size * direction
            residual = residual - step_size * hessian_product
            preconditioned_residual = self._divide(residual)
            prev_norm_sq = norm_sq
            norm_sq = residual @ preconditioned_residual
            direction = preconditioned_residual + norm_sq / prev_norm_sq * direction
        return step
