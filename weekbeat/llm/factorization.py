"""A factorization machine for binary classification on sparse features (Rendle, 2010).

Each feature has a linear weight and a latent factor vector. Pairwise interactions are the dot
products of these vectors, and are summed in time linear in a row's number of nonzero features.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from typing import BinaryIO, Self

import numpy as np

from weekbeat.llm import arrays

NUM_FACTORS = 8
ENTRY_DTYPE = np.dtype([("feature", "<i4"), ("value", "<f4")])

_TRAINING_STEPS = 800
_BATCH_ROWS = 512
_MIN_BATCHES = 32
_FEATURES_PER_CHUNK = 2**14
_WEIGHT_LEARNING_RATE = 0.5
_FACTOR_LEARNING_RATE = 0.1
# Penalties are relative to the summed log loss: a feature or pair must explain more than 1-2 rows.
_WEIGHT_L1 = 0.75
_FACTOR_L2 = 3.0
# With L2 alone, tiny factors on a row's many rare features could overfit its label at little cost.
_FACTOR_GROUP_LASSO = 6.0
# Frequent features get larger gradients by chance, so lasso penalties grow with the sum of squares.
_LASSO_GROWTH = 0.04
# Label-correlated features get a lower group lasso penalty, halved at this score statistic.
_HALVING_EVIDENCE = 5


@dataclass(frozen=True)
class SparseRows:
    """Sparse rows in CSR format: row ``offsets``, column indices (``features``) and ``values``."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def take(self, indices: np.ndarray) -> Self:
        """Return the rows at the given indices."""
        offsets = arrays.lengths_to_offsets(
            self.offsets[indices + 1] - self.offsets[indices]
        )
        shifts = np.repeat(self.offsets[indices] - offsets[:-1], np.diff(offsets))
        entries = shifts + np.arange(offsets[-1])
        return type(self)(
            offsets, self.features[entries].astype(np.intp), self.values[entries]
        )

    def only(self, feature_mask: np.ndarray) -> Self:
        """Return the same rows with only the features selected by ``feature_mask``."""
        selected = np.flatnonzero(feature_mask[self.features])
        offsets = np.searchsorted(selected, self.offsets)
        return type(self)(offsets, self.features[selected], self.values[selected])

    def renumbered(self) -> tuple[np.ndarray, Self]:
        """Return the active feature ids and the rows reindexed to positions in that array."""
        seen = np.zeros(self.features.max(initial=0) + 1, bool)
        seen[self.features] = True
        active_features = np.flatnonzero(seen)
        index_map = np.empty(len(seen), np.intp)
        index_map[active_features] = np.arange(len(active_features))
        return active_features, type(self)(
            self.offsets, index_map[self.features], self.values
        )

    def sum(self, entry_values: np.ndarray) -> np.ndarray:
        """Compute row sums, given one value per stored entry."""
        totals = np.zeros(len(self))
        is_nonempty = np.diff(self.offsets) > 0
        totals[is_nonempty] = np.add.reduceat(
            entry_values, self.offsets[:-1][is_nonempty]
        )
        return totals


@dataclass(frozen=True)
class SpilledRows:
    """Sparse rows spilled as ``ENTRY_DTYPE`` records, with ``starts`` and ``sizes`` in bytes."""

    file: BinaryIO
    starts: np.ndarray
    sizes: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def take(self, indices: np.ndarray) -> SparseRows:
        """Read only the rows at the given indices from the file."""
        data = bytearray()
        for start, size in zip(
            self.starts[indices].tolist(), self.sizes[indices].tolist()
        ):
            self.file.seek(start)
            data += self.file.read(size)
        entries = np.frombuffer(data, ENTRY_DTYPE)
        offsets = arrays.lengths_to_offsets(self.sizes[indices] // ENTRY_DTYPE.itemsize)
        return SparseRows(
            offsets, entries["feature"].astype(np.intp), entries["value"].copy()
        )


Rows = SparseRows | SpilledRows


@dataclass(frozen=True)
class FactorizationMachine:
    """A model with a global ``bias``, linear ``weights`` and one ``factors`` column per feature."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: Rows,
        labels: np.ndarray,
        sample_weights: np.ndarray,
        num_features: int,
        num_factors: int = NUM_FACTORS,
    ) -> Self:
        """Fit the model by minimising the regularised log loss. Training is deterministic.

        Uses FTRL-Proximal (McMahan et al., 2013). Each step updates only the features in its
        minibatch. Weights and factor vectors are exactly zero while below their penalty threshold,
        and become nonzero once they exceed it. Rows are loaded one batch at a time.
        """
        rng = np.random.default_rng(0)
        base_rate = (sample_weights @ labels + 0.5) / (sample_weights.sum() + 2)
        weight_lasso, factor_lasso = _lasso_penalties(
            rows, labels, sample_weights, base_rate, num_features
        )
        initial_factors = rng.standard_normal((num_features, num_factors), np.float32)
        initial_factors *= _factor_init_scales(rows, num_features)[:, None]
        bias_opt = _FtrlOptimizer(
            np.log([[base_rate / (1 - base_rate)]]),
            np.zeros(1),
            0,
            _WEIGHT_LEARNING_RATE,
        )
        weight_opt = _FtrlOptimizer(
            np.zeros((num_features, 1)), weight_lasso, 0, _WEIGHT_LEARNING_RATE
        )
        factor_opt = _FtrlOptimizer(
            initial_factors, factor_lasso, _FACTOR_L2, _FACTOR_LEARNING_RATE
        )
        epochs = 0.0
        for batch in islice(_iter_minibatches(len(rows), rng), _TRAINING_STEPS):
            active_ids, batch_rows = rows.take(batch).renumbered()
            param_groups = [
                (bias_opt, np.zeros(1, np.intp)),
                (weight_opt, active_ids),
                (factor_opt, active_ids),
            ]
            params = [opt.values(indices, epochs) for opt, indices in param_groups]
            model = cls(params[0][0], params[1][:, 0], params[2].T.copy())
            gradients = model._gradients(
                batch_rows, labels[batch], sample_weights[batch]
            )
            for (opt, indices), values, gradient in zip(
                param_groups, params, gradients
            ):
                opt.learn(indices, values, gradient)
            epochs += len(batch) / len(rows)
        final_params = [
            opt.finish(epochs) for opt in (bias_opt, weight_opt, factor_opt)
        ]
        return cls(final_params[0][0], final_params[1][:, 0], final_params[2].T)

    def without_zeros(self) -> tuple[np.ndarray, Self]:
        """Prune all-zero features; return the remaining feature ids and the equivalent model."""
        nonzero_ids = np.flatnonzero((self.weights != 0) | self.factors.any(axis=0))
        params = (self.bias, self.weights[nonzero_ids], self.factors[:, nonzero_ids])
        return nonzero_ids, type(self)(
            *(np.ascontiguousarray(param, float) for param in params)
        )

    def predict(self, rows: SparseRows) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        return self._forward(rows)[0]

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the predicted probabilities and each factor's weighted sum per row."""
        squared_norms = np.einsum("kf,kf->f", self.factors, self.factors)
        active = rows.only(squared_norms > 0)
        factor_sums = [
            active.sum(factor[active.features] * active.values)
            for factor in self.factors
        ]
        self_interactions = active.sum(
            squared_norms[active.features] * active.values**2
        )
        linear_term = rows.sum(self.weights[rows.features] * rows.values)
        log_odds = (
            self.bias
            + linear_term
            + (sum(total**2 for total in factor_sums) - self_interactions) / 2
        )
        return (1 + np.tanh(log_odds / 2)) / 2, factor_sums

    def _gradients(
        self, rows: SparseRows, labels: np.ndarray, sample_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return log loss gradients for the bias, weights and factors, with one row per feature."""
        probabilities, factor_sums = self._forward(rows)
        errors = sample_weights * (probabilities - labels)
        lengths = np.diff(rows.offsets)

        def sum_by_feature(
            row_terms: np.ndarray, values: np.ndarray = rows.values
        ) -> np.ndarray:
            return np.bincount(
                rows.features, row_terms.repeat(lengths) * values, len(self.weights)
            )

        factor_grads = np.zeros(self.factors.T.shape, np.float32)
        if self.factors.any():
            factor_grads = np.array(
                [sum_by_feature(errors * total) for total in factor_sums], np.float32
            ).T.copy()
            factor_grads -= (
                sum_by_feature(errors, rows.values**2).astype(np.float32)[:, None]
                * self.factors.T
            )
        return np.array([[errors.sum()]]), sum_by_feature(errors)[:, None], factor_grads


class _FtrlOptimizer:
    """FTRL-Proximal optimizer that derives parameters lazily from per-feature accumulators.

    To avoid copies, ``start`` is overwritten with the accumulators and then the final parameters.
    """

    def __init__(
        self, start: np.ndarray, lasso: np.ndarray, ridge: float, rate: float
    ) -> None:
        self._pulls = np.divide(start, rate, out=start)
        self._rate = rate
        self._roots = np.ones(len(start), start.dtype)
        self._lasso = lasso.astype(start.dtype, copy=False)
        self._ridge = ridge

    def __len__(self) -> int:
        return len(self._roots)

    def values(self, features: np.ndarray, epochs: float) -> np.ndarray:
        """Return the parameters for ``features``, with penalties scaled by elapsed ``epochs``."""
        params = self._pulls.take(features, axis=0)
        norms = np.sqrt(np.einsum("fk,fk->f", params, params))
        shrunk_norms = np.maximum(norms - epochs * self._lasso[features], 0)
        denominator = self._roots[features] / self._rate + epochs * self._ridge
        params *= (shrunk_norms / (np.maximum(norms, 1e-12) * denominator))[:, None]
        return params

    def learn(
        self, features: np.ndarray, values: np.ndarray, gradient: np.ndarray
    ) -> None:
        """Accumulate the ``gradient`` evaluated at ``values``; ``features`` must be distinct."""
        if not gradient.any():
            return
        old_norms = self._roots[features]
        new_norms = np.sqrt(old_norms**2 + np.einsum("fk,fk->f", gradient, gradient))
        accumulators = self._pulls.take(features, axis=0) - gradient
        accumulators += ((new_norms - old_norms) / self._rate)[:, None] * values
        self._pulls[features], self._roots[features] = accumulators, new_norms

    def finish(self, epochs: float) -> np.ndarray:
        """Compute all final parameters in place; the optimizer cannot be used afterwards."""
        for chunk_start in range(0, len(self), _FEATURES_PER_CHUNK):
            features = np.arange(
                chunk_start, min(chunk_start + _FEATURES_PER_CHUNK, len(self))
            )
            self._pulls[features] = self.values(features, epochs)
        return self._pulls


def _iter_minibatches(num_rows: int, rng: np.random.Generator) -> Iterator[np.ndarray]:
    """Yield minibatches of row indices indefinitely, reshuffling every epoch."""
    num_batches = min(num_rows, max(_MIN_BATCHES, -(-num_rows // _BATCH_ROWS)))
    while num_rows:
        yield from np.array_split(rng.permutation(num_rows), num_batches)


def _factor_init_scales(rows: Rows, num_features: int) -> np.ndarray:
    """Return the scale of each feature's initial factors.

    Interaction gradients grow with the factors, and features in short rows tolerate larger scales.
    """
    counts, sum_squares = np.zeros((2, num_features))
    for batch in np.array_split(np.arange(len(rows)), len(rows) // _BATCH_ROWS + 1):
        chunk = rows.take(batch)
        np.add.at(counts, chunk.features, 1.0)
        np.add.at(
            sum_squares,
            chunk.features,
            chunk.sum(chunk.values**2).repeat(np.diff(chunk.offsets)),
        )
    return np.maximum(np.sqrt(counts / (counts + sum_squares + 1)), 0.05)


def _lasso_penalties(
    rows: Rows,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    base_rate: float,
    num_features: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-feature L1 penalties for the weights and group lasso penalties for the factors."""
    errors = sample_weights * (labels - base_rate)
    # Use the larger of expected and observed squared error so a few outliers can't inflate scores.
    row_variances = np.maximum(
        sample_weights**2 * base_rate * (1 - base_rate), errors**2
    )
    sum_squares, gradients, variances = np.zeros((3, num_features))
    for batch in np.array_split(np.arange(len(rows)), len(rows) // _BATCH_ROWS + 1):
        chunk = rows.take(batch)
        row_indices = batch[arrays.segment_ids(chunk.offsets)]
        np.add.at(
            sum_squares, chunk.features, sample_weights[row_indices] * chunk.values**2
        )
        np.add.at(gradients, chunk.features, errors[row_indices] * chunk.values)
        np.add.at(
            variances, chunk.features, row_variances[row_indices] * chunk.values**2
        )
    frequency_scale = np.sqrt(1 + _LASSO_GROWTH * sum_squares)
    score_statistic = gradients**2 / np.maximum(variances, 1e-12)
    penalty_divisor = 1 + (score_statistic / _HALVING_EVIDENCE) ** 2
    return (
        _WEIGHT_L1 * frequency_scale,
        _FACTOR_GROUP_LASSO * frequency_scale / penalty_divisor,
    )
