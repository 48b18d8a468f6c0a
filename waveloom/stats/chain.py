"""Executor-side multiple imputation logic, applied to one record batch at a time.

This module is serialized with the tasks that use it, so it must not import anything else from the package.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PASSTHROUGH_COLUMNS = ["hhidpn", "wave"]
_SCORES = np.linspace(-7.5, 7.5, 1501)
_PROBABILITIES = np.array([NormalDist().cdf(score) for score in _SCORES])
_RIDGE = 1.0

# Design matrix rows per block, sized to stay in the CPU cache during weighting and multiplication.
_BLOCK_ROWS = 512


def _derive_salt(*key: int) -> np.ndarray:
    return np.random.SeedSequence([len(key), *key]).generate_state(1, np.uint64)


def _draw_uniform(hashes: np.ndarray, salt: np.ndarray) -> np.ndarray:
    """Draw one uniform (0, 1) value per hash using the SplitMix64 mixer. Different salts give independent draws."""
    mixed = hashes.view(np.uint64) + salt
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ mixed >> np.uint64(shift)) * np.uint64(factor)
    return ((mixed >> np.uint64(12)) + 0.5) / 2.0**52


def _normal_scores(probabilities: np.ndarray) -> np.ndarray:
    # Interpolation is faster on nearly sorted input, and a one-byte key sorts in a single pass.
    order = (probabilities * 255).astype(np.uint8).argsort(kind="stable")
    scores = np.empty_like(probabilities)
    scores[order] = np.interp(probabilities[order], _PROBABILITIES, _SCORES)
    return scores


@dataclass(frozen=True)
class VariableScale:
    """The encoding of a variable in the imputation models.

    ``levels`` holds category indices, or observed numeric values in ascending order. For numeric variables,
    ``below`` holds the fraction of observations below each level, followed by 1.
    """

    levels: np.ndarray
    below: np.ndarray | None = None

    @property
    def is_categorical(self) -> bool:
        return self.below is None

    @property
    def width(self) -> int:
        """The number of columns in an encoded value."""
        return len(self.levels) if self.is_categorical else 1

    def ranks(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the fractions of observations below and at the level nearest to each value."""
        level_idx = np.searchsorted((self.levels[1:] + self.levels[:-1]) / 2, values)
        return self.below[level_idx], np.diff(self.below)[level_idx]

    def encode(self, values: np.ndarray) -> np.ndarray:
        """One-hot encode categories, or convert numeric values to midrank normal scores. Missing values become zero."""
        if self.is_categorical:
            return (values[:, None] == self.levels).astype(float)
        below, tied = self.ranks(values)
        return np.where(np.isnan(values), 0.0, _normal_scores(below + 0.5 * tied))[
            :, None
        ]

    def draw(
        self, predicted: np.ndarray, residual_std: float, noise: np.ndarray
    ) -> np.ndarray:
        """Sample encoded values from a model's predictive distribution, given uniform ``noise``."""
        if self.is_categorical:
            cumulative = predicted.clip(min=1e-6).cumsum(axis=1)
            return np.eye(self.width)[
                (cumulative < noise[:, None] * cumulative[:, -1:]).sum(axis=1)
            ]
        return predicted + residual_std * _normal_scores(noise)[:, None]

    def decode(self, draws: np.ndarray) -> np.ndarray:
        """Map the output of :meth:`draw` back to category indices or numeric values."""
        if self.is_categorical:
            return self.levels[draws.argmax(axis=1)]
        return self.levels[
            np.searchsorted(
                self.below[1:-1], np.interp(draws[:, 0], _SCORES, _PROBABILITIES)
            )
        ]

    def fit(self, products: np.ndarray) -> tuple[np.ndarray, float]:
        """Return ridge coefficients and the residual standard deviation from a cross-product matrix.

        The intercept must come first in ``products``, and this variable's columns last.
        """
        n_features = len(products) - self.width
        inverse = np.linalg.inv(
            products[:n_features, :n_features] + _RIDGE * np.eye(n_features)
        )
        coefs = inverse @ products[:n_features, n_features:]
        residual_ss = products[-1, -1] - coefs[:, -1] @ products[:n_features, -1]
        residual_dof = products[0, 0] - (n_features - _RIDGE * np.trace(inverse))
        return coefs, float(
            np.sqrt((max(residual_ss, 0) + 1) / (max(residual_dof, 0) + 1))
        )


@dataclass(frozen=True)
class Variable:
    """A variable to impute. ``waves`` lists the waves with any response; ``categories`` is empty if it is numeric."""

    name: str
    waves: Sequence[int]
    categories: Sequence[str]
    scale: VariableScale

    @property
    def columns(self) -> list[str]:
        """The column names for the response, the nearby-wave response and the survey participation flag."""
        return [self.name, f"_nearby_{self.name}", f"_took_part_{self.name}"]

    def coded(self, values: pa.Array) -> np.ndarray:
        """Return numeric values or category indices as a NumPy array, with NaN for missing values."""
        if self.categories:
            values = pc.index_in(values, pa.array(self.categories, values.type)).cast(
                pa.float64()
            )
        return values.to_numpy(zero_copy_only=False)


class _VariableBatch:
    """One variable's data in a batch. ``known`` indexes the training rows and ``gaps`` the rows to impute."""

    def __init__(self, variable: Variable, rows: Mapping[str, pa.Array]) -> None:
        responses, nearby, participated = (rows[name] for name in variable.columns)
        self.scale = variable.scale
        self.values = variable.coded(responses)
        self._nearby = variable.coded(nearby)
        is_null = np.asarray(responses.is_null())
        is_missing = np.isnan(self.values)
        self.is_withheld = (
            is_null
            & np.asarray(participated)
            & np.isin(np.asarray(rows["wave"]), variable.waves)
        )
        self.is_asked = ~is_null | self.is_withheld
        self.known, self.gaps = np.flatnonzero(~is_missing), np.flatnonzero(
            is_missing & self.is_asked
        )

    def hints(self, indices: np.ndarray) -> np.ndarray:
        """Return the nearby-wave features for the given rows: the encoded response and a missing indicator."""
        nearby = self._nearby[indices]
        return np.column_stack([self.scale.encode(nearby), np.isnan(nearby)])


@dataclass(frozen=True)
class ImputationChain:
    """The models fitted in each sweep so far, keyed by imputation and variable.

    Input rows have ``wave``, ``_row_hash``, ``_household_hash`` and the :attr:`packed` arrays. Each model uses the
    shared features, its variable's nearby-wave features, and the other variables in the *state*, the matrix of all
    encoded values. Only the state varies across imputations and sweeps, so the rest is computed once per batch.
    """

    variables: Sequence[Variable]
    imputations: int
    sweeps: tuple[Mapping[tuple[int, int], tuple[np.ndarray, float]], ...] = ()

    @cached_property
    def packed(self) -> dict[str, list[str]]:
        """The :attr:`Variable.columns` in one array per type, as each column sent to Python adds per-row overhead."""
        arrays = defaultdict(list)
        for variable in self.variables:
            *response_cols, participation_col = variable.columns
            arrays["_texts" if variable.categories else "_amounts"] += response_cols
            arrays["_took_part"].append(participation_col)
        return dict(arrays)

    @cached_property
    def _spans(self) -> list[slice]:
        """Each variable's column slice in the state matrix."""
        bounds = accumulate(
            (variable.scale.width for variable in self.variables), initial=0
        )
        return [slice(start, end) for start, end in pairwise(bounds)]

    @cached_property
    def _salts(self) -> dict[tuple[int, ...], np.ndarray]:
        """Salts keyed by imputation for bootstrap weights, plus variable for tie-breaking, plus sweep for draws."""
        shape = self.imputations, len(self.variables), len(self.sweeps)
        return {
            key: _derive_salt(*key)
            for ndim in (1, 2, 3)
            for key in np.ndindex(shape[:ndim])
        }

    @cached_property
    def _steps(
        self,
    ) -> dict[tuple[int, int, int], tuple[np.ndarray, np.ndarray, float]]:
        """Static-feature coefficients, state coefficients and residual SD, keyed by imputation, variable and sweep."""
        steps = {}
        for sweep, models in enumerate(self.sweeps):
            for (imputation, i), (coefs, residual_std) in models.items():
                width = self.variables[i].scale.width
                static_coefs, other_coefs = np.split(
                    coefs, [len(coefs) - self._spans[-1].stop + width]
                )
                state_coefs = np.insert(
                    other_coefs, [self._spans[i].start] * width, 0, axis=0
                )
                steps[imputation, i, sweep] = static_coefs, state_coefs, residual_std
        return steps

    def _read(self, rows: pa.RecordBatch) -> tuple[list[_VariableBatch], np.ndarray]:
        """Unpack a batch into per-variable data and shared features: intercept, wave dummies and ``is_asked`` flags."""
        columns = {"wave": rows["wave"]}
        for array_col, names in self.packed.items():
            values, starts = rows[array_col].flatten(), np.arange(len(rows)) * len(
                names
            )
            columns |= {
                name: values.take(starts + offset) for offset, name in enumerate(names)
            }
        cells = [_VariableBatch(variable, columns) for variable in self.variables]
        waves = sorted({wave for variable in self.variables for wave in variable.waves})
        wave_dummies = np.asarray(rows["wave"])[:, None] == waves
        return cells, np.column_stack(
            [np.ones(len(rows), bool), wave_dummies, *(var.is_asked for var in cells)]
        )

    def _replay(
        self, cells: Sequence[_VariableBatch], shared: np.ndarray, hashes: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Replay the fitted sweeps and yield each imputation's state. The array is overwritten between yields."""
        state = np.zeros((len(hashes), sum(var.scale.width for var in cells)))
        ranks = {}
        for i, (var, span) in enumerate(zip(cells, self._spans)):
            if var.scale.is_categorical:
                state[var.known, span] = var.scale.encode(var.values[var.known])
            else:
                ranks[i] = var.scale.ranks(var.values[var.known])
        static_features = [
            np.hstack([shared[var.gaps], var.hints(var.gaps)]) for var in cells
        ]
        for imputation in range(self.imputations):
            for i, (var, span) in enumerate(zip(cells, self._spans)):
                state[var.gaps, span] = 0
                if i in ranks:
                    # Break ties randomly within each value's rank range.
                    (below, tied), noise = ranks[i], _draw_uniform(
                        hashes[var.known], self._salts[imputation, i]
                    )
                    state[var.known, span.start] = _normal_scores(below + noise * tied)
            for sweep in range(len(self.sweeps)):
                for i, (var, span) in enumerate(zip(cells, self._spans)):
                    static_coefs, state_coefs, residual_std = self._steps[
                        imputation, i, sweep
                    ]
                    predicted = (
                        static_features[i] @ static_coefs
                        + state.take(var.gaps, axis=0) @ state_coefs
                    )
                    noise = _draw_uniform(
                        hashes[var.gaps], self._salts[imputation, i, sweep]
                    )
                    state[var.gaps, span] = var.scale.draw(
                        predicted, residual_std, noise
                    )
            yield state

    def _own_last(self, number: int, products: np.ndarray) -> np.ndarray:
        """Reorder a cross-product matrix that ends with the state columns so that variable ``number`` comes last."""
        columns = np.arange(len(products))
        target_cols = columns[-self._spans[-1].stop :][self._spans[number]]
        order = np.append(np.delete(columns, target_cols), target_cols)
        return products[np.ix_(order, order)]

    def cross_products(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Sum each model's weighted cross-products over the rows of a partition where its target is observed."""
        sums: dict[tuple[int, int], np.ndarray] = {}
        for rows in batches:
            cells, shared = self._read(rows)
            static_features = [
                (shared[var.known], var.hints(var.known)) for var in cells
            ]
            for imputation, state in enumerate(
                self._replay(cells, shared, rows["_row_hash"].to_numpy())
            ):
                bootstrap_weights = -np.log(
                    _draw_uniform(
                        rows["_household_hash"].to_numpy(), self._salts[(imputation,)]
                    )
                )
                sqrt_weights = np.sqrt(bootstrap_weights)
                for i, var in enumerate(cells):
                    for start in range(0, len(var.known), _BLOCK_ROWS):
                        block = slice(start, start + _BLOCK_ROWS)
                        indices = var.known[block]
                        design = np.hstack(
                            [
                                *(part[block] for part in static_features[i]),
                                state.take(indices, axis=0),
                            ]
                        )
                        design *= sqrt_weights[indices, None]
                        sums[imputation, i] = (
                            sums.get((imputation, i), 0) + design.T @ design
                        )
        if sums:
            imputations, variable_indices = zip(*sums)
            products = [
                self._own_last(i, total).ravel() for (_, i), total in sums.items()
            ]
            yield pa.record_batch(
                {
                    "imputation": imputations,
                    "number": variable_indices,
                    "products": products,
                }
            )

    def _imputed_names(self, cells: Sequence[_VariableBatch], count: int) -> pa.Array:
        """Return the comma-separated names of the imputed variables for each of ``count`` rows."""
        is_imputed = (
            np.array([var.is_withheld for var in cells], bool)
            .reshape(len(cells), count)
            .T
        )
        names = pa.array(
            [variable.name for variable in self.variables], pa.string()
        ).take(is_imputed.nonzero()[1])
        offsets = pa.array(np.append(0, is_imputed.sum(axis=1).cumsum()), pa.int32())
        return pc.binary_join(pa.ListArray.from_arrays(offsets, names), ",")

    def completed_rows(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each row once per ``imputation``, with the observed or imputed value of variable n in ``drawn_n``.

        :data:`PASSTHROUGH_COLUMNS` are copied unchanged, and ``imputed`` lists the variables that were imputed.
        """
        for rows in batches:
            cells, shared = self._read(rows)
            base_columns = {name: rows[name] for name in PASSTHROUGH_COLUMNS}
            base_columns["imputed"] = self._imputed_names(cells, len(rows))
            for imputation, state in enumerate(
                self._replay(cells, shared, rows["_row_hash"].to_numpy()), start=1
            ):
                columns = {
                    **base_columns,
                    "imputation": np.full(len(rows), imputation, np.int32),
                }
                for i, (var, span) in enumerate(zip(cells, self._spans)):
                    values = var.values.copy()
                    if self.sweeps:
                        values[var.gaps] = var.scale.decode(state[var.gaps, span])
                    completed = pa.array(values, from_pandas=True)
                    columns[f"drawn_{i}"] = (
                        completed.cast(pa.int32())
                        if var.scale.is_categorical
                        else completed
                    )
                yield pa.record_batch(columns)
