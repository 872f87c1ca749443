"""Exact Shapley values of a forest, unknown features following the training cover (Lundberg et al., 2020).

The game is a sum over leaves, and a leaf's part depends only on the side of a few thresholds on which a row
lies. So the values are tabulated for every such pattern, for several leaves at once, and rows look them up.
A path with too many patterns for a table is worked out for the rows themselves.
"""

from collections.abc import Callable, Iterator, Mapping
from functools import lru_cache
from typing import NamedTuple

import numpy as np

from fairlot.models.forest import PathCondition, Forest

# Adjacent leaves share a lookup table as long as they have at most this many distinct thresholds in total.
_MAX_SHARED_THRESHOLDS = 8
MAX_TABULATED_THRESHOLDS = 12
# Up to this total size, tables are built once and serialized with the tasks; above it they are rebuilt lazily per batch.
MAX_CACHE_BYTES = 64 << 20


class _ContributionTable(NamedTuple):
    """Lookup table of contributions by feature and bitmask; the first threshold is the most significant bit."""

    thresholds: list[tuple[int, float]]
    contributions: dict[int, np.ndarray]


class Explainer:
    """Decomposes a forest's predictions into per-feature contributions."""

    def __init__(self, forest: Forest):
        self._forest = forest
        self._long_paths = [
            leaf
            for leaf in forest.paths()
            if len(_get_path_thresholds(leaf[1])) > MAX_TABULATED_THRESHOLDS
        ]
        self._kept: list[_ContributionTable] | None = []
        n_bytes = 0
        for table in _build_tables(forest):
            n_bytes += sum(values.nbytes for values in table.contributions.values())
            if n_bytes > MAX_CACHE_BYTES:
                self._kept = None
                break
            self._kept.append(table)

    def contributions(self, rows: np.ndarray) -> np.ndarray:
        """Return Shapley values with the same shape as ``rows``. NaN in the input represents null.

        Each output row sums to the prediction minus the expected value.
        """
        columns = np.ascontiguousarray(rows.T)
        result = np.zeros_like(columns)

        @lru_cache(maxsize=4096)
        def is_below(feature: int, threshold: float) -> np.ndarray:
            return (columns[feature] < threshold).view(np.uint8)

        for table in _build_tables(self._forest) if self._kept is None else self._kept:
            bitmasks = np.zeros(
                len(rows), np.min_scalar_type(2 ** len(table.thresholds) - 1)
            )
            for threshold in table.thresholds:
                bitmasks += bitmasks
                bitmasks += is_below(*threshold)
            bitmasks = bitmasks.astype(np.intp)
            for feature, values in table.contributions.items():
                result[feature] += values.take(bitmasks)
        get_quadrature = lru_cache(np.polynomial.legendre.leggauss)
        for value, path in self._long_paths:
            below_flags = {
                threshold: is_below(*threshold)
                for threshold in _get_path_thresholds(path)
            }
            result[list(path)] += _leaf_contributions(
                value, path, below_flags, get_quadrature
            )
        return result.T


def _get_path_thresholds(path: dict[int, PathCondition]) -> set[tuple[int, float]]:
    return {
        (feature, bound)
        for feature, (*bounds, _) in path.items()
        for bound in bounds
        if abs(bound) < np.inf
    }


def _build_tables(forest: Forest) -> Iterator[_ContributionTable]:
    get_quadrature = lru_cache(np.polynomial.legendre.leggauss)
    leaves, thresholds = [], set()
    for value, path in forest.paths():
        path_thresholds = _get_path_thresholds(path)
        if len(path_thresholds) > MAX_TABULATED_THRESHOLDS:
            continue
        if len(thresholds | path_thresholds) > max(
            _MAX_SHARED_THRESHOLDS, len(path_thresholds)
        ):
            yield _build_table(leaves, sorted(thresholds), get_quadrature)
            leaves, thresholds = [], set()
        if path:
            leaves.append((value, path))
            thresholds |= path_thresholds
    yield _build_table(leaves, sorted(thresholds), get_quadrature)


def _build_table(
    leaves: list[tuple[float, dict[int, PathCondition]]],
    thresholds: list,
    get_quadrature: Callable,
) -> _ContributionTable:
    bitmasks = np.arange(1 << len(thresholds))
    below_flags = {
        threshold: bitmasks >> bit & 1
        for bit, threshold in enumerate(reversed(thresholds))
    }
    contributions = {feature: np.zeros(len(bitmasks)) for feature, _ in thresholds}
    for value, path in leaves:
        for feature, values in zip(
            path,
            _leaf_contributions(value, path, below_flags, get_quadrature),
            strict=True,
        ):
            contributions[feature] += values
    return _ContributionTable(thresholds, contributions)


def _leaf_contributions(
    value: float,
    path: dict[int, PathCondition],
    below_flags: Mapping,
    get_quadrature: Callable,
) -> np.ndarray:
    """Compute one leaf's Shapley values for the features on its path.

    The leaf's term is its value times one factor per feature: a 0/1 indicator of the path condition if the feature
    is known, otherwise the cover fraction.

    The Shapley value of such a product is the integral of its gradient along the line from all unknown to all
    known (Owen, 1972). The integrand is a polynomial, which Gauss-Legendre quadrature integrates exactly.
    """
    satisfied = [
        below_flags.get((feature, cond.high), 1)
        > below_flags.get((feature, cond.low), 0)
        for feature, cond in path.items()
    ]
    cover_fractions = np.array([[cond.share] for cond in path.values()])
    delta = satisfied - cover_fractions
    points, weights = get_quadrature((len(path) + 1) // 2)
    factors = cover_fractions + delta * ((points + 1) / 2)[:, None, None]
    return (
        value
        * delta
        * np.tensordot(weights / 2, factors.prod(axis=1, keepdims=True) / factors, 1)
    )
