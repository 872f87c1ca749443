"""An additive ensemble of regression trees, evaluated on batches of feature rows."""

import math
from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa


class PathCondition(NamedTuple):
    """A path's bounds on one feature, ``low <= value < high``, and the fraction of cover that satisfies them."""

    low: float = -np.inf
    high: float = np.inf
    share: float = 1.0


class Forest:
    """A bundle's tree ensemble. A row goes to ``below_node`` if its value is strictly below the threshold."""

    def __init__(self, base_score: float, nodes: pa.Table):
        self.base_score = base_score
        self.nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
        columns = self.nodes.to_pydict()
        tree_ids = columns["tree_no"]
        node_index = {
            key: index
            for index, key in enumerate(zip(tree_ids, columns["node_no"], strict=True))
        }
        self._roots = [
            node_index.get((tree_id, 0)) for tree_id in dict.fromkeys(tree_ids)
        ]
        self._below = list(
            map(node_index.get, zip(tree_ids, columns["below_node"], strict=True))
        )
        self._other = list(
            map(node_index.get, zip(tree_ids, columns["other_node"], strict=True))
        )
        self._feature = columns["feature_no"]
        self._threshold = columns["threshold"]
        self._leaf = columns["leaf"]
        self._cover = columns["cover"]
        splits = zip(
            self._leaf,
            self._below,
            self._other,
            self._feature,
            self._threshold,
            strict=True,
        )
        if None in self._roots or any(
            leaf is None and None in split for leaf, *split in splits
        ):
            raise ValueError("the model's trees are not whole")

    @property
    def n_trees(self) -> int:
        """The number of trees in the ensemble."""
        return len(self._roots)

    def first_trees(self, count: int) -> Self:
        """Return the forest truncated to at most its first ``count`` trees."""
        return (
            type(self)(self.base_score, self.nodes[: self._roots[count]])
            if count < self.n_trees
            else self
        )

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return the base score plus each row's leaf values summed over all trees. NaN represents null."""
        columns = np.ascontiguousarray(rows.T)
        leaf_values = np.array(self._leaf, float)
        max_tree_size = max(np.diff([*self._roots, len(leaf_values)]), default=1)
        offset_type = np.min_scalar_type(-max_tree_size).type

        def find_leaf_offsets(node: int, root: int):
            # Branchless selection on narrow integer types is several times faster than branching per row.
            if self._leaf[node] is not None:
                return offset_type(node - root)
            left = find_leaf_offsets(self._below[node], root)
            right = find_leaf_offsets(self._other[node], root)
            return right + (columns[self._feature[node]] < self._threshold[node]).view(
                np.int8
            ) * (left - right)

        total = np.zeros(len(rows))
        for root in self._roots:
            total += leaf_values[root:].take(find_leaf_offsets(root, root))
        return self.base_score + total

    def expected_value(self) -> float:
        """Return the baseline prediction: the base score plus each tree's cover-weighted mean leaf value."""
        weighted_values = (
            value * math.prod(cond.share for cond in path.values())
            for value, path in self.paths()
        )
        return self.base_score + math.fsum(weighted_values)

    def paths(self) -> Iterator[tuple[float, dict[int, PathCondition]]]:
        """Yield each leaf's value and path conditions by feature, depth-first so nearby leaves are consecutive."""
        stack = [(root, {}) for root in self._roots]
        while stack:
            node, path = stack.pop()
            if self._leaf[node] is not None:
                yield self._leaf[node], path
                continue
            feature = self._feature[node]
            threshold = self._threshold[node]
            low, high, cover_fraction = path.get(feature, PathCondition())
            bounds = {
                self._below[node]: (low, min(high, threshold)),
                self._other[node]: (max(low, threshold), high),
            }
            for child, child_bounds in bounds.items():
                condition = PathCondition(
                    *child_bounds,
                    cover_fraction * self._cover[child] / self._cover[node]
                )
                stack.append((child, path | {feature: condition}))
