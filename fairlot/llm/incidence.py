"""A minimal compressed sparse row (CSR) implementation for multiplying incidence matrices."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from fairlot.llm.batches import lengths_to_offsets, concat_ranges


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix. Row ``i`` is stored in the slice ``offsets[i]:offsets[i + 1]`` of ``columns`` and ``values``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def of_runs(cls, offsets: np.ndarray) -> Self:
        """Build the incidence matrix mapping consecutive spans (e.g. tokens) to their elements (e.g. bytes)."""
        width = int(offsets[-1])
        return cls(offsets, np.arange(width), np.ones(width, np.int32), width)

    @property
    def height(self) -> int:
        """The number of rows."""
        return len(self.offsets) - 1

    def rows(self) -> np.ndarray:
        """Return the row index of each stored entry."""
        return np.repeat(np.arange(self.height), np.diff(self.offsets))

    def transposed(self) -> Self:
        """Return the transpose of the matrix."""
        order = np.argsort(self.columns, kind="stable")
        offsets = lengths_to_offsets(np.bincount(self.columns, minlength=self.width))
        return SparseRows(offsets, self.rows()[order], self.values[order], self.height)

    def __matmul__(self, other: Self) -> Self:
        """Multiply using Gustavson's algorithm: output row ``i`` sums the rows of ``other``, weighted by row ``i``.

        All rows are gathered at once, then the partial products are summed per output cell. The cost scales with the
        number of partial products rather than the matrix dimensions.
        """
        lengths = np.diff(other.offsets)[self.columns]
        gather_indices = concat_ranges(other.offsets[self.columns], lengths)
        flat_indices = (
            np.repeat(self.rows() * other.width, lengths)
            + other.columns[gather_indices]
        )
        products = np.repeat(self.values, lengths) * other.values[gather_indices]
        if (flat_indices[1:] < flat_indices[:-1]).any():
            order = np.argsort(flat_indices, kind="stable")
            flat_indices = flat_indices[order]
            products = products[order]
        group_starts = np.flatnonzero(np.diff(flat_indices, prepend=-1) != 0)
        rows = flat_indices[group_starts] // max(other.width, 1)
        sums = np.diff(
            lengths_to_offsets(products)[np.append(group_starts, len(products))]
        )
        offsets = lengths_to_offsets(np.bincount(rows, minlength=self.height))
        return SparseRows(
            offsets, flat_indices[group_starts] - rows * other.width, sums, other.width
        )
