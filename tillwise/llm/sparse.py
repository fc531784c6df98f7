"""Compressed sparse row (CSR) integer matrices, with transposition and multiplication by Gustavson's algorithm."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tillwise.llm.tasks import lengths_to_offsets, run_start_mask

TERMS_PER_BLOCK = 1 << 16


@dataclass(frozen=True)
class Csr:
    """A sparse matrix in CSR format.

    Row ``i`` stores ``values[bounds[i]:bounds[i + 1]]``, with ascending column indices in that slice of ``columns``.
    """

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_columns: int

    @classmethod
    def of_ranges(cls, bounds: np.ndarray) -> "Csr":
        """Build the incidence matrix of contiguous ranges: row ``i`` is 1 in columns ``bounds[i]:bounds[i + 1]``."""
        n_columns = int(bounds[-1])
        return cls(
            bounds,
            np.arange(n_columns, dtype=np.int32),
            np.ones(n_columns, np.int8),
            n_columns,
        )

    @property
    def n_rows(self) -> int:
        """The number of rows."""
        return len(self.bounds) - 1

    def rows(self) -> np.ndarray:
        """Return the row index of each stored value."""
        return np.repeat(np.arange(self.n_rows, dtype=np.int32), np.diff(self.bounds))

    def transposed(self) -> "Csr":
        """Return the transpose of this matrix."""
        column_order = np.argsort(self.columns, kind="stable")
        bounds = lengths_to_offsets(np.bincount(self.columns, minlength=self.n_columns))
        return Csr(
            bounds, self.rows()[column_order], self.values[column_order], self.n_rows
        )

    def __matmul__(self, right: "Csr") -> "Csr":
        """Return the full matrix product."""
        blocks = [block for _, block in self.product_blocks(right)]
        parts = zip(
            *((np.diff(block.bounds), block.columns, block.values) for block in blocks)
        )
        lengths, columns, values = map(np.concatenate, parts)
        return Csr(lengths_to_offsets(lengths), columns, values, right.n_columns)

    def product_blocks(self, right: "Csr") -> Iterator[tuple[int, "Csr"]]:
        """Yield the product in row blocks, as ``(start_row, block)``, so a dense result is never fully materialized.

        Each block takes about ``TERMS_PER_BLOCK`` multiplications, or more if a single row requires it.
        """
        row_term_offsets = lengths_to_offsets(np.diff(right.bounds)[self.columns])[
            self.bounds[:-1]
        ]
        block_starts = np.flatnonzero(
            run_start_mask(row_term_offsets // TERMS_PER_BLOCK)
        )
        for start_row, end_row in pairwise(
            [0, *block_starts[1:].tolist(), self.n_rows]
        ):
            yield start_row, self._row_products(start_row, end_row, right)

    def _row_products(self, start_row: int, end_row: int, right: "Csr") -> "Csr":
        """Compute rows ``start_row:end_row`` of the product using Gustavson's algorithm.

        Each output row is a sum of rows of ``right``, weighted by the corresponding row of this matrix. The terms for
        all rows are expanded into one array and summed by row and column.
        """
        entry_slice = slice(self.bounds[start_row], self.bounds[end_row])
        right_rows = self.columns[entry_slice]
        n_terms = right.bounds[right_rows + 1] - right.bounds[right_rows]
        term_offsets = lengths_to_offsets(n_terms)
        right_indices = np.repeat(
            right.bounds[right_rows] - term_offsets[:-1], n_terms
        ) + np.arange(term_offsets[-1])
        row_bounds = term_offsets[
            self.bounds[start_row : end_row + 1] - entry_slice.start
        ]

        columns = right.columns[right_indices]
        terms = (
            np.repeat(self.values[entry_slice].astype(np.int64), n_terms)
            * right.values[right_indices]
        )
        cell_ids = (
            np.repeat(
                np.arange(end_row - start_row) * right.n_columns, np.diff(row_bounds)
            )
            + columns
        )
        cell_order = np.argsort(cell_ids, kind="stable")
        cell_starts = np.flatnonzero(run_start_mask(cell_ids[cell_order]))
        sums = np.diff(
            lengths_to_offsets(terms[cell_order])[np.append(cell_starts, len(cell_ids))]
        )
        return Csr(
            np.searchsorted(cell_starts, row_bounds),
            columns[cell_order[cell_starts]],
            sums,
            right.n_columns,
        )
