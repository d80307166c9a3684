"""NumPy helpers for processing bounded-size batches inside Spark tasks."""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tastemesh.settings import RANKING_DECIMALS

# Array elements processed per batch: small enough to fit in the CPU cache.
STEP_ELEMENTS = 1 << 17


def flatten(rows: pa.RecordBatch, *columns: str) -> tuple[np.ndarray, ...]:
    """Flatten parallel list columns, returning each element's row index, then each column's values."""
    lengths = rows[columns[0]].value_lengths().to_numpy()
    elements = (rows[column].flatten().to_numpy() for column in columns)
    return np.repeat(np.arange(len(rows)), lengths), *elements


def to_list_array(
    row_indices: np.ndarray, n_rows: int, values: np.ndarray
) -> pa.ListArray:
    """Group values into one list per row. The values must be sorted by row index."""
    offsets = np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """View a non-empty column of equal-length vectors as a matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one vector per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def search_sorted(
    sorted_values: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's insertion index in a sorted array, and a mask of the values found."""
    indices = np.searchsorted(sorted_values, values)
    if not len(sorted_values):
        return indices, np.zeros(len(values), dtype=bool)
    return indices, sorted_values.take(indices, mode="clip") == values


def slice_sorted_range(sorted_values: np.ndarray, run: slice) -> slice:
    """Return the slice of a sorted array whose values lie in ``[run.start, run.stop)``."""
    return slice(*sorted_values.searchsorted([run.start, run.stop]))


def group_indices_by_value(values: np.ndarray) -> defaultdict:
    """Map each value to its indices in ascending order. Missing values map to an empty array."""
    order = np.argsort(values, kind="stable")
    unique_values, starts = np.unique(values[order], return_index=True)
    return defaultdict(
        lambda: order[:0], zip(unique_values, np.split(order, starts[1:]))
    )


def divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide element-wise, returning 0 where the denominator is zero."""
    quotient = np.zeros(numerator.shape)
    return np.divide(numerator, denominator, out=quotient, where=denominator != 0)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1``."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def batch_slices_by_cost(costs: np.ndarray) -> Iterator[slice]:
    """Split rows into contiguous slices with a total cost of about ``STEP_ELEMENTS`` each."""
    batch_ids = (np.cumsum(costs) - costs) // STEP_ELEMENTS
    starts = np.flatnonzero(np.diff(batch_ids, prepend=-1))
    return map(slice, starts, [*starts[1:], len(costs)])


class ProductTerms(NamedTuple):
    """The operands of the non-zero terms for a batch of rows of a sparse matrix product."""

    rows: slice
    width: int
    cell: np.ndarray
    left: np.ndarray
    right: np.ndarray
    key: np.ndarray

    def total(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum per-term ``values`` by output cell, or count the terms if ``values`` is omitted."""
        height = self.rows.stop - self.rows.start
        return np.bincount(self.cell, values, height * self.width).reshape(
            height, self.width
        )


def iter_product_terms(
    left: tuple, right: tuple, height: int, width: int
) -> Iterator[ProductTerms]:
    """Yield the terms of a sparse matrix product in batches of rows.

    ``left`` is (row, key, value) sorted by row, and ``right`` is (column, key, value).
    """
    row, key, value = left
    key_order = np.argsort(right[1], kind="stable")
    column, right_key, right_value = (array[key_order] for array in right)
    match_start = np.searchsorted(right_key, key)
    n_matches = np.searchsorted(right_key, key, "right") - match_start
    for rows in batch_slices_by_cost(np.bincount(row, n_matches, height) + width):
        batch = slice_sorted_range(row, rows)
        matches = concat_ranges(match_start[batch], n_matches[batch])
        repeats = n_matches[batch]
        cell = np.repeat((row[batch] - rows.start) * width, repeats) + column[matches]
        yield ProductTerms(
            rows,
            width,
            cell,
            value[batch].repeat(repeats),
            right_value[matches],
            key[batch].repeat(repeats),
        )


def to_ranking_keys(scores: np.ndarray) -> np.ndarray:
    """Quantise scores to ``RANKING_DECIMALS`` decimal places, matching ``columns.ranking_key``."""
    return np.rint(scores * 10.0**RANKING_DECIMALS)


def top_n_indices(
    scores: np.ndarray, mask: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top ``n`` scores where ``mask`` is true.

    Each row's results are in descending score order, with ties broken by lowest column index.
    """
    keys = np.where(mask, to_ranking_keys(scores), -np.inf)
    if keys.shape[1] > n:
        mask = mask & (keys >= np.partition(keys, -n, axis=1)[:, [-n]])
    row, column = np.nonzero(mask)
    order = np.lexsort((column, -keys[row, column], row))
    top_indices = order[np.arange(len(row)) - row.searchsorted(row) < n]
    return row[top_indices], column[top_indices]


def merge_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the connected components in ``roots`` along the edges from ``a`` to ``b``.

    Returns each node's updated root, which is the lowest node in its component.
    """
    roots = roots.copy()
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
