"""Sparse 0/1 matrices in compressed rows, and their products by Gustavson's row-wise method."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class Rows(NamedTuple):
    """Row i has ones in the columns ``columns[ends[i]:ends[i + 1]]``."""

    ends: np.ndarray
    columns: np.ndarray
    width: int

    @classmethod
    def from_lengths(cls, lengths: np.ndarray) -> Rows:
        """Row after row takes the next ``lengths[i]`` columns."""
        ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
        return cls(ends, np.arange(ends[-1]), int(ends[-1]))

    def transposed(self) -> Rows:
        order = np.argsort(self.columns, kind="stable")
        rows = np.repeat(np.arange(len(self.ends) - 1), np.diff(self.ends))[order]
        ends = np.concatenate([[0], np.cumsum(np.bincount(self.columns, minlength=self.width))])
        return Rows(ends, rows, len(self.ends) - 1)


def product(a: Rows, b: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries of ``a`` times ``b`` by rows: (rows, columns, values).

    Each row of the product is the sum of those rows of ``b`` that the row of ``a`` names.
    """
    lengths = np.diff(b.ends)[a.columns]
    columns = b.columns[ranges(b.ends[a.columns], lengths)]
    named = np.repeat(np.repeat(np.arange(len(a.ends) - 1), np.diff(a.ends)), lengths)
    keys = named * b.width + columns
    # Rows come in order, so only columns within a row may still be out of it.
    if len(keys) and (np.diff(keys) < 0).any():
        keys = np.sort(keys, kind="stable")
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first] // max(b.width, 1), keys[first] % max(b.width, 1), np.diff(first, append=len(keys))


def product_sizes(a: Rows, b: Rows) -> np.ndarray:
    """Terms in each row of ``a`` times ``b``, without working them out.

    These are its entries where no two rows of ``b`` named by one row of ``a`` overlap.
    """
    sums = np.concatenate([[0], np.cumsum(np.diff(b.ends)[a.columns])])
    return np.diff(sums[a.ends])
