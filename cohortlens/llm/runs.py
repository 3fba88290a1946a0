"""Runs of consecutive numbers, for work on many ranges at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def within(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, as many as its length says."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def parts(starts: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """(first, last) for parts of consecutive rows that hold ``most`` entries at most, or a single row; row i has those from starts[i] on."""
    first = 0
    while first < len(starts) - 1:
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + most, side="right")) - 1)
        yield first, last
        first = last
