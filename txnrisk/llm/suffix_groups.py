"""Suffix sorting by doubling: suffixes sorted by some first symbols are sorted
by twice as many when each is compared with the rank of the suffix that starts
where its sorted part ends.  Every step is one sort of numbers.
"""

from __future__ import annotations

import numpy as np


def sorted_suffixes(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all suffixes in the order of their first ``depth`` symbols, and
    True where a suffix differs in these from the one before it."""
    n, reach = len(text), 1
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    order = np.argsort(rank, kind="stable")
    new = np.diff(rank[order], prepend=-1) > 0
    while reach < depth and not new.all():
        step = min(reach, depth - reach)
        key = rank * (n + 1)
        key[:-step] += rank[step:] + 1  # the end of the text comes first
        order = np.argsort(key)
        new = np.diff(key[order], prepend=-1) > 0
        rank[order] = np.cumsum(new) - 1
        reach += step
    return order, new


def suffix_array(text: list[int]) -> list[int]:
    """Starts of all suffixes in ascending order."""
    return sorted_suffixes(np.array(text, np.int64), len(text))[0].tolist()
