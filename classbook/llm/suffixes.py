"""Suffix arrays: all suffixes of many short stretches in order, and what neighbours share."""

from __future__ import annotations

import numpy as np

PACKED = 7


def suffix_array(values: np.ndarray, lengths: np.ndarray, small: bool) -> np.ndarray:
    """The places of all suffixes in order; a suffix ends with its stretch, and equal ones keep the stretches' order.

    Larsson and Sadakane's refinement: suffixes in order by their first h values are ordered by 2h
    with the ranks h places on, and only groups that are still tied are sorted again. ``small`` values
    (bytes) start with seven at once.
    """
    n, ends = len(values), np.repeat(np.cumsum(lengths), lengths)
    here = np.arange(n)
    if small:
        key, step = np.zeros(n, np.int64), PACKED
        left, padded = ends - here, np.append(values.astype(np.int64) + 1, np.zeros(PACKED, np.int64))
        for k in range(PACKED):
            key = key << 9 | np.where(left > k, padded[k:k + n], 0)
    else:
        key, step = values.astype(np.int64), 1
    order = np.argsort(key)
    starts = np.flatnonzero(np.append(True, key[order][1:] != key[order][:-1]))
    rank = np.empty(n, np.int64)
    sizes = np.diff(np.append(starts, n))
    rank[order] = np.repeat(starts, sizes)
    tied = np.flatnonzero(np.repeat(sizes > 1, sizes))
    stretch = np.repeat(np.arange(len(lengths)), lengths)
    while len(tied):
        at = order[tied]
        over = at + step >= ends[at]
        next_rank = np.where(over, stretch[at] - len(lengths), rank[np.minimum(at + step, n - 1)])
        turn = np.argsort(rank[at] * (n + len(lengths)) + next_rank + len(lengths))
        at, next_rank = at[turn], next_rank[turn]
        order[tied] = at
        old = rank[at]
        new = np.append(True, (old[1:] != old[:-1]) | (next_rank[1:] != next_rank[:-1]))
        first = np.flatnonzero(new)
        sizes = np.diff(np.append(first, len(at)))
        rank[at] = np.repeat(tied[first], sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        step *= 2
    return order


def common_prefixes(values: np.ndarray, lengths: np.ndarray, windows: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """How many values, up to ``most``, the suffix at each window's start shares with the one before it in order.

    Kasai's rule: one place on, a suffix shares at most one value less. All stretches go in step.
    """
    ends = np.repeat(np.cumsum(lengths), lengths)
    before = np.full(len(values), -1)
    before[order[1:]] = order[:-1]
    shared = np.zeros(len(values), np.int32)
    begin, carried = np.cumsum(lengths) - lengths, np.zeros(len(lengths), np.int64)
    lanes = np.arange(len(lengths))
    for step in range(int(windows.max(initial=0))):
        lanes = lanes[windows[lanes] > step]
        at = begin[lanes] + step
        other, n = before[at], np.maximum(carried[lanes] - 1, 0)
        open_ = np.flatnonzero(other >= 0)
        n[other < 0] = 0
        while len(open_):
            a, b = at[open_] + n[open_], other[open_] + n[open_]
            more = (n[open_] < most) & (a < ends[at[open_]]) & (b < ends[other[open_]])
            open_, a, b = open_[more], a[more], b[more]
            open_ = open_[values[a] == values[b]]
            n[open_] += 1
        shared[at], carried[lanes] = n, n
    return shared
