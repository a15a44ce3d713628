"""Repeated suffixes of a block of text, found by difference-cover suffix sorting.

Suffixes are sorted one bucket at a time by their first ``PERIOD`` bytes.  Ties
are settled by ranks of a sample computed beforehand: for any two positions
there is a distance below ``PERIOD`` at which both meet the sample, so one
comparison of two ranks orders them, however long their common text is.
Memory is a fixed multiple of the block, which the caller bounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

PERIOD = 57
#: Every distance modulo 57 is a difference of two of these.
COVER = np.array([0, 1, 3, 13, 32, 36, 43, 52])
IN_COVER = np.isin(np.arange(PERIOD), COVER)
SLOT = np.cumsum(IN_COVER) - 1
#: For two residues, the distance at which both meet the cover.
MEETING = np.array([[next(d for d in range(PERIOD) if IN_COVER[(a + d) % PERIOD] and IN_COVER[(b + d) % PERIOD]) for b in range(PERIOD)] for a in range(PERIOD)])


def _prefixes(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    return sliding_window_view(text, PERIOD)[at].view(f"S{PERIOD}").ravel()


def sample_ranks(text: np.ndarray, depth: int) -> np.ndarray:
    """Rank of the suffix at each cover position of ``text`` by its first ``depth`` bytes or more, equal ones alike."""
    at = (np.arange(0, len(text) - PERIOD + 1, PERIOD)[:, None] + COVER).ravel()
    at = at[at + PERIOD <= len(text)]
    ranks = np.unique(_prefixes(text, at), return_inverse=True)[1].astype(np.int64)
    reach = PERIOD
    while reach < depth:
        step = reach // PERIOD * len(COVER)
        after = np.full(len(ranks), -1, np.int64)
        after[: max(0, len(ranks) - step)] = ranks[step:]
        ranks = np.unique(ranks * (len(ranks) + 1) + after + 1, return_inverse=True)[1].astype(np.int64)
        reach *= 2
    return ranks


def _settle(at: np.ndarray, group: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Order of the positions ``at``, whose ``group`` (ascending) tells equal prefixes, by group and then by sample ranks."""
    order = np.arange(len(at))
    open_at = np.arange(len(at))  # places in the order that are not settled yet
    while len(open_at):
        item, part = at[order[open_at]], group[open_at]
        first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        size = np.diff(np.append(first, len(part)))
        pivot = np.repeat(item[first + size // 2], size)
        meet = MEETING[item % PERIOD, pivot % PERIOD]
        mine, theirs = item + meet, pivot + meet
        side = np.sign(ranks[mine // PERIOD * len(COVER) + SLOT[mine % PERIOD]] - ranks[theirs // PERIOD * len(COVER) + SLOT[theirs % PERIOD]])
        key = np.repeat(np.arange(len(first)), size) * 3 + side + 1
        sort = np.argsort(key, kind="stable")
        order[open_at] = order[open_at][sort]
        key = key[sort]
        group = group.copy()
        group[open_at] = key
        same = np.concatenate([[False], key[1:] == key[:-1], [False]])
        more = (same[1:] | same[:-1]) & (key % 3 != 1)
        open_at = open_at[more]
    return order


def repeated(text: np.ndarray, starts: np.ndarray, buckets: np.ndarray, length: int, most: int = 1 << 16) -> np.ndarray:
    """Which of the ``length``-byte strings at ``starts`` also begin at another start of the same bucket.

    ``buckets`` (ascending) names each start's bucket; equal strings must lie
    in one bucket.  Up to ``most`` starts are sorted at a time, or one bucket.
    """
    out = np.zeros(len(starts), bool)
    padded = np.concatenate([text, np.zeros(length + 3 * PERIOD, np.uint8)])
    ranks = sample_ranks(padded, length)
    for low, high in _slices(buckets, most):
        at, bucket = starts[low:high], buckets[low:high]
        prefix = np.unique(_prefixes(padded, at), return_inverse=True)[1]
        order = np.lexsort((prefix, bucket))
        tie = (prefix[order][1:] == prefix[order][:-1]) & (bucket[order][1:] == bucket[order][:-1])
        tied = np.concatenate([[False], tie]) | np.concatenate([tie, [False]])
        group = np.cumsum(np.concatenate([[True], ~tie]))[tied]
        order = order[tied]
        order = order[_settle(at[order], group, ranks)]
        windows = sliding_window_view(padded, length)
        for k in range(0, max(0, len(order) - 1), 1 << 14):
            here, there = order[k : k + (1 << 14)], order[k + 1 : k + 1 + (1 << 14)]
            here = here[: len(there)]
            equal = (group[k : k + len(here)] == group[k + 1 : k + 1 + len(here)]).copy()
            equal[equal] = (windows[at[here[equal]]] == windows[at[there[equal]]]).all(axis=1)
            out[low + here[equal]] = True
            out[low + there[equal]] = True
    return out


def _slices(buckets: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of whole buckets with up to ``most`` entries, or a single bucket."""
    ends = np.append(np.flatnonzero(buckets[1:] != buckets[:-1]) + 1, len(buckets))
    low = 0
    while low < len(buckets):
        fit = np.searchsorted(ends, low + most, side="right") - 1
        high = int(ends[fit]) if fit >= 0 and ends[fit] > low else int(ends[np.searchsorted(ends, low, side="right")])
        yield low, high
        low = high
