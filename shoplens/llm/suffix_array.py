"""Suffix arrays of byte strings by induced sorting, in whole-array numpy steps.

A suffix is S-type if it is smaller than its right neighbour and L-type otherwise; an S-type suffix
after an L-type one is a leftmost-smaller (LMS) suffix. Sorting the LMS suffixes alone is enough:
scanning them in order puts the L-type suffixes before them in place, and a scan back does the same
for the S-type ones. Each scan handles a whole bucket of equal first symbols at a time.
"""

from __future__ import annotations

import numpy as np

from shoplens.llm.sequences import span_hashes

_SMALL_ALPHABET = 1024


def _types(symbols: np.ndarray) -> np.ndarray:
    """True for S-type suffixes. The last symbol is a unique smallest end mark."""
    step = np.sign(np.diff(symbols.astype(np.int64)))
    where = np.where(step != 0, np.arange(len(step)), len(step))
    following = np.minimum.accumulate(where[::-1])[::-1]
    return np.append(np.append(step, -1)[following] > 0, True)


def _scan(symbols: np.ndarray, seeds: list, wanted: np.ndarray, order: range) -> list[list[np.ndarray]]:
    """Put the ``wanted`` suffixes in place, bucket by bucket in the given order.

    ``seeds`` holds what each bucket already contains. A suffix found at ``i`` places the one at
    ``i - 1``, in the same bucket or in one that comes later.
    """
    placed: list[list[np.ndarray]] = [[] for _ in order]

    def place(found: np.ndarray) -> None:
        before = found[found > 0] - 1
        before = before[wanted[before]]
        if not len(before):
            return
        keys = symbols[before]
        by_key = np.argsort(keys, kind="stable")
        before, keys = before[by_key], keys[by_key]
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        for key, part in zip(keys[np.append(0, cuts)].tolist(), np.split(before, cuts), strict=True):
            placed[key].append(part)

    for bucket in order:
        done = 0
        while done < len(placed[bucket]):
            ready = placed[bucket][done:]
            done = len(placed[bucket])
            place(np.concatenate(ready))
        if seeds[bucket] is not None:
            place(seeds[bucket])
    return placed


def _induce(symbols: np.ndarray, small: np.ndarray, size: int, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the LMS suffixes in order."""
    keys = symbols[leftmost]
    by_key = np.argsort(keys, kind="stable")
    borders = np.searchsorted(keys[by_key], np.arange(size + 1))
    grouped = leftmost[by_key]
    seeds = [grouped[a:b] if b > a else None for a, b in zip(borders[:-1], borders[1:], strict=True)]
    larger = _scan(symbols, seeds, ~small, range(size))
    # back from the largest bucket, each read from its end
    seeds = [np.concatenate(parts)[::-1] if parts else None for parts in larger]
    smaller = _scan(symbols, seeds, small, range(size - 1, -1, -1))
    out = [np.array([len(symbols) - 1])]
    for up, down in zip(larger, smaller, strict=True):
        out += up
        out += [part[::-1] for part in down[::-1]]
    return np.concatenate(out)


def _by_doubling(names: np.ndarray) -> np.ndarray:
    """Suffix array of a short string over a large alphabet: ranks of ever longer prefixes."""
    rank, width = names.astype(np.int64), 1
    while True:
        after = np.append(rank[width:], np.full(min(width, len(rank)), -1)) + 1
        joint = rank * (len(rank) + 2) + after
        order = np.argsort(joint, kind="stable")
        new = np.append(False, joint[order][1:] != joint[order][:-1])
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(new)
        if rank[order[-1]] == len(rank) - 1:
            return order
        width *= 2


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order. ``symbols`` must end in a 0 that stands nowhere else."""
    size = int(symbols.max()) + 1
    if len(symbols) < 3:
        return np.argsort(symbols, kind="stable")
    if size > _SMALL_ALPHABET:
        return _by_doubling(symbols)
    symbols = symbols.astype(np.uint16)  # short keys sort in linear time
    small = _types(symbols)
    leftmost = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    # name the LMS substrings (each up to and with the next LMS symbol) by their order
    order = _induce(symbols, small, size, leftmost)
    following = np.zeros(len(symbols), dtype=np.int64)
    following[leftmost[:-1]] = leftmost[1:] + 1
    following[leftmost[-1]] = len(symbols)
    is_leftmost = np.zeros(len(symbols), dtype=bool)
    is_leftmost[leftmost] = True
    ranked = order[is_leftmost[order]]
    content = span_hashes(symbols, ranked, following[ranked])
    names = np.zeros(len(symbols), dtype=np.int64)
    names[ranked] = np.cumsum(np.append(False, content[1:] != content[:-1]))
    reduced = names[leftmost]
    if reduced.max() + 1 < len(reduced):
        ranked = leftmost[suffix_array(reduced)]
    return _induce(symbols, small, size, ranked)


def common_prefixes(data: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Permuted common prefixes: for each position, how many bytes it shares with the suffix before
    it in ``order``, up to ``limit``. ``data`` must go on for ``limit`` + 8 bytes after the last position."""
    before = np.full(len(order), -1, dtype=np.int64)
    before[order[1:]] = order[:-1]
    shared = np.zeros(len(order), dtype=np.int64)
    eight = np.lib.stride_tricks.sliding_window_view(data, 8)
    open_ = np.flatnonzero(before >= 0)
    for at in range(0, limit, 8):
        differ = eight[open_ + at] != eight[before[open_] + at]
        stopped = differ.any(axis=1)
        shared[open_[stopped]] = at + differ[stopped].argmax(axis=1)
        open_ = open_[~stopped]
    shared[open_] = limit
    return np.minimum(shared, limit)
