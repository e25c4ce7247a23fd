"""Whole-column numpy work on texts: words, word hashes, and the anchors of fixed-length windows.

Everything here works on the bytes of many texts at once, without a Python loop per text.
Words are maximal runs of bytes other than space and the control bytes 9 to 13, all of which
are single bytes in UTF-8, so word borders never cut a character.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_IS_PUNCTUATED = np.ones(256, dtype=bool)
_IS_PUNCTUATED[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15 | 1
_POSITION_BITS = 24
_BATCH_BYTES = 1 << 20


class Words(NamedTuple):
    """Words of many texts: byte borders in ``data`` and the text that each belongs to."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    first: np.ndarray  # index of each text's first word; one more entry than texts


def small_batches(batches: Iterator[pa.RecordBatch], limit: int = _BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches to about ``limit`` bytes of text each, which bounds a task's memory; rows stay whole."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes.astype(np.int64)) // limit
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            if end > start:
                yield batch.slice(start, end - start)
        del batch
        # a worker lives on after its task; what its Arrow pool holds unused would be missing elsewhere
        pa.default_memory_pool().release_unused()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and each text's first byte (null: empty)."""
    column = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, lower: bool = False, punctuation: bool = True) -> Words:
    """Words of every text; ``lower`` folds A-Z to a-z, and without ``punctuation`` it counts as white space."""
    data, offsets = text_bytes(texts)
    solid = ~(_IS_SPACE if punctuation else _IS_PUNCTUATED)[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    closes = solid.copy()
    closes[:-1] &= ~solid[1:]
    # a text's border also ends a word
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    begins[inner] = solid[inner]
    closes[inner - 1] = solid[inner - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    first = np.searchsorted(starts, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return Words(_LOWER[data] if lower else data, starts, ends, text, first)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    z = values.astype(np.uint64)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


_POWERS: dict[int, np.ndarray] = {}


def _powers(count: int, base: int) -> np.ndarray:
    """The first ``count`` powers of ``base`` modulo 2**64, kept for the next call."""
    known = _POWERS.get(base)
    if known is None or len(known) < count:
        known = np.full(max(count, 1 << 20), base, dtype=np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        _POWERS[base] = known
    return known[:count]


def span_hashes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = _BASE) -> np.ndarray:
    """64-bit hash of each ``symbols[start:end]``; equal spans have equal hashes wherever they stand."""
    powers = _powers(len(symbols) + 1, base)
    sums = np.zeros(len(symbols) + 1, dtype=np.uint64)
    np.cumsum((symbols.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=sums[1:])
    inverse = _powers(len(symbols) + 1, pow(base, -1, 1 << 64))
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def word_hashes(words: Words) -> np.ndarray:
    """64-bit hash of each word's bytes."""
    return span_hashes(words.data, words.starts, words.ends)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, in two running passes over blocks of that width."""
    count = len(values) - width + 1
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(values)] = values
    grid = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


class Paths(NamedTuple):
    """Runs of neighbouring windows that share one anchor: text, first window, window count, hashes."""

    text: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    content: np.ndarray


def window_paths(symbols: np.ndarray, first: np.ndarray, window: int, anchor: int) -> Paths:
    """Cut each text's windows of ``window`` symbols into runs that share an anchor.

    A window's anchor is the ``anchor``-long piece inside it with the smallest hash, the leftmost
    of equals. It depends on the window's content alone, so equal windows have equal anchors, and
    a run's content hash covers all symbols of its windows and the anchor's place among them.
    """
    empty = np.zeros(0, dtype=np.int64)
    lengths = np.diff(first)
    if len(symbols) < window or not (lengths >= window).any():
        return Paths(empty, empty, empty, empty, empty)
    if len(symbols) >= 1 << _POSITION_BITS:
        half = max(1, int(np.searchsorted(first, first[-1] // 2)))
        half = half if half < len(lengths) else len(lengths) - 1
        if half < 1:
            return _long_text_paths(symbols, window, anchor)
        left = window_paths(symbols[: first[half]], first[: half + 1], window, anchor)
        right = window_paths(symbols[first[half] :], first[half:] - first[half], window, anchor)
        right = right._replace(text=right.text + half)
        return Paths(*(np.concatenate(pair) for pair in zip(left, right, strict=True)))
    at = np.arange(len(symbols) - anchor + 1, dtype=np.int64)
    pieces = span_hashes(symbols, at, at + anchor)
    keyed = (pieces >> np.uint64(_POSITION_BITS) << np.uint64(_POSITION_BITS)) | at.astype(np.uint64)
    chosen = (_sliding_min(keyed, window - anchor + 1) & np.uint64((1 << _POSITION_BITS) - 1)).astype(np.int64)
    text = np.repeat(np.arange(len(lengths)), lengths)[: len(chosen)]
    valid = np.arange(len(chosen)) + window <= first[text + 1]
    new = valid.copy()
    new[1:] &= ~valid[:-1] | (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1])
    start = np.flatnonzero(new)
    total = np.cumsum(valid)
    count = np.diff(np.append(total[start] - 1, total[-1]))
    place = chosen[start]
    content = span_hashes(symbols, start, start + count + window - 1, base=0xD1342543DE82EF95)
    content = mix(content + (place - start).astype(np.uint64))
    owner = text[start]
    return Paths(owner, start - first[owner], count, pieces[place].view(np.int64), content.view(np.int64))


def _long_text_paths(symbols: np.ndarray, window: int, anchor: int) -> Paths:
    """Runs of one text too long for a single pass, in pieces that overlap by one window."""
    step, parts = (1 << _POSITION_BITS) - window, []
    for at in range(0, len(symbols) - window + 1, step - window + 1):
        piece = symbols[at : at + step]
        found = window_paths(piece, np.array([0, len(piece)]), window, anchor)
        parts.append(found._replace(start=found.start + at))
    return Paths(*(np.concatenate(pair) for pair in zip(*parts, strict=True)))
