"""Find stretches of a text that repeat one phrase over and over, and keep one phrase of each.

Every such run holds the smallest rotation of its phrase, a Lyndon word, as the longest Lyndon word that
starts there, under the order of the words or under the reverse one. These longest words come out of the
first phase of a suffix sorter that groups suffixes from the largest down: a finished group tells the
suffixes before it how far their own Lyndon words reach. Each Lyndon word that stands twice in a row is
extended both ways, word by word, as far as its period goes on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoplens.llm.repeats import id_and_text
from shoplens.llm.sequences import Words, mix, small_batches, span_hashes, split_words, text_bytes, word_hashes

RESULT = "doc_id long, n_words long, runs array<struct<start:long, length:long, period:long>>, collapsed_text string"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def lyndon_lengths(symbols: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word that starts at each place of ``symbols`` (numbers from 0)."""
    count = len(symbols)
    by_symbol = np.argsort(symbols, kind="stable")
    borders = np.append(0, np.cumsum(np.bincount(symbols)))
    members: list[list[int] | None] = [None] * count
    size = [0] * count
    for a, b in zip(borders[:-1].tolist(), borders[1:].tolist(), strict=True):
        members[a], size[a] = by_symbol[a:b].tolist(), b - a
    group_of = borders[symbols].tolist()  # a group's number is its first place among the sorted suffixes
    lengths, before = [1] * count, [-1] * count
    for group in range(count - 1, -1, -1):
        found = members[group]
        if found is None:
            continue
        members[group] = None
        # how many members in a row follow each suffix of a lower group
        follows: dict[int, int] = {}
        unit = 0
        for i in found:
            if group_of[i] != group:
                continue
            unit = lengths[i]
            left = i - 1
            while left >= 0 and group_of[left] >= group:
                left = before[left]
            before[i] = left
            if left >= 0:
                follows[left] = follows.get(left, 0) + 1
        # the more follow, the larger the suffix: the largest form a new group behind the rest of theirs
        by_times: dict[int, list[int]] = {}
        for i, times in follows.items():
            by_times.setdefault(times, []).append(i)
        for times in sorted(by_times, reverse=True):
            moved = by_times[times]
            for i in moved:
                size[group_of[i]] -= 1
                lengths[i] += times * unit
            targets = [group_of[i] + size[group_of[i]] for i in moved]
            for i, target in zip(moved, targets, strict=True):
                if target != group_of[i]:
                    group_of[i] = target
                    if members[target] is None:
                        members[target] = [i]
                    else:
                        members[target].append(i)
                size[target] += 1
    return np.array(lengths, dtype=np.int64)


def _agree(one: np.ndarray, other: np.ndarray) -> int:
    """How many first entries of two arrays are equal, looking at ever longer pieces."""
    end, at, step = min(len(one), len(other)), 0, 64
    while at < end:
        differ = one[at : min(end, at + step)] != other[at : min(end, at + step)]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, step * 2
    return end


def find_runs(symbols: np.ndarray, least_length: int, least_periods: int) -> list[tuple[int, int, int]]:
    """All ``start, length, period`` of runs, by start and period.

    A run is a stretch with smallest period q, no longer at either end, of at least ``least_length``
    symbols and ``least_periods`` times q.
    """
    symbols = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    at = np.arange(len(symbols))
    found: dict[int, list[tuple[int, int]]] = {}
    for order in (symbols, symbols.max(initial=0) - symbols):
        period = lyndon_lengths(order)
        root = at[at + 2 * period <= len(symbols)]
        period = period[root]
        twice = span_hashes(symbols, root, root + period) == span_hashes(symbols, root + period, root + 2 * period)
        last: dict[int, int] = {}
        for start, q in zip(root[twice].tolist(), period[twice].tolist(), strict=True):
            if start + 2 * q <= last.get(q, 0):
                continue  # inside the run found before
            end = start + q + _agree(symbols[start:], symbols[start + q :])
            start -= _agree(symbols[:start][::-1], symbols[: start + q][::-1])
            last[q] = end
            found.setdefault(q, []).append((start, end))
    return sorted({
        (start, end - start, q)
        for q, spans in found.items() for start, end in spans
        if end - start >= max(least_length, least_periods * q)
    })


def _repetitive(hashes: np.ndarray, first: np.ndarray, width: int, least_length: int) -> list[tuple[int, int]]:
    """Stretches of the texts made up of windows of ``width`` words that stand twice or more in their text."""
    start = np.arange(max(0, len(hashes) - width + 1))
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))[: len(start)]
    start, text = start[start + width <= first[text + 1]], text[start + width <= first[text + 1]]
    keys = span_hashes(hashes, start, start + width) ^ mix(text + 1)
    order = np.argsort(keys)
    equal = keys[order][1:] == keys[order][:-1]
    again = start[order[np.append(equal, False) | np.append(False, equal)]] if len(order) else start
    change = np.zeros(len(hashes) + 1, dtype=np.int64)
    np.add.at(change, again, 1)
    np.add.at(change, again + width, -1)
    inside = np.cumsum(change) > 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[first] = inside[first]
    closes = ~inside
    closes[first] = True
    begins, closes = np.flatnonzero(begins), np.flatnonzero(closes)
    ends = closes[np.searchsorted(closes, begins, side="right")] if len(begins) else begins
    long = ends - begins >= least_length
    return list(zip(begins[long].tolist(), ends[long].tolist(), strict=True))


def _joined(words: Words, kept: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space, without a loop over words."""
    change = np.zeros(len(words.data) + 1, dtype=np.int8)
    change[words.starts[kept]] += 1
    change[words.ends[kept]] -= 1
    stays = np.cumsum(change[:-1], dtype=np.int8) > 0
    # the white space after a kept word becomes the one that joins it to the next
    place = np.flatnonzero(kept)
    text = words.text[place]
    gaps = words.ends[place[:-1][text[1:] == text[:-1]]]
    data = words.data.copy()
    data[gaps] = 32
    stays[gaps] = True
    total = np.append(0, np.cumsum(stays))[offsets]
    return pa.Array.from_buffers(
        pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(total.astype(np.int64)), pa.py_buffer(data[stays])]
    ).cast(pa.string())


def collapse_runs(docs: DataFrame, least_length: int = 24, least_periods: int = 3) -> DataFrame:
    """Per document its periodic runs and its text with one period of each: ``doc_id, n_words, runs, collapsed_text``.

    Words are runs of anything but white space. A run is a stretch of words with smallest period q that no
    neighbouring word extends, at least ``least_length`` words and ``least_periods`` (3 or more) times q
    long. ``runs`` lists ``start`` (counted from 0), ``length`` and ``period`` of each, by start and period.
    A word is dropped if any run holds it after the run's first q words; the others are joined by one space.

    A null or empty text has no words, no runs and an empty result. Rows without ``doc_id`` and repeated rows
    are treated like any other. Other columns are ignored. Documents are independent: nothing is shuffled.
    """
    if least_periods < 3:
        raise ValueError("runs of fewer than three periods need not repeat any window")
    # every window of this many words in a run has a copy one period before or after, still inside the run
    longest = least_length // least_periods
    width = max(1, min(least_length - 2 * longest, (least_periods - 2) * (longest + 1)))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words = split_words(batch.column("text"))
            hashes = word_hashes(words)
            runs: list[list[dict[str, int]]] = [[] for _ in range(batch.num_rows)]
            change = np.zeros(len(hashes) + 1, dtype=np.int64)
            for begin, end in _repetitive(hashes, words.first, width, least_length):
                text = int(words.text[begin])
                for start, length, period in find_runs(hashes[begin:end], least_length, least_periods):
                    runs[text].append({"start": begin + start - int(words.first[text]), "length": length, "period": period})
                    change[begin + start + period] += 1
                    change[begin + start + length] -= 1
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.diff(words.first), pa.int64()),
                    pa.array(runs, pa.list_(_RUN)),
                    _joined(words, np.cumsum(change[:-1]) == 0, text_bytes(batch.column("text"))[1]),
                ],
                names=["doc_id", "n_words", "runs", "collapsed_text"],
            )

    return id_and_text(docs).mapInArrow(rows, RESULT)
