"""Find documents that hold passages of a benchmark, even with some words replaced.

Replaced words cut a passage into runs of equal words. However they lie, one run has a length that
follows from the least share and number of equal words. Where a document and a benchmark item have such
a run in common, the two are laid over each other there and compared word by word.

The benchmark is the fixed set of queries: it is sent to the documents in blocks of bounded size, and
the documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.repeats import id_and_text
from shoplens.llm.sequences import mix, small_batches, split_words, word_hashes

RESULT = "doc_id long, item_id long, start long, n_words long, n_equal long"
_BLOCK_BYTES = 8 << 20
_FILTER_BITS = 22
_COMPARED_WORDS = 1 << 20  # that are held at a time


def shared_run(least_words: int, percent: int) -> int:
    """Length of a run of equal words that every overlap has, wherever its other words lie.

    With n other words there are n + 1 runs. Up to ``few`` others, ``least_words`` are shared out among the
    runs; beyond, the share of equal words asks for more of them, and the runs get longer again.
    """
    others = 100 - percent
    few = least_words * others // percent
    beyond = -(-percent * (few + 1) // (others * (few + 2))) if others else least_words
    return min(-(-least_words // (few + 1)), beyond)


def _seeds(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the run of ``length`` words at every position."""
    count = max(0, len(hashes) - length + 1)
    total = np.full(count, length, dtype=np.uint64)
    for i in range(length):
        total += hashes[i : i + count] * np.uint64(pow(0x9E3779B97F4A7C15, i + 1, 1 << 64))
    return mix(total)


class _Items:
    """Runs of words of a block of benchmark items, ready to be looked up."""

    def __init__(self, ids: list[int], texts: list[str], run: int) -> None:
        words = split_words(pa.array(texts, pa.string()), lower=True, punctuation=False)
        self.ids, self.first, self.hashes = np.array(ids, dtype=np.int64), words.first, word_hashes(words)
        lengths = np.diff(words.first)
        # an item shorter than a run is looked up whole
        self.runs = [run, *np.unique(lengths[(lengths > 0) & (lengths < run)]).tolist()]
        self.tables = []
        for length in self.runs:
            seeds = _seeds(self.hashes, length)
            at = np.arange(len(seeds))
            item = np.searchsorted(self.first, at, side="right") - 1
            fits = at + length <= self.first[item + 1]
            fits &= (length == run) | (lengths[item] == length)
            order = np.argsort(seeds[fits], kind="stable")
            seeds, at = seeds[fits][order], at[fits][order]
            known = np.zeros(1 << _FILTER_BITS, dtype=bool)
            known[(seeds >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)] = True
            self.tables.append((seeds, at, known))

    def hits(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word positions in the documents and in the items where both have the same run."""
        found = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))]
        for length, (seeds, at, known) in zip(self.runs, self.tables, strict=True):
            own = _seeds(hashes, length)
            place = np.flatnonzero(known[(own >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)])
            low, high = (np.searchsorted(seeds, own[place], side=side) for side in ("left", "right"))
            count = high - low
            pick = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            found.append((np.repeat(place, count), at[pick]))
        return tuple(np.concatenate(parts) for parts in zip(*found, strict=True))


def _count_equal(
    ours: np.ndarray, theirs: np.ndarray, start: np.ndarray, end: np.ndarray, shift: np.ndarray
) -> np.ndarray:
    """Equal words of each ``ours[start:end]`` and ``theirs[start + shift : end + shift]``; none is empty."""
    counts, sizes = np.zeros(len(start), dtype=np.int64), end - start
    piece = np.cumsum(sizes) // _COMPARED_WORDS
    cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(start)]
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        if a < b:
            size = sizes[a:b]
            begins = np.cumsum(size) - size
            at = np.repeat(start[a:b] - begins, size) + np.arange(size.sum())
            equal = ours[at] == theirs[at + np.repeat(shift[a:b], size)]
            counts[a:b] = np.add.reduceat(equal, begins, dtype=np.int64)
    return counts


def _overlap(equal: np.ndarray, percent: int) -> tuple[int, int]:
    """The longest stretch with at least ``percent`` equal words, cut to its first and last equal word.

    No other stretch with that share has more equal words: it could be made longer.
    """
    balance = np.append(0, np.cumsum(np.where(equal, 100 - percent, -percent)))
    # the best balance from each place on never rises, so the last place that is good enough can be looked up
    ahead = np.maximum.accumulate(balance[::-1])[::-1]
    ends = np.searchsorted(-ahead, -balance, side="right") - 1
    start = int(np.argmax(ends - np.arange(len(ends))))
    inside = start + np.flatnonzero(equal[start : ends[start]])
    return (int(inside[0]), int(inside[-1]) + 1) if len(inside) else (start, start)


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, least_words: int = 13, percent: int = 80) -> DataFrame:
    """Documents that hold a passage of a benchmark item: ``doc_id, item_id, start, n_words, n_equal``.

    Words are lower-cased (A-Z) runs of letters and digits. An item is held if some stretch of it lies
    in the document with at least ``percent`` hundredths of its words equal, and at least
    ``least_words`` equal words, or all of a shorter item's. Each document and item give one row, with
    the overlap of most equal words, from the first of them to the last: its first word in the document,
    its length and its equal words.

    Null or empty texts and items hold nothing; rows without ``doc_id`` or ``item_id`` are left out.
    Repeated documents each give their rows, repeated items count once. Other columns are ignored.
    """
    texts = id_and_text(docs).where("doc_id is not null")
    items = benchmark.select(
        benchmark["item_id"].cast("long").alias("item_id"), benchmark["text"].cast("string").alias("text")
    ).where("item_id is not null and text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // _BLOCK_BYTES

    def scan(block: int) -> DataFrame:
        rows_of_block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        ids, contents = [row.item_id for row in rows_of_block], [row.text for row in rows_of_block]

        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            block = _Items(ids, contents, shared_run(least_words, percent))
            for batch in small_batches(batches):
                words = split_words(batch.column("text"), lower=True, punctuation=False)
                hashes = word_hashes(words)
                in_text, in_item = block.hits(hashes)
                doc = np.searchsorted(words.first, in_text, side="right") - 1
                item = np.searchsorted(block.first, in_item, side="right") - 1
                laid = np.stack([doc, item, in_text - in_item])
                laid = laid[:, np.lexsort(laid[::-1])]
                doc, item, shift = laid[:, np.append(True, (np.diff(laid) != 0).any(axis=0))[: laid.shape[1]]]
                start = np.maximum(block.first[item], words.first[doc] - shift)
                end = np.minimum(block.first[item + 1], words.first[doc + 1] - shift)
                need = np.minimum(least_words, block.first[item + 1] - block.first[item])
                most = _count_equal(block.hashes, hashes, start, end, shift)
                enough = most >= need
                best: dict[tuple[int, int], tuple[int, int, int]] = {}
                columns = (doc, item, shift, start, end, need, most, start + shift - words.first[doc])
                for d, i, by, first, last, least, equals, place in zip(*(x[enough].tolist() for x in columns), strict=True):
                    if (d, i) in best and best[d, i] >= (equals, -place, last - first):
                        continue
                    equal = block.hashes[first:last] == hashes[first + by : last + by]
                    a, b = _overlap(equal, percent)
                    n_equal = int(equal[a:b].sum())
                    if n_equal >= least:
                        found = (n_equal, -(place + a), b - a)
                        best[d, i] = max(best.get((d, i), found), found)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array([d for d, _ in best], pa.int64())),
                        pa.array([int(block.ids[i]) for _, i in best], pa.int64()),
                        pa.array([-start for _, start, _ in best.values()], pa.int64()),
                        pa.array([length for *_, length in best.values()], pa.int64()),
                        pa.array([n_equal for n_equal, *_ in best.values()], pa.int64()),
                    ],
                    names=["doc_id", "item_id", "start", "n_words", "n_equal"],
                )

        return texts.mapInArrow(rows, RESULT)

    return reduce(DataFrame.unionByName, map(scan, range(blocks)))
