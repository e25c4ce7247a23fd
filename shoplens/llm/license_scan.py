"""Recognise licences by how much of their wording a document holds, in order.

Texts are laid against a template by patience alignment: words that stand once in both are anchors,
the longest run of anchors in the same order is kept, and the gaps between them are aligned in the
same way. The share of the template's words that find a partner is its coverage.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoplens.llm.licenses import LICENSE_TEXTS
from shoplens.llm.repeats import id_and_text
from shoplens.llm.sequences import small_batches, split_words, word_hashes

RESULT = "doc_id long, license string, coverage double, start long, n_words long"


def _increasing(values: Sequence[int]) -> list[int]:
    """Indexes of a longest increasing subsequence, by patience sorting."""
    tops: list[int] = []
    piles: list[int] = []
    below = [-1] * len(values)
    for i, value in enumerate(values):
        pile = bisect_left(tops, value)
        below[i] = piles[pile - 1] if pile else -1
        tops[pile : pile + 1] = [value]
        piles[pile : pile + 1] = [i]
    out, at = [], piles[-1] if piles else -1
    while at >= 0:
        out.append(at)
        at = below[at]
    return out[::-1]


def align(text: Sequence[int], template: Sequence[int]) -> list[tuple[int, int]]:
    """Pairs of positions whose words are equal, ascending in both."""
    pairs: list[tuple[int, int]] = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        if a == b or c == d:
            continue
        here, there = Counter(text[a:b]), Counter(template[c:d])
        place = {text[i]: i for i in range(a, b) if here[text[i]] == 1}
        anchors = [(place[template[j]], j) for j in range(c, d) if there[template[j]] == 1 and template[j] in place]
        kept = [anchors[i] for i in _increasing([i for i, _ in anchors])]
        pairs += kept
        if kept:
            borders = [(a - 1, c - 1), *kept, (b, d)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(borders[:-1], borders[1:], strict=True)]
    return sorted(pairs)


def _windows(present: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Stretches of the text that begin near each of a template's words.

    The long ones hold any stretch half as long again as the template, wherever it begins. The short ones
    tell apart notices that follow each other closely.
    """
    half = max(1, (size + 1) // 2)
    for block in np.unique(np.append(present // half, np.maximum(present // half - 1, 0))).tolist():
        yield block * half, block * half + 3 * half
        yield block * half, block * half + 4 * half


def scan_licenses(
    docs: DataFrame, templates: Sequence[tuple[str, str]] = LICENSE_TEXTS, least_coverage: float = 0.9
) -> DataFrame:
    """Licences found in each document: ``doc_id, license, coverage, start, n_words``.

    ``templates`` pairs names with wordings. Words are lower-cased (A-Z) runs of letters and digits. A
    licence is found where at least ``least_coverage`` of a template's words stand in order, within
    half as much text again as the template has. Where templates overlap, the one with more equal words
    counts; a document has one row for each licence, for its best place (first word and length).

    Null or empty texts hold no licence and give no row, nor do rows without ``doc_id``. Repeated
    documents each give their rows. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    names = [name for name, _ in templates]
    wordings = [wording for _, wording in templates]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = split_words(pa.array(wordings, pa.string()), lower=True, punctuation=False)
        known, code = np.unique(word_hashes(words), return_inverse=True)
        coded = [code[a:b].tolist() for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
        uses = np.stack([np.bincount(each, minlength=len(known)) for each in coded], axis=1).astype(np.float32)
        need = np.ceil(least_coverage * uses.sum(axis=0) - 1e-9)
        for batch in small_batches(batches):
            words = split_words(batch.column("text"), lower=True, punctuation=False)
            hashes = word_hashes(words)
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            coded_text = np.where(known[at] == hashes, at, -1)
            here = np.flatnonzero(coded_text >= 0)
            holds = np.zeros((batch.num_rows, len(known)), dtype=np.float32)
            holds[words.text[here], coded_text[here]] = 1
            likely = holds @ uses >= need
            out = []
            for doc in np.flatnonzero(likely.any(axis=1)).tolist():
                text = coded_text[words.first[doc] : words.first[doc + 1]]
                found = []
                for number in np.flatnonzero(likely[doc]).tolist():
                    template = coded[number]
                    wanted = np.flatnonzero(uses[:, number][text] * (text >= 0))
                    for start, end in _windows(wanted, len(template)):
                        part = text[start:end]
                        if uses[np.unique(part[part >= 0]), number].sum() < need[number]:
                            continue
                        pairs = align(part.tolist(), template)
                        if len(pairs) >= need[number]:
                            first, last = start + pairs[0][0], start + pairs[-1][0] + 1
                            found.append((-len(pairs), -len(pairs) / len(template), first, last, names[number]))
                taken: list[tuple[int, int, str]] = []
                for _, coverage, first, last, name in sorted(found):
                    if all(last <= a or first >= b for a, b, _ in taken):
                        if name not in {other for *_, other in taken}:
                            out.append((doc, name, -coverage, first, last - first))
                        taken.append((first, last, name))
            columns = list(zip(*out, strict=True)) if out else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(columns[0], pa.int64())),
                    pa.array(columns[1], pa.string()),
                    pa.array(columns[2], pa.float64()),
                    pa.array(columns[3], pa.int64()),
                    pa.array(columns[4], pa.int64()),
                ],
                names=["doc_id", "license", "coverage", "start", "n_words"],
            )

    return id_and_text(docs).where("doc_id is not null").mapInArrow(rows, RESULT)
