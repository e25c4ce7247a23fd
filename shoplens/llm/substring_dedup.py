"""Remove long word passages that an earlier document already holds.

Every run of ``window`` words is an edge of a De Bruijn graph over the corpus. Edges that follow
each other without a branch are kept as one compact path from the start: a join on the paths'
anchors shows which paths occur again, and their source coordinates say where first. Only where an
anchor leads on to different texts is a path broken up into its single edges, which are then joined
on their own. No pair of documents is ever formed, so a passage that a third of the corpus shares
costs one row per occurrence.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.repeats import (
    corpus_paths,
    covered,
    id_and_text,
    later_windows,
    shared_paths,
    spans_by_document,
    window_rows,
)
from shoplens.llm.sequences import small_batches, split_words, window_paths, word_hashes
from shoplens.llm.storage import stored

RESULT = "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string"


def _hashed_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(column)
    return word_hashes(words), words.first


def repeated_passages(texts: DataFrame, window: int = 50, anchor: int = 24) -> DataFrame:
    """Spans ``doc_id, start, length`` (in words) whose windows also start in a smaller doc_id.

    Spans may overlap. Windows count only within one document.
    """

    paths = shared_paths(
        corpus_paths(texts, lambda column: window_paths(*_hashed_words(column), window, anchor)), F.col("doc_id")
    )
    whole = paths.where("doc_id > source").select("doc_id", "start", (F.col("count") + window - 1).alias("length"))
    opened = paths.where("branches and doc_id = source")
    edges = stored(window_rows(opened, texts, _hashed_words, window), "edges")
    return whole.unionByName(later_windows(edges, F.col("doc_id"), window))


def remove_repeated_passages(docs: DataFrame, window: int = 50, anchor: int = 24) -> DataFrame:
    """Each document without the words that an earlier document's passages cover.

    Words are runs of anything but white space. A word goes if it lies in a run of ``window`` words
    of its document that also starts in a document with a smaller ``doc_id``; passages are judged on
    the texts as given, not on what is left. Returns ``doc_id, n_words, n_removed, kept_text``
    (kept words joined by one space) and ``kept_sha256`` (lower-case hex of its UTF-8 bytes).

    A null or empty text has no words. A row without ``doc_id`` keeps all its words and is no source.
    Repeated rows of one document are all returned alike; they don't remove each other. Columns other
    than ``doc_id`` and ``text`` are ignored. ``anchor`` (at most ``window``) only affects speed.
    """
    texts = id_and_text(docs)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words = split_words(batch.column("text"))
            gone = covered(batch.column("spans"), words.first)
            kept_texts = []
            for first, last in zip(words.first[:-1], words.first[1:], strict=True):
                keep = ~gone[first:last]
                pairs = zip(words.starts[first:last][keep].tolist(), words.ends[first:last][keep].tolist(), strict=True)
                data = words.data[words.starts[first] : words.ends[last - 1]].tobytes() if last > first else b""
                base = words.starts[first] if last > first else 0
                kept_texts.append(b" ".join([data[a - base : b - base] for a, b in pairs]))
            total = np.append(0, np.cumsum(gone))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.diff(words.first), pa.int64()),
                    pa.array(total[words.first[1:]] - total[words.first[:-1]], pa.int64()),
                    pa.array(kept_texts, pa.binary()).cast(pa.string()),
                    pa.array([hashlib.sha256(text).hexdigest() for text in kept_texts], pa.string()),
                ],
                names=["doc_id", "n_words", "n_removed", "kept_text", "kept_sha256"],
            )

    spans = spans_by_document(repeated_passages(texts, window, anchor))
    return texts.join(spans, "doc_id", "left").mapInArrow(rows, RESULT)
