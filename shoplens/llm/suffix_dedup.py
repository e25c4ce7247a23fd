"""Remove byte strings that already stand earlier in the corpus, found with suffix arrays.

The corpus is cut into shards in which equal strings meet: windows that share an anchor go to one
shard, and windows around an anchor whose surroundings never differ are settled before. Each shard
gets a suffix array by induced sorting; neighbours in it with a long common prefix are repeats, and
the first of them in corpus order is the one to keep.

Texts are long next to everything else here, so they are dealt out by ``doc_id`` only once: all joins
with them read the same exchange.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.repeats import (
    PATH_COLUMNS,
    covered,
    id_and_text,
    later_windows,
    spans_by_document,
    window_rows,
)
from shoplens.llm.sequences import small_batches, text_bytes, window_paths
from shoplens.llm.storage import stored
from shoplens.llm.suffix_array import common_prefixes, suffix_array

RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"
_SHARD_BYTES = 1 << 20


def _places(texts: DataFrame, window: int, anchor: int) -> DataFrame:
    """One row per path and batch of texts: its first place, and the ``others`` in the same batch."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = window_paths(*text_bytes(batch.column("text")), window, anchor)
            doc_id = batch.column("doc_id").to_numpy()[found.text]
            order = np.lexsort((found.start, doc_id, found.content, found.anchor))
            hashes = np.stack([found.anchor[order], found.content[order]])
            new = np.append(True, (hashes[:, 1:] != hashes[:, :-1]).any(axis=0))[: len(order)]
            first, rest = order[new], order[~new]
            owner = np.cumsum(new)[~new] - 1
            # a row that repeats another of its document is at the same place, not at a later one
            moved = (doc_id[rest] != doc_id[first[owner]]) | (found.start[rest] != found.start[first[owner]])
            rest, owner = rest[moved], owner[moved]
            places = pa.StructArray.from_arrays(
                [pa.array(doc_id[rest], pa.int64()), pa.array(found.start[rest], pa.int32())], names=["doc_id", "start"]
            )
            borders = np.searchsorted(owner, np.arange(len(first) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(found.anchor[first], pa.int64()),
                    pa.array(found.content[first], pa.int64()),
                    pa.array(doc_id[first], pa.int64()),
                    pa.array(found.start[first], pa.int32()),
                    pa.array(found.count[first], pa.int32()),
                    pa.ListArray.from_arrays(pa.array(borders), places),
                ],
                names=["anchor", "content", "doc_id", "start", "count", "others"],
            )

    return texts.where("doc_id is not null").mapInArrow(
        rows, f"{PATH_COLUMNS}, others array<struct<doc_id: long, start: int>>"
    )


def _settled(places: DataFrame) -> DataFrame:
    """The paths that stand earlier too (``later``), and the first ones whose anchor has other contents."""
    contents = Window.partitionBy("anchor")
    place = F.struct("doc_id", "start")
    earliest = F.first(place).over(Window.partitionBy("anchor", "content").orderBy("doc_id", "start"))
    marked = places.withColumn("later", place > earliest).withColumn(
        "branches", F.min("content").over(contents) != F.max("content").over(contents)
    )
    return marked.where("later or branches or size(others) > 0").select(
        F.when(~F.col("later") & F.col("branches"), F.col("anchor")).alias("anchor"),
        "doc_id", "start", "count", "later", F.when(F.size("others") > 0, F.col("others")).alias("others"),
    )


def _pieces(texts: DataFrame, paths: DataFrame, window: int) -> DataFrame:
    """The bytes that each path's windows cover."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            batch = batch.filter(batch.column("spans").is_valid())
            data, first = text_bytes(batch.column("text"))
            spans = batch.column("spans")
            flat = spans.flatten()
            owner = np.repeat(np.arange(batch.num_rows), spans.value_lengths().to_numpy())
            start = flat.field("start").to_numpy()
            begin = first[owner] + start
            size = flat.field("count").to_numpy() + window - 1
            take = np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())
            offsets = pa.array(np.append(0, np.cumsum(size)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    flat.field("anchor"),
                    batch.column("doc_id").take(pa.array(owner)),
                    pa.array(start, pa.int32()),
                    pa.Array.from_buffers(
                        pa.binary(), len(size), [None, offsets.buffers()[1], pa.py_buffer(data[take].tobytes())]
                    ),
                ],
                names=["anchor", "doc_id", "start", "piece"],
            )

    wanted = paths.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "count")).alias("spans"))
    return texts.join(wanted, "doc_id", "left").mapInArrow(rows, "anchor long, doc_id long, start int, piece binary")


def _shard_repeats(shard: pa.Table, window: int) -> pa.RecordBatch:
    """Runs of windows of one shard that also start earlier in it."""
    shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    places = np.stack([shard.column("doc_id").to_numpy(), shard.column("start").to_numpy()])
    # repeated rows of a document bring the same pieces again
    shard = shard.filter(pa.array(np.append(True, (places[:, 1:] != places[:, :-1]).any(axis=0))))
    data, first = text_bytes(shard.column("piece").combine_chunks())
    size = np.diff(first)
    # a 1 ends each piece and a 0 the shard, so that no common prefix crosses a border unseen
    symbols = np.ones(len(data) + len(size) + 1, dtype=np.uint16)
    piece = np.repeat(np.arange(len(size)), size)
    symbols[np.arange(len(data)) + piece] = data.astype(np.uint16) + 2
    symbols[-1] = 0
    begin = first[:-1] + np.arange(len(size))
    order = suffix_array(symbols)
    shared = common_prefixes(np.append(symbols, np.zeros(window + 8, dtype=np.uint16)), order, window)
    # windows with at least `window` bytes before their piece ends
    starts = np.zeros(len(symbols), dtype=bool)
    count = size - window + 1
    starts[np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())] = True
    new = shared[order] < window
    groups = np.cumsum(new) - 1
    earliest = np.minimum.reduceat(order, np.flatnonzero(new))
    later = np.zeros(len(symbols), dtype=bool)
    later[order] = earliest[groups] < order
    later &= starts
    edges = np.diff(np.concatenate([[False], later, [False]]).astype(np.int8))
    run, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    owner = np.searchsorted(begin, run, side="right") - 1
    return pa.RecordBatch.from_arrays(
        [
            shard.column("doc_id").combine_chunks().take(pa.array(owner)),
            pa.array((shard.column("start").to_numpy()[owner] + run - begin[owner]).astype(np.int32)),
            pa.array((end - run + window - 1).astype(np.int32)),
        ],
        names=["doc_id", "start", "length"],
    )


def _sorted_shards(pieces: DataFrame, window: int) -> DataFrame:
    """Spans of windows that start earlier too, by a suffix array for every few anchors."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            waiting.append(batch)
            size += batch.column("piece").nbytes
            if size >= _SHARD_BYTES:
                whole = pa.Table.from_batches(waiting)
                # the last anchor may go on in the next batch
                last = int(np.searchsorted(whole.column("anchor").to_numpy(), whole.column("anchor")[-1].as_py()))
                if last:
                    yield _shard_repeats(whole.slice(0, last), window)
                waiting = whole.slice(last).combine_chunks().to_batches()
                size = sum(part.column("piece").nbytes for part in waiting)
        if waiting:
            yield _shard_repeats(pa.Table.from_batches(waiting), window)

    dealt = pieces.repartition("anchor").sortWithinPartitions("anchor")
    return dealt.mapInArrow(rows, "doc_id long, start int, length int")


def repeated_strings(texts: DataFrame, window: int = 100, anchor: int = 24, crowd: int = 10_000) -> DataFrame:
    """Spans ``doc_id, start, length`` (in bytes) whose windows also start earlier in the corpus.

    An anchor with more than ``crowd`` different surroundings would make too large a shard; its
    windows are matched one by one instead, with the same result.
    """
    settled = stored(_settled(_places(texts, window, anchor)), "settled-paths")
    length = (F.col("count") + window - 1).alias("length")
    spans = settled.where("later").select("doc_id", "start", length).unionByName(
        settled.select(F.explode("others").alias("other"), length).select("other.*", "length")
    )
    opened = settled.where("anchor is not null").select("anchor", "doc_id", "start", "count")
    crowded = stored(opened.groupBy("anchor").count().where(F.col("count") > crowd).select("anchor"), "crowded-anchors")
    if not crowded.isEmpty():
        windows = window_rows(opened.join(crowded, "anchor", "left_semi"), texts, text_bytes, window)
        spans = spans.unionByName(later_windows(windows, F.struct("doc_id", "start"), window))
        opened = opened.join(crowded, "anchor", "left_anti")
    return spans.unionByName(_sorted_shards(_pieces(texts, opened, window), window))


def remove_repeated_strings(docs: DataFrame, window: int = 100, anchor: int = 24) -> DataFrame:
    """Each document without the bytes that stand earlier in the corpus too.

    Texts are read as UTF-8 bytes. A byte goes if it lies in a string of ``window`` bytes that also
    starts earlier: in a document with a smaller ``doc_id``, or further left in the same document.
    Strings never cross documents and are judged on the texts as given. Returns ``doc_id, n_bytes,
    n_removed, n_spans`` (maximal removed runs), ``kept`` (the remaining bytes, which may begin or
    end inside a character) and ``kept_sha256`` (lower-case hex).

    A null or empty text has no bytes. A row without ``doc_id`` keeps all its bytes and is no source.
    A ``doc_id`` that repeats must repeat its text; its rows are returned alike. Columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    texts = id_and_text(docs)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            data, first = text_bytes(batch.column("text"))
            gone = covered(batch.column("spans"), first)
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            inner = first[(first > 0) & (first < len(data))]
            begins[inner] = gone[inner]
            kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
            removed, spans = (np.diff(np.append(0, np.cumsum(marks))[first]) for marks in (gone, begins))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.diff(first), pa.int64()),
                    pa.array(removed, pa.int64()),
                    pa.array(spans, pa.int64()),
                    pa.array(kept, pa.binary()),
                    pa.array([hashlib.sha256(rest).hexdigest() for rest in kept], pa.string()),
                ],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"],
            )

    spans = spans_by_document(repeated_strings(texts, window, anchor))
    return texts.join(spans, "doc_id", "left").mapInArrow(rows, RESULT)
