"""Find long repeated windows of a corpus without comparing all windows.

Each window's anchor is its piece with the smallest hash, so equal windows have equal anchors.
Neighbouring windows with one anchor form a path, stored as one row. An anchor that stands once in
the corpus settles all its windows at once, and so does one whose paths are all equal. Only the
few paths whose anchor leads on to different texts have to be looked at more closely.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.sequences import small_batches, span_hashes, Paths
from shoplens.llm.storage import stored

SECOND_BASE = 0xA0761D6478BD642F
PATH_COLUMNS = "anchor long, content long, doc_id long, start int, count int"


def id_and_text(docs: DataFrame, *others: str) -> DataFrame:
    """The two columns every text operator reads, and ``others``; the rest and its names don't matter."""
    return docs.select(
        docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"), *(docs[name] for name in others)
    )


def corpus_paths(texts: DataFrame, cut: Callable[[pa.Array], Paths]) -> DataFrame:
    """One row per path of every text; ``cut`` turns a column of texts into paths."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = cut(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(found.anchor, pa.int64()),
                    pa.array(found.content, pa.int64()),
                    batch.column("doc_id").take(pa.array(found.text, pa.int64())),
                    pa.array(found.start, pa.int32()),
                    pa.array(found.count, pa.int32()),
                ],
                names=["anchor", "content", "doc_id", "start", "count"],
            )

    return texts.where("doc_id is not null").mapInArrow(rows, PATH_COLUMNS)


def shared_paths(paths: DataFrame, place: Column) -> DataFrame:
    """Paths whose anchor stands at more than one ``place``, each with its ``source``.

    ``place`` orders the occurrences; ``source`` is the first place of the same path content, and
    ``branches`` tells whether the anchor also leads to other contents. Occurrences are summed up
    before they are shuffled. The joins use a scrambled key, which gives both sides a plain
    exchange, so that adaptive execution can split an anchor that a large part of the corpus shares.
    """
    placed = paths.withColumn("place", place)
    anchors = (
        placed.groupBy("anchor")
        .agg(
            F.min("place").alias("first"),
            F.max("place").alias("last"),
            (F.min("content") != F.max("content")).alias("branches"),
        )
        .where("first < last")
        .select(F.bitwise_not("anchor").alias("key"), "first", "branches")
    )
    found = stored(
        placed.withColumn("key", F.bitwise_not("anchor")).join(anchors, "key").drop("key"), "shared-paths"
    )
    branching = found.where("branches")
    contents = branching.groupBy("anchor", "content").agg(F.min("place").alias("source")).select(
        F.bitwise_not("anchor").alias("key"), "content", "source"
    )
    settled = found.where("not branches").withColumnRenamed("first", "source")
    opened = branching.drop("first").withColumn("key", F.bitwise_not("anchor")).join(contents, ["key", "content"])
    return stored(settled.unionByName(opened.drop("key")), "sourced-paths")


def spans_by_document(spans: DataFrame) -> DataFrame:
    """Gather ``doc_id, start, length`` rows to one row per document; a document's own size bounds it."""
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("spans"))


def covered(spans: pa.Array, first: np.ndarray) -> np.ndarray:
    """Mark the symbols of all texts that lie in their text's spans; ``first`` has each text's first symbol."""
    change = np.zeros(first[-1] + 1, dtype=np.int64)
    flat = spans.flatten()
    if len(flat):
        start = np.repeat(first[:-1], spans.value_lengths().fill_null(0).to_numpy()) + flat.field("start").to_numpy()
        np.add.at(change, start, 1)
        np.add.at(change, start + flat.field("length").to_numpy(), -1)
    return np.cumsum(change[:-1]) > 0


def window_rows(
    paths: DataFrame, texts: DataFrame, symbols: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], window: int
) -> DataFrame:
    """A row for each single window of the given paths: two hashes of its symbols, and its place."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            batch = batch.filter(batch.column("spans").is_valid())
            values, first = symbols(batch.column("text"))
            flat = batch.column("spans").flatten()
            owner = np.repeat(np.arange(batch.num_rows), batch.column("spans").value_lengths().to_numpy())
            count = flat.field("length").to_numpy()
            start = np.repeat(flat.field("start").to_numpy() - np.cumsum(count) + count, count) + np.arange(count.sum())
            owner = np.repeat(owner, count)
            at = first[owner] + start
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(span_hashes(values, at, at + window).view(np.int64)),
                    pa.array(span_hashes(values, at, at + window, base=SECOND_BASE).view(np.int64)),
                    batch.column("doc_id").take(pa.array(owner)),
                    pa.array(start.astype(np.int32)),
                ],
                names=["edge", "check", "doc_id", "start"],
            )

    wanted = spans_by_document(paths.select("doc_id", "start", F.col("count").alias("length")))
    return texts.join(wanted, "doc_id", "left").mapInArrow(rows, "edge long, check long, doc_id long, start int")


def later_windows(windows: DataFrame, place: Column, window: int) -> DataFrame:
    """Spans of the windows that also start at an earlier ``place``."""
    placed = windows.withColumn("place", place)
    sources = (
        placed.groupBy("edge", "check")
        .agg(F.min("place").alias("source"), F.max("place").alias("last"))
        .where("source < last")
        .select(F.bitwise_not("edge").alias("key"), "check", "source")
    )
    return (
        placed.withColumn("key", F.bitwise_not("edge"))
        .join(sources, ["key", "check"])
        .where("place > source")
        .select("doc_id", "start", F.lit(window).alias("length"))
    )
