"""Count each document's tokens without ever producing its token ids.

A BPE tokenizer encodes every pre-token by itself, so a document's length is the sum of its
pre-tokens' lengths. Blocks of documents list their distinct pre-tokens with the documents that hold
them; the lists are dealt out by pre-token, each pre-token is encoded once where all its lists meet,
and the lengths travel back to the block, where they are added up per document.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.pretokens import split_pretokens, tokenizer_of
from shoplens.llm.repeats import id_and_text
from shoplens.llm.sequences import small_batches

_BLOCK_BYTES = 4 << 20
_DOCUMENTS = "ids array<long>, sizes array<long>"
_LISTS = f"share int, block long, pieces array<binary>, holders array<int>, docs binary, counts binary, {_DOCUMENTS}"


def _blocks(texts: DataFrame, shares: int, tokenizer: str) -> DataFrame:
    """For each block of documents and share of the pre-tokens: the pieces, and who holds them how often.

    One more row per block, without pieces, has its documents' ids and sizes.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        special = tokenizer_of(tokenizer)[1]
        task = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(small_batches(batches, limit=_BLOCK_BYTES)):
            found = split_pretokens(batch.column("text"), special)
            hashes, example, piece = np.unique(found.hashes, return_index=True, return_inverse=True)
            share = (hashes >> np.uint64(16)) % np.uint64(shares)
            order = np.argsort(share, kind="stable")
            rank = np.empty_like(order)
            rank[order] = np.arange(len(order))
            doc = np.repeat(np.arange(batch.num_rows), np.diff(found.first))
            held, counts = np.unique(rank[piece] * batch.num_rows + doc, return_counts=True)
            held, doc = np.divmod(held, batch.num_rows)
            doc = doc.astype(np.min_scalar_type(batch.num_rows))
            holders = np.bincount(held, minlength=len(order))
            cuts = np.searchsorted(share[order], np.arange(shares + 1))
            spans = np.append(0, np.cumsum(holders))
            data = found.data
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0)
            out = {
                "share": [number % shares],
                "block": [task + number],
                "pieces": [[]],
                "holders": [[]],
                "docs": [b""],
                "counts": [b""],
                "ids": [batch.column("doc_id").to_pylist()],
                "sizes": [sizes.to_pylist()],
            }
            for number_of_share, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                if a == b:
                    continue
                at = example[order[a:b]]
                out["share"].append(number_of_share)
                out["block"].append(task + number)
                out["pieces"].append(
                    [data[x:y].tobytes() for x, y in zip(found.starts[at].tolist(), found.ends[at].tolist(), strict=True)]
                )
                out["holders"].append(holders[a:b].astype(np.int32))
                out["docs"].append(doc[spans[a] : spans[b]].tobytes())
                often = counts[spans[a] : spans[b]]
                out["counts"].append(often.astype(np.min_scalar_type(often.max())).tobytes())
                out["ids"].append(None)
                out["sizes"].append(None)
            longs = pa.list_(pa.int64())
            kinds = (
                pa.int32(), pa.int64(), pa.list_(pa.binary()), pa.list_(pa.int32()), pa.binary(), pa.binary(), longs, longs
            )
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(out.values(), kinds, strict=True)], names=list(out)
            )

    return texts.mapInArrow(rows, _LISTS)


def _unsigned(data: bytes, length: int) -> np.ndarray:
    """``length`` unsigned numbers, each written in as few bytes as the largest of them needs."""
    return np.frombuffer(data, dtype=f"u{len(data) // length}")


def _partial_sums(lists: DataFrame, shares: int, tokenizer: str) -> DataFrame:
    """Encode each distinct pre-token of a share once, and sum the lengths per document of each block."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = tokenizer_of(tokenizer)[0]
        lengths: dict[bytes, int] = {}
        for batch in batches:
            docs, sums = [], []
            for at in range(batch.num_rows):
                # one list of pieces at a time in memory
                row = batch.slice(at, 1).select(["pieces", "holders", "docs", "counts"]).to_pylist()[0]
                if not row["pieces"]:
                    docs.append(b"")
                    sums.append(b"")
                    continue
                new = [piece for piece in row["pieces"] if piece not in lengths]
                encoded = encoder.encode_batch_fast([piece.decode() for piece in new], add_special_tokens=False)
                lengths.update((piece, len(found.ids)) for piece, found in zip(new, encoded, strict=True))
                each = np.array([lengths[piece] for piece in row["pieces"]], dtype=np.int64)
                weights = np.repeat(each, row["holders"])
                total = np.bincount(
                    _unsigned(row["docs"], len(weights)), weights * _unsigned(row["counts"], len(weights))
                ).astype(np.int64)
                held = np.flatnonzero(total)
                docs.append(held.astype(np.uint32).tobytes())
                sums.append(total[held].astype(np.uint32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("block"), pa.array(docs, pa.binary()), pa.array(sums, pa.binary()),
                    batch.column("ids"), batch.column("sizes"),
                ],
                names=["block", "docs", "counts", "ids", "sizes"],
            )

    # each share is a partition of its own, so that no task gets several large ones
    return lists.repartitionById(shares, F.col("share")).mapInArrow(
        rows, f"block long, docs binary, counts binary, {_DOCUMENTS}"
    )


def _block_totals(lists: pa.Table) -> pa.Table:
    """Every document of one block with the sum of its tokens over all shares."""
    documents = lists.filter(pc.is_valid(lists["ids"]))
    ids, sizes = pc.list_flatten(documents["ids"]), pc.list_flatten(documents["sizes"])
    place, tokens = (np.frombuffer(b"".join(lists[name].to_pylist()), dtype=np.uint32) for name in ("docs", "counts"))
    total = np.bincount(place, tokens, minlength=len(ids)).astype(np.int64)
    return pa.table({"doc_id": ids, "n_bytes": sizes, "n_tokens": total})


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """Tokens of each document: ``doc_id, n_bytes, n_tokens, over_limit``.

    ``tokenizer`` is the path of a byte-level ``tokenizers`` JSON file that every executor can read.
    Counts equal those of encoding the whole text without added begin or end tokens; special strings
    inside a text count as the library takes them by default. ``over_limit`` tells whether there are
    more than ``limit`` tokens.

    A null or empty text has no bytes and no tokens. Rows are counted one by one, so repeated rows and
    rows without ``doc_id`` are returned as they are. Columns other than ``doc_id`` and ``text`` are
    ignored.
    """
    texts = id_and_text(docs)
    shares = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sums = _partial_sums(_blocks(texts, shares, tokenizer), shares, tokenizer)
    counted = sums.groupBy("block").applyInArrow(_block_totals, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
