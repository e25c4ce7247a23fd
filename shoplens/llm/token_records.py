"""Write documents as token ids in binary record files, and read them back.

A record is framed so that a reader can check it and skip to the next one:

    length of the data    8 bytes, little-endian
    masked CRC-32 of those 8 bytes    4 bytes
    data: the doc_id (8 bytes, signed), the bytes of an id (1 byte: 2 or 4), then the token ids
    masked CRC-32 of the data    4 bytes
    a line feed

Masking rotates a checksum and adds a constant, so that data which itself holds checksums stays
well checked. Files follow each other in ascending ``doc_id`` or a given order; a separate index has the place of each
record, for loaders that read in shuffled order.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.pretokens import split_pretokens, tokenizer_of
from shoplens.llm.repeats import id_and_text
from shoplens.llm.sequences import small_batches
from shoplens.llm.storage import as_text

_FILE_BYTES = 12 << 20  # of text; the records of a file are read by one task
_KNOWN_PIECES = 1 << 19  # pre-tokens that a worker remembers
_LEARNED_AT_ONCE = 1 << 11  # the library's results take many times the memory of the ids


def masked_crc(data: bytes) -> int:
    """CRC-32 rotated right by 15 bits plus a constant."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    """One record without its line feed."""
    length = struct.pack("<Q", len(data))
    return b"".join([length, struct.pack("<I", masked_crc(length)), data, struct.pack("<I", masked_crc(data))])


class _Encoder:
    """Token ids of whole texts; each distinct pre-token is encoded once and remembered."""

    def __init__(self, tokenizer: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.special = tokenizer_of(tokenizer)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, dtype=np.uint64)
        self.starts = self.lengths = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        found: list[list[int]] = []
        for at in range(0, len(pieces), _LEARNED_AT_ONCE):
            some = pieces[at : at + _LEARNED_AT_ONCE]
            found += (x.ids for x in self.tokenizer.encode_batch_fast(some, add_special_tokens=False))
        lengths = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        starts = len(self.ids) + np.cumsum(lengths) - lengths
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), dtype=np.uint32, count=lengths.sum()))
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.starts, self.lengths = np.insert(self.starts, at, starts), np.insert(self.lengths, at, lengths)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and each text's first id (one more entry than texts)."""
        found = split_pretokens(texts, self.special)
        hashes, example, piece = np.unique(found.hashes, return_index=True, return_inverse=True)
        if len(self.hashes) > _KNOWN_PIECES:
            self._forget()
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        new = self.hashes[at] != hashes if len(self.hashes) else np.ones(len(hashes), dtype=bool)
        if new.any():
            spans = zip(found.starts[example[new]].tolist(), found.ends[example[new]].tolist(), strict=True)
            self._learn(hashes[new], [found.data[a:b].tobytes().decode() for a, b in spans])
        known = np.searchsorted(self.hashes, hashes)[piece]
        lengths = self.lengths[known]
        ends = np.append(0, np.cumsum(lengths))
        at = np.repeat(self.starts[known] - ends[:-1], lengths) + np.arange(ends[-1])
        return self.ids[at], ends[found.first]


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> _Encoder:
    """One encoder for all tasks of a worker, so that it remembers what earlier tasks have encoded."""
    return _Encoder(tokenizer)


def write_token_records(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int = 2, order: Sequence[str] = ()
) -> None:
    """Encode every document and write ``folder``/records and ``folder``/index.

    ``tokenizer`` is the path of a byte-level ``tokenizers`` JSON file that every executor can read;
    no begin or end tokens are added but ``end_id`` after each document. A null or empty text becomes
    ``end_id`` alone. Rows without ``doc_id`` can't be addressed and are left out; repeated rows are
    written as often as they come. Records stand in ascending order of the columns named in ``order``, then
    of ``doc_id``; other columns are ignored. The index has ``doc_id, file, offset, n_bytes, n_tokens`` of each record.
    """
    texts = id_and_text(docs, *order).where("doc_id is not null")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        kind = f"<u{encoder.width}"
        end = np.array([end_id], dtype=kind).tobytes()
        for batch in small_batches(batches):
            ids, first = encoder.encode(batch.column("text"))
            ids = ids.astype(kind)
            records = [
                frame(struct.pack("<qB", doc, encoder.width) + ids[a:b].tobytes() + end)
                for doc, a, b in zip(batch.column("doc_id").to_pylist(), first[:-1], first[1:], strict=True)
            ]
            yield pa.RecordBatch.from_arrays([as_text(records)], names=["record"])

    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = texts.repartitionByRange(1 + size // _FILE_BYTES, *order, "doc_id").sortWithinPartitions(*order, "doc_id")
    # the text writer puts out bytes as they are and ends each row with a line feed
    ordered.select("doc_id", "text").mapInArrow(rows, "record string").write.text(f"{folder}/records")
    spark = docs.sparkSession
    _records(spark, folder).select("doc_id", "file", "offset", "n_bytes", "n_tokens").write.parquet(f"{folder}/index")


def _records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record with its place, its number of ids and their checksum; a damaged one raises an error."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("file").to_pylist(), batch.column("content"), strict=True):
                data, at, ids, found = memoryview(content.as_buffer()).cast("B"), 0, 0, []
                while at < len(data):
                    length, check = struct.unpack_from("<QI", data, at)
                    body = data[at + 12 : at + 12 + length]
                    if check != masked_crc(data[at : at + 8]) or data[at + 12 + length : at + 17 + length] != (
                        struct.pack("<I", masked_crc(body)) + b"\n"
                    ):
                        raise ValueError(f"{name}: damaged record at byte {at}")
                    doc_id, width = struct.unpack_from("<qB", body)
                    tokens = np.frombuffer(body[9:], dtype=f"<u{width}").astype("<u4")
                    found.append((doc_id, name, at, length + 17, ids, len(tokens), zlib.crc32(tokens.tobytes())))
                    at, ids = at + length + 17, ids + len(tokens)
                columns = ("doc_id", "file", "offset", "n_bytes", "ids_before", "n_tokens", "ids_crc32")
                kinds = (pa.int64(), pa.string(), *[pa.int64()] * 5)
                values = zip(*found, strict=True) if found else [[]] * 7
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, kind) for v, kind in zip(values, kinds, strict=True)], names=list(columns)
                )

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{folder}/records")
    named = files.select(F.element_at(F.split("path", "/"), -1).alias("file"), "content")
    return named.mapInArrow(
        rows,
        "doc_id long, file string, offset long, n_bytes long, ids_before long, n_tokens long, ids_crc32 long",
    )


def read_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """What the record files hold: ``doc_id, start, n_tokens, ids_crc32``, and each record's place.

    ``start`` counts the ids of all records before; ``ids_crc32`` is the CRC-32 of the record's ids as
    little-endian 32-bit integers. Every checksum is verified on the way.
    """
    # one row per file is enough to know where each file begins
    files = spark.read.parquet(f"{folder}/index").groupBy("file").agg(F.sum("n_tokens").alias("ids"))
    number = F.regexp_extract("file", "part-([0-9]+)", 1).cast("long")  # as text, longer numbers would come too early
    before = Window.orderBy(number).rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before"))
    return _records(spark, folder).join(files, "file").select(
        "doc_id", (F.col("before") + F.col("ids_before")).alias("start"), "n_tokens", "ids_crc32", "file", "offset", "n_bytes"
    )
