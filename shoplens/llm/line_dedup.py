"""Drop lines that many documents share, by bitmaps of the lines that stay.

Long lines are hashed and range-partitioned by hash and document, sorted by position within, so the lines
of one document stand together and a line that a large part of the corpus shares spreads over partitions.
A pass over this order picks each document's first occurrence of a line, and only their number and the
last document are gathered per line. The result is a bitmap per document that loses lines; texts are
neither sorted nor returned.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.storage import stored

_SPACES = " \t\n\x0b\x0c\r"


def text_lines(text: Column) -> Column:
    """The lines of a text; null or empty texts are one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """What makes lines equal: the line without white space at its ends, A-Z in lower case."""
    stripped = F.btrim(line, F.lit(_SPACES))
    plain = F.octet_length(stripped) == F.char_length(stripped)
    return F.when(plain, F.lower(stripped)).otherwise(F.translate(stripped, ascii_uppercase, ascii_lowercase))


def text_mark(text: Column) -> Column:
    """A hash that tells apart rows which share a ``doc_id`` but not their text."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _bitmap(words: Column) -> Column:
    """Dense bitmap from sorted ``word, dropped`` pairs: gaps between them are words of set bits."""

    def with_gap(entry: Column, at: Column) -> Column:
        before = F.when(at > 0, F.get(words, at - 1)["word"]).otherwise(F.lit(-1))
        kept = F.array_repeat(F.lit(-1).cast("long"), (entry["word"] - before - 1).cast("int"))
        return F.concat(kept, F.array(F.bitwise_not(entry["dropped"])))

    return F.flatten(F.transform(words, with_gap))


def repeated_line_bitmaps(docs: DataFrame, least_length: int = 20, least_documents: int = 3) -> DataFrame:
    """Which lines stay, for each document that loses any: ``doc_id, text_mark, n_dropped, keep``.

    Lines whose key has at least ``least_length`` characters and stands in at least ``least_documents``
    documents go, except in the document with the largest ``doc_id`` among these, which keeps all of its
    copies. Bit ``i % 64`` of entry ``i / 64`` of ``keep`` is set if line ``i`` stays; lines beyond the last
    entry stay.

    Null and empty texts lose nothing. Rows without ``doc_id`` lose nothing and don't count as documents.
    Rows that share a ``doc_id`` are one document; each different text among them has its own bitmap,
    found by ``text_mark``. Other columns are ignored.
    """
    text = docs["text"].cast("string")
    lines = docs.where(docs["doc_id"].isNotNull()).select(
        docs["doc_id"].cast("long").alias("doc_id"), text_mark(text).alias("text_mark"),
        F.posexplode(text_lines(text)).alias("position", "line"),
    )
    keyed = lines.withColumn("key", line_key(F.col("line"))).where(F.char_length("key") >= least_length)
    # two hashes make 128 bits, enough to tell all lines of any corpus apart
    hashed = stored(
        keyed.select(F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("check"), "doc_id", "text_mark", "position"),
        "line-hashes",
    )
    ranged = hashed.repartitionByRange("hash", "check", "doc_id")
    occurrence = Window.partitionBy("hash", "check", "doc_id").orderBy("text_mark", "position")
    firsts = ranged.withColumn("occurrence", F.row_number().over(occurrence)).where("occurrence = 1")
    crowded = (
        firsts.groupBy("hash", "check")
        .agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
        .where(F.col("documents") >= least_documents)
        .select(F.bitwise_not("hash").alias("key"), "check", "keeper")
    )
    dropped = hashed.withColumn("key", F.bitwise_not("hash")).join(crowded, ["key", "check"]).where("doc_id < keeper")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("position") % 64)
    words = dropped.groupBy("doc_id", "text_mark", F.floor(F.col("position") / 64).alias("word")).agg(
        F.bit_or(bit).alias("dropped")
    )
    return words.groupBy("doc_id", "text_mark").agg(
        F.sum(F.bit_count("dropped")).alias("n_dropped"), _bitmap(F.sort_array(F.collect_list(F.struct("word", "dropped")))).alias("keep")
    )


def kept_lines(lines: Column, keep: Column) -> Column:
    """The lines that a bitmap keeps; all of them without one."""

    def stays(_: Column, at: Column) -> Column:
        word = F.get(keep, F.floor(at / 64).cast("int"))
        return word.isNull() | (F.getbit(word, at % 64) == 1)

    return F.filter(lines, stays)
