"""Group documents whose sets of word shingles are nearly equal, exactly.

Each set is hashed to a parity sketch: every shingle flips bits in one of the sketch's words, so two
sketches can differ in no more words than the sets differ in shingles. Sets that are similar enough
differ in a bounded number of shingles, so with one word more than that bound at least one word must
be equal: joining on single sketch words, per band of set sizes, finds every link. A finer sketch
with one bit flip per shingle then bounds the difference from below, and what is left is verified on
the shingles themselves.

Equal sets are one class from the start, and links are only looked for between classes that no
earlier link connects, so a large group of copies costs no more than its rows.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.repeats import id_and_text
from shoplens.llm.sequences import mix, small_batches, span_hashes, split_words, word_hashes
from shoplens.llm.storage import stored

_BAND_GROWTH = 1.4
_FINE_BITS = 1024
_BLOCK_MEMBERS = 2000  # of one sketch word that are compared with each other in one go


def _shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text in ascending order, and each text's first one."""
    words = split_words(texts, lower=True)
    hashes = word_hashes(words)
    count = np.diff(words.first)
    whole = np.minimum(count, width)
    number = np.where(count > 0, count - whole + 1, 0)
    owner = np.repeat(np.arange(len(count)), number)
    start = np.repeat(words.first[:-1] - np.cumsum(number) + number, number) + np.arange(number.sum())
    values = span_hashes(hashes, start, start + whole[owner])
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    keep = np.ones(len(values), dtype=bool)
    keep[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[keep], np.searchsorted(owner[keep], np.arange(len(count) + 1))


def _bands(largest: int) -> np.ndarray:
    """First set size of each band, up to one past ``largest``."""
    bounds = [1]
    while bounds[-1] <= largest:
        bounds.append(max(bounds[-1] + 1, int(bounds[-1] * _BAND_GROWTH)))
    return np.array(bounds)


def _most_different(total: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Most shingles in which two linked sets can differ, given the sum of their sizes."""
    return total * (100 - percent) // (100 + percent)


def _sketch_words(values: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The sketch words of every set for its band, and for the next one if a partner could be there.

    Words that no shingle flips are equal in many sets and left out, as long as the others are more than
    the words in which linked sets can differ. Of two linked sets, either one of them has enough other
    words, so that they share one, or both keep all their words.
    """
    size = np.diff(first)
    bounds = _bands(3 * int(size.max(initial=1)) + 9)  # two bands past the largest set
    band = np.searchsorted(bounds, size, side="right") - 1
    sets, joined = np.arange(len(size)), band
    near = np.flatnonzero((size > 0) & (100 * size >= percent * bounds[band + 1]))
    sets, joined = np.append(sets, near), np.append(joined, band[near] + 1)
    limit = bounds[joined + 1] - 1
    least = _most_different(2 * limit, percent) + 1
    words = least + np.where(least > 1, least // 8, 0)
    used = (size[sets] > 0) & (words > 1)
    sets, joined, words, least = sets[used], joined[used], words[used], least[used]
    begin = np.cumsum(words) - words
    count = size[sets]
    at = np.repeat(first[sets] - np.cumsum(count) + count, count) + np.arange(count.sum())
    shingle = mix(values[at])
    slot = np.repeat(begin, count) + (shingle >> np.uint64(20)).astype(np.int64) % np.repeat(words, count)
    order = np.argsort(slot, kind="stable")
    slot = slot[order]
    heads = np.flatnonzero(np.append(True, slot[1:] != slot[:-1])) if len(slot) else slot
    sketch = np.zeros(words.sum(), dtype=np.uint64)
    flipped = np.zeros(len(sketch), dtype=bool)
    flipped[slot[heads]] = True
    owner = np.repeat(np.arange(len(sets)), words)
    kept = flipped | (np.bincount(owner, flipped, minlength=len(sets)) < least)[owner]
    if len(slot):
        sketch[slot[heads]] = np.bitwise_xor.reduceat(mix(shingle[order] + np.uint64(1)), heads)
    place = np.arange(len(sketch)) - np.repeat(begin, words)
    key = (np.repeat(joined, words) << 40) + place
    return sets[owner[kept]], mix(sketch ^ mix(key.astype(np.uint64)))[kept]


def _set_ids(values: np.ndarray, first: np.ndarray, salt: int) -> np.ndarray:
    """A hash of each whole set."""
    total = np.append(np.uint64(0), np.cumsum(mix(values + np.uint64(salt))))
    return (total[first[1:]] - total[first[:-1]]).view(np.int64)


def _fine_sketches(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """A sketch of each set in which every shingle flips one bit."""
    sets = len(first) - 1
    slot = (mix(values) >> np.uint64(8)).astype(np.int64) % _FINE_BITS
    bits = np.zeros(sets * _FINE_BITS, dtype=np.uint8)
    np.bitwise_xor.at(bits, np.repeat(np.arange(sets) * _FINE_BITS, np.diff(first)) + slot, 1)
    borders = np.arange(sets + 1, dtype=np.int32) * (_FINE_BITS // 64)
    return pa.ListArray.from_arrays(pa.array(borders), pa.array(np.packbits(bits).view(np.int64)))


def _measured(texts: DataFrame, width: int) -> DataFrame:
    """Each document's set size, two hashes of its whole set, and the set's fine sketch."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            values, first = _shingles(batch.column("text"), width)
            columns = [np.diff(first), _set_ids(values, first, 3), _set_ids(values, first, 5)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    *(pa.array(column, pa.int64()) for column in columns),
                    _fine_sketches(values, first),
                ],
                names=["doc_id", "n_shingles", "set_id", "set_check", "bits"],
            )

    return texts.mapInArrow(rows, "doc_id long, n_shingles long, set_id long, set_check long, bits array<long>")


def _sketches(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """A row for each sketch word of each set; equal sets of one batch count once."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            values, first = _shingles(batch.column("text"), width)
            ids = _set_ids(values, first, 3)
            owner, words = _sketch_words(values, first, percent)
            once = np.zeros(len(ids), dtype=bool)
            once[np.unique(ids, return_index=True)[1]] = True
            yield pa.RecordBatch.from_arrays(
                [pa.array(words[once[owner]].view(np.int64)), pa.array(ids[owner[once[owner]]])], names=["word", "set_id"]
            )

    return texts.where("doc_id is not null").mapInArrow(rows, "word long, set_id long")


def _long_sketch(values: np.ndarray) -> bytes:
    """The size of a set, and a sketch of it that has four to eight bits for every shingle."""
    bits = max(64, 1 << int(4 * len(values) - 1).bit_length())
    flips = np.bincount((mix(values) >> np.uint64(8)).astype(np.int64) & (bits - 1), minlength=bits)
    return struct.pack("<q", len(values)) + np.packbits((flips & 1).astype(np.uint8)).tobytes()


def _sketches_near(one: memoryview, other: memoryview, percent: int) -> bool:
    """Whether two long sketches leave room for a link."""
    size = sum(struct.unpack_from("<q", sketch)[0] for sketch in (one, other))
    short, long = sorted((np.frombuffer(sketch[8:], dtype=np.uint8) for sketch in (one, other)), key=len)
    while len(long) > len(short):
        long = long[: len(long) // 2] ^ long[len(long) // 2 :]  # the sketch of the same set with half the bits
    return (100 + percent) * int(np.bitwise_count(short ^ long).sum()) <= (100 - percent) * size


def _sets_link(one: memoryview, other: memoryview, percent: int) -> bool:
    """Whether two sets of shingles are similar enough."""
    one, other = (np.frombuffer(values, dtype=np.uint64) for values in (one, other))
    at = np.minimum(np.searchsorted(one, other), len(one) - 1)
    common = int((one[at] == other).sum())
    return 100 * common >= percent * (len(one) + len(other) - common)


def _verified(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose shingle sets are similar enough.

    Only their own texts are cut again: first for sketches as long as the sets need, which rule out most
    unlike pairs, then for the sets themselves.
    """

    def contents(wanted: DataFrame, content: Callable[[np.ndarray], bytes]) -> DataFrame:
        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches):
                values, first = _shingles(batch.column("text"), width)
                sets = [content(values[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], names=["doc_id", "content"])

        return texts.join(wanted, "doc_id").mapInArrow(rows, "doc_id long, content binary").dropDuplicates(["doc_id"])

    for content, fits in ((_long_sketch, _sketches_near), (np.ndarray.tobytes, _sets_link)):

        def fitting(batches: Iterator[pa.RecordBatch], fits=fits) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sides = (batch.column("left"), batch.column("right"))
                keep = [fits(*(memoryview(side[i].as_buffer()) for side in sides), percent) for i in range(batch.num_rows)]
                yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

        pairs = stored(pairs, "likely-pairs")
        wanted = pairs.selectExpr("a as doc_id").union(pairs.selectExpr("b as doc_id")).distinct()
        sets = stored(contents(wanted, content), "set-contents")
        with_left = pairs.join(sets.selectExpr("doc_id as a", "content as left"), "a")
        both = with_left.join(sets.selectExpr("doc_id as b", "content as right"), "b").select("a", "b", "left", "right")
        pairs = both.mapInArrow(fitting, "a long, b long")
    return pairs


def _may_link(percent: int):
    """Whether sizes and fine sketches of ``a`` and ``b`` leave room for a link."""
    flipped = "aggregate(zip_with(a_bits, b_bits, (x, y) -> bit_count(x ^ y)), 0, (s, x) -> s + x)"
    return F.expr(
        f"100 * least(a_size, b_size) >= {percent} * greatest(a_size, b_size)"
        f" and {100 + percent} * {flipped} <= {100 - percent} * (a_size + b_size)"
    )


def _likely_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of different components that share a ``word`` and may link, by sizes and fine sketches.

    ``members`` has ``word, members`` (how many share it), ``class, component, size, bits``. Members of a word are
    compared in memory and only likely pairs are put out. Those of a common word are dealt into blocks, and
    each two blocks meet in a cell of their own, so that no task holds more than a few blocks.
    """
    blocks = F.ceil(F.col("members") / _BLOCK_MEMBERS).cast("int")
    block = F.pmod(F.xxhash64("class"), blocks).cast("int")
    cells = F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.least("block", other) * blocks + F.greatest("block", other))
    dealt = members.withColumn("block", block).withColumn("cell", F.explode(cells)).drop("members")

    def compared(batch: pa.Table) -> pa.RecordBatch:
        word, cell, block, name, component, size = (
            batch.column(c).to_numpy() for c in ("word", "cell", "block", "class", "component", "size")
        )
        bits = batch.column("bits").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(batch.num_rows, -1)
        new = np.append(True, (word[1:] != word[:-1]) | (cell[1:] != cell[:-1]))
        group, starts = np.cumsum(new) - 1, np.flatnonzero(new)
        # where two blocks meet, each has been compared with itself elsewhere
        within = (np.minimum.reduceat(block, starts) == np.maximum.reduceat(block, starts))[group]
        found, at, apart = [np.zeros((0, 2), dtype=np.int64)], np.arange(batch.num_rows), 0
        while len(at):
            apart += 1
            at = at[at + apart < batch.num_rows]
            at = at[group[at + apart] == group[at]]
            other = at + apart
            fits = (component[at] != component[other]) & (within[at] | (block[at] != block[other]))
            fits &= 100 * np.minimum(size[at], size[other]) >= percent * np.maximum(size[at], size[other])
            one, other = at[fits], other[fits]
            flipped = np.bitwise_count(bits[one] ^ bits[other]).sum(axis=1, dtype=np.int64)
            near = (100 + percent) * flipped <= (100 - percent) * (size[one] + size[other])
            found.append(np.sort(np.stack([name[one[near]], name[other[near]]], axis=1), axis=1))
        pairs = np.unique(np.concatenate(found), axis=0)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.table({})
        for batch in batches:
            held = pa.concat_tables([held, pa.Table.from_batches([batch])] if held.num_rows else [pa.Table.from_batches([batch])])
            word, cell = held.column("word").to_numpy(), held.column("cell").to_numpy()
            # the last group may go on in the next batch
            others = np.flatnonzero((word != word[-1:]) | (cell != cell[-1:]))
            if len(others):
                yield compared(held.slice(0, others[-1] + 1))
                held = held.slice(others[-1] + 1)
        if held.num_rows:
            yield compared(held)

    ordered = dealt.repartition("word", "cell").sortWithinPartitions("word", "cell")
    return ordered.mapInArrow(rows, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Each document's group of near duplicates: ``doc_id, n_shingles, component_id``.

    Texts are lower-cased (A-Z) and cut at white space; a set holds the distinct runs of ``width``
    words, or the whole text as one if it is shorter. Two documents link if the sets' intersection is
    at least ``percent`` hundredths of their union; ``component_id`` is the smallest ``doc_id`` that
    links lead to, a document's own id included.

    A text without words, or null, has an empty set and links with nothing. A row without ``doc_id``
    is a group of its own, with a null id. Repeated rows are returned alike. Columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    texts = id_and_text(docs)
    if percent < 75:
        raise ValueError("sets of less than three quarters in common can lie more than one size band apart")
    sketched = stored(_measured(texts, width), "set-ids")
    sets = sketched.where("doc_id is not null and n_shingles > 0")
    classes = stored(
        sets.groupBy("set_id", "set_check", "n_shingles").agg(
            F.min("doc_id").alias("class"), F.first("bits").alias("bits")
        ),
        "set-classes",
    )

    others = Window.partitionBy("word")
    words = _sketches(texts, width, percent).withColumn("low", F.min("set_id").over(others))
    words = words.withColumn("high", F.max("set_id").over(others)).where("low < high")
    members = words.select("word", "set_id").distinct()
    members = stored(members.join(classes, "set_id").select("word", "class"), "sketch-members")

    fine = classes.selectExpr("class as doc_id", "n_shingles as size", "bits")
    a, b = (fine.select(*(F.col(c).alias(f"{side}_{c}") for c in fine.columns)) for side in "ab")

    # first each class against the smallest one that shares a sketch word
    heads = members.groupBy("word").agg(F.min("class").alias("a")).selectExpr("~word as key", "a")
    stars = members.withColumn("key", F.bitwise_not("word")).join(heads, "key").where("class != a")
    stars = stars.select("a", F.col("class").alias("b")).distinct()
    likely = stars.join(a, F.col("a") == F.col("a_doc_id")).join(b, F.col("b") == F.col("b_doc_id"))
    links = stored(_verified(likely.where(_may_link(percent)).select("a", "b"), texts, width, percent), "star-links")

    # then only classes that share a word and that no link has connected yet
    groups = connected_components(links)
    grouped = members.join(groups, F.col("class") == F.col("node"), "left").select(
        "word", "class", F.coalesce("component", "class").alias("component")
    )
    split = grouped.groupBy("word").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("members")
    )
    split = split.where("low < high").select(F.bitwise_not("word").alias("key"), "members")
    apart = grouped.withColumn("key", F.bitwise_not("word")).join(split, "key").drop("key")
    apart = apart.join(fine, F.col("class") == F.col("doc_id")).drop("doc_id")
    more = _verified(_likely_pairs(apart, percent), texts, width, percent)
    groups = connected_components(links.unionByName(more))

    labels = classes.join(groups, F.col("class") == F.col("node"), "left").select(
        F.bitwise_not("set_id").alias("key"), "set_check", "n_shingles", F.coalesce("component", "class").alias("component")
    )
    keyed = sketched.select(
        "doc_id", "n_shingles", "set_check", F.when(F.col("n_shingles") > 0, F.bitwise_not("set_id")).alias("key")
    )
    return keyed.join(labels, ["key", "set_check", "n_shingles"], "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
    )
