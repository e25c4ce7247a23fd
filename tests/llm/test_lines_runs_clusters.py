"""Shared lines, repeated phrases and vector clusters against plain Python on small, odd rows made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from pyspark.sql import functions as F

from shoplens.llm.line_dedup import kept_lines, line_key, repeated_line_bitmaps, text_lines, text_mark
from shoplens.llm.periodic_runs import collapse_runs, find_runs, lyndon_lengths
from shoplens.llm.queries import repeated_phrases_collapsed
from shoplens.llm.vector_clusters import cluster_vectors, reassign

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPACES = " \t\n\x0b\x0c\r"
# names that the operators use inside
CLASHING = "position string, line string, key string, hash string, keep string, vector string, cluster string, runs string"


def _plain_lines(documents, least_length, least_documents):
    """``(lines, dropped lines, kept text)`` of each document."""
    upper = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    holders = defaultdict(set)
    for doc, text in documents:
        for line in (text or "").split("\n"):
            holders[line.strip(SPACES).translate(upper)].add(doc)
    out = []
    for doc, text in documents:
        lines, kept = (text or "").split("\n"), []
        for line in lines:
            key = line.strip(SPACES).translate(upper)
            if len(key) < least_length or len(holders[key]) < least_documents or max(holders[key]) == doc:
                kept.append(line)
        out.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def test_shared_lines(spark):
    rng = random.Random(8)
    lines = ["", " ", "short", "ÉTÉ à la plage", "été à la plage", "A Line Of Words", " a line of words\t", "日本語のとても長い行です", "\x0bA\x0c"]
    lines += [f"common line number {i}" for i in range(8)]
    documents = [(i, "\n".join(rng.choices(lines, k=rng.randint(1, 200)))) for i in range(40)]
    documents += [(50, None), (51, ""), (52, "\n" * 500 + "a line of words"), (53, "\n".join(["common line number 1"] * 130))]
    rows = [(*row, *"abcdefgh") for row in documents]
    docs = spark.createDataFrame([*rows, rows[3]], f"doc_id long, text string, {CLASHING}").repartition(4)
    bitmaps = repeated_line_bitmaps(docs, 8, 3)
    joined = docs.select("doc_id", "text").join(bitmaps.withColumnRenamed("doc_id", "of"), F.col("doc_id") == F.col("of"), "left")
    found = joined.select(
        "doc_id", F.size(text_lines(F.col("text"))), F.coalesce("n_dropped", F.lit(0)),
        F.array_join(kept_lines(text_lines(F.col("text")), F.col("keep")), "\n"),
    )
    want = _plain_lines(documents, 8, 3)
    assert sorted(map(tuple, found.collect())) == sorted([*want, want[3]])


def test_lines_of_rows_that_share_an_id_or_lack_one(spark):
    line = "the same long line"
    rows = [(1, line), (1, f"other\n{line}"), (2, line), (3, line), (None, line)]
    found = repeated_line_bitmaps(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert found == []  # shorter than 20 characters
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeated_line_bitmaps(docs, 8, 3)
    marks = {row.text: row.mark for row in docs.select("text", text_mark(F.col("text")).alias("mark")).collect()}
    assert {(row.doc_id, row.text_mark): row.keep for row in found.collect()} == {
        (1, marks[line]): [~1], (1, marks[f"other\n{line}"]): [~2], (2, marks[line]): [~1]
    }
    assert repeated_line_bitmaps(docs.limit(0)).count() == 0


def test_line_key_folds_only_ascii(spark):
    keys = spark.createDataFrame([("\t ÀB É\r",), (" AB C ",)], "line string").select(line_key(F.col("line"))).collect()
    assert [row[0] for row in keys] == ["Àb É", "ab c"]


def _plain_runs(words, least_length, least_periods):
    out = []
    for q in range(1, len(words)):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            shorter = any(words[i : j + q - r] == words[i + r : j + q] for r in range(1, q))
            if j > i and j + q - i >= max(least_length, least_periods * q) and not shorter:
                out.append((i, j + q - i, q))
            i = j + 1
    return sorted(out)


def test_runs_of_random_words():
    rng = random.Random(1)
    for _ in range(1500):
        words = [rng.randrange(rng.randint(1, 4)) for _ in range(rng.randint(1, 40))]
        if rng.random() < 0.5:
            start, period = rng.randrange(len(words)), rng.randint(1, 6)
            words = [words[start + (i - start) % period] if i >= start and start + period <= len(words) else word
                     for i, word in enumerate(words)]
        assert find_runs(np.array(words), 6, 3) == _plain_runs(words, 6, 3)
        dense = np.unique(words, return_inverse=True)[1]
        want = [next((j for j in range(i + 1, len(words)) if words[j:] < words[i:]), len(words)) - i for i in range(len(words))]
        assert lyndon_lengths(dense).tolist() == want


def test_collapsed_phrases(spark):
    rng = random.Random(2)
    texts = [None, "", " \n", "one", "buy now " * 4000, "été " * 24, "a b " * 11 + "a", "\n".join(["x y z"] * 9) + " end"]
    for _ in range(60):
        words = [rng.choice("abcdefgh") * rng.randint(1, 2) for _ in range(rng.randint(1, 90))]
        start = rng.randrange(len(words))
        phrase = words[start : start + rng.randint(1, 12)]
        texts.append(rng.choice([" ", "\n", "\t "]).join(words[:start] + phrase * rng.randint(1, 9) + words[start:]))
    rows = [(i, text, *"abcdefgh") for i, text in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[4], (None, texts[5], *"abcdefgh")], f"doc_id long, text string, {CLASHING}")
    found = collapse_runs(docs).collect()
    assert len(found) == len(texts) + 2
    for row in found:
        words = WORD.findall(texts[5 if row.doc_id is None else row.doc_id] or "")
        runs = _plain_runs(words, 24, 3) if len(words) < 1000 else [(0, 8000, 2)]
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert (row.n_words, [tuple(run) for run in row.runs]) == (len(words), runs)
        assert row.collapsed_text == " ".join(word for i, word in enumerate(words) if i not in gone)
    with pytest.raises(ValueError, match="three periods"):
        collapse_runs(docs, least_periods=2)
    most = {row.doc_id: (row.n_runs, row.start, row.length, row.period, row.exponent_milli) for row in repeated_phrases_collapsed(docs).collect()}
    assert most[4] == (1, 0, 8000, 2, 4_000_000) and most[0] == (0, None, None, None, None)
    assert repeated_phrases_collapsed(docs.limit(0)).count() == 0


def _plain_clusters(vectors, first, rounds):
    centroids = vectors[first].copy()
    for left in range(rounds, -1, -1):
        apart = np.stack([((vectors - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=1)
        cluster = apart.argmin(axis=1)
        if left:
            for k in range(len(centroids)):
                if (cluster == k).any():
                    centroids[k] = vectors[cluster == k].sum(axis=0) // (cluster == k).sum()
    return cluster, apart[np.arange(len(vectors)), cluster], centroids


def test_clusters(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(5, 4))[rng.integers(0, 5, 400)] * 3 + rng.normal(size=(400, 4))).round(1)
    vectors[:150] = vectors[0]  # a large group of equal vectors
    rows = [(i, vector.tolist(), *"abcdefgh") for i, vector in enumerate(vectors)]
    odd = [None, [], [1.0, 2.0], [1.0, None, 2.0, 3.0], [1.0, math.nan, 2.0, 3.0], [1.0, math.inf, 2.0, 3.0], [1e30, 0.0, 0.0, 0.0]]
    rows += [(1000 + i, vector, *"abcdefgh") for i, vector in enumerate(odd)]
    frame = spark.createDataFrame(rows, f"vec_id long, embedding array<double>, {CLASHING}").repartition(3)
    members, centroids = cluster_vectors(frame, count=7, rounds=6, width=4, scale=10)
    order = frame.where("vec_id < 400").select("vec_id").orderBy(F.sha2(F.concat(F.lit("1:"), "vec_id"), 256)).limit(7)
    want = _plain_clusters(np.floor(vectors * 10).astype(np.int64), [row.vec_id for row in order.collect()], 6)
    found = sorted(members.collect())
    assert [row.vec_id for row in found] == list(range(400))
    assert [row.cluster for row in found] == want[0].tolist() and [row.distance for row in found] == want[1].tolist()
    assert [row.centroid for row in centroids.orderBy("cluster").collect()] == want[2].tolist()


def test_few_vectors_and_repeated_ones(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [5.0, 5.0])], "vec_id long, embedding array<float>")
    members, centroids = cluster_vectors(frame, count=9, width=2, scale=1)
    assert sorted((row.vec_id or 0, row.cluster, row.distance) for row in members.collect()) == [(0, 2, 0), (1, 0, 0), (1, 0, 0)]
    assert centroids.count() == 3
    assert [part.count() for part in cluster_vectors(frame.limit(0), width=2)] == [0, 0]


def test_bounds_spare_most_distances():
    rng = np.random.default_rng(5)
    vectors = rng.integers(-3, 4, size=(500, 8)) + 100 * rng.integers(0, 4, size=(500, 1))
    history = np.stack([np.repeat(100 * np.arange(4)[:, None], 8, axis=1) + shift for shift in (0, 1, 0, 1)])
    squared, seen = np.zeros((2, 500, 4), dtype=np.int64)
    cluster = np.zeros(500, dtype=np.int64)
    for now in range(1, 5):
        cluster = reassign(vectors, cluster, squared, seen, history[:now])
        assert cluster.tolist() == ((vectors[:, None] - history[now - 1]) ** 2).sum(axis=2).argmin(axis=1).tolist()
    assert not seen.any()  # the first distances were enough for all later rounds
