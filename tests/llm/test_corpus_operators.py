"""Corpus operators against plain Python on small, odd rows. All texts are made up for the tests."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import random
import re
import shutil
import subprocess
import sys
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

import corpus_pipeline
from shoplens.llm import shingle_join
from shoplens.llm.decontamination import _overlap, benchmark_overlaps, shared_run
from shoplens.llm.license_scan import align, scan_licenses
from shoplens.llm.licenses import LICENSE_TEXTS
from shoplens.llm.pretokens import split_pretokens
from shoplens.llm.quality_rules import apply_quality_rules
from shoplens.llm.shingle_join import near_duplicate_groups
from shoplens.llm.source_mix import mix_sources, mixed_documents
from shoplens.llm.substring_dedup import remove_repeated_passages
from shoplens.llm.suffix_array import suffix_array
from shoplens.llm.suffix_dedup import remove_repeated_strings, repeated_strings
from shoplens.llm.token_counts import count_tokens
from shoplens.llm.token_records import _Encoder, read_token_records, write_token_records
from shoplens.llm.warc import payload_digest, read_warc, salvage, write_warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, source string, spans string, word string, anchor string, key string"


def _texts() -> list[str | None]:
    rng = random.Random(5)
    vocabulary = ["été", "naïve", "x#", "A&B", "don't", "1²", "日本", *("".join(rng.choices("abcde", k=4)) for _ in range(60))]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(5, 120))) for _ in range(40)]
    for _ in range(30):
        words = rng.choice(texts).split(" ")
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts.append(rng.choice([" ", "\n", "\t "]).join(words))
    spam = "buy now " * 3000
    return [*texts, None, "", " \n ", "one", "a b", spam, spam, texts[0] + "\n" + texts[0], "cut <|endoftext|> here"]


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [(i * 3, text, f"s{i % 4}" if i % 5 else None, "x", "y", "z", "k") for i, text in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[1], (None, "no id", None, None, None, None, None)], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def texts():
    return {i * 3: text or "" for i, text in enumerate(_texts())}


def test_repeated_passages(corpus, texts):
    size, first, want = 12, {}, {}
    for doc, text in texts.items():
        words = WORD.findall(text)
        gone = set()
        for i in range(len(words) - size + 1):
            if first.setdefault(tuple(words[i : i + size]), doc) < doc:
                gone.update(range(i, i + size))
        want[doc] = len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)
    found = remove_repeated_passages(corpus, window=size, anchor=5).collect()
    assert len(found) == len(texts) + 2
    for row in found:
        if row.doc_id is not None:
            assert (row.n_words, row.n_removed, row.kept_text) == want[row.doc_id]
            assert row.kept_sha256 == hashlib.sha256(row.kept_text.encode()).hexdigest()


@pytest.mark.parametrize("crowd", [10_000, 2])
def test_repeated_strings(corpus, texts, crowd, monkeypatch):
    monkeypatch.setattr(repeated_strings, "__defaults__", (100, 24, crowd))
    size, seen, want = 40, set(), {}
    for doc, text in texts.items():
        data = text.encode()
        gone = bytearray(len(data))
        for i in range(len(data) - size + 1):
            if data[i : i + size] in seen:
                gone[i : i + size] = b"\1" * size
            seen.add(data[i : i + size])
        kept = hashlib.sha256(bytes(byte for byte, lost in zip(data, gone, strict=True) if not lost)).hexdigest()
        want[doc] = len(data), sum(gone), len([run for run in gone.split(b"\0") if run]), kept
    found = remove_repeated_strings(corpus, window=size, anchor=12).collect()
    assert len(found) == len(texts) + 2
    for r in found:
        assert r.doc_id is None or (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == want[r.doc_id]


def test_repeated_rows_keep_their_text(spark):
    text = " ".join(f"word{i}" for i in range(70))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string")
    for parts in (1, 3):
        found = remove_repeated_strings(docs.repartition(parts)).collect()
        assert sorted((r.doc_id, r.n_removed) for r in found) == [(1, 0), (1, 0), (2, len(text))]


def test_suffix_array():
    rng = np.random.default_rng(2)
    for _ in range(300):
        symbols = np.append(rng.integers(1, rng.integers(2, 6), rng.integers(1, 50)), 0)
        assert suffix_array(symbols).tolist() == sorted(range(len(symbols)), key=lambda i: symbols[i:].tolist())


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates(corpus, texts, width, percent):
    sets = {}
    for doc, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[doc] = {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    group = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {doc: low if of == high else of for doc, of in group.items()}
    found = near_duplicate_groups(corpus, width, percent).collect()
    assert len(found) == len(texts) + 2
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == {
        doc: (len(sets[doc]), group[doc]) for doc in sets
    }


def test_unlike_documents_with_a_common_passage(spark, monkeypatch):
    """Very many documents share most sketch words but no link; blocks of them are compared in turn."""
    monkeypatch.setattr(shingle_join, "_BLOCK_MEMBERS", 6)
    rng = random.Random(6)
    notice = [f"n{i}" for i in range(60)]
    documents = [notice + [f"d{doc}w{i}" for i in range(40)] for doc in range(90)]
    for doc in range(0, 90, 10):  # near copies of some of them
        copy = list(documents[doc])
        copy[rng.randrange(60, 100)] = "other"
        documents.append(copy)
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(documents)], "doc_id long, text string")
    found = {row.doc_id: row.component_id for row in near_duplicate_groups(docs).collect()}
    assert found == {i: (i - 90) * 10 if i >= 90 else i for i in range(99)}


def test_tokens(spark, corpus, texts, scratch_dir):
    encoder = Tokenizer.from_file(TOKENIZER)
    ids = {doc: encoder.encode(text, add_special_tokens=False).ids for doc, text in texts.items()}
    for row in count_tokens(corpus, TOKENIZER, limit=50).where("doc_id is not null").collect():
        n = len(ids[row.doc_id])
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(texts[row.doc_id].encode()), n, n > 50)
    write_token_records(corpus.dropDuplicates(["doc_id"]), f"{scratch_dir}/records", TOKENIZER)
    start = 0
    for row in read_token_records(spark, f"{scratch_dir}/records").orderBy("doc_id").collect():
        want = np.array([*ids[row.doc_id], 2], dtype="<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(want), zlib.crc32(want.tobytes()))
        start += len(want)


def test_pieces_of_every_character():
    """Each character between a letter and an apostrophe is cut as the tokenizers library cuts it."""
    cut = ByteLevel(add_prefix_space=False).pre_tokenize_str
    points = [*range(1, 0xD800), *range(0xE000, 0x110000)]
    for at in range(0, len(points), 1 << 16):
        text = " ".join(f"a{chr(point)}'s" for point in points[at : at + (1 << 16)])
        found = split_pretokens(pa.array([text]))
        ends = np.append(0, np.cumsum([len(character.encode()) for character in text]))
        assert found.starts.tolist() == ends[[start for _, (start, _) in cut(text)]].tolist()


def test_token_records_of_very_many_files(spark, scratch_dir):
    """Records stand in the order of the files' numbers, not of their names."""
    docs = spark.createDataFrame([(1, "one two three"), (2, "four")], "doc_id long, text string")
    write_token_records(docs, f"{scratch_dir}/a", TOKENIZER)
    index = spark.read.parquet(f"{scratch_dir}/a/index").collect()
    [path] = {row.file for row in index}
    for number in (99999, 100000, 10000):
        name = f"part-{number:05d}-x.txt"
        os.makedirs(f"{scratch_dir}/b/records", exist_ok=True)
        shutil.copy(f"{scratch_dir}/a/records/{path}", f"{scratch_dir}/b/records/{name}")
    rows = [(r.doc_id, f"part-{n:05d}-x.txt", r.n_tokens) for r in index for n in (99999, 100000, 10000)]
    spark.createDataFrame(rows, "doc_id long, file string, n_tokens long").write.parquet(f"{scratch_dir}/b/index")
    found = read_token_records(spark, f"{scratch_dir}/b").orderBy("start").collect()
    assert [int(row.file[5:-6]) for row in found] == [10000] * 2 + [99999] * 2 + [100000] * 2


def test_token_records_in_the_order_of_a_mix(spark, corpus, scratch_dir):
    docs = corpus.dropDuplicates(["doc_id"]).where("doc_id is not null")
    mixed = mixed_documents(docs, mix_sources(docs)).orderBy("taken_at", "doc_id")
    write_token_records(mixed.repartition(3), f"{scratch_dir}/records", TOKENIZER, order=["taken_at"])
    found = read_token_records(spark, f"{scratch_dir}/records").orderBy("start").collect()
    assert [row.doc_id for row in found] == [row.doc_id for row in mixed.collect()]


def test_quality_rules(spark, corpus, texts):
    labels = spark.createDataFrame([(doc, int("#" not in text)) for doc, text in texts.items()], "doc_id long, quality int")
    for row in apply_quality_rules(corpus, labels).where("doc_id is not null").collect():
        words = WORD.findall(texts[row.doc_id])
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        counts = Counter(windows)
        repeated = {i + k for i, window in enumerate(windows) if counts[window] > 1 for k in range(5)}
        lines = [line for line in texts[row.doc_id].split("\n") if WORD.search(line)]
        failed = len(words) < 10 or 5 * len(repeated) > len(words)
        assert (row.n_words, row.n_repeat_words, row.n_dup_lines, row.base_failed) == (
            len(words), len(repeated), len(lines) - len(set(lines)), failed
        )
        assert not (failed and row.kept)
    unlabelled = apply_quality_rules(corpus, labels.limit(0))
    assert unlabelled.where("kept = base_failed").count() == 0


def test_source_mix(corpus):
    mix = mix_sources(corpus)
    rows = mix.collect()
    assert sorted(rows, key=str) == sorted(mix_sources(corpus.repartition(3)).collect(), key=str)
    total = sum(row["size"] for row in rows)
    largest = max(row["size"] for row in rows)
    by_source = {(row.source_size, row.target): 0 for row in rows}
    for row in rows:
        assert row.copies in (0, 1, 2) and row.target <= 2 * row.source_size + 1e-6
        by_source[row.source_size, row.target] += row["size"] * row.copies
    assert sum(target for _, target in by_source) == pytest.approx(1.5 * total)
    assert all(abs(taken - target) <= largest for (_, target), taken in by_source.items())
    ided = corpus.dropDuplicates(["doc_id"]).where("doc_id is not null")
    mix = mix_sources(ided)
    assert mixed_documents(ided, mix).count() == mix.agg({"copies": "sum"}).first()[0]


def test_licenses(spark):
    notice = "Released under the MIT License."
    rows = [(1, "pretium " * 50 + notice), (2, f"{notice}\n" * 4), (3, "released the license"), (4, None), (5, ""),
            (6, "licensed under CC BY-NC 4.0"), (None, notice)]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(row.doc_id, row.license) for row in found} == {(1, "MIT"), (2, "MIT"), (6, "CC-BY-NC-4.0")}
    assert align([1, 2, 9, 3, 4], [1, 2, 3, 7, 4]) == [(0, 0), (1, 1), (3, 2), (4, 4)]


def test_license_spread_over_half_as_much_text_again(spark):
    words = "Permission to use copy modify and or distribute this software for any purpose with or without fee is".split()
    notice = " ".join(f"{word} lorem" if i % 2 else word for i, word in enumerate(words))
    rows = [(i, "pretium " * i + notice + " pretium" * 30) for i in range(20)]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), [("short", " ".join(words))])
    assert sorted((row.doc_id, row.start, row.coverage) for row in found.collect()) == [(i, i, 1.0) for i in range(20)]


def test_licenses_of_similar_wording(spark):
    gnu = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as"
           " published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
    texts = dict(LICENSE_TEXTS)
    notices = {
        "LicenseRef-All-Rights-Reserved": "Copyright 2020 Nobody. All rights reserved.",
        "GPL-2.0-or-later": gnu.format("General Public License", 2),
        "GPL-3.0-or-later": gnu.format("General Public License", 3),
        "LGPL-2.1-or-later": gnu.format("Lesser General Public License", 2.1),
        "AGPL-3.0-or-later": gnu.format("Affero General Public License", 3),
        "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
        "CC-BY-4.0": "Shared under the terms of the Creative Commons Attribution 4.0 International License.",
        "CC-BY-NC-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "CC-BY-NC-ND-3.0": "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported License.",
        "CC-BY-SA-3.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 United States License.",
        **{name: "Copyright 2020 Nobody. " + texts[name] for name in ("BSD-2-Clause", "BSD-3-Clause", "BSD-4-Clause")},
    }
    rows = [(i, f"pretium lorem {text} ipsum") for i, text in enumerate(notices.values())]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((row.doc_id, row.license) for row in found) == list(enumerate(notices))


def test_benchmark_overlaps(spark):
    item = " ".join(f"w{i}" for i in range(30))
    changed = item.replace("w7 ", "other ").replace("w21 ", "")
    rows = [(1, f"before {item.upper()} after"), (2, changed), (3, "w1 w2 w3 w4"), (4, None), (5, "tiny item here"), (None, item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, "Tiny item"), (9, None), (10, "")], "item_id long, text string")
    found = {(row.doc_id, row.item_id): row.n_equal for row in benchmark_overlaps(docs, items).collect()}
    assert found == {(1, 7): 30, (2, 7): 20, (5, 8): 2}


def test_longest_overlap():
    for places in combinations(range(16), 3):
        equal = np.ones(16, dtype=bool)
        equal[list(places)] = False
        start, end = _overlap(equal, 80)
        assert equal[start] and equal[end - 1] and equal[start:end].sum() == 13


def test_overlaps_with_replaced_words(spark):
    rng = random.Random(3)
    rows, item = [], [f"w{i}" for i in range(25)]
    for size, replaced in ((16, 3), (20, 4), (25, 5)):
        for places in rng.sample(list(combinations(range(size), replaced)), 300):
            words = ["other" if i in places else word for i, word in enumerate(item[:size])]
            rows.append((len(rows), " ".join(["before", *words, "after"]), size - replaced))
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_equal long")
    items = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = {row.doc_id: row.n_equal for row in benchmark_overlaps(docs, items).collect()}
    assert found == {doc: n_equal for doc, _, n_equal in rows}


@pytest.mark.parametrize(("least_words", "percent"), [(13, 80), (5, 60), (7, 75), (3, 34), (8, 99)])
def test_run_that_every_overlap_has(least_words, percent):
    for others in range(40):
        n_equal = max(least_words, -(-percent * others // (100 - percent)))
        assert -(-n_equal // (others + 1)) >= shared_run(least_words, percent)
    assert shared_run(13, 80) == 4 and shared_run(8, 100) == 8


def test_short_benchmark_items_drop_no_documents(spark, scratch_dir):
    passage = " ".join(f"w{i}" for i in range(13))
    items = spark.createDataFrame([(1, "Yes"), (2, "two words"), (3, passage)], "item_id long, text string")
    items.write.parquet(f"{scratch_dir}/benchmark.parquet")
    rows = [(1, "yes, in two words"), (2, f"yes {passage}"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch_dir)
    assert sorted(row.doc_id for row in kept.collect()) == [1, 3]


def test_warc_round_trip_and_salvage(spark, scratch_dir):
    pages = [(i, f"http://example.test/{i}\r\nX: y", text) for i, text in enumerate(_texts())]
    write_warc(spark.createDataFrame([*pages, (None, None, "no id")], "page_id long, url string, html string"), f"{scratch_dir}/warc")
    first: dict[bytes, int] = {}
    for i, _, html in pages:
        first.setdefault((html or "").encode(), i)
    found = {int(row.record_id[10:-1]): row for row in read_warc(spark, f"{scratch_dir}/warc").collect()}
    assert len(found) == len(pages)
    for i, _, html in pages:
        data = (html or "").encode()
        assert found[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert found[i].payload_length == len(data)
        assert found[i].record_type == ("response" if first[data] == i else "revisit")
        assert found[i].refers_to == (None if first[data] == i else f"<urn:page:{first[data]}>")
    path = max((f"{scratch_dir}/warc/{name}" for name in os.listdir(f"{scratch_dir}/warc") if name.startswith("part")), key=os.path.getsize)
    with open(path, "rb") as file:
        packed = file.read()
    for data in (packed, gzip.decompress(packed)):
        whole = list(salvage(data))
        # deliberately corrupted archive
        offset, length, *_ = max(whole[:-1], key=lambda row: row[1])
        middle = offset + length * 3 // 4
        left = list(salvage(data[:middle] + b"\0" * 20 + data[middle + 20 :]))
        assert [row for row in left if row[2]] and len(whole) - 3 <= len([row for row in left if not row[2]]) < len(whole)
        assert left[-1][4] == whole[-1][4]


def _plain_record(i: int, payload: bytes, digest: bool = True) -> bytes:
    named = f"WARC-Payload-Digest: sha1:{payload_digest(payload)}\r\n" if digest else ""
    return f"WARC/1.1\r\nWARC-Record-ID: {i}\r\n{named}Content-Length: {len(payload)}\r\n\r\n".encode() + payload + b"\r\n\r\n"


def test_salvage_inside_one_member():
    # deliberately corrupted archives of a single gzip member
    rng = random.Random(4)
    records = [_plain_record(i, rng.randbytes(3000)) for i in range(50)]
    wrong = [*records[:20], records[20].replace(b"sha1:", b"sha1:A"), *records[21:]]
    found = list(salvage(gzip.compress(b"".join(wrong))))
    assert [row[3].get("warc-record-id") for row in found] == [str(i) if i != 20 else None for i in range(50)]
    assert [i for i, row in enumerate(found) if row[2]] == [20]

    packed = gzip.compress(b"".join(records))
    found = list(salvage(packed[: len(packed) * 3 // 5]))
    assert [row[3].get("warc-record-id") for row in found] == [*map(str, range(len(found) - 1)), None]
    assert len(found) >= 30 and [row[2] for row in found] == [None] * (len(found) - 1) + ["the member is cut off"]

    # a wrong checksum leaves only records without a digest in doubt
    packed = gzip.compress(records[0] + _plain_record(1, b"no digest", digest=False) + records[2])
    found = list(salvage(packed[:-8] + b"\0" * 8 + gzip.compress(records[3])))
    assert [(row[3].get("warc-record-id"), row[2] is None) for row in found] == [
        ("0", True), ("1", False), ("2", True), (None, False), ("3", True)
    ]


def test_token_encoder_learns_few_pieces_at_a_time():
    # The library's results for many pieces at once would take a worker's memory.
    encoder, sizes = _Encoder(TOKENIZER), []

    class Counted:
        def encode_batch_fast(self, pieces, **options):
            sizes.append(len(pieces))
            return library.encode_batch_fast(pieces, **options)

    library, encoder.tokenizer = encoder.tokenizer, Counted()
    texts = [" ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)}" for i in range(a, a + 4000)) for a in (0, 4000, 2000)]
    ids, first = encoder.encode(pa.array(texts))
    assert sum(sizes) >= 8000 and max(sizes) <= 2048
    for text, a, b in zip(texts, first[:-1], first[1:], strict=True):
        assert ids[a:b].tolist() == library.encode(text, add_special_tokens=False).ids


def test_workers_hand_back_memory_between_batches():
    # In a process of its own, as a worker is.
    script = """
import re
import pyarrow as pa
from shoplens.llm.sequences import small_batches

def resident():
    return int(re.search(r"RssAnon:\\s+(\\d+)", open("/proc/self/status").read())[1]) >> 10

def texts():
    for _ in range(3):
        yield pa.RecordBatch.from_arrays([pa.array(["word " * 1600] * 4096)], names=["text"])

before, most = resident(), 0
for piece in small_batches(texts(), limit=8 << 20):
    copy = piece.column("text").cast(pa.large_binary()).fill_null(b"x")
    most = max(most, resident())
    del piece, copy
print(most - before, resident() - before)
"""
    found = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, check=True, timeout=60)
    most, left = map(int, found.stdout.split())
    assert left < most / 2
