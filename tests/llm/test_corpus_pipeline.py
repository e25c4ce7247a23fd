"""The whole corpus pipeline on small tables made up for the test, with columns named like its own."""

from __future__ import annotations

import random

import corpus_pipeline
from shoplens.llm.storage import stored

CLASHING = ("copies", "copy", "target", "finish", "source_size", "taken_at", "copy_of_row", "row", "kept")


def _rows():
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(3000)]

    def text(n):
        return " ".join(rng.choices(words, k=n))

    good = {i: text(rng.randint(40, 90)) for i in range(60)}
    bad = {i: " ".join(f"#{word}" for word in text(50).split()) for i in range(60, 100)}
    passage = text(20)
    near = good[3].split()
    near[-1] = "other"
    return {**good, **bad, 100: "too short", 101: None, 102: " ".join(near), 103: good[4], 104: f"{good[5]} {passage} {text(30)}"}, passage


def test_all_stages(spark, scratch_dir):
    texts, passage = _rows()
    schema = "doc_id long, text string, source string, " + ", ".join(f"{name} string" for name in CLASHING)
    rows = [(doc, text, f"s{doc % 2}", *(f"{name} {doc}" for name in CLASHING)) for doc, text in texts.items()]
    extra = [rows[7], (None, texts[8], "s0", *CLASHING)]
    spark.createDataFrame([*rows, *extra], schema).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, passage), (2, "too short"), (3, None)], "item_id long, text string").write.parquet(
        f"{scratch_dir}/benchmark.parquet"
    )
    labels = [(doc, int(doc < 60), 0) for doc in range(100) if doc % 5]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")

    docs, kept = spark.read.parquet(f"{scratch_dir}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, scratch_dir), name.replace(" ", "-"))
        found = docs.collect()
        kept.append(sorted(row.doc_id for row in found))
        assert docs.columns[: len(CLASHING) + 3] == ["doc_id", "text", "source", *CLASHING]
        for row in found:
            assert row.text == texts[row.doc_id] and all(row[name] == f"{name} {row.doc_id}" for name in CLASHING)
    good = [*range(60), 102, 103, 104]
    assert kept[0] == sorted([*good, 7])  # learned from the labels: symbols are bad
    assert kept[1] == [*range(60), 104] and kept[2] == list(range(60))
    assert set(kept[3]) <= set(kept[2]) and len(kept[3]) > 60  # some documents come twice
    time = docs.columns[-1]
    order = [row.doc_id for row in docs.orderBy(time, "doc_id").collect()]
    records = corpus_pipeline.STAGES[-1][1](spark, docs, scratch_dir).orderBy("start").collect()
    assert [row.doc_id for row in records] == order
    assert corpus_pipeline.run(spark, scratch_dir).count() == len(order)
