"""The corpus pipeline: from raw documents to token records, one stored table per stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns what it keeps, with the columns of the
documents; the last returns the place of each document in the record files. ``run`` applies them all
to the documents table of a folder. Documents are told apart by ``doc_id``; rows without one leave at
the first stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.decontamination import benchmark_overlaps
from shoplens.llm.quality_rules import apply_quality_rules
from shoplens.llm.queries import byte_tokenizer, table
from shoplens.llm.shingle_join import near_duplicate_groups
from shoplens.llm.source_mix import mix_sources, mixed_documents
from shoplens.llm.storage import new_folder, stored
from shoplens.llm.token_records import read_token_records, write_token_records

#: Equal words from which an overlap with a benchmark item shows that a document holds it.
EVIDENCE_WORDS = 13


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` isn't among ``ids``.

    The ids are stored first, so that the planner knows their size: while they are few they are sent to the
    documents, and no text is shuffled.
    """
    unwanted = stored(ids.select(F.col("doc_id").alias("unwanted_id")).distinct(), "unwanted-ids")
    return docs.join(unwanted, docs["doc_id"] == unwanted["unwanted_id"], "left_anti")


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the base checks or that the rules learned from the labels reject."""
    verdicts = apply_quality_rules(docs, table(spark, tables_dir, "labels"))
    return _without(docs.where("doc_id is not null"), verdicts.where("not kept and doc_id is not null"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares most five-word shingles.

    Of rows that share a ``doc_id`` one stays; only these are shuffled.
    """
    groups = near_duplicate_groups(docs)
    repeated = docs.groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1")
    repeated = stored(repeated.select(F.col("doc_id").alias("repeated_id")), "repeated-ids")
    once = docs.join(repeated, docs["doc_id"] == repeated["repeated_id"], "left_semi").select(
        docs["doc_id"], F.xxhash64(docs["text"]).alias("order"), F.struct("*").alias("row")
    )
    once = once.groupBy("doc_id").agg(F.min_by("row", "order").alias("row")).select("row.*")
    rows = _without(docs, repeated.withColumnRenamed("repeated_id", "doc_id")).unionByName(once)
    return _without(rows, groups.where("component_id != doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that share a passage of at least ``EVIDENCE_WORDS`` equal words with the benchmark.

    Shorter items, such as answers of one or two words, stand in clean documents too.
    """
    overlaps = benchmark_overlaps(docs, table(spark, tables_dir, "benchmark"), least_words=EVIDENCE_WORDS)
    return _without(docs, overlaps.where(F.col("n_equal") >= EVIDENCE_WORDS))


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Bring sources to their target weights; documents of favoured sources come twice.

    The last column has the time at which the mix takes each document.
    """
    return mixed_documents(docs, mix_sources(docs))


def write_records(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the documents as token records, in the order of the mix, and return what the files hold."""
    folder = new_folder(spark, "pipeline-records")
    write_token_records(docs, folder, byte_tokenizer(), order=[docs.columns[-1]])
    return read_token_records(spark, folder)


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_by_source),
    ("token records", write_records),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
