"""Each corpus operator over the tables of one folder, as a function of ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.decontamination import benchmark_overlaps
from shoplens.llm.license_scan import scan_licenses
from shoplens.llm.line_dedup import kept_lines, repeated_line_bitmaps, text_lines, text_mark
from shoplens.llm.periodic_runs import collapse_runs
from shoplens.llm.quality_rules import apply_quality_rules
from shoplens.llm.shingle_join import near_duplicate_groups
from shoplens.llm.source_mix import mix_sources
from shoplens.llm.storage import new_folder
from shoplens.llm.substring_dedup import remove_repeated_passages
from shoplens.llm.suffix_dedup import remove_repeated_strings
from shoplens.llm.token_counts import count_tokens
from shoplens.llm.token_records import read_token_records, write_token_records
from shoplens.llm.vector_clusters import cluster_vectors
from shoplens.llm.warc import read_warc, write_warc


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of the folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def byte_tokenizer() -> str:
    """Path of the byte-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, words removed as repeats of earlier 50-word passages, digest of the rest."""
    kept = remove_repeated_passages(table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", "kept_sha256")


def near_identical_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its three-word shingles and its group of documents that share nine tenths of them."""
    return near_duplicate_groups(table(spark, tables_dir, "documents"), width=3, percent=90)


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that documents state, with their place and how much of the wording is there."""
    return scan_licenses(table(spark, tables_dir, "documents"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: bytes, tokens, and whether it is longer than a 512-token context."""
    return count_tokens(table(spark, tables_dir, "documents"), byte_tokenizer())


def repeated_strings_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: bytes, bytes and runs removed as repeats of earlier 100-byte strings, digest of the rest."""
    kept = remove_repeated_strings(table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: text statistics and whether the rules learned from the labels keep it."""
    return apply_quality_rules(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words that a mix of all sources by weight takes from it, next to its source's target."""
    mix = mix_sources(table(spark, tables_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: what the WARC archives written from all pages hold of it."""
    folder = new_folder(spark, "warc")
    write_warc(table(spark, tables_dir, "pages"), folder)

    def page(column: str):
        return F.regexp_extract(column, "urn:page:(-?[0-9]+)", 1).try_cast("long")

    return read_warc(spark, folder).where("problem is null").select(
        page("record_id").alias("page_id"), F.col("payload_length").alias("payload_bytes"), "payload_digest",
        "record_type", page("refers_to").alias("refers_to"),
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the items and the overlaps."""
    return benchmark_overlaps(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def token_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: place, length and checksum of its token ids, as read back from the record files."""
    folder = new_folder(spark, "token-records")
    write_token_records(table(spark, tables_dir, "documents"), folder, byte_tokenizer())
    return read_token_records(spark, folder).select("doc_id", "start", "n_tokens", "ids_crc32")


def shared_lines_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: lines, lines dropped because two later documents have them, digest of the rest."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    bitmaps = repeated_line_bitmaps(docs).withColumnRenamed("doc_id", "of")
    of_row = (F.col("doc_id") == F.col("of")) & (text_mark(F.col("text")) == F.col("text_mark"))
    lines = text_lines(F.col("text"))
    kept = F.when(F.col("keep").isNull(), F.coalesce("text", F.lit(""))).otherwise(
        F.array_join(kept_lines(lines, F.col("keep")), "\n")
    )
    return docs.join(bitmaps, of_row, "left").select(
        "doc_id", F.size(lines).cast("long").alias("n_lines"), F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        F.sha2(kept, 256).alias("kept_sha256"),
    )


def repeated_phrases_collapsed(docs: DataFrame) -> DataFrame:
    """Per document of ``docs``: its runs of a repeated phrase, the one of most repeats, digests of runs and of the rest."""
    runs = F.col("runs")
    found = collapse_runs(docs)

    def better(one: Column, other: Column) -> Column:
        """The run of more repeats; ``one``, which comes first, if both have as many."""
        more = other["length"].cast("decimal(19)") * one["period"] > one["length"].cast("decimal(19)") * other["period"]
        return F.when(one.isNull() | more, other).otherwise(one)

    none = F.lit(None).cast("struct<start:long, length:long, period:long>")
    lines = F.transform(runs, lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    return found.withColumn("most", F.aggregate(runs, none, better)).select(
        "doc_id", F.size(runs).cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size(runs) > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector: its cluster, squared distance to the centroid, sums of these distances, digest of the centroid."""
    members, centroids = cluster_vectors(table(spark, tables_dir, "embeddings"))
    inertia = members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    summary = inertia.join(centroids, "cluster").select(
        "cluster", "cluster_inertia", F.sum("cluster_inertia").over(Window.partitionBy()).alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"),
    )
    return members.join(F.broadcast(summary), "cluster").select(  # one row per centroid
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
