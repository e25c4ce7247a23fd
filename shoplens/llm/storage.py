"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shoplens.session import workspace


def new_folder(spark: SparkSession, kind: str) -> str:
    """A fresh path for one output of this run in the shared folder; nothing exists there yet."""
    return f"{workspace(spark, 'llm')}/{kind}-{uuid.uuid4().hex}"


def stored(frame: DataFrame, kind: str) -> DataFrame:
    """Write ``frame`` once and read it from there, so later steps and lost executors don't redo it."""
    spark = frame.sparkSession
    path = new_folder(spark, kind)
    frame.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def as_text(values: list[bytes]) -> pa.Array:
    """Binary values as a column of type string, unchanged: Spark's text writer puts them out byte by byte."""
    column = pa.array(values, pa.binary())
    return pa.Array.from_buffers(pa.string(), len(column), column.buffers())
