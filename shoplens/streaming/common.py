"""Stream sources, run folders and idempotent micro-batch sinks."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoplens.session import workspace
from shoplens.sources.raw import RAW_SCHEMAS


def path_exists(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def table_stream(spark: SparkSession, tables_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a raw table as a file stream with its declared schema.

    New files landing in the table's folder become new micro-batches. A table
    stored as a single file is read by streaming its parent folder with a file
    name filter.
    """
    folder = tables_dir.rstrip("/")
    path = f"{folder}/{table}.parquet"
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder (checkpoint and output) for one run of a streaming job."""
    return f"{workspace(spark, 'streams')}/{job}/run-{uuid.uuid4().hex}"


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything present, re-raising failures."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def write_batch_partition(df: DataFrame, target: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch_id``; a replayed batch overwrites itself."""
    df.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")


def read_batches(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """All rows written by ``write_batch_partition`` (empty if none yet), without the batch column."""
    if not path_exists(spark, target):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(target).drop("batch_id")


def latest_batch(spark: SparkSession, target: str) -> str | None:
    """Folder of the latest micro-batch that was written completely under ``target``."""
    if not path_exists(spark, target):
        return None
    folder = spark._jvm.org.apache.hadoop.fs.Path(target)
    batches = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)
    ids = sorted((int(b.getPath().getName().split("=")[1]) for b in batches), reverse=True)
    paths = (f"{target}/batch_id={i}" for i in ids)
    return next((path for path in paths if path_exists(spark, f"{path}/_SUCCESS")), None)
