"""Session helpers: where jobs keep tables, exports and stream progress.

Jobs write into the shared folder the cluster names in ``spark.checkpoint.dir``
so every executor sees the same files and a lost executor loses nothing. Only
when that setting is absent (a local run or a test) is a private folder made
and registered as the checkpoint folder.
"""

from __future__ import annotations

import re
import tempfile
from functools import lru_cache

from pyspark.sql import SparkSession


@lru_cache(maxsize=1)
def _local_folder() -> str:
    """One private folder for this process, the same on every call."""
    return tempfile.mkdtemp(prefix="shoplens-")


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set up locally if the session has none."""
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir", None)
    if folder is None:
        if not re.match(r"local(\[|$)", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = _local_folder()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def workspace(spark: SparkSession, name: str) -> str:
    """A folder under the shared folder for one kind of output (tables, exports, streams)."""
    return f"{shared_folder(spark)}/shoplens/{name}"
