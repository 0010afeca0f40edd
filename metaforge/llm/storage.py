"""Files that tasks write and read directly, in the folder the whole cluster shares."""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark.sql import DataFrame


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's URI or absolute path, and the path within it."""
    return fs.FileSystem.from_uri(re.sub(r"^(\w+):/(?!/)", r"\1:///", uri))


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written as a Parquet table to a new folder and read back: computed once,
    and safe against lost executors. Format version 2 stores sorted numbers as differences."""
    df.write.options(**{"compression": "zstd", "parquet.writer.version": "v2"}).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def one_task_each(files: DataFrame) -> DataFrame:
    """A small stored list of files dealt out so that each task gets one of them."""
    return files.repartition(max(1, files.count()))
