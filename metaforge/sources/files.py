"""Writers with a read-back: JSON documents, tab-separated exports, snapshots.

Documents and exports are large as text, so they are written where they are read, in
compressed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metaforge.schemas import DOCUMENT_FIELDS

TSV_OPTIONS = {"sep": "\t", "quote": '"', "escape": '"', "header": "false", "multiLine": "true"}


#: Documents in one JSON file at most. A compressed file is read by one task.
DOCUMENTS_PER_FILE = 3_000
#: The same for rows of an export.
ROWS_PER_FILE = 2_000_000


def write_json_documents(docs: DataFrame, path: str) -> None:
    """Documents as compressed JSON lines, many per file; null fields are left out.

    As text, documents take many times the room of their stored table, since they repeat the
    names of fields, players and cards; compression takes nearly all of that back."""
    options = {"encoding": "UTF-8", "compression": "gzip", "maxRecordsPerFile": DOCUMENTS_PER_FILE}
    docs.write.mode("overwrite").options(**options).json(path)


def read_json_documents(spark: SparkSession, path: str) -> DataFrame:
    """Documents written by :func:`write_json_documents` (or one object per file with
    ``multiLine``), read with the declared document schema."""
    return spark.read.schema(DOCUMENT_FIELDS).option("mode", "PERMISSIVE").json(path)


def write_tsv(df: DataFrame, path: str) -> None:
    """Tab-separated text without header. Values holding a tab, newline or quote are
    quoted, so they never split a row. The files are compressed with gzip, as neighbouring rows
    repeat most of their text."""
    options = {**TSV_OPTIONS, "compression": "gzip", "maxRecordsPerFile": ROWS_PER_FILE}
    df.write.mode("overwrite").options(**options).csv(path)


def read_tsv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).options(**TSV_OPTIONS).csv(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table (replacing any earlier one at ``path``) and return it read back."""
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run has made for itself, once nothing reads it any more."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
