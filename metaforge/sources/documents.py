"""Tournament documents: the landed table and its current versions.

A tournament may land more than once (an early partial copy, or an exact copy days
later) under the same id and different file paths. The *current* version of an id is
the row with the greatest ``(landed_at, file_path)``.

Only the key columns take part in choosing the current version: a map-side combined
``max`` per id over three narrow columns, whatever one id's share of the rows. The
rows that lose (stale copies, a few percent of the table) are written once and removed
with an anti join on ``file_path``. Their paths go to every task, so that the documents
themselves, which are far larger, are not shuffled; only a list of more than
``MOST_SENT_ROWS`` is left to Spark's choice, which spreads evenly by the unique path.
Only the nested fields a query reads are carried, since Catalyst prunes nested columns
before the join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metaforge.functions.text import non_empty
from metaforge.sources.tables import read_table, sent_list


def read_documents(spark: SparkSession, data_dir: str, *tables: str) -> DataFrame:
    """The landed documents: ``tourney_docs``, or these tables as one."""
    read = [read_table(spark, data_dir, name, spread_on="file_path") for name in tables or ("tourney_docs",)]
    return reduce(DataFrame.unionByName, read)


def current_documents(docs: DataFrame, keep_unkeyed: bool = False) -> DataFrame:
    """Keep, per non-empty id, only the row with the greatest ``(landed_at, file_path)``.

    Rows whose id is null or '' are dropped, or with ``keep_unkeyed`` kept each on its
    own (player and card tables count them).

    The file paths of the losing copies are computed once from the three key columns
    and written to the shared folder; every query built on the result reads that list
    instead of re-aggregating the keys.
    """
    keyed = non_empty("id")
    keys = docs.select("id", "landed_at", "file_path").where(keyed)
    latest = (
        keys.groupBy("id")
        .agg(F.max(F.struct("landed_at", "file_path")).alias("v"))
        .select(F.col("v.file_path").alias("file_path"))
    )
    stale = sent_list(keys.select("file_path").join(latest, "file_path", "left_anti"), "stale_copies")
    current = docs.join(stale, "file_path", "left_anti")
    return current if keep_unkeyed else current.where(keyed)


def first_landed_documents(docs: DataFrame) -> DataFrame:
    """Keep, per non-empty id, the row with the smallest ``(landed_at, file_path)``."""
    keyed = non_empty("id")
    keys = docs.select("id", "landed_at", "file_path").where(keyed)
    first = (
        keys.groupBy("id")
        .agg(F.min(F.struct("landed_at", "file_path")).alias("v"))
        .select(F.col("v.file_path").alias("file_path"))
    )
    return docs.where(keyed).join(first, "file_path", "left_semi")
