"""Jobs that follow the landed documents: each reads what is there, then stops.

Run again with the same folders, the functions of ``metaforge.streaming`` take up only
documents that have landed since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metaforge.sources.documents import read_documents
from metaforge.sources.tables import read_table, run_dir, table_path
from metaforge.streaming import ingest, state


def document_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed documents table as a stream of its files."""
    schema = read_table(spark, data_dir, "tourney_docs").schema
    return spark.readStream.schema(schema).parquet(table_path(data_dir, "[t]ourney_docs"))


def _taken_in(spark: SparkSession, data_dir: str) -> str:
    folder = run_dir(spark, "document_stream")
    stream = document_stream(spark, data_dir)
    ingest.start_first_version_ingest(stream, f"{folder}/out", f"{folder}/progress").awaitTermination()
    return f"{folder}/out"


def incremental_document_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first landed version of every tournament."""
    return ingest.kept_documents(spark, _taken_in(spark, data_dir))


def streaming_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tournaments, matches and draws of each day."""
    return ingest.match_counts_by_day(spark, _taken_in(spark, data_dir))


def streaming_best_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best counters, published anew whenever documents have landed."""
    folder = run_dir(spark, "counter_stream")
    pages = read_table(spark, data_dir, "card_pages")
    stream = document_stream(spark, data_dir)
    ingest.start_counter_stream(stream, f"{folder}/state", f"{folder}/progress", pages).awaitTermination()
    return spark.read.parquet(f"{folder}/state/deck_counters")


def incremental_warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best counters after a scheduled refresh that adds the documents not processed yet."""
    pages = read_table(spark, data_dir, "card_pages")
    return state.refresh_warehouse(spark, run_dir(spark, "refresh"), read_documents(spark, data_dir), pages)
