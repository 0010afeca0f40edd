"""Structured Streaming over landed tournament documents.

Every stream here runs a ``foreachBatch`` sink whose writes are keyed by the batch
id, so the checkpoint plus an overwrite of that batch's folder gives exactly-once
results across restarts. ``trigger(availableNow=True)`` processes everything
landed so far and stops, which suits scheduled runs.

No watermark is set: an old tournament that lands months late is valid input, and
the state kept per tournament is one id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metaforge.functions.casts import integer_text, iso_timestamp
from metaforge.functions.text import non_empty
from metaforge.sources.documents import first_landed_documents
from metaforge.streaming import state as S


def _two_sided(m) -> F.Column:
    return F.coalesce(F.size(m["match_results"]) == 2, F.lit(False))


def _draw(m) -> F.Column:
    a = integer_text(F.get(m["match_results"], 0)["score"])
    b = integer_text(F.get(m["match_results"], 1)["score"])
    return _two_sided(m) & F.coalesce(a == b, F.lit(False))


def _count(kind) -> F.Column:
    """Matches of a kind in a document; a null list has none."""
    return F.coalesce(F.size(F.filter("matches", kind)), F.lit(0)).cast("long")


def first_versions_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Keep, per id new to ``out_dir``, the batch's earliest landed row; write the kept
    documents and their per-day match counts as batch ``batch_id``."""
    spark = batch.sparkSession
    firsts = first_landed_documents(batch.where(non_empty("id")))
    kept_path = f"{out_dir}/kept"
    if S.path_exists(spark, kept_path):
        prior = spark.read.parquet(kept_path).where(F.col("batch") != batch_id).select("id")
        firsts = firsts.join(prior, "id", "left_anti")
    kept = firsts.withColumn("n_players", F.coalesce(F.size("players"), F.lit(0))).withColumn(
        "n_matches", F.coalesce(F.size("matches"), F.lit(0))
    ).select("id", "file_path", "landed_at", "date", "players", "matches",
             F.greatest("n_players", F.lit(0)).cast("int").alias("n_players"),
             F.greatest("n_matches", F.lit(0)).cast("int").alias("n_matches"))
    kept.write.mode("overwrite").parquet(f"{kept_path}/batch={batch_id}")
    written = spark.read.parquet(f"{kept_path}/batch={batch_id}")
    day = iso_timestamp("date").cast("date")
    counts = written.where(day.isNotNull()).groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("tournaments"),
        F.sum(_count(_two_sided)).alias("matches"),
        F.sum(_count(_draw)).alias("draws"),
    )
    counts.write.mode("overwrite").parquet(f"{out_dir}/day_counts/batch={batch_id}")


def start_first_version_ingest(stream: DataFrame, out_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Run the first-version intake over a stream of landed document rows."""
    return (
        stream.writeStream.foreachBatch(lambda df, bid: first_versions_batch(df, bid, out_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def kept_documents(spark: SparkSession, out_dir: str) -> DataFrame:
    """Kept first versions: ``id, file_path, landed_at, n_players, n_matches``."""
    return spark.read.parquet(f"{out_dir}/kept").select("id", "file_path", "landed_at", "n_players", "n_matches")


def match_counts_by_day(spark: SparkSession, out_dir: str) -> DataFrame:
    """Tournaments, matches and draws per tournament day over all batches so far."""
    return (
        spark.read.parquet(f"{out_dir}/day_counts")
        .groupBy("day")
        .agg(
            F.sum("tournaments").cast("long").alias("tournaments"),
            F.sum("matches").cast("long").alias("matches"),
            F.sum("draws").cast("long").alias("draws"),
        )
    )


def start_counter_stream(
    stream: DataFrame, state_dir: str, checkpoint_dir: str, card_pages: DataFrame
) -> StreamingQuery:
    """Keep ``<state>/deck_counters`` current while documents stream in: each batch
    appends its facts and republishes the counters over all documents so far, each
    tournament counted at its latest landed version."""

    def run(batch: DataFrame, batch_id: int) -> None:
        S.append_documents(batch, state_dir, batch_id)
        S.counters_from_state(batch.sparkSession, state_dir, card_pages).write.mode("overwrite").parquet(
            f"{state_dir}/deck_counters"
        )

    return (
        stream.writeStream.foreachBatch(run)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
