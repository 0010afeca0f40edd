"""Incremental warehouse state: append per-document facts, recompute what depends
on all of them.

Facts are kept per landed document, each batch under ``<state>/<fact>/batch=<n>``,
so a retried batch overwrites exactly its own folder (idempotent) and a superseded
copy of a tournament can be dropped later without rewriting anything: every
recompute first chooses the current version of each id.

What depends on all documents is recomputed from the facts on every refresh: the
final-stage flags (a newly seen card can clear an older card's flag), the deck
archetypes (which may rename past decks) and the counters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metaforge.functions.text import non_empty
from metaforge.operators import cards as C
from metaforge.operators import matchups as M
from metaforge.operators import normalize as N
from metaforge.sources.documents import current_documents
from metaforge.sources.tables import written

def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def document_facts(docs: DataFrame) -> dict[str, DataFrame]:
    """Facts of a batch of landed rows (all ids, empty ones included): the decks, cards and
    matches of each document in one row, so that they are found together later."""
    keys = docs.select(F.coalesce("id", F.lit("")).alias("id"), "landed_at", "file_path")
    return {"tournaments": docs.select("id", "landed_at", "file_path", "players", "matches"), "keys": keys}


def append_documents(docs: DataFrame, state_dir: str, batch_id: int) -> None:
    """Write the facts of ``docs`` as batch ``batch_id`` (replacing a failed attempt).

    The ``keys`` log comes last: documents count as processed once all their facts are there."""
    facts = document_facts(docs)
    for name in sorted(facts, key=lambda name: name == "keys"):
        facts[name].write.mode("overwrite").parquet(f"{state_dir}/{name}/batch={batch_id}")


def processed_documents(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """The log of processed document rows ``(id, landed_at, file_path, batch)``."""
    path = f"{state_dir}/keys"
    return spark.read.parquet(path) if path_exists(spark, path) else None


def next_batch(spark: SparkSession, state_dir: str) -> int:
    done = processed_documents(spark, state_dir)
    if done is None:
        return 0
    last = done.agg(F.max("batch")).first()[0]
    return 0 if last is None else int(last) + 1


def _fact(spark: SparkSession, state_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{state_dir}/{name}")


def counters_from_state(spark: SparkSession, state_dir: str, card_pages: DataFrame) -> DataFrame:
    """Best counters over every document recorded in the state."""
    current = current_documents(_fact(spark, state_dir, "tournaments"), keep_unkeyed=True)
    cards = written(N.cards(current), "cards")
    flags = C.final_stage_flags(C.evolution_edges(cards, card_pages))
    finals = written(C.final_names(cards, flags), "final_names")
    wl = M.tournament_winners_losers(current.where(non_empty("id")), finals)
    return M.best_counters(M.smoothed_winrates(M.head_to_head(M.matchup_wins(wl))))


def refresh_warehouse(
    spark: SparkSession, state_dir: str, landed: DataFrame, card_pages: DataFrame
) -> DataFrame:
    """One refresh run: append facts of the landed rows not processed yet (recording
    them in the ``keys`` log), then recompute and write ``<state>/deck_counters``.
    With nothing new, only the recompute runs and gives the same rows."""
    done = processed_documents(spark, state_dir)
    new = landed if done is None else landed.join(done.select("file_path"), "file_path", "left_anti")
    if not new.isEmpty():
        append_documents(new, state_dir, next_batch(spark, state_dir))
    counters = counters_from_state(spark, state_dir, card_pages)
    counters.write.mode("overwrite").parquet(f"{state_dir}/deck_counters")
    return spark.read.parquet(f"{state_dir}/deck_counters")
