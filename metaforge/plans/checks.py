"""Jobs over document fields and data quality: scrubbing modes, URL cleaning, key
building, lenient casts, load monitoring, duplicates, key checks and rejects."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metaforge.functions.casts import digits_int, iso_timestamp
from metaforge.functions.text import clean_url, deck_key, non_empty, rename_reserved, scrub, scrub_deleted, scrub_runs
from metaforge.operators import normalize as N
from metaforge.operators import quality as Q
from metaforge.plans.inputs import Inputs


def scrub_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player names of every landed row under the three scrubbing modes."""
    docs = Inputs(spark, data_dir).raw_documents()
    return docs.select("file_path", F.posexplode("players").alias("pos", "p")).select(
        "file_path",
        (F.col("pos") + 1).cast("int").alias("player_pos"),
        scrub("p.name").alias("per_char"),
        scrub_runs("p.name").alias("per_run"),
        scrub_deleted("p.name").alias("deleted"),
    )


def clean_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw decklist URL and the card id it cleans to."""
    lines = N.deck_lines(Inputs(spark, data_dir).raw_documents())
    return (
        lines.select(F.col("l.url").alias("url"))
        .where(F.col("url").isNotNull())
        .distinct()
        .select("url", clean_url("url").alias("card_id"))
    )


def url_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tournament id, player id, page kind and round of each site page URL."""
    pages = Inputs(spark, data_dir).pages("tourney_pages").select("url")
    path = F.regexp_extract(F.col("url"), r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]+([^?#]*)", 1)
    segs = F.filter(F.split(path, "/"), lambda s: s != "")
    def seg(n: int):
        return F.get(segs, n - 1)

    last = F.try_element_at(segs, F.lit(-1))
    query = F.regexp_extract(F.col("url"), r"\?([^#]*)", 1)
    rnd = F.regexp_extract(query, r"(?:^|&)round=([0-9]+)(?:&|$)", 1)
    return pages.select(
        "url",
        F.when(seg(1) == "tournament", seg(2)).alias("tournament_id"),
        F.when(seg(3) == "player", seg(4)).alias("player_id"),
        F.when(last == "completed", F.lit("list"))
        .when(last.isin("standings", "decklist", "pairings"), last)
        .otherwise(F.lit("other"))
        .alias("kind"),
        F.when(rnd != "", rnd.try_cast("int")).alias("round"),
    )


def entity_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deck keys from standings entries and match results, ``nul`` renamed."""
    docs = Inputs(spark, data_dir).documents()
    standings = docs.select(F.col("id").alias("tournament_id"), F.explode("players").alias("p")).select(
        F.lit("standings").alias("source"), "tournament_id", F.col("p.id").alias("raw")
    )
    results = docs.select(
        F.col("id").alias("tournament_id"), F.explode("matches").alias("m")
    ).select("tournament_id", F.explode("m.match_results").alias("r")).select(
        F.lit("match").alias("source"), "tournament_id", F.col("r.player_id").alias("raw")
    )
    rows = standings.unionByName(results).where(non_empty("raw"))
    return (
        rows.select("source", "tournament_id", rename_reserved("raw").alias("player_id"))
        .withColumn("deck_id", deck_key("player_id", "tournament_id"))
        .distinct()
    )


def lenient_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings of the header text of every landed row; invalid gives null."""
    docs = Inputs(spark, data_dir).raw_documents()
    ts = iso_timestamp("date")
    return docs.select(
        "file_path",
        digits_int("nb_players").alias("nb_players_int"),
        ts.alias("date_ts"),
        ts.isNotNull().alias("date_valid"),
    )


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.load_summary(Inputs(spark, data_dir).raw_documents())


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_documents(Inputs(spark, data_dir).raw_documents())


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return Q.key_violations(
        i.raw_documents(),
        i.tournaments(),
        N.participations(i.documents()),
        i.match_rows(),
        i.deck_cards(),
        i.cards(),
        i.deck_match_results(),
        i.decks(),
    )


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return Q.rejected_rows(i.raw_documents(), i.documents())





def deck_card_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decklist line that the deck-card table leaves out, with the reason, for landed
    documents and for those that leagues type in."""
    rejects = [
        N.deck_card_rejects(Inputs(spark, data_dir, name).documents_with_unkeyed()).select(F.lit(name).alias("source"), "*")
        for name in ("tourney_docs", "league_docs")
    ]
    return reduce(DataFrame.unionByName, rejects)
