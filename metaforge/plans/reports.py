"""Report jobs over the warehouse: shares, records, usage, histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metaforge.functions.casts import iso_timestamp, month_start
from metaforge.functions.text import non_empty, scrub
from metaforge.operators import metagame as G
from metaforge.operators import normalize as N
from metaforge.operators import sketches as S
from metaforge.plans.inputs import Inputs

TOP_CARDS = 20


def archetype_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return G.archetype_share_by_month(i.named_decks(), i.tournaments())


def archetype_records(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return G.archetype_records(i.named_decks(), i.deck_match_results())


def card_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return G.card_usage(i.deck_cards(), i.cards())


def player_records(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return G.player_records(N.participations(i.documents()), i.deck_match_results())


def organizer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.organizer_activity(Inputs(spark, data_dir).tournaments())


def tournament_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return G.tournament_winners(N.participations(i.documents()), i.named_decks())


def player_deck_history(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return G.player_deck_history(i.named_decks(), i.tournaments())


def card_inclusion_by_archetype(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return G.card_inclusion_by_archetype(i.named_decks(), i.deck_cards(), i.cards())


def archetype_by_release(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return G.archetype_by_release(i.named_decks(), i.tagged_tournaments(), i.deck_match_results())


def approx_players_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active players per month: sketch estimates, exact for small months."""
    rows = (
        Inputs(spark, data_dir).documents()
        .select(month_start(iso_timestamp("date")).alias("month"), F.explode("players").alias("p"))
        .where(F.col("month").isNotNull() & non_empty("p.id"))
        .select("month", F.col("p.id").alias("player_id"))
    )
    return S.distinct_per_group(rows, "month", "player_id").select("month", F.col("n").alias("players"))


def approx_top_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most-played card names by decklist lines, with their count error bound."""
    lines = N.deck_lines(Inputs(spark, data_dir).documents()).select(scrub("l.name").alias("card_name"))
    return S.heavy_hitters(lines.where(non_empty("card_name")), "card_name", TOP_CARDS).select(
        "rank", "card_name", "lines", "error_bound"
    )
