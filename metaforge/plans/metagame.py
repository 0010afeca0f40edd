"""Jobs answering the metagame questions: who beats whom, how reliably, and what to play."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metaforge.functions.casts import month_start
from metaforge.operators import matchups as M
from metaforge.operators import normalize as N
from metaforge.operators import strategy as S
from metaforge.operators.ratings import player_ratings as rate_players
from metaforge.plans.inputs import Inputs


def winners_losers(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).winners_losers()


def matchup_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.matchup_wins(winners_losers(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.head_to_head(matchup_wins(spark, data_dir)).select(
        "counter", "deck_name", "wins", "losses", "total_matches"
    )


def smoothed_winrates(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.smoothed_winrates(head_to_head(spark, data_dir))


def best_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each archetype, the archetype that beats it most reliably."""
    return M.best_counters(smoothed_winrates(spark, data_dir))


def archetype_field_winrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The win rate each archetype can expect against the field of a release period."""
    i = Inputs(spark, data_dir)
    return S.archetype_field_winrate(i.named_decks(), i.winners_losers(), i.tagged_tournaments())


def counters_by_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best counter of every archetype within each release period."""
    i = Inputs(spark, data_dir)
    return S.counters_by_release(i.winners_losers(), i.tagged_tournaments())


def archetype_matchup_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head-to-head figures of every pair of archetypes by calendar month."""
    i = Inputs(spark, data_dir)
    dated = i.tournaments().select("tournament_id", month_start("tournament_date").alias("month"))
    return S.archetype_matchup_matrix(i.winners_losers(), dated)


def player_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players rated by their results and the strength of the opponents they met."""
    return rate_players(Inputs(spark, data_dir).match_rows())


def decklist_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results of each exact decklist, to find the proven list of an archetype."""
    i = Inputs(spark, data_dir)
    lists = S.decklists(S.deck_names(i.deck_cards(), i.cards()))
    return S.decklist_results(lists, i.named_decks(), i.deck_match_results(), N.participations(i.documents()))


def card_impact_by_archetype(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much a card helps an archetype, from landed and typed-in documents together."""
    i = Inputs(spark, data_dir, "tourney_docs", "league_docs")
    return S.card_impact_by_archetype(S.deck_names(i.deck_cards(), i.cards()), i.named_decks(), i.deck_match_results())
