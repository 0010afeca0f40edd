"""From matches and named decks to the best counter of every archetype.

winners_losers -> matchup_wins -> head_to_head -> smoothed_winrates -> best_counters
is one lazy plan. The only wide inputs are documents with their matches and decks, read
once and in place; after the first aggregation everything is keyed by archetype pairs, whose number is bounded by the
archetypes in play rather than by the number of matches. Counting is partial
aggregation, so a dominant archetype does not overload a task, and the best counter
is a ``min_by`` aggregate rather than a sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metaforge.functions.text import rename_reserved
from metaforge.operators.cards import archetype, final_list
from metaforge.operators.normalize import composition, last_lists, match_side, one_per_tournament

SMOOTHING = 5
MIN_MATCHES = 5
MIN_WINS = 1


def winners_losers(match_df: DataFrame, decks: DataFrame) -> DataFrame:
    """Decisive matches between two different players whose decks in that tournament
    both exist, with both archetypes (which may be null). Rematches are kept; a
    ``match_id`` column, when present, is carried along."""
    extra = [c for c in ("match_id",) if c in match_df.columns]
    decisive = match_df.where(
        F.col("match_winner").isNotNull() & (F.col("player1_id") != F.col("player2_id"))
    ).select(
        *extra,
        "tournament_id",
        F.col("match_winner").alias("winner_id"),
        F.when(F.col("match_winner") == F.col("player1_id"), F.col("player2_id"))
        .otherwise(F.col("player1_id"))
        .alias("looser_id"),
    )
    d = decks.select("player_id", "tournament_id", "deck_nom")
    win = d.select(
        F.col("player_id").alias("winner_id"), "tournament_id", F.col("deck_nom").alias("winner_deck_name")
    )
    lose = d.select(
        F.col("player_id").alias("looser_id"), "tournament_id", F.col("deck_nom").alias("looser_deck_name")
    )
    return (
        decisive.join(win, ["tournament_id", "winner_id"])
        .join(lose, ["tournament_id", "looser_id"])
        .select(*extra, "tournament_id", "winner_id", "looser_id", "winner_deck_name", "looser_deck_name")
    )


def played_matches(docs: DataFrame, finals: DataFrame) -> DataFrame:
    """Every match of whole documents with the archetypes of both players, given the final card
    names: ``player1_deck`` and ``player2_deck``, '' for a deck without a final card, null for none.

    A match and the decks of its players lie in the same document. So decks are looked up there,
    and neither matches nor decks are shuffled."""
    deck = lambda e: F.struct(e["player_id"], archetype(composition(e["names"])))
    decks = F.map_from_entries(F.transform(last_lists("names"), deck))
    sides = F.transform(F.filter("matches", lambda m: F.size(m["match_results"]) == 2), lambda m: F.transform(m["match_results"], match_side))
    side = lambda s, n: [rename_reserved(s[n - 1]["id"]).alias(f"player{n}_id"), s[n - 1]["score"].alias(f"player{n}_score")]
    valid = F.filter(sides, lambda s: F.forall(s, lambda r: r["id"].isNotNull() & r["score"].isNotNull()))
    deck_of = lambda m, n: F.try_element_at("decks", m[f"player{n}_id"]).alias(f"player{n}_deck")
    both = ("player1_id", "player1_score", "player2_id", "player2_score")
    found = F.transform("met", lambda m: F.struct(*[m[c].alias(c) for c in both], deck_of(m, 1), deck_of(m, 2)))
    winner = "case when player1_score > player2_score then player1_id when player2_score > player1_score then player2_id end"
    return (
        one_per_tournament(docs)
        .crossJoin(final_list(finals))
        .select("tournament_id", decks.alias("decks"), F.transform(valid, lambda s: F.struct(*side(s, 1), *side(s, 2))).alias("met"))
        .select("tournament_id", F.inline(found))
        .withColumn("match_winner", F.expr(winner))
    )


def played_winners_losers(played: DataFrame) -> DataFrame:
    """:func:`winners_losers` of :func:`played_matches`."""
    first = F.col("match_winner") == F.col("player1_id")
    pick = lambda this, other: F.when(first, F.col(this)).otherwise(F.col(other))
    return played.where("match_winner is not null and player1_id <> player2_id and player1_deck is not null and player2_deck is not null").select(
        *[c for c in ("match_id",) if c in played.columns],
        "tournament_id",
        F.col("match_winner").alias("winner_id"),
        pick("player2_id", "player1_id").alias("looser_id"),
        F.nullif(pick("player1_deck", "player2_deck"), F.lit("")).alias("winner_deck_name"),
        F.nullif(pick("player2_deck", "player1_deck"), F.lit("")).alias("looser_deck_name"),
    )


def tournament_winners_losers(docs: DataFrame, finals: DataFrame) -> DataFrame:
    """:func:`winners_losers` of whole documents, given the final card names."""
    return played_winners_losers(played_matches(docs, finals))


def matchup_wins(wl: DataFrame, *by: str) -> DataFrame:
    """Wins per ordered pair of different, named archetypes, within each value of ``by``."""
    w, l = F.col("winner_deck_name"), F.col("looser_deck_name")
    return (
        wl.where(w.isNotNull() & l.isNotNull() & (w != l))
        .groupBy(*by, "winner_deck_name", "looser_deck_name")
        .agg(F.count(F.lit(1)).alias("wins"))
    )


def head_to_head(wins: DataFrame, *by: str) -> DataFrame:
    """Wins, losses and total per ordered pair that met in either direction, within ``by``.

    Each counted pair yields two rows in one pass: its wins for (winner, loser) and
    the same count as losses for (loser, winner). One aggregation then fills the
    gaps with zeros, so neither an outer join nor a second read of the counts is
    needed."""
    w, l, n = F.col("winner_deck_name"), F.col("looser_deck_name"), F.col("wins")
    zero = F.lit(0).cast("long")
    both = wins.select(
        *by,
        F.inline(
            F.array(
                F.struct(w.alias("counter"), l.alias("deck_name"), n.alias("w"), zero.alias("l")),
                F.struct(l.alias("counter"), w.alias("deck_name"), zero.alias("w"), n.alias("l")),
            )
        ),
    )
    return (
        both.groupBy(*by, "counter", "deck_name")
        .agg(F.sum("w").alias("wins"), F.sum("l").alias("losses"))
        .withColumn("total_matches", F.col("wins") + F.col("losses"))
    )


def smoothed_winrates(
    h2h: DataFrame, k: int = SMOOTHING, min_match: int = MIN_MATCHES, min_wins: int = MIN_WINS
) -> DataFrame:
    """``rate = (wins + k) / (total + 2k)`` for pairs with ``total >= min_match`` and
    at least ``min_wins`` wins. Integer operands keep the rate a double."""
    return h2h.where((F.col("total_matches") >= min_match) & (F.col("wins") >= min_wins)).withColumn(
        "rate",
        F.try_divide(F.col("wins") + F.lit(k), F.col("total_matches") + F.lit(2 * k)).cast("double"),
    )


def best_counters(rates: DataFrame, *by: str) -> DataFrame:
    """Per archetype, within ``by``, the counter with the highest rate, then most matches, then the
    smallest name in binary order. Wins and losses are the counter's."""
    best = F.min_by(
        F.struct("counter", "rate", "total_matches", "wins", "losses"),
        F.struct((-F.col("rate")).alias("r"), (-F.col("total_matches")).alias("t"), F.col("counter").alias("c")),
    )
    return (
        rates.groupBy(*by, "deck_name")
        .agg(best.alias("b"))
        .select(
            *by,
            "deck_name",
            F.col("b.counter").alias("best_counter"),
            F.col("b.rate").alias("best_counter_winrate"),
            F.col("b.total_matches").cast("long").alias("nb_match"),
            F.col("b.wins").cast("long").alias("nb_victoire"),
            F.col("b.losses").cast("long").alias("nb_defaites"),
        )
    )
