"""Decks and results found within tournament documents, all made up for the test."""

import datetime as dt

from docs import A1, T0, doc, frame, line, match, player
from metaforge.operators import cards as C
from metaforge.operators import matchups as M
from metaforge.operators import normalize as N


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def entry(pid, *names):
    return player(pid, pid, "1", "FR", [line(A1 + n, n, 1) for n in names])


def tournaments(spark, second_id):
    """A repeated player, a match against oneself, a player without a deck, and a second document."""
    matches = [match(("ann", 2), ("bob", 0)), match(("bob", 0), (" ann", 1)), match(("bob", 2), ("bob", 1)), match(("ann", 2), ("cy", 1)), match(("nul", 2), ("bob", 1))]
    first = [entry("ann", "Ash"), entry("bob", "Bloom, Ash", "Tonic"), entry("ann", "Ember", "Bloom"), entry("joueur_nul", "Tonic"), entry("cy")]
    later = [entry("bob", "Ember"), entry("cy", "Ash")]
    return frame(spark, [
        doc("b.json", T0, "t1", first, matches),
        doc("a.json", T0 + dt.timedelta(hours=1), second_id, later, [match(("cy", 1), ("ann", 0))]),
    ])


def results(spark, second_id):
    docs = tournaments(spark, second_id)
    finals = spark.createDataFrame([("Bloom",), ("Ash",), ("Ember",)], "name string")
    found = M.tournament_winners_losers(docs, finals)
    joined = M.winners_losers(N.match_rows(docs), C.deck_archetypes(N.deck_compositions(docs), finals))
    assert sorted(map(str, found.collect())) == sorted(map(str, joined.collect()))
    return found


def test_results_are_found_within_documents(spark):
    found = results(spark, "t2")
    rows = sorted((r.winner_id, r.looser_id, r.winner_deck_name, r.looser_deck_name) for r in found.collect() if r.winner_deck_name)
    assert rows == [("ann", "bob", "Bloom, Ember", "Ash, Bloom")] * 2
    assert "hashpartitioning" not in plan(found) and "SortMergeJoin" not in plan(found)


def test_ids_alike_once_scrubbed_are_one_tournament(spark):
    found = results(spark, "t1é")
    decks = {r.player_id: r.deck_comp for r in N.deck_compositions(tournaments(spark, "t1é")).collect()}
    assert decks == {"ann": "Bloom, Ember", "bob": "Ember", "cy": "Ash", "joueur_nul": "Tonic"}
    assert {(r.winner_id, r.looser_id) for r in found.collect()} == {("ann", "bob"), ("ann", "cy"), ("cy", "ann"), ("joueur_nul", "bob")}


def test_lines_of_a_card_are_merged_in_place(spark):
    lists = [line(A1 + "1", "Sprout", 3), line(A1 + "2", "Bloom", 1), line(A1 + "1", "Sprout b", 2), line(A1 + "1", "Sprout c", "x")]
    docs = frame(spark, [doc("t1.json", T0, "t1", [player("ann", "Ann", "1", "FR", lists)], [])])
    cards = N.deck_cards(docs)
    assert sorted((r.card_id, r.card_name, r["count"]) for r in cards.collect()) == [(A1 + "1", "Sprout b", 3), (A1 + "2", "Bloom", 1)]
    assert "hashpartitioning" not in plan(cards)
