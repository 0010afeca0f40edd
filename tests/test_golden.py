"""The worked one-document example, table by table."""

from pyspark.sql import functions as F

from metaforge.operators import cards as C
from metaforge.operators import matchups as M
from metaforge.operators import normalize as N
from tests.docs import golden


def test_tournament_name_scrubbed(spark):
    t = N.tournaments(golden(spark)).collect()
    assert len(t) == 1
    assert t[0]["tournament_name"] == "Caf  Cup"
    assert t[0]["tournament_nb_player"] == 4
    assert str(t[0]["tournament_date"]) == "2024-12-17 18:00:00"


def test_players(spark):
    p = {r["player_id"]: r for r in N.players(golden(spark)).collect()}
    assert len(p) == 4
    assert p["bob"]["player_country"] == ""
    assert p["ann"]["player_name"] == "Zo  A"


def test_participations_leave_out_negative_placing(spark):
    rows = N.participations(golden(spark)).collect()
    assert sorted(r["player_id"] for r in rows) == ["ann", "bob", "dee"]
    assert sorted(r["participation_id"] for r in rows) == [1, 2, 3]


def test_cards(spark):
    rows = N.cards(golden(spark)).collect()
    assert len(rows) == 4
    assert sum(r["card_type"] == "Cr ature" for r in rows) == 3


def test_decks_and_deck_cards(spark):
    decks = {r["deck_id"]: r for r in N.deck_compositions(golden(spark)).collect()}
    assert set(decks) == {"ann_t1", "bob_t1", "cy_t1"}
    assert decks["ann_t1"]["deck_comp"] == "Bloom, Bloom, Sprout, Tonic"
    dc = {(r["deck_id"], r["card_id"]): r["count"] for r in N.deck_cards(golden(spark)).collect()}
    assert len(dc) == 5
    assert dc[("ann_t1", "https://example.com/cards/A1/2")] == 2
    assert dc[("cy_t1", "https://example.com/cards/A1/1")] == 1


def test_matches_and_sides(spark):
    m = N.matches(golden(spark)).collect()
    assert len(m) == 4
    assert sum(r["match_winner"] is None for r in m) == 1
    sides = N.deck_match_results(N.match_rows(golden(spark))).agg(
        F.count(F.lit(1)), F.sum("wins"), F.sum("draws"), F.sum("losses")
    ).first()
    assert tuple(sides) == (8, 3, 2, 3)


def test_archetypes_and_winners(spark):
    docs = golden(spark)
    decks = N.deck_compositions(docs)
    finals = spark.createDataFrame([("Bloom",), ("Ember",)], "name string")
    named = {r["deck_id"]: r["deck_nom"] for r in C.deck_archetypes(decks, finals).collect()}
    assert named == {"ann_t1": "Bloom", "bob_t1": "Ember", "cy_t1": None}
    wl = M.winners_losers(N.match_rows(docs), C.deck_archetypes(decks, finals))
    got = sorted(tuple(r) for r in wl.select("winner_id", "looser_id", "winner_deck_name", "looser_deck_name").collect())
    assert got == [("ann", "bob", "Bloom", "Ember"), ("bob", "cy", "Ember", None)]
    counters = M.best_counters(M.smoothed_winrates(M.head_to_head(M.matchup_wins(wl))))
    assert counters.count() == 0


def test_archetypes_name_each_final_card_once_or_nothing(spark):
    decks = spark.createDataFrame(
        [("a", "t", "Ember, Bloom, Ember, Seed"), ("b", "t", "Seed"), ("c", "t", None)],
        "player_id string, tournament_id string, deck_comp string",
    )
    finals = spark.createDataFrame([("Bloom",), ("Ember",), ("Other",)], "name string")
    named = {r["player_id"]: r["deck_nom"] for r in C.deck_archetypes(decks, finals).collect()}
    assert named == {"a": "Bloom, Ember", "b": None, "c": None}
