"""Cards, archetypes and replaced decklist lines of documents made up for the test."""

import datetime as dt

from docs import A1, T0, doc, frame, line, player
from metaforge.operators import cards as C
from metaforge.operators import normalize as N


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_archetypes_leave_decks_in_place(spark):
    decks = spark.createDataFrame([("d1", "Bloom, Ash, Bloom, Tonic"), ("d2", "Tonic"), ("d3", "")], "deck_id string, deck_comp string")
    finals = spark.createDataFrame([("Bloom",), ("Ash",), ("Ember",)], "name string")
    named = C.deck_archetypes(decks, finals)
    assert {r.deck_id: r.deck_nom for r in named.collect()} == {"d1": "Ash, Bloom", "d2": None, "d3": None}
    assert "Generate" not in plan(named)


def test_only_earlier_lines_of_a_card_are_replaced(spark):
    lists = [line(A1 + "1", "Sprout", 1), line(A1 + "2", "Bloom", 1), line(A1 + "1", "Sprout", 2), line(A1 + "1", "Sprout", "x")]
    docs = frame(spark, [doc("t1.json", T0, "t1", [player("ann", "Ann", "1", "FR", lists), player("bob", "Bob", "2", "FR", lists[:2])], [])])
    found = N.repeated_lines(docs)
    assert [tuple(r) for r in found.collect()] == [("t1.json", 1, 1)]
    assert "hashpartitioning" not in plan(found)


def test_the_last_line_names_a_card(spark):
    """Of lines seen at the same time, the last by document and position counts."""
    entry = lambda *names: [player("ann", "Ann", "1", "FR", [line(A1 + "1", n, 1) for n in names])]
    later = T0 + dt.timedelta(hours=1)
    docs = frame(spark, [
        doc("c.json", T0, "t1", entry("Old"), []), doc("b.json", later, "t2", entry("First", "Last"), []), doc("a.json", later, "t3", entry("Other"), []),
    ])
    cards = N.cards(docs)
    assert [r.card_name for r in cards.collect()] == ["Last"]
    assert "Exchange hashpartitioning(card_id" in plan(cards) and "BroadcastHashJoin" in plan(cards)
