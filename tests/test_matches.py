"""Match rows read from documents."""

from docs import T0, doc, frame, match
from metaforge.operators import normalize as N


def test_ids_and_scores_of_a_match(spark):
    """Documents made up for the test: only two sides with ids and digit scores count."""
    sides = [("é a", 2), ("nul", 1)], [("b", 1), ("c", 1)], [("b", 1)], [("", 1), ("c", 0)], [("b", "x"), ("c", 0)], [("b", 1), ("c", None)]
    docs = frame(spark, [doc("f1", T0, " t1 ", [], [match(*s) for s in sides])])
    found = [tuple(r) for r in N.match_rows(docs).select("match_pos", *N.MATCH_COLUMNS).orderBy("match_pos").collect()]
    assert found == [(1, "t1", "a", 2, "joueur_nul", 1, "a"), (2, "t1", "b", 1, "c", 1, None)]


def test_ids_are_scrubbed_once_whatever_names_them(spark):
    docs = frame(spark, [doc("f1", T0, "t1", [], [match(("a", 2), ("b", 1))])])
    won = N.match_rows(docs).where("match_winner is not null and player1_id <> player2_id").groupBy("match_winner", "player1_id").count()
    plan = won._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace") == 1
