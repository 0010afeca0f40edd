"""Best counters from hand-written win counts, and the laws of the head-to-head table."""

from pyspark.sql import functions as F

from metaforge.operators import matchups as M

WINS = "B>A:4 A>B:1 C>A:12 A>C:8 D>A:7 A>D:3 E>F:6 G>H:3 H>G:1 I>K:5 J>K:5 A>A:9 null>A:9"


def win_rows(spark):
    rows = []
    for item in WINS.split():
        pair, n = item.split(":")
        w, l = pair.split(">")
        rows += [(None if w == "null" else w, l)] * int(n)
    return spark.createDataFrame(rows, "winner_deck_name string, looser_deck_name string")


def test_best_counters(spark):
    wins = M.matchup_wins(win_rows(spark))
    got = {r["deck_name"]: r for r in M.best_counters(M.smoothed_winrates(M.head_to_head(wins))).collect()}
    expected = {
        "A": ("D", 12 / 20, 10, 7, 3),
        "B": ("A", 6 / 15, 5, 1, 4),
        "C": ("A", 13 / 30, 20, 8, 12),
        "D": ("A", 8 / 20, 10, 3, 7),
        "F": ("E", 11 / 16, 6, 6, 0),
        "K": ("I", 10 / 15, 5, 5, 0),
    }
    assert set(got) == set(expected)
    for deck, (counter, rate, n, w, l) in expected.items():
        r = got[deck]
        assert r["best_counter"] == counter
        assert abs(r["best_counter_winrate"] - rate) < 1e-12
        assert (r["nb_match"], r["nb_victoire"], r["nb_defaites"]) == (n, w, l)


def test_head_to_head_is_antisymmetric(spark):
    h = M.head_to_head(M.matchup_wins(win_rows(spark)))
    a = h.alias("a")
    b = h.alias("b")
    joined = a.join(b, (F.col("a.counter") == F.col("b.deck_name")) & (F.col("a.deck_name") == F.col("b.counter")))
    assert joined.count() == h.count()
    assert joined.where((F.col("a.wins") != F.col("b.losses")) | (F.col("a.losses") != F.col("b.wins"))).count() == 0
    assert h.count() % 2 == 0


def test_result_types(spark):
    out = M.best_counters(M.smoothed_winrates(M.head_to_head(M.matchup_wins(win_rows(spark)))))
    assert out.schema.simpleString() == (
        "struct<deck_name:string,best_counter:string,best_counter_winrate:double,"
        "nb_match:bigint,nb_victoire:bigint,nb_defaites:bigint>"
    )
