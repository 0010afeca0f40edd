"""The warehouse lies at one place, whole, however often it is loaded."""

import pytest
from metaforge.plans import metagame, warehouse, warehouse_tables

QUERIES = {
    "extension": warehouse_tables.release_calendar_load,
    "tournament": warehouse_tables.tournaments,
    "player": warehouse_tables.players,
    "participation": warehouse_tables.participations,
    "card": warehouse_tables.cards,
    "card_complement": warehouse_tables.card_detail_enrichment,
    "card_evolve": warehouse_tables.card_evolution_build,
    "deck": warehouse_tables.deck_archetypes,
    "match": warehouse_tables.matches,
    "deck_match": warehouse_tables.deck_match_results,
    "deck_card": warehouse_tables.deck_cards,
    "match_winners_losers": metagame.winners_losers,
    "deck_counters": metagame.best_counters,
}


def test_a_reload_replaces_every_table(spark, sf_small, data_root, tmp_path):
    place = f"{tmp_path}/warehouse"
    warehouse.reload_warehouse(spark, str(data_root / "odd"), place)
    tables = warehouse.reload_warehouse(spark, sf_small, place)
    counts = {name: tables[name].count() for name in warehouse.TABLES}
    assert counts == {name: query(spark, sf_small).count() for name, query in QUERIES.items()}
    again = warehouse.reload_warehouse(spark, sf_small, place)
    assert sorted(again["deck_counters"].collect()) == sorted(metagame.best_counters(spark, sf_small).collect())
    assert {p.name for p in (tmp_path / "warehouse").iterdir()} == {*warehouse.TABLES, "rejected_rows"}


def test_a_failed_build_leaves_the_last_warehouse(spark, sf_small, tmp_path, monkeypatch):
    place = f"{tmp_path}/warehouse"
    spark.range(3).write.parquet(f"{place}/deck_counters")
    monkeypatch.setattr(warehouse.M, "best_counters", lambda rates: rates.selectExpr("raise_error('lost') as x"))
    with pytest.raises(Exception, match="lost"):
        warehouse.reload_warehouse(spark, sf_small, place)
    assert spark.read.parquet(f"{place}/deck_counters").count() == 3


def test_the_report_counts_the_stored_rows(spark, sf_small):
    rows = {r.table_name: r.n_rows for r in warehouse.warehouse_reload(spark, sf_small).collect()}
    place = warehouse.warehouse_place(spark)
    assert rows == {name: spark.read.parquet(f"{place}/{name}").count() for name in warehouse.TABLES}


def test_matches_and_their_sides_have_gapless_ids(spark, sf_small, tmp_path):
    tables = warehouse.reload_warehouse(spark, sf_small, f"{tmp_path}/warehouse")
    for name, column in (("match", "match_id"), ("deck_match", "id")):
        ids = sorted(r[0] for r in tables[name].select(column).collect())
        assert ids == list(range(1, len(ids) + 1))
    won = tables["match_winners_losers"].join(tables["match"], "match_id")
    assert won.where("winner_id = match_winner and looser_id in (player1_id, player2_id)").count() == tables["match_winners_losers"].count()


def test_the_disk_never_holds_a_published_table_twice(spark, tmp_path):
    built = warehouse.write_table(spark.range(3), f"{tmp_path}/run/a")
    placed = warehouse.publish({"a": built}, f"{tmp_path}/run", f"{tmp_path}/warehouse")
    assert placed["a"].count() == 3 and not (tmp_path / "run" / "a").exists()
