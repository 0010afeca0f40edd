"""Reports on what to play, the ratings and the account of a load."""

import math

import pytest
from metaforge.plans import checks, metagame, warehouse
from pyspark.sql import functions as F

JOBS = {
    "archetype_field_winrate": metagame.archetype_field_winrate,
    "counters_by_release": metagame.counters_by_release,
    "archetype_matchup_matrix": metagame.archetype_matchup_matrix,
    "decklist_results": metagame.decklist_results,
    "card_impact_by_archetype": metagame.card_impact_by_archetype,
    "deck_card_rejects": checks.deck_card_rejects,
}
MATCHES = "player1_id string, player2_id string, match_winner string"


def test_expectations_of_a_field_balance(spark, sf_small):
    field = metagame.archetype_field_winrate(spark, sf_small).groupBy("last_extension").agg(
        F.sum("share").alias("shares"), F.sum(F.col("share") * F.col("expected_win_rate")).alias("mean")
    )
    assert all(abs(r.shares - 1) < 1e-9 and abs(r["mean"] - 0.5) < 1e-9 for r in field.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_each_source_entry_of_a_load_is_accounted_for(spark, data_root, folder):
    data_dir = str(data_root / folder)
    rows = {r.table_name: r for r in warehouse.warehouse_load_counts(spark, data_dir).collect()}
    assert len(rows) == 7 and all(r.entries == r.loaded + r.duplicates + r.rejected for r in rows.values())
    assert all(min(r.loaded, r.duplicates, r.rejected) >= 0 for r in rows.values()) and rows["matches"].duplicates == 0
    # Lines of a repeated player's earlier entry are duplicates, so only the other rejects count here.
    rejects = checks.deck_card_rejects(spark, data_dir).where("source = 'tourney_docs'")
    assert rejects.where("reason <> 'repeated_player'").count() <= rows["deck_cards"].rejected <= rejects.count()
