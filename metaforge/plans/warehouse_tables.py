"""Jobs returning one warehouse table (or one intermediate) over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metaforge.operators import cards as C
from metaforge.operators import normalize as N
from metaforge.operators import releases as R
from metaforge.operators.sequence import distinct_ids, number_rows
from metaforge.plans.inputs import Inputs
from metaforge.sources.files import write_table
from metaforge.sources.tables import run_dir

CARD_DETAILS = "metaforge.card_details"


def tournaments(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).tournaments()


def players(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.players(Inputs(spark, data_dir).documents_with_unkeyed())


def participations(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.participations(Inputs(spark, data_dir).documents())


def cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).cards()


def matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.matches(Inputs(spark, data_dir).documents())


def deck_compositions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).decks()


def deck_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).deck_cards()


def deck_match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).deck_match_results()


def deck_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).named_decks().select("deck_id", "player_id", "tournament_id", "deck_comp", "deck_nom")


def final_stage_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).final_flags()


def write_card_evolve(evolve: DataFrame, path: str) -> DataFrame:
    """Write the evolution table with a dense surrogate ``card_evolve_id`` (1..n)."""
    numbered = distinct_ids(evolve, ["card_id", "card_previous_url"], "card_evolve_id")
    return write_table(
        numbered.select("card_evolve_id", "card_id", "card_previous_evolve", "card_previous_url", "card_poke_finale"),
        path,
    )


def card_evolution_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the card evolution table; return its rows without the id."""
    table = write_card_evolve(Inputs(spark, data_dir).card_evolve(), f"{run_dir(spark, 'card_evolve')}/card_evolve")
    return table.select("card_id", "card_previous_evolve", "card_previous_url", "card_poke_finale")


def surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match rows numbered 1..n by document (landed_at, file_path) then position."""
    rows = Inputs(spark, data_dir).match_rows().select(
        "landed_at", "file_path", "match_pos", "tournament_id", "player1_id", "player2_id"
    )
    return number_rows(rows, ["landed_at", "file_path", "match_pos"], "match_id").select(
        "match_id", "tournament_id", "player1_id", "player2_id"
    )


def write_releases(sheet: DataFrame, out_dir: str) -> DataFrame:
    """Write the release table to ``out_dir/extension`` and the skipped sheet rows,
    with their row number and reason, to ``out_dir/extension_rejects``."""
    R.release_rejects(sheet).write.mode("overwrite").parquet(f"{out_dir}/extension_rejects")
    return write_table(R.load_releases(sheet), f"{out_dir}/extension")


def release_calendar_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_releases(Inputs(spark, data_dir).table("release_sheet"), run_dir(spark, "extension"))


def earliest_release(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.earliest_release(release_calendar_load(spark, data_dir))


def release_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    tagged = Inputs(spark, data_dir).tagged_tournaments()
    return tagged.select("tournament_id", "tournament_date", "last_extension")


def tournament_release_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tournament table tagged with its release and write it."""
    return write_table(Inputs(spark, data_dir).tagged_tournaments(), f"{run_dir(spark, 'tournament')}/tournament")


def extract_card_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.extract_card_details(Inputs(spark, data_dir).card_pages())


def extract_evolution_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.evolution_links(Inputs(spark, data_dir).card_pages())


def element_icon_links(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return C.element_icons(
        C.extract_card_details(i.card_pages()), i.table("element_icons"), i.table("element_aliases")
    )


def refresh_card_complement(
    cards: DataFrame, pages: DataFrame, icons: DataFrame, aliases: DataFrame, path: str, previous: DataFrame | None = None
) -> DataFrame:
    """Write the card detail table to ``path``. With the ``previous`` table, only
    cards that have no detail row yet are read from their pages; known rows are kept
    as they are. ``path`` must differ from the location ``previous`` was read from."""
    todo = cards if previous is None else C.pending_cards(cards, previous)
    fresh = C.card_complement(todo, pages, icons, aliases)
    return write_table(fresh if previous is None else previous.unionByName(fresh), path)


def card_detail_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the card detail table to a new folder. If the setting ``metaforge.card_details``
    names the table of an earlier run, only pages of cards without details are read."""
    i = Inputs(spark, data_dir)
    known = spark.conf.get(CARD_DETAILS, None)
    return refresh_card_complement(
        i.cards(),
        i.card_pages(),
        i.table("element_icons"),
        i.table("element_aliases"),
        f"{run_dir(spark, 'card_complement')}/card_complement",
        spark.read.parquet(known) if known else None,
    )


def card_detail_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the stored details of an earlier load up to date: known rows stay, cards without
    a row get one from their page, and missing element icons are filled."""
    i = Inputs(spark, data_dir)
    icons, aliases = i.table("element_icons"), i.table("element_aliases")
    known = C.with_missing_icons(i.table("card_details_known"), i.cards(), icons, aliases)
    path = f"{run_dir(spark, 'card_complement')}/card_complement"
    return refresh_card_complement(i.cards(), i.card_pages(), icons, aliases, path, known)


def pending_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    complement = C.card_complement(i.cards(), i.card_pages(), i.table("element_icons"), i.table("element_aliases"))
    return C.pending_cards(i.cards(), complement)


def evolution_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.evolution_lines(Inputs(spark, data_dir).card_pages())


def split_card_names(spark: SparkSession, data_dir: str) -> DataFrame:
    from metaforge.functions.text import split_names

    return Inputs(spark, data_dir).decks().select("deck_id", split_names("deck_comp").alias("names"))


def attendance_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).tournaments().select("tournament_id", "tournament_date", "tournament_nb_player")
