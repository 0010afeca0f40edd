"""Shared first steps of the jobs: current documents, decks with archetypes, matches.

Each function builds on the stored inputs in ``data_dir`` and returns a lazy
DataFrame, so a job that needs several of them shares one plan and Spark reuses
identical exchanges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metaforge.functions.text import non_empty
from metaforge.operators import cards as C
from metaforge.operators import matchups as M
from metaforge.operators import normalize as N
from metaforge.operators import releases as R
from metaforge.sources.documents import current_documents, read_documents
from metaforge.sources.tables import read_table, written


class Inputs:
    """Lazily built, memoised inputs of one job over one data folder. The documents are
    those of ``tourney_docs``, or of the tables named, taken as one."""

    def __init__(self, spark: SparkSession, data_dir: str, *document_tables: str):
        self.spark = spark
        self.data_dir = data_dir
        self.document_tables = document_tables
        self._memo: dict[str, DataFrame] = {}

    def _get(self, key: str, build) -> DataFrame:
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def table(self, name: str) -> DataFrame:
        return self._get(f"table:{name}", lambda: read_table(self.spark, self.data_dir, name))

    def pages(self, name: str) -> DataFrame:
        """A stored page table."""
        return self._get(f"pages:{name}", lambda: read_table(self.spark, self.data_dir, name, spread_on="url"))

    def raw_documents(self) -> DataFrame:
        return self._get("raw_docs", lambda: read_documents(self.spark, self.data_dir, *self.document_tables))

    def documents_with_unkeyed(self) -> DataFrame:
        """Current documents plus rows with an empty or null id, each on its own."""
        return self._get("docs_all", lambda: current_documents(self.raw_documents(), keep_unkeyed=True))

    def documents(self) -> DataFrame:
        """Current documents with a non-empty id."""
        return self._get("docs", lambda: self.documents_with_unkeyed().where(non_empty("id")))

    def whole_tournaments(self) -> DataFrame:
        """One row per tournament, which decks and their matches are read from."""
        return self._get("whole", lambda: N.one_per_tournament(self.documents()))

    def card_pages(self) -> DataFrame:
        return self.pages("card_pages")

    def cards(self) -> DataFrame:
        """The card table. It is bounded by the card catalogue, not by the number of
        tournaments, so it is written once (to the shared checkpoint folder) and
        every later step of the job reads that small copy instead of re-deriving it
        from the documents."""
        return self._get("cards", lambda: written(N.cards(self.documents_with_unkeyed()), "cards"))

    def tournaments(self) -> DataFrame:
        return self._get("tournaments", lambda: N.tournaments(self.documents()))

    def match_rows(self) -> DataFrame:
        return self._get("match_rows", lambda: N.match_rows(self.documents()))

    def decks(self) -> DataFrame:
        return self._get("decks", lambda: N.deck_compositions(self.whole_tournaments()))

    def card_evolve(self) -> DataFrame:
        """Evolution edges and final flags, written like the card table."""
        return self._get("card_evolve", lambda: written(C.card_evolve(self.cards(), self.card_pages()), "card_evolve"))

    def final_flags(self) -> DataFrame:
        return self._get(
            "flags", lambda: self.card_evolve().select("card_id", "card_poke_finale").distinct()
        )

    def final_names(self) -> DataFrame:
        return self._get("final_names", lambda: written(C.final_names(self.cards(), self.final_flags()), "final_names"))

    def named_decks(self) -> DataFrame:
        """Decks with ``deck_nom``."""
        return self._get("named_decks", lambda: C.deck_archetypes(self.decks(), self.final_names()))

    def winners_losers(self) -> DataFrame:
        return self._get("winners_losers", lambda: M.tournament_winners_losers(self.whole_tournaments(), self.final_names()))

    def tagged_tournaments(self) -> DataFrame:
        """Tournaments with the release in force on their date."""
        releases = lambda: R.load_releases(self.table("release_sheet"))
        return self._get("tagged", lambda: R.release_asof(self.tournaments(), releases()))

    def deck_cards(self) -> DataFrame:
        return self._get("deck_cards", lambda: N.deck_cards(self.whole_tournaments()))

    def deck_match_results(self) -> DataFrame:
        return self._get("deck_match", lambda: N.deck_match_results(self.match_rows()))
