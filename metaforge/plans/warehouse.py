"""The full batch build: documents, card pages and the release sheet into warehouse
tables, ending with the best counter of every archetype.

Tables are built in dependency order and each is written
before the next stage reads it back, so later stages start from compact columnar tables
instead of re-deriving them from nested documents, and a lost executor only costs the stage
in flight. The finished set then replaces that of the last run, at one fixed place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metaforge.functions.text import scrub
from metaforge.operators import cards as C
from metaforge.operators import matchups as M
from metaforge.operators import normalize as N
from metaforge.operators import quality as Q
from metaforge.operators import releases as R
from metaforge.operators.sequence import distinct_ids, stored_ids
from metaforge.plans.inputs import Inputs
from metaforge.sources.files import remove_folder, write_table
from metaforge.sources.tables import run_dir, shared_dir, written

TABLES = [
    "extension", "tournament", "player", "participation", "card", "card_complement", "card_evolve",
    "deck", "deck_card", "match", "deck_match", "match_winners_losers", "deck_counters",
]


def warehouse_place(spark: SparkSession) -> str:
    """Where the warehouse lies: one folder for each table, in the cluster's shared folder."""
    return f"{shared_dir(spark)}/metaforge/warehouse"


def build_warehouse(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """Build every warehouse table, and ``rejected_rows``, under ``out_dir/<table>``; return
    them read back."""
    i = Inputs(spark, data_dir)
    docs = i.documents()
    t: dict[str, DataFrame] = {}

    def put(name: str, df: DataFrame) -> DataFrame:
        t[name] = write_table(df, f"{out_dir}/{name}")
        return t[name]

    sheet = i.table("release_sheet")
    put("extension", R.load_releases(sheet))
    put("tournament", R.release_asof(N.tournaments(docs), t["extension"]))
    put("player", N.players(i.documents_with_unkeyed()))
    put("participation", N.participations(docs))
    put("card", i.cards())
    put(
        "card_complement",
        C.card_complement(t["card"], i.card_pages(), i.table("element_icons"), i.table("element_aliases")),
    )
    evolve = C.card_evolve(t["card"], i.card_pages())
    put("card_evolve", distinct_ids(evolve, ["card_id", "card_previous_url"], "card_evolve_id").select(
        "card_evolve_id", "card_id", "card_previous_evolve", "card_previous_url", "card_poke_finale"
    ))
    flags = t["card_evolve"].select("card_id", "card_poke_finale").distinct()
    finals = written(C.final_names(t["card"], flags), "final_names")
    put("deck", C.deck_archetypes(i.decks(), finals).select(
        "deck_id", "player_id", "tournament_id", "deck_comp", "deck_nom"
    ))
    put("deck_card", i.deck_cards())
    # Matches are numbered where they lie, and each has two sides. So none of these tables is sorted.
    played = stored_ids(write_table(M.played_matches(i.whole_tournaments(), finals), f"{out_dir}/played"), "match_id")
    put("match", played.select("match_id", *N.MATCH_COLUMNS))
    put("deck_match", N.deck_match_results(t["match"]).select(
        F.expr("2 * match_id - 2 + match_side").alias("id"), "match_id", "player_id", "deck_id", "wins", "draws", "losses"
    ))
    put("match_winners_losers", M.played_winners_losers(played).select(
        "match_id", "winner_id", "looser_id", "winner_deck_name", "looser_deck_name"
    ))
    remove_folder(spark, f"{out_dir}/played")
    rates = M.smoothed_winrates(M.head_to_head(M.matchup_wins(t["match_winners_losers"])))
    put("deck_counters", M.best_counters(rates))
    rejects = reduce(
        DataFrame.unionByName,
        [
            Q.rejected_rows(i.raw_documents(), docs),
            R.release_rejects(sheet).select(
                F.lit("extension").alias("table"),
                F.lit(None).cast("string").alias("file_path"),
                F.concat(F.lit("row["), F.col("row_no").cast("string"), F.lit("]")).alias("element"),
                "reason",
            ),
        ],
    )
    put("rejected_rows", rejects)
    return t


def publish(tables: dict[str, DataFrame], folder: str, place: str) -> dict[str, DataFrame]:
    """Replace the tables of the same names at ``place`` and return them read back. Each is removed
    from this run's ``folder`` once it is there, so that the disk never holds the set twice."""
    placed = {}
    for name, df in tables.items():
        placed[name] = write_table(df, f"{place}/{name}")
        remove_folder(df.sparkSession, f"{folder}/{name}")
    return placed


def reload_warehouse(spark: SparkSession, data_dir: str, place: str) -> dict[str, DataFrame]:
    """Build the warehouse anew and put it in the place of the last one.

    The set is first built whole in a folder of this run, which is then removed. So a run that
    fails while it builds leaves the last set as it was; one that fails while it replaces
    tables is mended by running again."""
    folder = run_dir(spark, "warehouse")
    built = publish(build_warehouse(spark, data_dir, folder), folder, place)
    remove_folder(spark, folder)
    return built


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the whole warehouse at its fixed place and return its deck_counters."""
    return reload_warehouse(spark, data_dir, warehouse_place(spark))["deck_counters"]


def warehouse_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the whole warehouse at its fixed place and report how many rows each table holds."""
    tables = reload_warehouse(spark, data_dir, warehouse_place(spark))
    counts = [tables[name].groupBy().agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows")) for name in TABLES]
    return reduce(DataFrame.unionByName, counts)


def warehouse_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tables that documents fill, and account for every source entry: loaded,
    removed as a duplicate, or rejected by the table's rules.

    What each table's source entries are, and which of them its rules accept, is counted over
    the flattened documents, all of it in one pass for the tables of players, decks and cards."""
    i, folder = Inputs(spark, data_dir), run_dir(spark, "load")
    raw, docs = i.raw_documents(), i.documents_with_unkeyed()

    def sums(df: DataFrame, **counted: Column | str) -> dict[str, int]:
        row = df.agg(*[F.coalesce(F.sum(F.expr(c) if isinstance(c, str) else c), F.lit(0)).alias(n) for n, c in counted.items()]).first()
        return row.asDict()

    accepted = lambda rule: F.coalesce(F.expr(rule), F.lit(False)).cast("long")
    lines = lambda rule: f"coalesce(size(filter(lines, l -> {rule})), 0)"
    seen = sums(raw, tournaments=F.lit(1), tournaments_valid=(scrub("id", null_as_empty=True) != "").cast("long"))
    seen |= sums(docs, matches=F.greatest(F.size("matches"), F.lit(0)))
    seen |= sums(
        N.entries(docs),
        players=F.lit(1), players_valid=accepted("named"),
        participations=F.lit(1), participations_valid=accepted(N.RANKED),
        deck_compositions=F.lit(1), deck_compositions_valid=accepted(f"{N.IDENTIFIED} and size(names) > 0"),
        cards="greatest(size(lines), 0)", cards_valid=lines(N.NAMED_PRINT),
        deck_cards="greatest(size(lines), 0)", deck_cards_valid=f"if({N.IDENTIFIED}, {lines(N.COUNTED_PRINT)}, 0)",
    )
    loads = {
        "tournaments": N.tournaments(i.documents()),
        "players": N.players(docs),
        "participations": N.participations(i.documents()),
        "cards": i.cards(),
        "matches": N.matches(i.documents()),
        "deck_compositions": i.decks(),
        "deck_cards": i.deck_cards(),
    }
    rows = []
    for name, df in loads.items():
        loaded = write_table(df, f"{folder}/{name}").count()
        valid = seen.get(f"{name}_valid", loaded)
        rows.append((name, seen[name], loaded, valid - loaded, seen[name] - valid))
    return spark.createDataFrame(rows, "table_name string, entries long, loaded long, duplicates long, rejected long")
