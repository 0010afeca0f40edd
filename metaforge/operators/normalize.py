"""Flatten current tournament documents into warehouse tables.

Decks and their cards are found within the document of their tournament, so they stay where
they are read (:func:`one_per_tournament`). Players and participations come from
:func:`entries`, one row per player entry with its texts scrubbed. Their "last wins" and "first wins" rules are ``max_by``/``min_by``
aggregations over ``(landed_at, file_path, position)``, which Spark combines map-side, so a
very common key (a prolific player) never gathers its rows in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metaforge.functions.casts import count_or_one, digits_int, integer_text, iso_timestamp
from metaforge.functions.text import clean_url, deck_key, non_empty, rename_reserved, scrub
from metaforge.operators.sequence import distinct_ids
from metaforge.sources.tables import sent_list, written

CREATURE_TYPE = "Cr ature"


def tournaments(docs: DataFrame) -> DataFrame:
    """Header fields of current documents, scrubbed and typed (no release tag)."""
    return docs.select(
        scrub("id").alias("tournament_id"),
        scrub("name").alias("tournament_name"),
        iso_timestamp("date").alias("tournament_date"),
        scrub("organizer").alias("tournament_organizer"),
        scrub("format").alias("tournament_format"),
        digits_int("nb_players", 0).alias("tournament_nb_player"),
    ).where(non_empty("tournament_id"))


def player_entries(docs: DataFrame) -> DataFrame:
    """One row per player entry, with its document and 1-based position."""
    return docs.select(
        "file_path",
        "landed_at",
        F.col("id").alias("doc_id"),
        F.col("name").alias("doc_name"),
        F.posexplode("players").alias("pos", "p"),
    ).withColumn("pos", F.col("pos") + 1)


def _line(l: Column, i: Column) -> Column:
    return F.struct(
        F.coalesce(clean_url(l["url"]), F.lit("")).alias("card_id"),
        l["name"].alias("raw_name"),
        l["type"].alias("raw_type"),
        count_or_one(l["count"]).alias("count"),
        (i + 1).alias("line_pos"),
    )


#: What is read from a player entry: ids and texts scrubbed (null as ''), the placing where it
#: is a number, the ``names`` of the listed cards, and the ``lines`` of the decklist.
ENTRY_FIELDS = {
    "player_id": lambda p: scrub(p["id"], null_as_empty=True),
    "player_name": lambda p: scrub(p["name"], null_as_empty=True),
    "player_country": lambda p: scrub(p["country"], null_as_empty=True),
    "named": lambda p: non_empty(p["id"]) & non_empty(p["name"]),
    "placing": lambda p: F.when(p["placing"].rlike(r"^[0-9]+$"), p["placing"].try_cast("int")),
    "names": lambda p: F.filter(F.transform(p["decklist"], lambda l: scrub(l["name"])), lambda n: n != ""),
    "lines": lambda p: F.transform(p["decklist"], _line),
}


def entries(docs: DataFrame, *fields: str) -> DataFrame:
    """One row per player entry of ``docs``, with these ENTRY_FIELDS, or all of them.

    Values are computed inside the players array before it is exploded, so each is evaluated
    once whatever filters and joins follow."""
    read = fields or tuple(ENTRY_FIELDS)
    entry = lambda p: F.struct(*[ENTRY_FIELDS[field](p).alias(field) for field in read])
    return docs.select(
        "file_path",
        "landed_at",
        scrub("id", null_as_empty=True).alias("tournament_id"),
        scrub("name", null_as_empty=True).alias("tournament_name"),
        F.posexplode(F.transform("players", entry)).alias("pos", "_entry"),
    ).select("file_path", "landed_at", "tournament_id", "tournament_name", F.expr("pos + 1 as pos"), "_entry.*")


#: Which entries count for a deck or a participation.
IDENTIFIED = "player_id <> '' and tournament_id <> ''"
RANKED = f"{IDENTIFIED} and placing > 0"
#: Which of the exploded lines ``l`` count for the card table and for decks.
NAMED_LINE = "coalesce(l.url, '') <> '' and coalesce(l.name, '') <> '' and coalesce(l.type, '') <> ''"
NAMED_PRINT = "l.card_id <> '' and coalesce(l.raw_name, '') <> '' and coalesce(l.raw_type, '') <> ''"
COUNTED_PRINT = "l.card_id <> '' and l.count is not null"


def players(docs: DataFrame) -> DataFrame:
    """Distinct players, scrubbed; the last entry by document then position wins."""
    value = F.struct("player_name", "player_country")
    return (
        entries(docs, "player_id", "player_name", "player_country", "named")
        .where("named")
        .groupBy("player_id")
        .agg(F.max_by(value, F.struct("landed_at", "file_path", "pos")).alias("v"))
        .select("player_id", "v.player_name", "v.player_country")
    )


def participations(docs: DataFrame) -> DataFrame:
    """Ranked entries with a positive all-digit placing; the first valid entry of a
    player in a document, then identical rows removed."""
    cols = ["player_id", "player_name", "tournament_id", "tournament_name", "participation_placing"]
    valid = entries(docs, "player_id", "player_name", "placing").where(RANKED)
    first = (
        valid.withColumnRenamed("placing", "participation_placing")
        .groupBy("file_path", "player_id")
        .agg(F.min_by(F.struct(*cols), "pos").alias("v"))
        .select("v.*")
        .dropDuplicates(cols)
    )
    return distinct_ids(first, ["player_id", "tournament_id", "player_name", "tournament_name", "participation_placing"], "participation_id").select(
        "participation_id", *cols
    )


def deck_lines(docs: DataFrame) -> DataFrame:
    """One row per decklist line with document, player position and line position."""
    return player_entries(docs).select(
        "file_path", "landed_at", "doc_id", "pos", "p.id", F.posexplode("p.decklist").alias("line_pos", "l")
    ).withColumn("line_pos", F.col("line_pos") + 1)


def cards(docs: DataFrame) -> DataFrame:
    """Distinct card prints keyed by cleaned URL; the last line seen wins.

    Lines repeat few spellings of each print. When each spelling was last seen is kept in a hash
    table, so lines are neither sorted nor cleaned. That decides nearly all prints. Only for those
    with several last spellings are the lines of that time compared by document and position."""
    line = F.struct(clean_url("l.url").alias("card_id"), scrub("l.name").alias("card_name"), scrub("l.type").alias("card_type"))
    listed = docs.select("file_path", "landed_at", F.posexplode("players").alias("pos", "p")).select(
        "file_path", "landed_at", "pos", F.posexplode("p.decklist").alias("line_pos", "l")
    )
    seen = listed.groupBy("l.url", "l.name", "l.type").agg(F.max("landed_at").alias("landed_at"))
    spelled = written(seen.where(NAMED_LINE).select("landed_at", F.struct("url", "name", "type").alias("l")), "card_spellings")
    known = spelled.select("landed_at", line.alias("v")).where("v.card_id <> ''")
    by_time = known.groupBy("v.card_id", "landed_at").agg(F.min("v").alias("v"), F.max("v").alias("other"))
    last = by_time.groupBy("card_id").agg(F.max_by(F.struct("v", "other"), "landed_at").alias("last"), F.max("landed_at").alias("last_seen"))
    last = written(last.select("card_id", "last_seen", "last.*"), "last_seen")
    open_cards = last.where("v <> other").select("card_id", "last_seen")
    compared = (
        listed.join(F.broadcast(open_cards.select(F.col("last_seen").alias("landed_at")).distinct()), "landed_at", "left_semi")
        .select("l.*", "landed_at", F.struct("file_path", "pos", "line_pos").alias("place"), line.alias("v"))
        .where(NAMED_LINE)
        .select("v.card_id", "landed_at", "place", "v")
        .join(F.broadcast(open_cards), "card_id")
        .where("landed_at = last_seen")
        .groupBy("card_id")
        .agg(F.max_by("v", "place").alias("v"))
    )
    return last.where("v = other").select("v.*").unionByName(compared.select("v.*"))


def match_side(r: Column) -> Column:
    """One result of a match: the scrubbed player id, null where none was given, and the score."""
    return F.struct(
        F.when(non_empty(r["player_id"]), scrub(r["player_id"])).alias("id"), integer_text(r["score"]).alias("score")
    )


def match_rows(docs: DataFrame) -> DataFrame:
    """Two-sided matches with scores and winner, carrying document order columns
    (``file_path``, ``landed_at`` and ``match_pos``, the 1-based position of the
    match element in the document).

    A match counts when it has exactly two results, each with a non-empty player id
    and a score written as ASCII digits; ids are scrubbed and the reserved id renamed.

    Ids and scores are read inside the matches array before it is exploded, so each is scrubbed
    once, however often later filters, joins and counts name it.
    """
    sides = lambda m, i: F.struct((i + 1).alias("match_pos"), F.transform(m["match_results"], match_side).alias("sides"))
    read = docs.select("file_path", "landed_at", scrub("id").alias("tournament_id"), "matches")
    one, two = (F.get("m.sides", F.lit(n)) for n in (0, 1))
    found = read.select("file_path", "landed_at", "tournament_id", F.explode(F.transform("matches", sides)).alias("m"))
    rows = found.where("size(m.sides) = 2").select(
        "file_path",
        "landed_at",
        "m.match_pos",
        "tournament_id",
        rename_reserved(one["id"]).alias("player1_id"),
        one["score"].alias("player1_score"),
        rename_reserved(two["id"]).alias("player2_id"),
        two["score"].alias("player2_score"),
    )
    s1, s2 = F.col("player1_score"), F.col("player2_score")
    return rows.dropna(subset=["player1_id", "player1_score", "player2_id", "player2_score"]).withColumn(
        "match_winner",
        F.when(s1 > s2, F.col("player1_id")).when(s2 > s1, F.col("player2_id")),
    )


MATCH_COLUMNS = ["tournament_id", "player1_id", "player1_score", "player2_id", "player2_score", "match_winner"]


def matches(docs: DataFrame) -> DataFrame:
    """The match table: one row per two-sided match with a distinct ``match_id``."""
    return distinct_ids(match_rows(docs), ["file_path", "match_pos"], "match_id").select("match_id", *MATCH_COLUMNS)


def _latest_entry(listed: DataFrame, value: Column) -> DataFrame:
    """Per (player_id, tournament_id) keep ``value`` of the entry latest by
    (landed_at, file_path, pos): a repeated player's later entry wins."""
    return (
        listed.groupBy("player_id", "tournament_id")
        .agg(F.max_by(value, F.struct("landed_at", "file_path", "pos")).alias("v"))
    )


def one_per_tournament(docs: DataFrame) -> DataFrame:
    """``tournament_id``, ``players`` and ``matches`` of every tournament that has an id.

    Ids may differ only in characters that are scrubbed away. Such documents, if there are any,
    are put together in the order in which they landed; all others stay where they are read.
    So whatever belongs to a tournament is found in one row. Such rows pass through."""
    if "tournament_id" in docs.columns:
        return docs
    read = docs.select(scrub("id").alias("tournament_id"), "landed_at", "file_path", "players", "matches").where(non_empty("tournament_id"))
    shared = read.groupBy("tournament_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("tournament_id")
    shared = sent_list(shared, "shared_ids")
    alone = read.select("tournament_id", "players", "matches")
    if shared.isEmpty():
        return alone
    copies = F.sort_array(F.collect_list(F.struct("landed_at", "file_path", "players", "matches")))
    joined = read.join(shared, "tournament_id", "left_semi").groupBy("tournament_id").agg(copies.alias("d"))
    whole = lambda name: F.flatten(F.filter(F.col("d")[name], lambda a: a.isNotNull())).alias(name)
    return alone.join(shared, "tournament_id", "left_anti").unionByName(joined.select("tournament_id", whole("players"), whole("matches")))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def last_lists(*fields: str) -> Column:
    """The decklists of a row of :func:`one_per_tournament`: an array with ``player_id``, ``pos`` and
    these ENTRY_FIELDS. Entries count where the first field is not empty; a repeated player's
    later entry wins."""
    entry = lambda p, i: F.struct(ENTRY_FIELDS["player_id"](p).alias("player_id"), i.alias("pos"), *[ENTRY_FIELDS[f](p).alias(f) for f in fields])
    listed = F.filter(F.transform("players", entry), lambda e: (e["player_id"] != "") & (F.size(e[fields[0]]) > 0))

    def last(ordered: Column) -> Column:
        return F.filter(ordered, lambda e, i: ~e["player_id"].eqNullSafe(F.get(ordered, i + 1)["player_id"]))

    return _bound(F.sort_array(listed), last)


def composition(names: Column) -> Column:
    return F.array_join(F.sort_array(names), ", ")


def deck_compositions(docs: DataFrame) -> DataFrame:
    """One deck per player and tournament: sorted card names joined with ', '."""
    decks = F.transform(last_lists("names"), lambda e: F.struct(e["player_id"].alias("player_id"), composition(e["names"]).alias("deck_comp")))
    return one_per_tournament(docs).select("tournament_id", F.inline(decks)).select(
        deck_key("player_id", "tournament_id").alias("deck_id"), "player_id", "tournament_id", "deck_comp"
    )


def _merged(lines: Column) -> Column:
    """Lines of the same card as one: the last of them, with the largest count."""

    def merge(counted: Column) -> Column:
        same = lambda l: F.filter(counted, lambda o: o["card_id"] == l["card_id"])
        last = F.filter(counted, lambda l: l["line_pos"] == F.array_max(same(l)["line_pos"]))
        merged = F.transform(last, lambda l: l.withField("count", F.array_max(same(l)["count"])))
        return F.when(F.size(F.array_distinct(counted["card_id"])) == F.size(counted), counted).otherwise(merged)

    return _bound(F.filter(lines, lambda l: (l["card_id"] != "") & l["count"].isNotNull()), merge)


def deck_cards(docs: DataFrame) -> DataFrame:
    """Quantity of each print in each deck: the largest listed count (not the sum);
    card_name is the scrubbed name of the deck's last line of that print.

    Of a player's entries in a tournament, the last one with a decklist counts, even if
    none of its lines does."""
    decks = F.transform(last_lists("lines"), lambda e: F.struct(e["player_id"].alias("player_id"), _merged(e["lines"]).alias("lines")))
    return (
        one_per_tournament(docs)
        .select("tournament_id", F.inline(decks))
        .select("player_id", "tournament_id", F.explode("lines").alias("l"))
        .select(
            deck_key("player_id", "tournament_id").alias("deck_id"),
            "player_id",
            "tournament_id",
            "l.card_id",
            scrub("l.raw_name").alias("card_name"),
            F.col("l.count").cast("int").alias("count"),
        )
    )


def superseded_entries(docs: DataFrame) -> DataFrame:
    """Where (file_path, pos) a player's decklist gave way to a later one of the tournament."""
    listed = player_entries(docs).where(F.size("p.decklist") > 0).select(
        "file_path", "landed_at", "pos",
        scrub("p.id", null_as_empty=True).alias("player_id"),
        scrub("doc_id", null_as_empty=True).alias("tournament_id"),
    ).where(IDENTIFIED)
    latest = _latest_entry(listed, F.struct("file_path", "pos")).select("v.*")
    return listed.select("file_path", "pos").join(latest, ["file_path", "pos"], "left_anti").distinct()


def deck_card_rejects(docs: DataFrame) -> DataFrame:
    """Every decklist line that :func:`deck_cards` leaves out, with the first reason that
    applies. Lines merged with another line of the same card are counted there."""
    lines = player_entries(docs).select(
        "file_path", "doc_id", "pos", F.col("p.id").alias("player_id"), F.posexplode("p.decklist").alias("at", "l")
    )
    older = sent_list(superseded_entries(docs).withColumn("_older", F.lit(True)), "superseded_entries")
    reason = (
        F.when(scrub("doc_id", null_as_empty=True) == "", "empty_tournament_id")
        .when(scrub("player_id", null_as_empty=True) == "", "empty_player_id")
        .when(F.col("_older"), "repeated_player")
        .when(F.coalesce(clean_url("l.url"), F.lit("")) == "", "empty_card_id")
        .when(count_or_one("l.count").isNull(), "invalid_count")
    )
    return (
        lines.join(older, ["file_path", "pos"], "left")
        .select(
            "file_path",
            F.col("pos").cast("int").alias("player_pos"),
            (F.col("at") + 1).cast("int").alias("line_pos"),
            "player_id",
            "l.url",
            "l.count",
            reason.alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Where (file_path, pos, line) a line counts for a deck but gives way to a later line of the
    same card. Each decklist is compared within itself, so no lines are gathered."""
    listed = entries(docs, "player_id", "lines").where(f"{IDENTIFIED} and size(lines) > 0")
    used = listed.join(sent_list(superseded_entries(docs), "superseded_entries"), ["file_path", "pos"], "left_anti")
    counted = used.select("file_path", "pos", F.expr(f"filter(lines, l -> {COUNTED_PRINT}) as counted"))
    later = "array_position(reverse(counted.card_id), l.card_id) < size(counted) - i"
    return counted.select("file_path", "pos", F.expr(f"explode(filter(counted, (l, i) -> {later})) as l")).select(
        "file_path", "pos", F.col("l.line_pos").alias("line")
    )


def deck_match_results(match_df: DataFrame) -> DataFrame:
    """Both sides of every match as deck rows with 0/1 win, draw and loss flags.
    One scan: each match row yields an array of its two sides, then ``inline``.
    A ``match_id`` column, when present, is carried along."""
    w = F.col("match_winner")

    def side(n: int, me: str, other: str) -> Column:
        return F.struct(
            F.lit(n).alias("match_side"),
            F.col(me).alias("player_id"),
            deck_key(F.col(me), F.col("tournament_id")).alias("deck_id"),
            F.coalesce((w == F.col(me)).cast("int"), F.lit(0)).alias("wins"),
            w.isNull().cast("int").alias("draws"),
            F.coalesce((w == F.col(other)).cast("int"), F.lit(0)).alias("losses"),
        )

    extra = [c for c in ("match_id",) if c in match_df.columns]
    return match_df.select(
        *extra,
        "tournament_id",
        F.inline(F.array(side(1, "player1_id", "player2_id"), side(2, "player2_id", "player1_id"))),
    )
