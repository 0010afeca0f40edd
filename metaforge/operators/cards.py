"""Card catalogue work over cached card pages.

Card pages are stored as ``(url, html)``; print pages live at ``/cards/<set>/<number>``
and name-search pages at ``/cards?q=name:<Name>``. Everything here is column
expressions over that table plus joins to the card table, so the page table is
scanned once per query and each field is a ``regexp_extract``.

The card catalogue (prints and names) is bounded by the game, not by the number of
tournaments, so the sets joined to deck tables here stay small. They are written before
such a join, so that Spark knows their size and broadcasts them only where they are small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metaforge.functions.html import absolute, attr, element_inner, has_element, node_text, open_tag, site_root
from metaforge.functions.text import scrub_deleted, scrub_runs, strip_space
from metaforge.operators.normalize import CREATURE_TYPE
from metaforge.sources.tables import shared_dir

PRINT_PATH = r"/cards/[^/?#]+/[0-9]+"
# Print links followed from a search page: set code of letters or digits only, so
# promo prints such as P-A/1 never match.
PRINT_LINK = r"^/cards/[A-Za-z0-9]+/[0-9]+"
SEARCH_LINK = r"^/cards\?q=name:"


def _is_print_page(url: Column) -> Column:
    return F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]+(/[^?#]*)", 1).rlike(rf"^{PRINT_PATH}$")


def _links(html: Column) -> Column:
    """Array of ``struct(href, inner)`` for every ``<a href>`` in page order."""
    tags = F.regexp_extract_all(html, F.lit(r"(?s)(<a\b[^>]*>.*?</a>)"), 1)
    return F.transform(
        tags,
        lambda t: F.struct(
            attr(F.regexp_extract(t, r"^(<a\b[^>]*>)", 1), "href").alias("href"),
            F.regexp_extract(t, r"(?s)^<a\b[^>]*>(.*)</a>$", 1).alias("inner"),
        ),
    )


def card_details(pages: DataFrame) -> DataFrame:
    """Fields of each print page. ``is_creature`` is whether a title part holds 'HP';
    ``name`` is the first title part. Texts have non-ASCII deleted and are trimmed."""
    html = F.col("html")
    title = node_text(element_inner(html, "p", "card-text-title"))
    parts = F.transform(F.split(title, " - "), lambda p: scrub_deleted(p))
    hp_part = F.try_element_at(F.filter(parts, lambda p: p.contains("HP")), F.lit(-1))
    element = F.try_element_at(
        F.filter(parts, lambda p: ~p.contains("HP") & (p != "") & ~p.endswith("ex")), F.lit(-1)
    )
    wrr = node_text(element_inner(html, "p", "card-text-wrr"))
    both = wrr.contains("Weakness:") & wrr.contains("Retreat:")
    weak = strip_space(F.regexp_replace(F.substring_index(wrr, "Retreat:", 1), "Weakness:", ""))
    retreat = strip_space(F.substring_index(wrr, "Retreat:", -1))
    prints = F.regexp_extract(html, rf"(?s){open_tag('div', 'card-prints-current')}(.*?)</div>", 1)
    set_name = node_text(F.regexp_extract(prints, rf"(?s){open_tag('span', 'text-lg')}(.*?)</span>", 1))
    set_tag = F.regexp_extract(prints, rf"({open_tag('img', 'set')})", 1)
    type_inner = element_inner(html, "p", "card-text-type")
    previous = F.when(
        node_text(type_inner).contains("Evolves from"),
        node_text(F.regexp_extract(type_inner, r"(?s)<a\b[^>]*>(.*?)</a>", 1)),
    )
    image_div = F.regexp_extract(html, rf"(?s){open_tag('div', 'card-image')}(.*?)</div>", 1)
    image = attr(F.regexp_extract(image_div, r"(<img\b[^>]*>)", 1), "src")

    def blank_null(c: Column) -> Column:
        return F.when(c != "", c)

    is_creature = F.exists(parts, lambda p: p.contains("HP"))
    out = pages.where(_is_print_page(F.col("url"))).select(
        "url",
        is_creature.alias("is_creature"),
        blank_null(F.get(parts, 0)).alias("name"),
        F.when(is_creature, blank_null(element)).alias("element"),
        F.when(
            is_creature,
            strip_space(F.regexp_replace(hp_part, "HP", "")).try_cast("int"),
        ).alias("hp"),
        F.when(both, blank_null(scrub_deleted(weak))).alias("weakness"),
        F.when(both, blank_null(scrub_deleted(retreat))).alias("retreat"),
        blank_null(scrub_deleted(set_name)).alias("set_name"),
        F.when(set_tag != "", scrub_deleted(attr(set_tag, "alt"))).alias("set_code"),
        blank_null(scrub_deleted(previous)).alias("previous"),
        scrub_deleted(image).alias("image_url"),
    )
    return out


DETAIL_FIELDS = ["element", "hp", "weakness", "retreat", "set_name", "set_code", "previous", "image_url"]


def extract_card_details(pages: DataFrame) -> DataFrame:
    """Detail fields per print page; pages yielding no field at all give no row."""
    d = card_details(pages)
    return d.where(F.greatest(*[F.col(c).isNotNull() for c in DETAIL_FIELDS])).select("url", *DETAIL_FIELDS)


def evolution_links(pages: DataFrame) -> DataFrame:
    """Rows ``(kind, source, target, text)``: for each print page its first name-search
    link (kind 'search'); for each search page its distinct print links (kind 'print')."""
    url, html = F.col("url"), F.col("html")
    links = _links(html)
    root = site_root(url)
    first_search = F.try_element_at(F.filter(links, lambda l: l["href"].rlike(SEARCH_LINK)), F.lit(1))
    search_rows = (
        pages.where(_is_print_page(url))
        .select(url.alias("source"), root.alias("root"), first_search.alias("l"))
        .where(F.col("l").isNotNull())
        .select(
            F.lit("search").alias("kind"),
            "source",
            absolute(F.col("l.href"), F.col("root")).alias("target"),
            scrub_runs(node_text(F.col("l.inner"))).alias("text"),
        )
    )
    print_rows = search_page_prints(pages).select(
        F.lit("print").alias("kind"), "source", "target", F.lit(None).cast("string").alias("text")
    )
    return search_rows.unionByName(print_rows)


def search_page_prints(pages: DataFrame) -> DataFrame:
    """Rows ``(source, target)``: the distinct print links of each name-search page."""
    url = F.col("url")
    hrefs = F.transform(F.filter(_links(F.col("html")), lambda l: l["href"].rlike(PRINT_LINK)), lambda l: l["href"])
    return (
        pages.where(url.contains("?q=name:"))
        .select(url.alias("source"), site_root(url).alias("root"), F.explode(F.array_distinct(hrefs)).alias("href"))
        .select("source", absolute(F.col("href"), F.col("root")).alias("target"))
        .distinct()
    )


def predecessor_links(pages: DataFrame) -> DataFrame:
    """Rows ``(card_id, search_url, link_text)``: where each print page says what its card
    evolves from. Only the link after 'Evolves from' in the card's type line counts, and
    only if it leads to a name search; the title links to a search for the card itself."""
    url = F.col("url")
    said = F.regexp_extract(element_inner(F.col("html"), "p", "card-text-type"), r"(?s)Evolves from(.*)$", 1)
    return (
        pages.where(_is_print_page(url))
        .select(url.alias("card_id"), site_root(url).alias("root"), F.get(_links(said), 0).alias("l"))
        .where(F.col("l.href").rlike(SEARCH_LINK))
        .select(
            "card_id",
            absolute(F.col("l.href"), F.col("root")).alias("search_url"),
            F.nullif(scrub_runs(node_text(F.col("l.inner"))), F.lit("")).alias("link_text"),
        )
    )


def creature_cards(card_df: DataFrame) -> DataFrame:
    return card_df.where(F.col("card_type") == CREATURE_TYPE).select("card_id", "card_name")


def evolution_edges(card_df: DataFrame, pages: DataFrame) -> DataFrame:
    """One row per creature print and print of its predecessor (``card_previous_url``), with
    the predecessor's name as ``card_previous_evolve``. A card without such a print has one
    row with a null there; its name is null too if its page names no predecessor."""
    prints = search_page_prints(pages).select(
        F.col("source").alias("search_url"), F.col("target").alias("card_previous_url")
    )
    found = predecessor_links(pages).join(prints, "search_url", "left")
    creatures = creature_cards(card_df).select("card_id")
    return creatures.join(found, "card_id", "left").select(
        "card_id", F.col("link_text").alias("card_previous_evolve"), "card_previous_url"
    )


def final_stage_flags(edges: DataFrame) -> DataFrame:
    """``card_poke_finale`` per creature print: 0 when it is any row's predecessor print."""
    preds = edges.where(F.col("card_previous_url").isNotNull()).select(
        F.col("card_previous_url").alias("card_id")
    ).distinct().withColumn("_pred", F.lit(True))
    return (
        edges.select("card_id").distinct()
        .join(preds, "card_id", "left")
        .select("card_id", F.col("_pred").isNull().cast("int").alias("card_poke_finale"))
    )


def card_evolve(card_df: DataFrame, pages: DataFrame) -> DataFrame:
    """The evolution table: edges with the final-stage flag of their card."""
    edges = evolution_edges(card_df, pages)
    return edges.join(final_stage_flags(edges), "card_id").select(
        "card_id", "card_previous_evolve", "card_previous_url", "card_poke_finale"
    )


def final_names(card_df: DataFrame, flags: DataFrame) -> DataFrame:
    """Distinct scrubbed names of creature prints flagged final."""
    return (
        creature_cards(card_df)
        .join(flags.where(F.col("card_poke_finale") == 1), "card_id", "left_semi")
        .select(F.col("card_name").alias("name"))
        .where(F.col("name").isNotNull())
        .distinct()
    )


def final_list(finals: DataFrame) -> DataFrame:
    """The final names as one sorted list ``_finals``, sent to every task. The card catalogue bounds it."""
    return F.broadcast(finals.agg(F.array_sort(F.collect_set("name")).alias("_finals")))


def archetype(deck_comp: Column | str) -> Column:
    """The names of ``_finals`` in a deck composition, joined with ', '; '' when there is none."""
    return F.array_join(F.array_intersect("_finals", F.split(deck_comp, ", ")), ", ")


def deck_archetypes(decks: DataFrame, finals: DataFrame) -> DataFrame:
    """``deck_nom``: the distinct names of the deck composition (split on ', ') that are
    final, sorted in binary order and joined with ', '; null when none is final.

    The final names, bounded by the card catalogue, go to every deck as one list. So decks are
    neither taken apart nor gathered again, and a deck keeps its place and order."""
    return decks.crossJoin(final_list(finals)).select(*decks.columns, F.nullif(archetype("deck_comp"), F.lit("")).alias("deck_nom"))


def element_icons(details: DataFrame, icons: DataFrame, aliases: DataFrame) -> DataFrame:
    """``icon_url`` per page with an element: the element lower-cased and trimmed,
    mapped through the alias table, then looked up in the icon table."""
    key = F.lower(strip_space(F.col("element")))
    alias = aliases.select(F.col("alias").alias("_key"), F.col("element").alias("_mapped"))
    icon = icons.select(F.col("element").alias("_final"), "icon_url")
    return (
        details.where(F.col("element").isNotNull())
        .withColumn("_key", key)
        .join(alias, "_key", "left")
        .withColumn("_final", F.coalesce("_mapped", "_key"))
        .join(icon, "_final", "left")
        .select("url", "element", "icon_url")
    )


def card_complement(card_df: DataFrame, pages: DataFrame, icons: DataFrame, aliases: DataFrame) -> DataFrame:
    """Page details of every card print used in decks, with the element icon link.
    Element and HP count for creature cards only; cards without a usable page get no row."""
    d = card_details(pages)
    cards = card_df.select("card_id", "card_type")
    joined = cards.join(d.withColumnRenamed("url", "card_id"), "card_id")
    creature = F.col("card_type") == CREATURE_TYPE
    fields = joined.select(
        "card_id",
        F.when(creature, F.col("element")).alias("card_element"),
        F.when(creature, F.col("hp")).alias("card_hp"),
        F.col("weakness").alias("card_weakness"),
        F.col("retreat").alias("card_retreat"),
        F.col("set_name").alias("card_extension_name"),
        F.col("set_code").alias("extension_code"),
        F.col("previous").alias("card_previous_evolve"),
        F.col("image_url").alias("card_image_url"),
    )
    field_cols = [c for c in fields.columns if c != "card_id"]
    fields = fields.where(F.greatest(*[F.col(c).isNotNull() for c in field_cols]))
    with_icon = element_icons(
        fields.select(F.col("card_id").alias("url"), F.col("card_element").alias("element")), icons, aliases
    ).select(F.col("url").alias("card_id"), F.col("icon_url").alias("card_element_url"))
    return fields.join(with_icon, "card_id", "left")


def pending_cards(card_df: DataFrame, complement: DataFrame) -> DataFrame:
    """Cards with no detail row yet: their pages still need reading."""
    return card_df.join(complement.select("card_id"), "card_id", "left_anti").select("card_id", "card_type")


def with_missing_icons(details: DataFrame, card_df: DataFrame, icons: DataFrame, aliases: DataFrame) -> DataFrame:
    """Stored card details with the icon link filled where it is null and the card is a
    creature of a known element; everything else stays as it is."""
    todo = details.where("card_element_url is null and card_element is not null").join(creature_cards(card_df), "card_id", "left_semi")
    found = element_icons(todo.select(F.col("card_id").alias("url"), F.col("card_element").alias("element")), icons, aliases)
    found = found.select(F.col("url").alias("card_id"), F.col("icon_url").alias("_icon"))
    filled = details.join(found, "card_id", "left").withColumn("card_element_url", F.coalesce("card_element_url", "_icon"))
    return filled.select(*details.columns)


def evolution_lines(pages: DataFrame) -> DataFrame:
    """Root (basic stage) and depth of every creature name's evolution line.

    Edges are name -> previous name from print pages. Ancestors are found by pointer
    doubling: each round joins the ancestor table to itself, so ``log2(names)`` rounds
    reach every root. A name with two distinct previous names, or whose line runs
    into such a name or into a cycle, gets nulls.
    """
    d = card_details(pages)
    edges = d.where(F.col("previous").isNotNull() & F.col("name").isNotNull()).select("name", "previous").distinct()
    names = (
        edges.select("name")
        .union(edges.select(F.col("previous").alias("name")))
        .union(d.where(F.col("name").isNotNull()).select("name"))
        .distinct()
    )
    per_name = edges.groupBy("name").agg(
        F.count_distinct("previous").alias("n_prev"), F.min("previous").alias("parent")
    )
    unique = per_name.where(F.col("n_prev") == 1).select("name", "parent")
    n_names = names.count()
    cap = n_names + 1
    shared_dir(pages.sparkSession)
    open_names = unique.select(F.col("name").alias("anc"))
    state = unique.select("name", F.col("parent").alias("anc"), F.lit(1).alias("dist")).checkpoint()
    for _ in range(max(1, int(n_names).bit_length() + 1)):
        still_open = state.where(F.col("dist") < cap).join(open_names, "anc", "left_semi")
        if still_open.isEmpty():
            break
        hop = state.select(F.col("name").alias("anc"), F.col("anc").alias("next"), F.col("dist").alias("step"))
        # Each round reads the previous state twice; checkpointing keeps the plan flat.
        state = (
            state.join(hop, "anc", "left")
            .select(
                "name",
                F.coalesce("next", "anc").alias("anc"),
                F.least(F.col("dist") + F.coalesce("step", F.lit(0)), F.lit(cap)).alias("dist"),
            )
            .checkpoint()
        )
    # The walk ends at a name without a single previous name; it is a root only when
    # that name has no previous edge at all and no cycle was met on the way.
    ends = per_name.select(F.col("name").alias("anc"), F.lit(True).alias("_end_has_edge"))
    walked = state.join(ends, "anc", "left").select(
        "name",
        F.when(F.col("_end_has_edge").isNull() & (F.col("dist") < cap), F.col("anc")).alias("root"),
        F.when(F.col("_end_has_edge").isNull() & (F.col("dist") < cap), F.col("dist")).alias("depth"),
    )
    n_prev = F.col("n_prev")
    return (
        names.join(per_name.select("name", "n_prev"), "name", "left")
        .join(walked, "name", "left")
        .select(
            "name",
            F.when(n_prev.isNull(), F.col("name")).when(n_prev == 1, F.col("root")).alias("root"),
            F.when(n_prev.isNull(), F.lit(0)).when(n_prev == 1, F.col("depth")).cast("int").alias("depth"),
        )
    )
