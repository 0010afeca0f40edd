"""Card pages written for the test: details, evolution links, icons and cards without details."""

import pytest
from metaforge.operators import cards as C
from metaforge.operators.snapshots import upsert_by_key
from metaforge.plans import warehouse_tables
from metaforge.plans.inputs import Inputs
from pyspark.sql import functions as F

HOST = "https://cards.test"


def page(title, kind, wrr="", name=None):
    name = name or title.split(" - ")[0]
    linked = title.replace(name, f'<a href="/cards?q=name:{name}">{name}</a>', 1)
    return (
        f'<div class="card-image"><img src="https://img.test/{name}.png"></div><p class="card-text-title">{linked}</p>'
        f'<p class="card-text-type">{kind}</p><p class="card-text-wrr">{wrr}</p>'
        '<div class="card-prints-current"><img class="set" alt="A1"><span class="text-lg">First Set</span></div>'
    )


@pytest.fixture(scope="module")
def pages(spark):
    from_seed = 'Créature - Stage 1 - Evolves from <a href="/cards?q=name:Seed">Sééd</a>'
    rows = {
        "/cards/A1/1": page("Seed - Grass - 40 HP", "Créature - Basic", "Weakness: Fire<br>Retreat: 1"),
        "/cards/A1/2": page("Tree - Grass - 90 HP", from_seed, "Weakness: Fire"),
        "/cards/A1/3": page("Ghost - Odd - x HP", 'Evolves from <a href="/cards?q=name:Nobody">Nobody</a>'),
        "/cards/A1/4": page("Tonic - Trainer", "Trainer - Item"),
        "/cards/A1/5": page("Moss - Water - 50 HP", 'Evolves from <a href="/rules">Seed</a>'),
        "/cards?q=name:Seed": '<a href="/cards/A1/1">Seed</a><a href="/cards/A1/1">Seed</a><a href="/cards/P-A/7">Seed</a>',
        "/cards?q=name:Tree": '<a href="/cards/A1/2">Tree</a>',
    }
    return spark.createDataFrame([(HOST + url, html) for url, html in rows.items()], "url string, html string")


@pytest.fixture(scope="module")
def cards(spark):
    kinds = {1: "Cr ature", 2: "Cr ature", 3: "Cr ature", 4: "Trainer", 5: "Cr ature", 9: "Cr ature"}
    return spark.createDataFrame([(f"{HOST}/cards/A1/{n}", f"n{n}", kind) for n, kind in kinds.items()], "card_id string, card_name string, card_type string")


def number(url):
    return url and int(url.rsplit("/", 1)[1])


def test_only_the_link_after_evolves_from_leads_to_a_predecessor(pages, cards):
    found = {number(r.card_id): (r.card_previous_evolve, number(r.card_previous_url), r.card_poke_finale) for r in C.card_evolve(cards, pages).collect()}
    nothing = (None, None, 1)
    assert found == {1: (None, None, 0), 2: ("S d", 1, 1), 3: ("Nobody", None, 1), 5: nothing, 9: nothing}


def test_first_links_of_pages(pages):
    found = {(r.kind, r.source.removeprefix(HOST), r.target.removeprefix(HOST), r.text) for r in C.evolution_links(pages).collect()}
    titles = {1: "Seed", 2: "Tree", 3: "Ghost", 4: "Tonic", 5: "Moss"}
    prints = {("print", "/cards?q=name:Seed", "/cards/A1/1", None), ("print", "/cards?q=name:Tree", "/cards/A1/2", None)}
    assert found == {("search", f"/cards/A1/{n}", f"/cards?q=name:{t}", t) for n, t in titles.items()} | prints


def test_fields_of_a_print_page(pages):
    found = {number(r.url): r for r in C.extract_card_details(pages).collect()}
    assert tuple(found[1])[1:] == ("Grass", 40, "Fire", "1", "First Set", "A1", None, "https://img.test/Seed.png")
    assert (found[2].weakness, found[2].retreat, found[2].previous) == (None, None, "Sd")
    assert (found[3].element, found[3].hp) == ("Odd", None) and (found[4].element, found[4].hp) == (None, None)


def test_icons_and_cards_without_details(spark, pages, cards):
    icons = spark.createDataFrame([("grass", "g.png"), ("water", "w.png")], "element string, icon_url string")
    aliases = spark.createDataFrame([("odd", "water")], "alias string, element string")
    details = C.card_complement(cards, pages, icons, aliases)
    assert {number(r.card_id): r.card_element_url for r in details.collect()} == {1: "g.png", 2: "g.png", 3: "w.png", 4: None, 5: "w.png"}
    assert [number(r.card_id) for r in C.pending_cards(cards, details).collect()] == [9]
    earlier = details.withColumns({"card_element": F.lit(" ODD "), "card_element_url": F.when(F.col("card_id").endswith("1"), "old.png")})
    filled = C.with_missing_icons(earlier, cards, icons, aliases)
    assert {number(r.card_id): r.card_element_url for r in filled.collect()} == {1: "old.png", 2: "w.png", 3: "w.png", 4: None, 5: "w.png"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_a_second_detail_refresh_changes_nothing(spark, data_root, folder):
    data_dir = str(data_root / folder)
    i, first = Inputs(spark, data_dir), warehouse_tables.card_detail_refresh(spark, data_dir)
    icons, aliases = i.table("element_icons"), i.table("element_aliases")
    again = C.with_missing_icons(first, i.cards(), icons, aliases)
    again = again.unionByName(C.card_complement(C.pending_cards(i.cards(), first), i.card_pages(), icons, aliases))
    assert sorted(map(str, again.collect())) == sorted(map(str, first.collect()))
    known = i.table("card_details_known").drop("card_element_url")
    assert known.exceptAll(first.drop("card_element_url")).isEmpty()


def test_upsert_replaces_whole_rows(spark):
    old = spark.createDataFrame([("a", "x", "FR"), ("b", "y", "")], "id string, name string, country string")
    new = spark.createDataFrame([("a", "z", None), ("c", "w", "DE")], old.schema)
    rows = {tuple(r) for r in upsert_by_key(old, new, ["id"]).collect()}
    assert rows == {("a", "z", None), ("b", "y", ""), ("c", "w", "DE")}
