"""Release calendar load and as-of tagging."""

import datetime as dt

from metaforge.operators import releases as R

SHEET = [
    (1, "P-A", "Promo", "24", "01/10/2024"),
    (2, "A1", "First", "286", "30/10/2024"),
    (3, "A1a", "Second", "86", "17/12/2024"),
    (4, "A2", "Draft", "1", "03/02/2025"),
    (5, " A2 ", "Third", "207", "03/02/2025"),
    (6, "BAD", "Broken", "many", "01/03/2025"),
    (7, "A3", "Impossible", "10", "31/09/2025"),
    (8, None, None, None, None),
]


def sheet(spark, rows=SHEET):
    return spark.createDataFrame(rows, "row_no int, Code_extension string, Extension string, Nb_carte string, Date string")


def test_load_keeps_last_valid_row_per_code(spark):
    rel = {r["extension_code"]: r for r in R.load_releases(sheet(spark)).collect()}
    assert set(rel) == {"P-A", "A1", "A1a", "A2"}
    assert rel["A2"]["extension_name"] == "Third"
    assert rel["A1a"]["extension_date_sortie"] == dt.date(2024, 12, 17)
    rejects = {r["row_no"]: r["reason"] for r in R.release_rejects(sheet(spark)).collect()}
    assert rejects == {6: "bad_card_count", 7: "bad_date", 8: "null_code"}


def test_earliest_release_skips_promos(spark):
    rows = R.earliest_release(R.load_releases(sheet(spark))).collect()
    assert [(r[0], r[1]) for r in rows] == [("A1", dt.date(2024, 10, 30))]


def test_earliest_release_empty_calendar(spark):
    assert R.earliest_release(R.load_releases(sheet(spark, SHEET[:1]))).count() == 0


def test_asof_boundaries(spark):
    cases = [
        ("n", None, "A1"),
        ("early", dt.datetime(2024, 10, 15), "A1"),
        ("before", dt.datetime(2024, 12, 16, 23, 59, 59), "A1"),
        ("at", dt.datetime(2024, 12, 17), "A1a"),
        ("late", dt.datetime(2025, 2, 10), "A2"),
        ("far", dt.datetime(2026, 6, 1), "A2"),
    ]
    t = spark.createDataFrame([(c[0], c[1]) for c in cases], "tournament_id string, tournament_date timestamp_ntz")
    got = {r["tournament_id"]: r["last_extension"] for r in R.release_asof(t, R.load_releases(sheet(spark))).collect()}
    assert got == {c[0]: c[2] for c in cases}


def test_asof_same_day_takes_greatest_code(spark):
    rows = [(1, "B1", "x", "1", "01/01/2025"), (2, "B2", "y", "1", "01/01/2025"), (3, "A9", "z", "1", "01/12/2024")]
    t = spark.createDataFrame([("t", dt.datetime(2025, 1, 1, 12))], "tournament_id string, tournament_date timestamp_ntz")
    assert R.release_asof(t, R.load_releases(sheet(spark, rows))).first()["last_extension"] == "B2"
