import pytest
from pyspark.sql import functions as F

from metaforge.functions import casts, text


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "raw, per_char, per_run, deleted",
    [
        ("Café Cup", "Caf  Cup", "Caf  Cup", "Caf Cup"),
        ("  \tName\n", "Name", "Name", "Name"),
        ("Eve 🔥", "Eve", "Eve", "Eve"),
        ("Zoë\x1f", "Zo", "Zo", "Zo"),
        ("ééx", "x", "x", "x"),
        (None, None, None, None),
    ],
)
def test_scrub_modes(spark, raw, per_char, per_run, deleted):
    df = spark.createDataFrame([(raw,)], "v string")
    r = df.select(text.scrub("v"), text.scrub_runs("v"), text.scrub_deleted("v")).first()
    assert tuple(r) == (per_char, per_run, deleted)


def test_scrub_keeps_inner_non_ascii_as_one_space_per_character(spark):
    # two characters outside the BMP become two spaces
    assert one(spark, text.scrub("v"), "a🔥🔥b") == "a  b"
    assert one(spark, text.scrub_runs("v"), "a🔥🔥b") == "a b"


def test_scrub_null_as_empty(spark):
    assert one(spark, text.scrub("v", null_as_empty=True), None) == ""


@pytest.mark.parametrize(
    "url, card_id",
    [
        ("https://x.test/cards/A1/1 ", "https://x.test/cards/A1/1"),
        ("https://x.test/cards/A1/1​", "https://x.test/cards/A1/1"),
        ("https://x.test/cards/A1/1?lang=en", "https://x.test/cards/A1/1?lang=en"),
        ("https://x.test/cards/P-A/É1", "https://x.test/cards/P-A/É1"),
        ("  ", ""),
    ],
)
def test_clean_url(spark, url, card_id):
    assert one(spark, text.clean_url("v"), url) == card_id


@pytest.mark.parametrize("raw, expected", [("12", 12), (" 7 ", 7), ("+2", None), ("", None), ("abc", None), (None, None), ("2.0", None)])
def test_digits_int(spark, raw, expected):
    assert one(spark, casts.digits_int("v"), raw) == expected


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("2025-03-14T18:00:00.000Z", "2025-03-14 18:00:00"),
        ("2025-03-14T18:00:00+02:00", "2025-03-14 18:00:00"),
        ("2025-03-14T18:00:00", "2025-03-14 18:00:00"),
        ("14/03/2025", None),
        ("", None),
        (None, None),
        ("2025-02-30T10:00:00Z", None),
    ],
)
def test_iso_timestamp(spark, raw, expected):
    got = one(spark, casts.iso_timestamp("v"), raw)
    assert (None if got is None else str(got)) == expected


@pytest.mark.parametrize(
    "raw, expected",
    [("3/2/2025", "2025-02-03"), ("17/12/2024", "2024-12-17"), ("31/09/2025", None), ("TBA", None), (None, None), ("2025-01-01", None)],
)
def test_day_first_date(spark, raw, expected):
    got = one(spark, casts.day_first_date("v"), raw)
    assert (None if got is None else str(got)) == expected


def test_count_or_one(spark):
    df = spark.createDataFrame([(v,) for v in ("2", "", None, "x", "12", " 2", " ", "2\n", "-1", "9999999999")], "v string")
    got = [r[0] for r in df.select(casts.count_or_one("v")).collect()]
    assert got == [2, 1, 1, None, 12, None, None, None, None, None]


def test_split_names(spark):
    got = one(spark, text.split_names("v"), "Bloom x2, , Sprout ,Tonic x10")
    assert got == ["Bloom", "Sprout", "Tonic"]


def test_rename_reserved_and_deck_key(spark):
    df = spark.createDataFrame([("nul", "t_1"), ("nulle", "t")], "p string, t string")
    rows = df.select(text.deck_key(text.rename_reserved("p"), "t")).collect()
    assert [r[0] for r in rows] == ["joueur_nul_t_1", "nulle_t"]


def test_non_empty_is_never_null(spark):
    df = spark.createDataFrame([(None,), ("",), ("a",)], "v string")
    assert [r[0] for r in df.select(text.non_empty("v")).collect()] == [False, False, True]
    assert df.where(~text.non_empty("v")).count() == 2
    assert df.where(F.lit(True)).count() == 3
