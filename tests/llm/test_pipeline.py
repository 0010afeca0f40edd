"""The stages of the corpus pipeline on rows built here, with columns named like working columns."""

import random
from collections import Counter

import corpus_pipeline
import pytest
from metaforge.llm.language import fit_languages, identify_languages
from metaforge.llm.secrets import find_secrets
from pyspark.sql import functions as F

EXTRA = ["score", "accepted", "lang_pred", "size", "target", "taken", "quota", "parts", "passes", "kept", "class_id", "digest", "source_size", "keep_id"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in EXTRA)


def sentence(rng, lang, n):
    parts = {"aa": ["the", "ing", "tion", "and", "er"], "bb": ["der", "ung", "sch", "ein", "keit"]}[lang]
    return " ".join("".join(rng.choices(parts, k=3)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    texts = [(sentence(rng, lang, rng.randint(30, 90)), lang) for lang in ("aa", "bb") for _ in range(40)]
    texts += [texts[0], (texts[0][0].replace(" ", "\n"), None), (texts[1][0] + " end", "aa"), (None, "aa"), ("", None), ("12 ½ ²", "bb")]
    return [(n, text, lang, ["a", "b", None][n % 3], len(text or ""), *([f"x{n}"] * len(EXTRA))) for n, (text, lang) in enumerate(texts)]


def test_each_stage_keeps_rows_and_columns(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    stages = dict(corpus_pipeline.STAGES)
    known = {r.doc_id: r for r in stages["language"](spark, docs, "").collect()}
    assert set(known) == set(range(83))
    assert all(tuple(r) == rows[n] for n, r in known.items())
    left = stages["exact_dedup"](spark, docs, "").collect()
    assert {r.doc_id for r in left} == set(range(80)) | {82, 83, 85}
    assert all(tuple(r) == rows[r.doc_id] for r in left)
    left = stages["near_dedup"](spark, docs, "").collect()
    assert {r.doc_id for r in left} == set(range(80)) | {83, 84, 85}
    mixed = stages["mix"](spark, docs, "")
    assert mixed.columns == docs.columns
    words = Counter()
    for r in mixed.collect():
        assert r.n_chars == len(r.text) and tuple(r)[5:] == rows[r.doc_id][5:] and r.source == rows[r.doc_id][3]
        words[r.doc_id] += len(r.text.split())
    total = sum(len((row[1] or "").split()) for row in rows)
    assert abs(sum(words.values()) - total) < 200 and all(n <= 2 * len(rows[d][1].split()) for d, n in words.items())
    packed = stages["pack"](spark, docs, "").groupBy("doc_id").agg(F.sum("length").alias("n"), F.first("doc_tokens").alias("all"))
    assert packed.count() == len(rows) and packed.where("n <> all").isEmpty()


def test_stages_take_an_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").isEmpty(), name


def test_number_signs_are_no_language(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: r.lang_pred for r in identify_languages(docs, fit_languages(docs)).collect()}
    assert found[83] == found[84] == found[85] == "und" and found[3] == "aa"


def test_long_credentials_are_found_by_their_format(spark):
    """All credentials here are made up for the test."""
    rng = random.Random(3)
    value = lambda n: "".join(rng.choice("0123456789ABCDEF") for _ in range(n))
    texts = [f"some words password={value(150)} and more" for _ in range(80)]
    texts += [f"left {value(150)} bare"] + [f"at host/path/{value(150)}"] + ["a-b/" * 50_000]
    texts += [f"a file named chapter-{n}-of-the-long-story here" for n in range(400)]
    found = find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.found] for r in found}
    assert spans[80] == [("format", 5, 155)] and spans[81] == [("format", 13, 163)] and spans[82] == []
