"""Corpus operators on small tables built here, compared with brute-force versions.

The odd rows hold null and empty texts, repeated texts and rows, a null source and a long
text; an extra column has the name of a result column.
"""

import base64
import hashlib
import os
import random
import re
import uuid
from collections import Counter, defaultdict

import numpy as np
import pytest
from metaforge.llm.exact_duplicates import exact_duplicates, live_texts, text_digest, update_index
from metaforge.llm.language import fit_languages, identify_languages
from metaforge.llm.mixing import mix_sources, mixed_texts
from metaforge.llm.near_duplicates import near_duplicate_classes, open_pairs, similar
from metaforge.llm.packing import pack
from metaforge.llm.quality import fit_ratios, quality_measures
from metaforge.llm.secrets import find_secrets
from metaforge.llm.token_counts import CACHE, count_tokens
from metaforge.llm.token_files import read_token_files, write_token_files
from metaforge.llm.warc import read_archives, write_archives
from pyspark.sql import functions as F
from tokenizers import Tokenizer

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, size string"


def words(rng, n):
    return " ".join("".join(rng.choice("abcdeiou") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    texts = [words(rng, rng.randint(1, 300)) for _ in range(60)]
    texts += [None, "", " \n ", texts[0], texts[0].replace(" ", "  "), words(rng, 6000), "ein, Wort.\nein, Wort.\n", "été là 😀"]
    return [(n, text, [None, "b", "a", "é"][n % 4], "x") for n, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture
def folder(spark, tmp_path):
    return f"file://{tmp_path}/{uuid.uuid4().hex}"


def tokenizer(name="byte_bpe_50k.json"):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, lambda text: Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


def test_mix_meets_the_targets(docs, none, rows):
    mixed = mix_sources(docs, (3, 1, 2), share=1.5, block_words=8).collect()
    size = {n: len(WORD.findall(text or "")) for n, text, *_ in rows}
    taken, target, total = Counter(), {}, Counter()
    for row in mixed:
        assert row.size == size[row.doc_id] and row.taken <= 2 * row.size
        taken[row.source] += row.taken
        total[row.source] += row.size
        target[row.source] = row.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert all(target[s] <= 2 * total[s] + 1e-6 and abs(taken[s] - target[s]) <= 24 for s in total)
    assert mix_sources(none, (3, 1, 2)).count() == 0


def test_mixed_texts_hold_the_words_taken(docs):
    mixed = mix_sources(docs, (3, 1, 2), share=1.5, block_words=8)
    lengths = Counter()
    for row in mixed_texts(mixed).collect():
        lengths[row.doc_id] += len(WORD.findall(row.text))
    assert lengths == Counter({row.doc_id: row.taken for row in mixed.collect() if row.taken})


def test_token_files_round_trip(docs, none, rows, folder):
    path, ids = tokenizer("word_bpe_49k.json")
    files = write_token_files(docs, path, folder, end_id=2, sequence_length=64)
    start = 0
    for row, (n, text, *_) in zip(read_token_files(files, folder).orderBy("start").collect(), rows, strict=True):
        expected = [*ids(text), 2]
        assert (row.doc_id, row.start, row.n_tokens) == (n, start, len(expected))
        start += len(expected)
    empty = write_token_files(none, path, f"{folder}-none", end_id=2)
    assert read_token_files(empty, f"{folder}-none").count() == 0


def test_counts_encode_only_what_the_cache_lacks(spark, docs, none, rows, folder):
    path, ids = tokenizer()
    expected = {n: len(ids(text)) for n, text, *_ in rows}
    assert {r.doc_id: r.n_tokens for r in count_tokens(docs, path, folder).collect()} == expected
    stored = spark.read.schema(CACHE).parquet(folder)
    assert stored.count() == len({text or "" for _, text, *_ in rows})
    assert {r.doc_id: r.n_tokens for r in count_tokens(docs, path, folder).collect()} == expected
    assert spark.read.schema(CACHE).parquet(folder).count() == stored.select("content").distinct().count()
    assert count_tokens(none, path, folder).count() == 0


def test_language_of_held_out_texts(spark, none):
    rng = random.Random(4)
    parts = {"aa": ["the", "ing", "tion", "and", "er"], "bb": ["der", "ung", "sch", "ein", "keit"]}
    text = lambda lang, n: " ".join("".join(rng.choices(parts[lang], k=2)) for _ in range(n))
    known = spark.createDataFrame([(text(x, 60), x) for x in parts for _ in range(50)] + [(None, "aa"), ("12", None)], "text string, lang string")
    model = fit_languages(known)
    copies = known.crossJoin(spark.range(70)).select("text", "lang")
    assert fit_languages(copies) == model
    asked = [(text(x, 12), x) for x in parts for _ in range(50)] + [(None, "und"), ("", "und"), ("123 !!", "und")]
    asked = spark.createDataFrame(asked, "text string, expected string")
    found = identify_languages(asked, model).collect()
    assert all(r.lang_pred == r.expected and 0 <= r.score <= 1 for r in found)
    assert not any(r.accepted for r in found if r.lang_pred == "und")
    assert identify_languages(asked, {}).where("lang_pred <> 'und'").isEmpty()
    assert fit_languages(none.withColumn("lang", F.lit("aa"))) == {}


def test_archives_round_trip(spark, folder):
    html = ["<p>é</p>", "", None, "<p>é</p>", "x" * 5000, "<p>é</p>", "y\r\n\r\nWARC/1.1\r\n"]
    pages = spark.createDataFrame([(n, f"https://a.test/ü {n}" if n else None, x) for n, x in enumerate(html)], "page_id long, url string, html string")
    found = {r.page_id: r for r in read_archives(write_archives(pages, folder, chunk_bytes=700), folder).collect()}
    for n, text in enumerate(html):
        payload = (text or "").encode()
        last = max(k for k, other in enumerate(html) if (other or "") == (text or ""))
        expected = ("response", None) if n == last else ("revisit", last)
        assert (found[n].record_type, found[n].refers_to) == expected
        assert found[n].payload_bytes == len(payload)
        assert found[n].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert read_archives(write_archives(pages.limit(0), f"{folder}-none"), f"{folder}-none").count() == 0


def test_quality_counts(spark, docs, none, rows):
    trusted = spark.createDataFrame([(n,) for n in range(0, 60, 3)] + [(None,)], "doc_id long")
    found = {r.doc_id: r for r in quality_measures(docs, fit_ratios(docs, trusted)).collect()}
    for n, text, *_ in [*rows]:
        listed, seen = WORD.findall(text or ""), defaultdict(list)
        for at in range(len(listed) - 7):
            seen[tuple(listed[at : at + 8])].append(at)
        repeated = {k for at in seen.values() if len(at) > 1 for first in at for k in range(first, first + 8)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        row = found[n]
        assert (row.n_words, row.word_chars) == (len(listed), sum(map(len, listed)))
        assert (row.n_repeat_words, row.n_dup_lines) == (len(repeated), len(lines) - len(set(lines)))
        assert row.kept is False if row.base_failed else row.kept is not None
    assert quality_measures(none, fit_ratios(none, trusted)).count() == 0


def test_repeated_stretches_and_marks(spark):
    text = " ".join("abcdefghij") + " x# " + " ".join("abcdefghij") + " | y"
    row = quality_measures(spark.createDataFrame([(1, text)], "doc_id long, text string"), [0.0] * 16_384).first()
    assert (row.n_repeat_words, row.n_symbols, row.base_failed) == (20, 2, True)


def test_search_by_rarest_shingles_misses_no_similar_pair(spark):
    rng = random.Random(3)
    bases = [rng.sample(range(400), rng.randint(1, 40)) for _ in range(12)]
    sets = [{s if rng.random() < 0.93 else rng.randrange(400) for s in base} for base in bases for _ in range(15)]
    classes = [0 if i < 30 else i % 90 for i in range(len(sets))]
    left = spark.createDataFrame(list(enumerate(classes)), "node long, class long")
    held = spark.createDataFrame([(i, sorted(s)) for i, s in enumerate(sets)], "node long, shingles array<int>")
    near = {
        (i, j)
        for i, a in enumerate(sets)
        for j, b in enumerate(sets[:i])
        if classes[i] != classes[j] and 5 * len(a & b) >= 4 * len(a | b)
    }
    pairs = open_pairs(left, held, 0.8)
    found = {(max(r.a, r.b), min(r.a, r.b)) for r in similar(pairs, held, 0.8).collect()}
    assert len(near) > 50 and found == near
    assert pairs.count() < len(sets) ** 2 / 8


def test_near_duplicates_equal_brute_force(spark, none, folder):
    rng = random.Random(11)
    texts = []
    for group in range(12):
        base = words(rng, 120).split()
        for _ in range(rng.choice([1, 2, 5, 14])):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(120)] = "changed"
            texts.append(" ".join(copy))
    for _ in range(30):  # the second text repeats a passage that the first lacks
        base = words(rng, 120)
        texts += [base, " ".join([base, *[words(rng, 24)] * 10])]
    texts += [None, "", "two words", "two  words", "two other"]
    grams = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} for w in (WORD.findall(t or "") for t in texts)]
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if grams[a] != {()} and len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = [new if x == old else x for x in label]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicate_classes(docs, folder).collect()
    assert {r.doc_id: r.class_id for r in found} == dict(enumerate(label))
    assert all(r.kept == (r.doc_id == r.class_id) and r.class_size == label.count(r.class_id) for r in found)
    assert near_duplicate_classes(none, f"{folder}-none").count() == 0


def test_exact_duplicates_keep_the_first(docs, none, rows, folder):
    groups = defaultdict(list)
    for n, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(n)
    expected = {n: (min(group), len(group)) for group in groups.values() for n in group}
    found = exact_duplicates(docs, folder).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in found} == expected
    assert exact_duplicates(none, f"{folder}-none").count() == 0


def test_index_grows_and_shrinks(docs, folder):
    keyed = docs.select("doc_id", text_digest("text").alias("digest"))
    index = update_index(f"{folder}/1", added=keyed.where("doc_id < 40"))
    index = update_index(f"{folder}/2", index, added=keyed.where("doc_id >= 40"), removed=keyed.where("doc_id = 5").select("digest"))
    live = {bytes(r.digest): r.group_size for r in live_texts(index).collect()}
    expected = Counter(bytes(r.digest) for r in keyed.where("doc_id <> 5").collect())
    assert live == expected


def test_packed_pieces_hold_every_id_once(docs, none, rows):
    path, ids = tokenizer()
    pieces, windows = defaultdict(list), defaultdict(list)
    for row in pack(docs, path, capacity=128, piece=32, stretch=16).collect():
        pieces[row.doc_id].append(row)
        windows[row.sequence_id].append(row)
    for n, text, *_ in rows:
        joined = b"".join(bytes(r.ids) for r in sorted(pieces[n], key=lambda r: r.start))
        assert np.frombuffer(joined, "<u4").tolist() == [*ids(text), 0]
    for window in windows.values():
        at = 0
        for row in sorted(window, key=lambda r: r.offset):
            assert row.offset == at
            at += row.length
        assert at <= 128
    assert pack(none, path).count() == 0


def test_packed_windows_have_little_padding(spark):
    rng = random.Random(5)
    texts = [(n, words(rng, rng.randint(1, 250))) for n in range(1600)]
    pieces = pack(spark.createDataFrame(texts, "doc_id long, text string").coalesce(1), tokenizer()[0])
    ids, windows = pieces.agg(F.sum("length"), F.count_distinct("sequence_id")).first()
    assert windows > 300 and ids / (1024 * windows) > 0.98


def test_secrets_of_known_and_inferred_formats(spark, none):
    """All credentials here are made up for the test."""
    rng = random.Random(9)
    value = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n))
    texts = [f"some words password={value(18)} and more" for _ in range(80)]
    texts += [f"a file named chapter-{n}-of-the-long-story here" for n in range(80)]
    bare = value(18)
    texts += [f"left é {bare} bare", 'API_key: "abc" TOKEN = "abcdef.1"', "AKIA" + "Z9" * 8, value(40), None, ""]
    texts += [f"auth={value(18)}", f"see X_AUTH_KEY={value(18)}, then", f"a pin {value(12)} here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.found] for r in find_secrets(docs).collect()}
    assert all([kind for kind, *_ in found[n]] == ["assign"] for n in range(80))
    assert all(found[n] == [] for n in range(80, 160))
    assert found[160] == [("format", 7, 25)]
    assert found[161] == [("assign", 15, 32)]
    assert found[162] == [("access", 0, 20)] and found[163] == [("hex", 0, 40)]
    assert found[164] == found[165] == []
    assert found[166] == [("format", 5, 23)] and found[167] == [("format", 15, 33)]
    assert found[168] == [("format", 6, 18)]
    assert find_secrets(none).count() == 0
