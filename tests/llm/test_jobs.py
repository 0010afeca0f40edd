"""The corpus jobs over a small stored table, their results compared with plain Python.

The table holds null and empty texts, repeated texts, a long text and a null source.
"""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from metaforge.llm import queries
from metaforge.llm.quality import LEAST_RATIO, bucket_count, fit_ratios, quality_measures
from tokenizers import Tokenizer

WORD = re.compile(r"[^\x20\x09-\x0D]+")

#: Credentials made up for the test, beside text that only looks like them.
SECRETS = [
    "password = 'hunter2hunter2' and PASSWD:abc12 token=ab-cd_ef.gh==",
    'Api_Key": "Zm9vYmFyYmF6" api-key=notakey1 apikey:  "0123456789abcdef0123456789abcdef"',
    "😀 AKIA" + "B7" * 9 + " AKIASHORT xAKIA" + "C" * 16 + "d",
    "sum 0123456789abcdef01234567 and 0123456789abcdef0123456 SECRET=deadbeefdeadbeefdeadbeef99",
    "secret token: password=password=abcdef",
]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    sentence = lambda n: " ".join("".join(rng.choices("abcdeiou", k=rng.randint(2, 7))) for _ in range(n))
    found = [sentence(rng.randint(1, 200)) for _ in range(40)] + SECRETS
    return [*found, None, "", " \n ", found[0], "été, là 😀\n" * 30, sentence(9000)]


@pytest.fixture(scope="module")
def stored_dir(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(n, text, "aa", ["web", None, "book", "code"][n % 4]) for n, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
    return folder


def encoded(name, text, end):
    """A text's ids with an end id, straight from the tokenizer."""
    ids = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name)).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, *end], "<u4")


def test_secrets_by_pattern(spark, texts, stored_dir):
    patterns = {
        "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        "access": (r"AKIA[A-Z0-9]+", 0, 20),
        "hex": (r"[0-9a-f]+", 0, 24),
    }
    seen = Counter()
    for row in queries.secrets(spark, stored_dir).collect():
        spans = [
            (m.start(), rank, m.end(), kind)
            for rank, (kind, (pattern, group, least)) in enumerate(patterns.items())
            for m in re.finditer(pattern, texts[row.doc_id] or "")
            if len(m[group]) >= least
        ]
        count = Counter(kind for *_, kind in spans)
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(count[kind] for kind in patterns), texts[row.doc_id]
        listed = [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans)]
        assert row.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(row.spans.split(","))
        seen += count
    assert min(seen[kind] for kind in patterns) > 0


def test_token_files_and_counts(spark, texts, stored_dir):
    name, start = "word_bpe_49k.json", 0
    files = {r.doc_id: r for r in queries.token_files(spark, stored_dir).collect()}
    counts = {r.doc_id: r for r in queries.token_counts(spark, stored_dir).collect()}
    for n, text in enumerate(texts):
        ids = encoded(name, text, [2])
        assert (files[n].start, files[n].n_tokens, files[n].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        size = len((text or "").encode())
        assert (counts[n].n_bytes, counts[n].n_tokens, counts[n].over_limit) == (size, len(ids) - 1, len(ids) - 1 > 2048)
        start += len(ids)
    assert counts[len(texts) - 1].over_limit


def test_packed_pieces_hold_the_ids_they_name(spark, texts, stored_dir):
    pieces, places = defaultdict(list), defaultdict(list)
    for row in queries.packed_windows(spark, stored_dir).collect():
        pieces[row.doc_id].append(row)
        places[row.sequence_id].append((row.offset, row.length))
    for n, text in enumerate(texts):
        ids, at = encoded("byte_bpe_50k.json", text, [0]), 0
        for row in sorted(pieces[n], key=lambda row: row.start):
            assert (row.start, row.doc_tokens) == (at, len(ids))
            assert row.ids_crc32 == zlib.crc32(ids[at : at + row.length].tobytes())
            at += row.length
        assert at == len(ids)
    for placed in places.values():
        ends = [0, *np.cumsum([length for _, length in sorted(placed)]).tolist()]
        assert [offset for offset, _ in sorted(placed)] == ends[:-1] and ends[-1] <= 1024


def test_targets_follow_the_weights_of_the_sources(spark, texts, stored_dir):
    sizes, weights = Counter(), {"book": 3.0, "code": 1.0, "web": 2.0, None: 3.0}
    for n, text in enumerate(texts):
        sizes[["web", None, "book", "code"][n % 4]] += len(WORD.findall(text or ""))
    targets, left = {}, dict(weights)
    while left:
        level = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(left.values())
        full = [s for s in left if level * left[s] > 2 * sizes[s]]
        targets |= {s: 2.0 * sizes[s] for s in full} if full else {s: level * left[s] for s in left}
        left = {s: w for s, w in left.items() if full and s not in full}
    for row in queries.source_mix(spark, stored_dir).collect():
        source = ["web", None, "book", "code"][row.doc_id % 4]
        assert row.source_size == sizes[source] and row.target == pytest.approx(targets[source])


def grams(text):
    """Hashes of all words and pairs of neighbours, as signed 64-bit numbers."""
    signed = lambda h: h - (h >> 63 << 64)
    words = [xxhash.xxh64_intdigest(w.encode(), 42) for w in WORD.findall(text or "")]
    pair = lambda a, b: xxhash.xxh64_intdigest(b.to_bytes(8, "little"), xxhash.xxh64_intdigest(a.to_bytes(8, "little"), 42))
    return [signed(h) for h in [*words, *map(pair, words, words[1:])]]


def test_texts_are_kept_by_their_mean_log_ratio(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    trusted = range(0, 40, 2)
    buckets = bucket_count(sum(len((text or "").encode()) for text in texts))
    raw = Counter(h % buckets for text in texts for h in grams(text))
    target = Counter(h % buckets for n in trusted for h in grams(texts[n]))
    share = lambda h: (target[h % buckets] + buckets * raw[h % buckets] / raw.total()) / (target.total() + buckets)
    ratio = lambda h: math.log(share(h) / (raw[h % buckets] / raw.total()))
    kept = Counter()
    for row in quality_measures(docs, fit_ratios(docs, spark.createDataFrame([(n,) for n in trusted], "doc_id long"))).collect():
        found = [ratio(h) for h in grams(row.text)]
        if not found:
            assert row.log_ratio is None and not row.kept
            continue
        mean = sum(found) / len(found)
        assert row.log_ratio == pytest.approx(mean, abs=1e-4)
        assert row.kept == (not row.base_failed and row.log_ratio >= LEAST_RATIO)
        kept[row.kept] += 1
    assert kept[True] and kept[False]


def test_buckets_grow_with_the_corpus():
    assert bucket_count(0) == bucket_count(10**6) < bucket_count(10**9) < bucket_count(10**12) < bucket_count(10**14) < 2 * 10**6
