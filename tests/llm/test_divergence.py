"""Sources compared word by word, against a version that looks at every term of every pair."""

import random
import re
import uuid
from collections import Counter, defaultdict

from metaforge.llm.divergence import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
CAPITALS = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def plain(rows, top):
    used, found, documents = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source, _ in ([x or "" for x in row] for row in rows):
        terms = TERM.findall(text.translate(CAPITALS))
        used[lang, source].update(terms)
        found[lang].update(set(terms))
        documents[lang].add(source)
    out = set()
    for lang, sources in documents.items():
        kept = [t for t, n in found[lang].items() if n >= 3]
        whole = sum((used[lang, s] for s in sources), Counter())

        def frequencies(counts, kept=kept):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (counts[t] + 1) // (total + len(kept)) for t in kept}

        p = {s: frequencies(used[lang, s]) for s in sources}
        q = frequencies(whole)
        value = lambda p, q: (p - q) * (p - q) // q
        for s in sources:
            pairs = [(o, sum(value(p[s][t], p[o][t]) for t in kept)) for o in sources if o != s]
            terms = [(t, value(p[s][t], q[t])) for t in kept if used[lang, s][t] and p[s][t] > q[t]]
            for part, items in (("pair", pairs), ("term", terms)):
                items.sort(key=lambda x: (-x[1], x[0]))
                items = items[:top] if part == "term" else items
                out |= {(lang, s, part, *item, rank) for rank, item in enumerate(items, 1)}
    return out


def test_sources_compare_as_in_the_plain_version(spark, tmp_path):
    rng = random.Random(2)
    names = ["Wort", "wort", "Éclat", "éclat", "naïve", "x", "ΣΑΣ", "don't", "a-b", "zz\x01en", "😀é", "STRASSE", "İz"] + [f"t{c}" for c in "abcdefghij"]
    text = lambda k: " ".join(rng.choices(names[k % 5 :], k=rng.randint(0, 40)))
    rows = [(text(k), rng.choice(["en", "de", None]), rng.choice(["a", "b", "é", None]), "x") for k in range(150)]
    rows += [(None, "en", "a", None), ("", "fr", "a", ""), ("one two", "fr", "b", ""), ("wort " * 5000, "en", "long", ""), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "text string, lang string, source string, total string")
    found = source_divergence(docs, f"file://{tmp_path}/{uuid.uuid4().hex}", top_terms=4).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == plain(rows, 4)


def test_tables_without_terms(spark, tmp_path):
    docs = spark.createDataFrame([("1 2", "en", "a"), (None, "en", "b")], "text string, lang string, source string")
    found = source_divergence(docs, f"file://{tmp_path}/few")
    assert sorted(map(tuple, found.collect())) == [("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)]
    assert source_divergence(docs.limit(0), f"file://{tmp_path}/none").isEmpty()
