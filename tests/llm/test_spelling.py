"""Words one edit apart, and the forms they lead to, against plain comparisons of all pairs."""

import random
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from metaforge.llm.spelling import near_pairs, spelling_variants, words_of


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@settings(max_examples=300, deadline=None)
@given(st.sets(st.text("abé", max_size=6), max_size=40))
def test_sorted_scan_finds_every_near_pair(words):
    words = sorted(words)
    near = [(i, j) for j, b in enumerate(words) for i, a in enumerate(words[:j]) if one_edit(a, b)]
    assert sorted(near_pairs(words)) == sorted(near)


def test_words_follow_their_forms_to_the_root(spark, tmp_path):
    rng = random.Random(8)
    texts = [None, "", "12 ,;", "Straße ÉTÉS × naïve"]
    base = ["".join(rng.choice("abcdé") for _ in range(rng.randint(4, 12))) for _ in range(150)]
    for word in base:
        for _ in range(rng.randint(0, 5)):
            at = rng.randrange(len(word))
            other = rng.choice([word[:at] + word[at + 1 :], word[:at] + "B" + word[at:], word[:at] + "c" + word[at + 1 :]])
            texts.append(", ".join([other] * rng.choice([1, 2, 3, 6, 9, 30])))
            word = rng.choice([word, other])
    docs = spark.createDataFrame([(text, "x") for text in texts + texts[:50]], "text string, word string")
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    counts = Counter(w.translate(lower) for t in texts + texts[:50] for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [o for o in counts if one_edit(w, o)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    found = spelling_variants(words_of(docs), f"file://{tmp_path}/variants").collect()
    expected = {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    assert len(found) == len(expected) and set(map(tuple, found)) == expected
    assert max(len(near[w]) for w in near) > 2 and any(form[f] for f in form.values() if f)
    assert spelling_variants(words_of(docs.limit(0)), f"file://{tmp_path}/none").isEmpty()
