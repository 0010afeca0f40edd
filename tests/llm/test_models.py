"""Small models and data structures, checked against plain versions of the same thing."""

import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from metaforge.llm.exact_duplicates import CuckooIndex
from metaforge.llm.grammars import Automaton
from metaforge.llm.near_duplicates import shingles, signature
from metaforge.llm.packing import fitting_windows
from metaforge.llm.tokens import Encoder
from tokenizers import Tokenizer

ODD_PARTS = list(" \n\t\r\x0b.,'sdéÉßüªµİΣſK0１\x1c\x85\xa0 ​　́|<>") + ["<|endoftext|>", "'ll", " the", "The"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_gives_the_ids_of_the_tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encoder, tokenizer = Encoder(path), Tokenizer.from_file(path)
    parts = st.one_of(st.sampled_from(ODD_PARTS), st.characters(exclude_categories=["Cs"]))

    @settings(max_examples=500, deadline=None)
    @given(st.lists(parts, max_size=12).map("".join))
    def same(text):
        ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids

    same()


def test_cuckoo_index_follows_a_dictionary():
    """Thousands of insertions and removals, so that the index overflows and grows."""
    rng, index, live = random.Random(3), CuckooIndex(buckets=2), {}
    digests = [hashlib.sha256(str(n).encode()).digest() for n in range(3000)]
    for step in range(12_000):
        digest = rng.choice(digests)
        if rng.random() < 0.3:
            index.remove(digest)
            live.pop(digest, None)
        else:
            index.add(digest, step, 1)
            first, copies = live.get(digest, (step, 0))
            live[digest] = first, copies + 1
    assert {e[0]: (e[1], e[2]) for e in index.entries if e} == live
    assert all((index.find(digest) is not None) == (digest in live) for digest in digests)


def test_signature_estimates_probability_jaccard():
    rng = np.random.default_rng(5)
    elements = rng.integers(0, 2**63, 300).astype(np.uint64)
    agree = []
    for salt in range(40):
        salted = elements ^ np.uint64(salt << 40)
        one, other = signature(salted[:240], np.ones(240)), signature(salted[60:], np.ones(240))
        agree.append((one == other).mean())
    assert np.mean(agree) == pytest.approx(180 / 300, abs=0.03)


def test_signature_weighs_elements():
    """An element of three times the weight wins three times as many components."""
    wins = []
    for salt in range(200):
        pair = np.array([2 * salt + 1, 2 * salt + 2], np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        wins.append((signature(pair, np.array([3.0, 1.0])) == pair[0]).mean())
    assert np.mean(wins) == pytest.approx(0.75, abs=0.02)


def test_a_short_text_is_one_shingle():
    words = np.array([1, 2, 3], np.uint64)
    assert len(shingles(words)) == 1
    assert len(shingles(np.arange(9, dtype=np.uint64))) == 5


@given(st.lists(st.integers(1, 256), min_size=1, max_size=60))
@settings(deadline=None)
def test_windows_hold_every_item_once_within_capacity(lengths):
    windows = fitting_windows(lengths, 256)
    assert sorted(item for window in windows for item in window) == list(range(len(lengths)))
    assert all(sum(lengths[item] for item in window) <= 256 for window in windows)


def test_windows_are_nearly_full():
    rng = random.Random(1)
    lengths = [rng.randint(1, 256) for _ in range(1200)]
    assert sum(lengths) / 1024 / len(fitting_windows(lengths, 1024)) > 0.98


def test_automaton_learns_a_format():
    """Keys made up for the test: a fixed prefix, then random letters and digits."""
    rng = random.Random(2)
    key = lambda n: "KEY-" + "".join(rng.choice("ABCDEF0123456789") for _ in range(n))
    automaton = Automaton([key(20) for _ in range(200)])
    assert len({id(s) for s in automaton.counts}) > 4
    fitting = [automaton.score(key(n)) for n in (18, 20, 24)]
    others = [automaton.score(text) for text in ("KEY-abcdefabcdefabcdef", "0123456789ABCDEF0123", "an-ordinary-long-name-7")]
    assert min(fitting) > max(others) + 1
