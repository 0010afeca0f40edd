"""Token ids of whole texts with a stored tokenizer, at the speed of a word lookup.

Tokenizers that split at white space give a word the same ids wherever it stands, so
each worker keeps the ids of the words it has met and runs the tokenizer only on new
ones. Texts with unusual white space, and tokenizers that don't split there, go through
the tokenizer whole.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from array import array

#: Words whose ids a worker keeps at most (about 100 MB). Half of them are those met last.
MEMO_WORDS = 500_000

#: White space beyond ASCII, and characters that only some libraries take for white space.
ODD_SPACE = re.compile("[\x1c-\x1f\x85\xa0 ᠎ -​ -  ⁠　﻿]")
#: Words that are one unit to every tokenizer read here: letters, also with one space before.
PLAIN_WORD = re.compile("( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")
#: Where none of these is in a text, words can be cut at each space and line end: a tokenizer
#: may take longer white space together, and a null character marks the cuts.
UNCUT = ("  ", " \n", "\n ", "\n\n\n", "\t", "\r", "\v", "\f", "\0")
SPACED_WORD = re.compile(r"[\t-\r ]*[^\t-\r ]+|[\t-\r ]+")


def splits_at_space(spec: dict) -> bool:
    """Whether a tokenizer file's words never reach across white space."""
    steps = spec.get("pre_tokenizer") or {}
    steps = steps.get("pretokenizers", [steps])
    if any(step.get("add_prefix_space") for step in steps):
        return False
    first = steps[0]
    if first.get("type") == "ByteLevel":
        return bool(first.get("use_regex", True))
    pattern = (first.get("pattern") or {}).get("Regex", "")
    return first.get("type") == "Split" and first.get("invert") and r"[^\s\p{L}\p{N}]+" in pattern


def changes(spec: dict) -> set[str]:
    """The kinds of change a tokenizer file makes to a text before it splits it."""
    steps = spec.get("normalizer") or {"normalizers": []}
    return {step["type"] for step in steps.get("normalizers", [steps])}


class Encoder(dict):
    """Encodes texts as little-endian unsigned 32-bit ids, without added special tokens.

    A ``.json`` path is read by the ``tokenizers`` library, a ``.model`` path by
    ``sentencepiece``. Special strings inside a text are handled as the library does by default.
    """

    def __init__(self, path: str):
        super().__init__()  # words met lately, with their ids
        self.older: dict[str, bytes] = {}
        self.by_word = self.spaceless = self.caseless = self.plain = False
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self._encode = lambda texts: model.encode(texts, num_threads=1)
            return
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        model = Tokenizer.from_file(path)
        model.no_truncation()
        model.no_padding()
        self._encode = lambda texts: [e.ids for e in model.encode_batch_fast(texts, add_special_tokens=False)]
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.by_word = splits_at_space(spec)
        self.spaceless = not self._encode([" \n "])[0]
        self.caseless = changes(spec) >= {"Lowercase"}
        self.plain = self.by_word and changes(spec) <= {"NFC", "Replace", "Lowercase"}
        if self.plain:
            self.model = model.model
            letters = [chr(i) for i in range(256) if PLAIN_WORD.fullmatch(chr(i))] + [" "]
            in_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
            self.byte_letters = {
                ord(c): in_bytes.pre_tokenize_str(c.lower() if self.caseless else c)[0][0] for c in letters
            }
            self.marks = {mark: self._whole(mark) for mark in ("", ".", ",")}

    def _whole(self, text: str) -> bytes:
        return array("I", self._encode([text])[0]).tobytes()

    def _ids(self, word: str) -> bytes:
        """The ids of a word; a plain one gets them straight from the tokenizer's merge model."""
        if self.plain and (parts := PLAIN_WORD.fullmatch(word)):
            letters, mark = parts.groups()
            if letters.isascii() and letters.islower():
                unit = self.byte_letters[32] + letters[1:] if letters[0] == " " else letters
            else:
                unit = letters.translate(self.byte_letters)
            return array("I", [token.id for token in self.model.tokenize(unit)]).tobytes() + self.marks[mark]
        return self._whole(word) if word else b""

    def __missing__(self, word: str) -> bytes:
        """The ids of a word not met lately, which are remembered from now on."""
        if len(self) >= MEMO_WORDS // 2:
            self.older = dict(self)
            self.clear()
        ids = self.older.get(word)
        if ids is None:
            ids = self._ids(word)
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of one text; a null text has none."""
        if not text:
            return b""
        if not self.by_word or ODD_SPACE.search(text):
            return self._whole(text)
        if self.caseless and text.isascii():
            text = text.lower()
        if self.spaceless:
            words = text.split()
        elif text.endswith("\n\n") or any(map(text.__contains__, UNCUT)):
            words = SPACED_WORD.findall(text)
        else:
            words = text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")
        return b"".join(map(self.__getitem__, words))


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder for each worker process and tokenizer, kept between tasks."""
    return Encoder(path)


def tokenizer_digest(path: str) -> str:
    """Names a tokenizer's exact version: the SHA-256 of its file."""
    with open(path, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def vocabulary_size(path: str) -> int:
    """One more than the largest id of a tokenizer."""
    if path.endswith(".model"):
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_file=path).vocab_size()
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    return 1 + max([*spec["model"]["vocab"].values(), *(token["id"] for token in spec["added_tokens"])])
