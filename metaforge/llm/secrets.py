"""Credentials left in texts: known patterns, and strings of the formats they show.

Values that the patterns find are labelled examples. For each kind an automaton is
inferred from them, and two more from ordinary strings. Every other string that is as
long as an example is then scored, alone and without the names joined to it. Those that
fit a credential format as well as the examples do, and far better than ordinary text,
are reported too.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from heapq import nsmallest
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metaforge.llm.grammars import UNSEEN, Automaton

#: Kinds of pattern in the order in which spans at the same place are listed.
ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
KEYWORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "format")

#: Strings that are scored, if long enough. In them, marks join names and values.
STRING = "[A-Za-z0-9+/_.=-]"
GIVEN, PIECE, DIGIT = re.compile("[^=]+"), re.compile("[A-Za-z0-9]+"), re.compile("[0-9]")

#: Kinds of the examples of ordinary strings.
WORDS, NUMBERED = 3, 4

#: Examples of each kind that an automaton is inferred from, and their least length.
EXAMPLES, LEAST_LENGTH = 300, 6

#: By how much a candidate's mean log-likelihood must exceed that under ordinary strings.
LEAST_GAIN = 1.0

FOUND = "array<struct<kind: int, start: int, end: int, value: string>>"


def pattern_spans(text: str) -> list[tuple[int, int, int, str]]:
    """Spans (kind, start, end, value) of the patterns."""
    spans = []
    lower = text.lower()
    if any(word in lower for word in KEYWORDS):
        spans += [(0, *m.span(), m[2]) for m in ASSIGNED.finditer(text) if len(m[2]) >= LEAST_LENGTH]
    if "AKIA" in text:
        spans += [(1, *m.span(), m[0]) for m in ACCESS.finditer(text)]
    return spans + [(2, *m.span(), m[0]) for m in HEX.finditer(text)]


def gaps(text: str, spans: list[tuple[int, int, int, str]]) -> Iterator[tuple[int, int]]:
    """Start and end of the stretches of a text between its spans."""
    at = 0
    for _, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start > at:
            yield at, start
        at = max(at, end)
    yield at, len(text)


def parts(string: str) -> set[tuple[int, int]]:
    """Where a value may lie in a string: all of it, between two marks, or after a mark."""
    if string.isalnum():
        return {(0, len(string))}
    found = {(0, len(string))}
    for given in GIVEN.finditer(string):
        found.add(given.span())
        for piece in PIECE.finditer(string, *given.span()):
            found |= {piece.span(), (piece.start(), given.end())}
    bare = set()
    for start, end in found:
        value = string[start:end]
        start += len(value) - len(value.lstrip(".=-"))
        bare.add((start, start + len(value.strip(".=-"))))
    return bare


def examples(docs: DataFrame) -> dict[int, list[str]]:
    """Distinct values of each kind, EXAMPLES at most: those with the smallest checksum."""
    order = lambda value: (crc32(value.encode()), value)
    string = re.compile(f"{STRING}{{{LEAST_LENGTH},}}")

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, others = defaultdict(set), set()
            for text in batch["text"].to_pylist():
                spans = pattern_spans(text or "")
                for kind, _, _, value in spans:
                    values[kind].add(value)
                for gap in gaps(text or "", spans):
                    others.update(string.findall(text or "", *gap))
            for value in others:
                values[NUMBERED if DIGIT.search(value) else WORDS].add(value.strip(".=-"))
            fitting = {k: (v for v in found if len(v) >= LEAST_LENGTH) for k, found in values.items()}
            rows = [(kind, value) for kind, found in fitting.items() for value in nsmallest(EXAMPLES, found, order)]
            kinds, found = pa.array([k for k, _ in rows], pa.int32()), pa.array([v for _, v in rows], pa.string())
            yield pa.RecordBatch.from_arrays([kinds, found], ["kind", "value"])

    values = docs.select("text").mapInArrow(collect, "kind int, value string").distinct()
    ranked = Window.partitionBy("kind").orderBy(F.crc32("value"), "value")
    sample = values.withColumn("_n", F.row_number().over(ranked)).where(F.col("_n") <= EXAMPLES)
    found: dict[int, list[str]] = {}
    for kind, value in sample.orderBy("kind", "_n").select("kind", "value").collect():
        found.setdefault(kind, []).append(value)
    return found


class Formats:
    """The formats of known credentials, told apart from ordinary strings."""

    def __init__(self, known: dict[int, list[str]]):
        self.ordinary = [Automaton(values) for kind, values in known.items() if kind >= WORDS]
        self.formats = []
        for values in (values for kind, values in known.items() if kind < WORDS):
            automaton = Automaton(values)
            least = sorted(map(automaton.score, values))[len(values) // 20]
            self.formats.append((automaton, least, min(map(len, values))))
        self.shortest = min((shortest for *_, shortest in self.formats), default=None)

    def gains(self, string: str, starts: list[int]) -> list[float]:
        """By how much a credential format explains the string from each start on better than
        ordinary text does, or 0 if none fits."""
        best = [-math.inf] * len(starts)
        for automaton, least, shortest in self.formats:
            for i, score in enumerate(automaton.scores(string, starts)):
                if score >= least and len(string) - starts[i] >= shortest:
                    best[i] = max(best[i], score)
        fitting = [i for i, score in enumerate(best) if score > -math.inf]
        ordinary = [automaton.scores(string, [starts[i] for i in fitting]) for automaton in self.ordinary if fitting]
        gains = [0.0] * len(starts)
        for i, *others in zip(fitting, *ordinary):
            gain = best[i] - max(others, default=math.log(UNSEEN))
            gains[i] = gain * (len(string) - starts[i] + 1) if gain >= LEAST_GAIN else 0.0
        return gains

    def values(self, string: str) -> list[tuple[int, int]]:
        """Where credentials lie in a string; of parts that overlap, the one with the largest gain."""
        starts_by_end, gains = defaultdict(list), []
        for start, end in parts(string):
            if end - start >= self.shortest:
                starts_by_end[end].append(start)
        for end, starts in starts_by_end.items():
            first = min(starts)
            found_gains = self.gains(string[first:end], [start - first for start in starts])
            gains += [(gain, start, end) for gain, start in zip(found_gains, starts)]
        found: list[tuple[int, int]] = []
        for _, start, end in sorted((g for g in gains if g[0] > 0), key=lambda g: (-g[0], g[1])):
            if all(end <= s or e <= start for s, e in found):
                found.append((start, end))
        return found


def find_secrets(docs: DataFrame) -> DataFrame:
    """Credentials in every row of ``docs`` (doc_id, text); null counts as empty.

    Returns doc_id and ``found``, an array of (kind, start, end, value) ordered by start,
    then kind: ``assign`` (a value given to a name such as password), ``access`` (access
    key ids), ``hex`` (long hexadecimal strings) and ``format`` (strings that fit the
    inferred formats). Positions count code points, ends are exclusive. A table without
    pattern spans has no formats to infer, and so none of the last kind.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    span_type = pa.list_(pa.struct({"kind": pa.int32(), "start": pa.int32(), "end": pa.int32(), "value": pa.string()}))
    names = ("kind", "start", "end", "value")

    formats = Formats(examples(docs))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        string = re.compile(f"{STRING}{{{formats.shortest},}}") if formats.formats else None
        values = lru_cache(1 << 17)(formats.values)
        for batch in batches:
            found = []
            for text in batch["text"].to_pylist():
                text = text or ""
                spans = pattern_spans(text)
                for gap in gaps(text, spans) if string else ():
                    for m in string.finditer(text, *gap):
                        at = m.start()
                        spans += [(3, at + start, at + end, m[0][start:end]) for start, end in values(m[0])]
                found.append([dict(zip(names, span)) for span in sorted(spans, key=lambda s: (s[1], s[0]))])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, span_type)], ["doc_id", "found"])

    scanned = docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {id_type}, found {FOUND}")
    named = lambda s: F.struct(
        F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1).alias("kind"), s["start"].alias("start"),
        s["end"].alias("end"), s["value"].alias("value"),
    )
    return scanned.withColumn("found", F.transform("found", named))
