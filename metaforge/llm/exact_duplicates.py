"""Exact duplicates by an index of live text digests that can grow and shrink.

The index is a table with one row per shard of the digests. A shard is a cuckoo filter,
two possible buckets of four short fingerprints for each digest, over the stored digests
themselves: a fingerprint that matches is verified against the digest in its slot, and a
shard that overflows is built anew, twice as large, from its stored digests.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metaforge.llm.storage import stored

#: Digests that a shard of a new index is made for (a few MB).
SHARD_DIGESTS = 50_000

SLOTS, MOST_MOVES = 4, 200


class CuckooIndex:
    """One shard: entries ``[digest, first_id, copies]`` in slots behind fingerprints."""

    def __init__(self, buckets: int = 64, entries=()):
        self.buckets = buckets
        self.prints = [0] * (buckets * SLOTS)
        self.entries: list[list | None] = [None] * (buckets * SLOTS)
        for slot, entry in entries:
            self.prints[slot], self.entries[slot] = self._print(entry[0]), entry

    @staticmethod
    def _print(digest: bytes) -> int:
        return int.from_bytes(digest[:2], "little") or 1

    def _places(self, digest: bytes) -> tuple[int, int]:
        first = int.from_bytes(digest[2:10], "little") & (self.buckets - 1)
        return first, self._other(first, self._print(digest))

    def _other(self, bucket: int, fingerprint: int) -> int:
        return bucket ^ (fingerprint * 0x5BD1E995 & (self.buckets - 1))

    def find(self, digest: bytes) -> int | None:
        """The slot of a live digest."""
        fingerprint = self._print(digest)
        for bucket in self._places(digest):
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if self.prints[slot] == fingerprint and self.entries[slot][0] == digest:
                    return slot
        return None

    def add(self, digest: bytes, doc_id, copies: int) -> None:
        """Insert a digest, or count more copies of it and keep its smallest id."""
        slot = self.find(digest)
        if slot is None:
            self._insert([digest, doc_id, copies])
            return
        entry = self.entries[slot]
        entry[1] = min((x for x in (entry[1], doc_id) if x is not None), default=None)
        entry[2] += copies

    def remove(self, digest: bytes) -> None:
        if (slot := self.find(digest)) is not None:
            self.prints[slot], self.entries[slot] = 0, None

    def _insert(self, entry: list) -> None:
        bucket = self._places(entry[0])[0]
        for move in range(MOST_MOVES):
            fingerprint = self._print(entry[0])
            for place in (bucket, self._other(bucket, fingerprint)):
                for slot in range(place * SLOTS, place * SLOTS + SLOTS):
                    if not self.prints[slot]:
                        self.prints[slot], self.entries[slot] = fingerprint, entry
                        return
            slot = place * SLOTS + move % SLOTS  # its entry moves on to its other bucket
            entry, self.entries[slot] = self.entries[slot], entry
            self.prints[slot] = fingerprint
            bucket = self._other(place, self._print(entry[0]))
        kept = [x for x in self.entries if x is not None] + [entry]
        self.__init__(self.buckets * 2)
        for x in kept:
            self._insert(x)


def text_digest(text: str) -> Column:
    """SHA-256 of a text with each run of white space made one space; null is empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256))


def _shard(digest: str, shards: int) -> Column:
    return F.pmod(F.xxhash64(digest), F.lit(shards)).cast("int").alias("shard")


def _combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copies within a batch counted before the shuffle, so no text's copies pile up."""
    for batch in batches:
        counted = pa.table(batch).group_by("digest").aggregate([("doc_id", "min"), ("digest", "count")])
        counted = counted.select(["digest", "doc_id_min", "digest_count"]).rename_columns(["digest", "doc_id", "copies"])
        yield from counted.to_batches()


def update_index(
    path: str, index: DataFrame | None = None, added: DataFrame | None = None, removed: DataFrame | None = None
) -> DataFrame:
    """A new version of ``index`` at ``path``, without ``removed`` and then with ``added``.

    ``added`` has (doc_id, digest), one row per document, ``removed`` has (digest).
    Without an index a new one is made, with as many shards as the added rows ask for.
    Returns rows of (shard, shards, buckets, entries), with one entry per live text:
    slot, digest, first_id (smallest doc_id, nulls aside) and copies.
    """
    some = added if added is not None else index.selectExpr("null doc_id", "null digest").limit(0)
    held = index.select("shards").first() if index is not None else None
    shards = held[0] if held else -(-some.count() // SHARD_DIGESTS) or 1
    id_type = some.schema["doc_id"].dataType.simpleString()
    if index is not None:
        id_type = index.schema["entries"].dataType.elementType["first_id"].dataType.simpleString()
    schema = f"shard int, shards int, buckets int, entries array<struct<slot int, digest binary, first_id {id_type}, copies long>>"
    changes = some.select("doc_id", "digest").mapInArrow(_combined, f"digest binary, doc_id {id_type}, copies long")
    if removed is not None:
        gone = removed.select("digest", F.lit(None).cast(id_type).alias("doc_id"), F.lit(0).cast("long").alias("copies"))
        changes = changes.unionByName(gone)
    old = index if index is not None else some.sparkSession.createDataFrame([], schema)

    def apply(key: tuple, before: pa.Table, rows: pa.Table) -> pa.Table:
        (state,) = before.to_pylist() or [{"buckets": 64, "entries": []}]
        entries = ((e["slot"], [e["digest"], e["first_id"], e["copies"]]) for e in state["entries"])
        live = CuckooIndex(state["buckets"], entries)
        columns = [rows[name].to_pylist() for name in ("digest", "doc_id", "copies")]
        for digest, _, copies in zip(*columns):
            if not copies:
                live.remove(digest)
        for digest, doc_id, copies in zip(*columns):
            if copies:
                live.add(digest, doc_id, copies)
        entries = [
            {"slot": slot, "digest": e[0], "first_id": e[1], "copies": e[2]} for slot, e in enumerate(live.entries) if e
        ]
        row = {"shard": key[0].as_py(), "shards": shards, "buckets": live.buckets, "entries": entries}
        return pa.Table.from_pylist([row], out_schema)

    from pyspark.sql.pandas.types import to_arrow_schema

    out_schema = to_arrow_schema(some.sparkSession.createDataFrame([], schema).schema)
    sharded = changes.select("*", _shard("digest", shards))
    return stored(old.groupBy("shard").cogroup(sharded.groupBy("shard")).applyInArrow(apply, schema), path)


def live_texts(index: DataFrame) -> DataFrame:
    """The texts of an index: (digest, keep_id, group_size)."""
    return index.select(F.inline("entries")).select("digest", F.col("first_id").alias("keep_id"), F.col("copies").alias("group_size"))


def exact_duplicates(docs: DataFrame, folder: str) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): which document stays for its text.

    Texts are equal if they differ in white space only, which counts as one space; null
    equals the empty text. The smallest doc_id of equal texts stays. Returns (doc_id,
    digest, keep_id, group_size, kept). Rows that repeat a doc_id with the same text are
    all marked alike. ``folder`` takes the digests and the index.
    """
    keyed = stored(docs.select("doc_id", text_digest("text").alias("digest")), f"{folder}/digests")
    index = update_index(f"{folder}/index", added=keyed)
    return keyed.join(live_texts(index), "digest").withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))
