"""Near-duplicate documents by ProbMinHash.

Texts are weighted sets of five-word shingles. Each shingle arrives at random components
of a signature as a Poisson process whose rate is its weight; a component keeps its first
arrival. Two signatures agree in a component with the probability Jaccard similarity of
their texts. A text that repeats shingles has a second signature, with equal weights, so
that texts of similar sets meet however often each repeats a passage. Signatures are cut
into bands, texts that agree in a band are candidates, and a candidate pair counts as a
link only if its shingle sets are similar enough. The classes are the connected
components of the links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metaforge.llm.components import connected_components
from metaforge.llm.mixing import WORD
from metaforge.llm.storage import stored

SHINGLE_WORDS = 5

COMPONENTS = 128

#: Components in a band: each signature is banded twice. A pair of set similarity 0.8 shares
#: no band of either kind about once in a hundred thousand times. The longer bands part large
#: groups of half-similar texts, so that the closest texts meet in small buckets.
BAND_ROWS = (5, 8)

SKETCH = "doc_id {}, text_key struct<a: long, b: long>, bands array<long>, shingles array<int>"

MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit numbers scattered over their whole range (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of all runs of ``size`` words, given the words' hashes; a shorter text is one run."""
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        total = mixed(total * MIX + words[k : len(words) - size + 1 + k])
    return total


def signature(elements: np.ndarray, weights: np.ndarray, components: int = COMPONENTS) -> np.ndarray:
    """The element that arrives first at each component.

    An element's arrivals depend on it alone, so texts that share it see the same ones.
    An element drops out once it is later than the last first arrival.
    """
    first = np.full(components, np.inf)
    owner = np.zeros(components, np.uint64)
    now, done = np.zeros(len(elements)), 0
    while len(elements):
        ahead = -(-2 * components // len(elements))  # arrivals looked at together
        steps = np.arange(done + 1, done + ahead + 1, dtype=np.uint64)
        random = mixed(elements[:, None] ^ mixed(steps * MIX))
        uniform = (random >> np.uint64(11)) * 2.0**-53
        gaps = -np.log1p(-uniform) / weights[:, None]
        times = now[:, None] + np.cumsum(gaps, axis=1)
        places = (mixed(random ^ MIX) % np.uint64(components)).astype(np.int64)
        np.minimum.at(first, places.ravel(), times.ravel())
        row, column = np.nonzero(times == first[places])
        owner[places[row, column]] = elements[row]
        now, done = times[:, -1], done + ahead
        left = now < first.max()
        elements, weights, now = elements[left], weights[left], now[left]
    return owner


def band_keys(owner: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of a signature."""
    found = []
    for rows in BAND_ROWS:
        bands = owner[: len(owner) // rows * rows].reshape(-1, rows)
        keys = np.arange(len(bands), dtype=np.uint64) + np.uint64(rows << 32)
        for k in range(rows):
            keys = mixed(keys * MIX + bands[:, k])
        found.append(keys)
    return np.concatenate(found).view(np.int64)


def text_bands(found: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Distinct band keys of a text with these shingles, which weigh 1 + ln(count) and 1."""
    equal = band_keys(signature(found, np.ones(len(found))))
    if counts.max() == 1:
        return equal
    return np.union1d(equal, band_keys(signature(found, 1 + np.log(counts))))


def sketches(docs: DataFrame) -> DataFrame:
    """Key of the text's words, band keys and shingle set of every row of ``docs`` with a word.

    In the set, shingles are 32-bit hashes.
    """
    hashes = F.transform(F.regexp_extract_all("text", F.lit(WORD), 0), lambda word: F.xxhash64(word))
    worded = docs.select("doc_id", hashes.alias("words")).where(F.size("words") > 0)
    key = F.struct(F.xxhash64(F.lit(1), "words").alias("a"), F.xxhash64(F.lit(2), "words").alias("b"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = batch["words"].offsets.to_numpy()
            words = batch["words"].values.to_numpy().view(np.uint64)
            bands, sets = [], []
            for start, end in zip(ends, ends[1:]):
                found, counts = np.unique(shingles(words[start:end]), return_counts=True)
                bands.append(text_bands(found, counts))
                sets.append(np.unique(found.astype(np.uint32)).view(np.int32))
            lists = [
                pa.ListArray.from_arrays(np.cumsum([0, *map(len, parts)]).astype(np.int32), np.concatenate(parts))
                for parts in (bands, sets)
            ]
            columns = [batch["doc_id"], batch["text_key"], *lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "bands", "shingles"])

    schema = SKETCH.format(docs.schema["doc_id"].dataType.simpleString())
    return worded.withColumn("text_key", key).mapInArrow(sketch, schema)


def similar(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """The ``pairs`` (a, b, ...) whose shingle sets have at least the ``least`` Jaccard similarity.

    ``pairs`` is a stored table. Only the sets that it names are moved, and none where it is small.
    """
    named = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = sets.join(named, "node", "left_semi")
    one, other = sets.toDF("a", "_a"), sets.toDF("b", "_b")
    sized = pairs.join(one, "a").join(other, "b").withColumn("_both", F.size(F.array_intersect("_a", "_b")))
    alike = F.col("_both") / (F.size("_a") + F.size("_b") - F.col("_both")) >= least
    return sized.where(alike).select(*pairs.columns)


def open_pairs(left: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """All pairs (a, b, class, other) of texts in ``left`` (node, class) that are of different
    classes and may be similar.

    With shingles in one order for all texts, rarest first, two similar sets share one among
    the first of each: those that are more than a set can lack of the other. Texts made from
    one template differ in their rare shingles, so few of them meet. Members of the largest
    class at a shingle are only paired with those of other classes.
    """
    sizes = left.groupBy("class").agg(F.count(F.lit(1)).alias("class_texts"))
    rows = left.join(sizes, "class").join(sets, "node").select(
        "node", "class", "class_texts", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle")
    )
    common = rows.groupBy("shingle").agg(
        F.count(F.lit(1)).alias("texts"), F.max_by("class", F.struct("class_texts", "class")).alias("largest")
    )
    order = Window.partitionBy("node").orderBy("texts", "shingle")
    rows = rows.join(common, "shingle").withColumn("after", F.col("n") - F.row_number().over(order))
    slack = 0.001  # for rounding
    rows = rows.where((F.col("texts") > 1) & (F.col("after") + 1 >= F.col("n") * least - slack))
    one = rows.where("class <> largest").select("shingle", F.struct("node", "class", "n", "after").alias("x"))
    other = rows.select("shingle", F.struct("node", "class", "n", "after").alias("y"), (F.col("class") == F.col("largest")).alias("in_largest"))
    both = F.least("x.after", "y.after") + 1  # at most, if this is the first shingle that they share
    near = both * (1 + least) >= (F.col("x.n") + F.col("y.n")) * least - slack
    once = F.col("in_largest") | (F.col("x.node") < F.col("y.node"))
    found = one.join(other, (one["shingle"] == other["shingle"]) & (F.col("x.class") != F.col("y.class")) & once & near)
    return found.select(
        F.col("x.node").alias("a"), F.col("y.node").alias("b"), F.col("x.class").alias("class"), F.col("y.class").alias("other")
    ).distinct()


def near_duplicate_classes(docs: DataFrame, folder: str, least: float = 0.8) -> DataFrame:
    """The near-duplicate class of every row of ``docs`` (doc_id, text).

    Returns doc_id, class_id (the smallest doc_id of the class), class_size (distinct
    documents) and kept (true for the document that stands for its class). Documents
    whose word runs of five have a Jaccard similarity of at least ``least`` share a class,
    as do those linked through others. Texts with the same words are one text; texts under
    five words match only those. Documents without a word, or without a doc_id, are alone.
    Rows that repeat a doc_id are one document. ``folder`` takes intermediate tables.

    Texts that meet in a band are not compared in pairs. Each band's bucket has a random
    leader, whom all members of other classes are compared with and who then leaves the
    bucket. The first leaders are the same for many buckets, the second are new ones. That
    joins most of each class. Texts that then still share a bucket with other classes are
    searched by their rarest shingles, which misses no link.
    """
    sketched = stored(sketches(docs.where("doc_id is not null")), f"{folder}/sketches")
    texts = sketched.groupBy("text_key").agg(F.min("doc_id").alias("node"), F.min_by(F.struct("bands", F.size("shingles").alias("n")), "doc_id").alias("text"))
    rows = texts.select("node", "text.n", F.explode("text.bands").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1").select("bucket")
    members = stored(rows.join(shared, "bucket"), f"{folder}/members")
    sets = sketched.select(F.col("doc_id").alias("node"), "shingles")
    sets = stored(sets.join(members.select("node").distinct(), "node", "left_semi"), f"{folder}/sets")

    def joined_classes(pairs: DataFrame, path: str) -> DataFrame:
        links = similar(pairs, sets, least).select(F.col("class").alias("a"), F.col("other").alias("b"))
        return connected_components(links, path).toDF("class", "to")

    def moved(df: DataFrame, joined: DataFrame) -> DataFrame:
        there = df.join(joined, "class", "left")
        return there.withColumn("class", F.coalesce("to", "class")).select(*df.columns)

    classes = members.select("node", F.col("node").alias("class")).distinct()
    placed = members.withColumn("class", F.col("node"))
    for turn in range(2):
        order = F.xxhash64("node", "bucket", F.lit(turn)) if turn else F.xxhash64("node")
        leader = F.min_by(F.struct("node", "class", "n"), order).alias("leader")
        leaders = placed.groupBy("bucket").agg(leader, F.min("class").alias("low"), F.max("class").alias("high"))
        open_buckets = leaders.where("low <> high")  # those of one class have nothing left to compare
        led = placed.join(open_buckets.select("bucket", "leader"), "bucket")
        led = stored(led, f"{folder}/led-{turn}")
        sized = F.least("n", "leader.n") >= least * F.greatest("n", "leader.n")  # else they can't be similar enough
        pairs = led.where(sized & (F.col("class") != F.col("leader.class"))).select(
            F.col("node").alias("a"), F.col("leader.node").alias("b"), "class", F.col("leader.class").alias("other")
        )
        pairs = stored(pairs.distinct(), f"{folder}/pairs-{turn}")
        joined = joined_classes(pairs, f"{folder}/links-{turn}")
        classes = stored(moved(classes, joined), f"{folder}/classes-{turn}")
        placed = moved(led.where("node <> leader.node").drop("leader"), joined)
    open_buckets = placed.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low <> high")
    left = stored(placed.join(open_buckets, "bucket", "left_semi").select("node", "class").distinct(), f"{folder}/left")
    pairs = stored(open_pairs(left, sets, least), f"{folder}/pairs-left")
    classes = moved(classes, joined_classes(pairs, f"{folder}/links-left"))

    of_text = texts.select("text_key", "node").join(classes, "node", "left")
    of_text = of_text.select("text_key", F.coalesce("class", "node").alias("class_id"))
    found = sketched.select("doc_id", "text_key").join(of_text, "text_key").groupBy("doc_id").agg(F.min("class_id").alias("class_id"))
    sizes = found.groupBy("class_id").agg(F.count(F.lit(1)).alias("class_size"))
    found = found.join(sizes.where("class_size > 1"), "class_id", "left")
    result = docs.select("doc_id").join(found, "doc_id", "left")
    class_id = F.coalesce("class_id", "doc_id")
    return result.select(
        "doc_id", class_id.alias("class_id"), F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.col("doc_id").eqNullSafe(class_id).alias("kept"),
    )
