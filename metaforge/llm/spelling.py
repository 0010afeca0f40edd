"""Group spelling variants: words one edit apart, led by the most frequent.

The vocabulary is cut into small blocks such that any two words one edit apart meet in a
block: they share their first half or their second. A block is sorted, and each word is
compared with those after it by rows of the edit matrix, three cells wide. Words next to each
other share a prefix, and with it the rows of that prefix; where a prefix is already more than
one edit away, the whole range of words that begin so is skipped.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metaforge.llm.storage import stored

#: What lies between words: all but the letters of Latin-1.
GAP = r"[^A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Sorts after every word that begins with what stands before it.
LAST = "\U0010ffff"

NEAR = "word string, near long, best_n long, best string"


def near_pairs(words: list[str]) -> Iterator[tuple[int, int]]:
    """Positions of all words one edit apart in a sorted list of distinct words."""
    shared = [0, *(len(commonprefix(pair)) for pair in zip(words, words[1:]))]
    for at, word in enumerate(words):
        size, other = len(word), at + 1
        # rows[d]: edits from the first d letters of the other word to d - 1, d and d + 1 of this one.
        rows = [(2, 0, 1)]
        while other < len(words):
            candidate = words[other]
            del rows[min(len(rows) - 1, shared[other]) + 1 :]
            for depth in range(len(rows) - 1, len(candidate)):
                left, middle, right = rows[-1]
                letter = candidate[depth]
                a = min(left + (word[depth - 1 : depth] != letter), middle + 1) if depth <= size else 2
                b = min(middle + (word[depth] != letter), a + 1, right + 1) if depth < size else 2
                c = min(right + (word[depth + 1] != letter), b + 1) if depth + 1 < size else 2
                rows.append((a, b, c))
                if a > 1 and b > 1 and c > 1:
                    other = bisect_left(words, candidate[: depth + 1] + LAST, other + 1)
                    break
            else:
                if abs(len(candidate) - size) <= 1 and rows[-1][size - len(candidate) + 1] == 1:
                    yield at, other
                other += 1


def near_words(vocabulary: DataFrame) -> DataFrame:
    """For each word of ``vocabulary`` (word, n) with others one edit away: how many, and the
    most frequent one with its count (of equal ones, the first in code-point order)."""
    # Of a pair, one word has the least length, which both are filed under.
    least = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("least")
    filed = vocabulary.select("word", "n", least).where("least > 0").withColumn("half", F.expr("least div 2"))
    ends = F.array(
        F.struct(F.lit(False).alias("back"), F.expr("left(word, half)").alias("part"), F.expr("substring(word, half + 1)").alias("rest")),
        F.struct(F.lit(True).alias("back"), F.expr("right(word, least - half)").alias("part"), F.expr("reverse(left(word, length(word) - least + half))").alias("rest")),
    )
    filed = filed.select("n", "least", F.inline(ends))
    block = ["least", "back", "part"]

    def found(rests: list[str], counts: list[int], least: int, back: bool, part: str) -> dict[str, list]:
        best: dict[str, list] = {}
        for pair in near_pairs(rests):
            sides = [rests[i][::-1] + part if back else part + rests[i] for i in pair]
            if min(map(len, sides)) != least or (back and sides[0][: least // 2] == sides[1][: least // 2]):
                continue  # this pair is found in another block
            for word, other, at in zip(sides, sides[::-1], pair[::-1]):
                known = best.setdefault(word, [0, 0, ""])
                known[0] += 1
                if (-counts[at], other) < (-known[1], known[2]):
                    known[1:] = counts[at], other
        return best

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("word", pa.string()), ("near", pa.int64()), ("best_n", pa.int64()), ("best", pa.string())])
        now, rests, counts, rows = None, [], [], []

        def result() -> pa.RecordBatch:
            columns = zip(*rows) if rows else [[]] * len(schema)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        for batch in batches:
            for *key, rest, n in zip(*(batch[c].to_pylist() for c in (*block, "rest", "n"))):
                if key != now:
                    if len(rests) > 1:
                        rows += [(word, *best) for word, best in found(rests, counts, *now).items()]
                    now, rests, counts = key, [], []
                rests.append(rest)
                counts.append(n)
            yield result()
            rows = []
        if len(rests) > 1:
            rows = [(word, *best) for word, best in found(rests, counts, *now).items()]
            yield result()

    sorted_blocks = filed.repartition(*block).sortWithinPartitions(*block, "rest")
    first = F.min_by(F.struct("best", "best_n"), F.struct(-F.col("best_n"), "best"))
    near = sorted_blocks.mapInArrow(compare, NEAR).groupBy("word").agg(F.sum("near").alias("n_near"), first.alias("first"))
    return near.select("word", "n_near", "first.best", "first.best_n")


def words_of(docs: DataFrame, least_length: int = 1) -> DataFrame:
    """Every word in the texts of ``docs`` as a row of its own, ``word`` in place of ``text``.

    Only A-Z are lower-cased, and shorter words are left out. Null texts have no words."""
    kept = [c for c in docs.columns if c not in ("text", "word")]
    words = docs.select(*kept, F.explode(F.split("text", GAP)).alias("word")).where(F.length("word") >= least_length)
    ascii_only = F.octet_length("word") == F.length("word")
    lower = F.when(ascii_only, F.lower("word")).otherwise(F.translate("word", CAPITALS, CAPITALS.lower()))
    return words.withColumn("word", lower)


def spelling_variants(words: DataFrame, folder: str, least_length: int = 5, least_count: int = 3, lead: int = 2) -> DataFrame:
    """The distinct words among the rows of ``words`` (word), if they have at least
    ``least_length`` letters and ``least_count`` rows, and what each is likely a variant of.

    ``form`` is the most frequent word one edit away, if it is ``lead`` times as frequent, and
    ``form_n`` its count; ``root`` is where following the forms ends, the word itself without
    one. ``n_near`` counts all words one edit away. Null words don't count. Tables are kept in
    the new folder ``folder``."""
    counted = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = stored(counted.where(F.col("n") >= least_count), f"{folder}/words")
    found = vocabulary.join(near_words(vocabulary), "word", "left")
    leads = F.col("best_n") >= lead * F.col("n")
    found = stored(
        found.select(
            "word", F.when(leads, F.col("best")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(leads, F.col("best_n")).alias("form_n"),
        ),
        f"{folder}/forms",
    )
    # Each form is more frequent than its word, so the way to the root has an end. Each step
    # doubles how far it has been followed.
    roots, step = found.where("form is not null").select("word", F.col("form").alias("root")), 0
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")), f"{folder}/roots-{step}")
        if roots.where("_moved").isEmpty():
            break
        roots, step = roots.drop("_moved"), step + 1
    found = found.join(roots.drop("_moved"), "word", "left").withColumn("root", F.coalesce("root", "word"))
    return found.select("word", "form", "root", "n", "n_near", "form_n")
