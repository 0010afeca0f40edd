"""Quality rules for texts, in Spark expressions only.

Besides counts of words, marks and repetition, a text is judged by how much likelier its
words and word pairs are under trusted text than under the raw corpus: both are
multinomial models over hashed n-grams, and the mean log ratio per n-gram decides.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metaforge.llm.mixing import WORD

#: Hash buckets of the n-gram models: at least so many, and so many times the cube root of the
#: corpus in bytes. They grow with the corpus, yet for 100 TB they take only 12 MB.
LEAST_BUCKETS, BUCKETS_PER_ROOT = 16_384, 32

#: Trusted documents that the target model is fitted on at most, those with the smallest hash.
TRUSTED_SAMPLE = 20_000

#: Texts whose mean log ratio is below this are dropped.
LEAST_RATIO = -0.12

REPEAT_WORDS, LEAST_WORDS, MOST_REPEATED = 8, 20, 30


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where lambdas refer to it."""
    return F.transform(F.array(value), use)[0]


def word_hashes(text: str) -> Column:
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), 0)
    return F.transform(words, lambda word: F.xxhash64(word))


def bucket_count(n_bytes: int) -> int:
    """How many hash buckets the n-gram models of a corpus of this size have."""
    return max(LEAST_BUCKETS, int(BUCKETS_PER_ROOT * n_bytes ** (1 / 3)))


def grams(hashes: Column) -> Column:
    """The hashes of every word and every pair of neighbouring words."""

    def all_grams(words: Column) -> Column:
        firsts = F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0)))
        pairs = F.zip_with(firsts, F.slice(words, F.lit(2), F.size(words)), lambda a, b: F.xxhash64(a, b))
        return F.concat(words, pairs)

    return let(hashes, all_grams)


def bucket(gram: Column, buckets: int) -> Column:
    return F.pmod(gram, F.lit(buckets)).cast("int")


def repeated_words(hashes: Column) -> Column:
    """Words that lie in a stretch of REPEAT_WORDS words found more than once in the text."""
    size = REPEAT_WORDS
    where = "struct<stretch: bigint, at: int>"

    def stretches(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(words) - size + 1)
        return F.when(F.size(words) < size, F.array().cast("array<bigint>")).otherwise(
            F.transform(starts, lambda at: F.xxhash64(F.slice(words, at, F.lit(size))))
        )

    def covered(found: Column) -> Column:
        placed = F.transform(found, lambda x, i: F.struct(x.alias("stretch"), i.alias("at")).cast(where))

        def starts(ordered: Column) -> Column:
            same = lambda x, at: F.coalesce(F.get(ordered, at)["stretch"] == x["stretch"], F.lit(False))
            twice = F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1))
            return F.array_sort(F.transform(twice, lambda x: x["at"]))

        def total(at: Column) -> Column:
            steps = F.transform(at, lambda x, i: F.least(F.coalesce(F.get(at, i + 1) - x, F.lit(size)), F.lit(size)))
            return F.aggregate(steps, F.lit(0).cast("long"), lambda n, step: n + step)

        count = let(F.array_sort(placed), lambda ordered: let(starts(ordered), total))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0).cast("long")).otherwise(count)

    return let(let(hashes, stretches), covered)


def fit_ratios(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """Log ratio of trusted to raw frequency for every n-gram bucket.

    The raw model counts all of ``docs`` (doc_id, text), the target model those in
    ``trusted`` (doc_id), of which a fixed number is used. Trusted counts are smoothed by
    one virtual n-gram a bucket on average, spread like the raw corpus. Without trusted
    documents all ratios are 0.
    """
    buckets = bucket_count(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
    sample = trusted.where("doc_id is not null").select("doc_id").distinct()
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_SAMPLE).withColumn("_trusted", F.lit(1))
    found = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id", "left")
    found = found.select("_trusted", F.explode(grams(word_hashes("text"))).alias("gram"))
    counts = found.groupBy(bucket(F.col("gram"), buckets)).agg(F.count(F.lit(1)), F.count("_trusted")).collect()
    raw, target = sum(row[1] for row in counts), sum(row[2] for row in counts)
    ratios = [0.0] * buckets
    for at, n, n_trusted in counts if target else []:
        ratios[at] = math.log((n_trusted * raw / n + buckets) / (target + buckets))
    return ratios


def quality_measures(docs: DataFrame, ratios: list[float], least_ratio: float = LEAST_RATIO) -> DataFrame:
    """Add counts and the verdict to every row of ``docs`` (text).

    New columns, which replace those of the same names: n_words, word_chars (characters
    in words), n_symbols (any of ``#*$%&|<>``), n_dup_lines (lines equal to an earlier
    one), n_repeat_words, log_ratio (mean per n-gram), base_failed (too short or too
    repetitive) and kept. A null text has no words and fails.
    """
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "log_ratio", "base_failed", "kept"]
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    table = F.split(F.lit(",".join(f"{ratio:.6g}" for ratio in ratios)), ",").cast("array<double>")
    ratio = lambda gram: F.get(table, bucket(gram, len(ratios)))
    rated = lambda found: F.aggregate(found, F.lit(0.0), lambda total, gram: total + ratio(gram)) / F.size(found)
    df = docs.drop(*added).withColumn("_hashes", word_hashes("text")).withColumns(
        {
            "n_words": F.size("_hashes").cast("long"),
            "word_chars": F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long"),
            "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).cast("long"),
            "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
            "n_repeat_words": repeated_words(F.col("_hashes")),
            "log_ratio": F.when(F.size("_hashes") > 0, let(grams(F.col("_hashes")), rated)),
        }
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    df = df.withColumn("base_failed", failed)
    return df.withColumn("kept", ~F.col("base_failed") & (F.col("log_ratio") >= least_ratio)).drop("_hashes")
