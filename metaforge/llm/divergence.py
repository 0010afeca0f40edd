"""How far the sources of a language differ in the words they use.

Documents become sparse vectors of term counts over a vocabulary of their language. Summed
by source, they give each term a frequency, in whole billionths, and sources are compared
by the squared difference of their frequencies over the frequency expected. Terms that a
source lacks all have the same frequency there. So only terms that both sources of a pair use
are looked at one by one; the rest is added up from how many terms occur how often.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metaforge.llm.storage import stored

#: What lies between terms: ASCII characters other than letters.
GAP = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Between a term and its language in an entry of the vocabulary. No term contains it.
MARK = "\x01"

LEAST_DOCUMENTS, MOST_TERMS, TOP_TERMS = 3, 2**31 - 1, 200


def term_counts(docs: DataFrame, folder: str, least_documents: int = LEAST_DOCUMENTS) -> tuple[DataFrame, DataFrame]:
    """How often each source uses each term, and the terms of every language.

    Terms count if at least ``least_documents`` documents of the language have them. One
    vocabulary serves all languages, since its entries carry the language. It must fit into the
    memory of one machine, as the vectorizer keeps it whole."""

    other_capitals = F.col("text").rlike(r"[[\p{IsUppercase}\p{Lt}]&&[^A-Z]]")
    lower = F.when(other_capitals, F.translate("text", CAPITALS, CAPITALS.lower())).otherwise(F.lower("text"))
    terms = F.transform(F.split(lower, GAP), lambda term: F.concat(term, F.lit(MARK), "lang"))
    named = docs.select("lang", "source", terms.alias("terms"))
    # The vectorizer rejects an empty vocabulary, so one entry without a language is always there.
    filler = docs.sparkSession.range(least_documents).select(F.array(F.lit("")).alias("terms"))
    counter = CountVectorizer(inputCol="terms", outputCol="counts", minDF=least_documents, vocabSize=MOST_TERMS)
    model = counter.fit(named.select("terms").unionAll(filler))
    model.write().save(f"{folder}/vocabulary")
    entries = docs.sparkSession.read.parquet(f"{folder}/vocabulary/data").select(F.posexplode("vocabulary").alias("index", "entry"))
    entries = entries.select(
        "index", F.substring_index("entry", MARK, 1).alias("term"),
        F.expr(f"substring(entry, instr(entry, '{MARK}') + 1)").alias("lang"),
    ).where("term <> ''")  # split texts begin or end with an empty term
    vector = F.unwrap_udt("counts")
    used = model.transform(named).select("lang", "source", F.explode(F.arrays_zip(vector["indices"], vector["values"])).alias("c"))
    sums = used.groupBy("lang", "source", F.col("c.indices").alias("index")).agg(F.sum("c.values").cast("long").alias("n"))
    entries = stored(entries, f"{folder}/terms")
    return stored(sums.join(entries.select("index"), "index", "left_semi"), f"{folder}/counts"), entries


def frequency(n: Column | str, total: str, terms: str) -> Column:
    """1 + floor(10^9 * (n + 1) / (total + terms)), in whole numbers of any size."""
    n = F.col(n) if isinstance(n, str) else n
    share = (n + 1).cast("decimal(28,0)") * F.lit(1_000_000_000).cast("decimal(10,0)")
    return 1 + F.call_function("div", share, (F.col(total) + F.col(terms)).cast("decimal(20,0)"))


def excess(p: Column | str, q: Column | str) -> Column:
    """Squared difference of two frequencies over the second, rounded down."""
    p, q = (F.col(c) if isinstance(c, str) else c for c in (p, q))
    return F.call_function("div", (p - q) * (p - q), q)


def source_divergence(docs: DataFrame, folder: str, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare the sources of each language in ``docs`` (text, lang, source).

    Returns lang, source, part, item, value and rank. In part ``pair``, item is each other
    source of the language and value how far this source's frequencies depart from its; in
    part ``term``, item is a term that this source uses more than the language does, and value
    by how much, for the ``top_terms`` first ones. Ranks start at 1 and go by value, then item.
    Null counts as empty text. Sources without any term are compared too; in a language without
    terms all values are 0. Tables are kept in the new folder ``folder``."""
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    sums, entries = term_counts(docs, folder)

    kept = entries.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    used = sums.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("present"))
    sources = docs.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(kept, "lang", "left")
    sources = sources.fillna(0, ["total", "present", "terms"])
    unused = F.when(F.col("terms") > 0, frequency(F.lit(0), "total", "terms"))
    sources = stored(sources.withColumn("p0", unused), f"{folder}/sources")
    known = sums.join(sources, ["lang", "source"])
    known = stored(known.select("lang", "source", "index", "n", "p0", frequency("n", "total", "terms").alias("p")), f"{folder}/frequencies")
    ranked = lambda df, part: df.select(
        "lang", "source", F.lit(part).alias("part"), "item", "value",
        F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank"),
    )
    terms = over_used(known, entries, kept)
    return ranked(pair_values(known, sources), "pair").unionByName(ranked(terms, "term").where(F.col("rank") <= top_terms))


def over_used(known: DataFrame, entries: DataFrame, kept: DataFrame) -> DataFrame:
    """The terms that a source uses more often than its language does, and by how much."""
    whole = known.groupBy("lang", "index").agg(F.sum("n").alias("n"))
    totals = whole.groupBy("lang").agg(F.sum("n").alias("total")).join(kept, "lang")
    expected = whole.join(totals, "lang").select("index", frequency("n", "total", "terms").alias("q"))
    more = known.select("lang", "source", "index", "p").join(expected, "index").where("p > q")
    return more.join(entries.select("index", F.col("term").alias("item")), "index").withColumn("value", excess("p", "q"))


def pair_values(known: DataFrame, sources: DataFrame) -> DataFrame:
    """The value of each source against each other one of its language, over all terms.

    First as if no term were used by both: that follows from how many terms of a source have
    the same frequency. What this gets wrong for terms that both use is then set right."""
    side = lambda df, x, *columns: df.select("lang", *[F.col(c).alias(f"{c}_{x}") for c in columns])
    others = side(sources, "b", "source", "present", "p0")

    pairs = side(sources, "a", "source", "present", "p0", "terms").join(others, "lang").where("source_a <> source_b")
    neither = (F.col("terms_a") - F.col("present_a") - F.col("present_b")) * excess("p0_a", "p0_b")
    neither = pairs.select("lang", "source_a", "source_b", F.coalesce(neither, F.lit(0)).alias("forth"), F.lit(0).alias("back"))

    alike = known.groupBy("lang", "source", "p").agg(F.count(F.lit(1)).alias("k"))
    alone = side(alike, "a", "source", "p", "k").join(others, "lang").where("source_a <> source_b")
    alone = alone.groupBy("lang", "source_a", "source_b").agg(
        F.sum(F.col("k_a") * excess("p_a", "p0_b")).alias("forth"), F.sum(F.col("k_a") * excess("p0_b", "p_a")).alias("back")
    )

    used = ("source", "p", "p0")
    both = known.select("lang", "index", *[F.col(c).alias(f"{c}_a") for c in used])
    both = both.join(known.select("index", *[F.col(c).alias(f"{c}_b") for c in used]), "index").where("source_a < source_b")
    right = lambda x, y: excess(f"p_{x}", f"p_{y}") - excess(f"p_{x}", f"p0_{y}") - excess(f"p0_{x}", f"p_{y}") + excess(f"p0_{x}", f"p0_{y}")
    both = both.groupBy("lang", "source_a", "source_b").agg(F.sum(right("a", "b")).alias("forth"), F.sum(right("b", "a")).alias("back"))

    ways = F.array(
        F.struct(F.col("source_a").alias("source"), F.col("source_b").alias("item"), F.col("forth").alias("value")),
        F.struct(F.col("source_b").alias("source"), F.col("source_a").alias("item"), F.col("back").alias("value")),
    )
    return neither.unionByName(alone).unionByName(both).select("lang", F.inline(ways)).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
