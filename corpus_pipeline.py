"""From raw documents to packed training windows.

``STAGES`` lists the stages in order. Each takes the session, the documents that the
stage before has kept and the folder of the stored tables. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metaforge.llm.exact_duplicates import exact_duplicates, text_digest
from metaforge.llm.language import fit_languages, language
from metaforge.llm.mixing import mix_sources, mixed_texts
from metaforge.llm.near_duplicates import near_duplicate_classes
from metaforge.llm.packing import pack
from metaforge.llm.queries import tokenizer_path
from metaforge.sources.tables import read_table, run_dir


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is told from their text by a clear margin.

    Null texts and texts without letters go, as do all where no row has a language."""
    found = docs.withColumn("_language", language("text", fit_languages(docs)))
    return found.where("_language.accepted").drop("_language")


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row for each text: that with the smallest doc_id. Null counts as empty text."""
    found = exact_duplicates(docs, run_dir(spark, "distinct_texts")).where("kept")
    kept = found.select(F.col("doc_id").alias("_id"), F.col("digest").alias("_kept")).distinct()
    keyed = docs.withColumn("_digest", text_digest("text"))
    same = keyed["doc_id"].eqNullSafe(kept["_id"]) & (keyed["_digest"] == kept["_kept"])
    return keyed.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_digest"]).select(*docs.columns)


def one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, and all others, also those without words."""
    classes = near_duplicate_classes(docs, run_dir(spark, "near_classes"))
    dropped = classes.where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def weighted_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """As many words as before, shared out to the sources by weight; a text comes twice at most.

    Texts without words go; a null source is a source of its own. Other columns are kept."""
    whole = docs.select("doc_id", "source", "text", F.struct(*docs.columns).alias("_document"))
    mixed = mixed_texts(mix_sources(whole, weights=(3, 1, 2), share=1.0, most=2))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return mixed.select(*[changed.get(c, F.col("_document")[c]).alias(c) for c in docs.columns])


def training_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The ids of all documents in windows of 1,024."""
    return pack(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("exact_dedup", distinct_texts),
    ("near_dedup", one_of_each_class),
    ("mix", weighted_sources),
    ("pack", training_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents, each stage's result written before the next."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_dir(spark, "pipeline")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
