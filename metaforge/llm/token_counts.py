"""Token counts of a corpus, kept in a cache so that no content is encoded twice."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metaforge.llm.tokens import encoder, tokenizer_digest

CACHE = "tokenizer string, content binary, n_tokens long"


def count_tokens(docs: DataFrame, tokenizer: str, cache: str) -> DataFrame:
    """Add ``n_tokens`` to every row of ``docs`` that has a ``text``; null counts as empty.

    ``cache`` is the folder of a Parquet table of counts by tokenizer version and
    content digest, made at the first run. Each distinct content it lacks is encoded
    once and its count appended. Content is the text itself, or, for a tokenizer that
    drops white space, the text with each run of it made one space. Special strings in
    a text are counted as the tokenizer's library does by default.
    """
    spark, version = docs.sparkSession, tokenizer_digest(tokenizer)
    content = F.coalesce("text", F.lit(""))
    if encoder(tokenizer).spaceless:
        content = F.trim(F.regexp_replace(content, r"[\x20\x09-\x0D]+", " "))
    digest = F.unhex(F.sha2(content, 256))
    spark.createDataFrame([], CACHE).coalesce(1).write.mode("append").parquet(cache)

    def known() -> DataFrame:
        kept = spark.read.schema(CACHE).parquet(cache).where(F.col("tokenizer") == version)
        return kept.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = encoder(tokenizer).encode
        for batch in batches:
            counts = [len(ids(text.as_py())) // 4 for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([version] * len(counts), pa.string()), batch["content"], pa.array(counts, pa.int64())],
                ["tokenizer", "content", "n_tokens"],
            )

    texts = docs.select(digest.alias("content"), content.alias("text")).dropDuplicates(["content"])
    missing = texts.join(known(), "content", "left_anti")
    missing.mapInArrow(encode, CACHE).write.mode("append").parquet(cache)
    place = "_content_digest"
    counted = known().withColumnRenamed("content", place)
    return docs.drop("n_tokens").withColumn(place, digest).join(counted, place, "left").drop(place)
