"""The text-corpus jobs over the stored tables, with the parameters of a full run.

Each job is a function of the session and the folder of the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metaforge.llm.divergence import source_divergence as compare_sources
from metaforge.llm.exact_duplicates import exact_duplicates
from metaforge.llm.language import fit_languages, identify_languages
from metaforge.llm.mixing import mix_sources
from metaforge.llm.near_duplicates import near_duplicate_classes
from metaforge.llm.packing import pack
from metaforge.llm.quality import fit_ratios, quality_measures
from metaforge.llm.secrets import find_secrets
from metaforge.llm.shards import deal_to_shards
from metaforge.llm.token_counts import count_tokens
from metaforge.llm.token_files import read_token_files, write_token_files
from metaforge.llm.warc import read_archives, write_archives
from metaforge.sources.tables import read_table, run_dir

#: Shards that the documents are dealt out to.
SHARDS = 24

#: Tokens that a training sequence holds; longer documents are reported.
TOKEN_LIMIT = 2048


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's ids written to Arrow token files, then read back and checksummed."""
    docs, folder = read_table(spark, data_dir, "documents"), run_dir(spark, "token_files")
    files = write_token_files(docs, tokenizer_path("word_bpe_49k.json"), folder, end_id=2)
    return read_token_files(files, folder)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a training sequence."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    sized = docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    cache = f"{run_dir(spark, 'token_counts')}/cache"
    counted = count_tokens(sized, tokenizer_path("word_bpe_49k.json"), cache)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def packed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed training windows."""
    pieces = pack(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a training mix takes of every document, by source weights."""
    docs = read_table(spark, data_dir, "documents")
    mixed = mix_sources(docs, weights=(3, 1, 2), share=1.5, most=2)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def text_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the document that stays for all with the same text."""
    docs = read_table(spark, data_dir, "documents")
    found = exact_duplicates(docs, run_dir(spark, "text_copies"))
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    return found.select("doc_id", "keep_id", "group_size", "kept", digest)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    found = identify_languages(docs.select("doc_id", "text", "held_out"), fit_languages(docs.where("not held_out")))
    return found.select("doc_id", "held_out", "lang_pred", "score", "accepted")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored page written to web archives, repeated payloads once, and read back."""
    folder = run_dir(spark, "page_archives")
    archives = write_archives(read_table(spark, data_dir, "pages"), folder)
    return read_archives(archives, folder).drop("url")


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document, trusting those labelled good and not toxic."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    trusted = read_table(spark, data_dir, "labels").where("quality = 1 and toxic = 0")
    return quality_measures(docs, fit_ratios(docs, trusted)).drop("text")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_classes(docs, run_dir(spark, "near_duplicates"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts by pattern, and where they are."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("found", lambda s: s["kind"] != "format")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which shard every document goes to, and its place there; shards differ by one row at most."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return deal_to_shards(docs, "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in the words they use, and in which words."""
    return compare_sources(read_table(spark, data_dir, "documents"), run_dir(spark, "source_divergence"))
