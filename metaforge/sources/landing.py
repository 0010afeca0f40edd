"""Landing raw document files: encoding detection, decoding, typed parsing, quarantine.

Files arrive as ``(path, content bytes)`` in mixed encodings. A byte-order mark
decides UTF-8 or UTF-16; otherwise bytes that are valid UTF-8 are read as UTF-8,
anything else as Latin-1. Decoding and parsing are column expressions
(``decode``, ``from_json`` with a declared schema), so a bad file costs one null, never a
failed task, and is routed to quarantine with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metaforge.schemas import DOCUMENT_COLUMNS, DOCUMENT_FIELDS

BOM = {"utf-8-bom": "EFBBBF", "utf-16le": "FFFE", "utf-16be": "FEFF"}


def detect_encoding(content: Column) -> Column:
    """'utf-8-bom', 'utf-16le', 'utf-16be' by byte-order mark, else 'utf-8' when the
    bytes are valid UTF-8 (empty content too), else 'latin-1'."""
    head3 = F.hex(F.substring(content, 1, 3))
    head2 = F.hex(F.substring(content, 1, 2))
    return (
        F.when(head3 == BOM["utf-8-bom"], F.lit("utf-8-bom"))
        .when(head2 == BOM["utf-16le"], F.lit("utf-16le"))
        .when(head2 == BOM["utf-16be"], F.lit("utf-16be"))
        .when(F.is_valid_utf8(content.cast("string")), F.lit("utf-8"))
        .otherwise(F.lit("latin-1"))
    )


#: Whole characters of UTF-16, written as one Latin-1 character a byte: a two-byte unit
#: outside D800-DFFF, or a high surrogate before a low one.
WHOLE_UTF16 = {
    "utf-16le": r"(?s)\A(?:.[^\xD8-\xDF]|.[\xD8-\xDB].[\xDC-\xDF])*+\z",
    "utf-16be": r"(?s)\A(?:[^\xD8-\xDF].|[\xD8-\xDB].[\xDC-\xDF].)*+\z",
}
#: JSON as the standard has it; Spark's reader would also take single quotes and NaN.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def without_mark(content: Column, encoding: Column) -> Column:
    """The bytes after the byte-order mark, if there is one."""
    mark = F.when(encoding == "utf-8-bom", 3).when(encoding.startswith("utf-16"), 2).otherwise(0)
    return F.substring(content, mark + 1, F.length(content))


def decode_text(body: Column, encoding: Column) -> Column:
    """The text of a file's bytes without their mark; null if they don't fit the encoding."""
    as_bytes = F.decode(body, "ISO-8859-1")
    whole = lambda name: as_bytes.rlike(WHOLE_UTF16[name])
    return (
        F.when(encoding == "latin-1", as_bytes)
        .when((encoding == "utf-16le") & whole("utf-16le"), F.decode(body, "UTF-16LE"))
        .when((encoding == "utf-16be") & whole("utf-16be"), F.decode(body, "UTF-16BE"))
        .when(encoding.startswith("utf-8") & F.is_valid_utf8(body.cast("string")), F.decode(body, "UTF-8"))
    )


def one_json_value(text: Column) -> Column:
    """Whether a text is one complete JSON value, with nothing but white space around it.

    Spark's JSON functions ignore what follows the first value. So the text is read as the
    first of two elements of a list, the second being its own checksum, which no text holds."""
    mark = F.md5(text.cast("binary"))
    listed = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')), "array<string>", STRICT_JSON)
    return F.coalesce((F.size(listed) == 2) & (F.get(listed, 1) == mark), F.lit(False))


def unreadable(reason: Column, text: Column) -> Column:
    """``reason`` where it applies, else why a text is not one JSON object, else null."""
    started = text.rlike(r"\A[ \t\n\r]*\{")
    return reason.when(~one_json_value(text), "malformed").when(~started, "not_object")


def once(df: DataFrame, *columns: Column) -> DataFrame:
    """``df`` with more columns that later filters read instead of computing them again."""
    return df.select("*", F.inline(F.array(F.struct(*columns))))


def inspect_files(files: DataFrame) -> DataFrame:
    """Add to every file (path, content) its ``encoding``, decoded ``text``, whether that is
    ``readable`` (one JSON object), ``is_json_name`` and the ``reason`` why it is not readable.

    Reasons: ``empty`` (no bytes besides a byte-order mark), ``undecodable`` (the bytes don't
    fit their mark), ``malformed`` (not one complete JSON value, also if it is beyond the size
    or depth that Spark's JSON reader takes) and ``not_object``."""
    encoding = F.col("encoding")
    found = files.withColumn("encoding", detect_encoding(F.col("content")))
    found = found.withColumn("_body", without_mark(F.col("content"), encoding))
    found = once(found, decode_text(F.col("_body"), encoding).alias("text"), (F.length("_body") == 0).alias("_empty"))
    reason = F.when(F.col("_empty"), "empty").when(F.col("text").isNull(), "undecodable")
    found = once(found, unreadable(reason, F.col("text")).alias("reason")).drop("_body", "_empty")
    return found.withColumns({"readable": F.col("reason").isNull(), "is_json_name": F.col("path").endswith(".json")})


def land_documents(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed document rows and the quarantine of ``.json`` files that cannot be read.

    Fields keep the document's text; JSON numbers become their decimal text; an
    explicit null and a missing key are both null; unknown keys are dropped. Of a key that
    an object repeats, the last value counts. Columns other than ``content`` are kept."""
    inspected = inspect_files(files).where("is_json_name")
    kept = [c for c in files.columns if c != "content"]
    docs = inspected.where("readable").select(*kept, F.from_json("text", DOCUMENT_FIELDS).alias("d"))
    quarantine = inspected.where("not readable").select(
        *kept, F.length("content").cast("long").alias("n_bytes"), "encoding", "reason"
    )
    return docs.select(*kept, *[F.col(f"d.{c}").alias(c) for c in DOCUMENT_COLUMNS]), quarantine


def scan_files(spark: SparkSession, folder: str) -> DataFrame:
    """The ``.json`` files in a folder as (path, content, modified_at), for :func:`land_documents`."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.json").load(folder)
    return files.select("path", "content", F.col("modificationTime").alias("modified_at"))


def scan_documents(spark: SparkSession, folder: str, lines: bool = False) -> tuple[DataFrame, DataFrame]:
    """The UTF-8 ``.json`` files of a folder: documents, and the records that are none.

    A file holds one document, or with ``lines`` one on each line, which is how this
    library writes them, compressed. Both tables keep the file's ``path``; the second has the ``record``
    and the ``reason``. Every record is in one of them. Blank lines are no records. Files in
    other encodings need :func:`scan_files`."""
    names = "{*.json,*.json.gz}" if lines else "*.json"
    read = spark.read.option("pathGlobFilter", names).text(folder, wholetext=not lines)
    records = read.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("record"))
    if lines:
        records = records.where(F.col("record").rlike(r"[^ \t\r]"))
    reason = F.when(F.length("record") == 0, "empty").when(~F.is_valid_utf8("record"), "undecodable")
    checked = once(records, unreadable(reason, F.col("record")).alias("reason"))
    docs = checked.where("reason is null").select("path", F.from_json("record", DOCUMENT_FIELDS).alias("d"))
    return docs.select("path", "d.*"), checked.where("reason is not null")
