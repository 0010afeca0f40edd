"""Web archives (WARC 1.1) written from and read back into tables.

Payloads travel as a table of chunks: rows of record identifier and chunk number, each
with the digest of the payload up to its end. Whoever takes the chunks of a record in
order can write, check or hash it with one chunk in memory, however long it is.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metaforge.llm.storage import one_task_each, open_folder, stored

CHUNK_BYTES = 1 << 20

#: A batch of chunks is passed on once it holds so many bytes.
BATCH_BYTES = 8 << 20

CHUNKS = """record_id string, page_id long, url string, chunk int, data binary,
    sha1 binary, bytes_so_far long, last boolean"""

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_chunks(pages: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The html of ``pages`` (page_id, url, html) in UTF-8 as rows of at most ``chunk_bytes``.

    ``sha1`` and ``bytes_so_far`` cover the payload up to the end of the chunk. A null or
    empty html has one empty chunk. Every row is a record of its own, with a new random
    ``record_id``, so the table must be stored before it is used more than once.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [column.split()[0] for column in CHUNKS.split(",")]
        rows, held = [], 0

        def batch_of() -> pa.RecordBatch:
            types = [pa.string(), pa.int64(), pa.string(), pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            for page_id, url, html in zip(*(batch[name] for name in ("page_id", "url", "html"))):
                payload = memoryview(html.as_buffer() if html.is_valid else b"")
                record_id, digest = str(uuid.uuid4()), hashlib.sha1()
                for chunk, at in enumerate(range(0, max(1, len(payload)), chunk_bytes)):
                    data = payload[at : at + chunk_bytes]
                    digest.update(data)
                    end = at + len(data)
                    rows.append(
                        (record_id, page_id.as_py(), url.as_py(), chunk, bytes(data), digest.digest(), end, end == len(payload))
                    )
                    held += len(data) + 200
                    if held >= BATCH_BYTES:
                        yield batch_of()
                        rows, held = [], 0
        if rows:
            yield batch_of()

    return pages.select("page_id", "url", "html").mapInArrow(cut, CHUNKS)


def record_kinds(chunks: DataFrame, least_revisit: int) -> DataFrame:
    """One row per record: its size and digest, and the record that it revisits, if any.

    Of equal payloads of at least ``least_revisit`` bytes, the one with the largest
    page_id is the response that the others refer to.
    """
    records = chunks.where("last").select("record_id", "page_id", "sha1", F.col("bytes_so_far").alias("payload_bytes"))
    newest = F.max(F.struct(F.coalesce("page_id", F.lit(-(2**63))).alias("order"), "record_id", "page_id")).alias("kept")
    kept = records.groupBy("sha1").agg(newest, F.count(F.lit(1)).alias("copies"))
    repeated = kept.where((F.col("copies") > 1)).select("sha1", "kept")
    joined = records.join(repeated, "sha1", "left")
    revisit = (F.col("payload_bytes") >= least_revisit) & (F.col("kept.record_id") != F.col("record_id"))
    return joined.select(
        "record_id", "sha1", "payload_bytes",
        F.when(revisit, F.col("kept.record_id")).alias("refers_to"), F.when(revisit, F.col("kept.page_id")).alias("refers_to_page"),
    )


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def record_head(row: dict, now: str) -> bytes:
    """The WARC and HTTP header lines of a record, up to its payload."""
    size, revisit = row["payload_bytes"], row["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {size}\r\n\r\n"
    digest, url = _base32(row["sha1"]), row["url"]
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{row['record_id']}>",
        "WARC-Date": now,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url) if url else None,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": SAME_PAYLOAD if revisit else None,
        "WARC-Refers-To": f"<urn:uuid:{row['refers_to']}>" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + (0 if revisit else size),
        "Page-ID": row["page_id"],
        "Refers-To-Page-ID": row["refers_to_page"],
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{lines}\r\n{http}".encode()


def write_archives(pages: DataFrame, folder: str, least_revisit: int = 0, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Write a record for every row of ``pages`` to gzipped archives; return their list (file).

    A payload that repeats becomes a revisit record without it. ``folder`` takes the
    chunk table and the archives. Archives of tasks that failed stay unlisted.
    """
    chunks = stored(payload_chunks(pages, chunk_bytes), f"{folder}/chunks")
    kinds = record_kinds(chunks, least_revisit).withColumn("chunk", F.lit(-1))
    rows = chunks.select("record_id", "chunk", "page_id", "url", "data").unionByName(kinds, allowMissingColumns=True)
    rows = rows.repartition("record_id").sortWithinPartitions("record_id", "chunk")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        name, sink, record, head = f"pages-{uuid.uuid4().hex}.warc.gz", None, None, None
        now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

        def close() -> None:
            if record is not None:
                record.write(b"\r\n\r\n")
                record.close()

        for batch in batches:
            for row in batch.to_pylist():
                if row["chunk"] < 0:
                    head = row
                    continue
                if row["chunk"] == 0:
                    sink = sink or store.open_output_stream(f"{path}/{name}")
                    close()
                    record = gzip.GzipFile(fileobj=sink, mode="wb", compresslevel=1, mtime=0)
                    record.write(record_head(head | {"page_id": row["page_id"], "url": row["url"]}, now))
                if head["refers_to"] is None:
                    record.write(row["data"])
        if sink is not None:
            close()
            sink.close()
            yield pa.RecordBatch.from_pydict({"file": [name]})

    return stored(rows.mapInArrow(write, "file string"), f"{folder}/archives")


def records_in(file, chunk_bytes: int = CHUNK_BYTES) -> Iterator[dict]:
    """The records of an opened archive: header fields, and the payload's size and digest.

    Digests of payloads that are there are taken anew; a wrong one raises an error.
    """
    with gzip.GzipFile(fileobj=file) as lines:

        def fields() -> dict[str, str]:
            found = {}
            while line := lines.readline().strip():
                name, _, value = line.decode().partition(": ")
                found[name] = value
            return found

        while line := lines.readline():
            if not line.startswith(b"WARC/"):
                continue
            record = fields()
            http = fields()
            digest, size = hashlib.sha1(), int(http["Content-Length"])
            stated = record["WARC-Payload-Digest"].removeprefix("sha1:")
            if record["WARC-Type"] == "response":
                left = size
                while left:
                    data = lines.read(min(left, chunk_bytes))
                    if not data:
                        raise ValueError(f"record {record['WARC-Record-ID']} is cut off")
                    digest.update(data)
                    left -= len(data)
                if _base32(digest.digest()) != stated:
                    raise ValueError(f"record {record['WARC-Record-ID']} differs from its digest")
            yield record | {"payload_bytes": size, "payload_digest": stated}


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """One row per record of the listed archives.

    Returns page_id, payload_bytes and payload_digest (both of the full payload, also
    for revisits), record_type, refers_to (the page_id of the response) and url.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        number = lambda value: None if value is None else int(value)
        schema = pa.schema(
            {"page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
             "record_type": pa.string(), "refers_to": pa.int64(), "url": pa.string()}
        )
        for batch in batches:
            for name in batch["file"].to_pylist():
                with store.open_input_stream(f"{path}/{name}") as file:
                    rows = [
                        {
                            "page_id": number(r.get("Page-ID")), "payload_bytes": r["payload_bytes"],
                            "payload_digest": r["payload_digest"], "record_type": r["WARC-Type"],
                            "refers_to": number(r.get("Refers-To-Page-ID")), "url": r.get("WARC-Target-URI"),
                        }
                        for r in records_in(file)
                    ]
                yield pa.RecordBatch.from_pylist(rows, schema)

    kinds = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"
    return one_task_each(archives).mapInArrow(read, kinds)
