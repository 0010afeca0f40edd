"""Token ids of a corpus in Arrow files with equal-length sequences.

The documents, in ascending order, form one stream of ids, each document closed by an
end id. A file holds a stretch of the stream as record batches of fixed-size lists:
``input_ids`` and ``attention_mask`` (false on the padding that ends a file). A reader
can map a file into memory and take any sequence by its number without copying. The
column ``documents`` names the documents that start in a sequence and where.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metaforge.llm.storage import one_task_each, open_folder, stored
from metaforge.llm.tokens import encoder, vocabulary_size

#: Sequences in a record batch.
BATCH_SEQUENCES = 256

FILES = "part int, file string, n_documents long, n_tokens long"


class SequenceFile:
    """Writes a stream of ids as record batches of equal-length sequences."""

    def __init__(self, sink, id_type: pa.DataType, doc_type: pa.DataType, length: int):
        self.length, self.dtype = length, np.dtype(id_type.to_pandas_dtype())
        self.schema = pa.schema(
            {
                "input_ids": pa.list_(id_type, length),
                "attention_mask": pa.list_(pa.bool_(), length),
                "documents": pa.list_(pa.struct({"doc_id": doc_type, "at": pa.int32()})),
            }
        )
        self.writer = pa.ipc.new_file(sink, self.schema)
        self.ids, self.held, self.starts, self.n_documents, self.n_tokens = [], 0, [], 0, 0

    def append(self, doc_id, ids: np.ndarray) -> None:
        self.starts.append((self.held, doc_id))
        self.ids.append(ids.astype(self.dtype))
        self.held += len(ids)
        self.n_documents += 1
        self.n_tokens += len(ids)
        if self.held >= BATCH_SEQUENCES * self.length:
            self._flush(self.held // self.length)

    def _flush(self, sequences: int) -> None:
        ids, size = np.concatenate(self.ids), sequences * self.length
        full, rest = ids[:size], ids[size:]
        mask = np.arange(size) < len(full)
        full = np.pad(full, (0, size - len(full)))
        documents: list[list[dict]] = [[] for _ in range(sequences)]
        later = []
        for at, doc_id in self.starts:
            if at < size:
                documents[at // self.length].append({"doc_id": doc_id, "at": at % self.length})
            else:
                later.append((at - size, doc_id))
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(full), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(mask), self.length),
            pa.array(documents, self.schema.field("documents").type),
        ]
        batch = pa.record_batch(columns, schema=self.schema)
        for start in range(0, sequences, BATCH_SEQUENCES):
            self.writer.write_batch(batch.slice(start, BATCH_SEQUENCES))
        self.ids, self.held, self.starts = [rest], len(rest), later

    def close(self) -> None:
        if self.held:
            self._flush(-(-self.held // self.length))
        self.writer.close()


def write_token_files(
    docs: DataFrame, tokenizer: str, folder: str, end_id: int, sequence_length: int = 1024
) -> DataFrame:
    """Write the ids of ``docs`` (doc_id, text) to ``folder``; return the list of files.

    A null text has the end id alone. Rows with a null doc_id come first; rows that
    repeat a doc_id are separate documents. An empty table gives no files. Ids take two
    bytes where the vocabulary allows it, else four. Each task writes a file of a name
    of its own, and only files of tasks that succeeded are listed, so a repeated task
    does no harm.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode, np.array([end_id], "<u4")
        id_type = pa.uint16() if max(vocabulary_size(tokenizer), end_id + 1) <= 1 << 16 else pa.uint32()
        store, path = open_folder(folder)
        part = TaskContext.get().partitionId()
        name, out, sink = f"part-{part:05d}-{uuid.uuid4().hex}.arrow", None, None
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                if out is None:
                    sink = store.open_output_stream(f"{path}/{name}")
                    out = SequenceFile(sink, id_type, batch.schema.field("doc_id").type, sequence_length)
                out.append(doc_id, np.concatenate([np.frombuffer(encode(text.as_py()), "<u4"), end]))
        if out is not None:
            out.close()
            sink.close()
            yield pa.RecordBatch.from_pydict(
                {"part": [part], "file": [name], "n_documents": [out.n_documents], "n_tokens": [out.n_tokens]},
                pa.schema({"part": pa.int32(), "file": pa.string(), "n_documents": pa.int64(), "n_tokens": pa.int64()}),
            )

    store, path = open_folder(folder)
    store.create_dir(path)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(write, FILES), f"{folder}/files")


def documents_in(file: pa.ipc.RecordBatchFileReader) -> Iterator[tuple[object, list[np.ndarray]]]:
    """The documents of one token file with their ids, in pieces of a batch at most."""
    doc_id, pieces, begun = None, [], False
    for k in range(file.num_record_batches):
        batch = file.get_batch(k)
        length = batch.schema.field("input_ids").type.list_size
        ids = batch["input_ids"].flatten().to_numpy()[: batch["attention_mask"].flatten().true_count]
        last = 0
        for sequence, documents in enumerate(batch["documents"].to_pylist()):
            for document in documents:
                at = sequence * length + document["at"]
                pieces.append(ids[last:at])
                if begun:
                    yield doc_id, pieces
                doc_id, pieces, begun, last = document["doc_id"], [], True, at
        pieces.append(ids[last:])
    if begun:
        yield doc_id, pieces


def read_token_files(files: DataFrame, folder: str, doc_type: str = "long") -> DataFrame:
    """Per document of the token files: its place in the stream, size and checksum.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the checksum
    of its ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        for batch in batches:
            for name, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
                rows = []
                with store.open_input_file(f"{path}/{name}") as source:
                    for doc_id, pieces in documents_in(pa.ipc.open_file(source)):
                        size, crc = sum(map(len, pieces)), 0
                        for piece in pieces:
                            crc = zlib.crc32(piece.astype("<u4"), crc)
                        rows.append((doc_id, start, size, crc))
                        start += size
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    return one_task_each(placed).mapInArrow(read, f"doc_id {doc_type}, start long, n_tokens long, ids_crc32 long")
