"""Pack documents into training windows of near-equal length.

Documents are cut into pieces, and multiway differencing (Karmarkar and Karp) deals the
pieces of a stretch of documents out to windows: it keeps merging the two partial
partitions whose windows differ most, fullest window of one with emptiest of the other.
Where a window comes out above the capacity, the stretch is dealt out again to one
window more.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from metaforge.llm.tokens import encoder

SPARE = 0.004

PIECES = """doc_id {}, start long, length long, ids binary, doc_tokens long,
    sequence_id long, offset long, sequence_length long"""


def balanced_windows(lengths: list[int], windows: int) -> list[list[int]]:
    """Deal items out to ``windows`` windows by multiway differencing; item numbers by window."""
    joined: list[tuple[int, int]] = []  # what a number from len(lengths) on stands for
    partial = []
    for item, length in enumerate(lengths):
        sums, items = np.zeros(windows, np.int64), np.full(windows, -1)
        sums[0], items[0] = length, item
        partial.append((-length, item, sums, items))
    heapq.heapify(partial)
    while len(partial) > 1:
        _, order, sums, items = heapq.heappop(partial)
        _, _, other_sums, other_items = heapq.heappop(partial)
        sums, other_items = sums + other_sums[::-1], other_items[::-1]
        both = np.flatnonzero((items >= 0) & (other_items >= 0))
        merged = np.maximum(items, other_items)
        merged[both] = len(lengths) + len(joined) + np.arange(len(both))
        joined.extend(zip(items[both].tolist(), other_items[both].tolist()))
        by_size = np.argsort(-sums, kind="stable")
        sums, merged = sums[by_size], merged[by_size]
        heapq.heappush(partial, (int(sums[-1] - sums[0]), order, sums, merged))
    found = []
    for top in partial[0][3].tolist() if partial else []:
        window, open_numbers = [], [top] if top >= 0 else []
        while open_numbers:
            number = open_numbers.pop()
            if number < len(lengths):
                window.append(number)
            else:
                open_numbers.extend(joined[number - len(lengths)])
        found.append(window)
    return found


def fitting_windows(lengths: list[int], capacity: int) -> list[list[int]]:
    """About as few balanced windows as the method fits within ``capacity``.

    Windows filled to more than SPARE short of it hardly ever fit, so none are tried."""
    windows = math.ceil(sum(lengths) * (1 + SPARE) / capacity)
    while True:
        found = balanced_windows(lengths, windows)
        if all(sum(lengths[item] for item in window) <= capacity for window in found):
            return [window for window in found if window]
        windows += 1


def pack(
    docs: DataFrame,
    tokenizer: str,
    end_id: int = 0,
    capacity: int = 1024,
    piece: int = 256,
    stretch: int = 256,
) -> DataFrame:
    """Cut ``docs`` (doc_id, text) into pieces and place each in a window.

    A document's ids end with ``end_id``; a null or empty text has it alone. Whole
    windows are cut from a long document first, the rest of it into pieces of at most
    ``piece`` ids. ``stretch`` is how many windows of ids are dealt out together, all
    from documents that lie together in the input, so nothing is shuffled and a task
    holds little more than a stretch. A stretch takes about one window more than its ids
    fill, so longer ones leave less padding. Rows that repeat a doc_id are separate documents.
    ``ids`` are little-endian unsigned 32-bit integers. Window numbers are unique, not gapless.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode, np.array([end_id], "<u4").tobytes()
        sequence, names = TaskContext.get().partitionId() << 36, None
        waiting, held = [], 0

        def rows(windows: list[list[tuple]]) -> pa.RecordBatch:
            nonlocal sequence
            out = []
            for window in windows:
                offset, total = 0, sum(len(row[2]) // 4 for row in window)
                for doc_id, start, ids, doc_tokens in window:
                    out.append((doc_id, start, len(ids) // 4, ids, doc_tokens, sequence, offset, total))
                    offset += len(ids) // 4
                sequence += 1
            columns = zip(*out)
            return pa.RecordBatch.from_arrays([pa.array(next(columns), names[0]), *map(pa.array, columns)], names[1])

        def dealt() -> pa.RecordBatch:
            found = fitting_windows([len(row[2]) // 4 for row in waiting], capacity)
            return rows([sorted((waiting[item] for item in window), key=lambda row: row[1]) for window in found])

        for batch in batches:
            names = batch.schema.field("doc_id").type, [column.split()[0] for column in PIECES.split(",")]
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py()) + end
                size, whole = len(ids) // 4, len(ids) // 4 // capacity * capacity
                cut = [*range(0, whole, capacity), *range(whole, size, piece), size]
                pieces = [(doc_id, a, ids[4 * a : 4 * b], size) for a, b in zip(cut, cut[1:])]
                full = whole // capacity
                for first in range(0, full, stretch):
                    yield rows([[row] for row in pieces[first : min(full, first + stretch)]])
                waiting += pieces[full:]
                held += size - whole
                if held >= stretch * capacity:
                    yield dealt()
                    waiting, held = [], 0
        if waiting:
            yield dealt()

    return docs.select("doc_id", "text").mapInArrow(run, PIECES.format(docs.schema["doc_id"].dataType.simpleString()))
