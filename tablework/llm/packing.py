"""Best-fit-decreasing packing of documents into fixed windows of tokens."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.llm.shingles import text_blocks
from tablework.llm.tokens import BATCH_BYTES, PieceEncoder
from tablework.session import ship_package

#: Remainders that one packing round holds. More of them would save almost no padding.
ROUND_PIECES = 50_000


class OpenWindows:
    """Partly filled windows, found by the room they have left.

    A segment tree over the capacities 0..window marks which capacities some open window
    has. The tightest window with room for a piece is the first marked capacity at or
    above the piece's length, found in O(log window).
    """

    def __init__(self, window: int):
        self.size = 1 << window.bit_length()
        self.tree = [False] * (2 * self.size)
        self.open: list[list[int]] = [[] for _ in range(window + 1)]

    def put(self, room: int, window_id: int) -> None:
        self.open[room].append(window_id)
        self._mark(room, True)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (room, window) of the tightest fit, or None if nothing fits."""
        node = length + self.size
        while not self.tree[node]:
            while node & 1:  # a right child: everything above it lies further up
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.size:
            node = 2 * node + (not self.tree[2 * node])
        room = node - self.size
        window_id = self.open[room].pop()
        if not self.open[room]:
            self._mark(room, False)
        return room, window_id

    def _mark(self, room: int, there: bool) -> None:
        node = room + self.size
        self.tree[node] = there
        while node > 1:
            node >>= 1
            self.tree[node] = self.tree[2 * node] or self.tree[2 * node + 1]


def best_fit(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Pack pieces, longest first, each into the tightest open window.

    Returns for every piece its window (from 0) and its offset there, and the window count.
    """
    where, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    windows, used = OpenWindows(window), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        room, where[i] = windows.take(length) or (window, used)
        used = max(used, int(where[i]) + 1)
        offset[i] = window - room
        if room > length:
            windows.put(room - length, int(where[i]))
    return where, offset, used


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = 1024, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``window`` tokens.

    A document is its token ids followed by ``end_id``. Full windows are cut from it first
    and fill a sequence each; what remains is packed best-fit decreasing. Packing runs
    inside the task that tokenizes, over rounds of many thousand remainders, so nothing is
    shuffled and no task holds more than a round. Sequence ids are unique over the table.

    Returns one row per piece: ``doc_id``, ``start`` (ids of its document before it),
    ``length``, ``ids_crc32`` (of the ids as little-endian uint32), ``doc_tokens``,
    ``sequence_id``, ``offset`` (in the sequence, without gaps). A null or empty text
    gives one piece that holds ``end_id`` alone. Repeated rows are packed one by one; an
    empty table gives no rows; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    slim = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = slim.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(tokenizer_path, ids=True)
        end = np.array([end_id], "<u4").tobytes()
        next_id = TaskContext.get().partitionId() << 33
        ids, rows, rest = [], [], 0

        def packed() -> pa.RecordBatch:
            nonlocal next_id, ids, rows, rest
            table = np.array(rows, np.int64).reshape(-1, 4)
            where, offset = np.zeros(len(table), np.int64), np.zeros(len(table), np.int64)
            full = table[:, 1] == window
            where[full] = np.arange(full.sum())
            where[~full], offset[~full], used = best_fit(table[~full, 1], window)
            where[~full] += full.sum()
            out = [pa.array(ids, type=id_type), *(pa.array(c) for c in table.T),
                   pa.array(where + next_id), pa.array(offset)]
            next_id += int(full.sum()) + used
            ids, rows, rest = [], [], 0
            return pa.RecordBatch.from_arrays(out, names=names)

        id_type = None
        for batch in batches:
            id_type = batch.schema.field(0).type
            for first, _, offsets in text_blocks(batch.column(1), BATCH_BYTES):
                part = batch.slice(first, len(offsets) - 1)
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(),
                                        strict=True):
                    data = memoryview(b"".join(
                        [*(b"".join(v) for v in encoder.values(text or "")), end]))
                    total = len(data) // 4
                    for start in range(0, total, window):
                        piece = data[4 * start:4 * (start + window)]
                        ids.append(doc_id)
                        rows.append((start, len(piece) // 4, zlib.crc32(piece), total))
                    rest += 1
                    if rest >= ROUND_PIECES:
                        yield packed()
                encoder.forget()
        if rows:
            yield packed()

    return slim.mapInArrow(run, f"doc_id {kind}, start long, length long, ids_crc32 long, "
                                "doc_tokens long, sequence_id long, offset long")
