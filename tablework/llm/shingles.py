"""Word and shingle hashes of Arrow text columns, computed with numpy on the raw UTF-8 bytes.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. All functions work on one block of texts at a time, so their
memory is bounded by the block, whatever the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at once. Hashes, positions and sorting take about 70 times as much.
BLOCK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_powers: dict[str, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Finalise 64-bit hashes so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers.get("up", ())) < n:
        size = max(n, BLOCK_BYTES + 1)
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        for name, base in (("up", _BASE), ("down", inverse)):
            steps = np.full(size, base)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Polynomial prefix hashes; with ``window_hash`` any substring hashes in O(1)."""
    up, _ = powers(len(data))
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up, out=out[1:])
    return out


def window_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the substrings [start, end); equal bytes give equal hashes anywhere."""
    _, down = powers(len(prefix))
    return mix((prefix[end] - prefix[start]) * down[start])


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES
                ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into blocks of whole texts of about ``block_bytes``.

    Yields (first row, bytes, offsets); text i of a block is bytes[offsets[i]:offsets[i+1]].
    Nulls count as empty texts. A text longer than a block forms a block of its own.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:][:len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for every text the index of its first word."""
    solid = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], solid[:-1])) if len(data) else solid
    starts = np.flatnonzero(solid & (~before | edge[:-1]))
    after = np.concatenate((solid[1:], [False])) if len(data) else solid
    ends = np.flatnonzero(solid & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def shingle_sets(column: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its ``size``-word shingles.

    A-Z count as a-z. A text of fewer words has its whole sequence as one shingle; a text
    without words has none.
    """
    for _, data, offsets in text_blocks(column):
        data = _LOWER[data]
        starts, ends, first = words(data, offsets)
        hashed = window_hash(prefix_hash(data), starts, ends)
        rolled = np.zeros(max(len(hashed) - size + 1, 0), np.uint64)
        for i in range(size):
            rolled = rolled * _BASE + hashed[i:i + len(rolled)]
        rolled = mix(rolled)
        for lo, hi in zip(first[:-1], first[1:], strict=True):
            if hi - lo >= size:
                yield np.unique(rolled[lo:hi - size + 1])
            elif hi > lo:
                short = np.uint64(hi - lo)
                for h in hashed[lo:hi]:
                    short = _step(short, h)
                yield mix(np.array([short], np.uint64))
            else:
                yield np.zeros(0, np.uint64)


def _step(total: np.uint64, word: np.uint64) -> np.uint64:
    return np.uint64((int(total) * int(_BASE) + int(word)) & 0xFFFFFFFFFFFFFFFF)
