"""Words of Arrow text columns in slices of bounded size, and CRC-32 values of their n-grams.

A word is a maximal run of word bytes, which the caller names. Long texts are cut at word
ends, so memory depends on the slice and not on the text; only a single word longer than a
slice stays whole.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tablework.llm.shingles import BLOCK_BYTES, text_blocks

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
#: 0-9, a-z and every byte of characters beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
#: All bytes but space, tab, line feed, vertical tab, form feed and carriage return.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False


@dataclass
class Words:
    """Words of one slice: bytes, start, end and row of each, and how many came before.

    The first ``seen`` words also ended the slice before this one; they are repeated so that
    n-grams may reach across.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    seen: int = 0


def spans(solid: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of true values; no run crosses an offset."""
    edge = np.zeros(len(solid) + 1, bool)
    edge[offsets] = True
    wall = np.concatenate(([False], solid, [False]))
    start = np.flatnonzero(solid & (~wall[:-2] | edge[:-1]))
    return start, np.flatnonzero(solid & (~wall[2:] | edge[1:])) + 1


def word_slices(column: pa.Array, word_bytes: np.ndarray, overlap: int = 0,
                slice_bytes: int = BLOCK_BYTES) -> Iterator[Words]:
    """Cut a text column into slices of about ``slice_bytes``, with A-Z as a-z.

    Nulls count as empty texts. Within a long text each slice begins with the last
    ``overlap`` words of the one before.
    """
    for first, data, offsets in text_blocks(column, slice_bytes):
        if len(data) <= 2 * slice_bytes:
            data = LOWER[data]
            start, end = spans(word_bytes[data], offsets)
            yield Words(data, start, end, first + np.searchsorted(offsets, start, "right") - 1)
            continue
        at, seen, stop = 0, 0, 0  # one long text
        while stop < len(data):
            stop = min(stop + slice_bytes, len(data))
            while stop < len(data) and word_bytes[LOWER[data[stop]]]:
                ahead = ~word_bytes[LOWER[data[stop:stop + slice_bytes]]]
                stop += int(ahead.argmax()) if ahead.any() else len(ahead)
            part = LOWER[data[at:stop]]
            start, end = spans(word_bytes[part], np.array([0, len(part)]))
            yield Words(part, start, end, np.full(len(start), first), seen)
            seen = min(overlap, len(start))
            at = at + int(start[-seen]) if seen else stop


def crc_step_table() -> np.ndarray:
    """What one byte does to a CRC-32 register."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> np.uint32(1)) ^ np.where(table & 1, np.uint32(0xEDB88320), np.uint32(0))
    return table


_STEP, _FLIP, _LONG = crc_step_table(), np.uint32(0xFFFFFFFF), 48


def crc32_more(crc: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Continue each CRC-32 value over data[start:end]."""
    out = crc.astype(np.uint32)
    size = end - start
    for i in np.flatnonzero(size > _LONG):
        out[i] = zlib.crc32(data[start[i]:end[i]], int(out[i]))
    live = np.flatnonzero((size > 0) & (size <= _LONG))
    register, at, left = out[live] ^ _FLIP, start[live], size[live]
    while len(live):
        register = _STEP[(register ^ data[at]) & np.uint32(255)] ^ (register >> np.uint32(8))
        done = left == 1
        out[live[done]] = register[done] ^ _FLIP
        go = ~done
        live, register, at, left = live[go], register[go], at[go] + 1, left[go] - 1
    return out


def gram_crcs(words: Words, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, CRC-32) of every run of 1 to ``longest`` words joined by one space.

    Runs that lie wholly in the repeated words of a slice were given with the slice before.
    """
    space = np.frombuffer(b" ", np.uint8)
    first = np.arange(len(words.start))
    crc = np.zeros(len(first), np.uint32)
    for more in range(longest):
        last = first + more
        inside = last < len(words.start)
        first, last, crc = first[inside], last[inside], crc[inside]
        inside = words.row[first] == words.row[last]
        first, last, crc = first[inside], last[inside], crc[inside]
        if more:
            none = np.zeros(len(crc), np.int64)
            crc = crc32_more(crc, space, none, none + 1)
        crc = crc32_more(crc, words.data, words.start[last], words.end[last])
        fresh = last >= words.seen
        yield words.row[first[fresh]], crc[fresh]
