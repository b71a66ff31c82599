"""Words, lines and shingles of whole Arrow batches as numpy arrays.

Texts are handled as one flat UTF-8 byte array with document offsets. Words are
runs of bytes outside space and 0x09-0x0D, and are named by 64-bit hashes, so no
step loops over words in Python.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: A block holds at most this many bytes of text (or one longer document) and this many documents.
BLOCK_BYTES = 1 << 18
BLOCK_DOCS = 1 << 14

#: Odd, hence invertible modulo 2^64.
MULTIPLIER = 0x9E3779B97F4A7C15


def flat_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and the offsets of its texts (one more than texts). Nulls are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in blocks of bounded bytes, which bounds the memory of what is derived from them."""
    for batch in batches:
        offsets = flat_text(batch.column(column))[1]
        start = 0
        while start < len(batch):
            end = int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1
            end = min(max(end, start + 1), start + BLOCK_DOCS, len(batch))
            yield batch.slice(start, end - start)
            start = end


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 output bits, one to one."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@lru_cache(maxsize=1)
def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    tables = []
    for base in (MULTIPLIER, pow(MULTIPLIER, -1, 1 << 64)):
        table = np.full(size, base, np.uint64)
        table[0] = 1
        tables.append(np.multiply.accumulate(table))
    return tables[0], tables[1]


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each span ``values[start:end]``; equal spans have equal hashes wherever they lie."""
    power, inverse = _power_table(1 << max(18, int(len(values)).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * power[: len(values)], out=sums[1:])
    return mix((sums[end] - sums[start]) * inverse[start])


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z to a-z; all other bytes stay."""
    return np.where((data >= 65) & (data <= 90), data | 32, data)


class Words(NamedTuple):
    start: np.ndarray  #: first byte of each word
    end: np.ndarray  #: one past its last byte
    first: np.ndarray  #: for each document its first word, then the number of all words

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def docs(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """The words of each document; a document's edge also ends a word."""
    solid = (data != 32) & ((data < 9) | (data > 13))
    begins, closes = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    closes[:-1] &= ~solid[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = solid[edges]
    closes[edges - 1] = solid[edges - 1]
    start = np.flatnonzero(begins)
    return Words(start, np.flatnonzero(closes) + 1, np.searchsorted(start, offsets))


def window_starts(first: np.ndarray, width: int) -> np.ndarray:
    """Positions where ``width`` consecutive items lie within one document."""
    total = int(first[-1])
    room = np.repeat(first[1:], np.diff(first)) - np.arange(total)
    return np.flatnonzero(room >= width)
