"""Vectorised word splitting and hashing over Arrow text columns.

Texts arrive as UTF-8 buffers, so words are found and hashed for a whole block of documents
with a few numpy operations and no Python object per word. A word code is a 64-bit polynomial
hash of the word's bytes; a window code hashes consecutive word codes. Separators are ASCII, so
working on bytes is exact for UTF-8.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

U64 = np.uint64
BLOCK_BYTES = 1 << 20
#: An odd multiplier, whose powers are invertible modulo 2**64.
_BASE = 0x9E3779B97F4A7C15

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
#: Every ASCII byte but digits and letters.
NOT_ALPHANUMERIC = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(codes: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit codes so that every output bit depends on every input bit."""
    x = codes + U64((0x632BE59BD9B4E019 * (2 * seed + 1)) % 2**64)
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


_BYTE_CODE = mix(np.arange(256, dtype=U64), 7)
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse, kept between calls up to a block."""
    if len(_powers.get("up", ())) < n:
        size = max(n, BLOCK_BYTES + 1)
        out = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            table = np.full(size, U64(base), dtype=U64)
            table[0] = 1
            out.append(np.multiply.accumulate(table))
        if size > 2 * BLOCK_BYTES:
            return out[0], out[1]
        _powers["up"], _powers["down"] = out
    return _powers["up"], _powers["down"]


@dataclass
class Words:
    """The words of a block of documents, in text order.

    ``first`` and ``last`` are byte offsets into ``data`` (``last`` exclusive), ``row`` is the
    document's index in the block and ``bounds[i]:bounds[i + 1]`` are the words of document i.
    """

    data: np.ndarray
    offsets: np.ndarray
    first: np.ndarray
    last: np.ndarray
    row: np.ndarray
    bounds: np.ndarray
    code: np.ndarray
    #: Running sums of weighted byte codes, from which codes of parts of words are taken.
    total: np.ndarray | None = None

    @property
    def n_docs(self) -> int:
        return len(self.offsets) - 1

    def count(self) -> np.ndarray:
        return np.diff(self.bounds)

    def prefix(self, size: int) -> np.ndarray:
        """Codes of the words' first `size` bytes; 0 for words that are no longer than that."""
        long = self.last - self.first > size
        end = np.where(long, self.first + size, self.first)
        code = mix((self.total[end] - self.total[self.first]) * _power_tables(len(self.total))[1][self.first], size)
        return np.where(long, code, U64(0))

    def windows(self, size: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Start indices and codes of all windows of `size` words inside one document."""
        n = len(self.code)
        if n < size:
            return np.empty(0, np.int64), np.empty(0, U64)
        start = np.flatnonzero(self.row[size - 1 :] == self.row[: n - size + 1])
        return start, span_codes(self.code, start, start + size, seed)


def span_codes(code: np.ndarray, start: np.ndarray, end: np.ndarray, seed: int = 0) -> np.ndarray:
    """A code for each run ``start:end`` of items, dependent on their order."""
    up, down = _power_tables(len(code) + 1)
    total = np.zeros(len(code) + 1, U64)
    np.cumsum((mix(code, seed) if seed else code) * up[: len(code)], out=total[1:])
    return mix((total[end] - total[start]) * down[start] + (end - start).astype(U64), seed)


def split(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE, lower: bool = False) -> Words:
    """Split a block of documents at the given separator bytes and hash the words."""
    n = len(data)
    inside = np.ones(n + 2, bool)
    inside[0] = inside[-1] = False
    inside[1:-1] = ~separators[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    word = inside[1:-1]
    first = np.flatnonzero(word & (edge[:-1] | ~inside[:-2]))
    last = np.flatnonzero(word & (edge[1:] | ~inside[2:])) + 1
    bounds = np.searchsorted(first, offsets)
    row = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(bounds))
    table = _BYTE_CODE[_LOWER] if lower else _BYTE_CODE
    up, down = _power_tables(n + 1)
    total = np.zeros(n + 1, U64)
    np.cumsum(table[data] * up[:n], out=total[1:])
    code = mix((total[last] - total[first]) * down[first])
    return Words(data, offsets, first, last, row, bounds, code, total)


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of runs of about `block_bytes`; null texts are empty.

    A text longer than a block gets a block of its own, so whole texts are always seen.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.empty(0, np.uint8)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + block_bytes, "right")) - 1)
        yield at, end, data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
        at = end


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[data]


def per_document(count: np.ndarray | None, row: np.ndarray, n_docs: int) -> np.ndarray:
    """Sums of `count` (or numbers of rows) for each document of a block."""
    return np.bincount(row, weights=count, minlength=n_docs).astype(np.int64)


def in_batches(block: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], pa.RecordBatch | None], text: str = "text"):
    """A `mapInArrow` function that calls `block(rows, bytes, offsets)` on runs of documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, end, data, offsets in text_blocks(batch.column(text)):
                out = block(batch.slice(at, end - at), data, offsets)
                if out is not None and out.num_rows:
                    yield out

    return run
