"""Words of a whole Arrow text column as numpy arrays.

A word is a maximal run of bytes other than space and the controls 9 to 13. Words are
found, counted and hashed over all rows of a block at once, so the work per byte is a few
array operations and no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Bytes of text handled at once; one longer text forms a block of its own.
BLOCK_BYTES = 1 << 19

SPACES = "\t\n\v\f\r "
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = bytes.maketrans(CAPITALS.encode(), CAPITALS.lower().encode())

_BASE = 0x9E3779B97F4A7C13
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}
#: Words hashed together, and powers of the hash base kept for later blocks, so that a worker stays small.
HASHED_WORDS, KEPT_POWERS = 1 << 16, 1 << 20


def _power(kind: str, count: int) -> np.ndarray:
    """Powers of the hash base ("up") or of its inverse modulo 2**64 ("down")."""
    if len(_powers[kind]) >= count:
        return _powers[kind][:count]
    size = 1 << (count - 1).bit_length() if count <= KEPT_POWERS else count
    factor = np.full(size, _BASE if kind == "up" else pow(_BASE, -1, 2**64), np.uint64)
    factor[0] = 1
    found = np.cumprod(factor, dtype=np.uint64)
    if size <= KEPT_POWERS:
        _powers[kind] = found
    return found[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that each bit of the result depends on all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def is_one_of(data: np.ndarray, characters: bytes) -> np.ndarray:
    """Flag the bytes that are one of these."""
    table = bytes(byte in characters for byte in range(256))
    return np.frombuffer(data.tobytes().translate(table), bool)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span ``values[start:end]``, equal for equal content."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.multiply(values.astype(np.uint64) + np.uint64(1), _power("up", len(values)), out=total[1:])
    np.cumsum(total, out=total)
    return mix((total[ends] - total[starts]) * _power("down", len(values) + 1)[starts])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``span_hashes`` of spans that follow each other, some at a time."""
    found = np.empty(len(starts), np.uint64)
    for first in range(0, len(starts), HASHED_WORDS):
        part = slice(first, first + HASHED_WORDS)
        begin, end = starts[first], ends[part][-1]
        found[part] = span_hashes(data[begin:end], starts[part] - begin, ends[part] - begin)
    return found


@dataclass
class TextBlock:
    """Texts of consecutive rows: their bytes, and where each row begins and ends.

    ``starts``/``ends`` bound the words in bytes, ``first`` has the index of each row's
    first word (one entry more than rows). Null texts have no bytes.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    @property
    def counts(self) -> np.ndarray:
        """Words of each row."""
        return np.diff(self.first)

    @property
    def word_rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(self.rows), self.counts)

    def hashes(self, fold: bool = False) -> np.ndarray:
        """A 64-bit hash of each word; ``fold`` takes A to Z as a to z."""
        return word_hashes(lower_case(self.data) if fold else self.data, self.starts, self.ends)

    def count(self, characters: bytes) -> np.ndarray:
        """How many bytes of each row are one of these."""
        return np.diff(np.searchsorted(np.flatnonzero(is_one_of(self.data, characters)), self.offsets))

    @property
    def word_characters(self) -> np.ndarray:
        """Code points in the words of each row."""
        sizes = np.zeros(len(self.starts) + 1, np.int64)
        np.cumsum(self.ends - self.starts, out=sizes[1:])
        return np.diff(sizes[self.first]) - self.count(bytes(range(0x80, 0xC0)))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string column and the offset of each row in them."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, bounds, data = column.buffers()
    offsets = np.frombuffer(bounds, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def lower_case(data: np.ndarray) -> np.ndarray:
    """The bytes with A to Z as a to z."""
    return np.frombuffer(data.tobytes().translate(_LOWER), np.uint8)


def split_words(column: pa.Array, between: bytes = SPACES.encode()) -> TextBlock:
    """Find the words of every row, with these bytes between them; a word never runs over the end of a row."""
    data, offsets = text_bytes(column)
    inside = ~is_one_of(data, between)
    begins, closes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    filled = offsets[:-1][np.diff(offsets) > 0]
    begins[filled] = inside[filled]
    last = offsets[1:][np.diff(offsets) > 0] - 1
    closes[last] = inside[last]
    starts = np.flatnonzero(begins)
    return TextBlock(data, offsets, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets))


def ngram_hashes(block: TextBlock, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start (a word index) and hash of each run of ``size`` words within one row."""
    count = max(0, len(hashes) - size + 1)
    starts = np.flatnonzero(np.repeat(block.first[1:], block.counts)[:count] - np.arange(count) >= size)
    if size <= 6:
        total = np.zeros(len(starts), np.uint64)
        for place in range(size):
            total = total * np.uint64(_BASE) + hashes[starts + place]
        return starts, mix(total)
    return starts, span_hashes(hashes, starts, starts + size)


def repeats_in_rows(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Items whose row holds an equal one: all but one of each such group, and the whole groups."""
    keys = hashes ^ mix(rows.astype(np.uint64) + np.uint64(1))
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    items = np.flatnonzero(np.isin(keys, twice)) if len(twice) else np.zeros(0, np.int64)
    # Keys only narrow the search, as different rows can share one; row and hash decide.
    items = items[np.lexsort((hashes[items], rows[items]))]
    same = (rows[items][1:] == rows[items][:-1]) & (hashes[items][1:] == hashes[items][:-1])
    grouped = np.append(False, same)[:len(items)] | np.append(same, False)[:len(items)]
    return items[1:][same], items[grouped]


def pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column with the bytes of ``values[bounds[i]:bounds[i + 1]]`` in row i."""
    values = np.ascontiguousarray(values)
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [
        None, pa.py_buffer((np.asarray(bounds, np.int64) * values.itemsize).tobytes()), pa.py_buffer(values.tobytes())
    ]).cast(pa.binary())


def unpack(column: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    """All values of a column made by ``pack``, one row after another."""
    return np.frombuffer(b"".join(value for value in column.to_pylist()), kind)


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``size`` bytes of text, or one row."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        texts = batch.column(column).cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        begin = 0
        while begin < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[begin] + size, side="right")) - 1
            end = min(max(end, begin + 1), batch.num_rows)
            yield batch.slice(begin, end - begin)
            begin = end


def map_blocks(docs: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str,
               column: str = "text", size: int = BLOCK_BYTES, after: Callable[[], None] | None = None) -> DataFrame:
    """Apply ``work`` to every block of rows; it returns a batch of ``schema``, or None.

    Python workers live on after a task, so memory that is no longer used goes back when one ends;
    ``after`` can free more.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, column, size):
            made = work(block)
            if made is not None and made.num_rows:
                yield made
            del made
        if after:
            after()
        pa.default_memory_pool().release_unused()

    return docs.mapInArrow(run, schema)
