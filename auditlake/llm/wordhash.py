"""Vectorized hashing of words, lines and word sequences in Arrow text columns.

Tasks see their rows as Arrow batches.  The functions here work on the raw
UTF-8 bytes of a whole chunk of texts at once, so no Python object is made
per word.  A word's 64-bit hash is a polynomial over its bytes, taken from
one running sum for the chunk; the hash of any run of words comes from a
second running sum over the word hashes in the same way.

Words are maximal runs of bytes outside ``0x20`` and ``0x09-0x0D``.  UTF-8
never uses those bytes inside a longer character, so this equals splitting
the text by code points.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed in chunks of about this many bytes; one longer text makes a chunk of its own.
#: Hashing takes about 60 times a chunk's size, and a worker process keeps much of that between tasks.
CHUNK_BYTES = 1 << 18

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE, _WORD_BASE = 0x9E3779B97F4A7C15 | 1, 0xD1342543DE82EF95


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64 and of its inverse, ``size`` of each."""
    out = []
    for b in (base, pow(base, -1, 2**64)):
        p = np.full(size, b, np.uint64)
        p[0] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    return out[0], out[1]


def powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    # Rounded up to a power of two so that a few cached arrays serve all chunks.
    return _powers(base, 1 << max(18, (size - 1).bit_length()))


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values: every input bit reaches every output bit."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal neighbours begins."""
    if not len(values):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values (a plain sort, several times faster here than ``np.unique``)."""
    values = np.sort(values)
    return values[run_starts(values)]


@dataclass
class TextChunk:
    """Some rows of a batch with the bytes of their texts, one after the other."""

    rows: pa.RecordBatch
    data: np.ndarray      # uint8
    offsets: np.ndarray   # int64, one more than rows


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its values; NULL counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset: column.offset + len(column) + 1].astype(np.int64)
    buf = column.buffers()[2]
    data = np.frombuffer(buf, np.uint8) if buf is not None and buf.size else np.zeros(0, np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def text_chunks(batches: Iterable[pa.RecordBatch], column: str = "text",
                size: int = CHUNK_BYTES) -> Iterator[TextChunk]:
    """Cut batches into runs of whole rows with about ``size`` bytes of text each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        data, offsets = text_bytes(batch.column(column))
        i = 0
        while i < batch.num_rows:
            j = int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1
            j = max(i + 1, min(j, batch.num_rows))
            yield TextChunk(batch.slice(i, j - i), data[offsets[i]: offsets[j]], offsets[i: j + 1] - offsets[i])
            i = j
    pa.default_memory_pool().release_unused()  # the worker process may go on to other tasks


@dataclass
class Words:
    """The words of a chunk in order: byte spans, hashes, and where each text's words begin."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray     # index of each text's first word; one more than texts

    @property
    def count(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.count)


class SpanHasher:
    """64-bit hashes of any byte spans of some data, after one pass over the data."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        up, self.down = powers(_BASE, n + 1)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * up[:n], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span ``data[start:end]``."""
    return SpanHasher(data)(start, end)


def words_of(chunk: TextChunk, lower: bool = False) -> Words:
    """Find and hash the words of a chunk; ``lower`` folds A-Z to a-z first."""
    data, offsets = chunk.data, chunk.offsets
    n = len(data)
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    space = SPACE[data]
    begins, ends = ~space, ~space
    begins[1:] &= space[:-1] | edge[1:n]
    ends[:-1] &= space[1:] | edge[1:n]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = span_hashes(LOWER[data] if lower else data, start, end)
    return Words(start, end, hashes, np.searchsorted(start, offsets))


def run_hashes(words: Words, begin: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    """A 64-bit hash of each run of ``length`` words that starts at word ``begin``."""
    n = len(words.hash)
    up, down = powers(_WORD_BASE, n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(words.hash * up[:n], out=sums[1:])
    return mix((sums[begin + length] - sums[begin]) * down[begin])


def window_starts(words: Words, size: int) -> np.ndarray:
    """Index of every word at which ``size`` words of one text begin."""
    at = np.arange(len(words.hash))
    left = np.repeat(words.first[1:], words.count) - at
    return at[left >= size]


def shingles_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``size``-word shingles and the text each belongs to.

    A text with fewer words, but at least one, has its whole word sequence as
    its only shingle; a text without words has none.
    """
    count = words.count
    starts = window_starts(words, size)
    short = np.flatnonzero((count > 0) & (count < size))
    begin = np.concatenate([starts, words.first[short]])
    length = np.concatenate([np.full(len(starts), size), count[short]])
    text = np.concatenate([words.text_of()[starts], short])
    return run_hashes(words, begin, length), text


def distinct_by_text(hashes: np.ndarray, text: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of each text, sorted by text; returns hashes and text indexes.

    Text index and hash share one 64-bit sort key, so that a single plain sort
    does the work.  The index takes as few bits as the chunk needs (none for
    one very long text), the hash keeps the rest.
    """
    bits = np.uint64(max(0, (n_texts - 1).bit_length()))
    if not bits:
        hashes = distinct(hashes)
        return hashes, np.zeros(len(hashes), np.int64)
    key = distinct((text.astype(np.uint64) << (np.uint64(64) - bits)) | (hashes >> bits))
    return key << bits, (key >> (np.uint64(64) - bits)).astype(np.int64)


def in_sorted(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """For each value, its index in a sorted table of distinct values, or -1."""
    if not len(table):
        return np.full(len(values), -1)
    at = np.searchsorted(table, values)
    at[at == len(table)] = 0
    return np.where(table[at] == values, at, -1)


def join_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, text: np.ndarray, n_texts: int,
               separator: int) -> pa.Array:
    """A string column that joins, for each text, the given byte spans by one separator byte.

    Spans are in order, do not overlap, and at least one byte lies between two
    spans of a text; the first such byte's place takes the separator.
    """
    joins = np.zeros(len(text), bool)
    joins[:-1] = text[1:] == text[:-1]
    data = data.copy()
    data[end[joins]] = separator
    stop = end + joins
    filled = stop > start
    edges = np.zeros(len(data) + 1, np.int8)
    edges[start[filled]] += 1
    edges[stop[filled]] -= 1
    kept = data[np.cumsum(edges[:-1], dtype=np.int8).astype(bool)]
    sizes = np.bincount(text, weights=stop - start, minlength=n_texts).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), n_texts, [None, pa.py_buffer(offsets), pa.py_buffer(kept)])


def take_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """A string column with one value per byte span."""
    sizes = end - start
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    at = np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], sizes)
    return pa.Array.from_buffers(pa.string(), len(start),
                                 [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[at])])


@dataclass
class Lines:
    """The lines of a chunk in order, with each line's key span and the text it belongs to."""

    start: np.ndarray
    end: np.ndarray
    key_start: np.ndarray
    key_end: np.ndarray
    text: np.ndarray
    number: np.ndarray    # 0-based within its text


def lines_of(chunk: TextChunk) -> Lines:
    """Split at newline bytes; a key span is the line without white space at its ends."""
    data, offsets = chunk.data, chunk.offsets
    breaks = np.flatnonzero(data == 10)
    start = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    end = np.sort(np.concatenate([breaks, offsets[1:]]))
    count = np.diff(np.searchsorted(breaks, offsets)) + 1
    text = np.repeat(np.arange(len(count)), count)
    number = np.arange(len(start)) - np.repeat(np.cumsum(count) - count, count)
    inked = np.append(np.flatnonzero(~SPACE[data]), len(data) + 1)
    low, high = np.searchsorted(inked, start), np.searchsorted(inked, end)
    filled = high > low
    key_start = np.where(filled, inked[low], start)
    key_end = np.where(filled, inked[high - 1] + 1, start)
    return Lines(start, end, key_start, key_end, text, number)
