"""Compact document fingerprints whose agreement estimates shingle-set similarity.

One-permutation min-hashing: every shingle of a text is hashed once.  The hash
picks one of ``BINS`` bins and competes there for the smallest value.  Bins that no
shingle fell into are filled by optimal densification: each tries other bins in
a fixed pseudo-random order, the same for all documents, until it finds a full
one.  Only the low ``BITS`` bits of each bin are stored, as one hexadecimal digit.
Unequal bins then still agree by chance once in 16; ``likeness`` corrects for it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from auditlake.llm import wordhash as W

BINS = 512
BITS = 4
SHINGLE_WORDS = 5


def _densified(bins: np.ndarray) -> np.ndarray:
    """Fill empty bins (marked 0) of every row that has a full one."""
    row, slot = np.nonzero((bins == 0) & bins.any(axis=1, keepdims=True))
    source = bins.copy()
    turn = 0
    while len(row):
        turn += 1
        tried = W.mix(slot.astype(np.uint64) + np.uint64(turn * BINS)) % np.uint64(BINS)
        value = source[row, tried]
        found = value != 0
        bins[row[found], slot[found]] = value[found]
        row, slot = row[~found], slot[~found]
    return bins


def _fingerprints(size: int):
    def run(texts: pa.Array) -> pa.Array:
        out: list[str] = []
        for chunk in W.text_chunks([pa.record_batch({"text": texts})]):
            n = chunk.rows.num_rows
            hashes, text = W.shingles_of(W.words_of(chunk, lower=True), size)
            # Row, bin and value in one sort key: after sorting, each bin's smallest value comes first.
            rows = np.uint64(n.bit_length())
            key = np.sort((text.astype(np.uint64) << (np.uint64(64) - rows)) | (hashes >> rows))
            cell = key >> (np.uint64(64 - 9) - rows)
            first = key[W.run_starts(cell)]
            bins = np.zeros((n, BINS), np.uint64)
            at = (first >> (np.uint64(64 - 9) - rows)).astype(np.int64)
            # The value's top 32 bits below the bin do not depend on how many texts share the chunk.
            bins.ravel()[at] = ((first << (rows + np.uint64(9))) >> np.uint64(32)) | np.uint64(1 << 32)
            digits = (W.mix(_densified(bins)) >> np.uint64(64 - BITS)).astype(np.uint8)
            packed = (digits[:, ::2] << 4) | digits[:, 1::2]
            filled = bins.any(axis=1)
            out += [row.tobytes().hex() if full else "" for row, full in zip(packed, filled)]
        return pa.array(out, pa.string())
    return run


def _likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    left, right = a.fill_null("").to_pylist(), b.fill_null("").to_pylist()
    out = np.array([float(x == y) for x, y in zip(left, right)])
    both = [i for i, (x, y) in enumerate(zip(left, right)) if x and y]
    if both:
        digits = [np.frombuffer("".join(side[i] for i in both).encode(), np.uint8).reshape(len(both), -1)
                  for side in (left, right)]
        chance = 2.0 ** -BITS
        out[both] = np.clip(((digits[0] == digits[1]).mean(axis=1) - chance) / (1 - chance), 0, 1)
    return pa.array(out)


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column: ``BINS`` hexadecimal digits.

    Built from runs of ``shingle_words`` words with A-Z as a-z; a shorter text is
    one run.  Equal texts have equal fingerprints.  NULL, empty and blank texts
    have the empty fingerprint.
    """
    return F.arrow_udf(_fingerprints(shingle_words), "string")(text)


def likeness(a: Column, b: Column) -> Column:
    """Estimated similarity (0 to 1) of the shingle sets behind two fingerprints.

    Two empty fingerprints are alike (1); an empty and a filled one are not (0).
    The standard error is at most 0.024.
    """
    return F.arrow_udf(_likeness, "double")(a, b)
