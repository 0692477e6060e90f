"""Stretches of text that repeat themselves back to back, such as a sentence said five times in a row.

A run is a stretch of words with a period: every word equals the one ``period``
words later.  Runs are found in an enhanced suffix array of the words:

* The suffixes of all texts of a chunk are sorted by prefix doubling, and the
  words that neighbours in that order share give the LCP table.
* Each LCP entry splits an interval of suffixes with a common prefix of that depth in
  two.  For every suffix ``i`` of the smaller part, the inverse suffix array tells
  whether ``i + depth`` or ``i - depth`` is in the other part.  If so, a square (a
  word sequence said twice) begins there that does not go on after its end.
* Each run ends with exactly one such square of its period.  Rotating the square
  to the left as far as the words allow gives the run's beginning.

Words are sorted only where that can matter.  Both halves of a run of ``n`` words share
``n / 2`` words, so each word of it lies in a window of half the least length that occurs
twice in its text.  All other words are left out first; no run can touch them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.llm import wordhash as W

#: Shorter stretches are no runs.
LEAST_WORDS = 12

_RESULT = "doc_id bigint, n_words bigint, runs array<struct<start:bigint, length:bigint, period:bigint>>, collapsed string"


def _in_repeated_windows(words: W.Words, size: int) -> np.ndarray:
    """Whether each word lies in a window of ``size`` words that occurs twice in its text."""
    starts = W.window_starts(words, size)
    text = words.text_of()[starts].astype(np.uint64)
    hashes = W.mix(W.run_hashes(words, starts, size) ^ W.mix(text))
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    edges = np.zeros(len(words.hash) + size + 1, np.int32)
    for side in (order[1:][same], order[:-1][same]):
        twice = np.zeros(len(starts), bool)
        twice[side] = True
        edges[starts[twice]] += 1
        edges[starts[twice] + size] -= 1
    return np.cumsum(edges[:len(words.hash)]) > 0


def _suffix_order(letters: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array, and the rank of every suffix by its first 1, 2, 4, ... letters.

    Suffixes that agree so far share a rank.  In the last table no two do: it is the
    inverse suffix array.  Each table has one more entry, for the empty suffix.
    """
    n = len(letters)
    order = np.argsort(letters)
    runs = W.run_starts(letters[order])
    rank = np.full(n + 1, -1, np.int32)
    rank[order] = np.repeat(runs, np.diff(np.append(runs, n)))
    tables, slots, step = [rank], np.arange(n), 1
    while True:
        # Only suffixes that still share their rank are sorted on, each group in its own slots.
        key = rank[order[slots]]
        tied = np.zeros(len(slots), bool)
        tied[1:] = key[1:] == key[:-1]
        tied[:-1] |= tied[1:]
        slots = slots[tied]
        if not len(slots):
            return order, tables
        at = order[slots]
        key = (rank[at].astype(np.int64) << 32) | (rank[at + step] + 1)
        by_key = np.argsort(key)
        order[slots] = at[by_key]
        runs = W.run_starts(key[by_key])
        rank = rank.copy()
        rank[order[slots]] = np.repeat(slots[runs], np.diff(np.append(runs, len(slots))))
        tables.append(rank)
        step *= 2


def _common_prefix(a: np.ndarray, b: np.ndarray, tables: list[np.ndarray]) -> np.ndarray:
    """How many letters two suffixes share, for each pair."""
    shared = np.zeros(len(a), np.int64)
    for level in reversed(range(len(tables))):
        shared[tables[level][a + shared] == tables[level][b + shared]] += 1 << level
    return shared


def _interval_parts(lcp: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The LCP interval around each entry of ``at``: its first suffix, and the first one after it.

    To the left the interval takes in entries of the same depth, to the right it ends
    at them, so that entries of one depth pair each two of their parts once.
    """
    mins, depth = [lcp], lcp[at]
    while (mins[-1] > 0).any():
        size = 1 << (len(mins) - 1)
        wider = np.zeros_like(lcp)
        wider[:-size] = np.minimum(mins[-1][:-size], mins[-1][size:])
        mins.append(wider)
    first, after = at.copy(), at + 1
    for level in reversed(range(len(mins))):
        size = 1 << level
        after[mins[level][after] > depth] += size
        further = np.maximum(first - size, 0)
        first = np.where(mins[level][further] >= depth, further, first)
    # ``first`` is now the last entry that still belongs to the interval; its left side does, too.
    return first - 1, after


def _squares(order: np.ndarray, tables: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Beginning and period of every square that does not go on after its end."""
    n, rank = len(order), tables[-1]
    lcp = np.zeros(n + 1, np.int64)
    close = np.flatnonzero(tables[0][order[1:]] == tables[0][order[:-1]]) + 1
    lcp[close] = _common_prefix(order[close - 1], order[close], tables)
    low, high = _interval_parts(lcp, close)
    left_smaller = close - low <= high - close
    begin, size = np.where(left_smaller, low, close), np.minimum(close - low, high - close)
    entry = np.repeat(np.arange(len(close)), size)
    suffix = order[np.arange(len(entry)) + np.repeat(begin - (np.cumsum(size) - size), size)]
    depth = lcp[close][entry]
    other_low, other_high = np.where(left_smaller, close, low)[entry], np.where(left_smaller, high, close)[entry]
    found = []
    for partner, start in ((suffix + depth, suffix), (suffix - depth, suffix - depth)):
        place = rank[np.clip(partner, 0, n)]
        hit = (partner >= 0) & (place >= other_low) & (place < other_high)
        found.append((start[hit], depth[hit]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def find_runs(letters: np.ndarray, least: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of all runs of at least ``least`` letters and two periods."""
    order, tables = _suffix_order(letters)
    start, period = _squares(order, tables)
    end = start + 2 * period
    for level in reversed(range(len(tables))):
        back = start - (1 << level)
        same = tables[level][np.maximum(back, 0)] == tables[level][np.maximum(back, 0) + period]
        start = np.where((back >= 0) & same, back, start)
    long = end - start >= least
    start, end, period = start[long], end[long], period[long]
    # The same stretch is also found with multiples of its period.
    by_place = np.lexsort((period, end, start))
    start, end, period = start[by_place], end[by_place], period[by_place]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[new], end[new], period[new]
    by_start = np.lexsort((period, start))
    return start[by_start], (end - start)[by_start], period[by_start]


def _runs_of(words: W.Words, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs in a chunk's texts, with starts counted from the chunk's first word."""
    nearby = _in_repeated_windows(words, (least + 1) // 2)
    if not nearby.any():
        return (np.zeros(0, np.int64),) * 3
    # The word after each stretch stays as a letter of its own, which parts the stretch from the next one.
    parting = np.zeros(len(nearby), bool)
    parting[1:] = nearby[:-1] & ~nearby[1:]
    at = np.flatnonzero(nearby | parting)
    text = words.text_of()[at].astype(np.uint64)
    letters = np.where(parting[at], at.astype(np.uint64), words.hash[at] ^ W.mix(text + np.uint64(1)))
    start, length, period = find_runs(W.mix(letters), least)
    return at[start], length, period


def _find(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in W.text_chunks(batches):
            n, words = chunk.rows.num_rows, W.words_of(chunk)
            start, length, period = _runs_of(words, least)
            edges = np.zeros(len(words.hash) + 1, np.int64)
            np.add.at(edges, start + period, 1)
            np.add.at(edges, start + length, -1)
            kept = np.flatnonzero(np.cumsum(edges[:-1]) == 0)
            text = words.text_of()
            run_text = text[start]
            runs = pa.StructArray.from_arrays([start - words.first[run_text], length, period],
                                              ["start", "length", "period"])
            yield pa.record_batch({
                "doc_id": chunk.rows.column("doc_id"), "n_words": words.count,
                "runs": pa.ListArray.from_arrays(np.searchsorted(run_text, np.arange(n + 1)).astype(np.int32), runs),
                "collapsed": W.join_spans(chunk.data, words.start[kept], words.end[kept], text[kept], n, 0x20)})
    return run


def periodic_runs(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """All runs of each text, and the text with every run cut down to its first period.

    Takes ``doc_id`` and ``text`` and ignores other columns.  Returns one row per row of
    ``docs``: ``doc_id``, ``n_words``, ``runs`` (``start`` counts words from 0; ordered by
    start, then period) and ``collapsed`` (the remaining words, joined by one space).

    A run has at least ``least_words`` words and two periods, and can't be made longer on
    either side.  Words are compared as they are.  NULL, empty and blank texts have no words
    and no runs.  Rows are independent: repeated ids and texts give repeated results.  A text
    is always searched whole, in memory that grows with its length.
    """
    return docs.select("doc_id", "text").mapInArrow(_find(least_words), _RESULT)


def run_report(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Per document: how many runs it has, the longest one, and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("back"), (-r["period"]).alias("minus_period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    found = periodic_runs(docs, least_words).withColumn("longest", longest)
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("longest.back")).alias("start"), F.col("longest.length"), (-F.col("longest.minus_period")).alias("period"),
        F.floor(F.expr("1000 * longest.length / -longest.minus_period")).alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
