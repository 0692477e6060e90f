"""Removal of lines that many documents share.

Most lines of a corpus occur once, and shuffling them only to learn that is
the main cost of exact line counting.  So a first pass over the texts fills two
Bloom filters, one for bits seen at least once and one for bits seen at least
twice (in different documents).  A line whose bits are not all in the second
filter is certainly unique and never leaves its task.  Only the rest, the
suspected repeats, are shuffled, counted exactly by their text, and given a
first occurrence.

The filters have a fixed size, ``FILTER_BITS``.  On a corpus with far more
distinct lines than that, more lines are suspected and shuffled, but the result
stays exact; raise the size to keep the shuffle small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.llm import tables
from auditlake.llm import wordhash as W

#: Bits in each filter (8 MB); about 10 bits for each distinct line keep false suspicions near 2 %.
FILTER_BITS = 1 << 26
PROBES = 3
SEGMENTS = 64

_SEEN = "segment int, once binary, twice binary"


def _probes(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Bit positions of each hash, one row per probe."""
    step = W.mix(hashes) | np.uint64(1)
    return np.stack([(hashes + np.uint64(i) * step) % np.uint64(bits) for i in range(PROBES)])


def _line_hashes(chunk: W.TextChunk, lines: W.Lines) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the lines that have a key, and the keys' hashes."""
    keyed = np.flatnonzero(lines.key_end > lines.key_start)
    return keyed, W.span_hashes(W.LOWER[chunk.data], lines.key_start[keyed], lines.key_end[keyed])


def _seen_bits(bits: int):
    per_segment = bits // SEGMENTS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for chunk in W.text_chunks([batch]):
                lines = W.lines_of(chunk)
                keyed, hashes = _line_hashes(chunk, lines)
                # A line repeated inside one document is not a repeat across documents.
                found.append(hashes[_first_in_text(hashes, lines.text[keyed])])
            if not found:
                continue
            at = np.sort(_probes(np.concatenate(found), bits).ravel())
            runs = W.run_starts(at)
            again = np.diff(np.append(runs, len(at))) > 1
            once, twice = at[runs[~again]], at[runs[again]]
            edges = np.arange(SEGMENTS + 1, dtype=np.uint64) * np.uint64(per_segment)
            a, b = np.searchsorted(once, edges), np.searchsorted(twice, edges)
            yield pa.record_batch({
                "segment": pa.array(range(SEGMENTS), pa.int32()),
                "once": [(once[a[s]:a[s + 1]] - edges[s]).astype(np.uint32).tobytes() for s in range(SEGMENTS)],
                "twice": [(twice[b[s]:b[s + 1]] - edges[s]).astype(np.uint32).tobytes() for s in range(SEGMENTS)]})
    return run


def _first_in_text(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Whether each line is the first of its text with that hash (lines come in order)."""
    order = np.lexsort((np.arange(len(hashes)), hashes, text))
    h, t = hashes[order], text[order]
    first = np.ones(len(order), bool)
    first[1:] = (h[1:] != h[:-1]) | (t[1:] != t[:-1])
    out = np.zeros(len(order), bool)
    out[order[first]] = True
    return out


def _merged_segment(per_segment: int):
    def run(table: pa.Table) -> pa.Table:
        once, twice = np.zeros(per_segment, bool), np.zeros(per_segment, bool)
        for a, b in zip(table["once"].to_pylist(), table["twice"].to_pylist()):
            new = np.frombuffer(a, np.uint32)
            twice[new[once[new]]] = True
            once[new] = True
            both = np.frombuffer(b, np.uint32)
            once[both] = twice[both] = True
        return pa.table({"segment": table["segment"].slice(0, 1), "bits": pa.array([np.packbits(twice).tobytes()])})
    return run


def twice_seen_filter(docs: DataFrame, bits: int = FILTER_BITS) -> np.ndarray:
    """The packed second filter of all line keys; its size depends on ``bits`` alone."""
    seen = docs.select("text").mapInArrow(_seen_bits(bits), _SEEN)
    merged = seen.groupBy("segment").applyInArrow(_merged_segment(bits // SEGMENTS), "segment int, bits binary")
    out = np.zeros((SEGMENTS, bits // SEGMENTS // 8), np.uint8)
    for row in merged.collect():  # SEGMENTS rows of fixed size
        out[row["segment"]] = np.frombuffer(row["bits"], np.uint8)
    return out.ravel()


_SUSPECT = "doc_id bigint, line int, first int, key string"


def _suspects(shared, bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = shared.value
        for chunk in W.text_chunks(batches):
            lines = W.lines_of(chunk)
            keyed, hashes = _line_hashes(chunk, lines)
            at = _probes(hashes, bits)
            hit = ((seen[at >> np.uint64(3)] >> (np.uint8(7) - (at & np.uint64(7)).astype(np.uint8))) & 1).all(axis=0)
            keyed, hashes = keyed[hit], hashes[hit]
            text = lines.text[keyed]
            yield pa.record_batch({
                "doc_id": chunk.rows.column("doc_id").take(pa.array(text)),
                "line": pa.array(lines.number[keyed], pa.int32()),
                "first": pa.array(_first_in_text(hashes, text), pa.int32()),
                "key": W.take_spans(W.LOWER[chunk.data], lines.key_start[keyed], lines.key_end[keyed])})
    return run


def _without_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    out = []
    batch = pa.record_batch({"text": texts, "dropped": dropped})
    for chunk in W.text_chunks([batch]):
        lines = W.lines_of(chunk)
        n = chunk.rows.num_rows
        count = np.bincount(lines.text, minlength=n)
        column = chunk.rows.column("dropped")
        sizes = np.diff(np.frombuffer(column.buffers()[1], np.int32)[column.offset: column.offset + n + 1])
        gone = np.repeat(np.cumsum(count) - count, sizes) + column.flatten().to_numpy(zero_copy_only=False)
        kept = np.ones(len(lines.text), bool)
        kept[gone.astype(np.int64)] = False
        text = lines.text[kept]
        out.append(pa.StructArray.from_arrays(
            [W.join_spans(chunk.data, lines.start[kept], lines.end[kept], text, n, 10),
             pa.array(count, pa.int64()), pa.array(count - np.bincount(text, minlength=n), pa.int64())],
            ["text", "n_lines", "n_dropped"]))
    return pa.concat_arrays(out)


def drop_shared_lines(docs: DataFrame, min_docs: int = 10, keep_first: bool = False,
                      filter_bits: int = FILTER_BITS) -> DataFrame:
    """Documents without the lines found in at least ``min_docs`` (2 or more) of them.

    Lines are compared without white space at their ends and with A-Z as a-z.
    Blank lines always stay.  Every occurrence of a shared line goes, also
    repeats inside one document; with ``keep_first`` the first occurrence (by
    ``doc_id``, then line) stays.  The remaining lines keep their order and form.

    Returns the columns of ``docs`` with ``text`` replaced, plus ``n_lines``
    (before) and ``n_dropped``, which replace columns of those names.  A NULL
    or empty text is one blank line and comes back empty.  ``doc_id`` is
    expected to be unique; rows without an id count as documents but keep
    their lines.
    """
    if min_docs < 2:
        raise ValueError("min_docs must be at least 2: the filters only find lines that repeat")
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(twice_seen_filter(docs, filter_bits))
    suspects = tables.stored(docs.select("doc_id", "text").mapInArrow(_suspects(shared, filter_bits), _SUSPECT),
                             "line-suspects")
    confirmed = (suspects.groupBy("key")
                 .agg(F.sum("first").alias("n_docs"), F.min(F.struct("doc_id", "line")).alias("origin"))
                 .where(F.col("n_docs") >= min_docs))
    doomed = suspects.join(confirmed, "key").where("doc_id IS NOT NULL")
    if keep_first:
        doomed = doomed.where("doc_id != origin.doc_id OR line != origin.line")
    doomed = doomed.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("line").alias("_dropped"))
    joined = docs.join(doomed, docs["doc_id"] == doomed["_doc"], "left")
    without = F.arrow_udf(_without_lines, "text string, n_lines bigint, n_dropped bigint")
    kept = joined.withColumn("_kept", without(docs["text"], F.coalesce("_dropped", F.array().cast("array<int>"))))
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return kept.select(*[F.col("_kept.text").alias("text") if c == "text" else docs[c] for c in names],
                       "_kept.n_lines", "_kept.n_dropped")


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many stand in ten or more documents, and a digest of the rest."""
    kept = drop_shared_lines(tables.load(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
