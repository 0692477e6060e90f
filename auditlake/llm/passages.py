"""Removal of passages that repeat an earlier document, word for word.

A window is ``WINDOW`` consecutive words.  A word goes when some window that
covers it also starts in a document with a smaller id.  Windows are judged on
the input, so the result does not depend on the order of removal.

Hashing and shuffling every window of a corpus would move several times its
size.  Instead, only *anchors* are compared first: runs of ``ANCHOR`` words
that start at a position whose remainder modulo ``PERIOD`` is in ``COVER``.
``COVER`` is a difference cover: every difference modulo the period occurs
between two of its members.  So whatever the offset between two equal windows,
some anchor inside them is aligned in both.  Windows around anchors that two
documents share are then compared in full.  A false match of the short anchor
keys only adds work, never a removal.

Documents are dealt into groups by a hash of their id.  A group reports each
distinct key once, whatever the number of its copies, so one passage in a
third of all documents costs one entry per group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.llm import tables
from auditlake.llm import wordhash as W

WINDOW = 13
PERIOD, COVER = 7, (1, 2, 4)
ANCHOR = WINDOW - PERIOD + 1

_BLOB = "bucket int, grp int, keys binary, shared binary, docs binary"
_REPLY = "grp int, keys binary, docs binary"


def _group_texts(table: pa.Table) -> Iterator[tuple[W.TextChunk, W.Words, np.ndarray]]:
    for chunk in W.text_chunks(table.to_batches()):
        yield chunk, W.words_of(chunk), chunk.rows.column("doc_id").to_numpy()


def _anchors(words: W.Words) -> tuple[np.ndarray, np.ndarray]:
    """Word index and key of every anchor of a chunk."""
    at = W.window_starts(words, ANCHOR)
    place = (at - np.repeat(words.first[:-1], words.count)[at]) % PERIOD
    at = at[np.isin(place, COVER)]
    return at, W.run_hashes(words, at, ANCHOR)


def _least_by_key(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, the smallest document of each, and whether it has several."""
    order = np.argsort(keys)
    keys, docs = keys[order], docs[order]
    runs = W.run_starts(keys)
    if not len(runs):
        return keys, docs, np.zeros(0, bool)
    least = np.minimum.reduceat(docs, runs)
    return keys[runs], least, np.maximum.reduceat(docs, runs) != least


def _rows(schema: str, columns: dict[str, list]) -> pa.Table:
    kinds = {"int": pa.int32(), "binary": pa.binary()}
    fields = [part.split() for part in schema.split(", ")]
    return pa.table({name: pa.array(columns[name], kinds[kind]) for name, kind in fields})


def _by_bucket(buckets: int, group: int, keys: np.ndarray, shared: np.ndarray,
               docs: np.ndarray | None) -> pa.Table:
    """Cut sorted keys into one row per bucket, a bucket being a range of keys."""
    bucket = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    edges = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))
    out: dict[str, list] = {"bucket": [], "grp": [], "keys": [], "shared": [], "docs": []}
    for b in np.flatnonzero(np.diff(edges)):
        part = slice(edges[b], edges[b + 1])
        out["bucket"].append(int(b))
        out["grp"].append(group)
        # Anchor keys travel as 32 bits below those that the bucket already fixes.
        out["keys"].append((keys[part] if docs is not None else _short(keys[part], buckets)).tobytes())
        out["shared"].append(np.packbits(shared[part]).tobytes())
        out["docs"].append(None if docs is None else docs[part].tobytes())
    return _rows(_BLOB, out)


def _short(keys: np.ndarray, buckets: int) -> np.ndarray:
    # The position inside the bucket's key range, as a 32-bit fraction.
    return ((keys >> np.uint64(8)) * np.uint64(buckets) >> np.uint64(24)).astype(np.uint32)


def _anchor_blobs(buckets: int):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        found_keys, found_docs = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for _, words, docs in _group_texts(table):
            at, keys = _anchors(words)
            found_keys.append(keys)
            found_docs.append(docs[words.text_of()[at]])
        keys, _, shared = _least_by_key(np.concatenate(found_keys), np.concatenate(found_docs))
        return _by_bucket(buckets, key[0].as_py(), keys, shared, None)
    return run


def _unpack(table: pa.Table, kind: type) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All keys of a bucket, the row each came in, and its flag."""
    keys = [np.frombuffer(x, kind) for x in table["keys"].to_pylist()]
    flags = [np.unpackbits(np.frombuffer(x, np.uint8), count=len(k)).astype(bool)
             for x, k in zip(table["shared"].to_pylist(), keys)]
    row = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
    return np.concatenate(keys), row, np.concatenate(flags)


def _shared_anchors(key: tuple, table: pa.Table) -> pa.Table:
    """Tell each group which of its anchor keys occur in two documents anywhere."""
    keys, row, shared = _unpack(table, np.uint32)
    order = np.argsort(keys, kind="stable")
    keys, row, shared = keys[order], row[order], shared[order]
    runs = W.run_starts(keys)
    size = np.diff(np.append(runs, len(keys)))
    hit = np.repeat((size > 1) | np.logical_or.reduceat(shared, runs), size)
    return _reply(table, keys[hit], row[hit], None, key[0].as_py())


def _reply(table: pa.Table, keys: np.ndarray, row: np.ndarray, docs: np.ndarray | None, bucket: int) -> pa.Table:
    groups = table["grp"].to_numpy()
    order = np.argsort(row, kind="stable")
    keys, row = keys[order], row[order]
    runs = np.append(W.run_starts(row), len(row))
    out: dict[str, list] = {"grp": [], "keys": [], "docs": []}
    for a, b in zip(runs[:-1], runs[1:]):
        out["grp"].append(int(groups[row[a]]))
        out["keys"].append(keys[a:b].tobytes())
        # Short keys mean something only with their bucket; full keys come with the earliest document.
        out["docs"].append(np.int64(bucket).tobytes() if docs is None else docs[order[a:b]].tobytes())
    return _rows(_REPLY, out)


def _window_blobs(buckets: int):
    def run(key: tuple, texts: pa.Table, replies: pa.Table) -> pa.Table:
        # Bucket and short key together, as one sortable number.
        marks = [np.frombuffer(k, np.uint32).astype(np.uint64) | (np.frombuffer(b, np.uint64) << np.uint64(32))
                 for k, b in zip(replies["keys"].to_pylist(), replies["docs"].to_pylist())]
        marks = W.distinct(np.concatenate([np.zeros(0, np.uint64), *marks]))
        found_keys, found_docs = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for _, words, docs in _group_texts(texts):
            at, keys = _anchors(words)
            bucket = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
            full = (bucket << np.uint64(32)) | _short(keys, buckets)
            at = at[W.in_sorted(full, marks) >= 0]
            # A window holds the anchor if it starts at most PERIOD - 1 words before it.
            near = np.zeros(len(words.hash) + 1, bool)
            for back in range(PERIOD):
                near[np.maximum(at - back, 0)] = True
            starts = W.window_starts(words, WINDOW)
            starts = starts[near[starts]]
            found_keys.append(W.run_hashes(words, starts, WINDOW))
            found_docs.append(docs[words.text_of()[starts]])
        keys, least, shared = _least_by_key(np.concatenate(found_keys), np.concatenate(found_docs))
        return _by_bucket(buckets, key[0].as_py(), keys, shared, least)
    return run


def _earliest_documents(key: tuple, table: pa.Table) -> pa.Table:
    """Tell each group the smallest document of every window that another group has earlier."""
    keys, row, _ = _unpack(table, np.uint64)
    docs = np.concatenate([np.frombuffer(x, np.int64) for x in table["docs"].to_pylist()])
    order = np.argsort(keys, kind="stable")
    keys, row, docs = keys[order], row[order], docs[order]
    runs = W.run_starts(keys)
    least = np.repeat(np.minimum.reduceat(docs, runs), np.diff(np.append(runs, len(keys))))
    later = least < docs
    return _reply(table, keys[later], row[later], least[later], 0)


_RESULT = "doc_id bigint, text string, n_words bigint, n_removed bigint"


def _without_repeats(key: tuple, texts: pa.Table, replies: pa.Table) -> pa.Table:
    keys = [np.frombuffer(x, np.uint64) for x in replies["keys"].to_pylist()]
    docs = [np.frombuffer(x, np.int64) for x in replies["docs"].to_pylist()]
    chunks = [(c, words, ids, W.window_starts(words, WINDOW)) for c, words, ids in _group_texts(texts)]
    hashes = [W.run_hashes(words, starts, WINDOW) for _, words, _, starts in chunks]
    own = [ids[words.text_of()[starts]] for _, words, ids, starts in chunks]
    # The earliest document of each window: the smallest in this group or, if smaller, the one reported.
    known, least, _ = _least_by_key(np.concatenate([*hashes, *keys]), np.concatenate([*own, *docs]))
    out = []
    for (chunk, words, ids, starts), h, d in zip(chunks, hashes, own):
        repeated = starts[least[np.searchsorted(known, h)] < d]
        edges = np.zeros(len(words.hash) + WINDOW + 1, np.int64)
        edges[repeated] += 1
        edges[repeated + WINDOW] -= 1
        kept = np.flatnonzero(np.cumsum(edges[:len(words.hash)]) == 0)
        text = words.text_of()[kept]
        removed = words.count - np.bincount(text, minlength=len(ids))
        out.append(pa.table({
            "doc_id": pa.array(ids, pa.int64()),
            "text": W.join_spans(chunk.data, words.start[kept], words.end[kept], text, len(ids), 0x20),
            "n_words": pa.array(words.count, pa.int64()), "n_removed": pa.array(removed, pa.int64())}))
    return pa.concat_tables(out)


def remove_repeated_passages(docs: DataFrame, groups: int | None = None) -> DataFrame:
    """Documents without the passages that already stand in a document with a smaller id.

    Takes ``doc_id`` (unique) and ``text`` and ignores other columns.  Returns
    ``doc_id``, ``text`` (the kept words, joined by one space), ``n_words``
    before removal and ``n_removed``.  NULL and empty texts have no words and
    come back empty; texts shorter than a window come back whole; repeats
    inside one document stay.  Rows without an id are left out.

    ``groups`` is the number of document groups and of key ranges.  It sets how
    much one task holds at a time, not the result.  The default follows the
    cluster's shuffle partition count.
    """
    groups = groups or 2 * tables.shuffle_partitions(docs.sparkSession)
    dealt = (docs.select("doc_id", "text").where("doc_id IS NOT NULL")
             .withColumn("grp", F.pmod(F.xxhash64("doc_id"), F.lit(groups)).cast("int"))
             .repartition(groups // 2 or 1, "grp"))
    anchors = dealt.groupBy("grp").applyInArrow(_anchor_blobs(groups), _BLOB)
    shared = anchors.groupBy("bucket").applyInArrow(_shared_anchors, _REPLY)
    windows = (dealt.groupBy("grp").cogroup(shared.groupBy("grp"))
               .applyInArrow(_window_blobs(groups), _BLOB))
    earliest = windows.groupBy("bucket").applyInArrow(_earliest_documents, _REPLY)
    return dealt.groupBy("grp").cogroup(earliest.groupBy("grp")).applyInArrow(_without_repeats, _RESULT)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many repeat an earlier document, and a digest of the rest."""
    kept = remove_repeated_passages(tables.load(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
