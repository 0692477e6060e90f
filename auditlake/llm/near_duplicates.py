"""Groups of near-duplicate documents: every pair above a word-shingle similarity is linked.

A document's signature is ``SYMBOLS`` min-hashes of its shingle set, cut to 8 bits
each.  Similar documents differ in few symbols.  Signatures are split into
``CHUNKS`` chunks of ``CHUNK`` symbols.  If two signatures differ in fewer than
``2 * CHUNKS`` symbols, some chunk has at most one difference (pigeonhole).  So
each document is filed under every chunk with each one of its symbols left out,
and two such documents always meet under some key.  At a similarity of 0.8 the
expected difference is 14 symbols of 72, and a pair meets under no key about
three times in a million.  Pairs that meet are confirmed on their full shingle sets.

Large groups of copies are not paired with each other, as only the groups matter:

* documents with equal shingle sets form one class, and only its smallest id is filed;
* under each key, members are first compared with the smallest id alone;
* keys whose members are then in several components are searched on.  Documents that such
  keys connect form a family.  All its members outside its largest component are compared
  with all its members, in blocks: a task counts the shingles that a few hundred documents
  share with a few thousand others, and puts out only links between different components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.llm import tables
from auditlake.llm import wordhash as W
from auditlake.llm.components import connected_components

CHUNKS, CHUNK = 12, 6
SYMBOLS = CHUNKS * CHUNK
#: Signatures that differ in more symbols are not compared in full: five deviations above the mean at 0.8.
FAR_SYMBOLS = 31
#: A family's blocks: so many documents or shingles on one side, and so many shingles on the other.
BLOCK_DOCS, BLOCK_SHINGLES, OTHER_SHINGLES = 256, 1 << 15, 1 << 20

_rng = np.random.default_rng(7)
_XOR = _rng.integers(0, 2**63, SYMBOLS, dtype=np.uint64)
_ODD = _rng.integers(0, 2**63, SYMBOLS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Shingle hashes are cut to their top 48 bits, so that they do not depend on the chunk a text came in.
_TOP = np.uint64(2**64 - 2**16)

_SKETCH = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, signature array<bigint>"


def _signatures(sets: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """One row of symbols per run of shingle hashes."""
    out = np.empty((len(runs), SYMBOLS), np.uint8)
    for i in range(SYMBOLS):
        least = np.minimum.reduceat((sets ^ _XOR[i]) * _ODD[i], runs)
        out[:, i] = W.mix(least) >> np.uint64(56)
    return out


def _sketches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in W.text_chunks(batches):
            n = chunk.rows.num_rows
            sets, text = W.distinct_by_text(*W.shingles_of(W.words_of(chunk, lower=True), size), n)
            runs = W.run_starts(text)
            filled = text[runs]
            sums = np.zeros((2, n), np.uint64)
            signatures = np.zeros((n, SYMBOLS), np.uint8)
            if len(runs):
                sets = W.mix(sets & _TOP)
                sums[0, filled] = np.add.reduceat(sets, runs)
                sums[1, filled] = np.add.reduceat(W.mix(sets + np.uint64(1)), runs)
                signatures[filled] = _signatures(sets, runs)
            yield pa.record_batch({
                "doc_id": chunk.rows.column("doc_id"), "n_shingles": np.bincount(text, minlength=n),
                "set_a": sums[0].view(np.int64), "set_b": sums[1].view(np.int64),
                "signature": pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * (SYMBOLS // 8),
                                                      signatures.ravel().view(np.int64))})
    return run


def _filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document under every chunk of its signature, leaving out one symbol at a time."""
    for batch in batches:
        if not batch.num_rows:
            continue
        marks = batch.column("signature").flatten().to_numpy().view(np.uint8)
        marks = marks.reshape(-1, CHUNKS, CHUNK).astype(np.int64)
        keys = []
        for out in range(CHUNK):
            kept = np.delete(marks, out, axis=2)
            key = np.arange(CHUNKS) * CHUNK + out
            for i in range(CHUNK - 1):
                key = (key << 8) | kept[:, :, i]
            keys.append(key)
        ids = batch.column("doc_id").to_numpy()
        yield pa.record_batch({"key": np.concatenate(keys, axis=1).ravel(), "doc_id": np.repeat(ids, SYMBOLS)})


def _may_be_similar(percent: int) -> Column:
    """Whether set sizes and signatures allow a pair with ``size_a, size_b, sig_a, sig_b`` to be similar."""
    differing = F.lit(0)
    for i in range(SYMBOLS // 8):
        # Each byte's lowest bit comes to tell whether the byte, one symbol, differs.
        x = F.col("sig_a")[i].bitwiseXOR(F.col("sig_b")[i])
        for bits in (4, 2, 1):
            x = x.bitwiseOR(F.shiftrightunsigned(x, bits))
        differing += F.bit_count(x.bitwiseAND(F.lit(0x0101010101010101)))
    return ((100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b"))
            & (differing <= FAR_SYMBOLS))


def _similar(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for left in W.text_chunks(batches, "text_a"):
            n = left.rows.num_rows
            data, offsets = W.text_bytes(left.rows.column("text_b"))
            right = W.TextChunk(left.rows, data, offsets)
            bits = np.uint64(n.bit_length())
            tags = []
            for side in (left, right):
                hashes, text = W.shingles_of(W.words_of(side, lower=True), size)
                tags.append(W.distinct((text.astype(np.uint64) << (np.uint64(64) - bits)) | (hashes >> bits)))
            both = np.sort(np.concatenate(tags))
            text = (both >> (np.uint64(64) - bits)).astype(np.int64)
            common = np.bincount(text[1:][both[1:] == both[:-1]], minlength=n)
            union = np.bincount(text, minlength=n) - common
            yield left.rows.select(["a", "b"]).filter(pa.array(100 * common >= percent * union))
    return run


def _confirmed(pairs: DataFrame, classes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets are similar enough."""
    marks = classes.select("doc_id", "n_shingles", "signature")
    pairs = (pairs.distinct()
             .join(marks.toDF("a", "size_a", "sig_a"), "a").join(marks.toDF("b", "size_b", "sig_b"), "b")
             .where(_may_be_similar(percent)).select("a", "b"))
    pairs = tables.stored(pairs, "candidate-pairs")
    texts = docs.select("doc_id", "text")
    # The smaller id comes first: it may have very many partners, and the next join spreads those again.
    return (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
            .mapInArrow(_similar(size, percent), "a bigint, b bigint"))


def _shingle_sets(size: int):
    """Add each text's sorted shingle hashes as bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in W.text_chunks(batches):
            n = chunk.rows.num_rows
            sets, text = W.distinct_by_text(*W.shingles_of(W.words_of(chunk, lower=True), size), n)
            cuts = np.searchsorted(text, np.arange(n + 1)).astype(np.int32) * 8
            blobs = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(cuts), pa.py_buffer(sets & _TOP)])
            yield pa.record_batch([*chunk.rows.drop_columns("text").columns, blobs],
                                  [*(c for c in chunk.rows.schema.names if c != "text"), "shingles"])
    return run


def _unpack(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All shingles of a block and how many each document has."""
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in column]
    return np.concatenate(sets), np.array([len(x) for x in sets])


def _linked(percent: int):
    def run(key: tuple, few: pa.Table, many: pa.Table) -> pa.Table:
        found_a, found_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        if few.num_rows and many.num_rows:
            shingles, size = _unpack(few["shingles"])
            known = W.distinct(shingles)
            # One row per shingle, one column per document, and an empty row for all other shingles.
            has = np.zeros((len(known) + 1, len(size)), np.float32)
            has[np.searchsorted(known, shingles), np.repeat(np.arange(len(size)), size)] = 1
            component = few["component"].to_numpy()
            others, other_size = _unpack(many["shingles"])
            other_component = many["component"].to_numpy()
            row, ends = W.in_sorted(others, known), np.cumsum(other_size)
            i = 0
            while i < len(other_size):
                begin = ends[i] - other_size[i]
                j = max(i + 1, int(np.searchsorted(ends, begin + (1 << 14), "right")))
                common = np.add.reduceat(has[row[begin:ends[j - 1]]], ends[i:j] - other_size[i:j] - begin).astype(np.int64)
                union = size + other_size[i:j, None] - common
                at, to = np.nonzero((100 * common >= percent * union) & (component != other_component[i:j, None]))
                found_a.append(component[to])
                found_b.append(other_component[i:j][at])
                i = j
        # Components are named after one of their documents: a link between two is one between those.
        links = pa.table({"a": np.concatenate(found_a), "b": np.concatenate(found_b)})
        return links.group_by(["a", "b"]).aggregate([])
    return run


def _still_apart(met: DataFrame, groups: DataFrame, classes: DataFrame, docs: DataFrame, size: int,
                 percent: int) -> DataFrame:
    """Links between components whose documents share a key, but were not compared with each other yet."""
    placed = (met.join(groups, F.col("doc_id") == F.col("node"), "left")
              .select("key", "doc_id", F.coalesce("component", "doc_id").alias("component")))
    open_keys = (placed.groupBy("key").agg(F.min("doc_id").alias("first"), F.min("component").alias("x"),
                                           F.max("component").alias("y")).where("x != y").select("key", "first"))
    placed = tables.stored(placed.join(open_keys, "key").select("first", "doc_id", "component").distinct(), "open-keys")
    families = connected_components(placed.select("first", "doc_id")).toDF("node", "family")
    members = (placed.select("doc_id", "component").distinct().join(classes.select("doc_id", "n_shingles"), "doc_id")
               .join(families, F.col("doc_id") == F.col("node"), "left")
               .select("doc_id", "component", "n_shingles", F.coalesce("family", "doc_id").alias("family")))
    members = tables.stored(members, "families")

    parts = members.groupBy("family", "component").agg(F.sum("n_shingles").alias("size"), F.count("*").alias("docs"))
    plan = parts.groupBy("family").agg(
        F.max(F.struct("size", "docs", "component")).alias("main"), F.sum("size").alias("size"), F.sum("docs").alias("docs"))
    blocks = F.greatest(F.ceil((F.col("size") - F.col("main.size")) / BLOCK_SHINGLES),
                        F.ceil((F.col("docs") - F.col("main.docs")) / BLOCK_DOCS)).cast("int")
    plan = plan.select("family", F.col("main.component").alias("main"), blocks.alias("blocks"),
                       F.ceil(F.col("size") / OTHER_SHINGLES).cast("int").alias("parts"))
    sets = docs.select("doc_id", "text").join(members.drop("n_shingles").join(plan, "family"), "doc_id")
    sets = tables.stored(sets.select("text", "doc_id", "component", "family", "main", "blocks", "parts").mapInArrow(
        _shingle_sets(size), "doc_id bigint, component bigint, family bigint, main bigint, blocks int, parts int, "
        "shingles binary"), "shingle-sets")

    def dealt(into: str) -> Column:
        return F.pmod(F.xxhash64("doc_id"), F.col(into)).cast("int")

    def every(of: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(of) - 1))
    few = sets.where("component != main").select("family", dealt("blocks").alias("block"), every("parts").alias("part"),
                                                 "component", "shingles")
    many = sets.select("family", every("blocks").alias("block"), dealt("parts").alias("part"), "component", "shingles")
    place = ["family", "block", "part"]
    return few.groupBy(place).cogroup(many.groupBy(place)).applyInArrow(_linked(percent), "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose shingle sets overlap by at least ``percent`` % of their union.

    Takes ``doc_id`` (unique) and ``text``; other columns are ignored.  Shingles
    are runs of ``shingle_words`` words with A-Z as a-z; a shorter text is one
    shingle.  Returns ``doc_id``, ``n_shingles`` (distinct), ``component_id`` (the
    smallest id reachable over links) and ``kept`` (whether that is the document
    itself).  NULL, empty and blank texts have no shingles and are linked with
    nothing, not even each other.  Rows without an id are left out.
    """
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    sketches = tables.stored(docs.mapInArrow(_sketches(shingle_words), _SKETCH), "sketches")
    same = ["n_shingles", "set_a", "set_b"]
    classes = tables.stored(sketches.where("n_shingles > 0").groupBy(same)
                            .agg(F.min("doc_id").alias("doc_id"), F.min("signature").alias("signature")), "classes")
    filed = classes.select("doc_id", "signature").mapInArrow(_filed, "key bigint, doc_id bigint")
    shared = filed.groupBy("key").agg(F.min("doc_id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    met = tables.stored(filed.join(shared, "key").where("doc_id != hub"), "shared-keys")

    links = tables.stored(_confirmed(met.select(F.col("hub").alias("a"), F.col("doc_id").alias("b")),
                                     classes, docs, shingle_words, percent), "links")
    groups = connected_components(links)

    more = _still_apart(met.where("n > 2"), groups, classes, docs, shingle_words, percent)
    groups = connected_components(links.union(more))

    named = (classes.select(*same, F.col("doc_id").alias("first_id"))
             .join(groups, F.col("first_id") == F.col("node"), "left")
             .select(*same, F.coalesce("component", "first_id").alias("component")))
    return (sketches.join(named, same, "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on two-word shingles."""
    return near_duplicate_groups(tables.load(spark, data_dir, "documents"), shingle_words=2)
