"""Phrases of two or three words that occur together far more often than their parts would.

A phrase's score compares its count with those of its parts, at its weakest cut.  The
best phrases of each language are found best first, by branch and bound:

* Words and word pairs are counted everywhere.  Groups of documents send their distinct
  keys, sorted into ranges; each range adds them up and replies with the frequent ones.
* A group then knows the total counts of its words and pairs.  A phrase of three words
  occurs at most as often as its two pairs, which bounds its score from above.  So every
  pair's possible continuations are written with their bounds, but not yet added up.
* Continuations are added up from the highest bound down, until each language has enough
  phrases with scores above all bounds that are left.  Ties at the last place are
  settled, too, as everything with an equal bound is added up.

Keys are 64-bit hashes of language and words; final phrases of three words are added up by
their texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditlake.llm import tables
from auditlake.llm import wordhash as W

#: Texts are counted in groups of about this many characters, which one task holds at a time.
GROUP_CHARS = 4 << 20
#: Best first: the first step goes as far down as so many pairs per wanted phrase, each next one as many times further.
STEP = 8

#: Lower-cased bytes, with one byte for everything that ends a piece of text and one for everything between words.
_FOLDED = W.LOWER.copy()
_FOLDED[[ord(c) for c in ".,;:!?\n\v\f\r"]] = 0x0A
_FOLDED[0x09] = 0x20

_KEYS = "bucket int, grp int, keys binary, counts binary"
_REPLY = "grp int, keys binary, totals binary, own binary"
_FOUND = ("lang string, words int, phrase string, n bigint, first bigint, last bigint, "
          "first_pair bigint, last_pair bigint, reach double")


def _blobs(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """One binary value per stretch of an array, cut at the given places."""
    offsets = (cuts * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1,
                                 [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _joined(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The arrays in a binary column, one after the other, and the row that each element came in."""
    sizes = pc.binary_length(column).to_numpy().astype(np.int64) // np.dtype(kind).itemsize
    values = [np.frombuffer(x.as_buffer(), kind) for x in column]
    return np.concatenate([np.zeros(0, kind), *values]), np.repeat(np.arange(len(sizes)), sizes)


class _Phrases:
    """Keys of all words, pairs and triples in a group's texts."""

    def __init__(self, texts: pa.Table):
        self.rows = texts.combine_chunks().to_batches()[0]
        data, offsets = W.text_bytes(self.rows.column("text"))
        self.data = _FOLDED[data]
        self.words = W.words_of(W.TextChunk(self.rows, self.data, offsets))
        self.text = self.words.text_of()
        piece = np.cumsum(self.data == 0x0A)[self.words.start] if len(self.text) else self.text
        # How many words follow in the same piece of text, as far as that matters.
        near = (self.text[1:] == self.text[:-1]) & (piece[1:] == piece[:-1])
        self.pairs = np.flatnonzero(near)
        self.triples = np.flatnonzero(near[1:] & near[:-1])
        self.salt = self.rows.column("salt").to_numpy().view(np.uint64)

    def keys(self, begin: np.ndarray, size: int) -> np.ndarray:
        return W.mix(W.run_hashes(self.words, begin, size) ^ W.mix(self.salt[self.text[begin]] + np.uint64(size)))

    def spelled(self, begin: np.ndarray, size: int) -> pa.Array:
        parts = [W.take_spans(self.data, self.words.start[begin + i], self.words.end[begin + i]) for i in range(size)]
        return pc.binary_join_element_wise(*parts, " ")

    def languages(self, begin: np.ndarray) -> pa.Array:
        return self.rows.column("lang").take(pa.array(self.text[begin]))


def _counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(keys)
    runs = W.run_starts(keys)
    return keys[runs], np.diff(np.append(runs, len(keys)))


def _count_keys(buckets: int):
    edges = np.array([(i << 64) // buckets for i in range(1, buckets)], np.uint64)

    def run(key: tuple, texts: pa.Table) -> pa.Table:
        found = _Phrases(texts)
        keys, counts = _counted(np.concatenate([found.keys(np.arange(len(found.text)), 1), found.keys(found.pairs, 2)]))
        cuts = np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])
        filled = np.flatnonzero(np.diff(cuts))
        cuts = np.append(cuts[filled], len(keys))
        return pa.table({"bucket": pa.array(filled, pa.int32()),
                         "grp": pa.array(np.full(len(filled), key[0].as_py()), pa.int32()),
                         "keys": _blobs(keys, cuts), "counts": _blobs(counts.astype(np.uint32), cuts)})
    return run


def _total(least: int):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        keys, row = _joined(table["keys"], np.uint64)
        counts, _ = _joined(table["counts"], np.uint32)
        order = np.argsort(keys, kind="stable")
        keys, row = keys[order], row[order]
        runs = W.run_starts(keys)
        sizes = np.diff(np.append(runs, len(keys)))
        totals = np.repeat(np.add.reduceat(counts[order].astype(np.int64), runs), sizes)
        own = np.zeros(len(keys), np.uint8)
        own[runs] = 1       # one group speaks for each key
        often = np.flatnonzero(totals >= least)
        often = often[np.argsort(row[often], kind="stable")]
        filled = W.run_starts(row[often])
        cuts = np.append(filled, len(often))
        groups = table["grp"].to_numpy()[row[often[filled]]]
        return pa.table({"grp": pa.array(groups, pa.int32()), "keys": _blobs(keys[often], cuts),
                         "totals": _blobs(totals[often], cuts), "own": _blobs(own[often], cuts)})
    return run


def _reach(most: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A score's upper bound; one is added for what rounding may take away."""
    return 1e6 * most.astype(float) ** 2 / np.maximum(left.astype(float) * right, 1) + 1


def _grow(least: int):
    def run(key: tuple, texts: pa.Table, replies: pa.Table) -> pa.Table:
        if not texts.num_rows:
            return _nothing()
        found = _Phrases(texts)
        known, _ = _joined(replies["keys"], np.uint64)
        order = np.argsort(known)
        known = known[order]
        # The last entry is for keys that aren't frequent.
        totals = np.append(_joined(replies["totals"], np.int64)[0][order], 0)
        own = np.append(_joined(replies["own"], np.uint8)[0][order], 0)
        n = len(found.text)
        word = totals[W.in_sorted(found.keys(np.arange(n), 1), known)]
        frequent = found.pairs[(word[found.pairs] >= least) & (word[found.pairs + 1] >= least)]
        place = W.in_sorted(found.keys(frequent, 2), known)
        pair, reach = np.zeros(n + 1, np.int64), np.zeros(n + 1)
        pair[frequent] = totals[place]
        reach[frequent] = _reach(pair[frequent], word[frequent], word[frequent + 1])
        _, at = np.unique(place, return_index=True)
        at = frequent[at[own[place[at]] > 0]]
        none = np.zeros(len(at), np.int64)
        out = [_found(found, at, 2, pair[at], word[at], word[at + 1], none, none, reach[at])]

        i = found.triples[(pair[found.triples] > 0) & (pair[found.triples + 1] > 0)]
        keys = found.keys(i, 3)
        order = np.argsort(keys)
        runs = W.run_starts(keys[order])
        count, i = np.diff(np.append(runs, len(keys))), i[order[runs]]
        most = np.minimum(pair[i], pair[i + 1])
        bound = np.minimum(_reach(most, word[i], pair[i + 1]), _reach(most, pair[i], word[i + 2]))
        # A triple also matters if it can take the place of one of its pairs.
        bound = np.maximum(bound, np.maximum(reach[i], reach[i + 1]))
        out.append(_found(found, i, 3, count, word[i], word[i + 2], pair[i], pair[i + 1], bound))

        texts_with_words = np.flatnonzero(found.words.count)
        first, none = found.words.first[texts_with_words], np.zeros(len(texts_with_words), np.int64)
        out.append(_found(found, first, 1, found.words.count[texts_with_words], none, none, none, none, none)
                   .set_column(2, "phrase", pa.nulls(len(first), pa.string())))
        return pa.concat_tables(out)
    return run


def _found(found: _Phrases, at: np.ndarray, size: int, *numbers: np.ndarray) -> pa.Table:
    names = ["n", "first", "last", "first_pair", "last_pair"]
    return pa.table({"lang": found.languages(at), "words": pa.array(np.full(len(at), size), pa.int32()),
                     "phrase": found.spelled(at, size),
                     **{name: pa.array(x, pa.int64()) for name, x in zip(names, numbers)},
                     "reach": pa.array(numbers[-1], pa.float64())})


def _nothing() -> pa.Table:
    kinds = [pa.string(), pa.int32(), pa.string(), *[pa.int64()] * 5, pa.float64()]
    return pa.table({c.split()[0]: pa.array([], k) for c, k in zip(_FOUND.split(", "), kinds)})


def _score(cuts: list[tuple[str, str]]) -> Column:
    """The lowest-scoring cut as ``(score, k, l, r)``, in decimals as products may pass 64 bits."""
    def wide(x: str) -> str:
        return f"CAST({x} AS DECIMAL(19, 0))"
    scored = [F.struct(F.expr(f"{wide('a')} * {wide('a')} * 1000000 div ({wide(left)} * {wide(right)})").alias("score"),
                       F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r"))
              for k, (left, right) in enumerate(cuts, 1)]
    return F.least(*scored) if len(scored) > 1 else scored[0]


def _cut_offs(pairs: DataFrame, wanted: int) -> DataFrame:
    """Per language, a score that at least ``wanted`` pairs reach, or 0 if there are fewer."""
    # Scores lie between 0 and a million: there are at most 1,001 bands per language.
    bands = pairs.groupBy("lang", F.floor(F.col("score") / 1000).alias("band")).agg(F.count("*").alias("size"))
    above = F.sum("size").over(Window.partitionBy("lang").orderBy(F.desc("band")))
    return (bands.withColumn("above", above).groupBy("lang")
            .agg(F.coalesce(F.max(F.when(F.col("above") >= wanted, F.col("band") * 1000)), F.lit(0)).alias("cut")))


def _survivors(pairs: DataFrame, triples: DataFrame) -> DataFrame:
    """All phrases but the pairs that mostly occur inside one longer phrase."""
    ends = F.explode(F.array(F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2)))
    inside = triples.select("lang", ends.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    alone = pairs.join(inside, ["lang", "phrase"], "left").where("longer IS NULL OR 100 * longer < 50 * a")
    columns = ["lang", "phrase", "a", "l", "r", "score"]
    return alone.select(columns).union(triples.select(columns))


def collocations(docs: DataFrame, top: int = 2000, least: int = 10) -> DataFrame:
    """The ``top`` phrases of each language by score.

    Takes ``text`` and ``lang`` (NULL is ``und``); other columns are ignored but for
    ``doc_id``, which helps to spread the rows.  A-Z count as a-z.  Phrases have two or three
    words, lie within a piece of text between punctuation marks or line breaks, and occur at
    least ``least`` times.  Cut in two, with part counts ``l`` and ``r``, a phrase with count ``a``
    scores ``1000000 * a * a / (l * r)``, rounded down, at its lowest-scoring cut (of equal
    ones the first).  Pairs of which one longer phrase covers half or more are left out.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and
    ``score``.  Ties are ranked by count, then by phrase.  Repeated rows count each time.
    NULL, empty and blank texts have no words; a language without phrases has no rows.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.coalesce("lang", F.lit("und")).alias("lang")).where("text IS NOT NULL")
    chars = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(tables.shuffle_partitions(spark), -(-chars // GROUP_CHARS))
    dealt = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)).cast("int").alias("grp"),
                        "lang", F.xxhash64("lang").alias("salt"), "text")
    keys = dealt.groupBy("grp").applyInArrow(_count_keys(groups), _KEYS)
    totals = keys.groupBy("bucket").applyInArrow(_total(least), _REPLY)
    found = tables.stored(dealt.groupBy("grp").cogroup(totals.groupBy("grp")).applyInArrow(_grow(least), _FOUND),
                          "phrases")

    pairs = (found.where("words = 2").withColumn("a", F.col("n")).withColumn("best", _score([("first", "last")]))
             .select("lang", "phrase", "a", "best.*"))
    waiting = found.where("words = 3")
    wanted, settled = top, False
    while not settled:
        wanted *= STEP
        cut = tables.stored(_cut_offs(pairs, wanted), "cut-offs")
        # A phrase has the same bound wherever it occurs: either all its rows are added up or none.
        next_up = waiting.join(cut, "lang").where("reach >= cut").drop("cut")
        triples = (next_up.groupBy("lang", "phrase")
                   .agg(F.sum("n").alias("a"), *[F.max(c).alias(c) for c in ("first", "last", "first_pair", "last_pair")])
                   .where(F.col("a") >= least)
                   .withColumn("best", _score([("first", "last_pair"), ("first_pair", "last")]))
                   .select("lang", "phrase", "a", "best.*"))
        best_pairs = pairs.join(cut, "lang").where("score >= cut").drop("cut")
        counted = tables.stored(_survivors(best_pairs, triples).join(cut, "lang").where("score >= cut"), "survivors")
        sizes = counted.groupBy("lang").agg(F.count("*").alias("size"))
        settled = cut.where("cut > 0").join(sizes, "lang", "left").where(F.coalesce("size", F.lit(0)) < top).isEmpty()

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    all_words = found.where("words = 1").groupBy("lang").agg(F.sum("n").alias("n"))
    return (counted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(all_words, "lang")
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 best phrases of each language in all documents."""
    return collocations(tables.load(spark, data_dir, "documents"))
