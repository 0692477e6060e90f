"""Passages of a test set inside a training corpus, found through a positional index.

Every run of ``WINDOW`` words of a test item is searched as a phrase.  A phrase is
as rare as its rarest word, so only the postings of the phrases' rarest words are
stored: for each document, where such a word stands and which words surround it.
The surroundings are the other words' positions relative to it.  A phrase matches
where its words sit at the right distances around its rarest one, which needs no
further look at the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.llm import tables

WINDOW = 10
#: Test words looked up in one pass over the corpus; a larger test set takes more passes.
BLOCK_WORDS = 200_000

_UPPER, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: ASCII characters other than digits and small letters.
_GAP = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"


def words_of(text: Column) -> Column:
    """Words of a text: runs of a-z (A-Z folded), 0-9 and all non-ASCII characters."""
    small = F.translate(F.coalesce(text, F.lit("")), _UPPER, _SMALL)
    return F.filter(F.split(small, _GAP), lambda w: w != "")


def phrases_of(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(item_id, phrase)``: every run of ``window`` words, or a shorter item's whole sequence."""
    words = items.where("item_id IS NOT NULL").select("item_id", words_of(F.col("text")).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return (words.where(F.size("words") > 0)
            .select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, window))).alias("phrase"))
            .distinct())


def _rarest_words(docs: DataFrame, phrases: DataFrame, terms: list[str]) -> DataFrame:
    """Add to each phrase its rarest word in the corpus (``term``) and that word's place in it (``at``)."""
    found = docs.select(F.explode(F.array_distinct(
        F.filter(words_of(F.col("text")), lambda w: w.isin(terms)))).alias("term"))
    counts = found.groupBy("term").agg(F.count("*").alias("n_docs"))
    placed = phrases.select("item_id", "phrase", F.posexplode("phrase").alias("at", "term"))
    return (placed.join(counts, "term", "left").groupBy("item_id", "phrase")
            .agg(F.min(F.struct(F.coalesce("n_docs", F.lit(0)).alias("n_docs"), "term", "at")).alias("rarest"))
            .where("rarest.n_docs > 0").select("item_id", "phrase", "rarest.term", "rarest.at"))


def _index(docs: DataFrame, terms: list[str], reach: int) -> DataFrame:
    """Per document its word count and the postings of ``terms``, each with ``reach`` words on both sides."""
    words = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    places = F.filter(F.transform("words", lambda w, i: F.when(w.isin(terms), i)), lambda i: i.isNotNull())
    return words.select("doc_id", F.size("words").cast("bigint").alias("n_words"), F.transform(places, lambda i: F.struct(
        i.alias("position"), F.get("words", i).alias("term"), F.greatest(i - reach, F.lit(0)).alias("from"),
        F.slice("words", F.greatest(i - reach, F.lit(0)) + 1, 2 * reach + 1).alias("around"))).alias("postings"))


def _matches(index: DataFrame, phrases: DataFrame) -> DataFrame:
    postings = index.select("doc_id", F.explode("postings").alias("posting")).select("doc_id", "posting.*")
    met = postings.join(phrases, "term").withColumn("start", F.col("position") - F.col("at"))
    exact = (F.col("start") >= F.col("from")) & (
        F.slice("around", F.greatest(F.col("start") - F.col("from"), F.lit(0)) + 1, F.size("phrase")) == F.col("phrase"))
    near = F.size(F.array_except("phrase", "around")) == 0
    return (met.withColumn("exact", exact).where(F.col("exact") | near)
            .select("doc_id", "item_id", F.when(F.col("exact"), F.col("start")).otherwise(F.col("from")).alias("start"),
                    F.when(F.col("exact"), F.size("phrase")).otherwise(F.size("around")).alias("length"), "exact"))


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> tuple[DataFrame, DataFrame]:
    """Find every phrase of ``items`` (``item_id``, ``text``) in ``docs`` (``doc_id``, ``text``).

    Returns two tables.  The first has each document's ``doc_id`` and ``n_words``.  The
    second has the matches: ``doc_id``, ``item_id``, ``start`` (0-based word), ``length``
    and ``exact``.  Exact matches are the phrase word for word.  The others are places
    where all its words stand, in any order, within ``window - 1`` words of the rarest.

    NULL, empty and wordless texts have no words: such items are never found, such
    documents never match.  Items shorter than the window are one phrase.  Other
    columns are ignored.
    """
    phrases = tables.stored(phrases_of(items, window), "phrases")
    words = phrases.select(F.explode("phrase").alias("term")).distinct()
    blocks = -(-words.count() // BLOCK_WORDS) or 1
    counts, matches = None, None
    for block in range(blocks):
        mine = phrases.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        terms = [r["term"] for r in mine.select(F.explode("phrase").alias("term")).distinct().collect()]
        rarest = tables.stored(_rarest_words(docs, mine, terms), "rarest-words")
        keys = [r["term"] for r in rarest.select("term").distinct().collect()]
        index = tables.stored(_index(docs, keys, window - 1), "postings")
        found = _matches(index, rarest)
        matches = found if matches is None else matches.union(found)
        counts = counts or index.select("doc_id", "n_words")
    return counts, matches


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` (words inside test phrases) and ``items`` (sorted ids as text)."""
    counts, matches = find_passages(docs, items, window)
    spans = (matches.where("exact").groupBy("doc_id")
             .agg(F.collect_set(F.struct("start", "length")).alias("spans"),
                  F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    hit = F.array_distinct(F.flatten(F.transform(
        "spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1))))
    spans = spans.select("doc_id", F.size(hit).cast("bigint").alias("n_hit"), "items")
    return (counts.join(spans, "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many of its words stand in benchmark passages, and of which items."""
    found = contamination(tables.load(spark, data_dir, "documents"), tables.load(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
