"""Groups of documents with the same text, of which one stays.

Texts are grouped by a 128-bit hash of their content.  Each group also keeps
its smallest and its largest text in byte order: if those two are equal, so
are all texts between them, and the group is one of true copies.  All of that
is one aggregate, which combines within each task first, so a text that occurs
a million times is sent once per task.  Groups in which different texts share a
hash are split by the texts themselves.

Each document then looks up its group by hash.  Groups with at least one in
``HOT_SHARE`` of all documents number ``HOT_SHARE`` at most and are broadcast.
The others are joined by a shuffle, in which no key is then frequent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.llm import tables

#: At most this many groups are broadcast: those that each hold at least one in so many documents.
HOT_SHARE = 1000

_UPPER, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def folded(text: Column) -> Column:
    """The text with A-Z as a-z and every other character as it is; NULL is empty."""
    return F.translate(F.coalesce(text, F.lit("")), _UPPER, _SMALL)


def content_hash(text: Column) -> Column:
    """A text's 128-bit hash as 16 bytes."""
    return F.unhex(F.md5(text))


def _groups(keyed: DataFrame, chosen: Column) -> DataFrame:
    """One row per hash with two or more documents: the chosen id, the size, and whether texts differ."""
    return (keyed.groupBy("_hash")
            .agg(chosen.alias("_keep"), F.count("*").alias("_size"),
                 (F.min("_text") != F.max("_text")).alias("_mixed"))
            .where("_size > 1"))


def _split_mixed(keyed: DataFrame, mixed: DataFrame, chosen: Column) -> DataFrame:
    """Groups by the texts themselves, for documents whose hash stands for different texts."""
    texts = keyed.join(mixed.select("_hash"), "_hash", "left_semi")
    sizes = texts.groupBy("_hash", "_text").agg(chosen.alias("_keep"), F.count("*").alias("_size"))
    return sizes.withColumnRenamed("_hash", "_same").withColumnRenamed("_text", "_same_text")


def exact_duplicate_groups(docs: DataFrame, text: Column | None = None, keep: str = "smallest",
                           hashed: Column | None = None) -> DataFrame:
    """Add each document's group of equal texts: ``keep_id``, ``group_size`` and ``kept``.

    ``docs`` needs ``doc_id`` and ``text``.  Texts are compared as they are, or as
    the expression ``text`` makes them, for example ``folded(F.col("text"))``.  The
    document with the smallest id stays, or with ``keep="largest"`` that with the
    largest.  ``hashed`` replaces the hash, an expression over ``_text``.

    NULL texts count as empty, and empty texts are equal to each other.  Rows that
    share an id are kept or dropped together.  Rows without an id count in their
    group; they are kept only if no row of the group has one.  Columns of ``docs``
    named like a result are replaced, the others come back as they are.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    chosen = F.min("doc_id") if keep == "smallest" else F.max("doc_id")
    compared = F.coalesce(F.col("text") if text is None else text, F.lit(""))
    hashed = content_hash(F.col("_text")) if hashed is None else hashed
    names = [c for c in docs.columns if c not in ("keep_id", "group_size", "kept")]
    keyed = docs.select(*names, compared.alias("_text")).withColumn("_hash", hashed)

    groups = tables.stored(_groups(keyed.select("doc_id", "_hash", "_text"), chosen), "copy-groups")
    least = F.greatest(F.lit(2), F.ceil(F.lit(docs.count() / HOT_SHARE)))
    pure = groups.where("NOT _mixed").drop("_mixed")
    hot = pure.where(F.col("_size") >= least).toDF("_hot", "_hot_keep", "_hot_size")
    cold = pure.where(F.col("_size") < least).toDF("_cold", "_cold_keep", "_cold_size")

    # Documents of hot groups are dealt by their ids in the second join, where they match nothing.
    found = keyed.join(F.broadcast(hot), F.col("_hash") == F.col("_hot"), "left")
    is_cold = F.col("_hot").isNull()
    found = (found.withColumn("_searched", F.when(is_cold, F.col("_hash"))
                              .otherwise(F.unhex(F.hex("doc_id"))))  # 8 bytes at most, a hash has 16
             .join(cold, F.col("_searched") == F.col("_cold"), "left"))
    keep_id, size = F.coalesce("_hot_keep", "_cold_keep"), F.coalesce("_hot_size", "_cold_size")

    mixed = groups.where("_mixed")
    if not mixed.isEmpty():
        parts = _split_mixed(keyed.select("doc_id", "_hash", "_text"), mixed, chosen).toDF(
            "_same", "_same_text", "_same_keep", "_same_size")
        found = found.join(parts, (F.col("_hash") == F.col("_same")) & (F.col("_text") == F.col("_same_text")), "left")
        keep_id, size = F.coalesce("_same_keep", keep_id), F.coalesce("_same_size", size)
    alone = size.isNull()
    return (found.withColumn("keep_id", F.when(alone, F.col("doc_id")).otherwise(keep_id))
            .select(*names, "keep_id", F.coalesce(size, F.lit(1)).cast("bigint").alias("group_size"),
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the last of its equals, A-Z read as a-z, and a digest of the text."""
    text = folded(F.col("text"))
    # The digest is taken before the documents are joined, so that the texts needn't move.
    docs = tables.load(spark, data_dir, "documents").select("doc_id", "text", F.sha2(text, 256).alias("text_sha256"))
    groups = exact_duplicate_groups(docs, text, keep="largest")
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


#: The same result in SQL.
EXACT_DUPLICATES_SQL = """
WITH folded AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM folded WINDOW same AS (PARTITION BY text)"""
