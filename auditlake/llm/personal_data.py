"""Personal data in texts: fixed formats first, then look-alikes chosen by boosted trees.

Four strict patterns (email, ip, card, phone) always count.  Four loose generators
propose further spans: addresses in disguise, and numbers in other notations.  No
strict pattern finds those, so the trees learn them from examples: strict finds of
the texts and invented values, rewritten into loose forms, against decoys such as
dates and numbers that fail the checksum.  Held-out examples set one threshold per kind.

Everything that runs on the full table is one projection of built-in functions.
The fitted trees become a nested CASE expression.  Patterns use possessive
quantifiers and start checks, so that long runs of letters or digits take linear time.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.llm import loose_forms, tables

KINDS = ["email", "ip", "card", "phone"]

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
VALID_IP = rf"^{_BYTE}\.{_BYTE}\.{_BYTE}\.{_BYTE}$"
#: Digits with single spaces or hyphens between them, twelve digits or more.
CARD_START = r"[0-9](?:[\x20-]?[0-9]){11}"
#: The same whole run, once separators that no digit follows are masked.
CARD = rf"(?={CARD_START})[0-9][0-9\x20-]++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

_AT = r"\x20?(?:@|[(\[{]\x20?(?i:at)\x20?[)\]}])\x20?"
_DOT = r"(?:\.|\x20?[(\[{]\x20?(?:\.|(?i:dot))\x20?[)\]}]\x20?|\x20(?i:dot)\x20)"
_NAME, _HOST = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}", r"[A-Za-z0-9-]{1,63}"
#: Three, three and four digits, as in North America.
_TEN = r"\(?[0-9]{3}\)?[\x20./-]{0,2}[0-9]{3}[\x20./-]?[0-9]{4}(?![0-9])"
_GAP = r"[\x20._/-]{0,3}"

#: Loose proposals of each kind, and a quick test whether a text can have any.
LOOSE = {
    "email": (rf"{_NAME}(?:{_AT}{_HOST}(?:{_DOT}{_HOST}){{0,8}}|\x20(?i:at)\x20{_HOST}(?:\x20(?i:dot)\x20{_HOST}){{1,8}})",
              r"@|[(\[{]\x20?(?i:at)\x20?[)\]}]|\x20(?i:dot)\x20"),
    "ip": (r"(?<![0-9])[0-9]{1,3}(?:(?:\x20?[(\[{]\x20?(?:\.|(?i:dot))\x20?[)\]}]\x20?|\x20(?:\.|(?i:dot))\x20)[0-9]{1,3}){3}(?![0-9])",
           r"[0-9]\x20?(?:[(\[{]\x20?)?(?:\.|(?i:dot))\x20?[)\]}\x20]"),
    "card": (rf"(?<![0-9])(?:[0-9]{{4}}(?:{_GAP}[0-9]{{4}}){{3}}|[0-9]{{4}}{_GAP}[0-9]{{6}}{_GAP}[0-9]{{5}})(?![0-9])",
             r"[0-9]{4}[\x20._/-]{0,3}[0-9]{4}"),
    "phone": (rf"(?<![A-Za-z0-9])(?:(?:[0-9]{{1,5}}[\x20./-]{{1,2}})?{_TEN}"
              rf"|[+(]?[0-9](?:(?![\x20./-]{_TEN})[().\x20/-]{{0,3}}[0-9]){{6,18}})(?![A-Za-z0-9])",
              r"[0-9][0-9().\x20/-]{5}"),
}
CONTEXT_CHARS = 16
CONTEXT = r"(?i)mail|phone|tel|tél|call|fax|mobil|card|karte|tarjeta|carte|contact|kontakt|\bip\b|address"

#: Documents whose strict finds become examples, at most about this many (chosen by a hash of the id).
SAMPLE_ROWS = 20_000
#: Most strict finds of a document and of all documents that become examples.
DOC_FINDS, FINDS = 4, 4_000
TREES, DEPTH = 20, 5
MIN_PRECISION = 0.95


def located(text: Column, pattern: str) -> Column:
    """All matches of a pattern, left to right: ``start``, ``end`` (code points) and ``value``."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("spans"))

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.length(part["value"])
        span = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"))
        return F.when(part["value"].isNull(), done).otherwise(
            F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans")))

    return F.aggregate(parts, empty, add, lambda done: done["spans"])


def _if_any(test: Column, spans: Column) -> Column:
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return F.when(test, spans).otherwise(none)


def passes_luhn(value: Column) -> Column:
    """Whether the digits of a short text pass the card checksum."""
    digits = F.reverse(F.regexp_replace(value, "[^0-9]", ""))
    places = F.transform(F.split(digits, ""), lambda d, i: F.when(
        i % 2 == 1, F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), F.coalesce(d.try_cast("int"), F.lit(0)) + 1))
        .otherwise(F.coalesce(d.try_cast("int"), F.lit(0))))
    return F.aggregate(places, F.lit(0), lambda a, b: a + b) % 10 == 0


def _digits(value: Column) -> Column:
    return F.length(F.regexp_replace(value, "[^0-9]", ""))


def strict_spans(text: Column) -> Column:
    """The strict finds of all kinds, by start, then kind: ``start``, ``rank``, ``end``, ``kind``."""
    masked = F.regexp_replace(text, r"[\x20-](?![0-9])", "\x01")
    found = [
        _if_any(F.contains(text, F.lit("@")), located(text, EMAIL)),
        F.filter(_if_any(text.rlike(r"[0-9]\.[0-9]"), located(text, IP)), lambda s: s["value"].rlike(VALID_IP)),
        F.filter(_if_any(text.rlike(CARD_START), located(masked, CARD)),
                 lambda s: (_digits(s["value"]) <= 19) & passes_luhn(s["value"])),
        F.filter(_if_any(F.contains(text, F.lit("+")), located(text, PHONE)), lambda s: _digits(s["value"]).between(9, 15)),
    ]
    ranked = [F.transform(spans, _labelled(kind)) for kind, spans in zip(KINDS, found)]
    return F.array_sort(F.concat(*ranked))


def _labelled(kind: str) -> Callable[[Column], Column]:
    return lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"),
                              s["end"].alias("end"), F.lit(kind).alias("kind"))


def _count(value: Column, others: str) -> Column:
    return F.length(F.regexp_replace(value, others, ""))


#: Format and context features of a proposal; each takes its span with the text before it.
FEATURES: dict[str, Callable[[Column], Column]] = {
    "digits": lambda s: _digits(s["value"]),
    "chars": lambda s: F.length(s["value"]),
    "dots": lambda s: _count(s["value"], r"[^.]"),
    "breaks": lambda s: _count(s["value"], r"[^\x20()/-]"),
    "groups": lambda s: F.size(F.regexp_extract_all(s["value"], F.lit("[0-9]+"), F.lit(0))),
    "first_group": lambda s: F.length(F.regexp_extract(s["value"], "[0-9]+", 0)),
    "last_group": lambda s: F.length(F.regexp_extract(s["value"], "[0-9]+$", 0)),
    "trunk_zero": lambda s: s["value"].rlike(r"^\(?0").cast("int"),
    "area_code": lambda s: s["value"].rlike(rf"^(?:[0-9]{{1,5}}[\x20./-]{{1,2}})?{_TEN}$").cast("int"),
    "date": lambda s: s["value"].rlike(r"(?<![0-9])(?:19|20)[0-9]{2}[\x20./-]+(?:[01]?[0-9]|19[0-9]{2}|20[0-9]{2})(?![0-9])"
                                       r"|(?<![0-9])[0-3]?[0-9][./-][0-3]?[0-9][./-](?:19|20)[0-9]{2}(?![0-9])").cast("int"),
    "bytes": lambda s: F.regexp_replace(s["value"], "[^0-9]+", ".").rlike(VALID_IP).cast("int"),
    "spelled_at": lambda s: s["value"].rlike(r"(?i)[(\[{]\x20?at\x20?[)\]}]").cast("int"),
    "domain": lambda s: s["value"].rlike(rf"{_DOT}[A-Za-z]{{2,}}$").cast("int"),
    "checksum": lambda s: passes_luhn(s["value"]).cast("int"),
    "context": lambda s: s["before"].rlike(CONTEXT).cast("int"),
}


def _proposed(kind: str) -> Callable[[Column], Column]:
    return lambda s: F.struct(
        s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind"),
        F.array(F.lit(float(KINDS.index(kind))), *[f(s).cast("double") for f in FEATURES.values()]).alias("x"))


def _proposals(text: Column) -> Column:
    """Loose finds with their kind and features as an array ``x``."""
    out = []
    for kind, (pattern, test) in LOOSE.items():
        spans = F.transform(_if_any(text.rlike(test), located(text, pattern)), lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"),
            F.substring(text, F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0)) + 1, F.least(s["start"], F.lit(CONTEXT_CHARS)))
            .alias("before")))
        out.append(F.transform(spans, _proposed(kind)))
    return F.concat(*out)


def _overlaps(spans: Column, one: Column) -> Column:
    return F.exists(spans, lambda s: (s["start"] < one["end"]) & (one["start"] < s["end"]))


def _tree(node, x: Column) -> Column:
    """A fitted regression tree as a CASE expression over the feature array."""
    if node.getClass().getSimpleName() == "LeafNode":
        return F.lit(float(node.prediction()))
    split = node.split()
    return (F.when(x[split.featureIndex()] <= float(split.threshold()), _tree(node.leftChild(), x))
            .otherwise(_tree(node.rightChild(), x)))


def _known_finds(docs: DataFrame) -> list[tuple[str, str, str]]:
    """Kind, value and the text before it of some strict finds."""
    share = min(1.0, SAMPLE_ROWS / max(1, docs.count()))
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    text, start = F.col("text"), F.col("s.start")
    rows = (sample.select("doc_id", "text", F.explode(F.slice(strict_spans(text), 1, DOC_FINDS)).alias("s"))
            .select("doc_id", start.alias("start"), "s.kind", F.substring(text, start + 1, F.col("s.end") - start).alias("value"),
                    F.substring(text, F.greatest(start - CONTEXT_CHARS, F.lit(0)) + 1, F.least(start, F.lit(CONTEXT_CHARS)))
                    .alias("before"))
            .where(F.length("value") <= 100).orderBy(F.xxhash64("doc_id"), "doc_id", "start", "kind").limit(FINDS).collect())
    return [(r["kind"], r["value"], r["before"]) for r in rows]


def fit_proposals(docs: DataFrame) -> Callable[[Column], Column]:
    """Learn which proposals to accept; returns a test of a feature array.

    A proposal on an example is right if the example is personal data of its kind.
    Half of the examples train the trees.  The other half sets one threshold per kind:
    of those whose accepted proposals are right in at least ``MIN_PRECISION`` of cases,
    the one that decides most examples rightly.
    """
    examples = loose_forms.examples(_known_finds(docs))
    made = docs.sparkSession.createDataFrame(pa.Table.from_pylist([
        {"tune": i % 2 == 1, "text": e.before + e.value + e.after, "kind": e.kind,
         "start": len(e.before), "end": len(e.before) + len(e.value)} for i, e in enumerate(examples)]))
    here = F.struct("start", "end")
    names = ["kind_rank", *FEATURES]
    rows = made.select("tune", "kind", F.explode(F.filter(
        _proposals(F.col("text")), lambda p: _overlaps(F.array(here), p))).alias("p"))
    rows = tables.stored(rows.select("tune", (F.col("p.kind") == F.col("kind")).cast("double").alias("label"),
                                     *[F.col("p.x")[i].alias(n) for i, n in enumerate(names)]), "proposals")
    train = VectorAssembler(inputCols=names, outputCol="features").transform(rows.where("NOT tune"))
    model = GBTClassifier(labelCol="label", maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=1).fit(train)
    trees = [(weight, tree._call_java("rootNode")) for weight, tree in zip(model.treeWeights, model.trees)]

    def margin(x: Column) -> Column:
        return F.round(reduce(lambda a, b: a + b, [F.lit(float(w)) * _tree(node, x) for w, node in trees]), 2)

    tuned = (rows.where("tune").select("kind_rank", margin(F.array(*names)).alias("m"), "label").groupBy("kind_rank", "m")
             .agg(F.sum("label").alias("good"), F.count("*").alias("n")).orderBy(F.desc("m")).collect())
    thresholds = []
    for rank in range(len(KINDS)):
        good = seen = best = 0
        threshold = float("inf")
        for row in (r for r in tuned if r["kind_rank"] == rank):
            good, seen = good + row["good"], seen + row["n"]
            if good >= MIN_PRECISION * seen and 2 * good - seen > best:
                best, threshold = 2 * good - seen, row["m"]
        thresholds.append(F.lit(threshold))
    return lambda x: margin(x) >= F.get(F.array(*thresholds), x[0].cast("int"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``strict`` and ``spans`` of every document.

    Both are arrays of ``start``, ``rank``, ``end`` and ``kind``, in code points, end
    exclusive, by start, then kind.  ``spans`` holds the strict finds and the accepted
    proposals that overlap none.  NULL and empty texts have neither.  Columns other
    than ``doc_id`` and ``text`` are ignored.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    accepted = fit_proposals(docs)
    found = docs.select("doc_id", "text", strict_spans(F.col("text")).alias("strict"))
    more = F.transform(F.filter(_proposals(F.col("text")), lambda p: accepted(p["x"])),
                       lambda p: F.struct(p["start"].alias("start"), p["rank"].alias("rank"),
                                          p["end"].alias("end"), p["kind"].alias("kind")))
    found = found.select("doc_id", "strict", more.alias("more"))
    new = F.filter("more", lambda p: ~_overlaps(F.col("strict"), p))
    return found.select("doc_id", "strict", F.array_sort(F.concat("strict", new)).alias("spans"))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: strict finds by kind and their digest, and all spans to redact."""
    found = find_personal_data(tables.load(spark, data_dir, "documents"))
    kinds = F.transform("strict", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(_written(F.col("strict")), 256).alias("base_sha256"),
                        _written(F.col("spans")).alias("spans"))
