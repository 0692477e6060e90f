"""Toxicity by a weighted finite-state grammar over clauses.

A lexical transducer first turns words into tags: insult, threat, target, negation,
reported speech, clause end or other.  Three small automata read the tags and
remember whether the clause has named a target, was just negated, or reports
what somebody said.  Their composition is one transition table.  Its arcs on insult
and threat tags emit the pattern in force, so "you idiot", "not an idiot" and "he
said idiot" count as different patterns and not as one word.

Threats, targets, negations and reporting words are short fixed lists.  Insults are
learned from labelled rows, as whole words and word beginnings that toxic documents
have and others lack.  A logistic regression over the patterns' summed weights gives
the score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.llm import tables

OTHER, END, TARGET, NEGATION, REPORT, INSULT, THREAT = range(7)

#: Function words of the grammar in English, German, French and Spanish.
WORDS = {
    TARGET: "you your yourself du dich dir dein ihr euch tu toi vous votre usted ustedes te eres",
    NEGATION: "not no never isn't aren't don't nicht kein keine nie ne pas jamais nunca jamás",
    REPORT: "said says called quoted wrote sagte schrieb nannte dit écrit appelé dijo escribió llamó",
    THREAT: "kill hurt destroy beat töten umbringen tuer frapper matar golpear",
}
NEGATION_REACH = 3
PATTERNS = 16  # insult or threat, with or without each of: target, negation, report

#: Labelled rows used for learning, at most (chosen by a hash of the id).
SAMPLE_ROWS = 20_000
#: Insult entries: word beginnings of these lengths, and whole words.
STEMS = range(4, 9)
MIN_DOCS, MIN_SHARE, MIN_LOG_ODDS, MAX_ENTRIES = 3, 0.005, 3.0, 20_000
#: Tagged words that a task remembers; the table is emptied when full.
REMEMBERED_WORDS = 50_000
_PLAIN, _PLAIN_END = (OTHER, 1.0, False), (OTHER, 1.0, True)


def _target(state: int, tag: int) -> int:
    return 0 if tag == END else int(state or tag == TARGET)


def _negated(state: int, tag: int) -> int:
    return 0 if tag == END else NEGATION_REACH if tag == NEGATION else max(0, state - 1)


def _reported(state: int, tag: int) -> int:
    return 0 if tag == END else int(state or tag == REPORT)


def compose() -> list[list[tuple[int, int]]]:
    """The product of the three automata: ``table[state][tag]`` is the next state and the emitted pattern or -1."""
    sizes = (2, NEGATION_REACH + 1, 2)
    table = []
    for state in np.ndindex(*sizes):
        row = []
        for tag in range(7):
            after = (_target(state[0], tag), _negated(state[1], tag), _reported(state[2], tag))
            pattern = -1
            if tag in (INSULT, THREAT):
                pattern = 8 * (tag == THREAT) + 4 * state[0] + 2 * (state[1] > 0) + state[2]
            row.append((int(np.ravel_multi_index(after, sizes)), pattern))
        table.append(row)
    return table


def entries_of(word: str) -> list[str]:
    """What a word can match: its beginnings and, marked by ``$``, itself."""
    return [word[:n] for n in STEMS if n <= len(word)] + [word + "$"]


@dataclass
class Grammar:
    """Insult weights and pattern coefficients; scores whole texts."""

    insults: dict[str, float]
    coefficients: np.ndarray = field(default_factory=lambda: np.zeros(PATTERNS + 1))

    def __post_init__(self) -> None:
        self.table = compose()
        self.fixed = {w: tag for tag, words in WORDS.items() for w in words.split()}
        self.known: dict[str, tuple[int, float, bool]] = {}

    def _tag(self, token: str) -> tuple[int, float, bool]:
        """Tag and weight of a token, and whether a clause ends after it."""
        word = token.strip("\"'.,;:!?()[]{}|#$%&*<>-_~`=+/\\")
        weight = max((self.insults.get(e, 0.0) for e in entries_of(word)), default=0.0)
        tag = self.fixed.get(word, INSULT if weight else OTHER)
        ends = token[-1] in ".!?;"
        # Most words are plain; they share two tuples.
        out = (tag, weight if tag == INSULT else 1.0, ends) if tag else _PLAIN_END if ends else _PLAIN
        if len(self.known) >= REMEMBERED_WORDS:
            self.known.clear()
        if len(token) < 100:
            self.known[token] = out
        return out

    def patterns(self, text: str) -> np.ndarray:
        """Summed weight of each pattern's matches, damped by a logarithm; zero for most texts."""
        known = self.known.get
        tags = [known(w) or self._tag(w) for w in text.lower().split()]
        out = np.zeros(PATTERNS)
        if not tags or max(tags)[0] < INSULT:
            return out
        state = 0
        for tag, weight, ends in tags:
            state, pattern = self.table[state][tag]
            if pattern >= 0:
                out[pattern] += weight
            if ends:
                state = self.table[state][END][0]
        return np.log1p(out)

    def fit(self, features: np.ndarray, toxic: np.ndarray, penalty: float = 1.0) -> None:
        """Logistic regression by Newton steps, with a constant term and a ridge penalty."""
        x = np.column_stack([features, np.ones(len(features))])
        ridge = np.diag([penalty] * PATTERNS + [1e-3])
        b = np.zeros(PATTERNS + 1)
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
            step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (toxic - p) - ridge @ b)
            b += step
        self.coefficients = b

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.coefficients[:-1] + self.coefficients[-1], -30, 30)))


def _entry_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and other texts of a batch have each entry."""
    grammar = Grammar({})
    for batch in batches:
        seen = [Counter(), Counter()]
        for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
            tokens = {t.strip("\"'.,;:!?()[]{}|#$%&*<>-_~`=+/\\") for t in set((text.as_py() or "").lower().split())}
            seen[toxic].update({e for w in tokens if w and w not in grammar.fixed for e in entries_of(w)})
        names = list(seen[0] | seen[1])
        yield pa.record_batch({"entry": pa.array(names, pa.string()),
                               "toxic": pa.array([seen[1][e] for e in names], pa.int64()),
                               "other": pa.array([seen[0][e] for e in names], pa.int64())})


def learn(docs: DataFrame, labels: DataFrame) -> Grammar:
    """Fit the grammar to ``labels`` (``doc_id``, ``toxic`` 0 or 1) of ``docs`` (``doc_id``, ``text``).

    Uses at most about ``SAMPLE_ROWS`` labelled rows.  Rows with a NULL label are
    left out.  Without toxic rows there are no insults, and all scores are low.
    """
    labels = labels.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, SAMPLE_ROWS / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # At most about SAMPLE_ROWS short rows, so the broadcast has a fixed bound.
    sample = tables.stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled-texts")
    n = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, other = n.get(1, 0), n.get(0, 0)
    counts = (sample.mapInArrow(_entry_counts, "entry string, toxic bigint, other bigint")
              .groupBy("entry").agg(F.sum("toxic").alias("t"), F.sum("other").alias("o")))
    odds = F.log((F.col("t") + 0.5) / (toxic + 1)) - F.log((F.col("o") + 0.5) / (other + 1))
    found = (counts.where(F.col("t") >= max(MIN_DOCS, math.ceil(MIN_SHARE * toxic))).withColumn("odds", odds)
             .where(F.col("odds") >= MIN_LOG_ODDS).orderBy(F.desc("odds"), "entry").limit(MAX_ENTRIES).collect())
    grammar = Grammar({r["entry"]: r["odds"] for r in found})

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [grammar.patterns(t.as_py() or "").tolist() for t in batch.column("text")]
            yield pa.record_batch({"toxic": batch.column("toxic"), "x": pa.array(rows, pa.list_(pa.float64()))})

    rows = sample.mapInArrow(features, "toxic int, x array<double>").collect()
    if rows:
        grammar.fit(np.array([r["x"] for r in rows]), np.array([r["toxic"] for r in rows], float))
    return grammar


def toxicity(spark: SparkSession, grammar: Grammar, text: Column) -> Column:
    """Score from 0 to 1 of a text column; NULL and empty texts score as texts without any match."""
    shared = spark.sparkContext.broadcast(grammar)

    def run(texts: pa.Array) -> pa.Array:
        g = shared.value
        return pa.array(g.score(np.array([g.patterns(t.as_py() or "") for t in texts]).reshape(-1, PATTERNS)))
    return F.arrow_udf(run, "double")(text)


def held_out(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """Whether a document is kept from learning: one of ``folds`` by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a fifth of the ids is never learned from."""
    docs = tables.load(spark, data_dir, "documents").select("doc_id", "text")
    grammar = learn(docs, tables.load(spark, data_dir, "labels").where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity(spark, grammar, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
