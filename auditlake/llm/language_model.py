"""Probability of whole texts under a language model learned from the corpus.

A word's *lead* is the longest of some subword vocabulary entries that begins it.
The model spells a word in two steps.  A causal attention model gives the
probability of the lead after the leads before it.  The rest of the word, given its
lead, follows the word's share in the corpus.  Word counts come from all training
texts.  So do the choice of leads and the table of neighbouring leads that the
attention model starts from.  Its weights start on a sample; then every partition
trains a copy of them on all its texts, and the copies' mean is kept.

Word counts do not fit in a task's memory.  The ``FREQUENT_WORDS`` most common
words are looked up in place, which also keeps them out of the shuffle.  All others
are joined with the count table.
"""

from __future__ import annotations

import copy
import json
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.llm import tables
from auditlake.llm import wordhash as W
from auditlake.llm.attention import AttentionModel, Blocks, cut
from auditlake.llm.bpe import byte_letters

LEADS = 126                    # vocabulary entries that may lead a word
OTHER, END, IDS = 126, 127, 128
FREQUENT_WORDS = 1 << 17
SMOOTHING = 0.1
#: Documents that give one block each to start the attention weights, before all texts train them.
STARTING_ROWS = 20_000
STEP = 0.003                   # learning rate over all texts
_LONGEST = 8                   # bytes of a lead
_FIRST_BYTES = np.array([2**64 - 256 ** (_LONGEST - n) for n in range(_LONGEST + 1)], np.uint64)


class Leads:
    """Finds the longest of some byte strings (up to ``_LONGEST`` bytes) that begins a word.

    A word's first eight bytes are read as one number.  The words that a string begins
    are then a range of numbers, so one search among the ranges' edges finds the lead.
    Zero bytes fill up shorter words: a string that ends with one stands for a whole word.
    """

    def __init__(self, pieces: list[bytes], other: int):
        low = [int.from_bytes(p.ljust(_LONGEST, b"\0")) for p in pieces]
        high = [n + 256 ** (_LONGEST - len(p)) for n, p in zip(low, pieces)]
        self.edges = np.array(sorted({0, *low, *(n for n in high if n < 2**64)}), np.uint64)
        self.ids = np.full(len(self.edges), other)
        place = {int(edge): i for i, edge in enumerate(self.edges)}
        for i in sorted(range(len(pieces)), key=lambda i: len(pieces[i])):  # longer strings overwrite shorter ones
            self.ids[place[low[i]]:place.get(high[i])] = i

    def of(self, chunk: W.TextChunk, words: W.Words) -> np.ndarray:
        """The lead of every word of a chunk, in lower case; ``other`` where none begins it."""
        data = np.concatenate([W.LOWER[chunk.data], np.zeros(_LONGEST, np.uint8)])
        eights = np.ndarray(len(chunk.data) + 1, ">u8", data, strides=(1,))[words.start].astype(np.uint64)
        eights &= _FIRST_BYTES[np.minimum(words.end - words.start, _LONGEST)]
        return self.ids[np.searchsorted(self.edges, eights, "right") - 1]


def _sampled(docs: DataFrame, n_docs: int, rows: int) -> DataFrame:
    share = min(1.0, rows / max(1, n_docs))
    return docs.where(F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1_000_000)) < int(share * 1_000_000))


def _common(counts: dict[bytes, int], entries: set[bytes], at_least: int) -> list[bytes]:
    """The entries that begin ``at_least`` words each; a rarer one hands its words to the next shorter one."""
    levels = [Counter() for _ in range(_LONGEST + 1)]
    for piece, n in counts.items():
        levels[len(piece)][piece] = n
    kept = []
    for size in range(_LONGEST, 0, -1):
        for piece, n in levels[size].items():
            if n >= at_least and piece in entries:
                kept.append(piece)
            else:
                levels[size - 1][piece[:-1]] += n
    return sorted(kept)


def choose_leads(docs: DataFrame, vocabulary: str) -> Leads:
    """The vocabulary entries that split the words of the documents into the most even groups."""
    with open(vocabulary, encoding="utf-8") as file:
        model = json.load(file)["model"]
    byte = {letter: i for i, letter in enumerate(byte_letters())}
    suffix, found = model["end_of_word_suffix"], set()
    for entry in model["vocab"]:
        letters = entry.removesuffix(suffix)
        if letters and byte.keys() >= set(letters):
            found.add(bytes(map(byte.get, letters)) + b"\0" * (letters != entry))
    pieces = sorted(p for p in found if len(p) <= _LONGEST)
    shared = docs.sparkSession.sparkContext.broadcast(Leads(pieces, len(pieces)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(pieces) + 1, np.int64)
        for chunk in W.text_chunks(batches):
            found += np.bincount(shared.value.of(chunk, W.words_of(chunk)), minlength=len(found))
        used = np.flatnonzero(found[:-1])
        yield pa.record_batch({"piece": pa.array(used, pa.int32()), "n": found[used]})

    rows = docs.select("text").mapInArrow(run, "piece int, n bigint").groupBy("piece").agg(F.sum("n").alias("n")).collect()
    counts = {pieces[r["piece"]]: r["n"] for r in rows}  # at most the vocabulary's size
    low, high = 0, sum(counts.values()) + 1
    while high - low > 1:  # the smallest bound that leaves no more than LEADS entries
        middle = (low + high) // 2
        low, high = (low, middle) if len(_common(counts, set(pieces), middle)) <= LEADS else (middle, high)
    return Leads(_common(counts, set(pieces), high), OTHER)


def _counts(leads: Leads):
    """Distinct words of a chunk with lead and count; rows with lead -1 count neighbouring leads instead."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in W.text_chunks(batches, size=1 << 22):
            words = W.words_of(chunk, lower=True)
            lead = leads.of(chunk, words)
            order = np.argsort(words.hash)
            runs = W.run_starts(words.hash[order])
            blocks = np.concatenate([[0], np.cumsum(words.count + 1)])
            line = np.full(blocks[-1] + 1, END)
            line[np.arange(len(lead)) + words.text_of() + 1] = lead
            pairs = np.bincount(line[:-1] * IDS + line[1:], minlength=IDS * IDS)
            used = np.flatnonzero(pairs)
            yield pa.record_batch({
                "word": np.concatenate([words.hash[order[runs]].view(np.int64), used]),
                "lead": pa.array(np.concatenate([lead[order[runs]], np.full(len(used), -1)]), pa.int32()),
                "n": np.concatenate([np.diff(np.append(runs, len(order))), pairs[used]])})
    return run


def _starting_blocks(leads: Leads, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in W.text_chunks(batches):
            words = W.words_of(chunk, lower=True)
            blocks = cut(leads.of(chunk, words), words.first, IDS)
            first = W.run_starts(blocks.text)
            size = np.diff(np.append(first, len(blocks.text)))
            pick = first + np.random.default_rng(seed + len(chunk.data)).integers(0, size)
            yield pa.record_batch({name: [row.astype(np.uint8).tobytes() for row in getattr(blocks, name)[pick]]
                                   for name in ("seen", "target", "counts")})
    return run


def _trained(shared):
    """Train a copy of the attention weights on all texts of a partition; gives them times its number of blocks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leads, start = shared.value
        attention, n = copy.deepcopy(start), 0
        for chunk in W.text_chunks(batches):
            words = W.words_of(chunk, lower=True)
            blocks = cut(leads.of(chunk, words), words.first, IDS)
            attention.train(blocks, epochs=1, rate=STEP)
            n += len(blocks.text)
        if n:
            flat = np.concatenate([w.ravel() for w in attention.weights.values()]).astype(float)
            yield pa.record_batch({"place": np.arange(len(flat)), "total": flat * n, "blocks": np.full(len(flat), n)})
    return run


def _train_on_all(docs: DataFrame, leads: Leads, attention: AttentionModel) -> None:
    """Replace the attention weights by the mean of the partitions' trained copies, weighted by their blocks."""
    shared = docs.sparkSession.sparkContext.broadcast((leads, attention))
    means = (docs.select("text").mapInArrow(_trained(shared), "place bigint, total double, blocks bigint")
             .groupBy("place").agg((F.sum("total") / F.sum("blocks")).alias("mean")).orderBy("place").toArrow())
    flat, at = means["mean"].to_numpy().astype(np.float32), 0
    for name, old in attention.weights.items() if len(flat) else ():
        attention.weights[name] = flat[at:at + old.size].reshape(old.shape)
        at += old.size


@dataclass
class LanguageModel:
    """Corpus counts, the attention model, and how many training tokens there were."""

    leads: Leads
    words: DataFrame           # word (hash), n
    attention: AttentionModel
    lead_cost: np.ndarray      # log10 of each lead's smoothed total
    frequent: tuple[np.ndarray, np.ndarray]
    n_tokens: int
    n_distinct: int
    n_ends: int


def learn(docs: DataFrame, vocabulary: str) -> LanguageModel:
    """Fit to all texts of ``docs`` (``doc_id``, ``text``); ``vocabulary`` is a BPE file with word-end marks."""
    n_docs = docs.count()
    leads = choose_leads(docs, vocabulary)
    counts = tables.stored(docs.select("text").mapInArrow(_counts(leads), "word bigint, lead int, n bigint")
                           .groupBy("word", "lead").agg(F.sum("n").alias("n")), "word-counts")
    words = counts.where("lead >= 0")
    totals = {r["lead"]: r for r in words.groupBy("lead").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()}
    lead_cost = np.full(IDS, np.log10(SMOOTHING))
    for lead, r in totals.items():
        lead_cost[lead] = np.log10(r["n"] + SMOOTHING * (r["v"] + 1))

    pairs = np.full((IDS, IDS), 0.01)
    for r in counts.where("lead = -1").collect():  # at most IDS squared rows
        pairs[r["word"] // IDS, r["word"] % IDS] += r["n"]
    attention = AttentionModel(np.log(pairs / pairs.sum(axis=1, keepdims=True)))
    rows = _sampled(docs, n_docs, STARTING_ROWS).select("text").mapInArrow(
        _starting_blocks(leads, 5), "seen binary, target binary, counts binary").collect()
    if rows:
        part = [np.frombuffer(b"".join(r[i] for r in rows), np.uint8).reshape(len(rows), -1) for i in range(3)]
        attention.train(Blocks(part[0].astype(int), part[1].astype(int), part[2].astype(bool), np.arange(len(rows))))
    _train_on_all(docs, leads, attention)

    top = words.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).select("word", "n").toArrow()
    order = np.argsort(top["word"].to_numpy().view(np.uint64))
    frequent = (top["word"].to_numpy().view(np.uint64)[order], top["n"].to_numpy()[order])
    return LanguageModel(leads, words.select("word", "n"), attention, lead_cost, frequent,
                         sum(r["n"] for r in totals.values()) + n_docs,
                         sum(r["v"] for r in totals.values()) + (n_docs > 0), n_docs)


_PARTS = "doc_id bigint, n_words bigint, n_known bigint, weight double, leads double, rare array<struct<word:bigint,times:int>>"


def _parts(shared):
    """Per text: frequent words' part of the score, the leads' part, and the words still to be looked up."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leads, attention, lead_cost, (known, times) = shared.value
        for chunk in W.text_chunks(batches):
            n = chunk.rows.num_rows
            words = W.words_of(chunk, lower=True)
            lead, text = leads.of(chunk, words), words.text_of()
            blocks = cut(lead, words.first, IDS)
            spelled = np.bincount(blocks.text, attention.log_probabilities(blocks), n) / np.log(10)
            spelled -= np.bincount(text, lead_cost[lead], n)
            at = W.in_sorted(words.hash, known)
            found = at >= 0
            weight = np.bincount(text[found], np.log10(times[at[found]] + SMOOTHING), n)
            rare = np.lexsort((words.hash[~found], text[~found]))
            word, owner = words.hash[~found][rare], text[~found][rare]
            runs = np.flatnonzero(np.concatenate([[True], (word[1:] != word[:-1]) | (owner[1:] != owner[:-1])])) if len(word) else rare
            offsets = np.searchsorted(owner[runs], np.arange(n + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(
                [pa.array(word[runs].view(np.int64)), pa.array(np.diff(np.append(runs, len(word))), pa.int32())], ["word", "times"]))
            yield pa.record_batch({
                "doc_id": chunk.rows.column("doc_id"), "n_words": words.count,
                "n_known": np.bincount(text[found], minlength=n), "weight": pa.array(weight, pa.float64()), "leads": spelled, "rare": lists})
    return run


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` (log10 probabilities) of every text.

    Tokens are the words, with A-Z as a-z, and one end.  ``n_known`` of them occur in
    the training texts.  ``base_score`` is the smoothed unigram probability, ``score``
    the model's.  NULL and empty texts are just an end.  ``doc_id`` must be unique.
    """
    sc = docs.sparkSession.sparkContext
    shared = sc.broadcast((model.leads, model.attention, model.lead_cost, model.frequent))
    parts = tables.stored(docs.select("doc_id", "text").mapInArrow(_parts(shared), _PARTS), "score-parts")
    rare = parts.select("doc_id", F.explode("rare").alias("r")).select("doc_id", "r.word", "r.times")
    looked_up = (rare.join(model.words, "word", "left").groupBy("doc_id").agg(
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("more_weight"),
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("more_known")))
    weight = F.col("weight") + F.coalesce("more_weight", F.lit(0.0))
    tokens = F.col("n_words") + 1
    scale = float(np.log10(model.n_tokens + SMOOTHING * (model.n_distinct + 1)))
    end = float(np.log10(model.n_ends + SMOOTHING))
    return parts.join(looked_up, "doc_id", "left").select(
        "doc_id", tokens.alias("n_tokens"),
        (F.col("n_known") + F.coalesce("more_known", F.lit(0)) + int(model.n_ends > 0)).alias("n_known"),
        (weight + end - tokens * scale).alias("base_score"), (weight + F.col("leads")).alias("score"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a tenth of the ids is never learned from."""
    docs = tables.load(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    model = learn(docs.where(~held_out), tables.tokenizer_file("word_bpe_49k.json"))
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"), "base_score", "score")
