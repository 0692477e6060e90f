"""Byte-pair encoding by a tokenization automaton.

The automaton reads tokens.  It accepts exactly the token sequences that greedy
merging would produce, so the encoding of a word is its only accepted spelling.
It starts as one state that loops on every single-byte token.  Each merge
``u v -> w`` is then added by one gadget: the state that ``u`` leads to is copied
without its ``v`` arc, ``u`` now leads to the copy, and wherever ``u`` could be read
``w`` can be read too, leading to where ``v`` led.

Written out, states times tokens would be billions of arcs.  The automaton is
kept as the list of its gadgets instead.  An arc is looked up by replaying the
few gadgets that concern it, and goes into a table the first time it is used.

Words are cut from the text as the vocabulary file's normalizer and splitter do:
composed Unicode form, white space dropped, lower case, then contractions, runs of
letters, single digits and runs of other characters.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditlake.llm import tables
from auditlake.llm.wordhash import text_chunks

#: Entries in each of a task's lookup tables; a table is emptied when full.
REMEMBERED = 200_000

_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
#: Unicode white space; Python's own split also cuts at 0x1C-0x1F.
_SPACES = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
_ODD_SPACES = re.compile("[\x1c-\x1f]")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class TokenAutomaton:
    """The automaton of one vocabulary file (a BPE model with an end-of-word suffix)."""

    def __init__(self, spec: dict):
        model = spec["model"]
        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"]
        self.labels = {str(i): token for token, i in vocabulary.items()}
        self.special = {t["content"]: str(t["id"]) for t in spec["added_tokens"]}
        self.labels |= {i: token for token, i in self.special.items()}
        self.inner = {t: i for t, i in vocabulary.items() if not t.endswith(suffix)}
        self.final = {t.removesuffix(suffix): i for t, i in vocabulary.items() if t.endswith(suffix)}
        self.letters = dict(enumerate(byte_letters()))

        n = max(vocabulary.values()) + 1
        self.longest: dict[str, int] = {}  # beginning of an inner token -> longest inner token that it starts with
        self.shorter, self.size = [-1] * n, [0] * n  # inner token -> the next shorter one it starts with, its letters
        for token, i in self.inner.items():
            before = -1
            for end in range(1, len(token) + 1):
                self.shorter[i] = before
                before = self.longest[token[:end]] = self.inner.get(token[:end], before)
            self.size[i] = len(token)
        self.leads_to = [0] * n          # token -> state
        self.born, self.left = [-1] * n, [-1] * n
        self.copied_from, self.lost = [-1], [-1]  # state -> state it copies, token it lost
        for step, pair in enumerate(model["merges"]):
            u, v = pair if isinstance(pair, list) else pair.split(" ")
            w = vocabulary[u + v]
            u, v = vocabulary[u], vocabulary[v]
            self.leads_to[w], self.born[w], self.left[w] = self.leads_to[v], step, u
            self.copied_from.append(self.leads_to[u])
            self.lost.append(v)
            self.leads_to[u] = step + 1
        self.arcs: dict[int, bool] = {}
        self.words: dict[str, str] = {}   # runs without white space
        self.pieces: dict[str, str] = {}  # the pieces that they split into

    def forget(self) -> None:
        """Empty the lookup tables."""
        for table in (self.arcs, self.words, self.pieces):
            table.clear()

    def has_arc(self, state: int, token: int) -> bool:
        """Whether a token can be read in a state; state ``s`` was made by merge ``s - 1``."""
        key = state << 20 | token
        known = self.arcs.get(key)
        if known is None:
            while True:
                if state and self.born[token] < state - 1:
                    # The token is older than the state, which copied its arc or lost it.
                    if self.lost[state] == token:
                        known = False
                        break
                    state = self.copied_from[state]
                elif self.born[token] >= 0:
                    token = self.left[token]
                else:
                    known = True
                    break
            if len(self.arcs) >= REMEMBERED:
                self.arcs.clear()
            self.arcs[key] = known
        return known

    def spell(self, word: str) -> list[int]:
        """The accepted token sequence of a word (in byte letters).

        Tries long tokens first.  Every prefix has only one accepted spelling, so
        a position found to lead nowhere is never tried again.
        """
        longest, shorter, sizes = self.longest.get, self.shorter, self.size
        final, arcs, has_arc, leads_to = self.final.get, self.arcs.get, self.has_arc, self.leads_to
        path: list[int] = []
        dead: set[int] = set()
        body, last = word[:-1], len(word) - 1  # only a final token reads the last letter
        at = state = 0
        while at <= last:
            token = final(word[at:])
            if token is not None:
                known = arcs(state << 20 | token)
                if known or known is None and has_arc(state, token):
                    path.append(token)
                    break
            end = at + 3  # most tokens are about that long
            token = longest(body[at:end])
            if token is None:
                token = longest(body[at:at + 2])
                if token is None:
                    token = longest(body[at:at + 1], -1)
            else:
                while end < last:
                    end += 1
                    more = longest(body[at:end])
                    if more is None:
                        break
                    token = more
            while True:
                if token < 0:
                    if not path:
                        raise ValueError("the vocabulary lacks a byte")
                    dead.add(at)
                    token = path.pop()
                    at -= sizes[token]
                    state = leads_to[path[-1]] if path else 0
                elif at + sizes[token] not in dead:
                    known = arcs(state << 20 | token)
                    if known or known is None and has_arc(state, token):
                        break
                token = shorter[token]
            path.append(token)
            at += sizes[token]
            state = leads_to[token]
        return path

    def _encoded(self, word: str) -> str:
        """Ids of a run without white space."""
        if len(self.words) >= REMEMBERED:
            self.words.clear()
        if word.isascii():
            lower = word.lower()
        else:
            # Each capital sigma becomes the plain small one, wherever it stands.
            lower = unicodedata.normalize("NFC", word).replace("Σ", "σ").lower()
        pieces = [lower] if lower.isalpha() and lower.isascii() else _PIECES.findall(lower)
        ids = " ".join([self.pieces.get(p) or self._spelled(p) for p in pieces])
        if len(word) < 100:
            self.words[word] = ids
        return ids

    def _spelled(self, piece: str) -> str:
        if len(self.pieces) >= REMEMBERED:
            self.pieces.clear()
        # Printable ASCII stands for itself.
        plain = piece.isascii() and piece.isprintable()
        letters = piece if plain else "".join(map(self.letters.__getitem__, piece.encode()))
        ids = " ".join(map(str, self.spell(letters)))
        if len(piece) < 100:
            self.pieces[piece] = ids
        return ids

    def encode(self, text: str) -> str:
        """Ids of a text, in decimal, joined by spaces."""
        if "<|" in text:
            parts = re.split("(" + "|".join(map(re.escape, self.special)) + ")", text) if self.special else [text]
            if len(parts) > 1:
                return " ".join(x for x in (self.special.get(p) or self.encode(p) for p in parts) if x)
        words = _SPACES.split(text) if _ODD_SPACES.search(text) else text.split()
        known = self.words.get
        return " ".join([known(w) or self._encoded(w) for w in words if w])

    def decode(self, ids: str) -> str:
        """The labels of the arcs that the ids name, joined by spaces."""
        return " ".join(map(self.labels.__getitem__, ids.split(" "))) if ids else ""


def tokenize(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode ``text`` with the vocabulary file at a path, and decode the ids again.

    Returns the other columns of ``docs`` and, replacing columns of those names,
    ``n_tokens``, ``ids`` (decimal numbers joined by one space) and ``decoded``: the
    tokens' labels with their end-of-word marks, joined by spaces, as this kind of
    vocabulary has no other decoding rule.  NULL counts as an empty text, which has no
    tokens.
    """
    with open(vocabulary, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(TokenAutomaton(json.load(file)))
    new = ["n_tokens", "ids", "decoded"]
    kept = [c for c in docs.columns if c != "text" and c not in new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        # Small output batches: ids and labels take several times the space of the text.
        for chunk in text_chunks(batches):
            ids = [automaton.encode(t.as_py() or "") for t in chunk.rows.column("text")]
            columns = [chunk.rows.column(c) for c in kept]
            columns += [pa.array([x.count(" ") + 1 if x else 0 for x in ids], pa.int64()), pa.array(ids, pa.string()),
                        pa.array(map(automaton.decode, ids), pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [*kept, *new])
        automaton.forget()  # the worker process may go on to other tasks

    fields = [docs.schema[c] for c in kept]
    added = [T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.StringType()),
             T.StructField("decoded", T.StringType())]
    return docs.select(*kept, "text").mapInArrow(run, T.StructType(fields + added))


def token_digests(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Per document: number of tokens, and digests of the ids and of the decoded text."""
    docs = tables.load(spark, data_dir, "documents").select("doc_id", "text")
    tokens = tokenize(docs, vocabulary or tables.tokenizer_file("word_bpe_49k.json"))
    return tokens.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))
