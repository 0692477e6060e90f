"""Periodic runs against a plain search for every period."""

import hashlib
import random

from pyspark.sql import functions as F

from auditlake.llm import periodic_runs as P

COLUMNS = "doc_id bigint, text string, runs string"


def by_search(words, least=12):
    """Start, length and smallest period of every run."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i > start and i + q - start >= max(least, 2 * q):
                found.setdefault((start, i + q - start), q)
            i += i == start
    return sorted((start, q, length) for (start, length), q in found.items())


def collapsed(words, runs):
    dropped = {i for start, q, length in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def texts():
    # Invented word salad with stutters of many lengths.
    rng = random.Random(3)
    out = [None, "", " \n ", "one", "one\x1fone " * 12, "é " * 11, "é " * 12, "a b " * 40_000, "x" * 50_000 + " y"]
    for _ in range(400):
        words = [f"w{rng.randrange(rng.choice([2, 3, 40]))}" for _ in range(rng.randint(1, 90))]
        for _ in range(rng.randint(0, 3)):
            at, size = rng.randrange(len(words)), rng.randint(1, 9)
            words[at:at + size] = words[at:at + size] * rng.randint(1, 7)
        out.append(rng.choice([" ", "\n", "\t  "]).join(words))
    return out


def test_runs_and_collapsed_texts(spark):
    data = list(enumerate(texts())) + [(None, "z " * 20), (10, "z " * 20)]
    docs = spark.createDataFrame([(i, t, "a column with a clashing name") for i, t in data], COLUMNS).repartition(5)
    got = sorted(((r["doc_id"] is None, r["doc_id"], [(x["start"], x["period"], x["length"]) for x in r["runs"]],
                   r["collapsed"], r["n_words"]) for r in P.periodic_runs(docs).collect()), key=str)
    expected = []
    for i, t in data:
        words = (t or "").split() if "\x1f" not in (t or "") else t.split(" ")[:-1]
        runs = [(0, 2, 80_000)] if len(words) == 80_000 else by_search(words)
        expected.append((i is None, i, runs, collapsed(words, runs), len(words)))
    assert got == sorted(expected, key=str)


def test_shorter_runs_on_request(spark):
    docs = spark.createDataFrame([(1, "a b a b c c")], "doc_id bigint, text string")
    assert [tuple(x) for x in P.periodic_runs(docs, least_words=2).first()["runs"]] == [(0, 4, 2), (4, 2, 1)]


def test_report(spark):
    text = "so " * 12 + "it goes " * 6 + "on"
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id bigint, text string")
    first, second = P.run_report(docs).orderBy("doc_id").collect()
    assert tuple(first)[1:6] == (2, 0, 12, 1, 12000)
    assert first["runs_sha256"] == hashlib.sha256(b"0,12,1\n12,12,2\n").hexdigest()
    assert first["collapsed_sha256"] == hashlib.sha256(b"so it goes on").hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(second) == (2, 0, None, None, None, None, empty, empty)


def test_empty_table(spark):
    assert P.periodic_runs(spark.createDataFrame([], COLUMNS).where(F.lit(True))).count() == 0
