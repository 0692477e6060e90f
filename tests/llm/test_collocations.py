"""Collocations against plain counting of every phrase."""

import random
import re
from collections import Counter

import pytest

from auditlake.llm import collocations as C
from auditlake.llm import tables

COLUMNS = "doc_id bigint, text string, lang string, phrase string"


def by_counting(rows, top, least):
    counts, totals = {}, Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts.setdefault(lang, Counter()).update(
                    tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in often.items():
            if len(p) == 3:
                longer[p[:2]], longer[p[1:]] = max(longer[p[:2]], a), max(longer[p[1:]], a)
        found = []
        for p, a in often.items():
            if 100 * longer[p] >= 50 * a and longer[p]:
                continue
            score, _, left, right = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                        for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, rank, p.decode(), -a, left, right, totals[lang], -s)
                for rank, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def rows():
    # Invented word salad in which some phrases repeat.
    rng = random.Random(5)
    phrases = [" ".join(f"p{rng.randrange(60)}" for _ in range(rng.randint(2, 4))) for _ in range(60)]
    out = [(0, None, "en", ""), (1, "", None, ""), (2, " ,\n", "fr", ""), (3, "tic tac " * 30_000, "de", "")]
    for i in range(4, 700):
        words = [rng.choice(phrases) if rng.random() < .4 else rng.choice("abcdeFGHé") for _ in range(rng.randint(1, 40))]
        out.append((i, "".join(w + rng.choice([" ", " ", " ", "\t ", ", ", ".", "\r\n"]) for w in words),
                    rng.choice(["en", "en", "fr", None, "und"]), "a column with a clashing name"))
    return out + out[-3:]


@pytest.mark.parametrize("top, least, step, chars", [(2000, 10, 8, 1 << 22), (20, 3, 1, 5000), (7, 10, 2, 1 << 22)])
def test_equals_counting(spark, monkeypatch, top, least, step, chars):
    monkeypatch.setattr(C, "STEP", step if step > 1 else 1.5)
    monkeypatch.setattr(C, "GROUP_CHARS", chars)
    docs = spark.createDataFrame(rows(), COLUMNS).repartition(3)
    got = sorted(tuple(r) for r in C.collocations(docs, top, least).collect())
    assert got == by_counting(rows(), top, least)


def test_large_counts_stay_exact(spark):
    row = spark.createDataFrame([(3_000_000_007, 3_000_000_011, 3_000_000_019)], "a bigint, l bigint, r bigint")
    a, left, right = row.first()
    assert row.select(C._score([("l", "r")]).alias("s")).first()["s"]["score"] == 10**6 * a * a // (left * right)


def test_empty_table(spark):
    assert C.collocations(spark.createDataFrame([], COLUMNS)).count() == 0


def test_query(spark, sf0001):
    docs = [tuple(r) for r in tables.load(spark, sf0001, "documents").select("doc_id", "text", "lang").collect()]
    got = sorted(tuple(r) for r in C.document_collocations(spark, sf0001).collect())
    assert got == by_counting(docs, 2000, 10)
