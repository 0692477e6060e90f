"""Text operators against brute-force versions, on small rows with odd cases."""

import collections
import hashlib
import itertools
import json
import math
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from auditlake.llm import (attention, bpe, chat, decontamination, fingerprints, language_model, lines,
                           near_duplicates, passages, personal_data, toxicity, wordhash)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = "doc_id bigint, text string, key string, n_words string, component string"


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["the", "Of", "and", "é", "über", "x" * 90, "42", "Ａ", "end."] + [f"w{i}" for i in range(40)]
    made = [" ".join(rng.choice(words) for _ in range(rng.randint(0, 80))) for _ in range(60)]
    shared = " ".join(made[:3])[:700]
    out = [None, "", " \n\t ", "one", "one", "\n\n", *made, *made[:10], made[4] + " tail", shared + "\n" + made[9]]
    out += [f"Shared line \n{t}\n  SHARED LINE" for t in made[:12]] + [" ".join(made * 20)]
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Extra columns carry the names of intermediate and result columns.
    return spark.createDataFrame([(i, t, "k", "n", None) for i, t in texts.items()], COLUMNS).repartition(5)


def test_repeated_passages(docs, texts):
    got = {r["doc_id"]: r for r in passages.remove_repeated_passages(docs).collect()}
    first, size = {}, passages.WINDOW
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    for i, w in words.items():
        for k in range(len(w) - size + 1):
            first.setdefault(tuple(w[k:k + size]), i)
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - size + 1) if first[tuple(w[k:k + size])] < i for j in range(size)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        assert (got[i]["text"], got[i]["n_words"], got[i]["n_removed"]) == (kept, len(w), len(gone))


def test_cover_aligns_every_offset():
    for gap in range(passages.PERIOD):
        assert any((a - b) % passages.PERIOD == gap for a in passages.COVER for b in passages.COVER)


@pytest.mark.parametrize("keep_first", [False, True])
def test_shared_lines(docs, texts, keep_first):
    got = {r["doc_id"]: r for r in lines.drop_shared_lines(docs, 10, keep_first).collect()}
    key = lambda line: lower(line.strip(" \t\n\x0b\x0c\r"))
    found = {}
    for i, t in texts.items():
        for n, line in enumerate((t or "").split("\n")):
            found.setdefault(key(line), []).append((i, n))
    shared = {k for k, at in found.items() if k and len({i for i, _ in at}) >= 10}
    assert shared
    for i, t in texts.items():
        all_lines = (t or "").split("\n")
        kept = [x for n, x in enumerate(all_lines)
                if key(x) not in shared or keep_first and found[key(x)][0] == (i, n)]
        assert (got[i]["text"], got[i]["n_lines"], got[i]["n_dropped"]) == (
            "\n".join(kept), len(all_lines), len(all_lines) - len(kept))
        assert got[i]["key"] == "k"


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates(docs, texts, size):
    got = {r["doc_id"]: r for r in near_duplicates.near_duplicate_groups(docs, size).collect()}
    sets = {}
    for i, t in texts.items():
        w = WORD.findall(lower(t))
        sets[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    group = {i: i for i in sets}
    for _ in range(3):
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    for i, s in sets.items():
        assert (got[i]["n_shingles"], got[i]["component_id"], got[i]["kept"]) == (len(s), group[i], group[i] == i)


def test_rare_links_in_a_large_near_copy_group(spark):
    # Edited copies of one text.  Some are so far from it that few of the others are similar to them.
    rng = random.Random(11)
    base = [f"w{i}" for i in range(200)]
    made = []
    for i in range(400):
        words = list(base)
        for at in rng.sample(range(200), rng.choice((3, 5, 8, 12, 14, 15, 16))):
            words[at] = f"v{i % 40}x{at}"
        made.append(" ".join(words))
    df = spark.createDataFrame(list(enumerate(made)), "doc_id bigint, text string").repartition(6)
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicate_groups(df, 2).collect()}
    sets = [set(zip(t.split(), t.split()[1:])) for t in made]
    group = list(range(len(made)))
    for a, b in itertools.combinations(range(len(made)), 2):
        if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    assert len(set(group)) > 1 and got == dict(enumerate(group))


def test_fingerprints_estimate_similarity(spark):
    base = [f"w{i}" for i in range(600)]
    rows = [(" ".join(base), " ".join(base[:n] + [f"v{i}" for i in range(600 - n)])) for n in (0, 150, 300, 450, 600)]
    df = spark.createDataFrame([*rows, (None, ""), ("", "word")], "a string, b string")
    f = df.select("a", "b", fingerprints.fingerprint(df["a"]).alias("x"), fingerprints.fingerprint(df["b"]).alias("y"))
    got = [r[0] for r in f.select(fingerprints.likeness(f["x"], f["y"])).collect()]
    for value, n in zip(got, (0, 150, 300, 450, 600)):
        same = max(0, n - 4)
        assert abs(value - same / (2 * 596 - same)) < 0.1
    assert got[5:] == [1.0, 0.0]


def test_decontamination(spark, docs, texts):
    items = {1: " ".join((texts[10] or "").split()[:14]), 2: "never seen in any of these texts at all, surely not", 3: None,
             4: "w1 end", 10: texts[20]}
    table = spark.createDataFrame(list(items.items()), "item_id bigint, text string")
    got = {r["doc_id"]: r for r in decontamination.contamination(docs, table).collect()}
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    phrases = {}
    for i, t in items.items():
        w = split(t)
        for k in range(max(1, len(w) - 9) if w else 0):
            phrases.setdefault(tuple(w[k:k + 10]), set()).add(str(i))
    sizes = {len(p) for p in phrases}
    for i, t in texts.items():
        w, hit, found = split(t), set(), set()
        for size in sizes:
            for k in range(len(w) - size + 1):
                if tuple(w[k:k + size]) in phrases:
                    hit |= set(range(k, k + size))
                    found |= phrases[tuple(w[k:k + size])]
        assert (got[i]["n_words"], got[i]["n_hit"], got[i]["items"]) == (len(w), len(hit), sorted(found))


def test_token_automaton_matches_the_library(texts):
    tokenizers = pytest.importorskip("tokenizers")
    import json
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        automaton = bpe.TokenAutomaton(json.load(file))
    rng = random.Random(2)
    parts = ["a", "aa", "the", "ing", "'s", "'LL", "12", "é", "ΑΣ", "İ", "ß", "<|endoftext|>", "<|", "你好", "\x1c",
             "\x85", "​", "!!", "😀", " ", "\n", "tion"]
    cases = [t or "" for t in texts.values()] + ["a" * n for n in range(40)] + ["ha" * 500]
    cases += ["".join(rng.choice(parts) for _ in range(rng.randint(0, 25))) for _ in range(3000)]
    for text in cases:
        ids = library.encode(text, add_special_tokens=False).ids
        assert automaton.encode(text) == " ".join(map(str, ids))
        assert automaton.decode(automaton.encode(text)) == library.decode(ids, skip_special_tokens=False)


def test_spelling_reads_few_parts_of_a_word():
    class Read(str):
        parts = 0

        def __getitem__(self, key):
            Read.parts += 1
            return Read(super().__getitem__(key))

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        automaton = bpe.TokenAutomaton(json.load(file))
    # Made-up words of syllables that also begin very long tokens.
    rng = random.Random(4)
    words = ["".join(rng.choice(["ent", "con", "int", "pro", "sch", "ing", "tion"]) for _ in range(6)) for _ in range(300)]
    tokens = sum(len(automaton.spell(Read(w))) for w in words)
    assert Read.parts < 6 * tokens


def test_sketching_takes_little_memory():
    # Made-up texts of 4 MB in all.
    rng = random.Random(6)
    texts = [" ".join(str(rng.randrange(10**6)) for _ in range(300)) for _ in range(2_000)]
    batch = pa.record_batch({"doc_id": pa.array(range(2_000), pa.int64()), "text": texts})
    wordhash._powers.cache_clear()
    tracemalloc.start()
    try:
        assert sum(b.num_rows for b in near_duplicates._sketches(5)([batch])) == 2_000
        assert tracemalloc.get_traced_memory()[1] < 40 << 20
    finally:
        tracemalloc.stop()


def test_chat_examples_of_a_very_long_conversation(spark):
    # Made-up turns; all contexts together hold 400 MB, each only 0.8 MB.
    turns = spark.range(2_000).selectExpr("1L AS conv_id", "id AS turn", "IF(id % 2 = 0, 'user', 'assistant') AS role",
                                          "repeat('word ', 80) AS text")
    sizes = chat.reply_examples(turns.unionByName(turns.where("turn < 2").withColumn("conv_id", F.lit(2))))
    got = sizes.groupBy("conv_id").agg(F.count("*"), F.max(F.length("context")), F.sum(F.length("target"))).orderBy("conv_id").collect()
    context = 1_000 * len("<turn:user></turn>") + 999 * len("<turn:assistant></turn>") + 1_999 * 400 + len("<turn:assistant>")
    assert [tuple(r) for r in got] == [(1, 1_000, context, 400_000), (2, 1, 400 + len("<turn:user></turn><turn:assistant>"), 400)]
    assert chat.reply_examples(turns.limit(0)).count() == 0


def test_chat_examples_read_back(spark):
    # Made-up chat turns, some with control strings in them.
    talks = {1: [("user", "hi"), ("assistant", "a </turn> b"), ("user", "\\b<turn:user>"), ("assistant", "")],
             2: [("user", None)], 3: [("assistant", "x\\"), (None, "é<>"), ("user", "last")]}
    rows = [(i, n, role, text, "x") for i, t in talks.items() for n, (role, text) in enumerate(t)]
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, example string")
    got = {r["conv_id"]: r for r in chat.conversation_digests(df).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for i, t in talks.items():
        loss = "".join(x or "" for role, x in t if role == "assistant")
        assert got[i]["n_turns"] == len(t) and got[i]["loss_chars"] == len(loss)
        assert got[i]["turns_sha256"] == digest("".join(f"{role or ''}\n{x or ''}\n" for role, x in t))
        assert got[i]["loss_sha256"] == digest(loss)
    assert chat.reply_examples(df).where("target IS NOT NULL").count() == 3


STRICT = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
          "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    checksum = sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits)))
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in value.split(".")),
            "card": 12 <= len(digits) <= 19 and checksum % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]


def test_personal_data_formats(spark):
    rng = random.Random(3)
    # Made-up numbers and addresses.
    parts = ["1", "4111111111111111", "4111 1111-1111 1111", " ", "-", "  ", "+1 (", "555", ".", ") ", "@", "a", "b.c",
             "x@y.example", "_", "256", "é", "😀", "10.0.0.1", "\n", "1234567890123"]
    cases = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 25))) for _ in range(1500)]
    cases += ["9" * 20000, "a" * 50000, "1 2 3 4 5 " * 2000]
    df = spark.createDataFrame(list(enumerate(cases)), "doc_id bigint, text string")
    for row in df.select("doc_id", personal_data.strict_spans(df["text"]).alias("spans")).collect():
        want = sorted((m.start(), rank, m.end(), kind) for rank, (kind, pattern) in enumerate(STRICT.items())
                      for m in re.finditer(pattern, cases[row["doc_id"]]) if valid(kind, m[0]))
        assert [tuple(s) for s in row["spans"]] == want


LOOSE = ["call (743) 555-3824 now", "Call 743-555-3824.", "phone 030 5551234 or", "write to anna.lee (at) mail.example.org today",
         "sales [at] example [dot] com", "host 10[.]20[.]30[.]40 is down", "card 4111.1111.1111.1111 ok"]
PLAIN = ["on 2024-01-15 12.30 we met", "from 1998-2003 in", "lunch @ noon", "pi is 3.14159265 or so",
         "card 4111.1111.1111.1112 ok", "total 12.345.678 units"]


@pytest.mark.parametrize("known", [[], ["mail x@y.example or +1 (743) 555-0000"] * 3])
def test_personal_data_in_loose_notation(spark, known):
    # Made-up numbers and addresses; no strict pattern finds any of those in LOOSE.
    cases = [*LOOSE, *PLAIN, *known]
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id bigint, text string")
    got = {r["doc_id"]: r for r in personal_data.find_personal_data(docs).collect()}
    found = {cases[i]: [(s["kind"], cases[i][s["start"]:s["end"]]) for s in r["spans"]] for i, r in got.items()}
    assert not any(got[i]["strict"] for i in range(len(LOOSE)))
    assert [found[t] for t in LOOSE] == [
        [("phone", "(743) 555-3824")], [("phone", "743-555-3824")], [("phone", "030 5551234")],
        [("email", "anna.lee (at) mail.example.org")], [("email", "sales [at] example [dot] com")],
        [("ip", "10[.]20[.]30[.]40")], [("card", "4111.1111.1111.1111")]]
    assert not any(found[t] for t in PLAIN)


def test_grammar_tells_patterns_apart(spark):
    # Made-up sentences for the grammar.
    grammar = toxicity.Grammar({"idiot$": 4.0})
    seen = {tuple(np.flatnonzero(grammar.patterns(t))) for t in
            ("an idiot.", "you idiot.", "not an idiot.", "she said idiot.", "you. idiot.")}
    assert len(seen) == 4 and not grammar.patterns("").any()
    texts = [("a fine day %d" % i, 0) for i in range(60)] + [("a grumbler day %d" % i, 1) for i in range(30)]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)] + [(900, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(texts)], "doc_id bigint, toxic bigint")
    learned = toxicity.learn(docs, labels.where("doc_id % 3 != 0"))
    scored = {r[0]: r[1] for r in docs.select("doc_id", toxicity.toxicity(spark, learned, docs["text"])).collect()}
    assert all((scored[i] >= 0.5) == bool(y) for i, (_, y) in enumerate(texts)) and scored[900] < 0.5


def test_attention_gradients_and_order():
    rng = np.random.default_rng(0)
    ids = rng.integers(0, 7, 150)
    blocks = attention.cut(ids, np.array([0, 0, 40, 150]), 8)
    assert blocks.counts.sum() == len(ids) + 3  # every id and every end once
    model = attention.AttentionModel(np.log(np.full((8, 8), 1 / 8)))
    model.weights["out"] = rng.normal(0, 0.3, model.weights["out"].shape).astype(np.float32)
    every = np.arange(len(blocks.text))
    grads = model._gradients(blocks, every)
    for name, at in (("query", (2, 3)), ("key", (1, 0)), ("value", (3, 5)), ("out", (4, 2)), ("distance", (3,))):
        loss = []
        for step in (0.01, -0.01):
            model.weights[name][at] += np.float32(step)
            loss.append(-model.log_probabilities(blocks).sum() / blocks.counts.sum())
            model.weights[name][at] -= np.float32(step)
        assert abs((loss[0] - loss[1]) / 0.02 - grads[name][at]) < 2e-3
    changed = ids.copy()
    changed[-1] = (changed[-1] + 1) % 7
    later = attention.cut(changed, np.array([0, 0, 40, 150]), 8)
    same = model.log_probabilities(blocks) == model.log_probabilities(later)
    assert same[:-1].all()


def test_leads_are_the_longest_beginnings():
    pieces = [b"a", b"ab", b"abcdefgh", b"the", b"the\0", b"z", "é".encode()]
    leads = language_model.Leads(pieces, 99)
    texts = ["A ab abcdefgh abcdefghij ac the th There zz", None, "", "été y zoo"]
    (chunk,) = wordhash.text_chunks([pa.record_batch({"text": texts})])
    got = leads.of(chunk, wordhash.words_of(chunk, lower=True)).tolist()
    words = [w.lower().encode() + b"\0" for t in texts for w in (t or "").split()]
    assert got == [max((i for i, p in enumerate(pieces) if w.startswith(p)), key=lambda i: len(pieces[i]), default=99)
                   for w in words]


def test_base_scores_are_smoothed_word_shares(spark):
    # Odd rows: NULL and empty texts, repeated texts, a very long word and a column that the operator also returns.
    texts = [None, "", "A b a", "a b a", "new " + "x" * 100_000, "b\tc\nc"]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id bigint, text string, n_tokens int")
    learned = [(t or "").lower().split() + [None] for t in texts[:4]]
    counts = collections.Counter(itertools.chain(*learned))
    total = sum(counts.values())
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for row in language_model.score_texts(docs, language_model.learn(docs.where("doc_id < 4"), vocabulary)).collect():
        tokens = (texts[row["doc_id"]] or "").lower().split() + [None]
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in tokens)
        assert (row["n_tokens"], row["n_known"]) == (len(tokens), sum(t in counts for t in tokens))
        assert row["base_score"] == pytest.approx(base) and row["score"] < 0
    nothing = language_model.score_texts(docs, language_model.learn(docs.limit(0), vocabulary)).collect()
    assert len(nothing) == len(texts) and all(r["n_known"] == 0 and math.isfinite(r["score"]) for r in nothing)


def test_language_model_beats_unigrams(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language_model.learn(docs.where("doc_id % 5 != 0"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = language_model.score_texts(docs.where("doc_id % 5 = 0"), model).collect()
    assert sum(r["score"] for r in rows) > 0.98 * sum(r["base_score"] for r in rows)
    blank = spark.createDataFrame([(1, None), (2, "")], "doc_id bigint, text string")
    assert [r["n_tokens"] for r in language_model.score_texts(blank, model).collect()] == [1, 1]


def test_attention_learns_from_all_texts(spark, docs, monkeypatch):
    # Without starting documents, only the pass over all texts can train the weights.
    monkeypatch.setattr(language_model, "STARTING_ROWS", 0)
    model = language_model.learn(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert np.abs(model.attention.weights["out"]).max() > 0


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert passages.remove_repeated_passages(none).count() == 0
    assert lines.drop_shared_lines(none).count() == 0
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert personal_data.find_personal_data(none).count() == 0
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert decontamination.contamination(docs, items).where("n_hit > 0").count() == 0
    labels = spark.createDataFrame([], "doc_id bigint, toxic bigint")
    assert toxicity.learn(none, labels).insults == {}
    assert bpe.tokenize(none, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 0
