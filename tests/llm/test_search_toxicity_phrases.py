"""Lexical search, toxicity and repeated phrases against plain Python, on small built rows."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from churnlens.llm import ranked_search, toxicity, word_runs

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "tu") for b in ("ra", "si", "pon", "del", "vu", "xa")]
TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def brute_runs(words, repeats=4, least=6):
    found = {}
    for period in range(1, len(words) // repeats + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j - i + period >= max(least, repeats * period):
                found.setdefault((i, j - i + period), period)
            i = max(j, i + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_of_many_texts_equal_brute_force():
    draw = random.Random(7)
    for _ in range(300):
        texts = []
        for _ in range(draw.randint(1, 5)):
            text = [draw.randint(0, draw.randint(1, 3)) for _ in range(draw.choice([0, 1, 5, 20, 80]))]
            if len(text) > 8 and draw.random() < 0.5:
                text = text[:3] + text[3 : 3 + draw.randint(1, 9)] * 9
            texts.append(text)
        repeats, least = draw.choice([2, 3, 4]), draw.choice([1, 6])
        got = word_runs.find_runs(np.array(sum(texts, []), dtype=np.uint64), np.array([len(t) for t in texts]), repeats, least)
        want = [(i, *run) for i, text in enumerate(texts) for run in sorted(brute_runs(text, repeats, least), key=lambda r: (r[0], r[2]))]
        assert [tuple(map(int, run)) for run in zip(*got)] == want


def phrase_rows():
    ends = "on and on and on and on and on"
    return {
        1: None, 2: "", 3: " \n ", 4: "one two three", 5: f"it goes {ends} until the end",
        6: "la " * 7, 7: "a b  c\ta b c\na b c a b c a", 8: "x x x x x", 9: f"{ends} {'so it is ' * 5}", 10: "é É " * 4 + "  é É",
        11: " ".join(random.Random(2).choices(WORDS, k=3_000)) + " end" * 3_000,
    }


def test_repeated_phrases_keep_their_first_period(spark):
    rows = phrase_rows()
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows.items()] * 2, "doc_id long, text string, runs int, id string")
    got = word_runs.repeated_phrases(docs.repartition(3), "doc_id", "text").collect()
    assert sorted(r["id"] for r in got) == sorted([*rows] * 2)
    for r in got:
        words = re.findall(r"[^\x20\x09-\x0D]+", rows[r["id"]] or "")
        runs = sorted(brute_runs(words), key=lambda run: (run[0], run[2]))
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(run) for run in r["runs"]] == runs and r["n_words"] == len(words)
        assert r["collapsed"] == (None if rows[r["id"]] is None else " ".join(w for i, w in enumerate(words) if i not in gone))


def test_phrase_report_names_the_most_repetitive_run(spark):
    rows = phrase_rows()
    got = {r["doc_id"]: r for r in word_runs.phrase_report(spark.createDataFrame(list(rows.items()), "doc_id long, text string")).collect()}
    assert tuple(got[9])[1:6] == (2, 9, 15, 3, 5_000) and tuple(got[7])[1:6] == (1, 0, 13, 3, 4_333)
    assert tuple(got[4])[1:6] == (0, None, None, None, None)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert (got[9]["runs_sha256"], got[9]["collapsed_sha256"]) == (digest("0,9,2\n9,15,3\n"), digest("on and so it is"))
    assert (got[1]["runs_sha256"], got[1]["collapsed_sha256"]) == (digest(""), digest(""))
    assert word_runs.phrase_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def brute_search(docs, queries, top):
    held = [(i, Counter(TERM.findall((text or "").translate(LOWER)))) for i, text in docs]
    sizes = [sum(terms.values()) for _, terms in held]
    documents, length = sum(n > 0 for n in sizes), sum(sizes)
    df = Counter(term for _, terms in held for term in terms)
    found = []
    for name, text in queries:
        scores = []
        for (i, terms), n in zip(held, sizes):
            norm = 10 + (90 * n * documents) // length
            score = sum(
                math.floor(1000 * math.log((2 * documents + 2) / (2 * df[t] + 1))) * ((10**9 * terms[t]) // (1000 * terms[t] + 8 * norm))
                for t in set(TERM.findall((text or "").translate(LOWER))) if terms[t]
            )
            if score > 0 and i is not None:
                scores.append((-score, i))
        found += [(name, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(found, key=str)


@pytest.mark.parametrize("block", [7, 8_192])
def test_search_equals_brute_force(spark, monkeypatch, block):
    draw = random.Random(5)
    common = [*WORDS[:4]] * 8 + WORDS
    docs = [(i, " ".join(draw.choices(common, k=draw.randint(0, 60)))) for i in range(300)]
    docs += [(300 + i, docs[5][1]) for i in range(40)]  # ties go by id
    docs += [(400, None), (401, ""), (402, "--- !"), (403, "Été1 KARA'lora été1"), (None, docs[7][1])]
    queries = [(f"q{i}", " ".join(draw.choices(WORDS, k=draw.randint(1, 12)))) for i in range(20)]
    queries += [("copy", docs[5][1]), ("none", None), ("unknown", "zzz"), ("odd", "été1, kara"), ("long", " ".join([*WORDS, *(f"w{i}" for i in range(90))]))]
    monkeypatch.setattr(ranked_search, "BLOCK", block)  # small blocks end with every portion
    monkeypatch.setattr(ranked_search, "QUERIES", 10)
    left = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, score int").repartition(3)
    right = spark.createDataFrame(queries + queries[:2], "item_id string, text string")
    got = ranked_search.best_documents(left, right, top=5)
    assert sorted((tuple(r) for r in got.collect()), key=str) == brute_search(docs, queries, 5)
    assert ranked_search.best_documents(left, right.limit(0)).count() == 0
    assert ranked_search.best_documents(left.limit(0), right).count() == 0


def test_network_gradients_equal_differences():
    draw = np.random.default_rng(1)
    network = toxicity.Network(np.arange(3, dtype=np.uint64))
    network.values = {name: value.astype(float) for name, value in network.values.items()}
    network.values["focus"] = draw.normal(size=2 * toxicity.STATES)
    x, sizes, labels = draw.normal(size=(6, 4, 6 * toxicity.STATES)), np.array([6, 2, 1, 5]), np.array([1.0, 0, 1, 0])

    def loss():
        p = network.forward(x, sizes)
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    slopes, by_x = network.gradients(x, sizes, labels)
    for values, slope in [*((network.values[name], slopes[name]) for name in slopes), (x, by_x)]:
        for at in draw.choice(values.size, min(8, values.size), replace=False):
            place = np.unravel_index(at, values.shape)
            kept, ends = values[place], []
            for step in (1e-4, -1e-4):
                values[place] = kept + step
                ends.append(loss())
            values[place] = kept
            assert abs((ends[0] - ends[1]) / 2e-4 - slope[place]) < 1e-6


def test_windows_cover_every_word():
    counts = np.array([0, 1, 31, 32, 33, 48, 49, 200, 0])
    owner, start, size = toxicity.windows(counts)
    covered, first = defaultdict(set), np.cumsum(counts) - counts
    for o, s, n in zip(owner, start, size):
        covered[int(o)].update(range(s - first[o], s - first[o] + n))
    assert {i: len(covered[i]) for i in range(len(counts))} == dict(enumerate(counts))
    assert all(max(covered[i]) == n - 1 for i, n in enumerate(counts) if n)


def test_toxic_texts_are_told_from_others_unseen_in_training(spark):
    draw = random.Random(3)
    # Made up for the test: two invented insults and their endings mark a toxic text.
    insults = [stem + end for stem in ("grobbel", "snurtz") for end in ("", "s", "ing", "ed")]

    def text(toxic, n=None):
        words = draw.choices(WORDS, k=n or draw.randint(20, 200))
        for _ in range(toxic * (1 + len(words) // 60)):
            words.insert(draw.randint(0, len(words)), draw.choice(insults))
        return " ".join(words)

    labels = np.array([i % 3 == 0 for i in range(600)], dtype=int)
    network = toxicity.train([text(label) for label in labels], labels, rounds=5)
    rows = [(i, text(i % 2)) for i in range(200)] + [(200, None), (201, ""), (202, " ... "), (203, text(0, 5_000) + " snurtzers " + text(0, 5_000))]
    got = {r["id"]: r for r in toxicity.score_texts(spark.createDataFrame([(*r, 1) for r in rows], "id long, text string, score int"), network).collect()}
    assert np.mean([(got[i]["score"] >= 0.5) == (i % 2 == 1) for i in range(200)]) >= 0.97
    assert all(tuple(got[i])[1:] == (0.0, None) for i in (200, 201, 202))
    assert got[203]["score"] >= 0.5 and got[203]["window"] <= 5_000 < got[203]["window"] + toxicity.WINDOW
    assert toxicity.score_texts(spark.createDataFrame([], "id long, text string"), network).count() == 0


def test_training_takes_a_bounded_number_of_labelled_texts(spark):
    docs = spark.createDataFrame([(i, "x" * (i % 50)) for i in range(300)] + [(None, "y")], "id long, text string")
    labels = spark.createDataFrame([(i, i % 3 if i % 3 < 2 else None) for i in range(300)] + [(None, 1)], "id long, label int")
    got = toxicity.labelled_sample(docs, labels, per_label=30, longest=40).toPandas()
    assert set(got["label"]) == {0, 1} and got["label"].value_counts().max() <= 30 and got["text"].str.len().between(1, 40).all()
    assert toxicity.train([], np.zeros(0)).vocabulary.size == 0
