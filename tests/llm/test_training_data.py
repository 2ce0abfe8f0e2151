"""The training-data jobs against plain Python and the libraries, on small built rows."""

import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from churnlens.llm import fingerprints, jaccard, language, line_runs, neighbours, packing, passages, pieces, warc

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "tu") for b in ("ra", "si", "pon", "del", "vu", "xa")]


def text_of(seed, n, per_line=12):
    draw = random.Random(seed)
    words = [draw.choice(WORDS) for _ in range(n)]
    return "\n".join(" ".join(words[i : i + per_line]) for i in range(0, n, per_line))


@pytest.fixture(scope="module")
def odd_texts():
    """Nulls, empty, short, very long, repeated, near copies and unusual characters."""
    base = text_of(1, 120)
    near = [base.replace(w, "changed", 1) for w in base.split()[::17]]
    return [None, "", " ", "a", "one two", base, base, *near, text_of(2, 60), text_of(3, 20_000), "x" * 30_000,
            "  two  spaces   three\tand\r\nbreaks ", "Ünïcödé 日本語 \U0001f600 ▁ <s>", "\n\n\n", "² ³ 12", "end "]


@pytest.fixture(scope="module")
def docs(spark, odd_texts):
    rows = [(i * 3, t, None if i % 5 == 0 else "en", "s", None) for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def test_piece_ids_and_text_equal_the_library(docs, odd_texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    got = by_id(pieces.decode(pieces.encode(docs, "doc_id", "text", path), "doc_id", path))
    for i, text in enumerate(odd_texts):
        assert got[i * 3]["ids"] == model.encode(text or "")
        assert got[i * 3]["text"] == model.decode(model.encode(text or ""))


def test_packed_pieces_hold_every_token_once(docs, odd_texts):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    cut = packing.token_pieces(docs, "doc_id", "text", os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "byte_bpe_50k.json"), 64)
    rows = packing.pack(cut, capacity=64).collect()
    joined, sequences = defaultdict(dict), defaultdict(list)
    for r in rows:
        assert r["length"] * 4 == len(r["ids"])
        joined[r["doc_id"]][r["start"]] = np.frombuffer(r["ids"], "<u4").tolist()
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(odd_texts):
        found = joined[i * 3]
        assert sum((found[s] for s in sorted(found)), []) == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64


def test_added_tokens_in_a_text_are_single_ids(spark):
    ranks, vocabulary = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.tiktoken", "byte_bpe_50k.json"))
    # Made up for the test: texts that hold the end-of-text mark.
    texts = ["one <|endoftext|> two<|endoftext|>", "<|endoftext|>" + " " * packing.GAP + "three", "<|endoftext"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(packing.token_pieces(docs, "doc_id", "text", ranks, vocabulary, capacity=200_000))
    tokenizer = Tokenizer.from_file(vocabulary)
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(got[i]["ids"], "<u4").tolist() == [*ids, 0]
        assert ids.count(50256) == text.count("<|endoftext|>")


def test_plan_is_close_to_the_least_possible():
    draw = random.Random(4)
    histogram = {n: draw.randint(1, 40) for n in draw.sample(range(1, 700), 300)}
    plan = packing.sequence_plan(histogram, 2048)
    held = defaultdict(int)
    for layout, uses in plan.items():
        assert sum(length * n for length, n in layout) <= 2048
        for length, n in layout:
            held[length] += n * uses
    assert held == histogram
    assert sum(plan.values()) <= -(-sum(length * n for length, n in histogram.items()) // 2048) + 1


def test_similar_documents_equal_brute_force(docs, odd_texts):
    sets = {}
    for i, text in enumerate(odd_texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())
        sets[i * 3] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    got = by_id(jaccard.similar_documents(docs), "id")
    assert {i: (r["n_shingles"], r["component"]) for i, r in got.items()} == {i: (len(sets[i]), group[i]) for i in sets}


def test_later_line_runs_go_and_first_ones_stay(spark):
    run = "first line\nsecond line\nthird line\nfourth line"
    rows = [(1, f"own a\n{run}\nown b"), (2, f"own c\n{run}"), (3, "first line\nown d"), (4, None), (5, ""), (6, "same\nsame\nsame\nsame"), (7, "own e\n\n\nown f")]
    got = by_id(line_runs.drop_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string"), removed="lines"))
    assert {i: r["text"] for i, r in got.items()} == dict(rows) | {2: "own c", 6: "same"}
    assert got[2]["lines"] == [1, 2, 3, 4]


def test_repeated_long_lines_and_pairs_go(spark):
    passage, unspaced = text_of(10, 55, 55), "".join(chr(0x4E00 + 37 * i) for i in range(25))
    rows = [(1, passage), (2, f"own a\n{passage}\nown b"), (3, passage), (4, f"own c\n{unspaced}"), (5, f"{unspaced}\nown d"), (6, "averyveryverylongword"), (7, "averyveryverylongword")]
    pairs = [(10 + i, f"own {i}\nleft {i}\nright {i}\nown too {i}") for i in range(20)]
    later = [(40 + i, f"new {i}\nleft {i}\nright {i}\nnew too {i}") for i in range(20)]
    got = by_id(line_runs.drop_repeated_runs(spark.createDataFrame(rows + pairs + later, "doc_id long, text string")))
    left = {2: "own a\nown b", 3: "", 5: "own d"} | {40 + i: f"new {i}\nnew too {i}" for i in range(20)}
    assert {i: r["text"] for i, r in got.items()} == dict(rows + pairs) | left


def test_runs_go_whole_when_their_start_was_seen_earlier(spark):
    starts = [(i, f"one {i}\ntwo {i}\nown {i}") for i in range(20)]
    longer = [(100 + i, f"one {i}\ntwo {i}\nthree {i}") for i in range(20)]
    again = [(200 + i, f"new {i}\none {i}\ntwo {i}\nthree {i}\nnewer {i}") for i in range(20)]
    got = by_id(line_runs.drop_repeated_runs(spark.createDataFrame(starts + longer + again, "doc_id long, text string")))
    assert [got[200 + i]["text"] for i in range(20)] == [f"new {i}\nnewer {i}" for i in range(20)]


def test_later_passages_go_with_their_places_kept(spark):
    passage, other = text_of(8, 60, 60), text_of(9, 30, 30)
    rows = [(1, f"start\n{passage}"), (2, f"ab\n{passage.upper()}!\n{other}"), (2, f"ab\n{passage.upper()}!\n{other}"), (3, None), (4, ""), (None, passage)]
    out = passages.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), removed="spans").collect()
    got = {r["doc_id"]: r for r in out}
    assert len(out) == len(rows)
    assert got[1]["text"] == rows[0][1] and got[2]["text"] == f"ab\n{other}" and got[3]["text"] is None and got[None]["text"] == passage
    # The passage goes with the "!" and the line break behind it.
    assert [tuple(s) for s in got[2]["spans"]] == [(3, 3 + len(passage) + 2)]


def test_passages_of_short_lines_go_whole(spark):
    passage, short = text_of(11, 63), text_of(12, 60, 6).split("\n")
    signs = "\n".join("".join(chr(0x4E00 + 37 * i + j) for i in range(8)) for j in range(3))
    rows = {
        1: f"own a\n\n{passage}\n\nown b", 2: f"own c\n{passage}\nown d", 3: f"own e\n\n{' '.join(passage.split())}\n\nown f",
        4: signs, 5: f"own g\n{signs}",
        6: "\n".join(short), 7: "\n".join(short[::-1]), 8: "\n".join(short[2:5]),
        9: "\n".join(["la la la"] * 9),
    }
    got = by_id(passages.drop_repeated_passages(spark.createDataFrame(list(rows.items()), "doc_id long, text string"), removed="spans"))
    left = {2: "own c\nown d", 3: "own e\n\nown f", 5: "own g", 9: "\n".join(["la la la"] * 7)}
    assert {i: r["text"] for i, r in got.items()} == rows | left
    assert [rows[2][s["start"] : s["end"]] for s in got[2]["spans"]] == [passage + "\n"]


def prose(seed, n):
    """Sentences on one line, with commas and words beyond ASCII."""
    draw = random.Random(seed)
    words = [draw.choice(WORDS) + draw.choice(["", "", "", "é", "ñ", ",", ", ", ".", ". Ö"]) for _ in range(n)]
    return " ".join(words)


def test_passages_inside_lines_go_and_the_rest_stays(spark):
    planted = [prose(100 + i, 60) for i in range(10)]
    own = {i: (prose(i, 37), prose(1_000 + i, 41)) for i in range(60)}
    rows = {i: f"{a} {planted[i % 10]} {b}" for i, (a, b) in own.items()}
    rows[500] = " ".join(rows[3].split()).upper()  # a whole copy with other white space and case
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows.items()], "doc_id long, text string, digest int").repartition(5)
    got = by_id(passages.drop_repeated_passages(docs, removed="spans"))
    for i, (a, b) in own.items():
        text, spans = rows[i], got[i]["spans"]
        kept = "".join(text[x:y] for x, y in zip([0, *(s["end"] for s in spans)], [*(s["start"] for s in spans), None]))
        assert got[i]["text"] == kept
        if i < 10:
            assert kept == text
            continue
        start, end = len(a) + 1, len(a) + 1 + len(planted[i % 10])
        gone = sum(max(0, min(s["end"], end) - max(s["start"], start)) for s in spans)
        # A word or two beside the passage may be equal by chance.
        assert gone >= 0.75 * (end - start) and sum(s["end"] - s["start"] for s in spans) - gone <= 30
    assert got[500]["text"] == ""
    assert passages.drop_repeated_passages(docs.limit(0), removed="spans").count() == 0


def test_near_copies_of_a_large_group_and_a_common_line(spark):
    draw, base, line = random.Random(6), text_of(50, 90, 90).split(), text_of(51, 14, 14)
    rows = []
    for i in range(260):  # copies with up to 14 changed words: many link with the text itself only, some with none
        words = list(base)
        for place in draw.sample(range(90), draw.randint(0, 14)):
            words[place] = f"edit{draw.randint(0, 10**9)}"
        rows.append((i, " ".join(words)))
    rows += [(1_000 + i, f"{line} {' '.join(f'own{i}x{k}' for k in range(i % 7))}") for i in range(260)]
    sets = {i: {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} for i, w in ((i, t.split()) for i, t in rows)}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    got = by_id(jaccard.similar_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)), "id")
    assert {i: r["component"] for i, r in got.items()} == group
    assert 20 < len(set(group.values())) < 400


def test_fingerprints_tell_equality_and_edits(spark, docs, odd_texts):
    rows = by_id(fingerprints.with_next(docs).select("*", fingerprints.root(fingerprints.merkle_tree(F.col("text"))).alias("root")))
    texts = [t or "" for t in odd_texts]
    for i, text in enumerate(texts):
        k = len(text) // 4
        assert rows[i * 3]["edited"] == text[: len(text) - k] + texts[(i + 1) % len(texts)][:k]
    assert len({r["root"] for r in rows.values()}) == len(set(texts))
    one = spark.createDataFrame([("a\nb\n\nc\nd", "a\nb\n\nc\nx")], "x string, y string")
    tree = one.select(fingerprints.first_difference(fingerprints.merkle_tree(F.col("x")), fingerprints.merkle_tree(F.col("y"))).alias("at"))
    assert tuple(tree.first()["at"]) == (1, 1)


def test_languages_of_held_out_texts(spark):
    letters = {"xx": "abcdefg", "yy": "hijklmn"}
    make = lambda lang, seed: " ".join("".join(random.Random(seed * 99 + i).choices(letters[lang], k=5)) for i in range(30))
    known = spark.createDataFrame([(i, make(lang, i), lang) for i in range(40) for lang in letters], "doc_id long, text string, lang string")
    model = language.fit(known, "doc_id", "text", "lang")
    tests = [(make("xx", 900), "xx"), (make("yy", 901), "yy"), (None, "und"), ("", "und"), ("12 ² !", "und")]
    found = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(tests)], "doc_id long, text string")
    got = by_id(found.select("doc_id", language.identify(spark, model, F.col("text")).alias("found")))
    assert [got[i]["found"]["lang"] for i in range(len(tests))] == [lang for _, lang in tests]


def test_archive_round_trip(spark, tmp_path):
    html = ["<p>one</p>", "WARC/1.1\r\n\r\nContent-Length: 3", None, "<p>one</p>", "", "日本\r\n\r\n"]
    pages = spark.createDataFrame([(i, None if i == 1 else f"http://x/{i}\r\nX: y", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    path = str(tmp_path / "archive")
    warc.write_archive(pages, path, "page_id", "url", "html")
    got = {int(r["metadata"]["content"].split()[1]): r for r in warc.assemble_captures(warc.read_records(spark, path)).collect()}
    assert {i: r["response"]["type"] for i, r in got.items()} == {0: "response", 1: "response", 2: "response", 3: "revisit", 4: "revisit", 5: "response"}
    for i, text in enumerate(html):
        payload = (text or "").encode()
        assert got[i]["response"]["payload_bytes"] == len(payload)
        assert got[i]["response"]["payload_digest"] == warc.b32encode(hashlib.sha1(payload).digest()).decode()
        if got[i]["response"]["type"] == "response":
            assert bytes(got[i]["response"]["payload"]) == payload


def test_nearest_vectors_equal_brute_force(spark):
    points = np.random.default_rng(3).normal(size=(300, 8))
    points[10:60] = points[5]
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    for size, least in ((10_000, 1.0), (50, 0.9)):
        found = neighbours.nearest(vectors, F.col("vec_id") % 20 == 0, rows_per_part=size, sample=1_000)
        got = defaultdict(list)
        for r in found.orderBy("query_id", "rank").collect():
            got[r["query_id"]].append(r["vec_id"])
        hits = 0
        for query in range(0, 300, 20):
            scores = np.round(unit @ unit[query], 12)
            scores[query] = -2
            hits += len(set(np.lexsort((np.arange(300), -scores))[:5]) & set(got[query]))
        assert hits / 75 >= least


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_every_stage_takes_odd_and_empty_tables(spark, docs, stage):
    for table in (docs, docs.limit(0)):
        out = stage(spark, table, "")
        assert out.count() >= 0
        if stage is not corpus_pipeline.pack_sequences:
            assert out.columns == docs.columns


@pytest.mark.parametrize("stage", [corpus_pipeline.remove_repeated_lines, corpus_pipeline.remove_repeated_passages])
def test_texts_are_cut_once_although_empty_ones_are_dropped(spark, capsys, stage):
    rows = spark.createDataFrame([(i, text_of(1, 60), "en", "web", 0) for i in range(2)], "doc_id long, text string, lang string, source string, n_chars long")
    kept = stage(spark, rows, "")
    capsys.readouterr()
    kept.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert [r["doc_id"] for r in kept.collect()] == [0]
