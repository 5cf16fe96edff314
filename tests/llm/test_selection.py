"""Best matches, fill-in-the-middle samples and periodic runs against plain restatements."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import documents, odd_texts, prose
from tillsight.llm import best_matches as bm
from tillsight.llm.fill_in_middle import SkipList, fill_in_middle, original_text
from tillsight.llm.periodic_runs import collapse_runs, find_runs


def _matches(vectors, queries, k):
    def whole(v):
        return v is not None and all(x is not None and math.isfinite(x) for x in v)

    out = []
    for q, a in {(i, tuple(v)) for i, v in queries if i is not None and whole(v)}:
        scores = [
            (-sum(math.floor(256 * x) * math.floor(256 * y) for x, y in zip(a, b, strict=False)), i)
            for i, b in vectors
            if i is not None and whole(b) and i != q
        ]
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [4096, 7])
def test_best_matches_equal_a_full_sort(spark, monkeypatch, block):
    monkeypatch.setattr(bm, "BLOCK_QUERIES", block)
    draw = random.Random(5)
    rows = [(i, [draw.gauss(0, 0.2) for _ in range(6)]) for i in range(300)]
    rows += [(i, rows[3][1]) for i in range(300, 420)]  # one vector many times: ties
    rows += [(500, None), (501, [None, 1.0]), (502, [math.nan] * 6), (503, [math.inf]), (None, [1.0] * 6), (504, [])]
    rows += [(505, [0.5, 0.5]), (505, [0.5, 0.5]), (510, [3.0] * 9)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit("x"))
    got = bm.best_matches(table.repartition(5), table.where("vec_id % 10 = 0"), 5).collect()
    assert sorted(map(tuple, got)) == _matches(rows, [r for r in rows if r[0] is not None and r[0] % 10 == 0], 5)


def test_best_matches_of_large_and_few_vectors(spark):
    rows = [(0, [2.0**27, 1.0]), (1, [2.0**16, 2.0]), (2, [2.0**16, 3.0]), (3, [-1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert sorted(map(tuple, bm.best_matches(table, table).collect())) == _matches(rows, rows, 5)
    assert bm.best_matches(table, table.where("false")).count() == 0
    assert bm.best_matches(table.where("false"), table).count() == 0


def test_skip_list_finds_every_unit():
    draw = random.Random(2)
    for size in (0, 1, 63, 64, 65, 4097, 9000):
        text = "".join(draw.choice(["word", " ", "é", "\n", "x1", "\U0001f600"]) for _ in range(size))
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        ends = np.cumsum([0, *map(len, units)])
        found = SkipList(text)
        assert found.n_units == len(units)
        for rank in {0, len(units), *(draw.randint(0, len(units)) for _ in range(50))}:
            assert found.place(rank) == ends[rank]


def test_samples_give_back_their_texts(spark):
    # "<P>" in a text would be taken for a mark.
    texts = {**{i: prose(i, 40) for i in range(30, 90)}, **odd_texts(), 100: "a <P> b", 101: "<<S", 102: "a" * 300_000}
    table = documents(spark, texts).withColumn("form", F.lit(1)).withColumn("sample", F.lit(2))
    rows = fill_in_middle(table).withColumn("back", original_text(F.col("sample"))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text, sample = texts[row.doc_id] or "", row["sample"]
        assert row.back == text and row.form == 1
        if sample.form == "plain":
            assert sample.text == text and sample.prefix_chars is None
            continue
        first, last = sample.prefix_chars, sample.prefix_chars + sample.middle_chars
        prefix, suffix = f"<P>{text[:first]}", f"<S>{text[last:]}"
        ends = prefix + suffix if sample.form == "psm" else suffix + prefix
        assert sample.text == f"{ends}<M>{text[first:last]}"
    forms = {r["sample"].form for r in rows}
    assert forms == {"plain", "psm", "spm"}
    assert {r["sample"].form for r in rows if r.doc_id in (1, 2, 100)} == {"plain"}


def _all_runs(words, shortest):
    runs = set()
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            piece = words[start : start + length]
            smaller = any(piece[q:] == piece[:-q] for q in range(1, period))
            if length >= max(shortest, 2 * period) and not smaller:
                runs.add((start, length, period))
            start = end + 1
    return sorted(runs)


@pytest.mark.parametrize("shortest", [2, 5, 12])
def test_runs_equal_a_search_by_period(shortest):
    draw = random.Random(shortest)
    for _ in range(300):
        words = [bytes([draw.choice(b"abc")]) for _ in range(draw.randint(0, 40))]
        if draw.random() < 0.6:
            words += words[-draw.randint(1, 9) :] * draw.randint(1, 6) + words[:7]
        assert find_runs(words, shortest) == _all_runs(words, shortest)


def test_collapsed_texts_keep_one_period(spark):
    texts = {**odd_texts(), 20: "x " + "a b\tc\n" * 9 + "a y", 21: "a " * 30_000, 22: prose(4, 300) + " o" * 12}
    table = documents(spark, texts).withColumn("runs", F.lit(1)).withColumn("found", F.lit(2))
    rows = {r.doc_id: r for r in collapse_runs(table).collect()}
    assert set(rows) == set(texts)
    assert [tuple(r) for r in rows[20].found.runs] == [(1, 28, 3)] and rows[20].found.text == "x a b c y"
    assert [tuple(r) for r in rows[21].found.runs] == [(0, 30_000, 1)] and rows[21].found.text == "a"
    assert rows[22].found.text == prose(4, 300) + " o"
    for i, text in odd_texts().items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        assert rows[i].found.n_words == len(words) and rows[i].found.text == " ".join(words)
