"""Near duplicates, repeated lines and repeated passages against plain statements of the rules."""

from __future__ import annotations

import hashlib
import re
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest

import tillsight.llm.near_duplicates as near_duplicates_module
import tillsight.llm.repeated_passages as repeated_passages
from tests.llm.samples import SCHEMA, documents, odd_texts, prose
from tillsight.llm.components import components
from tillsight.llm.near_duplicates import near_duplicates
from tillsight.llm.repeated_lines import without_repeated_lines
from tillsight.llm.repeated_passages import report_repeated_passages
from tillsight.llm.suffix_sort import equal_prefixes
from tillsight.session import checkpoint_root


def copies() -> dict[int, str]:
    """Texts with exact copies and copies in which every n-th word is another."""
    out, number = {}, 0
    for seed in range(6):
        words = prose(seed, 120).split()
        for every in (0, 0, 17, 23, 40, 60):
            changed = [f"x{number}" if every and k % every == every - 1 else w for k, w in enumerate(words)]
            out[(number * 7) % 101] = " ".join(changed)
            number += 1
    return out


def shingle_set(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def test_near_duplicates_match_all_pairs(spark):
    texts = {**copies(), **{i + 200 if i else i: t for i, t in odd_texts().items() if i}}
    sets = {i: shingle_set(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for _ in texts:
        for i in texts:
            for j in texts:
                if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                    group[i] = min(group[i], group[j])
    rows = near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in texts
    }


@pytest.mark.parametrize("block", [near_duplicates_module.BLOCK_SIGNATURES, 3])
def test_candidates_are_all_pairs_with_close_signatures(spark, monkeypatch, block):
    """Made-up signatures around a few centres, some of them joined only through others."""
    monkeypatch.setattr(near_duplicates_module, "BLOCK_SIGNATURES", block)
    draw = np.random.default_rng(3)
    rows = []
    for _centre in range(4):
        centre = draw.integers(0, 1 << 16, 80)
        for errors in (0, 10, 15, 18, 20, 25, 28, 45, 50, 55):
            changed = draw.permutation(80)[:errors]
            rows.append(np.where(np.isin(np.arange(80), changed), draw.integers(0, 1 << 16, 80), centre).astype(np.uint16))
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(rows):
            for j, b in enumerate(rows):
                # Beyond 31 errors two signatures need not share a key, but these are joined through others.
                if (a != b).sum() <= 31:
                    group[i] = group[j] = min(group[i], group[j])
    table = spark.createDataFrame([(i, r.tobytes()) for i, r in enumerate(rows)], "id long, signature binary")
    found = {r.node: r.component for r in near_duplicates_module.candidates(table).collect()}
    assert {i: found.get(i, i) for i in range(len(rows))} == dict(enumerate(group))


def test_pages_of_one_template_are_not_candidates(spark):
    """Made-up pages that share nearly half of their words, but are no near copies."""
    shared = prose(7, 90)
    texts = {k: shared + " " + prose(1000 + k, 110) for k in range(400)}
    signed = documents(spark, texts).select("doc_id", "text").mapInArrow(
        near_duplicates_module._sign, "doc_id long, n_shingles long, set_a long, set_b long, signature binary"
    )
    found = near_duplicates_module.candidates(signed.selectExpr("doc_id AS id", "signature"))
    assert found.count() <= 40


def test_near_duplicates_of_odd_tables(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    without_id = near_duplicates(documents(spark, odd_texts())).where("doc_id is null").collect()
    assert [(r.component_id, r.kept) for r in without_id] == [(None, True)]


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 140)}}


def test_components_of_few_edges_leave_few_files(spark):
    folder = Path(urlparse(checkpoint_root(spark)).path)
    conf = {"spark.sql.shuffle.partitions": "100", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    old = {key: spark.conf.get(key) for key in conf}
    before = set(folder.rglob("part-*"))
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        found = components(spark.createDataFrame([(k, k + 1) for k in range(20)], "a long, b long")).collect()
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)
    assert {r.node: r.component for r in found} == dict.fromkeys(range(21), 0)
    # The first checkpoint has as many files as the shuffle before it, those of the passes one for each core.
    assert len(set(folder.rglob("part-*")) - before) < 200


def test_lines_seen_before_are_cut(spark):
    texts = {
        1: "a\nb\nc\nd\n",
        2: "x\nA\nb\nc\ny",
        3: "b\nc\nd\nb\nc\nd",
        4: "a\nb",
        **{i + 10: t for i, t in odd_texts().items() if i},
    }
    found = {r.doc_id: r for r in without_repeated_lines(documents(spark, texts)).collect()}
    assert [(found[i].text, found[i].removed_lines) for i in (1, 2, 3, 4)] == [
        ("a\nb\nc\nd\n", 0),
        ("x\ny", 3),
        ("", 6),
        ("a\nb", 0),
    ]
    assert all(found[i + 10].text == t for i, t in odd_texts().items() if i)
    assert without_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("sort_bytes", [repeated_passages.SORT_BYTES, 700, 0])
def test_passages_match_a_window_by_window_search(spark, tmp_path, monkeypatch, sort_bytes):
    monkeypatch.setattr(repeated_passages, "SORT_BYTES", sort_bytes)
    shared = prose(99, 60)
    texts = {
        **copies(),
        **{300 + k: prose(300 + k, 30) + shared + prose(400 + k, 5 * k) for k in range(5)},
        **{i + 500: t for i, t in odd_texts().items() if i},
        600: "abcabc" * 60,
        601: "x" + "abcabc" * 40,
    }
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in report_repeated_passages(spark, str(tmp_path)).collect()}
    seen: set[bytes] = set()
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone[p : p + 100] = True
            seen.add(data[p : p + 100])
        left = bytes(b for b, cut in zip(data, gone, strict=False) if not cut)
        spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
        assert found[i] == (len(data), int(gone.sum()), spans, hashlib.sha256(left).hexdigest()), i


def test_a_passage_in_very_many_texts_is_not_held_at_once():
    """Each row is another text's string around one shared anchor."""
    taken = []

    def batches():
        for k in range(50):
            taken.append(k)
            number = np.arange(1000 * k, 1000 * k + 1000)
            same = {"anchor": np.full(1000, 5), "start": np.zeros(1000, int), "size": np.full(1000, 150)}
            flags = {"turns": np.zeros(1000, bool), "gone": np.zeros(1000, bool)}
            yield pa.RecordBatch.from_pydict({**same, "run": number, "id": number, **flags})

    seen = 0
    for out in repeated_passages._settle_runs(batches(), 400_000):
        seen += out.num_rows
        assert all(out.column("crowded").to_pylist())
        assert 1000 * len(taken) - seen <= 3000
    assert seen == 50_000


@pytest.mark.parametrize("alphabet", [1, 2, 200])
def test_equal_prefixes_match_the_strings(alphabet):
    draw = np.random.default_rng(alphabet)
    data = draw.integers(0, alphabet, 3000).astype(np.uint8)
    data[1500:2200] = data[100:800]
    starts = np.arange(2900)
    group = equal_prefixes(data, starts, starts % 2, 100)
    by_string: dict = {}
    for s, g in zip(starts, group, strict=True):
        by_string.setdefault((s % 2, data[s : s + 100].tobytes()), set()).add(g)
    assert all(len(groups) == 1 for groups in by_string.values())
    assert len(set(group)) == len(by_string)
