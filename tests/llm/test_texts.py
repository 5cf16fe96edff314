"""Decontamination, fingerprints, token counts, mixing and URL rules on small tables."""

from __future__ import annotations

import hashlib
import os
import re
from itertools import pairwise

import numpy as np
import pytest

from tests.llm.samples import SCHEMA, documents, odd_texts, prose
from tillsight.llm.decontamination import benchmark_overlap
from tillsight.llm.fingerprints import compare_with_next
from tillsight.llm.mixing import mix_sources
from tillsight.llm.phrase_index import PhraseIndex
from tillsight.llm.token_counts import count_tokens
from tillsight.llm.url_filter import _likeliest, judge_urls


def test_phrase_index_finds_every_occurrence():
    draw = np.random.default_rng(3)
    text = draw.integers(0, 5, 700)
    phrases = draw.integers(1, 5, (60, 4))
    lengths = draw.integers(1, 5, 60)
    number, position = PhraseIndex(text, 4).search(phrases, lengths)
    expected = {
        (k, p)
        for k in range(60)
        for p in range(len(text))
        if text[p : p + lengths[k]].tolist() == phrases[k, : lengths[k]].tolist()
    }
    assert set(zip(number.tolist(), position.tolist(), strict=True)) == expected
    assert len(number) == len(expected)


@pytest.mark.parametrize("block", [16 << 20, 100])
def test_overlap_matches_a_word_by_word_search(spark, monkeypatch, block):
    monkeypatch.setattr("tillsight.llm.decontamination.BLOCK_BYTES", block)
    items = {"q1": prose(1, 25), "q2": prose(2, 4), "q3": prose(2, 4), "q4": None, "q5": "", "q6": "?!"}
    one = items["q1"].split()
    texts = {
        1: f"{prose(5, 50)} {' '.join(one[3:14]).upper()}, {prose(6, 9)}",
        2: " ".join(one[:9]),
        3: f"x {items['q2']} y {' '.join(one)} {' '.join(one)}",
        **{i + 10: t for i, t in odd_texts().items() if i},
    }

    def words(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())

    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    rows = benchmark_overlap(documents(spark, texts), benchmark).select("doc_id", "overlap.*").collect()
    for row in rows:
        found, hit, has = words(texts[row.doc_id]), set(), set()
        for item, text in items.items():
            own = words(text)
            for k in range(max(1, len(own) - 9) if own else 0):
                size = len(own[k : k + 10])
                for p in range(len(found) - size + 1):
                    if found[p : p + size] == own[k : k + 10]:
                        hit.update(range(p, p + size))
                        has.add(item)
        spans = {w for s in row.spans for w in range(s.start, s.end)}
        assert (row.n_words, spans, row["items"]) == (len(found), hit, sorted(has))
    empty = benchmark_overlap(documents(spark, texts), benchmark.where("false"))
    assert empty.where("size(overlap.items) > 0").count() == 0


def test_fingerprints_compare_with_the_next_document(spark):
    texts = {**{i: prose(i, 60 * i) for i in range(1, 6)}, 7: prose(3, 180), **{i + 20: t for i, t in odd_texts().items() if i}}
    found = {r.doc_id: r for r in compare_with_next(documents(spark, texts)).collect()}
    order = sorted(texts, reverse=True)
    assert set(found) == set(texts)
    for i, following in pairwise([*order, order[0]]):
        text, after = texts[i] or "", texts[following] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert found[i].n_chars == len(text)
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= found[i].near_edited <= 1 and 0 <= found[i].near_next <= 1
    assert found[7].fingerprint == found[3].fingerprint != ""
    assert found[5].near_edited > 0.2 > found[5].near_next
    assert compare_with_next(spark.createDataFrame([], SCHEMA)).count() == 0


def test_fingerprints_of_short_texts_show_what_they_share(spark):
    """Half of each text, fifteen words, is as before."""
    texts = {i: " ".join(f"{1000 * i + k:05}" for k in range(30)) for i in range(1, 31)}
    assert all(r.near_edited > 0 for r in compare_with_next(documents(spark, texts)).collect())


def test_token_counts_equal_the_tokenizer_and_are_kept(spark, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = {**odd_texts(), 50: "a  b \n c<|endoftext|> d\u3000 e\u0085 f", 51: " lead", 52: "it's  5 o'clock "}
    docs, cache = documents(spark, texts), f"{tmp_path}/cache"
    expected = {i: len(Tokenizer.from_file(file).encode(t or "", add_special_tokens=False).ids) for i, t in texts.items()}
    assert {r.doc_id: r.n_tokens for r in count_tokens(docs, file, cache).collect()} == expected
    stored = spark.read.parquet(cache).count()
    assert stored == len({t or "" for t in texts.values()})
    assert {r.doc_id: r.n_tokens for r in count_tokens(docs, file, cache).collect()} == expected
    assert spark.read.parquet(cache).count() == stored


def test_mix_meets_the_targets(spark):
    sizes = {"a": 400, "b": 100, "c": 10, None: 50}
    rows = [(k * 100 + i, prose(i, 1 + i % 9), "en", s, 0) for k, (s, n) in enumerate(sizes.items()) for i in range(n)]
    rows += [(9001, None, "en", "a", 0), (9002, "", "en", "d", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    taken = mix_sources(docs).collect()
    assert len(taken) == len(rows) and all(0 <= r.taken <= 3 * r.size for r in taken)
    groups = {r.source_size: r.target for r in taken}
    total = sum(groups)
    assert sum(groups.values()) == pytest.approx(total)
    assert all(target <= 3 * size + 1e-6 for size, target in groups.items())
    for size, target in groups.items():
        assert abs(sum(r.taken for r in taken if r.source_size == size) - target) <= 1
    assert sorted(taken) == sorted(mix_sources(docs.repartition(7)).collect())
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_urls_follow_the_longest_rule_and_then_the_words(spark):
    rules = [("block", "net", "/"), ("allow", "good.net", "/en/"), ("block", "good.net", "/en/bad/")]
    title = "<title>cheap casino win holiday blog</title>"
    urls = {
        1: ("http://GOOD.net/EN/x", ("good.net", "/EN/x", "net/", "block")),
        2: ("https://a.good.net/en/x?y#z", ("a.good.net", "/en/x", "good.net/en/", "allow")),
        3: ("https://good.net/en/bad/", ("good.net", "/en/bad/", "good.net/en/bad/", "block")),
        4: ("https://casinowin.org/", ("casinowin.org", "/", None, "block")),
        5: ("https://holidayblog.org/", ("holidayblog.org", "/", None, "allow")),
        6: (None, ("", "", None, "allow")),
        7: ("no address", ("", "", None, "allow")),
        8: ("x://planet.org?a://b.net/", ("planet.org", "", None, "allow")),
    }
    pages = spark.createDataFrame([(i, u, title) for i, (u, _) in urls.items()], "page_id long, url string, html string")
    found = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, rules).collect()}
    assert found == {i: expected for i, (_, expected) in urls.items()}
    assert judge_urls(pages.where("false"), []).count() == 0


def test_host_names_of_many_pages_are_split(spark):
    """The addresses are made up; no title has an unwanted word."""
    names = ["luckycasinobets.com", "cheappills.com", "luckygarden.com", "cheapgarden.com"]
    rows = [(f"http://{name}/p{'abcdefghijklmnopqrst'[k]}", "<title>lucky cheap garden</title>") for name in names for k in range(20)]
    pages = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "page_id long, url string, html string")
    found = {(r.host, r.verdict) for r in judge_urls(pages, []).collect()}
    assert found == set(zip(names, ["block", "block", "allow", "allow"], strict=True))


def test_words_that_go_with_unwanted_ones_block_too(spark):
    """Made-up addresses: "jackpot" goes with "casino", and some hosts have only the former."""
    names = [f"{w}{i}" for i, w in enumerate(["casinojackpot", "jackpotcasino", "bets-jackpot"] * 5)]
    clean = [f"garden{w}" for w in ["tools", "free", "net", "books", "seeds"] * 8]
    alone = ["jackpotcity", "free-jackpot"]
    rows = [(f"http://{name}.com/", "<title>jackpot garden tools books seeds city</title>") for name in names + clean + alone]
    pages = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "page_id long, url string, html string")
    blocked = {r.host for r in judge_urls(pages, []).where("verdict = 'block'").collect()}
    assert blocked == {f"{name}.com" for name in names + alone}


def test_names_are_split_at_known_words():
    def split(name, words):
        counts = {(a, n): words[name[a : a + n]] for a in range(len(name)) for n in range(1, 9) if name[a : a + n] in words}
        return _likeliest(name, counts, 100_000)

    words = {"ree": 900, "et": 900, "lucky": 5, "casino": 1, "bets": 1}
    assert split("free", words) == ["free"] and split("net", words) == ["net"]
    assert split("luckycasinobets", words) == ["lucky", "casino", "bets"]
    assert split("q" * 5000, words) == ["q" * 5000]
