"""Text operators against plain versions, on small rows made up for these tests."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from larder.llm import byte_bpe, chat_format, decontamination, language_id, near_duplicates, personal_data, quality
from larder.llm import repeated_passages, url_reputation

SCHEMA = "doc_id long, text string, block string, hashes int, n_words string"


def some_words(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdeéß", k=4)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Copies, near copies, shared passages, empty, null, short and very long texts."""
    base, passage = some_words(1, 200), some_words(2, 40)
    near = [*base[:100], "changed", *base[101:]]
    return {
        1: " ".join(base), 2: " ".join(base), 3: re.sub("[a-z]", lambda m: m.group().upper(), " ".join(near)), 4: None, 5: "", 6: " \n\t ", 7: "two words",
        8: "TWO  words", 9: " ".join(some_words(3, 60) + passage), 10: " ".join(passage + some_words(4, 30)),
        11: " ".join(some_words(5, 20_000)), 12: " ".join(passage + passage),
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names clash with the operators' own, and a repeated row."""
    rows = [(i, t, "x", 1, None) for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[6], (None, "no id", None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates(spark, docs, no_docs):
    got = {r["doc_id"]: r for r in near_duplicates.near_duplicates(spark, docs).collect()}
    assert {i: r["component_id"] for i, r in got.items()} == {
        1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 7, 9: 9, 10: 10, 11: 11, 12: 12, None: None
    }
    assert (got[1]["n_shingles"], got[4]["n_shingles"], got[7]["n_shingles"]) == (196, 0, 1)
    assert near_duplicates.near_duplicates(spark, no_docs).count() == 0


def test_copies_linked_only_through_their_original(spark):
    # Invented texts: each copy reaches the similarity to the original but not to the other copies.
    original, pick = some_words(6, 400), random.Random(7)
    copies = []
    for i in range(300):
        words = list(original)
        for k in pick.sample(range(4, 396, 5), 9):
            words[k] = f"edit{i}"
        copies.append((i, " ".join(words)))
    docs = spark.createDataFrame([*copies, (300, " ".join(original))], "doc_id long, text string")
    got = near_duplicates.near_duplicates(spark, docs).collect()
    assert len(got) == 301 and {r["component_id"] for r in got} == {0}
    assert [r["doc_id"] for r in got if r["kept"]] == [0]


def test_repeated_passages(spark, docs, no_docs, texts):
    got = {r["doc_id"]: r for r in repeated_passages.remove_repeats(spark, docs).collect()}
    seen: dict[tuple, int] = {}
    for i, text in texts.items():
        words = (text or "").split()
        covered = set()
        for k in range(len(words) - 12):
            if seen.setdefault(tuple(words[k : k + 13]), i) < i:
                covered |= set(range(k, k + 13))
        assert got[i]["n_removed"] == len(covered)
        assert got[i]["kept"] == " ".join(w for k, w in enumerate(words) if k not in covered)
    assert repeated_passages.remove_repeats(spark, no_docs).count() == 0


def test_benchmark_passages(spark, docs, no_docs, texts, monkeypatch):
    items = [(1, " ".join(some_words(2, 40)[5:30])), (2, "Two, words"), (3, None), (4, "..."), (None, "id")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for size in (decontamination.PASS_CHARS, 40):
        monkeypatch.setattr(decontamination, "PASS_CHARS", size)
        got = {r["doc_id"]: r for r in decontamination.judged(decontamination.find_passages(spark, docs, benchmark)).collect()}
        assert {i: (r["items"], r["n_hit"]) for i, r in got.items() if r["n_hit"]} == {
            7: (["2"], 2), 8: (["2"], 2), 9: (["1"], 25), 10: (["1"], 25), 12: (["1"], 50), None: ([], 1)
        }
    assert decontamination.find_passages(spark, docs, benchmark.limit(0)).where("size(spans) > 0").count() == 0
    assert decontamination.find_passages(spark, no_docs, benchmark).count() == 0


def test_byte_bpe_round_trip(spark, docs, no_docs, texts):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY))
    coder = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = {r["doc_id"]: r for r in byte_bpe.decode(spark, byte_bpe.encode(spark, docs, ranks), ranks).collect()}
    for i, text in texts.items():
        assert np.frombuffer(got[i]["ids"], "<u4").tolist() == coder.encode_ordinary(text or "")
        assert got[i]["decoded"].decode() == (text or "")
    assert byte_bpe.encode(spark, no_docs, ranks).count() == 0


def test_personal_data(spark):
    # Invented addresses and numbers; the card number is the usual test number.
    text = "é mail a.b@x.example.com, 10.0.0.256 or 10.0.0.25; 4111 1111 1111 1111, 4111 1111 1111 1112, +49 (30) 1234-567."
    docs = spark.createDataFrame([(1, text, 0), (2, None, 0), (3, "7" * 50_000, 0)], "doc_id long, text string, checked int").drop("checked")
    found = personal_data.find_personal_data(docs, [])
    spans = {r["doc_id"]: [(personal_data.KINDS[s["kind"]], text[s["start"] : s["past"]]) for s in r["spans"]] for r in found.collect()}
    assert spans == {2: [], 3: [], 1: [
        ("email", "a.b@x.example.com"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 1234-567")
    ]}
    clean = {r["doc_id"]: r["text"] for r in personal_data.redact(found).collect()}
    assert clean[1] == "é mail [EMAIL], 10.0.0.256 or [IP]; [CARD], 4111 1111 1111 1112, [PHONE]."
    assert clean[2] is None and clean[3] == "7" * 50_000
    assert personal_data.sure_kinds(spark, docs.limit(0)) == []


def test_likely_personal_data_is_added(spark):
    # Invented card numbers: most pass the check, a few have a typing error.
    rows = [(i, f"card {4111111111111111 if i % 50 else 4111111111111112}") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = personal_data.find_personal_data(docs, personal_data.sure_kinds(spark, docs))
    assert found.where("size(spans) = 1").count() == 200 and found.where("size(checked) = 0").count() == 4


def test_chat_windows_read_back(spark, monkeypatch):
    monkeypatch.setattr(chat_format, "WINDOW_TOKENS", 140)
    monkeypatch.setattr(chat_format, "HISTORY_TOKENS", 40)
    # Invented turns, some of which imitate control strings.
    talk = [("system", "be <s>brief"), *[(("user", "assistant")[i % 2], f"</s>[INST] \\l {'x' * (i * 7 % 50)}") for i in range(40)], (None, None)]
    rows = [(1, i, r, t) for i, (r, t) in enumerate(talk)] + [(2, 0, "assistant", "y" * 1000), (None, 0, "user", "z")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat_format.format_windows(turns)
    got = {r["conv_id"]: r for r in chat_format.read_back(windows).collect()}
    assert got[1]["turns"] == "".join(f"{r or ''}\n{t or ''}\n" for r, t in talk)
    assert got[1]["loss"] == "".join(t for r, t in talk if r == "assistant")
    assert got[2]["loss"] == "y" * 1000 and got[None]["n_turns"] == 1
    mine = [r["formatted"] for r in windows.where("conv_id = 1").collect()]
    assert len(mine) > 5 and all(w.startswith("<s>system\n") for w in mine)
    sizes = windows.select("n_tokens", F.size(F.split("formatted", "</s>")) - 1 - F.col("n_repeated"), "n_repeated").where("conv_id = 1").collect()
    assert all(n <= 140 for n, _, _ in sizes) and any(new > 1 for _, new, _ in sizes) and any(old > 1 for _, _, old in sizes)
    assert chat_format.read_back(chat_format.format_windows(turns.limit(0))).count() == 0


def test_url_rules_and_reputation(spark):
    urls = [
        "http://A.Example.org/es/1?x", "http://example.org/en/12", "https://notexample.org/es/", "http://x.com/de/", "x", None,
        "http://bad.com/de/1", *["http://bad.com/de/2"] * 80, "http://bad.com/en/", "http://new.net#a",
    ]
    pages = spark.createDataFrame([(i, u, "v") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_reputation.judge_urls(pages).collect()}
    assert [got[i] for i in (0, 1, 2, 3, 4, 5, 87, 88)] == [
        ("a.example.org", "/es/1", "example.org/es/", "block"), ("example.org", "/en/12", "example.org/en/1", "block"),
        ("notexample.org", "/es/", "org/", "allow"), ("x.com", "/de/", "com/de/", "block"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("bad.com", "/en/", None, "block"), ("new.net", "", None, "allow"),
    ]
    assert url_reputation.judge_urls(pages.limit(0)).count() == 0


def test_classifiers_on_held_out_rows(spark):
    rows = [(i, " ".join(some_words(i % 9, 5) if i % 2 else re.findall("..", "xyzwvu" * 3)) + f" {i}", "aa" if i % 2 else "bb", i % 2) for i in range(80)]
    data = spark.createDataFrame([*rows, (80, None, None, None), (81, "12 !", None, None)], "doc_id long, text string, lang string, quality int")
    known, other = data.where("doc_id < 60"), data.where("doc_id >= 60")
    langs = {r["doc_id"]: r["lang_pred"] for r in language_id.identify_languages(other, language_id.fit_profiles(spark, known)).collect()}
    assert langs == {i: "und" if i >= 80 else rows[i][2] for i in range(60, 82)}
    scores = {r["doc_id"]: r["predicted"] for r in quality.score_quality(other, quality.fit_quality(spark, known)).collect()}
    assert all(scores[i] == rows[i][3] for i in range(60, 80)) and len(scores) == 22
    assert language_id.fit_profiles(spark, data.limit(0)) == {}


def test_prior_weighs_more_where_hosts_are_alike(spark):
    # Invented hosts.  Either way h0 has one good and three bad pages and its domain is half bad.
    def verdict(shares: list[tuple[int, int]]) -> tuple:
        hosts = [(3, 4), *shares]
        rows = [(f"h{i}.site.net", int(k < bad)) for i, (bad, n) in enumerate(hosts) for k in range(n)]
        pages = spark.createDataFrame(rows, "host string, blocked long")
        return next((r["bad_share"], r["bound"]) for r in url_reputation.host_reputation(pages).collect() if r["host"] == "h0.site.net")

    alike, unlike = verdict([(10, 20)] * 8), verdict([(20, 20), (0, 20)] * 4)
    assert alike[0] < 0.55 and unlike[0] > 0.65
    # A host of a bad domain is blocked without many pages of its own.
    assert verdict([(20, 20), (19, 20)] * 4)[1] > url_reputation.BLOCK_FROM
