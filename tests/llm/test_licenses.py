"""Licence scans of small made-up texts against a plain search for phrases and known changes of notices."""

import random

import pytest
from pyspark.sql import functions as F

from eventfunnel.llm import licenses

VOCABULARY = "a b c cc by general public license all rights reserved the gnu lesser é permission is hereby".split()


def words(text: str) -> list[str]:
    return [w.decode() for ws in licenses.words_of(text.encode()) for w in ws]


def plain(ws: list[str], phrases) -> list[tuple[str, int]]:
    return sorted((n, i) for n, p in phrases for i in range(len(ws)) if ws[i:i + len(p.split())] == p.split())


def test_words():
    assert words("CC-BY_4.0, Ünï x\x7fy [z]") == ["cc", "by", "4", "0", "Ünï x", "y", "z"]
    assert words("") == words(" .,-") == []


@pytest.mark.parametrize("piece", [1 << 20, 7])
def test_phrases_equal_a_plain_search(monkeypatch, piece):
    monkeypatch.setattr(licenses, "PIECE", piece)
    phrases = (*licenses.PHRASES, ("odd", "a b a b a"), ("odd", "b a"), ("twice", "general public"))
    scan = licenses.scanner(phrases)
    for seed in range(300):
        text = " ".join(random.Random(seed).choices(VOCABULARY[:2 + seed % 17], k=seed % 60))
        n, found, _ = scan(text.encode())
        assert n == len(words(text))
        assert sorted((f["label"], f["start"]) for f in found) == plain(words(text), phrases)


@pytest.mark.parametrize("piece", [1 << 20, 50])
def test_matching_statistics_equal_a_plain_search(monkeypatch, piece):
    monkeypatch.setattr(licenses, "PIECE", piece)
    templates = [random.Random(i).choices(range(4), k=12) for i in range(5)]
    automaton = licenses.Automaton([[b"%d" % w for w in t] for t in templates], 0)
    for seed in range(60):
        text = random.Random(100 + seed).choices(range(5), k=80)
        got = {e: (n, automaton.places[s]) for e, n, s in automaton.matches(
            licenses.words_of(" ".join(map(str, text)).encode())) if n}
        for end in range(1, len(text) + 1):
            n = max(n for n in range(end + 1) if n == 0 or any(
                t[i:i + n] == text[end - n:end] for t in templates for i in range(len(t))))
            if n > 1:
                assert got[end] == (n, {(k, i + n) for k, t in enumerate(templates) for i in range(len(t))
                                        if t[i:i + n] == text[end - n:end]})


def test_changed_notices():
    scan = licenses.scanner()
    mit = licenses.NOTICES[2][1]
    ws = mit.split()
    for changed, there in ((mit, True), (mit.upper().replace(" ", "\n * "), True), (" ".join(ws[:60]), False),
                           (" ".join(w for i, w in enumerate(ws) if i % 13), True),
                           (" ".join(ws[:40] + ["new"] * 20 + ws[40:]), True), (" ".join(ws[::-1]), False),
                           (" ".join(ws[:50] + ["new"] * 60 + ws[50:]), False), (f"{mit} {mit}", True)):
        found = [f for f in scan(f"before it {changed} after".encode())[2] if f["end"] - f["start"] > 20]
        assert {f["label"] for f in found} == ({"mit"} if there else set()), changed
        assert len(found) == (2 if changed == f"{mit} {mit}" else there)
        assert all(0.8 <= f["coverage"] <= 1 and f["start"] >= 2 for f in found)


def test_many_notices_in_one_text():
    assert len(licenses.scanner()(b"Released under the MIT License. " * 50_000)[2]) == 50_000


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " .\n"), (None, "all rights reserved"), (5, "CC-BY"), (5, "CC-BY"), (6, "x" * 3_000_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").select("*", F.lit(1).alias("phrases"))
    got = licenses.find_licenses(docs)
    assert sorted((r.doc_id or 0, r.n_words, len(r.phrases)) for r in got.collect()) == [
        (0, 3, 1), (1, 0, 0), (2, 0, 0), (3, 0, 0), (5, 2, 1), (5, 2, 1), (6, 1, 0)]
    assert licenses.find_licenses(docs.where("false")).count() == 0
