"""Collocations: against counting every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from agora.llm import collocations as module
from agora.llm.collocations import collocations, top_collocations


def lowered(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def plain(rows: list[tuple], least: int) -> list[tuple]:
    """``lang, phrase, a, l, r, n, score`` from all phrases of all texts."""
    found, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n-\r]", lowered(text or "")):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            found.update((lang, *words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    frequent = {phrase: n for phrase, n in found.items() if n >= least and len(phrase) > 2}
    result = []
    for (lang, *words), a in frequent.items():
        inside = f" {' '.join(words)} "
        if any(o == lang and len(other) > len(words) and inside in f" {' '.join(other)} " and n >= a for (o, *other), n in frequent.items()):
            continue
        n, cuts = totals[lang], []
        for k in range(1, len(words)):
            left, right = found[lang, *words[:k]], found[lang, *words[k:]]
            cuts.append((1000 * a * n // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        result.append((lang, " ".join(words), a, left, right, n, score))
    return sorted(result)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    pick = random.Random(2)
    words = ["The", "cat", "sat", "on", "a", "mat", "été", "a b", "É", "x" * 40]
    parts = [" ", "  ", "\t", ". ", ",", "\n"]
    rows = [
        (pick.choice(["en", "fr", None, "und"]), "".join(pick.choice(words) + pick.choices(parts, [20, 2, 2, 1, 1, 1])[0] for _ in range(pick.randint(0, 60))))
        for _ in range(150)
    ]
    return [*rows, *[("en", "New York City is big")] * 9, ("en", None), ("en", ""), ("fr", " . "), ("de", "ja " * 500)]


def test_counts_and_scores(spark, rows):
    documents = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    for least in (3, 8):
        assert sorted(map(tuple, collocations(documents, least).collect())) == plain(rows, least)


def test_stripes_handed_on_in_parts(spark, rows, monkeypatch):
    monkeypatch.setattr(module, "HELD_ELEMENTS", 50)
    monkeypatch.setattr(module, "SLICE_BYTES", 300)
    documents = spark.createDataFrame(rows, "lang string, text string").repartition(2)
    assert sorted(map(tuple, collocations(documents, 3).collect())) == plain(rows, 3)


def test_ranks(spark, rows, tmp_path):
    spark.createDataFrame(rows, "lang string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    expected, n = [], 7
    for lang in ("de", "en", "fr", "und"):
        own = sorted((r for r in plain(rows, 3) if r[0] == lang), key=lambda r: (-r[6], -r[2], r[1].encode()))[:n]
        expected += [(lang, i + 1, *r[1:]) for i, r in enumerate(own)]
    assert sorted(map(tuple, top_collocations(spark, str(tmp_path), 3, n).collect())) == expected


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
