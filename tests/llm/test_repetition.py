"""Runs of repeated words against a search of every start and period. All texts are made up."""

from __future__ import annotations

import random

import pytest

from aerolake.llm import repetition


def brute_force(text: str, least_length: int = 6, least_repeats: int = 4) -> tuple[list[tuple[int, int, int]], str]:
    words = text.encode().split()
    runs: dict[tuple[int, int], int] = {}
    for period in range(1, len(words)):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(least_length, least_repeats * period):
                runs.setdefault((start, length), period)  # the smallest period comes first
            start = end + 1
    found = sorted((start, length, period) for (start, length), period in runs.items())
    dropped = {i for start, length, period in found for i in range(start + period, start + length)}
    return found, b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()


def made_up_text(draw: random.Random) -> str:
    words: list[str] = []
    while len(words) < draw.choice([5, 60, 300]):
        part = draw.choices("ab" if draw.random() < 0.5 else "abcdefgh", k=draw.choice([1, 2, 3, 5, 7, 8, 9, 17]))
        words += part * draw.choice([1, 1, 4, 6]) + part[: draw.randrange(len(part))]
    return "".join(word + draw.choice([" ", " ", "\n\t", "\x0b"]) for word in words)


def test_runs_equal_brute_force(spark):
    draw = random.Random(7)
    texts = [made_up_text(draw) for _ in range(150)] + ["x y \x1c \x85 " * 5, "é 漢 " * 4, "one", " \n ", ""]
    docs = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string")
    found = {r.doc_id: ([tuple(run) for run in r.runs], r.text) for r in repetition.collapse_repetition(docs).collect()}
    assert found == {i: brute_force(text) for i, text in enumerate(texts)} | {-1: ([], "")}
    assert sum(len(runs) for runs, _ in found.values()) > 200


def test_long_texts_are_read_in_pieces(spark, monkeypatch):
    draw = random.Random(8)
    texts = [made_up_text(draw).encode() for _ in range(40)]
    whole = repetition.collapse([memoryview(text) for text in texts], 6, 4)
    monkeypatch.setattr(repetition, "PIECE_BYTES", 5)
    assert repetition.collapse([memoryview(text) for text in texts], 6, 4) == whole


def test_other_columns_stay_and_few_repeats_are_refused(spark):
    docs = spark.createDataFrame([(1, "a a a a a a b", "x", 3), (1, "a a a a a a b", "x", 3)], "doc_id long, text string, runs string, start int")
    rows = repetition.collapse_repetition(docs, "start").collect()
    assert [(r.doc_id, r.start, [tuple(x) for x in r.runs], r.text) for r in rows] == [(1, 3, [(0, 6, 1)], "a b")] * 2
    assert repetition.collapse_repetition(docs.limit(0)).collect() == []
    with pytest.raises(ValueError, match="3 or more"):
        repetition.collapse_repetition(docs, least_repeats=2)
