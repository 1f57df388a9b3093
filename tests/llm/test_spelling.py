"""Spelling variants against a comparison of all pairs of words. All words are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

from aerolake.llm import spelling


def brute_force(texts: list[str | None]) -> dict[str, tuple]:
    lower = lambda run: "".join(c.lower() if c.isascii() else c for c in run)
    counts = Counter(lower(run) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    words = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    letters = {c for word in words for c in word}
    found = {}
    for word, n in words.items():
        cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
        near = {a + b[1:] for a, b in cuts} | {a + c + b for a, b in cuts for c in letters} | {a + c + b[1:] for a, b in cuts if b for c in letters}
        near = sorted((near & words.keys()) - {word}, key=lambda other: (-words[other], other))
        found[word] = (n, len(near), near[0] if near and words[near[0]] >= 2 * n else None)
    root = lambda word: root(found[word][2]) if found[word][2] else word
    return {word: (form, root(word), n, n_near, form and words[form]) for word, (n, n_near, form) in found.items()}


def made_up_texts() -> list[str | None]:
    draw, words = random.Random(6), []
    for _ in range(100):
        word = "".join(draw.choices("entaiorhsuÀéß", k=draw.choice([4, 5, 6, 7, 9, 23, 24, 25, 26, 60])))
        for times in (1, 2, 5, 11, 30):
            words += [word] * times + [word.capitalize()]
            at = draw.randrange(len(word) + 1)
            word = word[:at] + draw.choice(["", "x", word[at : at + 1] + "n"]) + word[at + draw.randrange(2) :]
    draw.shuffle(words)
    return [draw.choice([" ", "1", ", "]).join(words[i::40]) for i in range(40)] + [None, "", "12 !", "aaaaa aaaaaa " * 3, "漢字éé"]


def test_variants_equal_brute_force(spark, tmp_path):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, word string")
    found = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(docs, str(tmp_path)).collect()}
    expected = brute_force(texts)
    assert found == expected
    assert len(found) > 200 and any(form and form != root for form, root, *_ in found.values())


def test_words_of_long_texts_are_not_cut(monkeypatch):
    text = " ".join(filter(None, made_up_texts()))
    monkeypatch.setattr(spelling, "SLICE_CHARS", 7)
    assert sum(spelling.word_lists(text), []) == re.findall("[A-Za-zÀ-ÿ]+", text)


def test_nodes_are_split_and_empty_tables_have_no_words(spark, tmp_path):
    texts = made_up_texts()
    words = spelling.count_words(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).filter("n >= 3 AND length(word) >= 5")
    whole = sorted(map(tuple, spelling.near_words(words).collect()))
    assert sorted(map(tuple, spelling.near_words(words, node_words=1).collect())) == whole
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert spelling.spelling_variants(empty, str(tmp_path)).collect() == []
