"""Benchmarks that are searched in parts give the same result as in one piece."""

from __future__ import annotations

import random

from aerolake.llm.decontaminate import benchmark_matches


def test_parts_equal_the_whole(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)]  # made-up words
    stream = [rng.choice(words) for _ in range(600)]
    # Items overlap, so that several of them hit the same words; two rows share an id.
    items = [(f"item {i % 39}", " ".join(stream[15 * i : 15 * i + 25])) for i in range(40)]
    texts = [" ".join(rng.choices(words, k=20) + stream[a : a + 45] + rng.choices(words, k=9)) for a in range(0, 500, 7)]
    docs = spark.createDataFrame([(i // 2, text) for i, text in enumerate(texts)] + [(None, "w1 w2"), (900, None), (901, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    whole = sorted(map(str, benchmark_matches(docs, benchmark).collect()))
    assert len(whole) == len(texts) + 3 and any("n_hit=45" in row for row in whole)
    assert sorted(map(str, benchmark_matches(docs, benchmark, part_bytes=700).collect())) == whole
