"""The training sample: long texts are replaced, and labels without usable texts are an error."""

from __future__ import annotations

import pytest

from aerolake.llm.labelled import SAMPLE_TEXT_BYTES, labelled_sample


def test_long_texts_are_replaced(spark):
    long = "x" * (SAMPLE_TEXT_BYTES + 1)
    docs = spark.createDataFrame([(i, long if i % 2 else f"text {i}") for i in range(40)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "1 AS good")
    assert len(labelled_sample(docs, labels, "good", 20)) == 20
    with pytest.raises(ValueError, match="good"):
        labelled_sample(docs.filter("doc_id % 2 = 1"), labels, "good", 20)
    assert labelled_sample(docs.limit(0), labels, "good", 20) == []
