"""Encoding and decoding against the library's own processor, with its public model. All texts are made up."""

from __future__ import annotations

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from aerolake.llm import sentence_pieces

PARTS = ["a", " ", "  ", "\n", "\t", "the", "ing", "==", "-", "'", "é", "漢", "字", "\0", "1", "\U0001f600", "▁", " " * 15, " " * 17, "ﬁ"]


@pytest.fixture(scope="module")
def model() -> bytes:
    return sentence_pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def made_up_texts() -> list[str]:
    draw = random.Random(4)
    texts = ["".join(draw.choices(PARTS, k=draw.choice([1, 5, 200]))) for _ in range(300)]
    return texts + ["", " ", "a" * 999, "=" * 500, "ab" * 300] + [" " * n for n in range(1, 40)]


def test_ids_and_texts_equal_the_library(spark, model):
    processor, texts = SentencePieceProcessor(model_proto=model), made_up_texts()
    docs = spark.createDataFrame([*enumerate(texts), (-1, None), (-1, None)], "doc_id long, text string")
    encoded = sentence_pieces.encode_documents(docs, model).cache()
    ids = {r.doc_id: r.ids for r in encoded.collect()}
    assert ids == dict(enumerate(processor.encode(texts))) | {-1: []}
    assert encoded.count() == len(texts) + 2
    decoded = sentence_pieces.decode_documents(encoded.withColumn("kept", encoded.doc_id), model)
    assert {r.kept: r.text for r in decoded.collect()} == {i: processor.decode(x) for i, x in ids.items()}


def test_every_piece_and_bounded_memory(model, monkeypatch):
    for name, value in {"KEPT_STRETCHES": 50, "KEPT_PAIRS": 50, "KEPT_CHARS": 6, "SLICE_CHARS": 7}.items():
        monkeypatch.setattr(sentence_pieces, name, value)
    encoder, draw = sentence_pieces.PieceEncoder(model), random.Random(5)
    texts = made_up_texts()[::5] + ["".join(draw.choices([*encoder.ids], k=30)).replace("▁", " ") for _ in range(1000)]
    assert [encoder.encode(text).tolist() for text in texts] == encoder.processor.encode(texts)
