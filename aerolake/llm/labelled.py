"""Bounded labelled samples and batches of text as flat byte arrays, for the text classifiers."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Texts beyond this size are left out of training samples, so that a sample fits in memory; they are scored like any other.
SAMPLE_TEXT_BYTES = 1 << 16
#: Bytes of text that are scored at once.
BLOCK_BYTES = 1 << 20


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to one of `folds` equal parts, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> list[tuple[str, int]]:
    """(text, label) of at most `limit` labelled documents, chosen by the hash of their ids: the same ones every time.

    The choice is among texts of up to SAMPLE_TEXT_BYTES. Labels without any such text are an error, unless docs is empty.
    """
    rank = F.xxhash64("doc_id")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).filter(F.octet_length("text") <= SAMPLE_TEXT_BYTES)
    usable = labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna().join(texts.select("doc_id"), "doc_id", "left_semi")
    chosen = usable.orderBy(rank, "doc_id", "label").limit(limit)
    rows = texts.join(F.broadcast(chosen), "doc_id").orderBy(rank, "doc_id").select("text", "label").collect()
    if not rows and not docs.isEmpty():
        raise ValueError(f"no document of up to {SAMPLE_TEXT_BYTES} bytes has a label in {label!r} to learn from")
    return [tuple(row) for row in rows]


def flat_texts(texts: list[str] | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts in UTF-8 as one byte array, and where each starts, with the end last."""
    column = pa.array(texts, pa.large_string()) if isinstance(texts, list) else texts.cast(pa.large_string())
    _, offsets, content = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    content = np.frombuffer(content, np.uint8) if content else np.empty(0, np.uint8)
    return content[starts[0] : starts[-1]], starts - starts[0]


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class TextModel(Protocol):
    def score(self, texts: pa.Array) -> np.ndarray: ...


def blocks(batch: pa.RecordBatch, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """A batch in slices of about `size` bytes of text; a longer text is a slice of its own."""
    ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(ends):
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + size)))
        yield batch.slice(first, last - first)
        first = last


def scored(docs: DataFrame, model: TextModel) -> DataFrame:
    """Replace text by the model's score of it; other columns stay."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = StructType([f for f in docs.schema if f.name != "text"]).add("score", "double")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch):
                scores = pa.array(shared.value.score(part["text"]), pa.float64())
                yield part.drop_columns(["text"]).append_column("score", scores)

    return docs.mapInArrow(score, schema)
