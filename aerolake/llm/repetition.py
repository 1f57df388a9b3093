"""Stretches of a text that repeat a few words over and over.

A run is a longest stretch of words in which words `period` apart are the same,
for the smallest such period. Runs are found from a dictionary of basic factors:
every stretch of 1, 2, 4, 8 ... words gets a number, equal stretches the same one.
The next occurrence of a stretch of that length, if it begins within or right after
the first one, lies one period further. Such occurrences form arithmetic
progressions; neighbouring ones extend each other to the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructType

from aerolake.llm.text import documents_of

#: Words that are searched at once; a longer text is searched on its own.
BLOCK_WORDS = 200_000
#: Bytes of a long text that are split into words at once.
PIECE_BYTES = 1 << 20

RUNS_SCHEMA = ArrayType(StructType().add("start", "long").add("length", "long").add("period", "long"))
RUNS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def word_lists(text: memoryview) -> Iterator[list[bytes]]:
    """The words of a UTF-8 text, between ASCII white space, in lists of bounded size."""
    rest = b""
    for at in range(0, len(text), PIECE_BYTES):
        piece = rest + text[at : at + PIECE_BYTES].tobytes()
        words = piece.split()
        # The last word may go on in the next piece.
        rest = words.pop() if words and not piece[-1:].isspace() and at + PIECE_BYTES < len(text) else b""
        yield words


def find_runs(words: np.ndarray, least_length: int, least_repeats: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run, in order of start and period.

    words: word numbers; -1 stands for a place that no run may contain.
    """
    names, size, found = words.astype(np.int64), 1, []
    while True:
        places = np.flatnonzero(names >= 0)
        order = places[np.argsort(names[places], kind="stable")]
        again = names[order[1:]] == names[order[:-1]]
        first, apart = order[:-1][again], np.diff(order)[again]
        if not first.size:
            break
        near = (apart <= size) & (2 * apart > size)
        at = np.argsort(first[near])
        start, period = first[near][at], apart[near][at]
        if start.size:
            breaks = np.flatnonzero((np.diff(start) != 1) | (np.diff(period) != 0))
            head, tail = np.r_[0, breaks + 1], np.r_[breaks, start.size - 1]
            length = start[tail] - start[head] + period[head] + size
            whole = length >= np.maximum(least_length, least_repeats * period[head])
            found.append(np.stack([start[head], length, period[head]])[:, whole])
        # Stretches of twice the length repeat only where both of their halves do.
        repeated = np.zeros(names.size + size, bool)
        repeated[first], repeated[first + apart] = True, True
        both = np.flatnonzero(repeated[: names.size] & repeated[size:])
        pairs = names[both] * (names.max() + 1) + names[both + size]
        names = np.full(names.size, -1)
        names[both] = np.unique(pairs, return_inverse=True)[1]
        size *= 2
    start, length, period = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
    order = np.lexsort([period, start])
    return start[order], length[order], period[order]


def collapse(texts: list[memoryview], least_length: int, least_repeats: int) -> tuple[pa.Array, pa.Array]:
    """The runs of every text, and the text with each run cut to its first period."""
    numbers, ends, known = [], [], 0
    for text in texts:
        own: dict[bytes, int] = {}
        parts = [np.fromiter((known + own.setdefault(word, len(own)) for word in words), np.int64) for words in word_lists(text)]
        numbers += [*parts, [-1]]
        ends.append(sum(map(len, parts)) + 1)
        known += len(own)
    ends = np.cumsum(ends)
    start, length, period = find_runs(np.concatenate(numbers), least_length, least_repeats)
    # Runs overlap: count for each word how many of them drop it.
    change = np.zeros(ends[-1] + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    keep = np.cumsum(change) == 0
    kept = []
    for text, begin in zip(texts, [0, *ends[:-1]], strict=True):
        pieces = []
        for words in word_lists(text):
            pieces.append(b" ".join(compress(words, keep[begin : begin + len(words)])))
            begin += len(words)
        kept.append(b" ".join(filter(None, pieces)))
    first = np.searchsorted(start, [0, *ends])
    start = start - np.r_[0, ends][np.searchsorted(ends, start, side="right")]
    runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start, length, period)], fields=list(RUNS_TYPE.value_type))
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), runs, RUNS_TYPE), pa.array(kept, pa.binary()).cast(pa.string())


def blocks(texts: pa.Array) -> Iterator[list[memoryview]]:
    """Texts in groups of about BLOCK_WORDS words."""
    block, held = [], 0
    for text in texts:
        text = memoryview(text.as_buffer())
        if block and held + len(text) > 6 * BLOCK_WORDS:
            yield block
            block, held = [], 0
        block.append(text)
        held += len(text)
    if block:
        yield block


def collapse_repetition(docs: DataFrame, *more: str, least_length: int = 6, least_repeats: int = 4) -> DataFrame:
    """doc_id, runs and text of every document, with the named columns beside them.

    runs (start, length, period; in words from 0) are those of at least
    least_length words and least_repeats periods; least_repeats is 3 or more. text
    keeps the first period of each run and joins all words by one space. Null, empty
    and blank texts have no runs and an empty text. Each row comes back once.
    """
    if least_repeats < 3:
        raise ValueError("least_repeats must be 3 or more")
    docs = documents_of(docs, *more)
    schema = StructType([field for field in docs.schema if field.name != "text"])
    schema = schema.add("runs", RUNS_SCHEMA).add("text", "string")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for block in blocks(batch["text"].cast(pa.binary())):
                runs, text = collapse(block, least_length, least_repeats)
                rows = batch.slice(done, len(block)).drop_columns(["text"])
                yield rows.append_column("runs", runs).append_column("text", text)
                done += len(block)

    return docs.mapInArrow(search, schema)
