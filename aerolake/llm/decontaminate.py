"""Finds benchmark passages in training documents with a positional inverted index.

The index is stored in segments: one row holds a bounded stretch of documents,
and for each term the sorted positions at which it stands in that stretch. Only
terms that occur in the benchmark are kept, since no other can be part of a
match. A benchmark window is looked up by intersecting the position lists of its
terms, each shifted by the term's place in the window, from the term that is
rarest in the whole corpus to the most frequent; most windows end at the first.

Segments are independent, so neither building nor searching shuffles text, and a
document of any length or a passage that every document shares stays linear.

Every task holds the windows that it looks for. A large benchmark is therefore
searched in parts, and the words that any part hits are united by their positions.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, repeat

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.config import scratch_path
from aerolake.llm.text import documents_of

WINDOW = 13
#: Words within which an item's rarest terms must meet to count as a proximity match.
REACH = 26
#: Text bytes of one index segment; a longer document is a segment of its own.
SEGMENT_BYTES = 8 << 20
#: Benchmark text that is searched at once, since every task holds its windows.
BENCHMARK_BYTES = 8 << 20

SEGMENT_SCHEMA = "doc_ids array<long>, lengths array<int>, terms array<int>, counts array<int>, steps array<int>"
SEGMENT_COLUMNS = ["doc_ids", "lengths", "terms", "counts", "steps"]
MATCH_COLUMNS = ["doc_id", "n_words", "n_hit", "items", "near_items"]
#: spans are the hit words as ranges of places in the document, apart and in order.
MATCH_SCHEMA = (
    "doc_id long, n_words long, n_hit long, items array<string>, near_items array<string>, spans array<struct<start: int, end: int>>"
)

#: Word bytes are digits, letters and everything outside ASCII; A-Z becomes a-z, all else a space.
WORD_BYTES = bytes(
    b + 32 if chr(b) in string.ascii_uppercase else b if b > 127 or chr(b) in string.ascii_letters + string.digits else 32
    for b in range(256)
)


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(WORD_BYTES).split()


@dataclass(frozen=True)
class Phrases:
    """Benchmark windows as term numbers. windows maps each to the items that hold it."""

    terms: dict[bytes, int]
    windows: dict[tuple[int, ...], tuple[str, ...]]
    items: dict[str, tuple[int, ...]]


def phrases_of(items: list[tuple[str, str]], window: int = WINDOW) -> Phrases:
    """items: (item_id, text). A text of fewer words than the window is one window; of none, none."""
    terms: dict[bytes, int] = {}
    windows: dict[tuple[int, ...], dict[str, None]] = {}
    whole: dict[str, tuple[int, ...]] = {}
    for item, text in items:
        numbers = [terms.setdefault(w, len(terms)) for w in words_of(text)]
        if numbers:
            whole[item] = tuple(dict.fromkeys(whole.get(item, ()) + tuple(numbers)))
        for start in range(max(len(numbers) - window, 0) + 1 if numbers else 0):
            windows.setdefault(tuple(numbers[start : start + window]), {})[item] = None
    return Phrases(terms, {k: tuple(v) for k, v in windows.items()}, whole)


def ragged(rows: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rows) if rows else [], kind))


def segment(doc_ids: list[int | None], words: list[list[bytes]], terms: dict[bytes, int]) -> pa.RecordBatch:
    """One index row. Documents stand REACH words apart, so no match crosses from one to the next."""
    lengths = np.array([len(w) for w in words], np.int64)
    flat = np.fromiter((n for w in words for n in map(terms.get, w, repeat(-1))), np.int32, lengths.sum())
    gaps = np.repeat(np.arange(len(words)) * REACH, lengths)
    known = np.flatnonzero(flat >= 0)
    found, places = flat[known], known + gaps[known]
    if len(terms) < 1 << 16:
        found = found.astype(np.uint16)  # narrow integers sort in linear time
    order = np.argsort(found, kind="stable")
    present, counts = np.unique(found[order], return_counts=True)
    places = places[order]
    steps = np.diff(places, prepend=0)
    heads = np.cumsum(counts) - counts
    steps[heads] = places[heads]
    columns = [
        pa.ListArray.from_arrays(pa.array([0, len(doc_ids)], pa.int32()), pa.array(doc_ids, pa.int64())),
        ragged([lengths], pa.int32()),
        ragged([present], pa.int32()),
        ragged([counts], pa.int32()),
        ragged([steps], pa.int32()),
    ]
    return pa.RecordBatch.from_arrays(columns, SEGMENT_COLUMNS)


def positional_index(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """The positional index of docs, not stored yet."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, words, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids.append(doc_id)
                words.append(words_of(text := text.as_py()))
                size += len(text)
                if size >= SEGMENT_BYTES:
                    yield segment(ids, words, terms)
                    ids, words, size = [], [], 0
        if ids:
            yield segment(ids, words, terms)

    return documents_of(docs).mapInArrow(build, SEGMENT_SCHEMA)


def index_documents(docs: DataFrame, terms: dict[bytes, int], path: str) -> DataFrame:
    """Store the positional index of docs at path and return it."""
    positional_index(docs, terms).write.parquet(path)
    return docs.sparkSession.read.schema(SEGMENT_SCHEMA).parquet(path)


class Postings:
    """Position lists of one segment, decoded when first asked for."""

    def __init__(self, terms: np.ndarray, counts: np.ndarray, steps: np.ndarray) -> None:
        ends = np.cumsum(counts)
        self.spans = dict(zip(terms.tolist(), zip((ends - counts).tolist(), ends.tolist(), strict=True), strict=True))
        self.steps = steps
        self.lists: dict[int, np.ndarray] = {}

    def __getitem__(self, term: int) -> np.ndarray:
        if term not in self.lists:
            start, end = self.spans[term]
            self.lists[term] = np.cumsum(self.steps[start:end], dtype=np.int64)
        return self.lists[term]

    def phrase(self, places: list[tuple[int, int]]) -> np.ndarray:
        """Where a phrase starts. places: (term, offset) of all its words, rarest term first."""
        if any(term not in self.spans for term, _ in places):
            return np.empty(0, np.int64)
        term, offset = places[0]
        starts = self[term] - offset
        for term, offset in places[1:]:
            if not len(starts):
                break
            held, wanted = self[term], starts + offset
            starts = starts[held[np.minimum(np.searchsorted(held, wanted), len(held) - 1)] == wanted]
        return starts

    def near(self, terms: list[int], reach: int) -> np.ndarray:
        """Where the first term stands with all the others fewer than reach words away."""
        if any(term not in self.spans for term in terms):
            return np.empty(0, np.int64)
        places = self[terms[0]]
        for term in terms[1:]:
            held = self[term]
            at = np.searchsorted(held, places)
            after = held[np.minimum(at, len(held) - 1)] - places
            before = places - held[np.maximum(at - 1, 0)]
            places = places[np.minimum(np.abs(after), np.abs(before)) < reach]
        return places


def spans_of(inside: np.ndarray, starts_at: np.ndarray) -> pa.Array:
    """The runs of true places as ranges in each document. No run crosses from one document to the next."""
    turns = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = turns[::2], turns[1::2]
    doc = np.searchsorted(starts_at, starts, "right") - 1
    offsets = np.searchsorted(doc, np.arange(len(starts_at) + 1)).astype(np.int32)
    ranges = [pa.array(x - starts_at[doc], pa.int32()) for x in (starts, ends)]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(ranges, ["start", "end"]))


def search(index: DataFrame, phrases: Phrases) -> DataFrame:
    """Match every window against every segment; one row per document."""
    frequency = (
        index.select(F.explode(F.arrays_zip("terms", "counts")).alias("t"))
        .groupBy("t.terms")
        .agg(F.sum("t.counts").alias("n"))
    )
    count = dict(map(tuple, frequency.collect()))  # one row per benchmark term, which BENCHMARK_BYTES bounds
    words = list(phrases.terms)
    # Equally rare terms go by their bytes, so that the order and the parts of a benchmark make no difference.
    rarity = lambda term: (count.get(term, 0), words[term])
    lookups = [
        (sorted(((t, i) for i, t in enumerate(window)), key=lambda p: rarity(p[0])), len(window), items)
        for window, items in phrases.windows.items()
        if all(t in count for t in window)
    ]
    anchors = {item: sorted(set(terms), key=rarity)[:3] for item, terms in phrases.items.items()}

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                doc_ids, *lists = (batch[name][row].values for name in SEGMENT_COLUMNS)
                lengths, *postings = (x.to_numpy(zero_copy_only=False) for x in lists)
                yield matches(doc_ids, lengths, Postings(*postings))

    def matches(doc_ids: pa.Array, lengths: np.ndarray, postings: Postings) -> pa.RecordBatch:
        lengths = lengths.astype(np.int64)
        starts_at = np.cumsum(lengths + REACH) - lengths - REACH
        edges = np.zeros(int((lengths + REACH).sum()) + 1, np.int64)
        exact: list[set[str]] = [set() for _ in lengths]
        near: list[set[str]] = [set() for _ in lengths]
        for places, length, items in lookups:
            starts = postings.phrase(places)
            if len(starts):
                np.add.at(edges, starts, 1)
                np.add.at(edges, starts + length, -1)
                for doc in np.unique(np.searchsorted(starts_at, starts, "right") - 1):
                    exact[doc].update(items)
        for item, terms in anchors.items():
            for doc in np.unique(np.searchsorted(starts_at, postings.near(terms, REACH), "right") - 1):
                near[doc].add(item)
        inside = np.cumsum(edges) > 0
        covered = np.concatenate([[0], np.cumsum(inside)])
        hit = covered[starts_at + lengths] - covered[starts_at]
        texts = pa.list_(pa.string())
        return pa.RecordBatch.from_arrays(
            [
                doc_ids,
                pa.array(lengths),
                pa.array(hit),
                pa.array(map(sorted, exact), texts),
                pa.array(map(sorted, near), texts),
                spans_of(inside, starts_at),
            ],
            [*MATCH_COLUMNS, "spans"],
        )

    return index.mapInArrow(match, MATCH_SCHEMA)


def benchmark_parts(items: DataFrame, part_bytes: int) -> Iterator[list[tuple[str, str]]]:
    """(item, text) in parts of at most part_bytes of text. Rows of one item stay together; a longer item is a part of its own."""
    part: list[tuple[str, str]] = []
    size = 0
    for _, rows in groupby(map(tuple, items.orderBy("item").toLocalIterator()), key=lambda row: row[0]):
        whole = list(rows)
        length = sum(len(text.encode()) for _, text in whole)
        if part and size + length > part_bytes:
            yield part
            part, size = [], 0
        part += whole
        size += length
    if part:
        yield part


def united_length(spans: Column) -> Column:
    """How many places lie in any of the spans, which may overlap."""
    start = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).alias("end"))

    def add(done: Column, span: Column) -> Column:
        more = F.greatest(span["end"] - F.greatest(done["end"], span["start"]), F.lit(0))
        return F.struct((done["hit"] + more).alias("hit"), F.greatest(done["end"], span["end"]).alias("end"))

    return F.aggregate(F.array_sort(spans), start, add, lambda done: done["hit"])


def search_parts(docs: DataFrame, parts: Iterator[list[tuple[str, str]]], window: int, folder: str) -> DataFrame:
    """Search for one part of the benchmark after the other, and unite what they find in each document."""
    spark = docs.sparkSession
    # Rows may repeat a doc_id, so each gets a number that stays the same for all parts.
    documents_of(docs).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/documents")
    stored = spark.read.parquet(f"{folder}/documents")
    numbered = stored.select(F.col("row").alias("doc_id"), "text")
    paths = []
    for part in parts:
        phrases = phrases_of(part, window)
        index = positional_index(numbered, phrases.terms).persist(StorageLevel.DISK_ONLY)
        found = search(index, phrases)
        if paths:  # the first part has a row for every document
            found = found.filter((F.size("items") > 0) | (F.size("near_items") > 0))
        paths.append(f"{folder}/matches-{len(paths)}")
        found.write.parquet(paths[-1])
        index.unpersist()
    every = lambda name: F.array_sort(F.array_distinct(F.flatten(F.collect_list(name)))).alias(name)
    united = (
        spark.read.schema(MATCH_SCHEMA)
        .parquet(*paths)
        .groupBy(F.col("doc_id").alias("row"))
        .agg(F.max("n_words").alias("n_words"), every("items"), every("near_items"), every("spans"))
        .withColumn("n_hit", united_length(F.col("spans")))
    )
    return stored.select("row", "doc_id").join(united, "row").select(MATCH_COLUMNS)


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, folder: str | None = None, part_bytes: int = BENCHMARK_BYTES
) -> DataFrame:
    """doc_id, n_words, n_hit, items and near_items for every document.

    n_hit counts the document's words inside any occurrence of a benchmark window.
    items are the benchmark items with a window that occurs; near_items those whose
    three rarest terms meet within REACH words. Null and empty texts have no words.
    Each row comes back once, also where rows repeat a doc_id; items that share an
    id count as one. A benchmark of more than part_bytes of text is searched in parts,
    with the same result.
    """
    spark: SparkSession = docs.sparkSession
    folder = folder or scratch_path(spark, "positional-index")
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text").filter("text is not null")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    if size > part_bytes:
        return search_parts(docs, benchmark_parts(items, part_bytes), window, folder)
    phrases = phrases_of([tuple(row) for row in items.collect()], window)
    return search(index_documents(docs, phrases.terms, folder), phrases).select(MATCH_COLUMNS)


def contaminated(matches: DataFrame) -> DataFrame:
    """Add contaminated: a twentieth or more of the document's words are benchmark text."""
    return matches.withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
