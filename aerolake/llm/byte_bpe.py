"""Byte-level BPE encoding of whole texts, long ones in overlapping chunks.

A text is cut into chunks that overlap. Each chunk is split into pre-tokens on
its own, in parallel. The splits of a chunk's first words may be wrong, because
it starts anywhere, and those of its last words too, because it ends anywhere;
but splitting depends only on where a piece starts, so from the first boundary
that two neighbours share they agree for good. There they are stitched. Each
piece is then encoded by the merge ranks. Decoding concatenates the bytes of the
ids.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import cache, lru_cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.fs
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerolake.llm.text import blocks_of, documents_of, int_lists

#: Pre-tokens: contractions, runs of letters, digits or signs with one space before, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters that the pattern may look at beyond the piece it returns: the longest contraction.
LOOK_AHEAD = 3

CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 10
#: Pieces whose ids a worker keeps; it starts anew when full.
KEPT_PIECES = 100_000

RARE = re.compile("[\U00010000-\U0010ffff]")
ENCODED_SCHEMA = "doc_id long, ids array<int>"
CHUNK_SCHEMA = "doc_id long, digest long, start int, chunk string"


def read_ranks(path: str) -> dict[bytes, int]:
    """Merge ranks from a file of lines `base64 rank`."""
    store, place = pyarrow.fs.FileSystem.from_uri(os.path.abspath(path) if "://" not in path else path)
    with store.open_input_stream(place, compression=None) as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file.read().splitlines())}


def character_class(name: str, last: int) -> str:
    """The characters up to `last` that tiktoken counts to a class such as \\p{L}, as ranges for a pattern of Python's re.

    Python's own tables may know older or newer characters.
    """
    every = "".join(chr(code) for code in range(last + 1) if not 0xD800 <= code < 0xE000)
    finder = tiktoken.Encoding("class", pat_str=name, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
    codes = np.array([*map(ord, finder.decode_bytes(finder.encode_ordinary(every)).decode())])
    cuts = np.flatnonzero(np.diff(codes) != 1)
    return "".join(f"\\U{a:08X}-\\U{b:08X}" for a, b in zip(codes[np.r_[0, cuts + 1]], codes[np.r_[cuts, -1]], strict=True))


@cache
def pieces(last: int = 0x10FFFF) -> re.Pattern:
    """SPLIT_PATTERN with tiktoken's classes, for texts with characters up to `last`."""
    pattern = SPLIT_PATTERN.replace(r"\S", r"[^\s]")
    for name in (r"\p{L}", r"\p{N}", r"\s"):
        ranges = character_class(name, last)
        # Inside brackets the ranges stand bare.
        pattern = re.sub(r"(\[\^[^]]*)" + re.escape(name), lambda match, ranges=ranges: match[1] + ranges, pattern)
        pattern = pattern.replace(name, f"[{ranges}]")
    return re.compile(pattern)


def split_text(text: str) -> list[str]:
    """The pieces of a text. Most texts lack rare characters and take a pattern with shorter classes."""
    return pieces(0x10FFFF if RARE.search(text) else 0xFFFF).findall(text)


def boundaries(text: str) -> list[int]:
    """Where the pieces of text end."""
    return list(accumulate(map(len, split_text(text))))


def stitch(text: str, chunks: list[tuple[int, int, list[int]]]) -> list[int]:
    """Join the boundaries of overlapping chunks into those of the whole text.

    chunks: (start, end, boundaries counted from the start of the text), in order.
    Where two neighbours share no boundary, as inside a run longer than the
    overlap, the text is split on from the last boundary that is sure until it
    meets one of the next chunk.
    """
    joined: list[int] = []
    for start, end, own in chunks:
        if start:
            of_chunk = set(own)
            at = next((i for i in range(bisect_right(joined, start), len(joined)) if joined[i] in of_chunk), None)
            if at is None:
                place = joined[-1] if joined else 0
                while place < len(text) and place not in of_chunk:
                    place = pieces().match(text, place).end()
                    joined.append(place)
            else:
                place = joined[at]
                del joined[at + 1 :]
            own = own[bisect_right(own, place) :] if place in of_chunk else []
        joined += own if end == len(text) else own[: bisect_right(own, end - LOOK_AHEAD)]
    return joined


def piece_encoder(ranks: dict[bytes, int]) -> Callable[[list[str]], np.ndarray]:
    """A function from pieces to ids that remembers the pieces it has seen."""
    merges = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    kept: dict[str, bytes] = {}

    def encode(texts: list[str]) -> np.ndarray:
        if len(kept) > KEPT_PIECES:
            kept.clear()
        for text in set(texts).difference(kept):
            kept[text] = array("i", merges.encode_ordinary(text)).tobytes()
        return np.frombuffer(b"".join(map(kept.__getitem__, texts)), np.int32)

    return encode


@lru_cache(maxsize=1)
def shared_encoder(ranks: Broadcast) -> Callable[[list[str]], np.ndarray]:
    """A task's encoder, built once from the ranks that Spark sent."""
    return piece_encoder(ranks.value)


def encode_documents(
    docs: DataFrame, ranks: dict[bytes, int], chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS
) -> DataFrame:
    """doc_id and ids of every document; null and empty texts have no ids. Each row comes back once."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    docs = documents_of(docs)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = shared_encoder(shared)
        for batch in batches:
            for rows in blocks_of(batch, pa.compute.utf8_length(batch["text"])):
                ids = [encode(split_text(text.as_py())) for text in rows["text"]]
                yield pa.RecordBatch.from_arrays([rows["doc_id"], int_lists(ids)], ["doc_id", "ids"])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = zip(batch["start"].to_pylist(), batch["chunk"].to_pylist(), strict=True)
            ends = [[start + end for end in boundaries(chunk)] for start, chunk in chunks]
            yield batch.append_column("ends", pa.array(ends, pa.list_(pa.int32())))

    def join(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("start")
        by_start = dict(zip(rows["start"].to_pylist(), zip(rows["chunk"], rows["ends"], strict=True), strict=True))
        text = "".join(chunk.as_py()[:chunk_chars] for chunk, _ in by_start.values())
        chunks = [(s, min(s + chunk_chars + overlap_chars, len(text)), e.as_py()) for s, (_, e) in by_start.items()]
        ends = stitch(text, chunks)
        ids = shared_encoder(shared)([text[a:b] for a, b in pairwise([0, *ends])])
        copies = rows.num_rows // len(by_start)  # rows that repeat a document come back as often
        return pa.table({"doc_id": pa.array([key[0].as_py()] * copies, pa.int64()), "ids": int_lists([ids] * copies)})

    short = docs.filter(F.length("text") <= chunk_chars).mapInArrow(whole, ENCODED_SCHEMA)
    start = F.explode(F.sequence(F.lit(0), F.length("text") - 1, F.lit(chunk_chars)))
    long = docs.filter(F.length("text") > chunk_chars).select("doc_id", "text", F.xxhash64("text").alias("digest"), start.alias("start"))
    chunks = long.withColumn("chunk", F.substring("text", F.col("start") + 1, F.lit(chunk_chars + overlap_chars))).drop("text")
    pieces = chunks.repartition("doc_id", "start").mapInArrow(split, f"{CHUNK_SCHEMA}, ends array<int>")
    return short.unionByName(pieces.groupBy("doc_id", "digest").applyInArrow(join, ENCODED_SCHEMA))


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Replace ids by the bytes they stand for, in column `bytes`; other columns stay."""
    shared = encoded.sparkSession.sparkContext.broadcast({rank: token for token, rank in ranks.items()})
    schema = StructType([f for f in encoded.schema if f.name != "ids"]).add("bytes", "binary")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.__getitem__
        for batch in batches:
            for rows in blocks_of(batch, pa.compute.list_value_length(batch["ids"])):
                texts = [b"".join(map(token, ids.values.to_pylist())) for ids in rows["ids"]]
                yield rows.drop_columns(["ids"]).append_column("bytes", pa.array(texts, pa.binary()))

    return encoded.mapInArrow(decode, schema)
