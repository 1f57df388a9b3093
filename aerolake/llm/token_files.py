"""Token ids of documents in files of independent zstandard frames.

A file holds documents in ascending doc_id order, one frame each, so a reader
decompresses only the documents it asks for. The layout follows the seekable
zstandard format, and any zstandard tool can decompress it:

* one frame a document: its ids as little-endian unsigned 16- or 32-bit integers,
  with zstandard's own content checksum;
* a skippable frame with the doc_ids (little-endian signed 64-bit, compressed);
* a skippable frame with the seek table: for every frame its compressed size, its
  decompressed size and the low 32 bits of the XXH64 of its content, then the
  number of frames, a descriptor byte and the closing magic number.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aerolake.llm.text import documents_of

SKIPPABLE_IDS = 0x184D2A50
SKIPPABLE_TABLE = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
FOOTER = np.dtype([("frames", "<u4"), ("descriptor", "u1"), ("magic", "<u4")])
ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])

#: Words whose ids a worker keeps; when there are more, those not seen since the last time go.
KEPT_WORDS = 300_000
#: Characters that Python counts as white space and the tokenizer does not.
SEPARATORS = re.compile("[\x1c-\x1f]")

MANIFEST_SCHEMA = "part int, file string, n_docs long, n_tokens long"


def checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def skippable(magic: int, content: bytes) -> bytes:
    return np.array([magic, len(content)], "<u4").tobytes() + content


def open_store(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else os.path.abspath(path))


def write_file(path: str, documents: Iterator[tuple[int | None, bytes]], width: int) -> tuple[int, int]:
    """Write (doc_id, ids) in the given order; returns the numbers of documents and ids. width: bytes of an id."""
    store, place = open_store(path)
    store.create_dir(os.path.dirname(place), recursive=True)
    pack = zstandard.ZstdCompressor(level=3, write_checksum=True, write_content_size=True).compress
    doc_ids, entries, n_tokens = [], [], 0
    with store.open_output_stream(place, compression=None) as file:
        for doc_id, content in documents:
            file.write(frame := pack(content))
            doc_ids.append(-1 if doc_id is None else doc_id)
            entries.append((len(frame), len(content), checksum(content)))
            n_tokens += len(content) // width
        file.write(frame := skippable(SKIPPABLE_IDS, bytes([width]) + pack(np.array(doc_ids, "<i8").tobytes())))
        table = np.array([*entries, (len(frame), 0, 0)], ENTRY)
        footer = np.array([(len(table), HAS_CHECKSUMS, SEEKABLE_MAGIC)], FOOTER)
        file.write(skippable(SKIPPABLE_TABLE, table.tobytes() + footer.tobytes()))
    return len(doc_ids), n_tokens


class TokenFile:
    """Reads single documents of one file. doc_ids are in file order; a null id reads as -1."""

    def __init__(self, path: str) -> None:
        store, place = open_store(path)
        self.file = store.open_input_file(place)
        size = self.file.size()
        footer = np.frombuffer(self.file.read_at(FOOTER.itemsize, size - FOOTER.itemsize), FOOTER)[0]
        if footer["magic"] != SEEKABLE_MAGIC:
            raise ValueError(f"{path} has no seek table")
        length = int(footer["frames"]) * ENTRY.itemsize
        self.table = np.frombuffer(self.file.read_at(length, size - FOOTER.itemsize - length), ENTRY)
        self.ends = np.cumsum(self.table["packed"], dtype=np.int64)
        self.unpack = zstandard.ZstdDecompressor().decompress
        ids = self.frame(len(self.table) - 1)[8:]
        self.width, self.doc_ids = ids[0], np.frombuffer(self.unpack(ids[1:]), "<i8")

    def frame(self, number: int) -> bytes:
        length = int(self.table["packed"][number])
        return self.file.read_at(length, int(self.ends[number]) - length)

    def __getitem__(self, number: int) -> np.ndarray:
        """The ids of the document at this place in the file."""
        content = self.unpack(self.frame(number)) if self.table["plain"][number] else b""
        if checksum(content) != self.table["checksum"][number]:
            raise ValueError(f"frame {number} is damaged")
        return np.frombuffer(content, f"<u{self.width}")

    def find(self, doc_id: int) -> np.ndarray | None:
        """The ids of a document by its doc_id, or None."""
        at = int(np.searchsorted(self.doc_ids, doc_id))
        return self[at] if at < len(self.doc_ids) and self.doc_ids[at] == doc_id else None

    def close(self) -> None:
        self.file.close()


def word_encoder(tokenizer: Tokenizer, width: int) -> Callable[[str], bytes]:
    """Encode a text word by word, keeping the ids of recent words; returns ids of `width` bytes each.

    For tokenizers that drop white space and split at it, as those with word ends
    do: there a word's ids do not depend on its neighbours.
    """
    packed = lambda encoding: np.array(encoding.ids, f"<u{width}").tobytes()
    kept: dict[str, bytes] = {}
    older: dict[str, bytes] = {}

    def encode(text: str) -> bytes:
        nonlocal kept, older
        if SEPARATORS.search(text):
            return packed(tokenizer.encode(text, add_special_tokens=False))
        if len(kept) > KEPT_WORDS:
            kept, older = {}, kept
        words = text.split()
        missing = set(words).difference(kept)
        kept.update((word, older[word]) for word in missing if word in older)
        new = [word for word in missing if word not in kept]
        kept.update(zip(new, map(packed, tokenizer.encode_batch_fast(new, add_special_tokens=False)), strict=True))
        return b"".join(map(kept.__getitem__, words))

    return encode


@lru_cache(maxsize=1)
def shared_encoder(vocabulary: Broadcast, width: int) -> Callable[[str], bytes]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker a core
    return word_encoder(Tokenizer.from_str(vocabulary.value), width)


def write_tokens(docs: DataFrame, vocabulary: str, end_id: int, folder: str, width: int = 2) -> DataFrame:
    """Encode every text, append end_id, and write files in ascending doc_id order under folder.

    vocabulary: the content of a tokenizer file. Returns the manifest, a row a file:
    part (its place in the order), file, n_docs and n_tokens. Only files that the
    manifest names count; a task that is run again writes a new file. Null texts are
    empty and hold end_id alone; rows without a doc_id come first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    ordered = documents_of(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = shared_encoder(shared, width)
        rows = (row for b in batches for row in zip(b["doc_id"].to_pylist(), b["text"], strict=True))
        if (first := next(rows, None)) is None:
            return
        part = TaskContext.get().partitionId()
        file = f"{folder}/tokens-{part:06d}-{uuid.uuid4().hex[:8]}.zst"
        end = end_id.to_bytes(width, "little")
        documents = ((doc_id, encode(text.as_py()) + end) for doc_id, text in chain([first], rows))
        yield pa.RecordBatch.from_pylist(
            [dict(zip(("part", "file", "n_docs", "n_tokens"), (part, file, *write_file(file, documents, width)), strict=True))],
            pa.schema([("part", pa.int32()), ("file", pa.string()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())]),
        )

    ordered.mapInArrow(write, MANIFEST_SCHEMA).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_tokens(manifest: DataFrame, with_ids: bool = True) -> DataFrame:
    """Every document in the files: doc_id, start (ids of all documents before it), n_tokens, ids_crc32 and ids.

    ids_crc32 is the CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start in (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True)):
            file = TokenFile(path)
            for first in range(0, len(file.doc_ids), 1000):
                doc_ids = file.doc_ids[first : first + 1000]
                ids = [file[number] for number in range(first, first + len(doc_ids))]
                lengths = np.array([len(x) for x in ids])
                ends = start + np.cumsum(lengths)
                start = int(ends[-1])
                columns = {
                    "doc_id": pa.array(doc_ids, mask=doc_ids < 0),
                    "start": pa.array(ends - lengths),
                    "n_tokens": pa.array(lengths),
                    "ids_crc32": pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in ids], pa.int64()),
                }
                if with_ids:
                    columns["ids"] = pa.array(ids, pa.list_(pa.int32()))
                yield pa.RecordBatch.from_pydict(columns)
            file.close()

    return files.repartition("file").mapInArrow(read, schema)
