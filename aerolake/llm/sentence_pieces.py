"""SentencePiece BPE encoding of whole texts, and decoding.

Merging leaves every prefix of a text with the same last piece, whatever follows.
So one pass stores that piece for each prefix: an automaton finds the pieces that
end there, and the right one is the one that merging keeps apart from the last
piece before it. The ids are then read off backwards from the end of the text.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from aerolake.llm.text import blocks_of, documents_of, int_lists

SPACE = "▁"
#: Stretches whose ids a worker keeps at least; it forgets those not used since it last had so many new ones.
KEPT_STRETCHES = 120_000
#: Pairs whose test a worker keeps; it starts anew when full.
KEPT_PAIRS = 300_000
#: Longer stretches are encoded each time.
KEPT_CHARS = 64
#: Characters of a long text that are cut into stretches at once.
SLICE_CHARS = 1 << 18

ENCODED_SCHEMA = "doc_id long, ids array<int>"


def read_model(path: str) -> bytes:
    """The content of a model file, from a local path or a URI."""
    store, place = pyarrow.fs.FileSystem.from_uri(path) if "://" in path else (pyarrow.fs.LocalFileSystem(), path)
    with store.open_input_stream(place, compression=None) as file:
        return file.read()


class PieceEncoder:
    """Encodes texts as the model's own processor does, without begin, end or sampling."""

    def __init__(self, model: bytes):
        self.processor = processor = SentencePieceProcessor(model_proto=model)
        special = lambda i: processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i)
        self.ids = {processor.id_to_piece(i): i for i in range(processor.get_piece_size()) if not special(i)}
        self.scores = {piece: processor.get_score(i) for piece, i in self.ids.items()}
        self.byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        longer = [piece for piece in self.ids if len(piece) > 1]
        letters = sorted(set("".join(longer)))
        self.stretches = re.compile(stretch_pattern(longer, letters), re.DOTALL)
        # Letters without an id of their own get a number beyond all ids; bytes replace it in the end.
        self.n_ids = processor.get_piece_size()
        self.names = [processor.id_to_piece(i) for i in range(self.n_ids)]
        self.names += [letter for letter in letters if letter not in self.ids]
        self.numbers = self.ids | {name: i for i, name in enumerate(self.names) if i >= self.n_ids}
        self.sizes = list(map(len, self.names))
        self.histories: dict[str, list[tuple[float, str, str]]] = {}
        self.apart: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}
        self.endings = ahocorasick.Automaton()
        for piece in longer:
            steps = self.history(piece)
            if steps and steps[-1][1] == piece:  # others never come out of merging
                self.endings.add_word(piece, (len(piece), self.ids[piece]))
        self.endings.make_automaton()

    def history(self, piece: str) -> list[tuple[float, str, str]]:
        """How merging puts the piece together: score, first part and last part after each merge."""
        if piece not in self.histories:
            parts, steps = list(piece), []
            while len(parts) > 1:
                scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:], strict=False)]
                at = scores.index(max(scores))
                if scores[at] == -np.inf:
                    break
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
                steps.append((scores[at], parts[0], parts[-1]))
            self.histories[piece] = steps
        return self.histories[piece]

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the two pieces' characters side by side gives these two pieces again.

        It does unless, at some moment, the parts beside the border form a piece
        with a better score than the next merge on either side. Of equal scores the
        leftmost merges first.
        """
        steps, more = iter(self.history(left)), iter(self.history(right))
        last, first = left[0 if len(left) == 1 else -1], right[0]
        done = (-np.inf, "", "")
        own, other = next(steps, done), next(more, done)
        while True:
            across = self.scores.get(last + first, -np.inf)
            if across > own[0] and across >= other[0]:
                return False
            if own is done and other is done:
                return True
            if own[0] >= other[0]:
                last, own = own[2], next(steps, done)
            else:
                first, other = other[1], next(more, done)

    def encode_stretch(self, text: str) -> bytes:
        """The ids of a stretch that no piece crosses, as 32-bit integers."""
        if len(text) == 1 and text not in self.ids:
            return array("i", map(self.byte_ids.__getitem__, text.encode())).tobytes()
        last = [0, *map(self.numbers.__getitem__, text)]  # piece of each prefix; at first its last character
        apart, count, done = self.apart, len(self.names), 0
        for end, (size, piece) in self.endings.iter(text):
            end += 1
            if end == done:
                continue
            if end > size:
                pair = last[end - size] * count + piece
                fits = apart.get(pair)
                if fits is None:
                    if len(apart) >= KEPT_PAIRS:
                        apart.clear()
                    fits = apart[pair] = self.stay_apart(self.names[last[end - size]], self.names[piece])
                if not fits:
                    continue
            last[end] = piece
            done = end
        ids, end, sizes = [], len(text), self.sizes
        while end:
            ids.append(last[end])
            end -= sizes[last[end]]
        ids.reverse()
        if max(ids) >= self.n_ids:
            in_bytes = lambda i: map(self.byte_ids.__getitem__, self.names[i].encode())
            ids = [x for i in ids for x in ((i,) if self.names[i] in self.ids else in_bytes(i))]
        return array("i", ids).tobytes()

    def encode(self, text: str) -> np.ndarray:
        text, at, size, found = self.processor.normalize(text), 0, SLICE_CHARS, []
        known = self.known
        while at < len(text):
            stretches = self.stretches.findall(text, at, at + size)
            if at + size < len(text):
                if len(stretches) == 1:
                    size *= 2
                    continue
                stretches.pop()  # it may go on
            for stretch in set(stretches).difference(known):
                known[stretch] = self.earlier.get(stretch) or self.encode_stretch(stretch)
            found.append(b"".join(map(known.__getitem__, stretches)))
            at += sum(map(len, stretches))
            if max(map(len, stretches)) > KEPT_CHARS:
                for stretch in set(stretches):
                    if len(stretch) > KEPT_CHARS:
                        del known[stretch]
            if len(known) >= KEPT_STRETCHES:
                self.earlier, self.known = known, {}
                known = self.known
        return np.frombuffer(b"".join(found), np.int32)


def stretch_pattern(pieces: list[str], letters: list[str]) -> str:
    """A pattern that cuts a text only where none of the pieces, made of the letters, reaches across.

    That is around all other characters and, if spaces only begin pieces, before spaces.
    """
    inside = "".join(re.escape(letter) for letter in letters if letter != SPACE)
    if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
        return f"[{inside}{SPACE}]+|."
    return f"{SPACE}+[{inside}]*|[{inside}]+|."


@lru_cache(maxsize=1)
def shared_encoder(model: Broadcast) -> PieceEncoder:
    """A task's encoder, built once from the model that Spark sent."""
    return PieceEncoder(model.value)


@lru_cache(maxsize=1)
def shared_processor(model: Broadcast) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model.value)


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id and ids of every document; null and empty texts have no ids. Each row comes back once."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(shared)
        for batch in batches:
            for rows in blocks_of(batch, pa.compute.utf8_length(batch["text"])):
                ids = [encoder.encode(text.as_py()) for text in rows["text"]]
                yield pa.RecordBatch.from_arrays([rows["doc_id"], int_lists(ids)], ["doc_id", "ids"])

    return documents_of(docs).mapInArrow(encode, ENCODED_SCHEMA)


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """Replace ids by the text they stand for, in column `text`; other columns stay."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    schema = StructType([field for field in encoded.schema if field.name != "ids"]).add("text", "string")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = shared_processor(shared)
        for batch in batches:
            for rows in blocks_of(batch, pa.compute.list_value_length(batch["ids"])):
                texts = [processor.decode(ids.values.to_pylist()) for ids in rows["ids"]]
                yield rows.drop_columns(["ids"]).append_column("text", pa.array(texts, pa.string()))

    return encoded.mapInArrow(decode, schema)
