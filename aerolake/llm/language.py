"""Names the language of a text by which language's sample helps zstandard most.

For each language a raw-content dictionary holds sample text. A text is
compressed with every dictionary in turn, and the language with the smallest
result wins. Long texts are compressed in pieces, so that the dictionary counts
from the first to the last word and not the text's own earlier part. When the
two smallest results are nearly equal, the answer is marked as not certain.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.text import documents_of

UNKNOWN = "und"
DICTIONARY_BYTES = 96 << 10
PIECE_BYTES = 2048
LEVEL = 6
#: Texts of fewer bytes hold few long matches, which the lower level finds better.
SHORT_BYTES = 60
SHORT_LEVEL = 3
#: The runner-up must be larger by this share for an answer to count as certain.
LEAST_MARGIN = 0.02
#: Learned from at most so many documents of each language, and so many characters of each.
SAMPLE_DOCUMENTS = 400
SAMPLE_CHARS = 2000
#: Ids are hashed to so many values when the sample is chosen.
HASH_PARTS = 1 << 40

LETTER = regex.compile(r"\p{L}")
#: ASCII signs and digits tell nothing about a language.
LETTERS_ONLY = bytes(b if b > 127 or chr(b) in string.ascii_letters else 32 for b in range(256))


def plain(text: str) -> bytes:
    """Lower-case words with single spaces around them."""
    return b" " + b" ".join(text.lower().encode().translate(LETTERS_ONLY).split()) + b" "


def learn_dictionaries(docs: DataFrame) -> dict[str, bytes]:
    """Dictionary content of every language in docs (doc_id, text, lang), from a sample chosen by hashed id."""
    known = docs.filter("lang is not null and text is not null")
    place = F.pmod(F.xxhash64("doc_id"), F.lit(HASH_PARTS))
    # Of a frequent language only ids with low hashes are ranked: about twice as many as are needed.
    share = F.broadcast(known.groupBy("lang").agg((2 * SAMPLE_DOCUMENTS * HASH_PARTS / F.count("lang")).alias("below")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("place", "doc_id"))
    text = F.substring("text", 1, SAMPLE_CHARS).alias("text")
    likely = known.select("doc_id", "lang", text, place.alias("place")).join(share, "lang").filter("place < below")
    sample = likely.withColumn("rank", rank)
    texts: dict[str, list[bytes]] = {}
    for lang, text in sample.filter(F.col("rank") <= SAMPLE_DOCUMENTS).orderBy("lang", "rank").select("lang", "text").collect():
        texts.setdefault(lang, []).append(plain(text))
    return {lang: b"".join(parts)[:DICTIONARY_BYTES] for lang, parts in texts.items()}


class Detector:
    """Compressors of all languages, in order of their names."""

    def __init__(self, dictionaries: dict[str, bytes]) -> None:
        self.languages = sorted(dictionaries)
        self.compressors = {level: [self.compressor(dictionaries[x], level) for x in self.languages] for level in (SHORT_LEVEL, LEVEL)}

    @staticmethod
    def compressor(sample: bytes, level: int) -> zstandard.ZstdCompressor:
        content = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        content.precompute_compress(level=level)
        return zstandard.ZstdCompressor(level=level, dict_data=content, write_content_size=False)

    def detect(self, text: str) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether the margin is wide. UNKNOWN for a text without letters."""
        if not self.languages or not LETTER.search(text):
            return UNKNOWN, 0.0, False
        content = plain(text)
        pieces = [content[i : i + PIECE_BYTES] for i in range(0, len(content), PIECE_BYTES)]
        compressors = self.compressors[SHORT_LEVEL if len(content) < SHORT_BYTES else LEVEL]
        sizes = np.array([sum(len(c.compress(p)) for p in pieces) for c in compressors], np.float64)
        best = int(sizes.argmin())
        others = np.delete(sizes, best)
        margin = float(others.min() / sizes[best] - 1) if len(others) else 1.0
        score = 1 / np.exp2(np.clip(sizes[best] - sizes, -60, 0)).sum()
        return self.languages[best], float(score), margin >= LEAST_MARGIN


def detect_language(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """doc_id, lang_pred, score and certain for every document.

    Null, empty and letterless texts are `und` with score 0. Of equal sizes the
    first language by name wins, and the answer is not certain.
    """
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        detector, kinds = Detector(shared.value), (pa.string(), pa.float64(), pa.bool_())
        for batch in batches:
            found = [detector.detect(text.as_py()) for text in batch["text"]]
            columns = [pa.array([row[place] for row in found], kind) for place, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "lang_pred", "score", "certain"])

    return documents_of(docs).mapInArrow(detect, "doc_id long, lang_pred string, score double, certain boolean")
