"""Text columns and fixed-size key filters shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Spark strings for the ASCII white space that word and line rules strip or split at.
ASCII_SPACE = " \t\n\x0b\x0c\r"

#: Bits of one row of a key filter: the fixed bitmap width of Spark's bitmap functions.
BITMAP_BITS = 32768

#: Characters or ids after which a task hands on what it has encoded or decoded.
BLOCK_SIZE = 1 << 20


def blocks_of(batch: pa.RecordBatch, sizes: pa.Array) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about BLOCK_SIZE, given the size of each row."""
    number = np.cumsum(sizes.to_numpy(zero_copy_only=False)) // BLOCK_SIZE
    cuts = [0, *np.flatnonzero(np.diff(number)) + 1, batch.num_rows]
    return (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False) if b > a)


def int_lists(values: list[np.ndarray]) -> pa.ListArray:
    """One list of 32-bit integers for each array."""
    ends = np.cumsum([0, *map(len, values)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int32), *values])))


def documents_of(docs: DataFrame, *more: str) -> DataFrame:
    """doc_id, text (null: empty) and the named columns alone, so that no other column can clash."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *more)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else; plain ASCII texts take Spark's faster path."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def key_filter(keys: DataFrame, key: str, log2_bits: int = 26) -> DataFrame:
    """A bitmap of the keys' hashes: 2**log2_bits bits at most (8 MB by default), whatever the number of keys.

    With few keys it rules out nearly every other row before a shuffle; with
    very many it rules out less, and the join that follows stays exact.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(1 << log2_bits)) + 1
    return (
        keys.select(slot.alias("slot"))
        .groupBy(F.bitmap_bucket_number("slot").alias("filter_bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("filter_bits"))
    )


def mark_possible(rows: DataFrame, key: str, keys: DataFrame, flag: str, log2_bits: int = 26) -> DataFrame:
    """Add a boolean: false where the row's key is surely not among keys."""
    slot = F.pmod(F.xxhash64(key), F.lit(1 << log2_bits)) + 1
    place = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("filter_bits", (F.shiftright(place, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    bit = F.call_function("shiftright", byte, F.pmod(place, F.lit(8)).cast("int")).bitwiseAND(1)
    return (
        rows.withColumn("filter_bucket", F.bitmap_bucket_number(slot))
        .join(F.broadcast(key_filter(keys, key, log2_bits)), "filter_bucket", "left")
        .withColumn(flag, F.coalesce(bit == 1, F.lit(False)))
        .drop("filter_bucket", "filter_bits")
    )


def without_documents(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """docs less those whose doc_id is in dropped. Only rows that may be among them are shuffled.

    Rows without a doc_id stay.
    """
    record = docs.select("doc_id", F.struct("*").alias("record"))
    marked = mark_possible(record, "doc_id", dropped, "possible")
    kept = marked.filter("possible").join(dropped.select("doc_id"), "doc_id", "left_anti")
    return marked.filter("not possible").select("record.*").unionByName(kept.select("record.*"))
