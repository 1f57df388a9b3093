"""Near-duplicate groups by MinHash, with sequential Bayesian pruning and exact checks.

1. Each text becomes its set of word shingles, hashed to 64 bits, and a signature
   of HASHES minima. Texts with equal sets form a class; one document stands for it.
2. Signatures are cut into bands. Documents that agree in a band share a bucket.
   Each bucket picks one member at random, and its other members are compared with
   that one alone. Wider bands pick closer partners, and each document keeps the
   few partners from the widest. The links found join most of every group.
3. Buckets that still hold several groups are searched between those groups, in
   blocks of bounded size.
4. Connected components of all confirmed links are the groups.

Every comparison begins with the signatures, a batch of hashes at a time, and ends
as soon as the posterior chance that the pair is similar enough falls under MISS.
What survives is checked on the full sets.

No step lists the pairs inside a group, so work follows the number of documents
even when thousands are near copies of each other. With bands of 4 of 128 hashes,
a pair at similarity 0.8 shares no bucket with a chance of 5 in 10**8.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import groupby
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.config import scratch_path
from aerolake.llm.components import components
from aerolake.llm.labelled import blocks, flat_texts
from aerolake.llm.text import documents_of, mark_possible

HASHES = 128
BAND = 4
#: Hashes of the wider bands that choose a document's first partners.
WIDE_BANDS = (16, 8)
PARTNERS = 3
#: Hashes compared before each decision to go on with a pair.
BATCH = 16
#: Accepted chance that a similar pair is dropped by its signature.
MISS = 1e-7
#: Members of a bucket that are compared at once.
BLOCK = 2000

DRAW = np.random.default_rng(20240229)
BYTE_CODES = DRAW.integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
FACTORS = DRAW.integers(0, 1 << 63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x5851F42D4C957F2D
INVERSE = pow(BASE, -1, 1 << 64)

#: A-Z in lower case, and the white space that parts words as spaces.
FOLDED = np.array(
    [b + 32 if chr(b) in string.ascii_uppercase else 32 if 9 <= b <= 13 else b for b in range(256)], np.uint8
)

SKETCH_SCHEMA = "doc_id long, n_shingles long, set_a long, set_b long, signature binary"
SET_SCHEMA = "id long, shingles binary"


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def powers(base: int, count: int) -> np.ndarray:
    """base**0 to base**(count-1) modulo 2**64, by doubling."""
    out = np.ones(max(count, 1), np.uint64)
    filled = 1
    while filled < count:
        step = min(filled, count - filled)
        out[filled : filled + step] = out[:step] * np.uint64(pow(base, filled, 1 << 64))
        filled += step
    return out[:count]


def shingle_sets(texts: list[str] | pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A word is any run without ASCII white space, A-Z in lower case. A text of fewer
    words than a shingle has its whole sequence as one; without words its set is empty.
    """
    content, starts = flat_texts(texts)
    content = FOLDED[content]
    inside = np.concatenate([[False], content != 32, [False]])
    edge = np.zeros(len(content) + 1, bool)
    edge[starts] = True  # a word ends with its text
    firsts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    with np.errstate(over="ignore"):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_CODES[content] * powers(BASE, len(content)), dtype=np.uint64)])
        words = mix((sums[ends] - sums[firsts]) * powers(INVERSE, len(content) + 1)[firsts])
        bounds = np.searchsorted(firsts, starts)
        sets = []
        for first, last in zip(bounds[:-1], bounds[1:], strict=True):
            own = words[first:last]
            count = max(len(own) - size + 1, min(len(own), 1))
            joined = np.zeros(count, np.uint64)
            for place in range(min(size, len(own))):
                joined = mix(joined) + own[place : place + count]
            sets.append(np.unique(mix(joined)))
    return sets


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over the set."""
    least = np.full(HASHES, 0xFFFFFFFF, np.uint64)
    with np.errstate(over="ignore"):
        for first in range(0, len(shingles), 512):
            part = FACTORS[:, None] * shingles[None, first : first + 512]
            least = np.minimum(least, (part >> np.uint64(32)).min(axis=1))
    return least.astype(np.uint32)


def least_matches(similarity: float, miss: float) -> dict[int, int]:
    """After n compared hashes, the fewest matches with which a pair may still be similar enough.

    With every similarity equally likely beforehand, the posterior chance of at least
    t after m matches of n is the chance of m successes or fewer in n + 1 trials at t.
    """
    needed = {}
    for n in range(BATCH, HASHES + 1, BATCH):
        chance, m = 0.0, -1
        while chance < miss:
            m += 1
            chance += comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        needed[n] = m
    return needed


def may_be_similar(left: np.ndarray, right: np.ndarray, needed: dict[int, int]) -> np.ndarray:
    """Which rows of two signature tables stay in question after all batches."""
    rows, matches = np.arange(len(left)), np.zeros(len(left), np.int64)
    for n, least in needed.items():
        matches = matches + (left[rows, n - BATCH : n] == right[rows, n - BATCH : n]).sum(axis=1)
        rows, matches = rows[matches >= least], matches[matches >= least]
    return rows


def sketch(docs: DataFrame, size: int) -> DataFrame:
    """Number of shingles, two hashes of the set and the signature of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch):
                sets = shingle_sets(part["text"], size)
                with np.errstate(over="ignore"):
                    sums = [[int(h.sum().view(np.int64)) for h in (s, mix(s ^ FACTORS[0]))] for s in sets]
                columns = [
                    part["doc_id"],
                    pa.array([len(s) for s in sets], pa.int64()),
                    *(pa.array([s[k] for s in sums], pa.int64()) for k in (0, 1)),
                    pa.array([signature(s).tobytes() for s in sets], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_a", "set_b", "signature"])

    return documents_of(docs).mapInArrow(run, SKETCH_SCHEMA)


def full_sets(docs: DataFrame, size: int) -> DataFrame:
    """The whole shingle sets of docs (id, text), as sorted 64-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch):
                sets = [s.tobytes() for s in shingle_sets(part["text"], size)]
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(sets, pa.binary())], ["id", "shingles"])

    return docs.select("id", "text").mapInArrow(run, SET_SCHEMA)


def buckets(sketches: DataFrame, width: int) -> DataFrame:
    """id and bucket of every document for each band of `width` hashes, in buckets that others share too.

    hub is one member of the bucket, drawn by hash.
    """
    part = lambda place: F.substring("signature", 4 * width * place + 1, 4 * width)
    keys = F.array(*(F.xxhash64(F.lit(width), F.lit(place), part(place)) for place in range(HASHES // width)))
    rows = sketches.select("id", F.explode(keys).alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min_by("id", F.xxhash64("bucket", "id")).alias("hub"))
    return rows.join(shared.filter("n > 1").drop("n"), "bucket")


def similar(own: np.ndarray, others: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the other sets share at least percent/100 of their union with this one."""
    lengths = np.array([len(x) for x in others])
    held = np.concatenate(others)
    found = own[np.minimum(np.searchsorted(own, held), len(own) - 1)] == held
    both = np.add.reduceat(found.astype(np.int64), np.cumsum(lengths) - lengths)
    return 100 * both >= percent * (len(own) + lengths - both)


def confirm(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Of pairs (a, b), those that are similar: pruned by their signatures, then checked on the full sets.

    sketches: id, signature and shingles.
    """
    needed = least_matches(percent / 100, MISS)
    left, right = (sketches.select(F.col("id").alias(x), F.struct("signature", "shingles").alias(f"of_{x}")) for x in "ab")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            signs, sets = zip(*(batch[x].flatten() for x in ("of_a", "of_b")), strict=True)
            rows = may_be_similar(*(np.frombuffer(b"".join(x.to_pylist()), np.uint32).reshape(-1, HASHES) for x in signs), needed)
            a, b = ([np.frombuffer(x[int(row)].as_buffer(), np.uint64) for row in rows] for x in sets)
            keep = [similar(x, [y], percent)[0] for x, y in zip(a, b, strict=True)]
            yield batch.select(["a", "b"]).take(pa.array(rows[np.array(keep, bool)]))

    return pairs.join(left, "a").join(right, "b").select("a", "b", "of_a", "of_b").mapInArrow(check, "a long, b long")


def across_groups(members: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between different groups that share a bucket, one for each document and other group.

    members: id, bucket and component. The largest group of a bucket is never compared
    with itself: its members go to blocks of their own, and each block meets the
    bucket's other members, block by block.
    """
    sizes = members.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
    crowd = sizes.groupBy("bucket").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"), F.sum("n").alias("n"), F.max("n").alias("n_main")
    )
    crowd = crowd.filter("n > n_main").select(
        "bucket", "main", F.ceil(F.col("n") / BLOCK).alias("all_blocks"), F.ceil((F.col("n") - F.col("n_main")) / BLOCK).alias("rest_blocks")
    )
    rows = members.join(crowd, "bucket").withColumn("rest", F.col("component") != F.col("main"))
    span = lambda n: F.sequence(F.lit(0), n - 1)
    own = lambda n: F.pmod(F.xxhash64("id"), n)
    as_any = rows.withColumn("row", own(F.col("all_blocks"))).withColumn("column", F.explode(span(F.col("rest_blocks"))))
    as_rest = rows.filter("rest").withColumn("column", own(F.col("rest_blocks"))).withColumn("row", F.explode(span(F.col("all_blocks"))))
    sides = as_any.withColumn("side", F.lit(0)).unionByName(as_rest.withColumn("side", F.lit(1)))
    cells = sides.select("bucket", "row", "column", "side", "id", "component").join(sketches, "id")
    needed = least_matches(percent / 100, MISS)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
        for _, cell in groupby(rows, key=lambda row: row[:3]):
            sides = [list(side) for _, side in groupby(cell, key=lambda row: row[3])]
            if len(sides) == 2:
                yield compare(*sides)

    def compare(left: list[tuple], right: list[tuple]) -> pa.RecordBatch:
        ids, groups = (np.array([row[place] for row in left]) for place in (4, 5))
        signs, other_signs = (np.frombuffer(b"".join(r[6] for r in side), np.uint32).reshape(-1, HASHES) for side in (left, right))
        links = []
        for (*_, other, group, _, shingles), sign in zip(right, other_signs, strict=True):
            rows = np.flatnonzero(groups != group)
            rows = rows[may_be_similar(signs[rows], np.broadcast_to(sign, (len(rows), HASHES)), needed)]
            for first in range(0, len(rows), 100):
                part = rows[first : first + 100]
                sets = [np.frombuffer(left[row][7], np.uint64) for row in part]
                part = part[similar(np.frombuffer(shingles, np.uint64), sets, percent)]
                links += [(int(ids[row]), other) for row in part[np.unique(groups[part], return_index=True)[1]]]
        return pa.RecordBatch.from_arrays([pa.array([x[place] for x in links], pa.int64()) for place in (0, 1)], ["a", "b"])

    order = ["bucket", "row", "column", "side"]
    placed = cells.repartition("bucket", "row", "column").sortWithinPartitions(*order).select(
        *order, "id", "component", "signature", "shingles"
    )
    return placed.mapInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, folder: str | None = None) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every document.

    Two documents are linked when their sets of `words`-word shingles share at least
    percent/100 of their union. component_id is the smallest doc_id that links reach,
    and that document is kept. Documents without words are linked with nothing. Rows
    without a doc_id stay alone, with a null component_id, and are kept. Rows that
    repeat a doc_id each come back, with one component between them.
    """
    spark = docs.sparkSession
    folder = folder or scratch_path(spark, "near-duplicates")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    sketches = stored(sketch(docs, words), "sketches")
    known = sketches.filter("n_shingles > 0 and doc_id is not null")
    same = ["n_shingles", "set_a", "set_b"]
    classes = stored(known.groupBy(*same).agg(F.min("doc_id").alias("id")), "classes")
    single = known.join(classes, same).filter("doc_id = id").select("id", "signature").dropDuplicates(["id", "signature"])
    shared = stored(buckets(single, BAND), "buckets")
    involved = shared.select("id").distinct()
    signatures = stored(single.join(involved, "id"), "signatures")

    partners = shared.select("id", "hub", F.lit(BAND).alias("width"))
    for width in WIDE_BANDS:
        partners = partners.unionByName(buckets(signatures, width).select("id", "hub", F.lit(width).alias("width")))
    ranked = partners.filter("id <> hub").groupBy("id", "hub").agg(F.max("width").alias("width"))
    nearest = ranked.groupBy("id").agg(
        F.slice(F.sort_array(F.collect_list(F.struct("width", "hub")), asc=False), 1, PARTNERS).alias("best")
    )
    pairs = nearest.select("id", F.explode("best.hub").alias("hub")).select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b"))

    texts = mark_possible(documents_of(docs).withColumnRenamed("doc_id", "id"), "id", involved, "involved").filter("involved")
    sets = full_sets(texts.join(involved, "id", "left_semi"), words)
    compared = stored(signatures.join(sets, "id"), "compared")
    links = stored(confirm(pairs.distinct(), compared, percent), "links")
    groups = components(links, f"{folder}/groups")

    members = shared.select("id", "bucket").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    more = stored(across_groups(members, compared, percent), "more-links")
    if not more.isEmpty():
        stars = groups.filter("id <> component").select(F.col("id").alias("a"), F.col("component").alias("b"))
        groups = components(stars.unionByName(more), f"{folder}/all-groups")

    classes = classes.join(groups, "id", "left").select(*same, F.coalesce("component", "id").alias("component_id"))
    found = sketches.select("doc_id", *same).join(classes, same, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
