"""Removes lines that many documents repeat, with levelled sorted runs of line hashes.

A run is a Parquet folder of line keys in hash order, with the number of
documents that hold each key and the largest of their ids. Documents come in
batches. A batch is merge-joined against the runs before it: keys that no run
holds are its first sightings, the others are repeats, and both are stored apart
as the batch's own run. A later batch then reads only first sightings, in which
every key stands once. When a level holds `fanout` runs they are merged into one
of the next level. At the end the runs name the repeated lines and their keepers.

Everything is DataFrame expressions. A line key travels as a pair of 64-bit
hashes, and equal keys are combined inside each task before a shuffle, so a line
that a third of all documents hold costs one row a task.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.config import scratch_path
from aerolake.llm.text import ASCII_SPACE, ascii_lower, documents_of, mark_possible

KEY = ["key_a", "key_b"]
RUN_SCHEMA = "key_a long, key_b long, n_docs long, last_doc long, seen boolean"


def line_key(line: Column) -> Column:
    """The line without white space at its ends, A-Z in lower case."""
    return ascii_lower(F.btrim(line, F.lit(ASCII_SPACE)))


def long_lines(docs: DataFrame, min_chars: int = 40) -> DataFrame:
    """doc_id, position and hashed key of every line whose key has min_chars code points or more."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("position", "line"))
    keys = lines.filter(F.length("line") >= min_chars).select("doc_id", "position", line_key(F.col("line")).alias("key"))
    return keys.filter(F.length("key") >= min_chars).select(
        "doc_id", "position", F.xxhash64("key").alias("key_a"), F.xxhash64(F.lit("second"), "key").alias("key_b")
    )


@dataclass
class LineRuns:
    """Sorted runs of line keys under one shared folder; levels[i] holds the runs of level i."""

    spark: SparkSession
    folder: str
    fanout: int = 3
    levels: list[list[str]] = field(default_factory=list)
    written: int = 0

    def read(self, paths: list[str] | None = None) -> DataFrame:
        """All runs, or those at the given paths; at least one run must have been written."""
        paths = [p for level in self.levels for p in level] if paths is None else paths
        return reduce(DataFrame.unionByName, [self.spark.read.schema(RUN_SCHEMA).parquet(p) for p in paths])

    def write(self, rows: DataFrame, level: int) -> None:
        self.written += 1
        path = f"{self.folder}/level-{level}-run-{self.written}"
        rows.sortWithinPartitions(*KEY).write.partitionBy("seen").parquet(path)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)

    def add(self, lines: DataFrame) -> None:
        """Take in the long lines of a batch of documents that earlier batches did not hold."""
        once = lines.select("doc_id", *KEY).distinct()
        tally = once.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("last_doc"))
        if self.written:
            first = self.read().filter(~F.col("seen")).select(*KEY, F.lit(True).alias("seen"))
            tally = tally.join(first, KEY, "left").withColumn("seen", F.coalesce("seen", F.lit(False)))
        else:
            tally = tally.withColumn("seen", F.lit(False))
        self.write(tally, 0)
        self.compact()

    def compact(self) -> None:
        """Merge each level that is full into one run of the next level."""
        for level, paths in enumerate(self.levels):
            if len(paths) >= self.fanout:
                merged = self.read(paths).groupBy(*KEY, "seen").agg(
                    F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc")
                )
                self.levels[level] = []
                self.write(merged, level + 1)

    def repeated(self, min_docs: int) -> DataFrame:
        """Keys that min_docs documents or more hold, with the largest doc_id that holds each."""
        totals = self.read().groupBy(*KEY).agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))
        return totals.filter(F.col("n_docs") >= min_docs).select(*KEY, "last_doc")


def without_lines(lines: Column, dropped: Column) -> Column:
    """lines less those at the sorted positions: the stretches between them, joined; linear in the lines."""
    starts = F.concat(F.array(F.lit(0)), F.transform(dropped, lambda p: p + 1))
    ends = F.concat(dropped, F.array(F.size(lines)))
    stretches = F.zip_with(starts, ends, lambda a, b: F.slice(lines, a + 1, b - a))
    return F.flatten(stretches)


def drop_repeated_lines(
    docs: DataFrame, *carried: str, min_docs: int = 5, min_chars: int = 40, batches: int = 4, folder: str | None = None
) -> DataFrame:
    """doc_id, the carried columns, text without repeated lines, n_lines before dropping and n_dropped.

    A line whose key has min_chars code points or more and stands in min_docs
    documents or more stays only in the largest doc_id that holds it; there all its
    occurrences stay. Null and empty texts are one empty line. Rows that repeat a
    doc_id count as one document for the tally, and each comes back. A document
    without an id can hold no line back from others and loses none itself.
    """
    spark = docs.sparkSession
    folder = folder or scratch_path(spark, "line-runs")
    docs = documents_of(docs, *carried)
    known = docs.filter(F.col("doc_id").isNotNull())
    batch = F.pmod(F.xxhash64("doc_id"), F.lit(batches)).cast("int").alias("batch")
    long_lines(known, min_chars).select("*", batch).write.partitionBy("batch").parquet(f"{folder}/lines")
    lines = spark.read.schema("doc_id long, position int, key_a long, key_b long, batch int").parquet(f"{folder}/lines")
    runs = LineRuns(spark, folder)
    for number in range(batches):
        runs.add(lines.filter(F.col("batch") == number))

    surplus = lines.join(runs.repeated(min_docs), KEY).filter("doc_id < last_doc")
    drops = surplus.groupBy("doc_id").agg(F.sort_array(F.collect_set("position")).alias("dropped"))
    drops.write.parquet(f"{folder}/drops")
    drops = spark.read.schema("doc_id long, dropped array<int>").parquet(f"{folder}/drops")

    marked = mark_possible(docs, "doc_id", drops.select("doc_id"), "touched")
    size = F.size(F.split("text", "\n"))
    whole = marked.filter(~F.col("touched")).select("doc_id", *carried, "text", size.alias("n_lines"), F.lit(0).alias("n_dropped"))
    touched = marked.filter("touched").join(drops, "doc_id", "left").withColumn("lines", F.split("text", "\n"))
    left = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(
        F.array_join(without_lines(F.col("lines"), F.col("dropped")), "\n")
    )
    cut = touched.select(
        "doc_id",
        *carried,
        left.alias("text"),
        F.size("lines").alias("n_lines"),
        F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).alias("n_dropped"),
    )
    return whole.unionByName(cut).withColumns({x: F.col(x).cast("long") for x in ("n_lines", "n_dropped")})
