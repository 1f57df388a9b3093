"""Exact deduplication by a stateful stream.

The stream keys its state by the digest of a text and keeps, without expiry and
on disk (RocksDB, saved under the checkpoint), the document that stays, the file
that holds its content, and how many documents share the digest. Spark combines
equal digests inside each task before they reach the state, so a text that a
third of all documents share costs one row a task. Documents whose digest is
shared are compared byte by byte before they count as copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.config import scratch_path
from aerolake.llm.text import ascii_lower, documents_of, mark_possible

#: State lives in RocksDB; each store closes after its commit, so that files are open only while they are written.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


@contextmanager
def state_settings(spark: SparkSession) -> Iterator[None]:
    """Apply the state settings to queries that start inside, then put the session's own back."""
    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    try:
        for key, value in STATE_SETTINGS.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def digested(docs: DataFrame) -> DataFrame:
    """doc_id, the text with A-Z in lower case, and its SHA-256 digest."""
    norm = documents_of(docs).select("doc_id", ascii_lower(F.col("text")).alias("text"))
    return norm.withColumn("digest", F.sha2("text", 256))


def update_copies(arrivals: DataFrame, state_folder: str) -> None:
    """Take every document that has arrived into the keyed state, then stop.

    arrivals: a stream with doc_id, text and locator (where the content is
    stored). A later call with the same folder reads only what is new.
    """
    keyed = arrivals.select("doc_id", "locator", F.sha2(ascii_lower(F.coalesce("text", F.lit(""))), 256).alias("digest"))
    state = keyed.groupBy("digest").agg(
        F.max(F.struct("doc_id", "locator")).alias("retained"), F.count(F.lit(1)).alias("copies")
    )
    with state_settings(arrivals.sparkSession):
        run = (
            state.writeStream.format("noop")
            .outputMode("update")
            .option("checkpointLocation", state_folder)
            .trigger(availableNow=True)
            .start()
        )
        run.awaitTermination()


def retained_copies(spark: SparkSession, state_folder: str) -> DataFrame:
    """The state as a table: digest, keep_id, locator, group_size."""
    state = spark.read.format("statestore").load(state_folder)
    return state.select(
        F.col("key.digest").alias("digest"),
        F.col("value.max.doc_id").alias("keep_id"),
        F.col("value.max.locator").alias("locator"),
        F.col("value.count").alias("group_size"),
    )


def confirm_copies(documents: DataFrame, retained: DataFrame) -> DataFrame:
    """Compare the full bytes of all documents whose digest is shared.

    documents: as digested() returns them. Returns digest, text, keep_id and
    group_size for each text of a digest that stands for several texts: none,
    unless digests collide. Only texts of shared digests are shuffled, equal ones
    combined first.
    """
    shared = retained.filter("group_size > 1").select("digest")
    hits = mark_possible(documents, "digest", shared, "shared").filter("shared")
    texts = hits.groupBy("digest", "text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    collided = texts.groupBy("digest").agg(F.count(F.lit(1)).alias("texts")).filter("texts > 1")
    return texts.join(collided.select("digest"), "digest", "left_semi")


def assign_copies(documents: DataFrame, retained: DataFrame) -> DataFrame:
    """doc_id, keep_id, group_size, kept and digest for every document.

    Of equal texts the largest doc_id stays. Null and empty texts are equal.
    Rows that repeat a doc_id count as copies of each other and share its flag.
    """
    split = confirm_copies(documents, retained).persist()
    by_digest = documents.select("doc_id", "digest").join(retained.select("digest", "keep_id", "group_size"), "digest")
    if split.isEmpty():
        split.unpersist()
    else:
        again = split.select("digest").distinct()
        apart = documents.join(again, "digest", "left_semi").join(split, ["digest", "text"])
        by_digest = by_digest.join(again, "digest", "left_anti").unionByName(apart.drop("text"))
    return by_digest.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )


def deduplicate_files(spark: SparkSession, path: str, state_folder: str | None = None) -> DataFrame:
    """Stream the Parquet files at path through the state, and say for each document which copy stays."""
    state_folder = state_folder or scratch_path(spark, "copies")
    stored = spark.read.parquet(path)
    # A pattern that matches this path alone: a stream takes a single file only by pattern.
    # By default a stream leaves out files that are a week older than the newest one it has seen.
    arrivals = spark.readStream.schema(stored.schema).option("maxFileAge", "36500d").parquet(f"{path[:-1]}[{path[-1]}]")
    update_copies(arrivals.select("doc_id", "text", F.col("_metadata.file_path").alias("locator")), state_folder)
    return assign_copies(digested(stored), retained_copies(spark, state_folder))
