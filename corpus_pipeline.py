"""Cleans and tokenises a corpus in stages, each stored before the next begins.

run(spark, folder) takes the table `documents` of a folder through STAGES: texts
of poor quality go, lines that many documents repeat go, one document of each
near-duplicate group stays, documents with benchmark passages go, and the rest is
encoded to token ids. Each stage is a function of (spark, docs, folder).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.config import scratch_path
from aerolake.llm import byte_bpe, decontaminate, line_dedup, near_dedup, quality
from aerolake.llm.jobs import LEAST_SCORE
from aerolake.llm.text import without_documents
from aerolake.sources.tables import read_table


def records(docs: DataFrame) -> DataFrame:
    """doc_id and text, with the whole row beside them, so that no column can clash."""
    return docs.select("doc_id", "text", F.struct("*").alias("record"))


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality network, trained on the folder's labels, does not reject."""
    net = quality.train_quality(docs, read_table(spark, folder, "labels"))
    scores = quality.score_quality(records(docs), net, "record")
    return scores.filter(F.col("score") >= LEAST_SCORE).select("record.*")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines that stand in five or more of them; n_chars follows the text."""
    cut = line_dedup.drop_repeated_lines(records(docs), "record")
    new = {"text": F.when(F.col("n_dropped") > 0, F.col("text")).otherwise(F.col("record.text"))}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        new["n_chars"] = F.when(F.col("n_dropped") > 0, length).otherwise(F.col("record.n_chars"))
    return cut.select(*(new.get(x, F.col("record")[x]).alias(x) for x in docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    groups = near_dedup.near_duplicates(docs, words=5, percent=80)
    return without_documents(docs, groups.filter("not kept"))


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    matches = decontaminate.benchmark_matches(docs, read_table(spark, folder, "benchmark"))
    return without_documents(docs, decontaminate.contaminated(matches).filter("contaminated"))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id and the byte-level BPE ids of every text. TOKENIZER_DIR names the folder of the rank file."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return byte_bpe.encode_documents(docs, ranks)


STAGES = [
    ("quality", good_quality),
    ("line dedup", without_repeated_lines),
    ("near dedup", one_of_each_group),
    ("decontamination", without_benchmark),
    ("byte BPE", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, folder, "documents")
    target = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{target}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
