"""One function per corpus job: (spark, folder) -> DataFrame.

A folder holds one Parquet dataset per table: `documents` (doc_id, text, lang,
source), `benchmark` (item_id, text) and `labels` (doc_id, quality, toxic).
Each job applies one operator of this package to the whole table and reduces
texts, ids and spans to digests, so that runs can be compared.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.config import scratch_path
from aerolake.llm import (
    byte_bpe,
    decontaminate,
    exact_dedup,
    language,
    licenses,
    line_dedup,
    near_dedup,
    quality,
    sentence_pieces,
    token_files,
    toxicity,
)
from aerolake.llm.labelled import in_fold
from aerolake.sources.tables import read_table, table_path

#: A document counts as good, or as toxic, from this probability on.
LEAST_SCORE = 0.3


def with_prediction(scores: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality; a fifth of the documents is held out from training."""
    docs, held_out = read_table(spark, folder, "documents"), in_fold(F.col("doc_id"), 5, 0)
    net = quality.train_quality(docs, read_table(spark, folder, "labels").filter(~held_out))
    return with_prediction(quality.score_quality(docs, net), held_out)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity; a quarter of the documents is held out from training."""
    docs, held_out = read_table(spark, folder, "documents"), in_fold(F.col("doc_id"), 4, 2)
    classifier = toxicity.train_toxicity(docs, read_table(spark, folder, "labels").filter(~held_out))
    return with_prediction(toxicity.score_toxicity(docs, classifier), held_out)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Name the language of every document; a quarter of the documents is held out from the dictionaries."""
    docs, held_out = read_table(spark, folder, "documents"), in_fold(F.col("doc_id"), 4, 2)
    found = language.detect_language(docs, language.learn_dictionaries(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "certain")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Which licence notices each document carries, and how well the best one matches."""
    found = licenses.find_licenses(read_table(spark, folder, "documents"))
    names = F.array_sort(F.array_distinct("notices.license"))
    best = F.coalesce(F.array_max("notices.dice"), F.lit(0.0))
    return found.select("doc_id", F.size("notices").cast("long").alias("n_notices"), F.array_join(names, ",").alias("licenses"), best.alias("best_dice"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share four fifths of their word pairs, and keep one of each group."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"), words=2, percent=80)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which copy of each exactly repeated text stays."""
    copies = exact_dedup.deduplicate_files(spark, table_path(folder, "documents"))
    return copies.withColumnRenamed("digest", "text_sha256")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses because many documents repeat them."""
    kept = line_dedup.drop_repeated_lines(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    found = decontaminate.benchmark_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return decontaminate.contaminated(found).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def token_archive(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files and read them back. tokenizer: path of the tokenizer file."""
    tokenizer = Path(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = read_table(spark, folder, "documents")
    manifest = token_files.write_tokens(docs, tokenizer.read_text(), end_id=2, folder=scratch_path(spark, "tokens"))
    return token_files.read_tokens(manifest, with_ids=False)


def with_digest(spark: SparkSession, encoded: DataFrame, name: str) -> DataFrame:
    """Store encoded documents and read them back, with the number of their ids and a digest of them.

    Storing them lets one stage encode and the next one decode, so that a core runs one Python worker at a time.
    """
    stored = scratch_path(spark, name)
    encoded.write.parquet(stored)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return spark.read.schema(encoded.schema).parquet(stored).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), "ids")


def byte_bpe_round_trip(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Encode every text by byte-level BPE and decode what was stored. ranks: path of the rank file."""
    ranks = byte_bpe.read_ranks(ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = with_digest(spark, byte_bpe.encode_documents(read_table(spark, folder, "documents"), ranks), "byte-bpe")
    decoded = byte_bpe.decode_documents(encoded, ranks)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("bytes", 256).alias("decoded_sha256"))


def sentence_piece_round_trip(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Encode every text to SentencePiece ids and decode what was stored. model: path of the model file."""
    model = sentence_pieces.read_model(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = with_digest(spark, sentence_pieces.encode_documents(read_table(spark, folder, "documents"), model), "sentence-pieces")
    decoded = sentence_pieces.decode_documents(encoded, model)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
