"""The corpus operators over a folder of Parquet tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm import (
    contamination, fingerprints, line_dedup, mixing, near_duplicates, outliers, packing, pseudo_likelihood,
    rule_ensemble, statistics, tokens)
from lakeloom.session import written

#: Sources in code point order take these weights in turn.
SOURCE_WEIGHTS = [5, 2, 1]
SEQUENCE_TOKENS = 1024
#: The id that ends a document in a packed sequence.
END_ID = 2


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return (tokens.count_tokens(table(spark, folder, "documents"), tokenizer_file())
            .withColumn("over_limit", F.col("n_tokens") > 512))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of one and a half corpora takes of every document."""
    return (mixing.copies_by_source(table(spark, folder, "documents"), SOURCE_WEIGHTS)
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * F.col("copies")).alias("taken")))


def packed(docs: DataFrame) -> DataFrame:
    """Places of all pieces of ``docs`` in sequences, with a checksum of their ids."""
    pieces = tokens.token_pieces(docs, tokenizer_file(), SEQUENCE_TOKENS, END_ID)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length",
                                      F.crc32("ids").alias("ids_crc32")), SEQUENCE_TOKENS)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces, packed into sequences of 1024 tokens."""
    return packed(table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"), length=4)


def scored(counts: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for text counts, learnt from four fifths of the labels.

    The other fifth, by a checksum of the id, is held out for testing.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    known = counts.where(~held_out).join(labels.select("doc_id", "quality"), "doc_id")
    return (counts.select("doc_id", held_out.alias("held_out"), rule_ensemble.fit(known, "quality").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score."""
    counts = written(statistics.counted(table(spark, folder, "documents")), "counts")
    return scored(counts, table(spark, folder, "labels"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that pass the length and repetition rules and are no outliers of their source."""
    docs = table(spark, folder, "documents")
    counts = written(statistics.counted(docs, keep=["lang", "source"]), "counts")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (outliers.judged(counts, ~failed).withColumn("base_failed", failed)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept"))


def unrepeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier line repeats."""
    return line_dedup.without_repeated_lines(table(spark, folder, "documents"))


def text_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and its edited version, with their likeness."""
    return fingerprints.compared(table(spark, folder, "documents"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How well the words of every document follow from their neighbours."""
    return pseudo_likelihood.scored(table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What every document holds of the benchmark's items, with a checksum of their ids.

    ``n_near_items`` also counts items found with words swapped, added or left out.
    """
    found = contamination.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"),
                        F.size("near_items").cast("long").alias("n_near_items"))
