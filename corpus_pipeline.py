"""Prepares a document table for training, from raw documents to packed sequences.

Each stage takes a session, the documents that the stage before it kept, and
the folder of the input tables, and returns a DataFrame.  All but the last
return the columns of ``documents``.  Results are written as Parquet under
``spark.checkpoint.dir`` and read back, so a stage never runs twice and a lost
executor costs only its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm import line_dedup, mixing, near_duplicates, queries, statistics
from lakeloom.session import written


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier accepts; empty ones are judged like others."""
    counts = written(statistics.counted(docs), "counts")
    rejected = queries.scored(counts, queries.table(spark, sf_dir, "labels")).where("predicted = 0")
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without repeated lines; those whose lines, short ones too, all repeat earlier ones go."""
    own = line_dedup.with_new_short_lines(docs).withColumn("own", F.lit(True))
    return (line_dedup.without_repeated_lines(docs).join(own, "doc_id", "left")
            .where("lines_removed = 0 or lines_left > 0 or own")
            .withColumn("n_chars", F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars")))
            .select(*docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    others = near_duplicates.near_duplicates(docs).where("not kept")
    return docs.join(others.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out until sources have their target weights."""
    return mixing.mix(docs, queries.SOURCE_WEIGHTS)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of equal length."""
    return queries.packed(docs)


STAGES = [
    ("quality", good_quality),
    ("lines", unrepeated_lines),
    ("near_duplicates", one_of_each_group),
    ("mix", mixed_sources),
    ("pack", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages on the ``documents`` of ``sf_dir``."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
