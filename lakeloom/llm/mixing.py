"""Mixes sources to target weights by repeating documents.

Words are summed per source, which gives each source a target and a rate,
its target over its size.  A document is taken ``floor(rate)`` times, and once
more if a number drawn from a hash of its id and a seed lies below the rate's
fraction.  Long documents make such a draw miss the target by chance, so the
limit that the number is held against is set per source where the words drawn
come closest to the fraction of its size: a sum over 4096 intervals of the
numbers finds it.  That limit nears the fraction itself as a source grows.

Everything is an aggregate that combines before its shuffle, so a source with
most of the rows costs no task more than others; windows see one row per
source, or per source and interval.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.session import written

#: A word is a run of characters other than blank, tab, line feed to carriage return.
WORD = r"[^\x20\x09-\x0D]+"
INTERVALS = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def draw(seed: int, *keys: Column) -> Column:
    """A number from 0 up to ``INTERVALS``, the same for the same keys and seed."""
    return F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(INTERVALS << 20)) / F.lit(1 << 20)


def source_targets(sizes: DataFrame, weights: list[float], share: float,
                   most: float) -> DataFrame:
    """Adds ``target`` to ``source, source_size``: its part of ``share`` times all words.

    Sources in code point order, null last, weigh ``weights``, repeated as
    often as needed.  A target stops at ``most`` times its source's size, and
    the others take up the excess by weight until none is above.  With sources
    ordered by the size at which they stop, that is one pass of running sums:
    what is left for a source and those after it, by their weight, is the level
    all of them get, and the first source that doesn't stop there sets it.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_stop = Window.orderBy(F.col("stop") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = by_stop.rowsBetween(Window.unboundedPreceding, -1)
    after = by_stop.rowsBetween(0, Window.unboundedFollowing)
    turn = F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights)))
    left = (F.lit(share) * F.sum("source_size").over(everything)
            - F.coalesce(F.sum("stop").over(before), F.lit(0.0)))
    return (sizes
            .withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
            .withColumn("stop", F.lit(float(most)) * F.col("source_size"))
            .withColumn("level", left / F.sum("weight").over(after))
            .withColumn("level", F.min(F.when(F.col("stop") >= F.col("level") * F.col("weight"),
                                              F.struct(F.col("stop") / F.col("weight"), "level"))
                                       ).over(everything)["level"])
            .select("source", "source_size",
                    F.least("stop", F.coalesce(F.col("level") * F.col("weight"), "stop")
                            ).alias("target")))


def with_copies(docs: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0, seed: int = 0,
                doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``docs`` with ``__size``, ``__source_size``, ``__target`` and ``__copies``."""
    drawn_at, size = draw(seed, F.col(doc_id)), word_count(F.col(text))
    intervals = written(docs.groupBy(F.col(source).alias("source"), F.floor(drawn_at).alias("interval"))
                        .agg(F.sum(size).alias("words")), "mix-intervals")
    targets = source_targets(intervals.groupBy("source").agg(F.sum("words").alias("source_size")),
                             weights, share, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.withColumn("whole", F.floor(rate)).withColumn("fraction", rate - F.floor(rate))

    # The interval after which the words drawn come closest to the source's fraction.
    so_far = F.sum("words").over(Window.partitionBy("source").orderBy("interval"))
    wanted = F.col("fraction") * F.col("source_size")
    limits = written(
        intervals.withColumn("so_far", so_far).withColumnRenamed("source", "__source")
        .join(targets, F.col("source").eqNullSafe(F.col("__source")))
        .groupBy("__source", "source_size", "target", "whole", wanted.alias("wanted"))
        .agg(F.min(F.struct(F.abs(F.col("so_far") - wanted).alias("miss"),
                            (F.col("interval") + 1).alias("limit"))).alias("best"))
        .select("__source", F.col("source_size").alias("__source_size"), F.col("target").alias("__target"),
                F.col("whole").alias("__whole"),
                F.when(F.col("wanted") <= F.col("best.miss"), 0).otherwise(F.col("best.limit"))
                .alias("__limit")), "mix-limits")
    return (docs.withColumns({"__key": F.col(source), "__size": size, "__draw": drawn_at})
            .join(limits, F.col("__key").eqNullSafe(F.col("__source")))
            .select(*docs.columns, "__size", "__source_size", "__target",
                    (F.col("__whole") + (F.col("__draw") < F.col("__limit")).cast("long")).alias("__copies")))


def copies_by_source(docs: DataFrame, weights: list[float], **options) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``, the times a row is taken.

    ``size`` counts a text's words; null and empty texts have none.  A null
    source is a source of its own.  Rows with the same id share one draw, so
    repeated rows are taken alike and the same input always gives the same
    copies.  An empty table gives an empty result; existing columns of the four
    names are replaced.  Options are those of :func:`with_copies`.
    """
    added = ["size", "source_size", "target", "copies"]
    return with_copies(docs, weights, **options).select(
        *(c for c in docs.columns if c not in added), *(F.col(f"__{c}").alias(c) for c in added))


def mix(docs: DataFrame, weights: list[float], **options) -> DataFrame:
    """``docs`` with each row repeated, or left out, as :func:`copies_by_source` says; columns stay as they are."""
    return (with_copies(docs, weights, **options)
            .withColumn("__copy", F.explode(F.array_repeat(F.lit(0), F.col("__copies").cast("int"))))
            .select(*docs.columns))
