"""Rejects documents whose statistics lie far from those of their language and source.

Each document becomes a vector of four transformed rates, taken relative to the
medians of its language and source.  Rates of short texts vary more by chance,
so their deviations are shrunk.  The minimum covariance determinant then finds
centre and covariance of the most concentrated half: starting from medians and
absolute deviations, each step keeps the half of the documents nearest to the
estimate and estimates again, which never raises the determinant.  Junk that
makes up less than half of a source therefore can't shift its estimate.  All
documents take part; a step is two grouped aggregates, and one row per group
is what remains of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.session import written

#: The least standard deviations that word length, symbols, doubled words and
#: repeated passages are given, where a source hardly varies.
LEAST_SPREAD = [0.04, 0.05, 0.08, 0.15]
SIZE = len(LEAST_SPREAD)
#: Documents below which a source joins the other small ones of its language, and a language those of others.
LEAST_GROUP = 50
#: Words at which half of a rate's deviation counts as chance.
CHANCE_WORDS = 50
STEPS = 6
#: Squared distance that one in a million normally distributed documents exceeds.
CUTOFF = 33.4
#: The half nearest to the centre is less spread than all; this factor makes up for it:
#: a half over the chance that a chi-squared value of 6 degrees is below the median of 4 degrees.
MEDIAN_4 = 3.35669
WIDEN = 0.5 / (1 - exp(-MEDIAN_4 / 2) * (1 + MEDIAN_4 / 2 + MEDIAN_4 ** 2 / 8))


def rates() -> list[Column]:
    def share(count: str, of: str) -> Column:
        return F.sqrt(F.coalesce(F.try_divide(F.col(count), F.col(of)), F.lit(0.0)))

    return [F.log(F.greatest(F.col("word_chars"), F.lit(1)) / F.greatest(F.col("n_words"), F.lit(1))),
            share("n_symbols", "n_words"), share("n_doubled_words", "n_words"), share("n_repeat_words", "n_words")]


def grouped(rows: DataFrame) -> DataFrame:
    """Adds ``group``: language and source, or the language, or nothing, where there are few documents."""
    sizes = rows.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"))
    small = F.col("n") < LEAST_GROUP
    of_lang = (sizes.groupBy(F.col("lang").alias("of"))
               .agg(F.sum(F.when(small, F.col("n")).otherwise(0)).alias("rest")))
    groups = (sizes.join(of_lang, F.col("lang").eqNullSafe(F.col("of")))
              .select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"),
                      F.when(~small, F.to_json(F.struct("lang", "source", F.lit(0).alias("_"))))
                      .when(F.col("rest") >= LEAST_GROUP, F.to_json(F.struct("lang")))
                      .otherwise("rest").alias("group")))
    return (rows.join(written(groups, "groups"), F.col("lang").eqNullSafe(F.col("of_lang"))
                      & F.col("source").eqNullSafe(F.col("of_source")))
            .drop("lang", "source", "of_lang", "of_source"))


def distance(x: str = "x") -> Column:
    """Squared Mahalanobis distance of the vector ``x`` by the estimate joined to it."""
    off = [F.get(x, F.lit(i)) - F.get("centre", F.lit(i)) for i in range(SIZE)]
    return sum((off[i] * off[j] * F.get("inverse", F.lit(i * SIZE + j))
                for i in range(SIZE) for j in range(SIZE)), F.lit(0.0))


def estimates(moments: DataFrame) -> DataFrame:
    """``group, centre, inverse`` from sums of rows, values and products, one row per group."""
    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            centre, inverse = [], []
            for n, sums, products in zip(batch["n"], batch["sums"], batch["products"]):
                mean = np.array(sums) / n
                spread = np.array(products).reshape(SIZE, SIZE) / n - np.outer(mean, mean)
                centre.append(mean.tolist())
                inverse.append(np.linalg.inv(WIDEN * spread + np.diag(np.square(LEAST_SPREAD))).ravel().tolist())
            yield pd.DataFrame({"group": batch["group"], "centre": centre, "inverse": inverse})

    return moments.mapInPandas(solve, "group string, centre array<double>, inverse array<double>")


def judged(counts: DataFrame, passed: Column) -> DataFrame:
    """``counts`` (with ``lang`` and ``source``) and ``kept``: ``passed``, and no outlier among those that are.

    Documents that fail ``passed`` take no part in the estimates.  A null
    language or source is one of its own.  Repeated rows count as often as they
    occur and are judged alike.  An empty table gives an empty result; an
    existing column ``kept`` is replaced.
    """
    columns = [c for c in counts.columns if c not in ("lang", "source", "kept")]
    rows = written(grouped(counts.select(
        F.struct(*columns).alias("row"), "lang", "source", "n_words",
        F.coalesce(passed, F.lit(False)).alias("passed"), F.array(*rates()).alias("rates"))), "rates")
    good = rows.where("passed")

    def each(values: str, function) -> Column:
        return F.array(*[function(F.get(values, F.lit(i))) for i in range(SIZE)])

    def median(value: Column) -> Column:
        return F.percentile_approx(value, 0.5)

    medians = written(good.groupBy("group").agg(each("rates", median).alias("medians")), "medians")
    trust = F.sqrt(F.col("n_words") / (F.col("n_words") + CHANCE_WORDS))
    vectors = written(good.join(medians, "group").select("group", F.array(*[
        (F.get("rates", F.lit(i)) - F.get("medians", F.lit(i))) * trust for i in range(SIZE)]).alias("x")), "vectors")

    # For normal values the median absolute deviation is 0.6745 standard deviations.
    start = vectors.groupBy("group").agg(each("x", lambda v: median(F.abs(v)) / 0.6745).alias("spread"))
    estimate = written(start.select("group", F.array_repeat(F.lit(0.0), SIZE).alias("centre"), F.array(*[
        1 / (F.get("spread", F.lit(i)) ** 2 + LEAST_SPREAD[i] ** 2) if i == j else F.lit(0.0)
        for i in range(SIZE) for j in range(SIZE)]).alias("inverse")), "estimate")
    for _ in range(STEPS):
        near = vectors.join(estimate, "group").select("group", "x", distance().alias("distance"))
        half = written(near.groupBy("group").agg(median(F.col("distance")).alias("half")), "half")
        products = F.array(*[F.sum(F.get("x", F.lit(i)) * F.get("x", F.lit(j))) for i in range(SIZE) for j in range(SIZE)])
        estimate = written(estimates(near.join(half, "group").where("distance <= half").groupBy("group").agg(
            F.count(F.lit(1)).alias("n"), each("x", F.sum).alias("sums"), products.alias("products"))), "estimate")

    x = F.array(*[(F.get("rates", F.lit(i)) - F.get("medians", F.lit(i))) * trust for i in range(SIZE)])
    known = written(estimate.join(medians, "group"), "estimates")
    return (rows.join(known, "group", "left").withColumn("x", x)
            .select("row.*", (F.col("passed") & (F.coalesce(distance(), F.lit(0.0)) <= CUTOFF)).alias("kept")))
