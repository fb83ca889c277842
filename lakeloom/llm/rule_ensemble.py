"""Quality classifier made of weighted rules over text statistics.

A forest of shallow trees is fitted to labelled documents.  Every path from a
root to a node is a rule: a few comparisons of statistics, all of which must
hold.  A logistic regression with a lasso penalty then weighs the rules and
drops most of them.  What remains is a Spark column expression, so scoring
needs no model files and no Python beyond counting the texts.  Fitting uses all
labelled rows in Spark; only trees and weights come to the driver.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A rule: statistics by index, whether they lie above the threshold, the threshold.
Rule = frozenset[tuple[int, bool, float]]
TREES, DEPTH, SEED = 20, 3, 17
LASSO = 0.001


def per(count: str, of: str) -> Column:
    return F.coalesce(F.try_divide(F.col(count), F.col(of)), F.lit(0.0))


def statistics() -> list[Column]:
    """What rules compare, from the counts of :mod:`lakeloom.llm.statistics`."""
    return [F.log1p("n_words"), per("word_chars", "n_words"), per("n_symbols", "n_words"),
            per("n_marks", "n_words"), per("n_upper", "n_chars"), per("n_digits", "n_chars"),
            per("n_words", "n_lines"), per("n_dup_lines", "n_lines"), per("n_distinct_words", "n_words"),
            per("n_doubled_words", "n_words"), per("n_repeat_words", "n_words")]


def paths(node, so_far: Rule = frozenset()) -> list[Rule]:
    """The rules of all nodes below a tree's node."""
    if node.subtreeDepth() == 0:
        return []
    split = node.split()
    found = []
    for child, above in ((node.leftChild(), False), (node.rightChild(), True)):
        rule = so_far | {(split.featureIndex(), above, split.threshold())}
        found += [rule, *paths(child, rule)]
    return found


def condition(rule: Rule, values: list[Column]) -> Column:
    return reduce(and_, [values[i] > t if above else values[i] <= t for i, above, t in sorted(rule)])


def fit(labelled: DataFrame, label: str) -> Column:
    """The score, from 0 to 1, as an expression over text counts.

    ``labelled`` holds text counts and ``label``, 0 or 1.  If one of the two is
    missing, the score is the share of ones, or 0.5 without any labels.
    """
    values = statistics()
    rows = labelled.where(F.col(label).isin(0, 1)).select(
        F.col(label).cast("double").alias("label"), F.array(*values).alias("values")).cache()
    counts = dict(rows.groupBy("label").count().collect())
    if len(counts) < 2:
        rows.unpersist()
        return F.lit(float(next(iter(counts), 0.5)))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED).fit(
        rows.select("label", array_to_vector("values").alias("features")))
    found = sorted({r for tree in forest.trees for r in paths(tree._call_java("rootNode"))}, key=sorted)
    if not found:  # no statistic tells the labels apart
        rows.unpersist()
        return F.lit(counts[1.0] / sum(counts.values()))
    known = [F.get("values", F.lit(i)) for i in range(len(values))]
    held = F.array(*[condition(r, known).cast("double") for r in found])
    model = LogisticRegression(elasticNetParam=1.0, regParam=LASSO, standardization=False, maxIter=40, tol=1e-4).fit(
        rows.select("label", array_to_vector(held).alias("features")))
    rows.unpersist()
    total = F.lit(model.intercept)
    for rule, weight in zip(found, model.coefficients.toArray().tolist()):
        if weight:
            total += F.when(condition(rule, values), weight).otherwise(0.0)
    return 1 / (1 + F.exp(-total))
