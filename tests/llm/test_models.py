"""Learnt operators: held-out accuracy, outliers planted among normal texts, and word order.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from lakeloom.llm.outliers import judged
from lakeloom.llm.pseudo_likelihood import OUTSIDE, Surroundings, scored
from lakeloom.llm.rule_ensemble import fit
from lakeloom.llm.statistics import counted


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 9))) for _ in range(n))


def junk(rng: random.Random, n: int) -> str:
    kind = rng.randrange(2)
    return " ".join(w + "###" if kind else w + " " + w for w in prose(rng, n).split())


def documents(spark, rng: random.Random, n: int):
    rows = [(i, (junk if i % 7 == 0 else prose)(rng, rng.choice([25, 80, 400])), "xx", f"s{i % 3}", int(i % 7 != 0))
            for i in range(n)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, quality int")


def test_rules_tell_held_out_documents_apart(spark):
    docs = documents(spark, random.Random(1), 700)
    counts = counted(docs, keep=["quality"]).cache()
    score = fit(counts.where("doc_id % 5 != 0"), "quality")
    held_out = counts.where("doc_id % 5 = 0").select("quality", score.alias("score")).collect()
    assert sum((r.score >= 0.3) == bool(r.quality) for r in held_out) >= 0.98 * len(held_out)
    assert all(0 <= r.score <= 1 for r in held_out)
    empty = counted(spark.createDataFrame([(1, None)], "doc_id long, text string"))
    assert 0 <= empty.select(score).first()[0] <= 1
    assert counts.select(fit(counts.where("quality = 1"), "quality")).first()[0] == 1
    assert counts.select(fit(counts.where("false"), "quality")).first()[0] == 0.5


def test_outliers_of_a_source_go(spark):
    docs = documents(spark, random.Random(2), 900)
    odd = spark.createDataFrame([(-1, None, None, None, 1), (-2, "one word", "yy", None, 1)], docs.schema)
    counts = counted(docs.unionByName(odd), keep=["lang", "source"]).withColumn("group", F.lit("own"))
    rows = judged(counts, F.col("n_words") >= 20).collect()
    assert {r.group for r in rows} == {"own"}
    got = {r.doc_id: r.kept for r in rows}
    assert len(got) == 902 and not got[-1] and not got[-2]
    assert all(got[i] == (i % 7 != 0) for i in range(900))
    assert judged(counts.where("false"), F.lit(True)).collect() == []


def test_words_are_surrounded_by_their_own_text_only():
    around = Surroundings(np.arange(5), np.array([0, 3, 3, 5]))
    assert around.of(np.array([0, 1, 4])).tolist() == [
        [OUTSIDE, OUTSIDE, 1, 2], [OUTSIDE, 0, 2, OUTSIDE], [OUTSIDE, 3, OUTSIDE, OUTSIDE]]


def test_a_step_of_learning_does_not_copy_all_texts():
    around = Surroundings(np.zeros(1_000_000, np.int64), np.array([0, 1_000_000]))
    tracemalloc.start()
    around.of(np.arange(512))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200_000


def test_words_in_order_score_higher(spark):
    rng = random.Random(3)
    chain = [f"w{i}" for i in range(200)]
    text = lambda: " ".join((chain * 2)[(at := rng.randrange(200)):at + 150])
    rows = [(i, text()) for i in range(600)]
    for i in range(20):
        words = text().split()
        rows += [(1000 + i, " ".join(words)), (2000 + i, " ".join(rng.sample(words, len(words))))]
    rows += [(3000, None), (3001, " ")]
    got = {r.doc_id: r for r in scored(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(got) == len(rows) and got[3000].log_likelihood == 0 and got[3001].per_word is None
    mean = lambda at: sum(got[at + i].per_word for i in range(20)) / 20
    assert mean(1000) > mean(2000) + 0.05
    assert scored(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_words_of_another_subject_score_lower(spark):
    rng = random.Random(5)
    subjects = [[f"{s}{i}" for i in range(300)] for s in "ab"]
    rows = [(i, " ".join(rng.choices(subjects[i % 2], k=150))) for i in range(1000)]
    rows += [(1000 + i, " ".join(rng.choices(subjects[0] + subjects[1], k=150))) for i in range(20)]
    got = {r.doc_id: r.per_word for r in scored(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sum(got[i] for i in range(20)) / 20 > sum(got[1000 + i] for i in range(20)) / 20 + 0.2


def test_rare_words_keep_their_counts(spark):
    frequent = " ".join(f"f{i}" for i in range(40_000))
    rows = [(i, frequent) for i in range(5)]
    rows += [(10 + i, " ".join(f"r{k}" for k in range(200))) for i in range(4)] + [(20, " ".join(f"s{k}" for k in range(200)))]
    got = {r.doc_id: r.per_word for r in scored(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[10] > got[20] + 0.7
