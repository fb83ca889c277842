"""Stages of the corpus pipeline; the texts are made up for the test."""

from __future__ import annotations

import corpus_pipeline


def test_short_lines_of_their_own_keep_a_document(spark):
    header = "Collected Poems of the Northern Valley"
    rows = [
        (1, f"{header}\nThe snow is late\nThe road is long"),
        (2, f"{header}\nA lamp burns low\nThe road is long"),
        (3, f"{header}\n\nThe road is long\nA lamp burns low"),
        (4, f"{header}\n \n"),
        (5, "The road is long"),
    ]
    docs = spark.createDataFrame([(*r, len(r[1])) for r in rows], "doc_id long, text string, n_chars int")
    got = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.unrepeated_lines(spark, docs, "").collect()}
    left = "A lamp burns low\nThe road is long"
    assert got == {1: (rows[0][1], len(rows[0][1])), 2: (left, len(left)), 5: (rows[4][1], len(rows[4][1]))}
