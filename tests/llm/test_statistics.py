"""Text counts against a plain Python count."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa

from lakeloom.llm.statistics import COUNTS, counted, text_counts


def plain(text: str) -> dict[str, int]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    found = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    covered = {i + k for i in range(len(words) - 7) if found[tuple(words[i:i + 8])] > 1 for k in range(8)}
    return dict(zip(COUNTS, [
        len(text.encode()), len(text), len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
        len(re.findall(r"[!?:;=_~^@\\/+{}\[\]]", text)), len(re.findall("[A-Z]", text)), len(re.findall("[0-9]", text)),
        len(lines), len(lines) - len(set(lines)), len(set(words)),
        sum(a == b for a, b in zip(words, words[1:])), len(covered)]))


def made_up(rng: random.Random) -> str:
    return "".join(rng.choice(["a", "bé", "#", "!", "X1", "漢", "\xa0"]) + rng.choice(["", " ", " ", "\n", "\r\n", "\n\n"])
                   for _ in range(rng.randrange(120)))


def test_counts_equal_a_plain_count():
    rng = random.Random(9)
    texts = ["", " ", "\n", "a", "", *(made_up(rng) for _ in range(300)), "a b c d e f g h i " * 5, "one\none\n one\n"]
    counts = text_counts(pa.array(texts))
    for i, text in enumerate(texts):
        assert {c: int(counts[c][i]) for c in COUNTS} == plain(text), text
    part = text_counts(pa.array(texts).slice(3, 50))
    assert all((part[c] == counts[c][3:53]).all() for c in COUNTS)


def test_odd_rows(spark):
    rows = [(None, "x y", 1), (1, None, 2), (1, "x y", 3), (2, "w " * 300_000, 4)]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_words int")
    got = sorted((r.doc_id or 0, r.n_words) for r in counted(table).collect())
    assert got == [(0, 2), (1, 0), (1, 2), (2, 300_000)]
    assert counted(table.where("false")).collect() == []


def test_wide_arrow_offsets(spark):
    table = spark.createDataFrame([(1, "x y"), (2, None), (3, "é " * 5)], "doc_id long, text string")
    spark.conf.set("spark.sql.execution.arrow.useLargeVarTypes", "true")
    try:
        assert {r.doc_id: (r.n_words, r.n_chars) for r in counted(table).collect()} == {1: (2, 3), 2: (0, 0), 3: (5, 10)}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.useLargeVarTypes")
