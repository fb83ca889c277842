"""Near-duplicate groups against comparing every pair of documents."""

from __future__ import annotations

import random
import re

from lakeloom.llm.near_duplicates import near_duplicates


def groups(docs: dict[int, str | None], length: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in docs.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[i] = {tuple(words[k:k + length]) for k in range(max(1, len(words) - length + 1))} if words else set()
    label = {i: i for i in docs}
    while True:
        before = dict(label)
        for a in docs:
            for b in docs:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
        if label == before:
            return {i: (len(sets[i]), label[i]) for i in docs}


def edited(rng: random.Random, words: list[str], edits: int) -> str:
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = rng.choice("uvwxyz") * rng.randrange(1, 9)
    return rng.choice([" ", "\n", " \t"]).join(words)


def test_equals_comparing_all_pairs(spark):
    rng = random.Random(8)
    docs: dict[int, str | None] = {}
    for base in range(12):
        words = [rng.choice("abcdefgh") * rng.randrange(1, 6) + str(rng.randrange(60)) for _ in range(rng.choice([3, 30, 150]))]
        for _ in range(60 if base == 0 else 8):  # one large group, whose members are not all alike
            docs[len(docs) * 3 % 997] = edited(rng, words, rng.randrange(len(words) // 12 + 1))
    docs |= {2000: None, 2001: "", 2002: " \n", 2003: "One two", 2004: "one TWO", 2005: "É two", 2006: "é two"}
    table = spark.createDataFrame([(i, t, 1) for i, t in docs.items()], "doc_id long, text string, component_id int")
    for length in (4, 5):
        want = groups(docs, length)
        got = near_duplicates(table, length).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
        assert all(r.kept == (r.doc_id == r.component_id) for r in got) and len(got) == len(docs)


def test_odd_rows(spark):
    table = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (None, None)],
                                  "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in near_duplicates(table).collect()) == \
        [(0, 0), (0, 1), (1, 1), (1, 1)]
    assert near_duplicates(table.where("false")).collect() == []
