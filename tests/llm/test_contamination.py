"""Test items found in documents, against looking at every place of every document."""

from __future__ import annotations

import random
import re

from lakeloom.llm.contamination import contaminated

DOCS = "doc_id long, text string, term int"
ITEMS = "item_id long, text string"


def words(text: str | None) -> list[str]:
    small = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small)


def expected(text: str | None, items: dict[int, str], length: int = 10) -> tuple[int, int, list[str]]:
    doc, hit, held = words(text), set(), set()
    for item, content in items.items():
        run = words(content)
        for k in range(max(1, len(run) - length + 1) if run else 0):
            window = run[k:k + length]
            for place in range(len(doc)):
                if doc[place:place + len(window)] == window:
                    hit |= set(range(place, place + len(window)))
                    held.add(str(item))
    return len(doc), len(hit), sorted(held)


def test_equals_looking_at_every_place(spark):
    rng = random.Random(3)
    vocabulary = ["the"] * 30 + ["Of"] * 12 + [f"w{k}" for k in range(40)] + ["É", "été", "x9"]
    some = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = {i: " ".join(some(rng.choice([4, 12, 25]))) for i in range(14)}
    items |= {14: "the", 15: "", 16: "the of the of the of the of the of the", 17: items[3], 18: "-- !", 19: None}
    docs: dict[int, str | None] = {0: None, 1: "", 2: "THE the, of", 3: "the of " * 60, 4: "?!"}
    for i in range(5, 60):
        parts = [some(rng.randrange(30))]
        for _ in range(rng.randrange(3)):
            copied = words(items[rng.randrange(14)])
            start = rng.randrange(len(copied))
            parts += [copied[start:start + rng.choice([9, 11, 40])], some(rng.randrange(6))]
        docs[i] = rng.choice([" ", ", ", "\n"]).join(w for part in parts for w in part)
    docs[60] = " ".join(some(30000) + words(items[5]) + some(5))
    got = contaminated(spark.createDataFrame([(i, t, 0) for i, t in docs.items()], DOCS),
                       spark.createDataFrame(list(items.items()), ITEMS)).collect()
    assert len(got) == len(docs)
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == {i: expected(t, items) for i, t in docs.items()}
    assert all(set(r["items"]) <= set(r.near_items) for r in got)


def test_proximity_matches_bear_small_changes(spark):
    item = "one two three four five six seven eight nine ten"
    docs = {1: item.upper(), 2: "one two four three five six seven eight nine ten",
            3: "one two three new four five six seven eight nine ten",
            4: "ten nine eight seven six five four three two one", 5: "one two three four five six seven eight nine"}
    got = contaminated(spark.createDataFrame([(i, t, 0) for i, t in docs.items()], DOCS),
                       spark.createDataFrame([(7, item)], ITEMS)).collect()
    assert {r.doc_id: (r.n_hit, len(r.near_items)) for r in got} == {1: (10, 1), 2: (0, 1), 3: (0, 1), 4: (0, 0), 5: (0, 0)}


def test_odd_rows(spark):
    text = "a b c d e f g h i j k"
    docs = spark.createDataFrame([(None, text, 1), (1, text, 1), (1, text, 1), (1, "a b c d e", 1), (None, None, None)], DOCS)
    items = spark.createDataFrame([(5, text), (5, text), (None, "c d e f g h i j k l"), (10, text + " z")], ITEMS)
    got = sorted((r.doc_id or 0, r.n_words, r.n_hit, r["items"]) for r in contaminated(docs, items).collect())
    assert got == [(0, 0, 0, []), (0, 11, 11, ["10", "5"]), (1, 5, 0, []), (1, 11, 11, ["10", "5"]), (1, 11, 11, ["10", "5"])]
    assert [r.n_hit for r in contaminated(docs, items.where("false")).collect()] == [0] * 5
    assert contaminated(docs.where("false"), items).collect() == []
