"""Source mixing against targets found by resharing the excess step by step."""

from __future__ import annotations

import random
import re

from lakeloom.llm.mixing import copies_by_source, mix


def targets(sizes, weights, share, most):
    """Targets by source, resharing whatever lies above a stop until nothing does."""
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, out = share * sum(sizes.values()), set(order), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > most * sizes[s]}
        if not full:
            return out | {s: level * weight[s] for s in open_}
        for s in full:
            out[s] = most * sizes[s]
            left -= out[s]
        open_ -= full
    return out


def rows():
    rng = random.Random(3)
    out = []
    for source, n in [("a", 2000), ("B", 60), ("é", 300), ("z", 1), (None, 200), ("", 90), ("empty", 3)]:
        for _ in range(n):
            words = 0 if source == "empty" else rng.choice([1, 5, rng.randrange(400)])
            out.append((len(out), " \t\n".join(["w\xa0w"] * words) or None, source, 5))
    return out + out[:2]  # repeated rows


def test_targets_and_taken_words(spark):
    data = rows()
    sizes, largest = {}, {}
    for _, text, source, _ in data:
        n = len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        sizes[source] = sizes.get(source, 0) + n
        largest[source] = max(largest.get(source, 0), n)
    want = targets(sizes, [5, 2, 1], 1.5, 2.0)
    table = spark.createDataFrame(data, "doc_id long, text string, source string, size int")
    got = copies_by_source(table, [5, 2, 1]).collect()
    assert len(got) == len(data)
    for source, target in want.items():
        own = [r for r in got if r.source == source]
        assert all(r.source_size == sizes[source] and abs(r.target - target) < 1e-6 * (1 + target) for r in own)
        assert abs(sum(r.size * r.copies for r in own) - target) <= largest[source]
        assert all(0 <= r.copies <= 2 for r in own)
    again = copies_by_source(table.repartition(7), [5, 2, 1]).collect()
    assert sorted((r.doc_id, r.copies) for r in again) == sorted((r.doc_id, r.copies) for r in got)


def test_mix_repeats_rows(spark):
    table = spark.createDataFrame(rows(), "doc_id long, text string, source string, size int")
    copies = {r.doc_id: r.copies for r in copies_by_source(table, [1]).collect()}
    mixed = mix(table, [1])
    assert mixed.columns == table.columns
    counts = {r.doc_id: r["count"] for r in mixed.where("doc_id > 1").groupBy("doc_id").count().collect()}
    assert counts == {k: v for k, v in copies.items() if v and k > 1}


def test_columns_of_the_documents_stay(spark):
    table = spark.createDataFrame([(i, "a b c", "s", -7, -8, -9) for i in range(4)],
                                  "doc_id long, text string, source string, size int, target int, whole int")
    mixed = mix(table, [1], share=1.0).collect()
    assert len(mixed) == 4 and all((r["size"], r.target, r.whole) == (-7, -8, -9) for r in mixed)
    assert all((r["size"], r.target, r.whole) == (3, 12, -9) for r in copies_by_source(table, [1], share=1.0).collect())


def test_empty_table(spark):
    table = spark.createDataFrame([], "doc_id long, text string, source string")
    assert copies_by_source(table, [5, 2, 1]).collect() == []
