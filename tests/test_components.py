"""Connected components of chains, hubs and random graphs."""

from __future__ import annotations

import random

from lakeloom.operators import components as module
from lakeloom.operators.components import components, connected_components


def test_long_chain_takes_few_rounds(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(module, "written",
                        lambda df, name, keep=module.written: rounds.append(name) or keep(df, name))
    order = list(range(301))
    random.Random(5).shuffle(order)
    chain = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    got = {r.node: r.component for r in components(chain, "a", "b").collect()}
    assert got == dict.fromkeys(range(301), 0)
    assert rounds.count("edges") <= 14


def test_random_graph(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(230)] + [(500, 500), (None, 3), (7, None)]
    edges += [(600, n) for n in range(601, 700)]
    label = {n: n for a, b in edges if None not in (a, b) for n in (a, b)}
    for _ in label:
        for a, b in edges:
            if None not in (a, b):
                label[a] = label[b] = min(label[a], label[b])
    got = components(spark.createDataFrame(edges, "a int, b int"), "a", "b").collect()
    assert {r.node: r.component for r in got} == label and len(got) == len(label)


def test_two_sided_graph(spark):
    rows = [("b", 1), ("a", 1), ("a", 2), ("c", 2), ("d", 3), ("d", 3)]
    got = connected_components(spark.createDataFrame(rows, "who string, ip int"), "who", "ip")
    assert sorted(map(tuple, got.collect())) == [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1)]
