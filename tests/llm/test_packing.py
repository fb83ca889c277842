"""Packed sequences: every row once, no gaps, few sequences, bounded open ones."""

from __future__ import annotations

import random
from collections import defaultdict
from math import ceil

import pytest

from lakeloom.llm.packing import BestFit, pack


def check(rows, capacity):
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


def test_rows_fill_sequences_without_gaps(spark):
    rng = random.Random(1)
    rows = [(i % 900, rng.choice([1, 1024, rng.randrange(1, 1025)])) for i in range(3000)]
    rows += [(7, 500)] * 50  # repeated rows
    table = spark.createDataFrame(rows, "id int, length long")
    got = pack(table, 1024).collect()
    assert sorted((r.id, r.length) for r in got) == sorted(rows)
    assert check(got, 1024) <= 1.03 * ceil(sum(n for _, n in rows) / 1024)
    assert {(r.id, r.length, r.sequence_id, r.offset) for r in pack(table, 1024).collect()} == \
        {(r.id, r.length, r.sequence_id, r.offset) for r in got}


def test_fullest_closes_first():
    best = BestFit(10, most_open=2)
    assert [best.place(n) for n in (6, 7)] == [(0, 0), (1, 0)]
    assert best.place(8) == (2, 0)        # sequence 1, with 3 free, closes
    assert best.place(3) == (0, 6)        # so 3 goes where 4 are free
    assert best.place(2) == (2, 8)


def test_clashing_names_and_empty_table(spark):
    table = spark.createDataFrame([(1, 5, 9)], "offset int, length long, sequence_id int")
    assert pack(table, 10).collect()[0].offset == 0
    assert pack(table.where("false"), 10).collect() == []


def test_impossible_lengths_fail(spark):
    with pytest.raises(Exception, match="must be from 1 to 10"):
        pack(spark.createDataFrame([(11,)], "length long"), 10).collect()
