"""Fingerprints against edited texts and shingle sets made in plain Python."""

from __future__ import annotations

import hashlib
import random
import re

from lakeloom.llm.fingerprints import compared


def shingles(text: str) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def likeness(a: str, b: str) -> float:
    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b)


def test_edited_texts_and_likeness(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choice("abcdé漢gh") * rng.randrange(1, 4) + str(rng.randrange(30))
                      for _ in range(rng.choice([0, 1, 3, 40, 300, 900]))) for _ in range(300)]
    texts[10:14] = [None, "", " \n", texts[9]]
    rows = [(i * 7 if i < 250 else 10 ** 15 + i, t, 0.5) for i, t in enumerate(texts)]
    shuffled = rng.sample(rows, len(rows))
    got = {r.doc_id: r for r in compared(spark.createDataFrame(shuffled, "doc_id long, text string, near_next double"))
           .collect()}
    assert len(got) == len(rows)
    off = []
    for i, (doc_id, text, _) in enumerate(rows):
        text, after = text or "", rows[(i + 1) % len(rows)][1] or ""
        cut = len(text) // 4
        edited = text[:len(text) - cut] + after[:cut]
        r = got[doc_id]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        off += [r.near_edited - likeness(text, edited), r.near_next - likeness(text, after)]
        assert len(r.fingerprint) == 256
    assert max(map(abs, off)) < 0.2 and abs(sum(off) / len(off)) < 0.01
    assert got[rows[9][0]].fingerprint == got[rows[13][0]].fingerprint
    assert got[rows[11][0]].near_next == 1


def test_few_rows(spark):
    table = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "x")], "doc_id long, text string")
    assert sorted(r.n_chars for r in compared(table).collect()) == [1, 5, 5]
    assert compared(table.limit(1)).first().near_next == 1
    assert compared(table.where("false")).collect() == []


def test_large_ids_find_the_next_document(spark):
    ids = [2 ** 60 + 3 * i for i in range(1500)] + [-2 ** 63, 2 ** 63 - 1]
    table = spark.createDataFrame([(i, f"{i:030d}") for i in ids], "doc_id long, text string")
    got = {r.doc_id: r.edited_sha256 for r in compared(table).collect()}
    ids.sort()
    for i, after in zip(ids, ids[1:] + ids[:1]):
        text = f"{i:030d}"
        assert got[i] == hashlib.sha256((text[:-7] + f"{after:030d}"[:7]).encode()).hexdigest()
