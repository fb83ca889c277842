"""Spelling variants against comparing every pair of words."""

from __future__ import annotations

import random

from lakeloom.llm import spelling


def one_apart(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:k] + a[k + 1:] == b for k in range(len(a)))


def expected(words: dict[str, int]) -> dict[str, tuple]:
    found = {}
    for word, n in words.items():
        near = [w for w in words if one_apart(word, w)]
        best = min(near, key=lambda w: (-words[w], w), default=None)
        form = best if best is not None and words[best] >= 10 * n else None
        found[word] = (form, n, len(near), words.get(form))
    return found


def test_equals_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "GROUP_WORDS", 60)
    monkeypatch.setattr(spelling, "BLOCK", 500)
    rng = random.Random(5)
    words = {}
    for _ in range(120):
        word = "".join(rng.choice(["the", "re", "an", "nd", "é", "x", "ÿ"]) for _ in range(rng.randrange(2, 6)))
        words[word] = rng.choice([2, 30, 400, 5000])
        for _ in range(4):  # words made up by changing one letter
            k = rng.randrange(len(word))
            words[word[:k] + rng.choice(["", "e", word[k] + "t", "Ñ"]) + word[k + 1:]] = rng.choice([2, 3, 25, 300])
    words |= {"a" * 3000: 50, "a" * 2999: 4, "a" * 1500 + "b" + "a" * 1499: 5, "lonely": 7}
    words.pop("", None)
    got = spelling.variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    want = expected(words)
    assert len(got) == len(words)
    assert {r.word: (r.form, r.n, r.n_near, r.form_n) for r in got} == want
    for r in got:
        root = r.word
        while want[root][0]:
            root = want[root][0]
        assert r.root == root


def test_words_are_whole_runs_of_letters(spark):
    text = "Seventh SEVENTH, seventh1seventh élevées ÉLEVÉES short eight_eighths"
    docs = spark.createDataFrame([(1, text), (1, text), (2, None), (3, ""), (4, "Rarely")], "doc_id long, text string")
    got = {r.word: r.n for r in spelling.frequent(spelling.runs(docs)).collect()}
    assert got == {"seventh": 8, "élevées": 2, "ÉlevÉes": 2, "eighths": 2}
    assert spelling.variants(spelling.frequent(spelling.runs(docs.where("false")))).collect() == []
