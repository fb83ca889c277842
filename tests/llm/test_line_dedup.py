"""Line removal against comparing every pair of lines."""

from __future__ import annotations

import random

from lakeloom.llm.line_dedup import LEAST_CHARS, without_repeated_lines


def within_one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def form(line: str) -> str:
    return line.strip(" \t\r\v\f")


def plain(docs):
    """Every line against all earlier ones."""
    earlier, out = [], {}
    for doc_id, text in sorted((i, t) for i, t in docs if t is not None):
        stays = []
        for line in text.split("\n"):
            known = form(line)
            if len(known) < LEAST_CHARS or not any(within_one_edit(known, e) for e in earlier):
                stays.append(line)
            if len(known) >= LEAST_CHARS:
                earlier.append(known)
        out[doc_id] = "\n".join(stays)
    return out


def edited(rng: random.Random, line: str) -> str:
    for _ in range(rng.choice([0, 1, 1, 1, 2])):
        at = rng.randrange(len(line) + 1)
        line = line[:at] + rng.choice(["", "x", "é", line[at:at + 1] * 2]) + line[at + rng.randrange(2):]
    return line


def test_equals_comparing_all_lines(spark):
    rng = random.Random(4)
    pool = ["".join(rng.choice("abé漢 ") for _ in range(n)) + "." for n in (28, 29, 30, 31, 45, 90, 200, 700)]
    pool += ["a" * 40, "ab" * 30, "short", ""]
    docs = []
    for i in range(150):
        lines = [edited(rng, rng.choice(pool) or "-") for _ in range(rng.randrange(6))]
        docs.append((i, rng.choice(["\n", "\n", " \r\n"]).join(lines)))
    docs += [(500, None), (501, ""), (502, ("word " * 19_999 + "ward ") + "\n" + ("word " * 20_000))]
    table = spark.createDataFrame([(*d, 7) for d in docs], "doc_id long, text string, lines_left int").repartition(5)
    got = {r.doc_id: r for r in without_repeated_lines(table).collect()}
    want = plain(docs)
    assert len(got) == len(docs) and got[500].text is None
    for i, text in want.items():
        assert got[i].text == text, i
        assert got[i].lines_removed == dict(docs)[i].count("\n") - text.count("\n") or got[i].text == ""
        assert got[i].lines_left == sum(len(form(x)) >= LEAST_CHARS for x in text.split("\n"))


def test_repeated_rows_and_empty_table(spark):
    line = "the same line stands in every one of these documents"
    table = spark.createDataFrame([(1, line), (1, line), (2, line), (None, "some other long line that no document repeats")],
                                  "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.text) for r in without_repeated_lines(table).collect())
    assert got == [(0, "some other long line that no document repeats"), (1, line), (1, line), (2, "")]
    assert without_repeated_lines(table.where("false")).collect() == []
