"""Repairs of conversations against trying every sequence of edits."""

from __future__ import annotations

import hashlib
import random
import re
from functools import lru_cache
from itertools import product

from lakeloom.llm.conversation_repair import best_edits, repair, repaired

ROLES = {"s": "system", "u": "user", "a": "assistant", "o": "tool"}


def tried(codes: str) -> tuple[int, str]:
    """The cheapest edits among all with at most two insertions in a row."""
    @lru_cache(None)
    def ends(k: int, roles: str) -> list[tuple[int, str]]:
        out = []
        for inserted in range(3):
            for new in product("ua", repeat=inserted):
                seen = roles + "".join(new)
                if not re.fullmatch("(s?(ua)*u?)?", seen):
                    continue
                short = seen[:1].replace("u", "").replace("a", "") + seen[-1:] if len(seen) > 1 else seen
                before = 2 * inserted, "I" * inserted
                if k == len(codes):
                    if re.fullmatch("(s?(ua)+)?", seen):
                        out.append(before)
                    continue
                code = codes[k]
                options = [(3, "D", "")]
                if code != "x":
                    options += [(code.isupper(), "K", code.lower())] + [(2 + code.isupper(), "R", r) for r in "ua"]
                for cost, letter, role in options:
                    rest = ends(k + 1, seen + role)
                    out += [(before[0] + cost + c, before[1] + letter + t) for c, t in rest]
        return [min(out)] if out else []

    return ends(0, "")[0]


def test_cheapest_edits_equal_trying_all():
    rng = random.Random(4)
    cases = {"".join(rng.choice("suaoxSUAO" if k % 2 else "ua") for _ in range(rng.randrange(7))) for k in range(250)}
    for codes in cases | {"", "s", "S", "x", "uu", "ua", "sua"}:
        assert best_edits(codes) == tried(codes), codes


def test_long_conversations():
    assert best_edits("ua" * 3000) == (0, "K" * 6000)
    cost, audit = best_edits("u" * 2001)
    assert cost == 2002 and len(audit.replace("I", "")) == 2001
    part = "uaxuuAoas" * 30
    whole = best_edits("ua" * 100 + part)
    assert whole == (best_edits(part)[0], "K" * 200 + best_edits(part)[1])


def digest(*lines: str) -> str:
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_reports_and_mended_turns(spark):
    rows = [  # conversations made up for this test
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),
        (2, 4, "assistant", "Yes. "), (2, 2, "user", "Well?"), (2, 2, "user", "Well?"), (2, 7, "user", " \n"),
        (3, None, "system", "Be brief."), (3, 5, "tool", "So"), (3, None, "system", None),
        (4, 0, "user", None), (None, 0, "assistant", "Alone."), (5, None, None, "x.")]
    turns = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, place int")
    known = spark.createDataFrame([(k,) for k in (1, 1, 2, 3, 4, 5, 6, None)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in repaired(turns, known).collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KK", digest("user:Hi.", "assistant:Hello!")),
        2: (3, 1, 1, 0, 1, 6, "KDKD", digest("user:Well?", "assistant:Yes. ")),
        3: (0, 1, 0, 1, 2, 8, "DKIR", digest("system:Be brief.", "user:", "assistant:So")),
        4: (0, 1, 0, 0, 0, 3, "D", digest("")),
        None: (0, 0, 0, 0, 0, 2, "IK", digest("user:", "assistant:Alone.")),
        5: (0, 0, 0, 0, 0, 3, "D", digest("")),
        6: (0, 0, 0, 0, 0, 0, "", digest(""))}
    mended = sorted((r.conv_id, r.place, r.edit, r.role, r.text) for r in repair(turns)[1].where("conv_id = 2").collect())
    assert mended == [(2, 0, "K", "user", "Well?"), (2, 1, "K", "assistant", "Yes. ")]
    assert repaired(turns.where("false")).collect() == []
