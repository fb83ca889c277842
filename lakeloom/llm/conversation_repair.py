"""Finds structural faults of conversations and the cheapest edits that mend them.

A mended conversation is empty, or has turns of a user and an assistant in turn,
ending with the assistant, after at most one system turn.  Each turn is kept
(K), given another role (R) or deleted (D), and turns may be inserted (I) between
them.  Blank turns and repeats of an earlier turn must go.

The cheapest edits come from a shortest path over four states: nothing yet,
system, user or assistant last.  A path is one whole number.  Its high digits are
the cost; below them, digits of fixed width spell the edits from the left, with
zeros where the path has yet to go.  The smaller number is thus the cheaper path,
and of equally cheap ones the first in the alphabet.  Edits that all paths share
are settled and leave the numbers, which keeps these short in long conversations.

Only a letter per turn reaches Python.  Places, faults and texts stay with Spark's
windows and joins, which spill to disk, so no conversation's texts are ever held
in memory together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from lakeloom.session import written

#: A character other than blank, tab, line feed to carriage return; and a text's last such one ending a sentence.
SOLID = r"[^\x20\x09-\x0D]"
CLOSED = r"[.!?][\x20\x09-\x0D]*\z"
#: Digits of the edits, in the order of the alphabet; zero is the padding.
LETTERS = "-DIKR"
BITS = 3
DELETE, INSERT, REROLE, CUT_OFF = 3, 2, 2, 1
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a turn whose role is chosen to fit.
NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
#: The state after a kept turn, by the state before it and the role's first letter.
KEPT = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
WIDTH = 64


class Paths:
    """The best path to each state as ``[number, edits in it]``."""

    def __init__(self):
        self.width = WIDTH
        self.settled: list[str] = []
        self.best = {NOTHING: (0, 0)}

    def longer(self, path: tuple[int, int], cost: int, letter: str) -> tuple[int, int]:
        number, n = path
        digit = LETTERS.index(letter) << BITS * (self.width - 1 - n)
        return number + (cost << BITS * self.width) + digit, n + 1

    def insert(self) -> None:
        """Adds turns wherever that leads to a state more cheaply."""
        for _ in NEXT:
            for state, path in list(self.best.items()):
                self.offer(self.best, NEXT[state], self.longer(path, INSERT, "I"))

    @staticmethod
    def offer(best: dict, state: int, path: tuple[int, int]) -> None:
        if state not in best or path < best[state]:
            best[state] = path

    def take(self, code: str) -> None:
        """Goes past one turn; see ``best_edits`` for its ``code``."""
        if max(n for _, n in self.best.values()) > self.width - 8:
            self.settle()
        self.insert()
        best: dict[int, tuple[int, int]] = {}
        extra = CUT_OFF if code.isupper() else 0
        for state, path in self.best.items():
            self.offer(best, state, self.longer(path, DELETE, "D"))
            if code != "x":
                self.offer(best, NEXT[state], self.longer(path, REROLE + extra, "R"))
                if (state, code.lower()) in KEPT:
                    self.offer(best, KEPT[state, code.lower()], self.longer(path, extra, "K"))
        self.best = best

    def edits(self, path: tuple[int, int]) -> str:
        number, n = path
        return "".join(LETTERS[number >> BITS * (self.width - 1 - k) & (1 << BITS) - 1] for k in range(n))

    def settle(self) -> None:
        """Moves the edits that all paths begin with out of the numbers, or widens these."""
        texts = [self.edits(path) for path in self.best.values()]
        first, last = min(texts), max(texts)
        shared = next((k for k, (a, b) in enumerate(zip(first, last)) if a != b), len(first))
        self.settled.append(first[:shared])
        low = BITS * self.width
        self.best = {s: (number >> low << low | number << BITS * shared & (1 << low) - 1, n - shared)
                     for s, (number, n) in self.best.items()}
        if shared < self.width // 2:
            self.best = {s: (number << low, n) for s, (number, n) in self.best.items()}
            self.width *= 2


@lru_cache(1 << 14)
def best_edits(codes: str) -> tuple[int, str]:
    """The cost and the letters of the cheapest edits.

    ``codes`` has a letter per turn: ``x`` if it must go, else the first letter
    of its role (``o`` for others than system, user and assistant), a capital if
    its text is cut off.
    """
    paths = Paths()
    for code in codes:
        paths.take(code)
    paths.insert()
    path = min(paths.best[s] for s in (NOTHING, ASSISTANT) if s in paths.best)
    return path[0] >> BITS * paths.width, "".join(paths.settled) + paths.edits(path)


@F.pandas_udf(T.StructType().add("cost", "long").add("audit", "string"))
def cheapest(codes: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([best_edits(c) for c in codes], columns=["cost", "audit"])


def judged(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All turns by ``conversation`` and ``place`` (from 0), stored: their contents, and their faults."""
    key = Window.partitionBy("conversation")
    order = key.orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    initial = F.substring("role", 1, 1)
    before = F.lag(initial).over(order)
    placed = written(
        turns.select(F.struct("conv_id").alias("conversation"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                     F.coalesce("text", F.lit("")).alias("text"))
        .select("*", (F.row_number().over(order) - 1).alias("place"), initial.alias("initial"),
                (before.isNotNull() & ~F.concat(before, initial).isin("su", "ua", "au")).alias("illegal"),
                (F.col("turn").isNotNull() & ~F.lag("turn").over(order).eqNullSafe(F.col("turn"))).alias("new_turn"),
                F.sha2(F.concat(F.char_length("role").cast("string"), F.lit(":"), "role", "text"), 256).alias("said"),
                F.regexp_like("text", F.lit(SOLID)).alias("solid"), F.regexp_like("text", F.lit(CLOSED)).alias("closed")),
        "turns")
    again = F.row_number().over(Window.partitionBy("conversation", "said").orderBy("place")) > 1
    fault = F.when(~F.col("solid"), "blank").when(again, "duplicate").when(~F.col("closed"), "truncated")
    return placed, placed.select("conversation", "place", "turn", "new_turn", "initial", "illegal", fault.alias("fault"))


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is wrong with conversations (``conv_id, turn, role, text``), and their mended turns.

    The first table has one row per conversation:

    * ``gaps``, the turn numbers missing between its smallest and largest;
    * ``blank``, ``duplicate`` and ``truncated``, its turns by their first fault;
    * ``illegal``, neighbours other than system and user, user and assistant, or
      assistant and user;
    * ``cost`` and ``audit``, the cheapest edits' cost and letters.

    The second has ``conv_id, place, edit, role, text`` for every turn of the
    mended conversations.  Null roles and texts count as empty, a null turn number
    comes first and is no gap, and a null ``conv_id`` is a conversation like others.
    Repeated rows are turns said twice.  Empty tables give empty ones.
    """
    placed, faults = judged(turns)
    role = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    code = (F.when(F.col("fault").isin("blank", "duplicate"), "x")
            .when(F.col("fault") == "truncated", F.upper(role)).otherwise(role))
    number = lambda condition: F.count_if(condition)
    whole = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", code.alias("code")))), lambda x: x.code), "")
    report = written(
        faults.groupBy("conversation").agg(
            F.coalesce(F.max("turn") - F.min("turn") + 1 - number(F.col("new_turn")), F.lit(0)).cast("long").alias("gaps"),
            *(number(F.coalesce(F.col("fault") == name, F.lit(False))).alias(name) for name in ("blank", "duplicate", "truncated")),
            number(F.col("illegal")).alias("illegal"), whole.alias("codes"))
        .withColumn("best", cheapest("codes"))
        .select("conversation", "gaps", "blank", "duplicate", "truncated", "illegal", "best.*"), "repairs")

    # A mended conversation has an odd number of turns only if it begins with a system turn.
    system = F.char_length(F.translate("audit", "D", "")) % 2
    so_far = lambda condition: F.count_if(condition).over(Window.partitionBy("conversation").orderBy("step")) - 1
    edits = (report.select("conversation", system.alias("system"),
                           F.posexplode(F.regexp_extract_all("audit", F.lit("."), F.lit(0))).alias("step", "edit"))
             .select("conversation", "edit", "system", so_far(F.col("edit") != "I").alias("from"),
                     so_far(F.col("edit") != "D").alias("place")).where("edit != 'D'"))
    fitting = F.when((F.col("place") - F.col("system")) % 2 == 0, "user").otherwise("assistant")
    contents = placed.select("conversation", F.col("place").alias("from"), "role", "text")
    source = F.when(F.col("edit") != "I", F.col("from"))
    mended = (edits.withColumn("from", source).join(contents, ["conversation", "from"], "left")
              .select("conversation.conv_id", "place", "edit", F.when(F.col("edit") == "K", F.col("role")).otherwise(fitting).alias("role"),
                      F.coalesce("text", F.lit("")).alias("text")))
    return report.select("conversation.conv_id", *report.columns[1:]), mended


def checksums(mended: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256`` of each conversation's lines ``role:text``, joined by line feeds."""
    lines = mended.select("conv_id", "place", F.concat_ws(":", "role", "text").alias("line"))
    schema = f"conv_id {mended.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string"
    names = ["conv_id", "repaired_sha256"]
    kind = pa.schema([("conv_id", to_arrow_type(mended.schema["conv_id"].dataType)), ("repaired_sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, done = None, None, []
        for batch in batches:
            for conversation, place, line in zip(*(column.to_pylist() for column in batch.columns)):
                if place == 0:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    current, digest = conversation, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(line.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(names, d)) for d in done], kind)
            done = []
        if digest:
            yield pa.RecordBatch.from_pylist([dict(zip(names, (current, digest.hexdigest())))], kind)

    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(run, schema)


def repaired(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The report of ``repair`` with a checksum of each mended conversation.

    Those of ``conversations`` (``conv_id``) without any turns get a row of zeros.
    """
    report, mended = repair(turns)
    if conversations is not None:
        known = conversations.select("conv_id").distinct()
        report = known.join(report, known.conv_id.eqNullSafe(report.conv_id), "left").drop(report.conv_id)
    sums = checksums(mended)
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return (report.join(sums, report.conv_id.eqNullSafe(sums.conv_id), "left").drop(sums.conv_id)
            .select("conv_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in counts), F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
