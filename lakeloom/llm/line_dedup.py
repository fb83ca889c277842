"""Removes lines that an earlier line repeats, exactly or but for one character.

Lines are compared without outer white space; only those of at least ``LEAST_CHARS`` characters are, as short ones say too little
to be copies.  The earliest line, by document id and line number, stays.

Two lines are one edit apart if they are equal once a character is left out of
both, at the same place, or out of the longer one.  Emitting every such variant
of every line would multiply the corpus by its line length.  So variants with a
wide gap come first: each half of a line left out in turn.  Only lines that
share a variant go on, with the gap split into ``PARTS`` parts, until gaps are
one character wide; these are the deletion neighbours.  A line thus emits a few
hashed keys a step, and none once nothing is like it.  No pair within one edit
is lost, as each of its steps shares a variant.

Equal variants meet in an aggregate that keeps the earliest line of each kind,
so a line that half of the corpus repeats is one row per task.  The edit
distance of what is found is then checked on the lines themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.llm.words import BASE, INVERSE, mix, powers
from lakeloom.session import written

LEAST_CHARS = 30
#: Parts that a gap is split into once the first halves have been compared.
PARTS = 12
#: Bits of the filter that rows pass before they are shuffled: at most 4 MB of 64-bit numbers to broadcast.
SIEVE_BITS = 1 << 25
#: Rows in which lines are hashed at once.
BLOCK = 2000
#: What a line can be to another: of equal length, the longer or the shorter one.
EQUAL, LONGER, SHORTER = 0, 1, 2
#: Role and half left out of each first variant.
FIRST = [(role, half) for role in (EQUAL, LONGER, SHORTER) for half in (0, 1)]
OPEN = "line long, role int, begin int, end int, key long"


def comparable(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r\v\f"))


def lines_of(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``doc_id, number, content, line`` of every line long enough; ``line`` is a hash of the content."""
    return (docs.select(F.col(doc_id).alias("doc_id"), F.posexplode(F.split(text, "\n")).alias("number", "content"))
            .select("doc_id", "number", comparable(F.col("content")).alias("content"))
            .where(F.length("content") >= LEAST_CHARS).withColumn("line", F.xxhash64("content")))


def with_new_short_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` of every document with a line too short to be compared that no earlier document has.

    Blank lines don't count.
    """
    line = comparable(F.col("line"))
    return (docs.select(F.col(doc_id), F.explode(F.split(F.col(text), "\n")).alias("line"))
            .where(F.length(line).between(1, LEAST_CHARS - 1)).groupBy(F.xxhash64(line))
            .agg(F.min(doc_id).alias(doc_id)).select(doc_id).distinct())


def variant_keys(lines: list[str], row: np.ndarray, role: np.ndarray, begin: np.ndarray,
                 end: np.ndarray) -> np.ndarray:
    """A hash of line ``row`` without characters ``begin`` to ``end``, for each role.

    Places count in the longer line, so the shorter one's gap ends one earlier.
    """
    codes = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32).astype(np.uint64)
    start = np.cumsum([0, *map(len, lines)])
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(mix(codes + np.uint64(1)) * powers(BASE, len(codes)), out=sums[1:])
    back = powers(INVERSE, len(codes) + 1)
    first, last = start[row], start[row + 1]
    left, right = first + begin, first + end - (role == SHORTER)
    before, after = (sums[left] - sums[first]) * back[first], (sums[last] - sums[right]) * back[right]
    key = mix(before + np.uint64(1)) + mix(after + np.uint64(2)) * np.uint64(3)
    for part in (begin, end, last - first + (role == SHORTER), role == EQUAL):
        key = mix(key + part.astype(np.uint64))
    return key


def split_gaps(begin: np.ndarray, end: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each gap in up to ``parts`` even parts: the gap's index and the part's begin and end."""
    count = np.minimum(parts, end - begin)
    of = np.repeat(np.arange(len(begin)), count)
    part = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
    width = (end - begin)[of]
    return of, begin[of] + part * width // count[of], begin[of] + (part + 1) * width // count[of]


def halved(size: np.ndarray | Column, role: int, half: int):
    """The gap of a first variant of a line with ``size`` characters."""
    longest = size + int(role == SHORTER)
    middle = (longest - longest % 2) / 2
    return (middle * half, middle + (longest - middle) * half)


def first_variants(lines: DataFrame) -> DataFrame:
    """``lines`` with ``size`` and a key for each of ``FIRST`` instead of their content."""
    schema = T.StructType([*(f for f in lines.schema if f.name != "content"), T.StructField("size", T.IntegerType()),
                           T.StructField("keys", T.ArrayType(T.LongType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                block = batch.slice(start, BLOCK)
                texts = block.column("content").to_pylist()
                size, row = np.array([*map(len, texts)]), np.arange(len(texts))
                gaps = [(np.full_like(row, role), *(x.astype(int) for x in halved(size, role, half)))
                        for role, half in FIRST]
                role, begin, end = (np.concatenate(x) for x in zip(*gaps))
                keys = variant_keys(texts, np.tile(row, len(FIRST)), role, begin, end).reshape(len(FIRST), -1)
                keys = pa.FixedSizeListArray.from_arrays(pa.array(keys.T.ravel().view(np.int64)), len(FIRST))
                yield pa.RecordBatch.from_arrays(
                    [*(block.column(c) for c in schema.names[:-2]), pa.array(size.astype(np.int32)),
                     keys.cast(pa.list_(pa.int64()))], names=schema.names)

    return lines.mapInArrow(run, schema)


def spread(lines: DataFrame) -> DataFrame:
    """One row per first variant of each line."""
    gaps = [halved(F.col("size"), role, half) for role, half in FIRST]
    return lines.select("line", F.explode(F.array(*[F.struct(
        F.lit(role).alias("role"), begin.cast("int").alias("begin"), end.cast("int").alias("end"),
        F.get("keys", F.lit(i)).alias("key")) for i, ((role, _), (begin, end)) in enumerate(zip(FIRST, gaps))]))
        .alias("variant")).select("line", "variant.*")


def keyed(line: pa.Array, texts: list[str], row: np.ndarray, role: np.ndarray, begin: np.ndarray,
          end: np.ndarray) -> pa.RecordBatch:
    key = variant_keys(texts, row, role, begin, end).view(np.int64)
    columns = [line.take(pa.array(row)), *(pa.array(x.astype(np.int32)) for x in (role, begin, end)), pa.array(key)]
    return pa.RecordBatch.from_arrays(columns, names=["line", "role", "begin", "end", "key"])


def narrower(open_: DataFrame) -> DataFrame:
    """Keys with parts of the gaps of ``line, content, role, begin, end`` left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                block = batch.slice(start, BLOCK)
                role, begin, end = (block.column(c).to_numpy() for c in ("role", "begin", "end"))
                of, begin, end = split_gaps(begin, end, PARTS)
                yield keyed(block.column("line"), block.column("content").to_pylist(), of, role[of], begin, end)

    return open_.select("line", "content", "role", "begin", "end").mapInArrow(run, OPEN)


def sieved(rows: DataFrame, column: str, among: DataFrame) -> DataFrame:
    """``rows`` without most of those whose hash in ``column`` isn't in ``among``, which has the same column.

    Each hash in ``among`` sets one bit of a filter of ``SIEVE_BITS``.  All that
    are in it pass, so an exact join has to follow; it shuffles only these rows.
    """
    slot = F.pmod(F.col(column), F.lit(SIEVE_BITS))
    word, bit = F.shiftright(slot, 6), slot.bitwiseAND(F.lit(63)).cast("int")
    sieve = (among.select(word.alias("__word"), bit.alias("__bit")).groupBy("__word")
             .agg(F.bit_or(F.expr("shiftleft(1L, __bit)")).alias("__bits")))
    return (rows.join(F.broadcast(sieve), word == F.col("__word")).where(F.getbit("__bits", bit) == 1)
            .select(*rows.columns))


def shared(variants: DataFrame) -> DataFrame:
    """Variants whose key another line has as well, in the role that goes with theirs."""
    who = F.when(F.col("role") == EQUAL, F.col("line")).otherwise(F.col("role"))
    met = written(variants.groupBy("key").agg(F.min(who).alias("a"), F.max(who).alias("b")).where("a != b")
                  .select("key"), "met-keys")
    return sieved(variants, "key", met).join(met, "key", "left_semi").distinct()


def earlier_neighbours(lines: DataFrame, hashed: DataFrame, first: DataFrame) -> DataFrame:
    """``line`` of every different line that an earlier one is within one edit of.

    ``lines`` has ``line`` and ``content``, ``hashed`` their first variants, and
    ``first`` has ``line`` and ``first``, where it is first.
    """
    variants = written(shared(spread(hashed)), "variants")
    like = written(variants.select("line").distinct(), "like")
    known = written(sieved(lines.select("line", "content"), "line", like).join(like, "line", "left_semi")
                    .dropDuplicates(["line"]).join(sieved(first.select("line", "first"), "line", like), "line"),
                    "like-lines")
    done = variants.where("end - begin = 1")
    while variants.where("end - begin > 1").limit(1).count():
        wide = variants.where("end - begin > 1").drop("key").join(known.select("line", "content"), "line")
        variants = written(shared(narrower(wide)), "variants")
        done = done.unionByName(variants.where("end - begin = 1"))
    done = done.join(known.select("line", "first"), "line")
    mine = F.struct("first", "line")
    met = done.groupBy("key").agg(*[F.min(F.when(F.col("role") == role, mine)).alias(f"of{role}")
                                    for role in (EQUAL, LONGER, SHORTER)])
    other = (F.when(F.col("role") == EQUAL, F.col(f"of{EQUAL}")).when(F.col("role") == LONGER, F.col(f"of{SHORTER}"))
             .otherwise(F.col(f"of{LONGER}")))
    pairs = (done.join(met, "key").withColumn("other", other).where(F.col("other.first") < F.col("first"))
             .select("line", F.col("other.line").alias("other")).distinct())
    content = known.select("line", "content")
    return (pairs.join(content, "line")
            .join(content.select(F.col("line").alias("other"), F.col("content").alias("earlier")), "other")
            .where(F.levenshtein("content", "earlier", 1) >= 0).select("line").distinct())


def without_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated lines gone from ``text``, and ``lines_removed`` and ``lines_left``.

    ``lines_left`` counts the lines long enough to be compared that stay; short
    ones may be left where it is 0.  Texts that lose nothing stay as they are,
    null ones too.  Rows that repeat an id and its text are one document and
    keep the same lines.  Existing columns of the two names are replaced; an
    empty table gives an empty result.
    """
    lines = lines_of(docs, doc_id, text)
    place = F.struct("doc_id", "number")
    hashed = written(first_variants(lines), "hashed-lines")
    first = written(hashed.groupBy("line").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")), "lines")
    near = written(earlier_neighbours(lines, hashed, first), "near-lines").withColumn("near", F.lit(True))
    gone = written(first.join(near, "line", "left").where("near or n > 1")
                   .select("line", "first", F.coalesce("near", F.lit(False)).alias("near")), "gone")
    removed = written(sieved(hashed.select("doc_id", "number", "line"), "line", gone).join(gone, "line")
                      .where(F.col("near") | (F.col("first") != place))
                      .groupBy(F.col("doc_id").alias("__id"))
                      .agg(F.collect_set(F.xxhash64("number", "line")).alias("__gone")), "removed-lines")
    kept = [c for c in docs.columns if c not in ("lines_removed", "lines_left")]
    parts = F.split(F.col(text), "\n")
    stays = F.filter(parts, lambda line, number: ~F.array_contains(
        "__gone", F.xxhash64(number.cast("int"), F.xxhash64(comparable(line)))))
    return (docs.select(*kept).join(removed, F.col(doc_id) == F.col("__id"), "left")
            .withColumn("__stays", F.when(F.col("__gone").isNull(), parts).otherwise(stays))
            .select(*[F.when(F.col("__gone").isNull(), F.col(c)).otherwise(F.array_join("__stays", "\n")).alias(c)
                      if c == text else F.col(c) for c in kept],
                    F.coalesce(F.size(parts) - F.size("__stays"), F.lit(0)).alias("lines_removed"),
                    F.coalesce(F.size(F.filter("__stays", lambda x: F.length(comparable(x)) >= LEAST_CHARS)), F.lit(0))
                    .alias("lines_left")))
