"""Fingerprints of texts by one-permutation MinHash, in Spark's own functions.

All shingles of five words are hashed once.  The upper bits of a hash choose
one of 256 bins, and each bin keeps its least hash.  A bin that got none takes
the value of a bin that has one, found by a fixed sequence of places to try, so
that like texts fill it alike.  A fingerprint is the four low bits of every
bin.  The share of bins that agree, less what chance explains, estimates how
alike the sets of shingles are.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from math import ceil, sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BINS, BITS, SHINGLE = 256, 4, 5
#: Places an empty bin tries before it takes the nearest filled one by a hash.
TRIES = 16
PLACES = [random.Random(t).choices(range(BINS), k=BINS) for t in range(TRIES)]
#: The lowest of every four bits.
LOW_BITS = 0x1111111111111111
SPACE = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def top_bits(value: Column) -> Column:
    return F.shiftright(value, 56)


def bin_of(value: Column) -> Column:
    return top_bits(value).cast("int") + BINS // 2


def shingle_hashes(text: Column) -> Column:
    """Hashes of all runs of five words, or of all words if there are fewer."""
    words = F.transform(F.split(F.regexp_replace(text, f"^{SPACE}|{SPACE}$", ""), SPACE), lambda w: F.xxhash64(w))
    return let(words, lambda w: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - SHINGLE, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE)])))


def bins(hashes: Column) -> Column:
    """The least hash of each bin, null where there is none."""
    def least(ordered: Column) -> Column:
        return F.filter(ordered, lambda x, i: ~top_bits(x).eqNullSafe(top_bits(F.get(ordered, i - 1))))

    def place(found: Column) -> Column:
        def gap(upto: Column, since: Column) -> Column:
            return F.array_repeat(F.lit(None).cast("long"), upto - since - 1)

        before = F.transform(found, lambda x, i: F.concat(
            gap(bin_of(x), F.when(i == 0, -1).otherwise(bin_of(F.get(found, i - 1)))), F.array(x)))
        return F.concat(F.flatten(before), gap(F.lit(BINS), bin_of(F.element_at(found, -1))))

    return let(let(F.sort_array(hashes), least), place)


def filled(slots: Column) -> Column:
    """Bins without a hash take that of the first place to try that has one.

    Values are hashed again with their bin, as one that fills many bins would
    else agree with a stranger in all of them or in none.
    """
    def value(x: Column, j: Column) -> Column:
        tries = [F.get(slots, F.get(F.array(*map(F.lit, places)), j)) for places in PLACES]
        nearest = F.array_min(F.transform(F.filter(slots, F.isnotnull), lambda y: F.struct(
            F.xxhash64(bin_of(y), j).alias("order"), y.alias("value"))))["value"]
        return F.xxhash64(F.coalesce(x, *tries, nearest), j)

    return F.transform(slots, value)


def fingerprint(text: Column) -> Column:
    """The low bits of all bins, packed into 16 integers."""
    per = 64 // BITS
    return let(let(bins(shingle_hashes(text)), filled), lambda values: F.transform(
        F.sequence(F.lit(0), F.lit(BINS // per - 1)),
        lambda k: F.aggregate(F.slice(values, k * per + 1, F.lit(per)), F.lit(0).cast("long"), lambda sofar, x:
                              F.shiftleft(sofar, BITS).bitwiseOR(x.bitwiseAND(F.lit((1 << BITS) - 1).cast("long"))))))


def as_text(packed: Column) -> Column:
    return F.lower(F.array_join(F.transform(packed, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated similarity, from 0 to 1, of the texts behind two packed fingerprints."""
    differ = F.lit(0)
    for k in range(BINS * BITS // 64):
        x = F.get(a, F.lit(k)).bitwiseXOR(F.get(b, F.lit(k)))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        differ += F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 2)).bitwiseAND(F.lit(LOW_BITS)))
    return F.greatest(F.lit(0.0), 1 - differ / F.lit(BINS * (1 - 0.5 ** BITS)))


def range_of(value: Column, starts: list) -> tuple[Column, Column]:
    """How many of the sorted ``starts`` are at most ``value`` (0 for null), and whether the last of these is ``value``."""
    if not starts:
        return F.lit(0), F.lit(False)
    width = ceil(sqrt(len(starts)))
    groups = [starts[i:i + width] for i in range(0, len(starts), width)]
    upto = lambda values: F.size(F.filter(values, lambda x: x <= value))
    group = upto(F.array(*[F.lit(g[0]) for g in groups])) - 1
    lists = F.array(*[F.array(*map(F.lit, g)) for g in groups])
    return (F.when(value >= starts[0], group * width + upto(F.get(lists, group))).otherwise(0),
            F.array_contains(F.get(lists, group), value))


def with_next(rows: DataFrame, order: str, values: list[str]) -> DataFrame:
    """Adds ``next_<value>`` of the row that follows by ``order``; the first one follows the last.

    Rows go to ranges of ``order``, and the row that begins a range also goes to
    the one before, so that ranges need not see each other.  Each range is a
    window of its own; every row moves once.  Nulls come first, and equal
    values follow each other by ``values``.
    """
    spark = rows.sparkSession
    n = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = rows.select(F.percentile_approx(order, [k / n for k in range(1, n)], 20 * n).alias("starts"),
                        F.min(order).alias("least"), F.count_if(F.col(order).isNull()).alias("nulls")).first()
    value = F.col(order)
    # Percentiles are rounded to 53 bits, so a range begins at the first value that is really there.
    rough = rows.groupBy(range_of(value, sorted(set(found.starts or [])))[0].alias("range")).agg(F.min(order).alias("start"))
    starts = sorted(r.start for r in rough.where("range > 0").collect())
    at, begins = range_of(value, starts)
    first = value.isNull() if found.nulls else value == F.lit(found.least)
    place = lambda at, role: F.struct(at.alias("range"), F.lit(role).alias("role"))
    placed = (rows.withColumn("__at", at).withColumn("__place", F.explode(F.array_compact(F.array(
        place(F.col("__at"), 0),
        F.when(begins, place(F.col("__at") - 1, 1)),
        F.when(first, place(F.lit(len(starts)), 2)))))).select(*rows.columns, "__place.range", "__place.role"))
    window = Window.partitionBy("range").orderBy(F.col("role") == 2, F.col(order).asc_nulls_first(), *values)
    return (placed.select(*rows.columns, "role", *[F.lead(v).over(window).alias(f"next_{v}") for v in values])
            .where("role = 0").drop("role"))


def compared(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of all texts and of their edited versions, and how alike they are.

    The edited text has the last quarter of its characters replaced by the
    first as many of the document with the next id; after the last comes the
    first.  Null texts count as empty.  Texts without words have one fingerprint
    in common.  Rows that repeat an id follow each other by text.  An empty
    table gives an empty result; other columns are not read.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = with_next(rows.withColumn("packed", fingerprint(F.col("text"))), "doc_id", ["text", "packed"])
    n = F.length("text")
    cut = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - cut), F.substring("next_text", F.lit(1), cut))
    return (rows.select("doc_id", n.cast("long").alias("n_chars"), "packed", "next_packed", edited.alias("edited"))
            .select("*", fingerprint(F.col("edited")).alias("edited_packed"))
            .select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                    as_text(F.col("packed")).alias("fingerprint"),
                    as_text(F.col("edited_packed")).alias("edited_fingerprint"),
                    likeness(F.col("packed"), F.col("edited_packed")).alias("near_edited"),
                    likeness(F.col("packed"), F.col("next_packed")).alias("near_next")))
