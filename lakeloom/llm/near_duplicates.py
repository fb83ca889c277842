"""Groups documents whose word shingles overlap, by b-bit MinHash.

1. Each text becomes a set of hashed word shingles.  Per hash function, the
   least value over the set is its minimum; equal minima are as likely as the
   sets are alike.  Minima are hashed in bands, and of each only the two low
   bits are kept, packed into a few integers (the sketch).
2. Documents with equal sets form one class at once; its least id stands for it.
3. Classes that share a band value are candidates.  Each is held against the
   smallest class there, so a group of any size costs one pair per member.
   The sketch sorts out most pairs: bits that differ give the similarity, less
   the share that agrees by chance.  The rest are compared on their full sets.
4. Connected components of the links found join most groups whole.  Where
   members of one band value still lie apart, each that is apart from the
   smallest one's component is held against all others there.  Bounds spare most
   of these: a shingle that no other of these documents has can't be shared,
   sizes must be close, and a finer sketch must allow it.  So no group is too
   large for its links to be found.

Only sketches, ids and the sets of candidates are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.llm.words import Words, batches_of, mix, windows
from lakeloom.operators.components import components
from lakeloom.session import written

#: A pair at a similarity of 0.8 shares no band with a probability of 0.00005.
BANDS, ROWS = 25, 5
#: Hash functions of the sketch of every document, and of the finer one made for
#: those compared within a group.  Two bits of each minimum are kept, 32 to an integer.
HASHES, FINE_HASHES = 128, 1024
ODD_BITS = 0x5555555555555555

_rng = np.random.default_rng(11)
FACTORS = _rng.integers(0, 1 << 63, FINE_HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
TERMS = _rng.integers(0, 1 << 63, FINE_HASHES, np.uint64)


def shingle_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """Per text, its distinct hashed shingles of ``length`` words, in order.

    A text with fewer words has one shingle of all of them, one without words none.
    """
    words = Words.of(texts, lower=True)
    hashes, = words.hashes((words.start, words.end))
    return [np.unique(windows(hashes[a:b], min(length, b - a))) if b > a else hashes[:0]
            for a, b in zip(words.first.tolist(), words.first[1:].tolist())]


def minima(sets: list[np.ndarray], hashes: int = HASHES) -> np.ndarray:
    """The least value of every hash function over every set; sets must not be empty."""
    out = np.empty((len(sets), hashes), np.uint64)
    if sets:
        values, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
        for k in range(hashes):
            out[:, k] = np.minimum.reduceat(values * FACTORS[k] + TERMS[k], starts)
    return mix(out)


def packed(found: np.ndarray) -> np.ndarray:
    """The two low bits of all minima, 32 to an integer."""
    low = (found & np.uint64(3)).reshape(len(found), found.shape[1] // 32, 32)
    return np.bitwise_or.reduce(low << np.arange(0, 64, 2, dtype=np.uint64), axis=2)


def lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = pa.array(np.cumsum([0, *map(len, arrays)]), pa.int32())
    values = np.concatenate([*arrays, np.zeros(0, np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(offsets, pa.array(values))


def sketches(texts: DataFrame, length: int) -> DataFrame:
    """``id, size, hash, bands, sketch`` per row of ``id, text``; without words, size 0 and nothing else."""
    schema = T.StructType([texts.schema["id"], *T._parse_datatype_string(
        "size long, hash long, bands array<long>, sketch array<long>")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (ids,), column in (x for batch in batches for x in batches_of(batch)):
            sets = shingle_sets(column, length)
            full = [s for s in sets if len(s)]
            found = minima(full)
            bands = np.stack([mix(windows_of_band(found, k)) for k in range(BANDS)], 1)
            row = pa.array(np.where([len(s) > 0 for s in sets], np.cumsum([len(s) > 0 for s in sets]) - 1, -1))
            row = pa.compute.if_else(pa.compute.less(row, 0), None, row)
            hashes = pa.array(np.array([mix(s).sum(dtype=np.uint64) for s in full], np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array([len(s) for s in sets], pa.int64()), hashes.take(row),
                 lists(list(bands)).take(row), lists(list(packed(found))).take(row)], names=schema.names)

    return texts.mapInArrow(run, schema)


def windows_of_band(found: np.ndarray, band: int) -> np.ndarray:
    out = np.full(len(found), band, np.uint64)
    for k in range(band * ROWS, band * ROWS + ROWS):
        out = mix(out + found[:, k])
    return out


def sets_of(texts: DataFrame, length: int) -> DataFrame:
    """``id, shingles`` per row of ``id, text``."""
    schema = T.StructType([texts.schema["id"], T.StructField("shingles", T.ArrayType(T.LongType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (ids,), column in (x for batch in batches for x in batches_of(batch)):
            yield pa.RecordBatch.from_arrays([ids, lists(shingle_sets(column, length))], names=schema.names)

    return texts.mapInArrow(run, schema)


def fine_sketches(sets: DataFrame) -> DataFrame:
    """``id, sketch`` of ``FINE_HASHES`` functions for sets that aren't empty."""
    schema = T.StructType([sets.schema["id"], T.StructField("sketch", T.ArrayType(T.LongType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [x.values.to_numpy().view(np.uint64) for x in batch.column("shingles")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), lists(list(packed(minima(own, FINE_HASHES))))], names=schema.names)

    return sets.select("id", "shingles").mapInArrow(run, schema)


def estimated(a: Column, b: Column, hashes: int) -> Column:
    """Similarity from two sketches, corrected for the quarter of two-bit values that agree by chance."""
    differ = F.lit(0)
    for k in range(hashes // 32):
        x = F.get(a, F.lit(k)).bitwiseXOR(F.get(b, F.lit(k)))
        differ += F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(ODD_BITS)))
    return 1 - differ / F.lit(hashes * 0.75)


def facts(pairs: DataFrame, table: DataFrame) -> DataFrame:
    """Pairs ``a, b`` with the columns of ``table``'s rows of those ids, as ``of_a`` and ``of_b``."""
    value = F.struct(*[c for c in table.columns if c != "id"])
    return (pairs.join(table.select(F.col("id").alias("a"), value.alias("of_a")), "a")
            .join(table.select(F.col("id").alias("b"), value.alias("of_b")), "b"))


def likely(a: str, b: str, percent: int, hashes: int) -> Column:
    """Whether sizes and sketches of two structs allow a link.

    An estimate may lie 4 standard deviations below the threshold.
    """
    small, large = F.least(f"{a}.size", f"{b}.size"), F.greatest(f"{a}.size", f"{b}.size")
    return ((100 * small >= percent * large)
            & (estimated(F.col(f"{a}.sketch"), F.col(f"{b}.sketch"), hashes)
               >= percent / 100 - 4 * 0.476 / hashes ** 0.5))


def links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Of pairs ``a, b``, those whose full sets are alike enough."""
    shared = F.size(F.array_intersect("of_a.shingles", "of_b.shingles"))
    union = F.size("of_a.shingles") + F.size("of_b.shingles") - shared
    return facts(pairs, sets).where(100 * shared >= percent * union).select("a", "b")


def near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row.

    Documents are linked when their sets of ``length``-word shingles, A-Z in
    lower case, share at least ``percent`` in a hundred of their union.
    ``component_id`` is the least id reachable over links, ``kept`` is true for
    that document.  Texts without words (null, empty, blank) are linked with
    nothing.  Rows that repeat an id are one document; if their texts differ,
    any link of either may join them.  Rows without an id stand for no group.
    An empty table gives an empty result; other columns are not read.
    """
    texts = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = written(sketches(texts, length), "sketches")
    classes = written(found.where("size > 0").groupBy("size", "hash").agg(
        F.min("id").alias("id"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")), "classes")
    sketch_of = classes.groupBy("id").agg(F.max("size").alias("size"), F.max("sketch").alias("sketch"))

    # Every class against the smallest one with the same band value.
    members = classes.select("id", F.explode("bands").alias("band"))
    heads = (members.groupBy("band").agg(F.min("id").alias("head"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").select("band", "head"))
    together = written(members.join(heads, "band"), "candidates")
    candidates = written(together.select("id").distinct(), "candidate-ids")
    sketch_of = written(sketch_of.join(candidates, "id", "left_semi"), "candidate-sketches")
    sets = written(sets_of(texts.join(candidates, "id", "left_semi"), length)
                   .groupBy("id").agg(F.max("shingles").alias("shingles")), "candidate-sets")
    pairs = together.where("id != head").select(F.col("head").alias("a"), F.col("id").alias("b")).distinct()
    pairs = written(facts(pairs, sketch_of).where(likely("of_a", "of_b", percent, HASHES)).select("a", "b"), "pairs")
    label = written(components(links(pairs, sets, percent), "a", "b"), "first-components")

    # Where a band value still holds several components, those apart from its head's against all.
    def component(ids: str, name: str) -> DataFrame:
        return label.select(F.col("node").alias(ids), F.col("component").alias(name))

    labelled = written(together.join(component("id", "own"), "id", "left")
                       .join(component("head", "first"), "head", "left")
                       .select("band", "id", F.coalesce("own", "id").alias("component"),
                               (F.coalesce("own", "id") != F.coalesce("first", "head")).alias("apart")), "labelled")
    mixed = labelled.join(labelled.where("apart").select("band").distinct(), "band", "left_semi")
    unshared = (mixed.select("id").distinct().join(sets, "id").select("id", F.explode("shingles").alias("shingle"))
                .groupBy("shingle").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n"))
                .where("n = 1").groupBy("id").agg(F.count(F.lit(1)).alias("unshared")))
    open_ = (mixed.join(sketch_of.select("id", "size"), "id").join(unshared, "id", "left")
             .withColumn("common", F.col("size") - F.coalesce("unshared", F.lit(0)))
             .where(100 * F.col("common") >= percent * F.col("size")))
    open_ = written(open_.join(classes.groupBy("id").agg(F.max("bands").alias("bands")), "id"), "open")
    fine = written(fine_sketches(sets.join(open_.select("id").distinct(), "id", "left_semi")), "fine-sketches")
    open_ = open_.join(fine, "id")
    common = F.least("a.common", "b.common")  # no more shingles than these can be in both
    more = (open_.where("apart").alias("a")
            .join(open_.alias("b"), (F.col("a.band") == F.col("b.band"))
                  & (F.col("a.component") != F.col("b.component"))
                  & (100 * common >= percent * (F.col("a.size") + F.col("b.size") - common))
                  & likely("a", "b", percent, FINE_HASHES)
                  # once for each pair, at the first band value that both have
                  & (F.get(F.array_intersect("a.bands", "b.bands"), F.lit(0)) == F.col("a.band")))
            .select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct())
    more = links(written(more, "more-pairs"), sets, percent)
    label = components(label.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more), "a", "b")

    of_class = (classes.select("size", "hash", F.col("id").alias("class"))
                .join(label, F.col("class") == F.col("node"), "left")
                .select("size", "hash", F.coalesce("component", "class").alias("component")))
    component_id = F.coalesce("component", "id")
    return (found.select("id", "size", "hash").join(of_class, ["size", "hash"], "left")
            .select(F.col("id").alias(doc_id), F.col("size").alias("n_shingles"), component_id.alias("component_id"),
                    F.coalesce(F.col("id") == component_id, F.lit(True)).alias("kept")))
