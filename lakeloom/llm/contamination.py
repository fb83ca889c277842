"""Finds test items in training texts by a positional inverted index.

``build_index`` stores where every word of a test item stands in the training
texts: one row per place.  A test item is looked up by its windows of ten
words.  The search starts from the places of each window's rarest word, which
fix where the window would have to begin, and keeps those where the next
rarest words stand in their places too, then all others.  So frequent words,
whose lists are long, are read only for texts in which the rare ones agree.

A match is exact where every word stands in its place.  It is a proximity
match where all words are found, each at most ``SLACK`` words from its place,
which finds quotations with words swapped, added or left out in between.

Everything is Spark's own functions.  Lists are cut by semi joins, which repeat
no row however often a word or a text occurs, and Spark broadcasts a side only
where its stored size allows it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.llm.lettercase import lowered
from lakeloom.session import written

#: A word is a run of digits, letters and characters beyond ASCII.
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
#: Words in a window; at most 62, one bit each.
LENGTH = 10
#: Words by which a proximity match may miss a word's place.
SLACK = 3


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def term(word: Column) -> Column:
    """The 64-bit hash that stands for a word, in either case."""
    return F.xxhash64(lowered(word))


def windows(items: DataFrame, item_id: str = "item_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """``item, window, terms`` for each run of ``length`` words of every item.

    An item of fewer words is one window, one without words none.  Equal runs
    have the same ``window``.
    """
    words = items.select(F.col(item_id).alias("item"), F.transform(words_of(F.col(text)), term).alias("all")).where(F.size("all") > 0)
    start = F.explode(F.sequence(F.lit(1), F.greatest(F.size("all") - (length - 1), F.lit(1))))
    run = words.select("item", "all", start.alias("start")).select("item", F.slice("all", F.col("start"), length).alias("terms"))
    return run.select("item", F.xxhash64("terms").alias("window"), "terms")


def document(doc_id: str, text: str) -> Column:
    """What tells one document from others: its id, null or not, and its text."""
    return F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text"))


def build_index(docs: DataFrame, vocabulary: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc, place, term``: the places of the words of ``vocabulary`` (``term``) in all texts, stored.

    The end of every text is in it as well, as an empty word after the last.
    """
    ended = F.array_append(words_of(F.col(text)), F.lit(""))
    places = (docs.select(document(doc_id, text).alias("doc"), F.posexplode(ended).alias("place", "word"))
              .select("doc", "place", term(F.col("word")).alias("term")))
    kept = vocabulary.select("term").union(vocabulary.sparkSession.range(1).select(term(F.lit("")))).distinct()
    return written(places.join(written(kept, "vocabulary"), "term", "left_semi").select("doc", "place", "term"), "index")


def narrowed(found: DataFrame, words: DataFrame, places: DataFrame) -> DataFrame:
    """The windows ``found`` whose ``words`` all stand near their places; ``exact`` says if in them.

    ``found`` has ``doc, window, start, exact``, ``words`` a row per window and
    word with ``offset`` and the ``term``.  Windows without ``words`` stay.
    """
    size = 2 * SLACK + 1
    block = lambda place: F.floor(place / size)
    at = F.col("start") + F.col("offset")
    asked = (found.join(words, "window")
             .select("doc", "window", "start", "exact", "offset", "term", at.alias("at"),
                     F.explode(F.sequence(block(at - SLACK), block(at + SLACK))).alias("block")))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("offset"))
    agreed = (asked.join(places.withColumn("block", block(F.col("place"))), ["doc", "term", "block"])
              .where(F.abs(F.col("place") - F.col("at")) <= SLACK)
              .groupBy("doc", "window", "start", "exact")
              .agg(F.bit_or(bit).alias("near"), F.bit_or(F.when(F.col("place") == F.col("at"), bit).otherwise(0)).alias("hit"))
              .join(words.groupBy("window").agg(F.bit_or(bit).alias("wanted")), "window")
              .where("near = wanted")
              .select("doc", "window", "start", (F.col("exact") & (F.col("hit") == F.col("wanted"))).alias("exact")))
    return agreed.unionByName(found.join(words.select("window").distinct(), "window", "left_anti"))


def search(index: DataFrame, runs: DataFrame) -> DataFrame:
    """``doc, window, start, length, exact`` for every place where a window of ``runs`` is found in the index."""
    counts = index.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    distinct = runs.select("window", "terms").dropDuplicates(["window"])
    rarest = Window.partitionBy("window").orderBy("n", "offset")
    words = written(distinct.select("window", F.size("terms").alias("length"), F.posexplode("terms").alias("offset", "term"))
                    .join(counts, "term", "left").withColumn("n", F.coalesce("n", F.lit(0)))
                    .withColumn("rank", F.row_number().over(rarest)), "words")
    first = words.where("rank = 1").select("window", "length", "offset", "term")
    found = (index.join(first, "term")
             .select("doc", "window", (F.col("place") - F.col("offset")).alias("start"), F.lit(True).alias("exact"))
             .distinct())
    second, others = (words.where(rank).select("window", "offset", "term") for rank in ("rank = 2", "rank > 2"))
    rare = index.join(written(second.select("term").distinct(), "second"), "term", "left_semi")
    found = written(narrowed(written(found, "found"), second, rare), "found")
    # The other words are frequent, but only a few texts are left.
    held = index.join(written(found.select("doc").distinct(), "texts"), "doc", "left_semi")
    found = narrowed(found, others, held)
    return found.join(words.select("window", "length").distinct(), "window")


def contaminated(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 item_id: str = "item_id", length: int = LENGTH) -> DataFrame:
    """One row per row of ``docs``, with what it holds of the test ``items``.

    ``n_words``; ``n_hit``, the words inside an exact match of a window;
    ``items``, the ids as text, sorted, of items with such a window; and
    ``near_items``, the same for exact and proximity matches.

    Null and empty texts have no words and hold nothing.  Repeated rows each
    get the same result.  A document's null id is an id like others; items
    without an id count as hits but are not listed.
    """
    runs = written(windows(items, item_id, text, length), "windows")
    index = build_index(docs, runs.select(F.explode("terms").alias("term")).distinct(), doc_id, text)
    found = written(search(index, runs), "matches")
    before = Window.partitionBy("doc").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    new = F.greatest(F.lit(0), end - F.greatest("start", F.coalesce(F.max(end).over(before), F.lit(0))))
    hit = (found.where("exact").select("doc", "start", "length").distinct().select("doc", new.alias("new"))
           .groupBy("doc").agg(F.sum("new").alias("n_hit")))
    held = (found.groupBy("doc", "window").agg(F.max("exact").alias("exact"))
            .join(runs.select("window", F.col("item").cast("string").alias("item")).distinct(), "window")
            .groupBy("doc", "item").agg(F.max("exact").alias("exact"))
            .groupBy("doc").agg(F.sort_array(F.collect_list(F.when(F.col("exact"), F.col("item")))).alias("items"),
                                F.sort_array(F.collect_list("item")).alias("near_items")))
    none = F.array().cast("array<string>")
    return (index.where(F.col("term") == term(F.lit(""))).select("doc", F.col("place").cast("long").alias("n_words"))
            .join(held.join(hit, "doc", "left"), "doc", "left")
            .select(F.col("doc.id").alias(doc_id), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items")))
