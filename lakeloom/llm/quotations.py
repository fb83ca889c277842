"""Rebuilds conversations from messages that quote each other.

Lines that begin with ``>`` quote; more of them quote what was quoted.  A
message's quotation, less one level, is looked up among the messages before it,
in this order: the whole message with what it quotes itself, its own words, and
its lines, where the message that most of them lead to counts.  What is looked
up are hashes of the text without case and spacing.  Of several messages with
the same text, the latest before the reply is the one replied to.  Following
replies to the first message doubles its reach each round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.session import written

#: Shorter lines say too little to find a message by.
LEAST_LINE = 20
MARKS = r"^[>\s]*"
#: A line that announces a quotation, such as "On Monday, A wrote:".
ANNOUNCES = r"(?i)\b(wrote|writes|said):\s*$"


def quoted_lines(text: Column) -> Column:
    """``level, line`` of every line that says something, without its marks."""
    lines = F.transform(F.split(text, "\n"), lambda x: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(x, MARKS, 0), r"\s", "")).alias("level"),
        F.btrim(F.regexp_replace(x, MARKS, "")).alias("line")))
    return F.filter(lines, lambda x: (x["line"] != "") & ~x["line"].rlike(ANNOUNCES))


def alike(line: Column) -> Column:
    return F.lower(F.regexp_replace(line, r"\s+", " "))


def whole_key(lines: Column, less: int = 0) -> Column:
    """A hash of lines and their levels less ``less``; null for none."""
    whole = F.array_join(F.transform(lines, lambda x: F.concat_ws(" ", x["level"] - less, alike(x["line"]))), "\n")
    return F.when(F.size(lines) > 0, F.xxhash64(F.lit(0), whole))


def words_key(lines: Column) -> Column:
    """A hash of the lines' words, however they were wrapped; null for none."""
    return F.when(F.size(lines) > 0, F.xxhash64(F.lit(1), alike(F.array_join(F.transform(lines, lambda x: x["line"]), " "))))


def line_key(line: Column) -> Column:
    return F.when(F.length(line) >= LEAST_LINE, F.xxhash64(F.lit(2), alike(line)))


def latest_before(marks: DataFrame) -> DataFrame:
    """Rows of ``key, id, said`` that ask (``said`` is false), with ``origin``, the last smaller id that said the key.

    Rows are cut into pieces by key and id, so a key that thousands share is
    spread out; the last id that said it is carried from piece to piece.
    """
    pieces = written(marks.repartitionByRange("key", "id").withColumn("piece", F.spark_partition_id()), "pieces")
    holder = F.when(F.col("said"), F.col("id"))
    # Only the first key of a piece can have begun in an earlier one.
    cut = pieces.groupBy("piece").agg(F.min("key").alias("key")).select("key").distinct()
    earlier = Window.partitionBy("key").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    carried = (pieces.join(F.broadcast(cut), "key").groupBy("key", "piece").agg(F.max(holder).alias("last"))
               .select("key", "piece", F.max("last").over(earlier).alias("carried")).where("carried is not null"))
    # A message's questions come before what it says itself.
    so_far = Window.partitionBy("piece", "key").orderBy("id", "said").rowsBetween(Window.unboundedPreceding, 0)
    return (pieces.withColumn("own", F.last(holder, ignorenulls=True).over(so_far)).where("not said")
            .join(F.broadcast(carried), ["key", "piece"], "left")
            .withColumn("origin", F.coalesce("own", "carried")).where("origin is not null"))


def conversations(messages: DataFrame, message_id: str = "message_id", text: str = "text") -> DataFrame:
    """``messages`` with quotes gone from ``text``, and ``reply_to, conversation_id, turn``.

    Message ids order messages by time.  ``conversation_id`` is the id of the
    first message, and ``turn`` counts replies from it; sorted by the two and
    the id, messages read in order of reply.  A message that quotes nothing
    known begins a conversation.  Null texts stay null and are not looked up;
    repeated rows get the same place; existing columns of the three names are
    replaced.  An empty table gives an empty result.
    """
    rows = messages.select(F.col(message_id).alias("id"), quoted_lines(F.col(text)).alias("lines"))
    own, quoted = F.filter("lines", lambda x: x["level"] == 0), F.filter("lines", lambda x: x["level"] > 0)
    latest = F.filter("lines", lambda x: x["level"] == 1)
    keys = written(rows.select(
        "id", F.array_distinct(F.concat(F.array(whole_key(F.col("lines")), words_key(own)),
                                        F.transform(own, lambda x: line_key(x["line"])))).alias("says"),
        whole_key(quoted, 1).alias("whole"), words_key(latest).alias("words"),
        F.array_distinct(F.transform(latest, lambda x: line_key(x["line"]))).alias("quotes")), "keys")
    mark = lambda order: lambda key: F.struct(
        key.alias("key"), F.lit(order is None).alias("said"), F.lit(order or 0).alias("order"))
    marks = (keys.select("id", F.explode(F.concat(
        F.transform("says", mark(None)), F.array(mark(0)(F.col("whole")), mark(1)(F.col("words"))),
        F.transform("quotes", mark(2)))).alias("mark")).select("id", "mark.*").where("key is not null"))
    found = written(latest_before(marks).groupBy("id").agg(
        F.min("order").alias("order"), F.min_by("origin", "order").alias("reply_to"),
        F.collect_set("origin").alias("origins")), "found")
    # Where lines lead to several messages, the one with most of them counts, then the latest.
    unsure = (F.col("order") == 2) & (F.size("origins") > 1)
    known = keys.dropDuplicates(["id"])
    shared = F.size(F.array_compact(F.array_intersect("quotes", "says")))
    most = (found.where(unsure).select("id", F.explode("origins").alias("origin")).join(known.select("id", "quotes"), "id")
            .join(known.select(F.col("id").alias("origin"), "says"), "origin").groupBy("id")
            .agg(F.max(F.struct(shared, "origin"))["origin"].alias("reply_to")))
    replies = written(found.where(~unsure).select("id", "reply_to").unionByName(most), "replies")

    reach = replies.select("id", F.col("reply_to").alias("root"), F.lit(1).alias("turn"))
    while True:
        further = reach.select(F.col("id").alias("root"), F.col("root").alias("next"), F.col("turn").alias("more"))
        reach = written(reach.join(further, "root", "left").select(
            "id", F.coalesce("next", "root").alias("root"), (F.col("turn") + F.coalesce("more", F.lit(0))).alias("turn"),
            F.col("next").isNotNull().alias("moved")), "roots")
        if not reach.where("moved").limit(1).count():
            break

    places = reach.join(replies, "id").select(F.col("id").alias("__id"), "reply_to", F.col("root").alias("__root"),
                                             F.col("turn").alias("__turn"))
    kept = [c for c in messages.columns if c not in ("reply_to", "conversation_id", "turn")]
    unquoted = F.btrim(F.array_join(F.filter(F.split(F.col(text), "\n"), lambda x: ~(
        F.startswith(F.ltrim(x), F.lit(">")) | F.btrim(x).rlike(ANNOUNCES))), "\n"), F.lit(" \n\r\t"))
    return (messages.select(*kept).join(places, F.col(message_id) == F.col("__id"), "left")
            .select(*[unquoted.alias(c) if c == text else F.col(c) for c in kept], "reply_to",
                    F.coalesce("__root", message_id).alias("conversation_id"), F.coalesce("__turn", F.lit(0)).alias("turn")))
