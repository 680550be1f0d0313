"""Rebuild conversations from messages that quote each other.

Quoted lines start with ``>``, once for each level. Neighbouring lines of one level form a
passage. Every quoted passage is normalised, hashed and joined to the latest earlier message of
the same scope that wrote it; the nearest quote names the message replied to. Replies then find
the message that began their conversation. Runs on Spark SQL functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardiolens.llm.storage import stored

QUOTE_MARKS = r"^((?:[ \t]*>)*)"
#: The line with which mail programs introduce a quote, where a deeper quote follows.
INTRODUCTION = (r"(?imd)^((?:[ \t]*>)*)[ \t]*(?:on|am|le|el) .{4,200}(?:wrote|schrieb|a \x{00E9}crit|escribi\x{00F3})[ ]?:[ \t\r]*\n"
                r"(?=(?:\1[ \t\r]*\n)?\1[ \t]*>)")
#: Order of passages that puts a message's quotes before what it wrote itself.
ORDER = ("scope", "hash", "sent", "message_id", "written")


def quote_lines(text: Column) -> Column:
    """Level and content of every line. Level 0 is the author's own, which stays as it was written."""

    def parse(line: Column) -> Column:
        return F.struct(F.regexp_count(F.regexp_extract(line, QUOTE_MARKS, 1), F.lit(">")).alias("level"),
                        F.regexp_replace(line, QUOTE_MARKS, "").alias("content"))

    return F.transform(F.split(F.regexp_replace(F.coalesce(text, F.lit("")), INTRODUCTION, ""), "\n"), parse)


def passages(parsed: DataFrame) -> DataFrame:
    """Level, hash and size of every passage of (message_id, scope, sent, lines), and of each of its lines.

    Hashes ignore case, line breaks and the amount of white space, so a passage that a mail
    program wrapped anew stays the same. Its lines serve replies that quote only some of them.
    """

    def plain(text: Column) -> Column:
        return F.lower(F.btrim(F.regexp_replace(text, r"\s+", " ")))

    def level(i: Column) -> Column:
        return F.get("lines", i)["level"]

    starts = F.filter(F.sequence(F.lit(0), F.size("lines") - 1), lambda i: (i == 0) | (level(i) != level(i - 1)))
    cut = F.transform("starts", lambda i, k: F.slice("lines", i + 1, F.coalesce(F.get("starts", k + 1), F.size("lines")) - i))
    contents = F.transform("passage", lambda line: line["content"])
    texts = F.array_union(F.array(plain(F.array_join("contents", " "))), F.transform("contents", plain))
    return (parsed.withColumn("starts", starts).select("message_id", "scope", "sent", F.explode(cut).alias("passage"))
            .select("message_id", "scope", "sent", F.get("passage", F.lit(0))["level"].alias("level"), contents.alias("contents"))
            .select("message_id", "scope", "sent", "level", F.explode(texts).alias("text")).filter("text != ''")
            .select("message_id", "scope", "sent", "level", (F.col("level") == 0).alias("written"),
                    F.xxhash64("text").alias("hash"), F.length("text").alias("size")))


def with_writers(found: DataFrame) -> DataFrame:
    """Quoted passages with ``writer``, the latest earlier message of their scope that wrote the same.

    Passages are sorted into slices of similar size, so one that everybody writes spans several
    tasks; each slice begins with the last passage written in the slices before it.
    """
    place = F.struct("scope", "hash", "sent", "message_id")
    slices = stored(found.filter("scope is not null").repartitionByRange(*ORDER)
                    .select("*", F.spark_partition_id().alias("slice"), F.when(F.col("written"), place).alias("own")), "passages")
    # One row for each slice.
    before = slices.groupBy("slice").agg(F.max("own").alias("own")).select(
        "slice", F.max("own").over(Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    earlier = F.last("own", ignorenulls=True).over(Window.partitionBy("slice").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, -1))
    return (slices.withColumn("writer", earlier).filter("not written").join(F.broadcast(before), "slice")
            .withColumn("writer", F.coalesce("writer", "carried"))
            .filter("writer.scope = scope and writer.hash = hash"))


def parents(found: DataFrame) -> DataFrame:
    """The message that each message replies to: the writer of its longest passage at the nearest level."""
    best = F.max(F.struct(-F.col("level"), "size", "writer.sent", "writer.message_id"))
    return with_writers(found).groupBy("message_id").agg(best.getField("message_id").alias("parent_id"))


def roots(replies: DataFrame) -> DataFrame:
    """First message and number of steps to it, for every (message_id, parent_id).

    Each round doubles the distance that a message looks back, so long threads take few rounds.
    A message that has found its first one takes no part in later rounds.
    """
    moving = stored(replies.select("message_id", F.coalesce("parent_id", "message_id").alias("up"),
                                   F.col("parent_id").isNotNull().cast("long").alias("depth")), "replies")
    settled, moving = moving.filter("depth = 0"), moving.filter("depth > 0")
    while not moving.isEmpty():
        known = settled.union(moving).select(F.col("message_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        moved = stored(moving.join(known, "up").select("message_id", F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth"), "more"), "replies")
        settled, moving = settled.union(moved.filter("more = 0").drop("more")), moved.filter("more > 0").drop("more")
    return settled


def conversations(messages: DataFrame) -> DataFrame:
    """Every message (message_id, scope, sent, text) in its conversation, without quotes.

    ``conversation_id`` is the first message, ``parent_id`` the one replied to and ``depth``
    the steps between; order by conversation, depth and time to read replies after what they
    answer. The author's own lines stay as written, blank ones and indentation included. Quotes
    are looked for among earlier messages of the same scope; a message whose quotes match none,
    or that is empty or null, begins a conversation. Repeated rows count once. Rows without an
    id are left out, as nothing can refer to them.
    """
    messages = messages.select("message_id", "scope", "sent", "text").filter("message_id is not null").dropDuplicates(["message_id"])
    parsed = stored(messages.select("message_id", "scope", "sent", quote_lines(F.col("text")).alias("lines")), "messages")
    found = stored(parsed.select("message_id").join(parents(passages(parsed)), "message_id", "left"), "parents")
    own = F.array_join(F.transform(F.filter("lines", lambda x: x["level"] == 0), lambda x: x["content"]), "\n")
    return (parsed.join(found, "message_id").join(roots(found), "message_id")
            .select(F.col("up").alias("conversation_id"), "message_id", "parent_id", "depth", "scope", "sent", own.alias("text")))
