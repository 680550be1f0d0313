"""From rows that share a hash bucket to pairs, and from linked pairs to groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiolens.llm.storage import stored

SLOT_SIZE = 8


def colliding_pairs(rows: DataFrame) -> DataFrame:
    """Pairs (a, b), a < b, of ids to compare first among distinct rows (key, id).

    Every id of a bucket is paired with the bucket's least id, and with all ids of its slot.
    A bucket has one slot for about every 8 ids, dealt by hash, so small buckets give all
    their pairs while the number of pairs never grows with the square of a bucket. Ids that
    share several buckets meet in other slots each time: a large group of similar ids is
    linked densely enough to stay whole. Other pairs of large buckets are left for ``apart_in_buckets``.
    """
    sizes = stored(rows.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("least")).filter("n > 1"), "buckets")
    slots = stored(rows.join(sizes, "key").select(
        "key", "id", "least", F.pmod(F.xxhash64("id", "key"), F.ceil(F.col("n") / SLOT_SIZE)).alias("slot")), "slots")
    a, b = slots.select("key", "slot", F.col("id").alias("a")), slots.select("key", "slot", F.col("id").alias("b"))
    within = a.join(b, ["key", "slot"]).filter("a < b").select("a", "b")
    return within.union(slots.filter("id > least").select("least", "id")).distinct()


def apart_in_buckets(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Ids, with their class, that share a bucket of several slots with an id of another class.

    Takes distinct rows (key, id) and the classes (id, root) found so far; other ids are their own class.
    """
    known = stored(rows.join(roots, "id", "left").select("key", "id", F.coalesce("root", "id").alias("class")), "known")
    mixed = (known.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("class").alias("low"), F.max("class").alias("high"))
             .filter((F.col("n") > SLOT_SIZE) & (F.col("low") < F.col("high"))).select("key"))
    return known.join(mixed, "key", "left_semi").select("id", "class").distinct()


def connected(edges: DataFrame) -> DataFrame:
    """The least id (``root``) that each id of the edges (a, b) is connected with.

    Alternates two steps until every id hangs on its root: all larger neighbours of an id
    move to its least neighbour, then all smaller ones do. Long chains halve each time, and
    no step gathers the neighbours of an id in one place.
    """
    edges = stored(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while True:
        ends = edges.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("a").alias("ids")).first()
        if ends["n"] == ends["ids"] and edges.join(edges.select(F.col("a").alias("b")), "b", "left_semi").isEmpty():
            return edges.select(F.col("a").alias("id"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        least = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "least")
        edges = stored(both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct(), "edges")
        least = stored(edges.groupBy("a").agg(F.min("b").alias("least")), "least")
        moved = edges.join(least, "a")
        edges = stored(moved.filter("b != least").select("b", "least").union(least).toDF("a", "b").distinct(), "edges")
