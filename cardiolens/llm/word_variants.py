"""Spelling variants: pairs of words that one inserted, deleted or replaced letter apart.

The longer word of a pair, cut into two chunks, keeps one of them whole whatever the edit. The
other word offers what it has at the same place, or one letter earlier. Words that agree in such
a chunk are compared. Where many words share a chunk, they are cut into single letters instead, so
that only words that agree in all other letters meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolens.llm.storage import documents, stored

#: Longest runs of ASCII letters and of the letters from A with grave to y with diaeresis.
RUN = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_LETTERS = 5
MIN_COUNT = 3
#: A form must be at least this many times as frequent as the variant.
RATIO = 2
DAMAGE_EVERY = 97
CROWDED = 256


def letter_runs(docs: DataFrame, damage_every: int | None = None) -> DataFrame:
    """Every run of letters (word) of the texts (doc_id, text), A-Z in lower case.

    ``damage_every`` plants known misspellings: about one in so many pairs of document and run,
    picked by hash, loses one letter.
    """
    runs = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc_id"),
                       F.explode(F.regexp_extract_all("text", F.lit(RUN), F.lit(0))).alias("run"))
    runs = runs.select("doc_id", F.translate("run", UPPER, LOWER).alias("word"))
    if damage_every is None:
        return runs.select("word")
    runs = runs.withColumn("h", F.crc32(F.concat("doc_id", F.lit(":"), "word")))
    damaged = F.expr("concat(left(word, cast(h % length(word) as int)), substr(word, cast(h % length(word) as int) + 2))")
    return runs.select(F.when(F.col("h") % damage_every == 0, damaged).otherwise(F.col("word")).alias("word"))


def frequent_words(runs: DataFrame, letters: int = MIN_LETTERS, count: int = MIN_COUNT) -> DataFrame:
    """Words of enough letters and occurrences, with their number n."""
    return (runs.filter(F.char_length("word") >= letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") >= count))


def _keys(words: DataFrame, pieces: F.Column, crowded: DataFrame | None = None) -> DataFrame:
    """What is left of each word without each of its pieces, under the length of the longer word.

    ``own`` marks a word as the longer one, or as one of two equally long ones. A shorter word
    offers itself for words with one more letter: there the piece has a letter less.
    """
    sides = []
    for shorter in (0, 1):
        size = F.char_length("word") + shorter
        part = F.explode(F.sequence(F.lit(0), pieces(size) - 1)).alias("piece")
        sides.append(words.select("word", size.alias("size"), F.lit(shorter == 0).alias("own"), part).withColumn("pieces", pieces(F.col("size"))))
    both = sides[0].union(sides[1])
    begin = "cast(floor(piece * size / pieces) as int)"
    end = f"cast(floor((piece + 1) * size / pieces) as int) - if(own, 0, 1)"
    return both.select("word", "size", "piece", "own", F.expr(f"left(word, {begin})").alias("head"), F.expr(f"substr(word, {end} + 1)").alias("tail"))


KEY = ["size", "piece", "head", "tail"]


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (a, b), each in both orders, of the distinct words that are exactly one edit apart."""
    halves = stored(_keys(words, lambda size: F.lit(2)), "word-halves")
    sizes = stored(halves.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"), F.count_if("own").alias("own_n"))
                   .filter("n > 1 and own_n > 0").select(*KEY, (F.col("n") > CROWDED).alias("crowded")), "chunk-sizes")
    shared = stored(halves.join(sizes, KEY), "shared-chunks")
    many = shared.filter("crowded").select("word").distinct()
    letters = _keys(many, lambda size: size)
    pairs = [_compared(rows) for rows in (shared.filter("not crowded"), letters)]
    pairs = stored(pairs[0].union(pairs[1]).distinct(), "near-words")
    return pairs.union(pairs.select("b", "a"))


def _compared(rows: DataFrame) -> DataFrame:
    a, b = rows.filter("own").alias("a"), rows.alias("b")
    same = " and ".join(f"a.{k} = b.{k}" for k in KEY)
    return (a.join(b, F.expr(f"{same} and (not b.own or a.word < b.word)")).filter("levenshtein(a.word, b.word, 1) = 1")
            .select(F.col("a.word").alias("a"), F.col("b.word").alias("b")))


def variant_groups(words: DataFrame) -> DataFrame:
    """Each word (word, n) with the number of words one edit away, its form and its root.

    The form is the near word of largest n (ties: the least in code point order) if it occurs at
    least twice as often, else null. The root is the last word reached over forms, the word itself
    if it has none. As n at least doubles on the way, there are no circles.
    """
    words = stored(words, "words")
    near = near_words(words.select("word")).join(words.select(F.col("word").alias("b"), F.col("n").alias("form_n")), "b")
    top = near.groupBy(F.col("a").alias("word")).agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("low"), "b")).alias("top"))
    found = stored(words.join(top, "word", "left").withColumn("is_form", F.coalesce(-F.col("top.low") >= RATIO * F.col("n"), F.lit(False)))
                   .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                           F.when(F.col("is_form"), F.col("top.b")).alias("form"), F.when(F.col("is_form"), -F.col("top.low")).alias("form_n")), "forms")
    links = found.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = stored(links.join(links.select(F.col("word").alias("root"), F.col("root").alias("next")), "root", "left")
                         .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        links = further.select("word", "root")
        if further.filter("moved").isEmpty():
            break
    return found.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def corpus_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the documents' words, with planted misspellings."""
    return variant_groups(frequent_words(letter_runs(documents(spark, folder), DAMAGE_EVERY)))
