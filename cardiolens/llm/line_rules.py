"""Line-first cleaning: drop bad lines, then reject documents that lose too much text.

Everything is built from Spark SQL functions. Each document is judged within its own row,
so nothing is shuffled and no source or group can become a hot spot.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolens.llm.storage import documents

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

#: Three separators make a line a menu, a table row or a breadcrumb trail.
SEPARATOR = r"|\x{00BB}\x{203A}\x{2022}\x{00B7}>"
NAVIGATION = rf"[{SEPARATOR}][^{SEPARATOR}]*[{SEPARATOR}][^{SEPARATOR}]*[{SEPARATOR}]"
#: Prose does not hold runs of marks such as "!!" or "***" this often.
MARK_RUN = r"[!?#*$%&@~^=_+<>|]{2}"
CHARS_PER_MARK_RUN = 40
#: Prose of this length has at least one of the marks that end or part sentences.
SENTENCE_MARK = r"[.!?,;:\x{2026}\x{3002}\x{FF0C}\x{061F}\x{0964}]"
MAX_CHARS_WITHOUT_MARK = 200
#: Phrases of notices around a text, in lower case, in lines up to this length.
BOILERPLATE = ("all rights reserved", "licensed under", "copyright", "\u00a9", "cookie", "privacy policy", "terms of use",
               "terms of service", "javascript", "subscribe", "sign up", "log in", "click here", "read more", "powered by")
MAX_BOILERPLATE_CHARS = 160
MAX_LOST_SHARE = 0.3
#: Low bits that hold a window's position beside its hash.
POSITION_BITS = 26


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, also where ``body`` loops over it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    inner = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, SPACES))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, v: total + v)


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs twice or more.

    A first sort of numbers, part hash and part position, leaves few windows as possible
    repeats; only those are compared by their whole hash.
    """

    def window(i: Column) -> Column:
        return F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))

    def beside_equal(items: Column, key: Callable[[Column], Column]) -> Column:
        return F.filter(items, lambda x, i: (key(F.get(items, i + 1)) == key(x)) | (key(F.get(items, i - 1)) == key(x)))

    def covered(at: Column) -> Column:
        # Each window adds the words that the next one does not cover.
        return _total(F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3)))))

    def exact(possible: Column) -> Column:
        whole = F.transform(possible, lambda x: let(
            x.bitwiseAND((1 << POSITION_BITS) - 1).cast("int"), lambda i: F.struct(window(i).alias("h"), i.alias("i"))))
        return let(F.sort_array(whole), lambda w: let(
            F.sort_array(F.transform(beside_equal(w, lambda x: x["h"]), lambda x: x["i"])), covered))

    packed = F.transform(F.sequence(F.lit(0), F.size(words) - 3),
                         lambda i: F.shiftleft(window(i), POSITION_BITS).bitwiseOR(i.cast("long")))
    return F.when(F.size(words) < 3, F.lit(0).cast("long")).otherwise(
        let(F.sort_array(packed), lambda x: let(beside_equal(x, lambda v: F.shiftright(v, POSITION_BITS)), exact)))


def line_fault(line: Column) -> Column:
    """The rule that a line breaks, or null."""
    lower = F.lower(line)
    notice = F.lit(False)
    for phrase in BOILERPLATE:
        notice = notice | lower.contains(phrase)
    return (F.when(line.rlike(NAVIGATION), "navigation")
            .when(F.regexp_count(line, F.lit(MARK_RUN)) * CHARS_PER_MARK_RUN > F.length(line), "punctuation")
            .when((F.length(line) > MAX_CHARS_WITHOUT_MARK) & ~line.rlike(SENTENCE_MARK), "punctuation")
            .when((F.length(line) <= MAX_BOILERPLATE_CHARS) & notice, "boilerplate"))


def clean_documents(docs: DataFrame) -> DataFrame:
    """Text statistics, the text without bad lines, and whether the document is kept.

    A null text counts as empty: it has no words and is rejected. ``kept`` is false if the
    text is short or repeats itself (``base_failed``), or if the lines that break a rule
    hold more than 30 % of its characters.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    statistics = let(words_of(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"), F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        repeated_words(words).alias("n_repeat_words")))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    judged = let(F.transform(lines, lambda line: F.struct(line.alias("line"), line_fault(line).alias("fault"))),
                 lambda all_lines: F.struct(
        (F.size(all_lines) - F.size(F.array_distinct(F.transform(all_lines, lambda x: F.xxhash64(x["line"]))))).cast("long").alias("n_dup_lines"),
        F.array_join(F.transform(F.filter(all_lines, lambda x: x["fault"].isNull()), lambda x: x["line"]), "\n").alias("clean_text"),
        _total(F.transform(F.filter(all_lines, lambda x: x["fault"].isNotNull()), lambda x: F.length(x["line"]))).alias("lost"),
        _total(F.transform(all_lines, lambda x: F.length(x["line"]))).alias("chars")))
    base_failed = (F.col("w.n_words") < 50) | (100 * F.col("w.n_repeat_words") > 50 * F.col("w.n_words"))
    return (docs.select("doc_id", text.alias("text"), statistics.alias("w"), judged.alias("l"))
            .select("doc_id", "w.n_words",
                    "w.word_chars", F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
                    "l.n_dup_lines", "w.n_repeat_words", base_failed.alias("base_failed"),
                    (~base_failed & (F.col("l.lost") <= MAX_LOST_SHARE * F.col("l.chars"))).alias("kept"),
                    F.col("l.lost").alias("lost_chars"), "l.clean_text"))


def line_cleaning_report(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of every document."""
    return clean_documents(documents(spark, folder)).drop("clean_text")
