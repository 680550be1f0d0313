"""Landed CSV exam lines: classify, parse with the fixed 14-field schema, quarantine.

Each landed file arrives as one row per physical line. A line is cleaned (one trailing
carriage return and a leading byte-order mark dropped), then classified as blank, header
(first field ``age`` in any case), accepted data or rejected. All of it is column
expressions over the line text, so parsing stays inside whole-stage codegen and scales
with the number of lines; a re-landed file is reduced by its (file, line) key.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiolens.functions.codes import DECIMAL_PATTERN
from cardiolens.sources.tables import append_new_keys, delete_own, read_back

# The landed file layout: field name and whether it holds an integer code.
INTAKE_FIELDS = (
    ("age", False), ("sex", True), ("cp", True), ("trestbps", False), ("chol", False),
    ("fbs", True), ("restecg", True), ("thalach", False), ("exang", True),
    ("oldpeak", False), ("slope", True), ("ca", True), ("thal", True), ("num", True),
)

ACCEPTED_COLUMNS = ("file_name", "line_no", "age", "sex", "cp", "trestbps", "chol", "fbs",
                    "restecg", "thalach", "exang", "oldpeak", "slope", "ca", "thal", "target")

ACCEPTED_SCHEMA = ("file_name string, line_no int, "
                   + ", ".join(f"{'target' if name == 'num' else name} {'int' if integral else 'double'}"
                               for name, integral in INTAKE_FIELDS))

INT_MIN, INT_MAX = -2147483648, 2147483647


def _clean_lines(df: DataFrame) -> DataFrame:
    """Add ``text``: the line without one trailing carriage return and a leading BOM."""
    line = F.col("line")
    no_cr = df.select("*", F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1))
                      .otherwise(line).alias("_no_cr"))
    t = F.col("_no_cr")
    return no_cr.select("*", F.when(t.startswith("\ufeff"), t.substr(F.lit(2), F.length(t)))
                        .otherwise(t).alias("text")).drop("_no_cr")


def classify_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct (file_name, line_no), with ``kind``, ``reason`` and typed fields.

    ``copies`` counts how often the line was landed (2 for a file that landed twice).
    ``kind`` is ``blank``, ``header``, ``accepted`` or ``rejected``. ``reason`` explains a
    rejection: ``field_count`` (not exactly 14 comma fields), ``not_a_number`` or
    ``not_integral`` (an integer field with a fractional or out-of-range value).
    Missing fields (``?`` or empty) are NULL; values are kept as written. Fields are
    parsed as arrays with higher-order functions, so the plan stays small however many
    fields a line has.
    """
    n_fields = len(INTAKE_FIELDS)
    distinct = lines.groupBy("file_name", "line_no").agg(
        F.first("line").alias("line"), F.count(F.lit(1)).alias("copies"))
    cleaned = _clean_lines(distinct).drop("line")
    fields = cleaned.select(
        "*", F.transform(F.split(F.col("text"), ",", -1), lambda f: F.trim(f)).alias("_t"))
    values = fields.select(
        "*", F.transform("_t", lambda t: F.when(~t.isin("", "?"), t)).alias("_v"))
    numbers = values.select(
        "*", F.transform("_v", lambda v: F.when(v.rlike(DECIMAL_PATTERN), v.try_cast("double")))
        .alias("_x"))

    def present(col: str) -> F.Column:
        return F.size(F.filter(col, lambda x: x.isNotNull()))

    bad_number = present("_v") != present("_x")
    bad_integral = F.lit(False)
    for i, (name, integral) in enumerate(INTAKE_FIELDS):
        if integral:
            num = F.get(F.col("_x"), i)
            bad_integral = bad_integral | F.coalesce(
                (num != F.floor(num)) | (num < F.lit(INT_MIN)) | (num > F.lit(INT_MAX)), F.lit(False))

    flagged = numbers.select(
        "file_name", "line_no", "copies", "text", "_x",
        (F.trim(F.col("text")) == "").alias("_blank"),
        (F.lower(F.get(F.col("_t"), 0)) == "age").alias("_header"),
        (F.size("_t") != n_fields).alias("_wrong_count"),
        bad_number.alias("_bad_number"), bad_integral.alias("_bad_integral"))
    blank, header = F.col("_blank"), F.col("_header")
    wrong, bad_num, bad_int = F.col("_wrong_count"), F.col("_bad_number"), F.col("_bad_integral")
    kind = (F.when(blank, "blank").when(header, "header")
            .when(wrong | bad_num | bad_int, "rejected").otherwise("accepted"))
    reason = (F.when(blank | header, F.lit(None).cast("string"))
              .when(wrong, "field_count").when(bad_num, "not_a_number")
              .when(bad_int, "not_integral"))

    typed = []
    for i, (name, integral) in enumerate(INTAKE_FIELDS):
        out = "target" if name == "num" else name
        num = F.get(F.col("_x"), i)
        typed.append((num.cast("int") if integral else num).alias(out))
    return flagged.select("file_name", "line_no", "copies", F.col("text").alias("line"),
                          kind.alias("kind"), reason.alias("reason"), *typed)


def accepted_rows(classified: DataFrame) -> DataFrame:
    """Typed exam rows of accepted data lines."""
    return classified.filter(F.col("kind") == "accepted").select(*ACCEPTED_COLUMNS)


def rejected_rows(classified: DataFrame) -> DataFrame:
    """Rejected lines with their reason, for the quarantine table."""
    return classified.filter(F.col("kind") == "rejected").select(
        "file_name", "line_no", "reason", "line")


def file_summary(lines: DataFrame) -> DataFrame:
    """Per landed file: lines, header, blank, accepted and rejected counts, and re-landing."""
    classified = classify_lines(lines)
    per_kind = classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("kind") == "header").alias("header_lines"),
        F.count_if(F.col("kind") == "blank").alias("blank_lines"),
        F.count_if(F.col("kind") == "accepted").alias("accepted"),
        F.count_if(F.col("kind") == "rejected").alias("rejected"),
        (F.max("copies") > 1).alias("landed_twice"),
    )
    return per_kind


LINE_KEY = ["file_name", "line_no"]


def load_intake(lines: DataFrame, store_dir: str, quarantine_dir: str) -> None:
    """Parse landed lines and load them: accepted rows to the store, rejected to quarantine.

    The lines are parsed once into a staged table split by kind (a barrier that also
    keeps the optimizer from re-evaluating the parse inside the kind filters); both
    loads read from it. Each appends only keys not already present, so re-running a
    load, or landing a file twice, adds no copies.
    """
    spark = lines.sparkSession
    staging = f"{store_dir.rstrip('/')}_parsed/{uuid.uuid4().hex[:16]}"
    classified = classify_lines(lines)
    classified.write.partitionBy("kind").parquet(staging)
    parsed = read_back(classified, staging)
    append_new_keys(accepted_rows(parsed), store_dir, LINE_KEY, unique=True)
    append_new_keys(rejected_rows(parsed), quarantine_dir, LINE_KEY, unique=True)
    delete_own(spark, staging)
