"""Judge URLs by allow and block rules, and all others by trees on lexical features.

Runs on Spark SQL functions and MLlib only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolens.llm.storage import stored
from cardiolens.sources.tables import read_table

#: Host, path and verdict of each rule.
RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block"))
#: At most about this many labelled URLs train the trees.
MAX_TRAINING_URLS = 20_000
FEATURES = ("url_length", "host_length", "depth", "digit_ratio", "entropy", "n_parameters", "n_hyphens",
            "host_labels", "suffix_allowed")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_parts(pages: DataFrame) -> DataFrame:
    """Add host and path. A null URL, or one without ``://``, has neither: both are empty."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce("url", F.lit(""))
    return pages.withColumns({"host": F.translate(F.regexp_extract(url, pattern, 1), UPPER, LOWER),
                              "path": F.regexp_extract(url, pattern, 2)})


def longest_rule(rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits a host, or its subdomain, and the start of the path; and its verdict."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for host, path, said in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        rule, verdict = F.when(fits, host + path).otherwise(rule), F.when(fits, said).otherwise(verdict)
    return rule, verdict


def with_features(pages: DataFrame) -> DataFrame:
    """Add the lexical features of each URL and its suffix, the last two labels of the host."""
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    seen = F.transform(F.array_distinct(F.split(url, "")), lambda c: F.length(url) - F.length(F.replace(url, c, F.lit(""))))
    spread = F.aggregate(F.filter(seen, lambda n: n > 0), F.lit(0.0), lambda total, n: total + n * F.log2(n))
    return pages.withColumns({
        "url_length": F.length(url).cast("double"), "host_length": F.length("host").cast("double"),
        "depth": F.regexp_count("path", F.lit("/[^/]")).cast("double"),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / size,
        "entropy": F.log2(size) - spread / size,
        "n_parameters": F.regexp_count(url, F.lit("[?&][^?&=#]+=")).cast("double"),
        "n_hyphens": F.regexp_count("host", F.lit("-")).cast("double"),
        "host_labels": F.size(F.split("host", "[.]")).cast("double"),
        "suffix": F.substring_index("host", ".", -2)})


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Rule and verdict of every page (page_id, url).

    URLs that a rule fits carry its verdict, and are the labelled URLs that train the trees
    for the rest. Where only one verdict occurs among them there is nothing to learn: the
    rest gets that verdict, or "allow" where no URL is labelled.
    """
    rule, said = longest_rule(rules)
    judged = with_features(with_parts(pages.select("page_id", "url")).withColumns({"rule": rule, "said": said}))
    labelled = judged.filter(F.col("said").isNotNull())
    counts = labelled.groupBy("suffix").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("said") == "allow").alias("allowed"))
    counts = stored(counts, "url-suffixes")
    n, allowed = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("allowed"), F.lit(0))).first()
    if allowed in (0, n):
        return judged.select("page_id", "host", "path", "rule",
                             F.coalesce("said", F.lit("block" if n and not allowed else "allow")).alias("verdict"))
    rates = counts.select("suffix", ((F.col("allowed") + 1) / (F.col("n") + 2)).alias("rate"))
    judged = judged.join(rates, "suffix", "left").withColumn("suffix_allowed", F.coalesce("rate", F.lit(allowed / n)))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(judged)
    share = min(1.0, MAX_TRAINING_URLS / n)
    sample = stored(vectors.filter(F.col("said").isNotNull() & (F.pmod(F.xxhash64("url", "page_id"), F.lit(1 << 20)) < share * (1 << 20)))
                    .select("features", (F.col("said") == "allow").cast("double").alias("label")), "url-training")
    model = GBTClassifier(maxIter=10, maxDepth=4, seed=7).fit(sample)
    return model.transform(vectors).select(
        "page_id", "host", "path", "rule",
        F.coalesce("said", F.when(vector_to_array("probability")[1] >= 0.5, "allow").otherwise("block")).alias("verdict"),
        vector_to_array("probability")[1].alias("allow_probability"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge_urls(read_table(spark, folder, "pages"))
