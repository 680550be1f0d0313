"""Estimates of missing measurements from what else an exam holds."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolens.functions.codes import as_number
from cardiolens.operators.features import assemble, index_categories, one_hot
from cardiolens.plans.cohort import CODE_COLUMNS, KEY, MEASURE_COLUMNS, VERSION, exams, latest_versions
from cardiolens.session import folder_tag, run_dir
from cardiolens.sources.tables import read_back, write_snapshot

#: Measurements in which 0 means that nothing was measured.
ZERO_IS_MISSING = ("age", "trestbps", "chol")
#: Relations count as if this many more exams had shown none, so few exams don't give wild estimates.
PRIOR_EXAMS = 1000


def known_values(column: str) -> F.Column:
    """The measurement, null where it is missing."""
    value = F.col(column)
    known = ~F.isnan(value)
    return F.when(known & (value != 0) if column in ZERO_IS_MISSING else known, value).alias(column)


def estimate_missing(rows: DataFrame) -> DataFrame:
    """An estimate for each missing measurement of exams (record_id, measurements, codes as text).

    One linear regression for each measurement, on the others and on all codes; what is missing
    among those counts as the mean and as a category of its own. Estimates stay between the lowest
    and highest known value, and are null only for a measurement that no exam has.
    """
    summaries = (("n", F.count), ("mean", F.avg), ("low", F.min), ("high", F.max), ("spread", F.stddev_pop))
    ranges = rows.agg(*[f(c).alias(f"{name}_{c}") for c in MEASURE_COLUMNS for name, f in summaries]).first()
    filled = rows.withColumns({f"{c}_filled": F.coalesce(F.col(c), F.lit(ranges[f"mean_{c}"] or 0.0)) for c in MEASURE_COLUMNS}
                              | {f"{c}_missing": F.col(c).isNull().cast("double") for c in MEASURE_COLUMNS})
    index, slots = [f"{c}_index" for c in CODE_COLUMNS], [f"{c}_slots" for c in CODE_COLUMNS]
    codes = Pipeline(stages=[index_categories(CODE_COLUMNS, index), one_hot(index, slots)]).fit(filled)
    found = []
    for column in MEASURE_COLUMNS:
        missing, estimate = filled.filter(F.col(column).isNull()), F.lit(None).cast("double")
        if ranges[f"n_{column}"]:
            others = assemble([f"{c}_{kind}" for c in MEASURE_COLUMNS if c != column for kind in ("filled", "missing")] + slots, "features")
            # The regression divides its penalty by the label's deviation.
            penalty = PRIOR_EXAMS / ranges[f"n_{column}"] * ranges[f"spread_{column}"]
            regression = LinearRegression(labelCol=column, predictionCol="estimate", regParam=penalty, solver="normal")
            fitted = regression.fit(others.transform(codes.transform(filled.filter(F.col(column).isNotNull()))))
            missing = fitted.transform(others.transform(codes.transform(missing)))
            estimate = F.least(F.greatest("estimate", F.lit(ranges[f"low_{column}"])), F.lit(ranges[f"high_{column}"]))
        found.append(missing.select(KEY, F.lit(column).alias("column_name"), estimate.alias("estimate")))
    return reduce(DataFrame.unionByName, found)


def missing_measurement_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimates for every missing measurement of the current exams, so that incomplete exams can train models.

    Diagnoses are not used, so a model trained on the completed exams learns nothing from them in advance.
    """
    rows = latest_versions(exams(spark, folder).select(KEY, VERSION, *MEASURE_COLUMNS, *CODE_COLUMNS)).select(
        KEY, *[known_values(c) for c in MEASURE_COLUMNS], *[F.coalesce(as_number(c).cast("string"), F.lit("none")).alias(c) for c in CODE_COLUMNS])
    path = run_dir(spark, "tables", f"measurements_{folder_tag(folder)}_{uuid.uuid4().hex[:8]}")
    return estimate_missing(read_back(rows, write_snapshot(rows, path)))
