"""Risk factors, calibrated risks, explanations and estimates against plain calculations."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardiolens.operators import models as mdl
from cardiolens.plans import estimates, modelling
from cardiolens.plans.cohort import CODE_COLUMNS, KEY, MEASURE_COLUMNS


def test_hidden_measurements_are_estimated_better_than_by_the_mean(spark, small_dir):
    rows = modelling.model_cohort(spark, small_dir).select(KEY, *MEASURE_COLUMNS, *CODE_COLUMNS)
    hidden = rows.select(KEY, *CODE_COLUMNS, *[
        F.when(F.pmod(F.xxhash64(KEY, F.lit(c)), F.lit(5)) > 0, F.col(c)).alias(c) for c in MEASURE_COLUMNS])
    true = rows.toPandas().set_index(KEY)
    known = hidden.toPandas().set_index(KEY)
    found = estimates.estimate_missing(hidden).toPandas()
    errors = []
    for column, own in found.groupby("column_name"):
        value = true.loc[own[KEY], column].to_numpy()
        assert own["estimate"].between(known[column].min(), known[column].max()).all()
        errors.append(np.mean((own["estimate"] - value) ** 2) / np.mean((known[column].mean() - value) ** 2))
    assert len(found) == known[list(MEASURE_COLUMNS)].isna().sum().sum() and len(errors) == 5 and np.mean(errors) < 1


def test_every_missing_measurement_has_an_estimate(spark, odd_dir):
    found = estimates.missing_measurement_estimates(spark, odd_dir).toPandas()
    assert len(found) and found["estimate"].notna().all() and not found.duplicated([KEY, "column_name"]).any()


def by_distance(points, ids, query, k):
    distance = np.sqrt(((points - query)**2).sum(axis=1))
    order = np.lexsort((ids, distance))[:k]
    return list(zip(ids[order].tolist(), distance[order].round(9).tolist()))
