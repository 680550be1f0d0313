"""Feature preparation as MLlib stages: canonical codes, indexing, one-hot, scaling.

The stages form one ``Pipeline`` fitted on training rows only. Code canonicalisation is
itself a stage (a ``SQLTransformer``), so a saved model scores ``1``, ``1.0`` and `` 1``
alike and callers cannot skip it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.feature import (
    OneHotEncoder, SQLTransformer, StandardScaler, StringIndexer, VectorAssembler)
from pyspark.ml.functions import vector_to_array as _vector_to_array
from pyspark.sql import DataFrame

from cardiolens.functions.codes import canonical_code_sql


@dataclass(frozen=True)
class FeatureSpec:
    """Column roles of a model: categorical codes, numeric measures and the target."""

    categorical: tuple[str, ...] = ("cp", "thal", "slope")
    numeric: tuple[str, ...] = ("age", "trestbps", "chol", "thalach", "oldpeak")
    target: str = "target"
    label: str = "label"
    features: str = "features"

    def code_col(self, c: str) -> str:
        return f"{c}_code"

    def index_col(self, c: str) -> str:
        return f"{c}_index"

    def ohe_col(self, c: str) -> str:
        return f"{c}_ohe"


def canonical_codes(cols: Sequence[str], suffix: str = "_code") -> SQLTransformer:
    """A stage adding ``<c>_code``, the canonical text of each code column."""
    parts = ", ".join(f"{canonical_code_sql(c)} AS `{c}{suffix}`" for c in cols)
    return SQLTransformer(statement=f"SELECT *, {parts} FROM __THIS__")


def index_categories(inputs: Sequence[str], outputs: Sequence[str],
                     handle_invalid: str = "keep") -> StringIndexer:
    """Category to index by descending frequency, ties in text order.

    With ``keep``, unseen and NULL codes get the index equal to the number of codes seen.
    """
    return StringIndexer(inputCols=list(inputs), outputCols=list(outputs),
                         handleInvalid=handle_invalid, stringOrderType="frequencyDesc")


def one_hot(inputs: Sequence[str], outputs: Sequence[str], handle_invalid: str = "keep",
            drop_last: bool = True) -> OneHotEncoder:
    """Index to indicator vector.

    Following an indexer with ``keep``, the vector has one slot per code seen plus a
    last slot for unknown codes.
    """
    return OneHotEncoder(inputCols=list(inputs), outputCols=list(outputs),
                         handleInvalid=handle_invalid, dropLast=drop_last)


def assemble(inputs: Sequence[str], output: str, handle_invalid: str = "keep") -> VectorAssembler:
    """Concatenate scalars and vectors in order into one vector."""
    return VectorAssembler(inputCols=list(inputs), outputCol=output, handleInvalid=handle_invalid)


def standard_scale(input_col: str, output_col: str, with_mean: bool = True,
                   with_std: bool = True) -> StandardScaler:
    """Z-score with the sample deviation; a constant slot maps to 0."""
    return StandardScaler(inputCol=input_col, outputCol=output_col,
                          withMean=with_mean, withStd=with_std)


def feature_stages(spec: FeatureSpec = FeatureSpec()) -> list:
    """Canonical codes -> index -> one-hot, numeric -> scale, then the final vector.

    Slots: each categorical column's one-hot (codes seen + 1), in spec order, then the
    scaled numeric columns in spec order.
    """
    cats = list(spec.categorical)
    return [
        canonical_codes(cats),
        index_categories([spec.code_col(c) for c in cats], [spec.index_col(c) for c in cats]),
        one_hot([spec.index_col(c) for c in cats], [spec.ohe_col(c) for c in cats]),
        assemble(list(spec.numeric), "numeric_features"),
        standard_scale("numeric_features", "scaled_numeric_features"),
        assemble([spec.ohe_col(c) for c in cats] + ["scaled_numeric_features"], spec.features),
    ]


def feature_pipeline(spec: FeatureSpec = FeatureSpec()) -> Pipeline:
    return Pipeline(stages=feature_stages(spec))


def vector_to_array(df: DataFrame, col: str, output: str | None = None) -> DataFrame:
    """Replace (or add as ``output``) a vector column by a plain array of doubles."""
    return df.withColumn(output or col, _vector_to_array(df[col], "float64"))


def indexer_labels(fitted_pipeline, spec: FeatureSpec = FeatureSpec()) -> dict[str, list[str]]:
    """The fitted code order per categorical column (index 0 first)."""
    from pyspark.ml.feature import StringIndexerModel

    for stage in fitted_pipeline.stages:
        if isinstance(stage, StringIndexerModel):
            return {c: list(labels) for c, labels in zip(spec.categorical, stage.labelsArray)}
    raise ValueError("the pipeline has no fitted StringIndexer")


def slot_names(fitted_pipeline, spec: FeatureSpec = FeatureSpec()) -> list[tuple[int, str, str]]:
    """(slot, source column, name) for each slot of the final vector.

    One-hot slots are ``<column>=<code>`` and ``<column>=unknown``; numeric slots carry
    the column name. Names come from the fitted indexer, since scaling drops them from
    the vector metadata.
    """
    labels = indexer_labels(fitted_pipeline, spec)
    out = []
    for c in spec.categorical:
        for code in labels[c]:
            out.append((len(out), c, f"{c}={code}"))
        out.append((len(out), c, f"{c}=unknown"))
    for c in spec.numeric:
        out.append((len(out), c, c))
    return out
