"""Train MLlib models on pre-aggregated examples.

With coarse features, any number of examples reduces to a bounded set of distinct feature vectors (cells). Counting
them is a single lossless pass, and the iterative fit then runs over only the weighted cells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackledger.sources.scratch import cached


def with_features(df: DataFrame, feature_exprs: Sequence[str]) -> DataFrame:
    """Evaluate SQL ``feature_exprs`` into a ``cell`` array and a ``features`` vector, filling nulls with 0."""
    feature_array = F.array(
        *(F.expr(f"coalesce(double({expr}), 0)") for expr in feature_exprs)
    )
    return df.withColumn("cell", feature_array).withColumn(
        "features", array_to_vector(F.col("cell"))
    )


def fit(estimator: Estimator, cells: DataFrame) -> Model | None:
    """Fit ``estimator`` to weighted cells, or return None if the input is empty.

    The cells are sorted first, so the model is deterministic regardless of input partitioning.
    """
    sorted_df = cells.repartition(1).sortWithinPartitions(*cells.columns)
    with cached(
        sorted_df.withColumn("features", array_to_vector(F.col("cell")))
    ) as training_df:
        return (
            None
            if training_df.isEmpty()
            else estimator.setWeightCol("weight").fit(training_df)
        )


def linear_score(model: Model | None) -> Column:
    """Return a column expression for the intercept plus the coefficient-weighted ``cell``; 0 if ``model`` is None."""
    if model is None:
        return F.lit(0.0)
    terms = (
        F.col("cell")[index] * float(weight)
        for index, weight in enumerate(model.coefficients.toArray())
    )
    return sum(terms, F.lit(model.intercept))
