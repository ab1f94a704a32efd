"""Fit a logistic regression and return it as a column expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.sources.scratch import materialized


def fit_logistic_regression(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit a binary classifier and return its predicted probability as a column expression.

    Features should be log-scaled. Examples that match after rounding to one decimal are aggregated
    into one weighted row, so the input is scanned once and the optimizer iterates on a small table.
    If either class is missing, return the smoothed base rate instead of fitting a model.
    """
    rounded_features = F.array(*(F.round(name, 1) for name in feature_cols)).alias(
        "features"
    )
    aggregated = examples.groupBy(
        rounded_features, F.col(label_col).cast("double").alias("label")
    ).count()
    with materialized(aggregated) as weighted_examples:
        label_counts = dict(weighted_examples.groupBy("label").sum("count").collect())
        if len(label_counts) < 2:
            return F.lit(
                (label_counts.get(1.0, 0) + 1) / (sum(label_counts.values()) + 2)
            )
        train_df = weighted_examples.withColumn("features", array_to_vector("features"))
        model = LogisticRegression(weightCol="count", regParam=1e-3, maxIter=25).fit(
            train_df
        )
    # Round the coefficients to remove noise caused by floating-point summation order.
    terms = (
        round(float(coef), 6) * F.col(name)
        for name, coef in zip(feature_cols, model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(round(model.intercept, 6)))))
