"""Logistic regression shared by all binary classifiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cohortmart.functions.numbers import sum_if, sum_or_zero
from cohortmart.sources.scratch import materialize

# Feature hashing keeps the model size fixed regardless of feature cardinality.
HASHED_FEATURES = 256
# The L2 penalty acts as a Gaussian prior, so its effect shrinks as the training set grows.
PRIOR_PRECISION = 4.0


def predict_probability(
    scoring_df: DataFrame,
    train_df: DataFrame,
    label_col: str,
    feature_cols: Sequence[str],
) -> DataFrame:
    """Fit on `train_df` only, and add to `scoring_df` the `probability` that `label_col` is 1.

    String and boolean features are categorical, and null features are ignored. Duplicate training
    rows are aggregated into one weighted row, so each iteration of the fit scans far less data.
    If either class is missing from the training data, every row gets the smoothed base rate.
    """
    train_df = materialize(train_df.groupBy(label_col, *feature_cols).count())
    count_exprs = sum_or_zero("count"), sum_if(col(label_col) == 1, "count")
    total, positives = train_df.agg(*count_exprs).first()
    if positives in (0, total):
        return scoring_df.withColumn("probability", lit((positives + 1) / (total + 2)))
    hasher = FeatureHasher(
        inputCols=[*feature_cols], outputCol="features", numFeatures=HASHED_FEATURES
    )
    regression = GeneralizedLinearRegression(
        family="binomial",
        labelCol=label_col,
        weightCol="count",
        predictionCol="probability",
        regParam=PRIOR_PRECISION / (positives * (1 - positives / total)),
        tol=1e-3,
    )
    model = regression.fit(hasher.transform(train_df))
    return model.transform(hasher.transform(scoring_df)).drop("features")
