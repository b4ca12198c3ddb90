"""Segment members by programme usage with k-means clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, get, lit, log1p

from cohortmart.reports.engagement import USAGE_COUNT_COLUMNS
from cohortmart.sources.scratch import materialize, materialize_with_metrics

# K-means converges to a local optimum, so try several initializations and keep the best model.
INIT_MODES = ("k-means||", "random", "random")


def _model_sort_key(model: KMeansModel) -> tuple[int, float]:
    """Return a sort key that prefers more non-empty clusters, then lower training cost."""
    return (
        -sum(size > 0 for size in model.summary.clusterSizes),
        model.summary.trainingCost,
    )


def engagement_segments(engagement: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return `member_engagement` usage counts with a k-means `segment` (0 is the least active).

    Counts are scaled as ln(1 + count) so that a few outliers do not form their own segment.
    Many members have identical counts, so training uses distinct vectors weighted by frequency.
    """
    features = array_to_vector(array(*map(log1p, USAGE_COUNT_COLUMNS))).alias(
        "features"
    )
    usage = materialize(engagement.select("contact_id", *USAGE_COUNT_COLUMNS))
    training_df = usage.groupBy(*USAGE_COUNT_COLUMNS).count().select(features, "count")
    training_df, distinct_count = materialize_with_metrics(training_df, count("*"))
    if distinct_count < 2:
        return usage.withColumn("segment", lit(0))
    kmeans = KMeans(k=min(num_segments, distinct_count), weightCol="count", tol=0.01)
    models = [
        kmeans.setInitMode(mode).setSeed(seed).fit(training_df)
        for seed, mode in enumerate(INIT_MODES)
    ]
    model = min(models, key=_model_sort_key)
    activity_levels = [
        (centre.sum(), index) for index, centre in enumerate(model.clusterCenters())
    ]
    segment_ids = [sorted(activity_levels).index(level) for level in activity_levels]
    return model.transform(usage.select("*", features)).select(
        *usage.columns, get(lit(segment_ids), "prediction").alias("segment")
    )
