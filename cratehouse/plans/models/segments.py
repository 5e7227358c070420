"""Segment buyers by recency, frequency and monetary value (RFM)."""

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from cratehouse import periods
from cratehouse.plans.analytics.buyers import buyer_activity
from cratehouse.session import run_in_parallel, job, materialize
from cratehouse.sources.store import open_tables

MEASURES = ("recency_days", "order_count", "gross_amount")
# A single k-means run can waste a cluster on a few outliers, so keep the best of several runs.
NUM_INITIALIZATIONS = 3


def _standardize_measures(buyers: DataFrame) -> list[Column]:
    """Log-transform each measure and scale it to zero mean and unit variance (0 if constant)."""
    log_cols = [log1p(name) for name in MEASURES]
    moments = buyers.agg(
        *(struct(avg(col), stddev_pop(col)) for col in log_cols)
    ).first()
    return [
        (col - mean) / stddev if stddev else lit(0.0)
        for col, (mean, stddev) in zip(log_cols, moments)
    ]


@job
def buyer_segments(
    spark: SparkSession,
    source: str,
    as_of: date | None = None,
    segments: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Cluster buyers by recency, frequency and spending using k-means.

    Segments are numbered in ascending order of spending. Centroids are fitted on bins of 0.1
    standard deviations, weighted by buyer count, so the cost per iteration is independent of the
    number of buyers. Each buyer is then assigned to a segment using their unbinned features.

    ``as_of`` defaults to today.
    """
    as_of = as_of or periods.today()
    activity = buyer_activity(open_tables(spark, source)["ord_hdr"], as_of)
    buyers = materialize(activity.select("usr_id", *MEASURES))
    features = _standardize_measures(buyers)
    feature_bin = array(*(F.round(feature, 1) for feature in features)).alias("cell")
    bin_counts = materialize(buyers.groupBy(feature_bin).count())
    if len(bin_counts.take(2)) < 2:
        return buyers.withColumn("segment", lit(1))

    training_data = bin_counts.withColumn("features", array_to_vector("cell"))
    estimators = (
        KMeans(k=segments, seed=seed + run_index, weightCol="count", tol=0.02)
        for run_index in range(NUM_INITIALIZATIONS)
    )
    models = run_in_parallel(
        spark, (partial(estimator.fit, training_data) for estimator in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    spending = [
        centroid[MEASURES.index("gross_amount")]
        for centroid in best_model.clusterCenters()
    ]
    clusters_by_spending = sorted(range(len(spending)), key=spending.__getitem__)
    segment = array_position(lit(clusters_by_spending), F.col("prediction")).cast("int")
    predictions = best_model.transform(
        buyers.withColumn("features", array_to_vector(array(*features)))
    )
    return predictions.select(*buyers.columns, segment.alias("segment"))
