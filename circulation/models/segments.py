"""Segment borrowers by loan frequency, recency and late-return rate."""

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    count_if,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from circulation.functions.lending import days_between, returned_late, today
from circulation.policy import CLOSING_TIME
from circulation.sources.scratch import materialise_and_count
from circulation.sources.tables import load_tables


def segment_members(
    loans: DataFrame,
    members: DataFrame,
    as_of: datetime | None = None,
    segments: int = 5,
) -> DataFrame:
    """Return each borrower's loan metrics and `segment`, using k-means on standardised metrics."""
    idle_days = greatest(days_between(F.max("loan_date"), today(as_of)), lit(0))
    metrics, borrower_count = materialise_and_count(
        loans.groupBy("member_id")
        .agg(
            count("*").alias("loan_count"),
            idle_days.alias("idle_days"),
            (count_if(returned_late()) / count("*")).alias("late_share"),
        )
        .join(members.select("member_id"), "member_id")
    )
    if not borrower_count:
        return metrics.withColumn("segment", lit(0))
    features = [log1p("loan_count"), log1p("idle_days"), F.col("late_share")]
    stats = metrics.agg(*[array(avg(col), stddev_pop(col)) for col in features]).first()
    standardised = [
        (col - mean) / (stddev or 1) for col, (mean, stddev) in zip(features, stats)
    ]
    featurised = metrics.withColumn("features", array_to_vector(array(*standardised)))
    # The default block solver fails if there are fewer distinct points than clusters.
    k_means = KMeans(
        k=segments, predictionCol="segment", solver="row", maxIter=40, tol=0.01, seed=1
    )
    return k_means.fit(featurised).transform(featurised).drop("features")


def run_segment_members(
    spark: SparkSession, root: str, as_of: datetime = CLOSING_TIME, segments: int = 5
) -> DataFrame:
    """Cluster borrowers into segments with similar borrowing behaviour."""
    return segment_members(
        *load_tables(spark, root, "loans", "members"), as_of, segments
    )
