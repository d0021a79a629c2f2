"""Segment subscriptions by their usage distribution across workflow steps."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.operators.steps import filter_step_events
from meterloom.policy import STEPS
from meterloom.session import materialize
from meterloom.sources import datasets

# The k-means cost decreases with every iteration, so it converges without an iteration limit.
_MAX_ITERATIONS = 2**31 - 1


def segment_by_step_mix(
    events: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster subscriptions with k-means on each step's share of their step events.

    Subscriptions are weighted equally regardless of event volume. ``distance`` is the Euclidean distance from
    a subscription's feature vector to the centroid of its ``segment``.
    """
    shares = (
        (F.count_if(F.col("step") == step) / F.count("*")).alias(step) for step in STEPS
    )
    step_shares = materialize(
        filter_step_events(events)
        .groupBy("subscription_id")
        .agg(F.count("*").alias("event_count"), *shares)
    )
    if step_shares.isEmpty():
        assignments = step_shares.withColumn("segment", F.lit(0))
    else:
        vectors = VectorAssembler(
            inputCols=list(STEPS), outputCol="features"
        ).transform(step_shares)
        # Unlike the block solver, the row solver handles having fewer distinct vectors than clusters.
        k_means = KMeans(
            k=num_segments, seed=seed, maxIter=_MAX_ITERATIONS, tol=1e-5, solver="row"
        )
        assignments = (
            k_means.setPredictionCol("segment").fit(vectors).transform(vectors)
        )
    # Safe to broadcast: there is only one row per segment.
    centroids = F.broadcast(
        assignments.groupBy("segment").agg(
            *(F.avg(step).alias(f"mean_{step}") for step in STEPS)
        )
    )
    distance = F.sqrt(sum((F.col(step) - F.col(f"mean_{step}")) ** 2 for step in STEPS))
    return assignments.join(centroids, "segment").select(
        "subscription_id", "event_count", "segment", distance.alias("distance")
    )


def subscription_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster subscriptions into five segments by their mix of workflow steps, as a basis for price plans."""
    return segment_by_step_mix(datasets.metered_events(spark, data_dir))
