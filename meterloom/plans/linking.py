"""Group subscriptions into connected components based on shared users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.operators.components import find_connected_components
from meterloom.operators.joins import salted_join
from meterloom.operators.skew import detect_skew
from meterloom.session import materialize
from meterloom.sources import datasets


def link_subscriptions_by_user(events: DataFrame) -> DataFrame:
    """Return each subscription with the minimum id and size of its connected component in the shared-user graph.

    Empty subscription ids and missing user names create no edges. A user's subscriptions are linked to the one
    with the minimum id rather than pairwise, so even a service account adds at most one edge per subscription.
    """
    valid_events = events.filter(F.col("subscription_id") != "")
    memberships = materialize(
        valid_events.select(
            F.col("subscription_id").alias("node"), "user_name"
        ).distinct()
    )
    user_nodes = memberships.filter(F.col("user_name") != "")
    min_node_by_user = user_nodes.groupBy("user_name").agg(
        F.min("node").alias("parent")
    )
    edges = salted_join(
        user_nodes, min_node_by_user, detect_skew(user_nodes, ["user_name"])
    ).filter(F.col("parent") < F.col("node"))
    components = find_connected_components(
        edges.select("node", "parent")
    ).withColumnRenamed("parent", "group_id")
    linked_counts = components.groupBy("group_id").agg(F.count("*").alias("linked"))
    members = memberships.select("node").distinct().join(components, "node", "left")
    members = members.select(
        F.col("node").alias("subscription_id"),
        F.coalesce("group_id", "node").alias("group_id"),
    )
    return salted_join(
        members, linked_counts, detect_skew(components, ["group_id"]), "left"
    ).select(
        "subscription_id", "group_id", (F.zeroifnull("linked") + 1).alias("group_size")
    )


def linked_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group subscriptions that share users, directly or transitively, as candidates for consolidated billing."""
    return link_subscriptions_by_user(datasets.metered_events(spark, data_dir))
