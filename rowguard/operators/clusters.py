"""Cluster principals that are connected through identical policies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowguard.functions.hashing import row_digest
from rowguard.operators.joins import lookup_join
from rowguard.schemas import TABLE_KEY
from rowguard.session import materialize_with_total


def access_clusters(catalog: DataFrame) -> DataFrame:
    """Return each principal's cluster ID (the cluster's minimum member) and cluster size.

    Two principals are connected if they have the same filter text on the same table. Each is linked only to the
    minimum principal with that filter, so the edge count is linear in the number of principals rather than quadratic.
    """
    grants = catalog.select(
        "usuario", row_digest(*TABLE_KEY, "condiciones").alias("policy")
    )
    min_principals = grants.groupBy("policy").agg(F.min("usuario").alias("low"))
    edges = (
        lookup_join(grants, min_principals, ["policy"])
        .select(F.col("usuario").alias("high"), "low")
        .filter("high > low")
    )
    components = connected_components(edges).toDF("usuario", "cluster_id")
    cluster_sizes = components.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    members = catalog.select("usuario").distinct().join(components, "usuario", "left")
    labelled = members.withColumn("cluster_id", F.coalesce("cluster_id", "usuario"))
    with_sizes = lookup_join(labelled, cluster_sizes, ["cluster_id"], "left").fillna(
        1, ["cluster_size"]
    )
    return with_sizes.select("usuario", "cluster_id", "cluster_size")


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite edges (`high > low`) until each node points directly to the minimum node of its component.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The number of edges never grows, and even a long chain takes only logarithmically many steps.
    """
    while True:
        edges, n_moved = materialize_with_total(
            _small_star(_large_star(edges)), F.col("moved").cast("int")
        )
        if not n_moved:
            return edges.select("high", "low")


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    return lookup_join(edges, _min_neighbours(edges, "low"), ["low"], "left").select(
        "high",
        F.coalesce("least", "low").alias("low"),
        F.col("least").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    should_move = F.col("low") != F.col("least")
    return (
        lookup_join(edges, _min_neighbours(edges, "high"), ["high"])
        .select(
            F.when(should_move, F.col("low")).otherwise(F.col("high")).alias("high"),
            F.col("least").alias("low"),
            (should_move | F.col("moved")).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(F.bool_or("moved").alias("moved"))
    )
