"""Distributed connected components using iterative graph contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, least, struct

from swipewatch.llm.lanes import salt_bucket, collect_salt_buckets, explode_salt_buckets
from swipewatch.operators.skew import look_up
from swipewatch.sources.storage import checkpoint_reliably, scratch_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each endpoint of ``edges`` (``node``, ``other``) with its component's smallest node.

    Returns ``node`` and ``leader``. Each iteration merges every node into the minimum of itself and
    its neighbours, keeping only edges between different leaders. If node order is independent of
    the edges, as it is for hashes, the graph shrinks geometrically.
    """
    node, other = col("node"), col("other")
    both_directions = array(
        struct(node, other), struct(other.alias("node"), node.alias("other"))
    )
    edges = edges.select(inline(both_directions))
    leader_maps = []
    with scratch_folder(edges.sparkSession, "links") as scratch_dir:
        while True:
            # Unlike a checkpoint, a Parquet round trip resets the size estimates that joins inflate.
            edges.write.parquet(path := f"{scratch_dir}/{len(leader_maps)}")
            edges = edges.sparkSession.read.schema(edges.schema).parquet(path)
            if leader_maps and edges.isEmpty():
                break
            salted_edges = edges.select(node, other, salt_bucket(other))
            leader = least(node, F.min(other)).alias("leader")
            leader_map = checkpoint_reliably(
                salted_edges.groupBy(node).agg(leader, collect_salt_buckets())
            )
            leader_maps.append(leader_map.drop("lanes"))
            edges = _contract_edges(salted_edges, explode_salt_buckets(leader_map))

    components = leader_maps.pop()
    for leader_map in reversed(leader_maps):
        final_leaders = components.toDF("leader", "final")
        joined = look_up(leader_map, final_leaders, ["leader"])
        components = joined.select(node, coalesce("final", "leader").alias("leader"))
    return components


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace both endpoints with their leaders, dropping self-loops and duplicate edges."""
    node = col("node")
    other = col("other")
    leader = col("leader")
    join_keys = ["node", "lane"]
    # Edges are symmetric, so a reversed edge's salt bucket also exists at its other endpoint.
    reversed_edges = edges.join(leaders, join_keys).select(
        salt_bucket(node), other.alias("node"), leader.alias("other")
    )
    contracted = reversed_edges.join(leaders, join_keys).select(
        leader.alias("node"), other
    )
    return contracted.filter(node != other).distinct()
