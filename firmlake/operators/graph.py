"""Exact graph algorithms implemented with joins and aggregations.

The number of iterations is logarithmic in the longest path length. Each iteration is materialized in
the shared checkpoint directory, which truncates the query plan and tolerates executor loss.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.operators.merges import attach, union_all
from firmlake.scratch import materialize


def to_undirected_edges(edges: DataFrame) -> DataFrame:
    """Normalize two-column edges to distinct (``high``, ``low``) pairs, dropping self-loops and null endpoints."""
    left, right = (F.col(column) for column in edges.columns)
    pairs = edges.filter(left != right).select(
        F.greatest(left, right).alias("high"), F.least(left, right).alias("low")
    )
    return pairs.distinct()


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Expand each (``high``, ``low``) edge into a (``node``, ``neighbour``) row for each direction."""
    directed_edges = [
        F.struct(F.col(node).alias("node"), F.col(neighbour).alias("neighbour"))
        for node, neighbour in (("high", "low"), ("low", "high"))
    ]
    return edges.select(F.inline(F.array(*directed_edges)))


def _summarize_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return the minimum of each node and its neighbours as ``lowest``. ``settled`` flags star centres and leaves."""
    min_node = F.least("node", F.min("neighbour"))
    is_converged = (min_node == F.col("node")) | (F.count("*") == 1)
    neighbourhoods = (
        symmetrize_edges(edges)
        .groupBy("node")
        .agg(min_node.alias("lowest"), is_converged.alias("settled"))
    )
    return materialize(neighbourhoods, "neighbourhoods")


def _large_star(edges: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_nodes = neighbourhoods.select(F.col("node").alias("low"), "lowest")
    return attach(edges, min_nodes, ["low"]).select(
        "high", F.col("lowest").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_nodes = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        attach(edges, min_nodes, ["high"])
        .select(new_high.alias("high"), F.col("lowest").alias("low"))
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, identified by the component's minimum node.

    Expects the materialized output of :func:`to_undirected_edges`. Alternates large-star and small-star
    steps until every component is a star centred on its minimum node (Kiveris et al., 2014,
    "Connected Components in MapReduce and Beyond"). Only minima are aggregated, never adjacency lists.
    """
    while (
        not (neighbourhoods := _summarize_neighbourhoods(edges))
        .filter("not settled")
        .isEmpty()
    ):
        edges = materialize(_small_star(_large_star(edges, neighbourhoods)), "stars")
    return neighbourhoods.select("node", F.col("lowest").alias("component"))


def find_root_nodes(parents: DataFrame) -> DataFrame:
    """Find each node's root (``top``) and ``depth``, given one (``node``, ``parent``) row per node.

    Both are null for nodes in or leading into a cycle. Uses pointer jumping: each iteration doubles
    the distance traversed by unresolved nodes. If an iteration resolves no nodes, there are no longer
    paths to a root, so all remaining nodes are in or lead into a cycle.
    """
    parents = materialize(parents, "parents")
    non_roots = parents.select(
        F.col("node").alias("top"), F.lit(False).alias("finished")
    )
    first_hop = parents.withColumns({"top": F.col("parent"), "depth": F.lit(1)})
    current = materialize(
        first_hop.join(non_roots, "top", "left").fillna({"finished": True}), "climb"
    )
    resolved = [current.filter("finished")]
    while current.select("finished").distinct().count() == 2:
        ancestors = union_all([*resolved[:-1], current]).select(
            F.col("node").alias("top"),
            F.struct("top", "depth", "finished").alias("above"),
        )
        joined = current.filter("not finished").join(ancestors, "top")
        depth = (F.col("depth") + F.col("above.depth")).alias("depth")
        current = materialize(
            joined.select("node", "parent", "above.top", depth, "above.finished"),
            "climb",
        )
        resolved.append(current.filter("finished"))
    cyclic_nodes = current.filter("not finished").select("node", "parent")
    return (
        union_all(resolved)
        .unionByName(cyclic_nodes, allowMissingColumns=True)
        .select("node", "parent", "top", "depth")
    )
