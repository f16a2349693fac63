"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup
from tillbook.sources.scratch import materialize

# At or below this many edges, the job overhead of further iterations far exceeds the actual work.
_FINAL_EDGE_THRESHOLD = 500


def connected_components(
    input_edges: DataFrame,
    edge_threshold: int = _FINAL_EDGE_THRESHOLD,
    finalize: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Label the components of an undirected graph, given a two-column edge list without nulls.

    Returns ``node`` and ``component`` for every node that is linked to another. The label is an
    arbitrary node of the component.

    Each iteration contracts every node into its leader: the node with the lowest hash among itself
    and its neighbours. The graph shrinks by a constant factor, so the iteration count is
    logarithmic in the longest path. Each hash seed is used twice: a high-degree node takes the
    lowest adjacent hash in the first iteration, and so absorbs all its neighbours in the second.
    Such nodes are handled by an aggregation and a skew-safe lookup, without building adjacency
    lists. Each iteration is materialized, so losing an executor recomputes at most one.

    Once at most ``edge_threshold`` edges remain, ``finalize`` maps each remaining ``node`` to its
    ``leader`` in one step. The default uses built-in expressions and is quadratic in the edge count.
    """
    edges = _materialize_edges(input_edges.toDF("a", "b"))
    leader_mappings = []
    while edges.count() > edge_threshold:
        leaders = materialize(
            _select_leaders(edges, seed=len(leader_mappings) // 2), "leaders"
        )
        leader_mappings.append(leaders)
        edges = _materialize_edges(
            _replace_with_leader(
                _replace_with_leader(edges, "a", leaders), "b", leaders
            )
        )

    labels = materialize((finalize or _label_remaining_edges)(edges), "labels")
    while leader_mappings:
        labels = materialize(
            _replace_with_leader(leader_mappings.pop(), "leader", labels), "labels"
        )
    return labels.withColumnRenamed("leader", "component")


def shared_key_components(memberships: DataFrame) -> DataFrame:
    """Find the components of members connected by shared keys, given (member, key) rows.

    Members are linked to one representative per key rather than pairwise, so a key with n members
    produces n edges. The representative is the member that the first iteration would prefer anyway.
    """
    memberships = memberships.toDF("member", "key")
    priority = _priority("member", seed=0)
    representatives = (
        memberships.groupBy("key")
        .agg(F.min(priority).alias("first"), F.max(priority).alias("last"))
        .filter(F.col("first") != F.col("last"))
        .select("key", F.col("first.node").alias("hub"))
    )
    edges = lookup(memberships, materialize(representatives, "hubs"), ["key"], "inner")
    return connected_components(edges.select("member", "hub"))


def _priority(node_col: str, seed: int) -> Column:
    return F.struct(
        F.xxhash64(F.lit(seed), node_col).alias("hash"), F.col(node_col).alias("node")
    )


def _materialize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return materialize(
        edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct(), "edges"
    )


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    return (
        edges.withColumn("lower", F.least(_priority("a", seed), _priority("b", seed)))
        .select(F.explode(F.array("a", "b")).alias("node"), "lower")
        .groupBy("node")
        .agg(F.min("lower")["node"].alias("leader"))
    )


def _label_remaining_edges(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its final ``leader`` by merging the groups of each edge's endpoints."""

    def merge_groups(groups: Column, endpoints: Column) -> Column:
        overlapping = F.filter(groups, lambda group: F.arrays_overlap(group, endpoints))
        disjoint = F.filter(groups, lambda group: ~F.arrays_overlap(group, endpoints))
        return F.array_append(
            disjoint, F.array_union(endpoints, F.flatten(overlapping))
        )

    edge_list = edges.agg(F.collect_list(F.array("a", "b")).alias("edges"))
    initial_groups = F.array().cast(edge_list.schema["edges"].dataType.simpleString())
    groups = edge_list.select(
        F.explode(F.aggregate("edges", initial_groups, merge_groups)).alias("group")
    )
    return groups.select(
        F.explode("group").alias("node"), F.array_min("group").alias("leader")
    )


def _replace_with_leader(df: DataFrame, node_col: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its leader, if it has one."""
    joined = lookup(df, leaders.toDF(node_col, "_leader"), [node_col])
    return joined.withColumn(node_col, F.coalesce("_leader", node_col)).drop("_leader")
