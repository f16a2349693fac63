"""Find linked members of candidate groups without materializing all candidate pairs.

Each group is split into blocks, and a task compares one tile (a pair of blocks) at a time. It skips
members that are already connected and emits at most one link per member.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.tables import hint_shuffle_hash
from tillbook.operators.components import connected_components
from tillbook.operators.joins import lookup
from tillbook.operators.sizes import shuffle_partitions
from tillbook.sources.scratch import materialize

Matcher = Callable[[int, np.ndarray], np.ndarray]
"""Takes a member's index in a tile and the indices of later members, and returns a match mask."""

MatcherFactory = Callable[[pa.Array], Matcher]
"""Builds a matcher from the payloads of one tile."""

# A single task can label a graph with this many edges in a few milliseconds.
_MAX_SINGLE_TASK_EDGES = 50_000


def linked_components(members: DataFrame, matcher_factory: MatcherFactory) -> DataFrame:
    """Return the same connected components as an all-pairs comparison within each group.

    ``members`` has ``group``, the number of ``blocks`` to split that group into, ``node`` and the
    ``payload`` to compare. Returns ``node`` and ``component`` for each node that has a link.

    The first pass compares every block with the first block of its group. This takes linear time
    and connects a group of duplicates of any size. The second pass compares only the members still
    outside their group's largest component with all other members, so no link is missed.
    """
    members = materialize(members, "members")
    links = materialize(
        _link_tiles(_pair_with_first_block(members), matcher_factory), "first-links"
    )
    needs_second_pass = F.col("blocks") > 2
    if not members.filter(needs_second_pass).isEmpty():
        tiles = _pair_outsiders_with_all_blocks(
            members.filter(needs_second_pass), links.filter(needs_second_pass)
        )
        links = links.unionByName(_link_tiles(tiles, matcher_factory))
    return connected_components(
        links.select("node", "root"),
        _MAX_SINGLE_TASK_EDGES,
        _label_components_in_one_task,
    )


def with_block_counts(members: DataFrame, block_load: int) -> DataFrame:
    """Add the number of ``blocks`` needed for each ``group``'s ``load``; drop singleton groups."""
    members = materialize(members, "loads")
    n_blocks = F.ceil(F.sum("load") / block_load)
    group_sizes = members.groupBy("group").agg(
        F.count("*").alias("size"), F.least(n_blocks, F.count("*")).alias("blocks")
    )
    group_sizes = materialize(
        group_sizes.filter(F.col("size") > 1).drop("size"), "group-sizes"
    )
    return members.join(hint_shuffle_hash(group_sizes), "group")


def deduplicate_groups(buckets: DataFrame) -> DataFrame:
    """Deduplicate single-block groups by node set, returning ``group``, ``blocks`` and ``node``."""
    n_blocks = F.col("blocks")
    nodes = F.sort_array(F.collect_list("node")).alias("nodes")
    group_id = (
        F.when(n_blocks == 1, F.xxhash64("nodes"))
        .otherwise(F.col("group"))
        .alias("group")
    )
    nodes_by_block = buckets.groupBy("group", "blocks", _block_id(n_blocks)).agg(nodes)
    deduplicated = nodes_by_block.select(group_id, "blocks", "nodes").distinct()
    return deduplicated.select("group", "blocks", F.explode("nodes").alias("node"))


def _block_id(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), n_blocks)


def _pair_with_first_block(members: DataFrame) -> DataFrame:
    block_id = _block_id(F.col("blocks"))
    last_block_id = F.col("blocks") - 1
    partner_blocks = F.when(
        block_id == 0, F.sequence(F.least(F.lit(1), last_block_id), last_block_id)
    )
    return members.withColumn("block", block_id).withColumn(
        "tile", F.explode(partner_blocks.otherwise(F.array("block")))
    )


def _pair_outsiders_with_all_blocks(members: DataFrame, links: DataFrame) -> DataFrame:
    """Reassign blocks and tiles, placing members outside each group's largest component first."""
    component_sizes = links.groupBy("group", "root").count()
    largest = component_sizes.groupBy("group").agg(
        F.max(F.struct("count", "root"))["root"].alias("root")
    )
    largest_members = (
        lookup(links, materialize(largest, "largest"), ["group", "root"], "left_semi")
        .select(
            "group",
            F.explode(F.array("node", "root")).alias("node"),
            F.lit(1).alias("inside"),
        )
        .distinct()
    )
    flagged = materialize(
        members.join(hint_shuffle_hash(largest_members), ["group", "node"], "left"),
        "marked",
    )
    is_outside = F.isnull("inside")
    block_counts = flagged.groupBy("group").agg(
        F.ceil(F.max("blocks") * F.count_if(is_outside) / F.count("*")).alias("outer"),
        F.ceil(F.max("blocks") * F.count_if(~is_outside) / F.count("*")).alias("inner"),
    )

    n_outer, n_inner = F.col("outer"), F.col("inner")
    n_partners = F.when(is_outside, n_outer + n_inner).otherwise(n_outer)
    return (
        lookup(
            flagged,
            materialize(block_counts.filter(n_outer > 0), "layout"),
            ["group"],
            "inner",
        )
        .withColumn(
            "block",
            F.when(is_outside, _block_id(n_outer)).otherwise(
                n_outer + _block_id(n_inner)
            ),
        )
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .withColumn("tile", F.sort_array(F.array("block", "partner")))
    )


def _link_tiles(tiled_members: DataFrame, matcher_factory: MatcherFactory) -> DataFrame:
    """Link each member to its ``root``, the first member of its component within the tile."""

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in _rebatch_by_tile(batches):
            payloads = batch["payload"]
            roots = np.concatenate(
                [
                    start + _find_roots(payloads[start:end], matcher_factory)
                    for start, end in pairwise(offsets)
                ]
            )
            links = batch.select(["group", "blocks", "node"])
            links = links.append_column("root", batch["node"].take(roots))
            yield links.filter(roots != np.arange(len(roots)))

    return (
        tiled_members.withColumn("tile", F.xxhash64("group", "blocks", "tile"))
        .repartition(shuffle_partitions(tiled_members.sparkSession), "tile")
        .sortWithinPartitions("tile", "block", "node")
        .select("tile", "group", "blocks", "node", "payload")
        .mapInArrow(link_partition, "group long, blocks long, node binary, root binary")
    )


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Yield batches aligned to tile boundaries, each with the offsets of its tiles."""
    remainder = None
    for batch in batches:
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        tiles = batch["tile"].to_numpy()
        offsets = [0, *(np.flatnonzero(tiles[1:] != tiles[:-1]) + 1).tolist()]
        if len(offsets) > 1:
            yield batch.slice(0, offsets[-1]), offsets
        remainder = batch.slice(offsets[-1])
    if remainder is not None:
        yield remainder, [0, len(remainder)]


def _find_roots(payloads: pa.Array, matcher_factory: MatcherFactory) -> np.ndarray:
    matcher = matcher_factory(payloads)
    roots = np.arange(len(payloads))
    for member in range(len(roots) - 1):
        candidates = member + np.flatnonzero(roots[member:] != roots[member])
        if not len(candidates):
            break
        matched_roots = roots[candidates[matcher(member, candidates)]]
        if len(matched_roots):
            merge_mask = np.zeros(len(roots), bool)
            merge_mask[matched_roots] = merge_mask[roots[member]] = True
            roots[merge_mask[roots]] = merge_mask.argmax()
    return roots


def _label_components_in_one_task(edges: DataFrame) -> DataFrame:
    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents: dict[bytes, bytes] = {}

        def find_root(node: bytes) -> bytes:
            while (parent := parents.setdefault(node, node)) != node:
                parents[node] = node = parents[parent]
            return node

        for batch in batches:
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                min_root, max_root = sorted((find_root(a), find_root(b)))
                parents[max_root] = min_root
        if nodes := list(parents):
            yield pa.record_batch(
                {"node": nodes, "leader": list(map(find_root, nodes))}
            )

    return edges.coalesce(1).mapInArrow(label_components, "node binary, leader binary")
