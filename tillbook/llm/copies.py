"""Collapse exact duplicates before duplicate detection, and map the results back to documents.

A sketches DataFrame has one row per document: its ``row`` key and ``node``, a 128-bit content hash
that is null if there is no content. Exact duplicates share a node and are compared only once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.tables import (
    hint_shuffle_hash,
    columns_except,
    row_key,
    text_or_empty,
)
from tillbook.sources.scratch import materialize


def distinct_node_sketches(sketches: DataFrame) -> DataFrame:
    """Deduplicate sketches by node, keeping the document with the smallest ``row`` key."""
    first = F.min(F.struct("row", *columns_except(sketches, ["row", "node"]))).alias(
        "first"
    )
    nodes = sketches.filter(F.isnotnull("node")).groupBy("node").agg(first)
    return materialize(nodes.select("node", "first.*"), "nodes")


def with_texts(members: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Add each ``node``'s text as a ``payload`` column."""
    member_nodes = nodes.join(
        hint_shuffle_hash(members.select("node")), "node", "left_semi"
    )
    texts = (
        docs.select(row_key().alias("row"), text_or_empty().alias("payload"))
        .join(hint_shuffle_hash(member_nodes.select("row", "node")), "row")
        .select("node", "payload")
        .dropDuplicates(["node"])
    )
    return texts.join(hint_shuffle_hash(members), "node")


def with_component_ids(
    sketches: DataFrame, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    """Add ``doc_id``, ``component``, ``component_id`` (the component's minimum ID) and ``kept``.

    Each join reads materialized tables so that Spark can split heavily skewed partitions.
    """
    joined = nodes.select("node", "row.doc_id").join(
        hint_shuffle_hash(components), "node", "left"
    )
    joined = materialize(
        joined.withColumn("component", F.coalesce("component", "node")), "linked"
    )
    min_ids = joined.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labels = joined.join(
        hint_shuffle_hash(materialize(min_ids, "smallest")), "component"
    ).drop("doc_id")
    doc_id = F.col("row.doc_id")
    component_id = F.coalesce("component_id", doc_id)
    return sketches.join(hint_shuffle_hash(labels), "node", "left").withColumns(
        {
            "doc_id": doc_id,
            "component_id": component_id,
            "kept": doc_id.eqNullSafe(component_id),
        }
    )
