"""Distributed connected components for graphs of any size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gangway.llm.frames import stored


def connected_components(
    links: DataFrame, checkpoint_dir: str, links_per_group: int = 1_000_000
) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    `links` is an edge list with two bigint columns. Each iteration contracts edges into stars
    centred on their smallest nodes, first per Arrow batch and then per group of about
    `links_per_group` edges. Pointer jumping then halves the tree depth. Iterations are
    materialised under `checkpoint_dir` and repeat until only disjoint stars remain.
    """
    schema = "node bigint, root bigint"

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_contract_to_stars, batches)

    def contract_group(group: pa.Table) -> pa.Table:
        return pa.table(_contract_to_stars(group))

    links = stored(
        links.toDF("node", "root").mapInArrow(contract_batches, schema), checkpoint_dir
    )
    while True:
        group_key = F.pmod(F.xxhash64("node"), 1 + links.count() // links_per_group)
        grouped = links.withColumn("group", group_key).groupBy("group")
        stars_df = stored(grouped.applyInArrow(contract_group, schema), checkpoint_dir)
        if _are_disjoint_stars(stars_df):
            return stars_df

        parents_df = stars_df.groupBy(F.col("node").alias("root")).agg(
            F.min("root").alias("parent")
        )
        # Materialise both sides so adaptive query execution can split skewed `root` partitions.
        compressed_df = stars_df.join(
            stored(parents_df, checkpoint_dir), "root", "left"
        ).select("node", F.coalesce("parent", "root").alias("root"))
        links = stored(
            compressed_df.mapInArrow(contract_batches, schema), checkpoint_dir
        )


def _contract_to_stars(links: pa.RecordBatch | pa.Table) -> pa.RecordBatch:
    """Return an edge from each non-root node to the smallest node reachable through `links`."""
    endpoints = np.concatenate([links["node"].to_numpy(), links["root"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    left, right = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (needs_merge := left != right).any():
        left = left[needs_merge]
        right = right[needs_merge]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        left, right = roots[left], roots[right]
    is_non_root = nodes != nodes[roots]
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
    )


def _are_disjoint_stars(stars_df: DataFrame) -> bool:
    """Check that every node has at most one outgoing edge and that roots have none."""
    endpoints_df = stars_df.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (node, as_node, as_root)"
    )
    role_counts_df = endpoints_df.groupBy("node").agg(
        (F.sum("as_node") + F.max("as_root")).alias("roles")
    )
    return role_counts_df.filter("roles > 1").count() == 0
