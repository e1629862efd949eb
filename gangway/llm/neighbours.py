"""Approximate nearest neighbour search by inner product, using a sharded proximity graph.

Rows are hash-partitioned by id into shards of bounded size, so a very common vector causes no skew.
Each shard's graph is built in one task. Queries run against every shard in blocks of bounded size,
and only each shard's top k results per query are shuffled for the merge.

Rows are ignored if their id is null, or if their vector is null, empty, zero or has a null or
non-finite component. Vectors are compared only with those of the same length.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gangway.functions.draws import mix64
from gangway.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    flatten_list_array,
    concat_ranges,
    find_run_starts,
)
from gangway.llm.frames import stored
from gangway.llm.proximity_graph import GraphSettings, build_graph, search_graph
from gangway.session import get_shuffle_partitions

_NODE_SCHEMA = "shard int, dimensions int, node int, ids array<bigint>, vector array<double>, edges array<int>"
_NEIGHBOUR_SCHEMA = "query_id bigint, id bigint, score double"


@dataclass(frozen=True)
class GraphIndex:
    """A materialised index with one row per distinct vector per shard, with its ids and out-edges."""

    nodes: DataFrame
    shards: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        settings: GraphSettings = GraphSettings(),
        *,
        shard_rows: int = 8_192,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> "GraphIndex":
        """Index the vectors in `df`. Larger shards take longer to build but make queries cheaper."""
        vectors = _filter_valid_vectors(df, id_column, vector_column)
        num_shards = 1 + df.count() // shard_rows

        def build_shard(shard: pa.Table) -> pa.Table:
            return _build_shard_index(shard, settings)

        sharded = vectors.withColumn(
            "shard", F.pmod(F.xxhash64("id"), num_shards).cast("int")
        )
        grouped = _repartition_and_group(sharded, num_shards, "shard", "dimensions")
        return cls(stored(grouped.applyInArrow(build_shard, _NODE_SCHEMA)), num_shards)

    def search(
        self,
        queries: DataFrame,
        count: int,
        *,
        beam_width: int = 96,
        block_rows: int = 8_192,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> DataFrame:
        """Return `query_id`, `rank`, neighbour id and `score` for each query's top `count` matches.

        The score is the inner product of the original vectors in double precision. Ties go to the
        smaller id, and a query's own id is excluded. Duplicate ids, in either the index or the
        queries, count once with their highest score.
        """
        num_blocks = 1 + queries.count() // block_rows
        replicated_queries = _filter_valid_vectors(
            queries, id_column, vector_column
        ).withColumns(
            {
                "block": F.pmod(F.xxhash64("id"), num_blocks).cast("int"),
                "shard": F.explode(F.sequence(F.lit(0), F.lit(self.shards - 1))),
            }
        )
        nodes = self.nodes.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        )

        def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
            return _search_shard(query_block, shard, count, max(beam_width, count + 1))

        group_args = (num_blocks * self.shards, "shard", "block", "dimensions")
        cogrouped = _repartition_and_group(replicated_queries, *group_args).cogroup(
            _repartition_and_group(nodes, *group_args)
        )
        candidates = cogrouped.applyInArrow(search_shard, _NEIGHBOUR_SCHEMA)
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        )
        ranked = candidates.select(
            "query_id", rank.alias("rank"), F.col("id").alias(id_column), "score"
        )
        return ranked.filter(F.col("rank") <= count)


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = df.select(
        F.col(id_column).cast("bigint").alias("id"),
        F.col(vector_column).cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < np.inf)
    is_nonzero = F.exists("vector", lambda value: value != 0)
    valid_vectors = vectors.filter(
        F.col("id").isNotNull() & is_finite & is_nonzero
    ).distinct()
    return valid_vectors.withColumn("dimensions", F.size("vector"))


def _repartition_and_group(df: DataFrame, num_groups: int, *keys: str):
    """Group by `keys` with few groups per task, as each is compute-heavy relative to its size."""
    shuffle_partitions = get_shuffle_partitions(df)
    return df.repartition(
        min(max(4 * num_groups, shuffle_partitions), 16 * shuffle_partitions), *keys
    ).groupBy(*keys)


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return flatten_list_array(lists)[0].reshape(len(lists), -1)


def _build_shard_index(shard: pa.Table, settings: GraphSettings) -> pa.Table:
    """Build a shard's graph with one node per distinct vector.

    Nodes are inserted in hash order, so the result does not depend on input row order.
    """
    shard = shard.sort_by("id")
    ids = shard["id"].to_numpy()
    vectors = _to_matrix(shard["vector"])
    vector_bytes = vectors.view(f"V{vectors[0].nbytes}").ravel()
    _, first_indices, inverse_indices = np.unique(
        vector_bytes, return_index=True, return_inverse=True
    )
    order = np.argsort(mix64(ids[first_indices]), kind="stable")
    row_to_node = np.argsort(order)[inverse_indices]
    vectors = vectors[first_indices[order]]

    graph = build_graph(vectors, settings)
    num_nodes = len(vectors)
    ids_by_node = ids[np.argsort(row_to_node, kind="stable")]
    return pa.table(
        {
            "shard": shard["shard"][:num_nodes],
            "dimensions": shard["dimensions"][:num_nodes],
            "node": np.arange(num_nodes, dtype=np.int32),
            "ids": to_list_array(
                ids_by_node, lengths_to_offsets(np.bincount(row_to_node))
            ),
            "vector": to_list_array(
                vectors.ravel(), np.arange(num_nodes + 1) * vectors.shape[1]
            ),
            "edges": to_list_array(
                graph.ravel(), np.arange(num_nodes + 1) * graph.shape[1]
            ),
        }
    )


def _search_shard(
    query_block: pa.Table, shard: pa.Table, count: int, beam_width: int
) -> pa.Table:
    query_ids = np.empty(0, np.int64)
    ids = np.empty(0, np.int64)
    scores = np.empty(0)
    if len(query_block) and len(shard):
        shard = shard.sort_by("node")
        queries = _to_matrix(query_block["vector"])
        vectors = _to_matrix(shard["vector"])
        beams = search_graph(vectors, _to_matrix(shard["edges"]), queries, beam_width)
        query_indices, beam_indices = np.nonzero(beams >= 0)
        nodes = beams[query_indices, beam_indices]

        # Sum in component order so that identical vectors get identical scores in every shard.
        scores = np.zeros(len(nodes))
        for query_values, node_values in zip(queries.T.copy(), vectors.T.copy()):
            scores += query_values[query_indices] * node_values[nodes]

        node_ids, id_offsets = flatten_list_array(shard["ids"])
        id_counts = np.minimum(np.diff(id_offsets)[nodes], count + 1)
        query_ids = np.repeat(query_block["id"].to_numpy()[query_indices], id_counts)
        scores = np.repeat(scores, id_counts)
        ids = node_ids[concat_ranges(id_offsets[nodes], id_counts)]

    results = pa.table({"query_id": query_ids, "id": ids, "score": scores}).filter(
        query_ids != ids
    )
    results = results.group_by(["query_id", "id"], use_threads=False).aggregate(
        [("score", "max")]
    )
    results = results.rename_columns({"score_max": "score"}).sort_by(
        [("query_id", "ascending"), ("score", "descending"), ("id", "ascending")]
    )
    query_starts = find_run_starts(results["query_id"].to_numpy())
    return results.take(
        concat_ranges(
            query_starts, np.minimum(np.diff(query_starts, append=len(results)), count)
        )
    )
